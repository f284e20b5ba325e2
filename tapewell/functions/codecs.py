"""Decoders and encoders for the three mainframe field types: text, packed and zoned decimal.

Each takes a column name or any SQL expression. Invalid numbers decode to null, and numbers that
cannot be encoded are written as 0xFF bytes, which also decode to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewell.functions.sql_text import literal

CODE_PAGE = "cp037"
SPACE = " ".encode(CODE_PAGE)
INVALID_BYTE = b"\xff"

# Spark has no EBCDIC charset, but the code page is a permutation of Latin-1. NUL maps to itself
# and is excluded from the mapping, because `translate` deletes any character it maps to NUL.
_LATIN1 = "ISO-8859-1"
_BYTES = bytes(range(1, 256))
_EBCDIC_CHARS_SQL = f"decode({literal(_BYTES)}, '{_LATIN1}')"
_DECODED_CHARS_SQL = (
    f"decode({literal(_BYTES.decode(CODE_PAGE).encode(_LATIN1))}, '{_LATIN1}')"
)


def decode_text(field: str) -> Column:
    """Decode EBCDIC text, one character per byte, preserving padding and control characters."""
    return F.expr(
        f"translate(decode({field}, '{_LATIN1}'), {_EBCDIC_CHARS_SQL}, {_DECODED_CHARS_SQL})"
    )


def encode_text(text: str, width: int) -> Column:
    """Encode text as EBCDIC, space-padded or truncated to `width` bytes. Unsupported characters become '?'."""
    padded = rf"regexp_replace(rpad(coalesce({text}, ''), {width}, ' '), r'[^\x00-\xFF]', '?')"
    return F.expr(
        f"encode(translate({padded}, {_DECODED_CHARS_SQL}, {_EBCDIC_CHARS_SQL}), '{_LATIN1}')"
    )


def is_filler(data: Column) -> Column:
    """Check whether all bytes are EBCDIC spaces."""
    return data == F.rpad(F.lit(b""), F.length(data), F.lit(SPACE))


def decode_packed(field: str) -> Column:
    """Decode a COMP-3 integer: digit nibbles followed by a sign nibble, where B or D means negative."""
    nibbles = f"hex({field})"
    digits = f"substring({nibbles}, 1, length({nibbles}) - 1)"
    # A failed cast is 30x slower, so check the first nibble up front, which catches most invalid values.
    magnitude = f"try_cast(if({nibbles} < 'A', {digits}, NULL) AS BIGINT)"
    return F.expr(
        f"{magnitude} * if(endswith({nibbles}, 'D') OR endswith({nibbles}, 'B'), -1, 1)"
    )


def encode_packed(number: str, width: int) -> Column:
    """Encode a COMP-3 integer of `width` bytes with sign nibble C, or D if negative."""
    return _nibbles_to_bytes(
        f"{_padded_digits_sql(number, 2 * width - 1)} || {_sign_nibble_sql(number)}",
        width,
    )


def zoned_sign(field: str) -> Column:
    """Return a zoned decimal's sign (the high nibble of its last byte) as one hex digit."""
    return F.expr(f"substring(hex({field}), -2, 1)")


def decode_zoned(field: str, scale: int) -> Column:
    """Decode a zoned decimal with one digit per low nibble and `scale` implied decimal places.

    Only sign D is negative. The sign is applied before scaling, so zero is never -0.0.
    """
    magnitude = F.expr(
        f"try_cast(regexp_replace(hex({field}), '.(.)', '$1') AS BIGINT)"
    )
    return magnitude * F.when(zoned_sign(field) == "D", -1).otherwise(1) / 10.0**scale


def encode_zoned(number: str, width: int, scale: int) -> Column:
    """Encode a zoned decimal of `width` digits with `scale` decimal places and sign nibble C, or D if negative."""
    unscaled = f"try_cast(rint(({number}) * 1e{scale}) AS BIGINT)"
    digits = _padded_digits_sql(unscaled, width)
    leading = f"regexp_replace(substring({digits}, 1, {width - 1}), '.', 'F$0')"
    return _nibbles_to_bytes(
        f"{leading} || {_sign_nibble_sql(unscaled)} || substring({digits}, {width})",
        width,
    )


def _padded_digits_sql(number: str, n_digits: int) -> str:
    """Build SQL that zero-pads an integer's absolute value to `n_digits`, yielding null on overflow."""
    max_value = 10**n_digits - 1
    return f"if(({number}) BETWEEN -{max_value} AND {max_value}, lpad(string(abs({number})), {n_digits}, '0'), NULL)"


def _sign_nibble_sql(number: str) -> str:
    return f"if(({number}) < 0, 'D', 'C')"


def _nibbles_to_bytes(nibbles: str, width: int) -> Column:
    return F.expr(f"coalesce(unhex({nibbles}), {literal(INVALID_BYTE * width)})")
