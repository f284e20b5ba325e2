"""Predicates and conversions for fixed-width text, which may contain padding, invalid data or control characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters.
WHITESPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"
BLANK = f"{WHITESPACE}*"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string. A plain `$` would also accept a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`."""
    return text.rlike(anchor_pattern(pattern))


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only whitespace."""
    return matches(text, BLANK)


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace. `trim` removes only spaces but is much faster, so it runs first."""
    return F.regexp_replace(F.trim(text), rf"\A{WHITESPACE}+|{WHITESPACE}+\z", "")


def is_digits(text: Column, n_digits: int) -> Column:
    """Check whether the string consists of exactly `n_digits` ASCII digits."""
    return matches(text, f"[0-9]{{{n_digits}}}")


def parse_integer(text: Column, max_digits: int | None = None) -> Column:
    """Parse an optionally space-padded digit string as an integer. Return null for any other input."""
    digits = "[0-9]+" if max_digits is None else f"[0-9]{{1,{max_digits}}}"
    return F.when(matches(text, f" *{digits} *"), text).try_cast("int")
