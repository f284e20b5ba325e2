import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tapewell.functions import codecs, dates, numbers, text
from tapewell.functions.sql_text import identifier, literal
from tapewell.operators.relational import literal_table


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column `x` for each input value."""

    def evaluate_expression(expression, data_type, values):
        df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_text_round_trips_all_byte_values(evaluate):
    all_bytes = bytes(range(256))
    assert evaluate(codecs.decode_text("x"), "binary", [all_bytes, b""]) == [
        all_bytes.decode("cp037"),
        "",
    ]
    assert evaluate(
        codecs.encode_text("x", 256), "string", [all_bytes.decode("cp037")]
    ) == [all_bytes]


def test_encode_text_pads_truncates_and_replaces_unsupported_characters(evaluate):
    encoded = evaluate(
        codecs.encode_text("x", 3),
        "string",
        ["A", "ABCD", "\u20ac\U0001f6e2\xe9", None],
    )
    assert [field.decode("cp037") for field in encoded] == [
        "A  ",
        "ABC",
        "??\xe9",
        "   ",
    ]


def test_decodes_packed_decimals(evaluate):
    expected = {
        "000012345C": 12345,
        "000000042D": -42,
        "000000042B": -42,
        "000000042F": 42,
        "000000042A": 42,
        "000000000D": 0,
        "4040404040": 404040404,
        "0A0000001C": None,
        "0000001E1C": None,
        "00000001DC": None,
        "123D": -123,
        "7C": 7,
    }
    assert evaluate(
        codecs.decode_packed("x"), "binary", map(bytes.fromhex, expected)
    ) == list(expected.values())


def test_encode_packed_writes_sentinel_for_unrepresentable_values(evaluate):
    values = [0, -42, 999_999_999, 1_000_000_000, -(2**63), None]
    encoded = evaluate(F.hex(codecs.encode_packed("x", 5)), "bigint", values)
    assert encoded == ["000000000C", "000000042D", "999999999C", *["FFFFFFFFFF"] * 3]


def test_decodes_zoned_decimals(evaluate):
    expected = {
        "F0F3C1": 3.1,
        "F0F3D1": -3.1,
        "F0F3B1": 3.1,
        "F0F3F1": 3.1,
        "404040": 0.0,
        "F0FAC1": None,
    }
    assert evaluate(
        codecs.decode_zoned("x", 1), "binary", map(bytes.fromhex, expected)
    ) == list(expected.values())


def test_zoned_zero_is_never_negative(evaluate):
    [zero] = evaluate(codecs.decode_zoned("x", 7), "binary", [bytes.fromhex("F0F0D0")])
    assert math.copysign(1, zero) == 1


def test_encode_zoned_writes_sentinel_for_unrepresentable_values(evaluate):
    values = [31.1234567, -0.0000001, -0.00000001, 1000.0, math.nan, math.inf, None]
    encoded = evaluate(F.hex(codecs.encode_zoned("x", 10, 7)), "double", values)
    assert encoded == [
        "F0F3F1F1F2F3F4F5F6C7",
        "F0" * 9 + "D1",
        "F0" * 9 + "C0",
        *["FF" * 10] * 4,
    ]


def test_numeric_codecs_round_trip_random_values(evaluate):
    rng = random.Random(0)
    integers = [rng.randint(-(10**9) + 1, 10**9 - 1) for _ in range(500)]
    packed = evaluate(codecs.encode_packed("x", 5), "bigint", integers)
    assert evaluate(codecs.decode_packed("x"), "binary", packed) == integers

    degrees = [rng.randint(-(10**10) + 1, 10**10 - 1) / 10**7 for _ in range(500)]
    zoned = evaluate(codecs.encode_zoned("x", 10, 7), "double", degrees)
    assert evaluate(codecs.decode_zoned("x", 7), "binary", zoned) == degrees


def test_whitespace_handling_matches_python(evaluate):
    characters = [chr(code) for code in range(0x3100)]
    assert evaluate(text.is_blank(F.col("x")), "string", characters) == [
        c.isspace() for c in characters
    ]
    names = ["\x85 A  B\xa0\t ", " \x1c", "", "A\n", "\x00 A"]
    assert evaluate(text.strip(F.col("x")), "string", names) == [
        name.strip() for name in names
    ]


def test_parse_integer_accepts_only_digits_and_surrounding_spaces(evaluate):
    expected = {
        "  12 ": 12,
        "0" * 30 + "7": 7,
        "1 2": None,
        "\t1": None,
        "1\n": None,
        "+1": None,
        "9" * 20: None,
    }
    assert evaluate(text.parse_integer(F.col("x")), "string", expected) == list(
        expected.values()
    )


def test_cycle_keys_parse_as_yymm(evaluate):
    expected = {
        "2105": date(2021, 5, 1),
        "9912": date(2099, 12, 1),
        "2113": None,
        "2100": None,
        "21 5": None,
    }
    assert evaluate(dates.cycle_month(F.col("x")), "string", expected) == list(
        expected.values()
    )


def test_invalid_dates_parse_to_null(evaluate):
    expected = {
        "20000229": date(2000, 2, 29),
        "19000229": None,
        "17991231": None,
        "00000000": None,
        "200001011": None,
    }
    assert evaluate(
        dates.date_from_digits(F.col("x"), 1800), "string", expected
    ) == list(expected.values())


def test_percentage_rounds_half_to_even(evaluate):
    percentages = evaluate(
        numbers.percentage(F.col("x"), F.lit(40_000)),
        "bigint",
        [1, 2, 3, 6, 10, 40_000],
    )
    assert percentages == [0.0, 0.0, 0.01, 0.02, 0.02, 100.0]


def test_sql_identifiers_and_literals_are_escaped(spark):
    unescaped = "it's \\n `odd`"
    assert spark.sql(
        f"SELECT {literal(unescaped)} AS {identifier(unescaped)}"
    ).first().asDict() == {unescaped: unescaped}
