"""Decode one synthetic, hard-coded record per loaded segment to catch field offset regressions.

Unused bytes are filled with `~`.
"""

import pytest

from tapewell.formats import P4, P5, PRODUCTION, WELLS
from tapewell.operators.segments import decode_tables
from tests.compare import collect_sorted_rows
from tests.records import tape

packed_decimal = bytes.fromhex

TAPES = {
    PRODUCTION: {
        "production_root": (
            [
                "01O08123456",
                packed_decimal("100000001C 200000002D 300000003C 400000004F"),
            ],
            ("O", "08", "123456", 100000001, -200000002, 300000003, 400000004),
        ),
        "production_cycle": (
            [
                "022407",
                packed_decimal(
                    "000000011C 000000012C 000000013C 000000014C 000000015C 000000016C"
                ),
                "~" * 16,
                packed_decimal("000000017C 000000018B 000000019C"),
            ],
            ("08", "123456", "2407", 11, 12, 13, 14, 15, 16, 17, -18, 19),
        ),
        "production_report": (
            [
                "03Y~~~",
                packed_decimal("000000021C 000000022C 000000023C"),
                "B17004220240915N",
            ],
            (
                "08",
                "123456",
                "2407",
                "Y",
                21,
                22,
                23,
                "B17",
                "0042",
                "2024",
                "09",
                "15",
                "N",
            ),
        ),
        "prev_production": (
            ["0720231130C990007NY"],
            ("08", "123456", "2407", "2023", "11", "30", "C99", "0007", "N", "Y"),
        ),
    },
    P4: {"p4_root": (["01G7B654321~~~~~~~~~900800"], ("G", "7B", "654321", "900800"))},
    P5: {
        "p5_organizations": (
            ["A 900800THIRTY-TWO LETTERS OF A NAME LTD~I"],
            ("900800", "THIRTY-TWO LETTERS OF A NAME LTD", "I"),
        )
    },
    WELLS: {
        "wells_root": (
            ["0132912345~~~~09227~1987063012500", "~" * 57, "Y", "~" * 40, "B"],
            ("32912345", "09", "227", "1987", "06", "30", "12500", "Y", "B"),
        ),
        "wells_completion": (
            ["02O1054321 12H A", "~" * 29, "I"],
            ("32912345", "O", "10", "54321", " 12H A", "I"),
        ),
        "wells_new_location": (
            [
                "13317",
                "~" * 127,
                "031234567",
                packed_decimal("C8"),
                "101765432",
                packed_decimal("C1"),
            ],
            ("32912345", "317", 31.2345678, -101.7654321),
        ),
    },
}


@pytest.mark.parametrize("tape_format", TAPES, ids=lambda fmt: fmt.name)
def test_fields_are_decoded_from_correct_offsets(spark, tape_format):
    def encode_record(parts: list[str | bytes]) -> bytes:
        data = b"".join(
            part.encode("cp037") if isinstance(part, str) else part for part in parts
        )
        return data.ljust(tape_format.record_length, "~".encode("cp037"))

    cases = TAPES[tape_format]
    decoded_tables = decode_tables(
        tape(spark, [encode_record(parts) for parts, _ in cases.values()]), tape_format
    )
    assert {
        name: collect_sorted_rows(df.drop("ordinal"))
        for name, df in decoded_tables.items()
    } == {name: [values] for name, (_, values) in cases.items()}
