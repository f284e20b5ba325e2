"""Small synthetic tables covering the formats' edge cases: malformed values, nulls, orphans and duplicates."""

import random
from pathlib import Path

from pyspark.sql.types import DoubleType, LongType

from tapewell.formats import (
    DECODED_SCHEMAS,
    NATURAL_KEYS,
    P4,
    P5,
    PRODUCTION,
    TAPE_FORMATS,
    WELLS,
    p5,
    wells,
)
from tapewell.formats.layout import Field, PackedDecimal, TapeFormat, ZonedDecimal
from tests.records import split_into_random_chunks, record, write_table

API_NUMBERS = [f"{number:08}" for number in range(100_001, 100_120)]
MONTHS = [f"{year}{month:02}" for year in (22, 23) for month in range(1, 13)]
VALID_DATES = ["19840229", "20000229", "18000101", "99991231"]
INVALID_DATES = [
    "00000000",
    "19000229",
    "17991231",
    "20241301",
    "20240431",
    "20240100",
    " 2024011",
    "+2020101",
    "",
]
BLANKS = ["", " ", "\t", "\x85", "\xa0 ", "\x1c", "\u2003"]

# (typical values, edge-case values) for each text column.
TEXTS = {
    "oil_code": (["O", "O", "O", "G"], ["o", "O ", " "]),
    "oil_gas_code": (["O", "O", "G"], ["o", "X", ""]),
    "district_code": (
        ["01", "04", "08"],
        ["99", "00", "8", "  ", "011", "1\n", "\xe91", "\U0001f6e21"],
    ),
    "lease_nbr": (
        ["000001", "000002", "00000A"],
        ["1", "      ", "0000011", "00001", "00000a", "|"],
    ),
    "rpt_cycle_key_yymm": (
        MONTHS,
        ["2300", "2313", "23 1", "2301\n", "", "+301", "0001", "\u0662301", "23011"],
    ),
    "corrected_report_flag": (["Y", "N"], ["y", " ", "YY"]),
    "filed_by_edi_flag": (["Y", "N", " "], ["", "  ", "n"]),
    "posting_year": (
        ["2023", "2024"],
        ["1899", "1900", "0000", "24", " 024", "20245", "9999"],
    ),
    "posting_month": (
        ["01", "02", "12"],
        ["13", "00", " 2", "2", "", "012", "1\t", "-1"],
    ),
    "posting_day": (["01", "29", "31"], ["00", "32", " 1", "1"]),
    "operator_number": (
        ["000001", "000002", "000003", "000004"],
        ["000000", "      ", "00000A", "12345", "00000\n"],
    ),
    "organization_name": (
        ["ACME", "Acme", "\xc9COLE  OIL", "Z" * 40],
        [*BLANKS, "\x85 A\tB \xa0", "\x00", "\u200b"],
    ),
    "mail_city": (["AUSTIN", " EL PASO"], BLANKS),
    "p5_status": (list("AIDS"), ["X", "H", "R", "Z", " ", "", "AA"]),
    "api_number": (
        API_NUMBERS,
        [
            "        ",
            "0010001",
            "001000011",
            "0010000a",
            "\xa0" * 8,
            "<null>",
            "00000000",
        ],
    ),
    "correct_api_number": (API_NUMBERS + ["00000000"] * 30, ["        ", "99999999"]),
    "field_district": (["00", "08"], BLANKS),
    "res_cnty_code": (["001", "003"], ["   ", ""]),
    "loc_county": (["001", "005", "007"], ["   ", ""]),
    "orig_compl_year": (
        ["1900", "1984", "1989", "2026"],
        ["0000", "0079", "1899", "2027", " 198", "+984", "00001990", " 000", "1990\n"],
    ),
    "total_depth": (
        ["00001", "00999", "05000", "40000"],
        [
            "00000",
            "    0",
            "40001",
            " 12 ",
            "\t12",
            "1 2",
            "1e3",
            "1.0",
            "-5",
            "",
            "9" * 9,
            "9" * 20,
            "0" * 20 + "7",
        ],
    ),
    "plug_flag": (["Y", "N"], ["y", " "]),
    "water_land_code": (list("LLLBOI"), ["l", " ", "", "?"]),
    "well_nbr": (
        ["   1  ", "1     ", "   2H ", "   3  "],
        ["      ", "\t1\t", "   2h "],
    ),
    "active_inactive_code": (["A", "I"], ["a", " "]),
    "effective_date": (
        ["19970101", "20220601", "20220602", "20230301", *VALID_DATES],
        INVALID_DATES,
    ),
    "code": (["01", "07"], ["A7", " 1", ""]),
    "name": (["SMITH A", "SMITH A", "Smith  A", " P\xc9REZ"], [*BLANKS, "01"]),
    "date_built": (VALID_DATES, INVALID_DATES),
    "date_inactive": (INVALID_DATES, VALID_DATES),
}
OTHER_TEXT = (["1", "A7"], ["", "\x00\n\x85", "\u20ac", "TOO LONG FOR MOST FIELDS"])
NUMBERS = (
    [0, 1, 7, 250, 1200, 90_000],
    [None, -1, -300, 999_999_999, -999_999_999, 404_040_404],
)
PACKED = [
    bytes.fromhex(nibbles)
    for nibbles in (
        "4040404040",
        "000000042B",
        "000000042F",
        "000000000D",
        "0000001E1C",
        "00000001DC",
        "FFFFFFFFFF",
    )
]
ZONED = [
    b"\x40" * 10,
    b"\xf0" * 9 + b"\xd0",
    b"\xf1" * 9 + b"\xb2",
    b"\xf1" * 8 + b"\xfe\xc1",
    b"\xff" * 10,
]
COORDINATES = {
    "latitude": (
        [31.0, 25.86, 36.5, 30.1234567],
        [None, 0.0, -0.0, 1e-7, 25.8, 36.6000001, -45.5, 999.9999999],
    ),
    "longitude": (
        [-101.25, -106.54, -93.53, -100.0],
        [None, 0.0, -0.0, -1e-7, -106.7, 100.0, -0.0005],
    ),
}
NULLABLE_COLUMNS = {
    "production_cycle": ("district_code", "lease_nbr"),
    "production_report": ("district_code", "lease_nbr", "rpt_cycle_key_yymm"),
    "wells_completion": ("api_number",),
    "wells_new_location": ("api_number",),
}
ROW_COUNTS = {
    "production_root": 25,
    "production_cycle": 700,
    "production_report": 700,
    "p4_root": 30,
    "p5_organizations": 6,
}


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    for name in NATURAL_KEYS:
        rows = [_random_row(rng, name) for _ in range(ROW_COUNTS.get(name, 200))]
        write_table(data_dir, name, rows + rng.sample(rows, len(rows) // 5))
    for tape_format in TAPE_FORMATS:
        write_table(data_dir, tape_format.tape_name, edge_case_tape(rng, tape_format))
    write_table(
        data_dir,
        "p4_history_tape",
        edge_case_tape(rng, P4, also_common=("02", "07") * 5),
    )
    write_table(
        data_dir, "production_files", split_into_random_chunks(_edge_case_files(rng))
    )


def _edge_case_files(rng: random.Random) -> dict[str, bytes]:
    names = ("", "a/b", "..", "\xe9\x00", "_hidden", "long" * 100)
    tapes = [
        edge_case_tape(rng, PRODUCTION, n_records) for n_records in (0, 1, 3, 8, 20, 50)
    ]
    return {
        name: b"".join(row["record"] for row in rows)
        for name, rows in zip(names, tapes)
    }


def edge_case_tape(
    rng: random.Random,
    tape_format: TapeFormat,
    n_records: int = 700,
    also_common: tuple = (),
) -> list[dict]:
    """Generate shuffled records with random segment keys. Ordinals start negative and have gaps."""
    common_keys = [
        *(segment.key for segment in tape_format.tables.values()),
        *also_common,
    ] * 3
    keys = [*tape_format.keys, *common_keys, "99", "1 ", "a ", "\x00\x00"]
    rows, ordinal = [], -(2**41)
    while len(rows) < n_records:
        key = rng.choice(keys)
        if key == tape_format.root_key and len(rows) < 30:
            continue
        data = _record(rng, tape_format, key)
        if rng.random() < 0.04:
            data = rng.choice(
                [b"", data[:1], data[:-1], data + b"\x40", data[:-1] + b"\x04"]
            )
        ordinal += rng.choice([1, 1, 1, 1, 2, 20_000, 2**36])
        rows.append({"ordinal": ordinal, "record": data})
    return rng.sample(rows, len(rows))


def _record(rng: random.Random, tape_format: TapeFormat, key: str) -> bytes:
    if key not in tape_format.keys:
        return key.encode("cp037") + rng.randbytes(tape_format.record_length - 2)
    extended_segments = {
        (P5, "A "): p5.ORGANIZATION_DETAILS,
        (WELLS, "01"): wells.RENUMBERED_WELL_BORE,
    }
    segment = extended_segments.get((tape_format, key), tape_format.segment(key))
    return record(
        tape_format,
        segment,
        **{field.name: _random_field_value(rng, field) for field in segment.fields},
    )


def _random_field_value(rng: random.Random, field: Field):
    if isinstance(field, PackedDecimal):
        return _choose_value(rng, (NUMBERS[0], [-5, *PACKED]))
    if isinstance(field, ZonedDecimal):
        return _choose_value(
            rng, (COORDINATES[field.name][0], [-3.5, 3.5, *ZONED]), odd_share=0.4
        )
    text = (
        _choose_value(rng, TEXTS.get(field.name, OTHER_TEXT))
        .encode("latin-1", "replace")
        .decode("latin-1")
    )
    return text[-field.width :]


def _random_row(rng: random.Random, table: str) -> dict:
    row = {}
    for field in DECODED_SCHEMAS[table]:
        if field.dataType == LongType():
            row[field.name] = _choose_value(rng, NUMBERS)
        elif field.dataType == DoubleType():
            row[field.name] = _choose_value(rng, COORDINATES[field.name], odd_share=0.6)
        elif field.name in NULLABLE_COLUMNS.get(table, ()) and rng.random() < 0.04:
            row[field.name] = None
        else:
            is_key = field.name in NATURAL_KEYS[table]
            row[field.name] = _choose_value(
                rng,
                TEXTS.get(field.name, OTHER_TEXT),
                odd_share=0.15 if is_key else 0.3,
            )
    if table == "wells_completion" and len(row["lease_nbr"]) == 6:
        row["lease_nbr"] = row["lease_nbr"][1:]
    return row


def _choose_value(
    rng: random.Random, choices: tuple[list, list], odd_share: float = 0.2
):
    typical_values, edge_cases = choices
    return rng.choice(edge_cases if rng.random() < odd_share else typical_values)
