"""Builders for synthetic tape records and table rows, in plain Python to stay independent of the codecs."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tapewell.formats import P4, P5, PRODUCTION, WELLS, wells
from tapewell.formats.layout import PackedDecimal, Segment, TapeFormat, Text
from tapewell.plans.analytics import ANALYTICS_TABLES
from tapewell.sources.tables import FIXED_SCHEMAS

SCHEMAS = FIXED_SCHEMAS | {table.name: table.schema for table in ANALYTICS_TABLES}

# Defaults that pass every validation check, used for fields that a test does not set.
VALID_DEFAULTS = {
    "oil_code": "O",
    "oil_gas_code": "O",
    "district_code": "08",
    "lease_nbr": "000042",
    "lease_id": "08-000042",
    "rpt_cycle_key_yymm": "2401",
    "corrected_report_flag": "N",
    "filed_by_edi_flag": "Y",
    "posting_year": "2024",
    "posting_month": "02",
    "posting_day": "15",
    "operator_number": "100200",
    "organization_name": "EXAMPLE OIL",
    "p5_status": "A",
    "effective_date": "20010203",
    "code": "01",
    "api_number": "00100001",
    "field_district": "08",
    "res_cnty_code": "001",
    "orig_compl_year": "1984",
    "total_depth": "05000",
    "plug_flag": "N",
    "water_land_code": "L",
    "well_nbr": "   1  ",
    "active_inactive_code": "A",
    "loc_county": "003",
    "latitude": 31.5,
    "longitude": -101.25,
}


def record(tape_format: TapeFormat, segment: Segment | str, **overrides) -> bytes:
    """Build a complete fixed-length record. Values passed as bytes are written without encoding."""
    if isinstance(segment, str):
        segment = (
            tape_format.segment(segment)
            if segment in tape_format.keys
            else Segment(segment, "unknown")
        )
    data = bytearray(segment.key.ljust(tape_format.record_length).encode("cp037"))
    for field in segment.fields:
        value = overrides.pop(
            field.name,
            VALID_DEFAULTS.get(field.name, "" if isinstance(field, Text) else 0),
        )
        if isinstance(value, bytes):
            encoded = value
        elif isinstance(field, Text):
            encoded = f"{value:{field.width}.{field.width}}".encode("cp037")
        elif isinstance(field, PackedDecimal):
            encoded = bytes.fromhex(f"{abs(value):09}{'CD'[value < 0]}")
        else:
            unscaled_value = round(value * 10**field.scale) * (
                -1 if field.negated else 1
            )
            *leading_digits, last_digit = f"{abs(unscaled_value):010}"
            encoded = "".join(leading_digits).encode("cp037") + bytes.fromhex(
                "CD"[unscaled_value < 0] + last_digit
            )
        assert len(encoded) == field.width
        data[field.start : field.end] = encoded
    assert not overrides, f"no such fields: {overrides}"
    return bytes(data)


def lease_record(lease_number: str = "000042", **overrides) -> bytes:
    return record(PRODUCTION, "01", lease_nbr=lease_number, **overrides)


def cycle_record(yymm: str = "2401", **overrides) -> bytes:
    return record(PRODUCTION, "02", rpt_cycle_key_yymm=yymm, **overrides)


def report(oil_bbl: int | bytes = 100, **overrides) -> bytes:
    return record(PRODUCTION, "03", oil_production_bbl=oil_bbl, **overrides)


def well_bore_record(api_number: str = "00100001", **overrides) -> bytes:
    return record(WELLS, wells.RENUMBERED_WELL_BORE, api_number=api_number, **overrides)


def make_valid_tapes() -> dict[str, list[bytes]]:
    """Build four tapes that pass every validation check and describe one overproduced lease with one well."""
    return {
        "production_tape": [
            lease_record(),
            cycle_record(present_oil_status_bbl=5),
            report(),
            record(PRODUCTION, "07"),
        ],
        "p4_tape": [record(P4, "01"), record(P4, "02")],
        "p5_tape": [record(P5, "A "), record(P5, "K ")],
        "wells_tape": [
            well_bore_record(),
            record(WELLS, "02", lease_nbr="00042"),
            record(WELLS, "13"),
        ],
    }


def to_ordinal_rows(records: Iterable[bytes]) -> list[dict]:
    return [
        {"ordinal": ordinal, "record": data} for ordinal, data in enumerate(records)
    ]


def split_into_random_chunks(files: Mapping[str, bytes]) -> list[dict]:
    """Split the files at random offsets and interleave the resulting chunks, some of which are empty."""
    rng, chunks = random.Random(0), []
    for file_name, data in files.items():
        offsets = sorted(rng.choices(range(len(data) + 1), k=len(data) // 80))
        chunks += [
            (start, len(data[start:end]), file_name)
            for start, end in zip([0, 0, *offsets], [0, *offsets, None])
        ]
    return [
        {
            "ordinal": 9001 * i,
            "file_name": file_name,
            "chunk": files[file_name][start : start + size],
        }
        for i, (start, size, file_name) in enumerate(sorted(chunks))
    ]


def tape(spark: SparkSession, records: Iterable[bytes]) -> DataFrame:
    return table(spark, "production_tape", *to_ordinal_rows(records))


def table(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame for the named table, using valid defaults for columns that `rows` omit."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def table_from_tuples(
    spark: SparkSession, table_name: str, columns: str, *rows: Iterable
) -> DataFrame:
    """Like `table`, but each row lists its values for `columns`. A string row supplies one character per column."""
    return table(
        spark,
        table_name,
        *[dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def write_table(directory: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows), directory / f"{table_name}.parquet"
    )


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table_name])
    defaults = {}
    for field in schema:
        if pa.types.is_string(field.type) or pa.types.is_floating(field.type):
            defaults[field.name] = VALID_DEFAULTS.get(field.name, "1")
        elif pa.types.is_int64(field.type):
            defaults[field.name] = 0
    if table_name == "wells_completion":
        defaults["lease_nbr"] = "00042"
    return pa.Table.from_pylist([defaults | dict(row) for row in rows], schema)
