"""The four tape formats, and the schemas and keys of the tables decoded from them."""

from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tapewell.formats.p4 import P4
from tapewell.formats.p5 import P5
from tapewell.formats.production import PRODUCTION
from tapewell.formats.wells import WELLS

TAPE_FORMATS = (PRODUCTION, P4, P5, WELLS)

# Raw tape schema. Ordinals are unique and increase in tape order, but may have gaps and start at any value.
TAPE_SCHEMA = StructType(
    [StructField("ordinal", LongType()), StructField("record", BinaryType())]
)

# Additional sources: a P-4 tape with filing and name histories, and flat production files split into chunks.
P4_HISTORY_TAPE = "p4_history_tape"
PRODUCTION_FILES = "production_files"
CHUNK_SCHEMA = StructType(
    [
        StructField("ordinal", LongType()),
        StructField("file_name", StringType()),
        StructField("chunk", BinaryType()),
    ]
)

DECODED_SCHEMAS = {
    table: tape_format.schema(segment)
    for tape_format in TAPE_FORMATS
    for table, segment in tape_format.tables.items()
}

LEASE_KEY = ("district_code", "lease_nbr")
CYCLE_KEY = (*LEASE_KEY, "rpt_cycle_key_yymm")

# Natural key of each main decoded table. The source tapes do not enforce uniqueness.
NATURAL_KEYS = {
    "production_root": LEASE_KEY,
    "production_cycle": CYCLE_KEY,
    "production_report": CYCLE_KEY,
    "p4_root": ("oil_gas_code", *LEASE_KEY),
    "p5_organizations": ("operator_number",),
    "wells_root": ("api_number",),
    "wells_completion": ("api_number",),
    "wells_new_location": ("api_number",),
}
