"""Static lookup from stored district codes to public IDs and names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.formats.codes import DISTRICT_CODES, DISTRICTS
from tapewell.functions.lookups import look_up
from tapewell.operators.relational import literal_table

DISTRICT_TABLE = "rrc_districts"


def districts(spark: SparkSession) -> DataFrame:
    """Return the 14-row district lookup table, ordered by code."""
    return literal_table(
        spark,
        DISTRICTS,
        "district_code string, rrc_district_id string, district_name string",
    )


def district_id(district_code: Column | str = "district_code") -> Column:
    """Map a stored district code to its public ID (e.g. '08' to '7B'), or null if the code is unknown."""
    return look_up({code: public_id for code, public_id, _ in DISTRICTS}, district_code)


def district_name(district_code: Column | str = "district_code") -> Column:
    """Map a stored district code to its name, or null if the code is unknown."""
    return look_up({code: name for code, _, name in DISTRICTS}, district_code)


def district_usage(district_lookup: DataFrame, production_root: DataFrame) -> DataFrame:
    """Return the district lookup with the number of lease records for each code."""
    valid_roots = production_root.filter(F.col("district_code").isin(*DISTRICT_CODES))
    counts = valid_roots.groupBy("district_code").agg(F.count("*").alias("root_count"))
    return (
        district_lookup.join(F.broadcast(counts), "district_code", "left")
        .fillna(0)
        .orderBy("district_code")
    )
