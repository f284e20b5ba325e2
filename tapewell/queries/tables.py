"""Build analytics tables from the decoded tables and publish them to the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.formats import P4_HISTORY_TAPE
from tapewell.jobs.builds import build_table
from tapewell.jobs.history import ProductionHistory
from tapewell.jobs.publishing import publish_districts, publish_tables
from tapewell.jobs.star import publish_star_schema
from tapewell.plans.analytics import (
    ANALYTICS_TABLES,
    LEASE_OPERATORS,
    OIL_PRODUCTION,
    OIL_WELLS,
    AnalyticsTable,
)
from tapewell.plans.districts import DISTRICT_TABLE, district_usage
from tapewell.plans.lease_history import lease_names
from tapewell.plans.profiles import missing_values_by_table
from tapewell.plans.star_schema import integrity_report
from tapewell.queries.workspace import (
    build_from_decoded_tables,
    build_from_tapes,
    open_site,
)
from tapewell.sources.tables import TableFolder, read_table


def build_oil_production(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the oil production table: reported volumes, allowable and overproduction per lease-month."""
    return _build(OIL_PRODUCTION, spark, data_dir, output_dir)


def build_lease_operators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the lease operators table: one operator per oil lease, with its name and status."""
    return _build(LEASE_OPERATORS, spark, data_dir, output_dir)


def build_wells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wells table: one lease and location per oil well, with cleaned year, depth and coordinates."""
    return _build(OIL_WELLS, spark, data_dir, output_dir)


def build_lease_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the lease names table with each oil lease's original name, current name and rename count."""
    names = lease_names(read_table(spark, data_dir, P4_HISTORY_TAPE))
    return open_site(spark, data_dir, output_dir).store.replace("lease_names", names)


def district_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the district lookup table and count the lease records for each code."""
    warehouse = open_site(spark, data_dir, output_dir).warehouse
    publish_districts(warehouse)
    return district_usage(
        warehouse.read(DISTRICT_TABLE), read_table(spark, data_dir, "production_root")
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and load the analytics tables without validation; return each loaded column's non-null count."""
    context = open_site(spark, data_dir, output_dir)
    tables = {
        table.name: build_from_decoded_tables(table, spark, data_dir)
        for table in ANALYTICS_TABLES
    }
    publish_tables(tables, context.exports, context.warehouse)
    non_null_count = (F.col("row_count") - F.col("null_count")).alias("filled_count")
    profile = missing_values_by_table(
        {name: context.warehouse.read(name) for name in tables}
    )
    return profile.select("table_name", "column_name", "row_count", non_null_count)


def warehouse_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the production fact table and five dimensions; count each table's rows and key violations."""
    warehouse = open_site(spark, data_dir, output_dir).warehouse
    return integrity_report(
        publish_star_schema(TableFolder(spark, data_dir), warehouse)
    )


def production_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the history from the decoded tables and upsert the tape, retaining months no longer on the tape."""
    history = ProductionHistory(open_site(spark, data_dir, output_dir).store)
    history.start(
        build_from_decoded_tables(OIL_PRODUCTION, spark, data_dir), origin="earlier"
    )
    history.merge(build_from_tapes(OIL_PRODUCTION, spark, data_dir), origin="later")
    return history.read()


def _build(
    table: AnalyticsTable, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Build and validate the table, and store it if it passes. Return its rows either way."""
    store = open_site(spark, data_dir, output_dir).store
    return build_table(table, TableFolder(spark, data_dir), store).tables[table.name]
