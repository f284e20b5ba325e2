"""Dashboard views, computed from the decoded tables or published to the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.jobs import publishing
from tapewell.operators.relational import union_all
from tapewell.plans.analytics import (
    ANALYTICS_TABLES,
    OIL_PRODUCTION,
    OIL_WELLS,
    AnalyticsTable,
)
from tapewell.plans.views import (
    TOTAL_BY_LEASE,
    TOTAL_BY_MONTH_AND_DISTRICT,
    VIEWS,
    VIOLATIONS,
    WELL_DETAILS,
)
from tapewell.queries.workspace import (
    build_from_decoded_tables,
    build_from_tapes,
    load_deduplicated_operators,
    load_lease_months,
    open_site,
)
from tapewell.session import run_concurrently


def view_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overproduced lease-months, most severe first, with operator, location and share of allowable used."""
    return VIOLATIONS.over(
        oil_production=build_from_decoded_tables(OIL_PRODUCTION, spark, data_dir),
        **_lookups(spark, data_dir)
    )


def view_total_by_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total oil production per lease, with its operator, district and county."""
    return TOTAL_BY_LEASE.over(
        oil_production=load_lease_months(spark, data_dir), **_lookups(spark, data_dir)
    )


def view_total_by_month_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total oil production by month and district."""
    return TOTAL_BY_MONTH_AND_DISTRICT.over(
        oil_production=load_lease_months(spark, data_dir)
    )


def view_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every oil well with its operator, district, county and coordinates."""
    return WELL_DETAILS.over(**_lookups(spark, data_dir))


def publish_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write analytics tables from the tapes without validation, publish the four views, and count each view's rows."""
    warehouse = open_site(spark, data_dir, output_dir).warehouse

    def build_and_store(table: AnalyticsTable) -> None:
        warehouse.replace_table(table.name, build_from_tapes(table, spark, data_dir))

    run_concurrently(spark, build_and_store, ANALYTICS_TABLES)
    publishing.publish_districts(warehouse)
    publishing.publish_views(warehouse)
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("view_name"),
            F.lit(view.source_table).alias("source_table"),
            F.count("*").alias("row_count"),
        )
        for name, view in VIEWS.items()
    )


def _lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "lease_operators": load_deduplicated_operators(spark, data_dir),
        "wells": build_from_decoded_tables(OIL_WELLS, spark, data_dir),
    }
