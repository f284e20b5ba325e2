"""End-to-end refreshes, from the tapes to the warehouse."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewell.jobs import refresh, resumable
from tapewell.operators.relational import literal_table, union_all
from tapewell.plans.analytics import (
    LEASE_OPERATORS,
    OIL_PRODUCTION,
    OIL_WELLS,
    AnalyticsTable,
)
from tapewell.plans.districts import DISTRICT_TABLE
from tapewell.queries.workspace import open_site


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four tapes, publish tables and views, and return the row count read back from each output."""
    written = refresh.full_refresh(open_site(spark, data_dir, output_dir)).written
    return union_all(
        _summary(spark, "output_name", name, written.get(name))
        for name in refresh.FULL_REFRESH_OUTPUTS
    )


def refresh_after_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the data refresh after its load steps, resume it, and return control totals for each table."""
    context = open_site(spark, data_dir, output_dir)
    run_id = uuid.uuid4().hex
    resumable.refresh_data(
        context, run_id, only=[step.name for step in resumable.LOAD_STEPS]
    )
    outcomes = resumable.refresh_data(context, run_id)
    for outcome in outcomes.values():
        if outcome.status is resumable.Status.CRASHED:
            raise outcome.error

    control_totals = {
        OIL_PRODUCTION.name: F.sum("oil_production_bbl"),
        LEASE_OPERATORS.name: F.count("organization_name"),
        OIL_WELLS.name: F.sum("total_depth_ft"),
        DISTRICT_TABLE: F.lit(0).cast("bigint"),
    }
    return union_all(
        _summary(
            spark,
            "table_name",
            name,
            context.warehouse.read(name) if outcomes[name].is_finished else None,
            control_total=F.coalesce(total, F.lit(0)),
        )
        for name, total in control_totals.items()
    )


def refresh_oil_production(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse's monthly oil table from the production tape, validating both stages."""
    return _refresh_table(OIL_PRODUCTION, spark, data_dir, output_dir)


def refresh_lease_operators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse's oil lease operators table from the P-4 and P-5 tapes."""
    return _refresh_table(LEASE_OPERATORS, spark, data_dir, output_dir)


def refresh_wells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse's cleaned oil wells table from the well bore tape."""
    return _refresh_table(OIL_WELLS, spark, data_dir, output_dir)


def _refresh_table(
    table: AnalyticsTable, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Refresh and return the warehouse table, or return the unwritten rows if a hard check failed."""
    return refresh.refresh_tables(open_site(spark, data_dir, output_dir), [table]).rows(
        table.name
    )


def _summary(
    spark: SparkSession, label: str, name: str, rows: DataFrame | None, **totals: Column
) -> DataFrame:
    """Return a one-row summary of an output. If it was not written, `rows` is None and the metrics are null."""
    metrics = {"row_count": F.count("*"), **totals}
    if rows is None:
        unwritten_summary = literal_table(
            spark, [(name, False)], f"{label} string, written boolean"
        )
        return unwritten_summary.withColumns(
            {column: F.lit(None).cast("bigint") for column in metrics}
        )
    agg_exprs = [metric.alias(column) for column, metric in metrics.items()]
    return rows.agg(F.lit(name).alias(label), F.lit(True).alias("written"), *agg_exprs)
