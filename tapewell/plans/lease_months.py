"""Production pre-aggregated to one row per lease and cycle, for use in downstream aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.formats import CYCLE_KEY, LEASE_KEY
from tapewell.functions.dates import cycle_month
from tapewell.operators.relational import union_all


def lease_months(
    production_report: DataFrame, production_cycle: DataFrame
) -> DataFrame:
    """Return the oil production table aggregated to one row per lease and cycle key.

    `oil_production_bbl` and `casinghead_gas_mcf` are sums, while `largest_report_bbl` and
    `present_oil_status_bbl` are maximums. A key with m reports and n cycles fans out to m * n rows in that
    table. Here the sums are multiplied by n instead, so the cost stays linear even with duplicate keys.
    """
    reported_cycles = cycle_summaries(production_report, production_cycle).filter(
        F.col("reports") > 0
    )
    return reported_cycles.select(
        *LEASE_KEY,
        cycle_month(F.col("rpt_cycle_key_yymm")).alias("report_month"),
        (F.col("oil_production_bbl") * F.col("cycles")).alias("oil_production_bbl"),
        (F.col("casinghead_gas_mcf") * F.col("cycles")).alias("casinghead_gas_mcf"),
        "largest_report_bbl",
        "present_oil_status_bbl",
    )


def cycle_summaries(
    production_report: DataFrame, production_cycle: DataFrame
) -> DataFrame:
    """Aggregate reports and cycles by lease and cycle key, dropping keys that have no cycle record."""
    reports = production_report.select(
        *CYCLE_KEY, "oil_production_bbl", "casinghead_gas_mcf"
    )
    cycles = production_cycle.select(
        *CYCLE_KEY, "oil_allowable_cycle_bbls", "present_oil_status_bbl"
    )
    return (
        union_all(
            [
                reports.withColumn("is_report", F.lit(True)),
                cycles.withColumn("is_report", F.lit(False)),
            ]
        )
        .dropna(subset=CYCLE_KEY)
        .groupBy(*CYCLE_KEY)
        .agg(
            F.count_if("is_report").alias("reports"),
            F.count_if(~F.col("is_report")).alias("cycles"),
            F.sum("oil_production_bbl").alias("oil_production_bbl"),
            F.sum("casinghead_gas_mcf").alias("casinghead_gas_mcf"),
            F.max("oil_production_bbl").alias("largest_report_bbl"),
            F.max("oil_allowable_cycle_bbls").alias("oil_allowable_cycle_bbls"),
            F.max("present_oil_status_bbl").alias("present_oil_status_bbl"),
        )
        .filter(F.col("cycles") > 0)
    )
