"""Monthly production reports. `lease_months` is the output of `plans.lease_months.lease_months`.

Cycle keys can represent only 1,200 months, so monthly windows partitioned by lease or county are always small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewell.formats import LEASE_KEY, codes
from tapewell.functions.dates import cycle_month, date_from_parts, month_index
from tapewell.functions.identifiers import county_fips, lease_id
from tapewell.operators.joins import splittable_join
from tapewell.plans.lease_months import cycle_summaries
from tapewell.plans.leases import lease_counties, operator_per_lease
from tapewell.sources.scratch import stage_with_metrics

EARLIEST_POSTING_YEAR = 1900
UNKNOWN_COUNTY = "unknown"


def top_operators_by_district(
    lease_months: DataFrame, lease_operators: DataFrame, places: int = 10
) -> DataFrame:
    """Return each district's top oil producers and their share of its total, which includes leases with no operator.

    Spark keeps only the top `places` rows per district in each task before the ranking shuffle.
    """
    lease_totals = lease_months.groupBy(*LEASE_KEY).agg(
        F.sum("oil_production_bbl").alias("oil_bbl")
    )
    lease_totals = lease_totals.withColumn("lease_id", lease_id())
    leases_with_operator = lease_totals.join(
        operator_per_lease(lease_operators), "lease_id", "left"
    )
    operator_totals = leases_with_operator.groupBy(
        "district_code", "operator_number", "organization_name"
    ).agg(
        F.count("*").alias("lease_count"),
        F.coalesce(F.sum("oil_bbl"), F.lit(0)).alias("total_oil_bbl"),
    )
    district_totals = operator_totals.groupBy("district_code").agg(
        F.sum("total_oil_bbl").alias("district_oil_bbl")
    )
    rank_window = Window.partitionBy("district_code").orderBy(
        F.isnull("operator_number"), F.desc("total_oil_bbl"), "operator_number"
    )
    top_operators = operator_totals.withColumn(
        "operator_rank", F.row_number().over(rank_window)
    ).filter(F.col("operator_rank") <= places)
    return (
        top_operators.dropna(subset=["operator_number"])
        .join(district_totals, "district_code")
        .select(
            "district_code",
            "operator_rank",
            "operator_number",
            "organization_name",
            "lease_count",
            "total_oil_bbl",
            F.try_divide("total_oil_bbl", "district_oil_bbl").alias("district_share"),
        )
    )


def county_monthly_production(lease_months: DataFrame, wells: DataFrame) -> DataFrame:
    """Aggregate oil and gas by county and month, with the change in oil from the previous calendar month."""
    production_with_county = splittable_join(
        _filter_valid_months(lease_months), lease_counties(wells), ["lease_id"], "left"
    )
    county = F.coalesce(county_fips(), F.lit(UNKNOWN_COUNTY)).alias("county_fips")
    totals = production_with_county.groupBy(county, "report_month").agg(
        F.count_distinct("lease_id").alias("lease_count"),
        F.coalesce(F.sum("oil_production_bbl"), F.lit(0)).alias("oil_bbl"),
        F.coalesce(F.sum("casinghead_gas_mcf"), F.lit(0)).alias("gas_mcf"),
    )
    prev_month_window = (
        Window.partitionBy("county_fips")
        .orderBy(month_index(F.col("report_month")))
        .rangeBetween(-1, -1)
    )
    return totals.withColumn(
        "oil_change_bbl", F.col("oil_bbl") - F.sum("oil_bbl").over(prev_month_window)
    )


def overproduction_streaks(
    lease_months: DataFrame, lease_operators: DataFrame
) -> DataFrame:
    """Return each streak of consecutive calendar months in which a lease was overproduced, with its operator."""
    month = month_index(F.col("report_month"))
    # Gaps and islands: the month index minus its rank is constant within a streak of consecutive months.
    streak_id = month - F.dense_rank().over(
        Window.partitionBy("lease_id").orderBy("report_month")
    )
    streaks = (
        _filter_valid_months(lease_months)
        .filter(F.col("present_oil_status_bbl") > 0)
        .withColumn("run", streak_id)
        .groupBy("lease_id", "run")
        .agg(
            F.min("report_month").alias("first_month"),
            F.max("report_month").alias("last_month"),
            (F.max(month) - F.min(month) + 1).cast("bigint").alias("month_count"),
            F.max("present_oil_status_bbl").alias("peak_overproduction_bbl"),
        )
    )
    return streaks.drop("run").join(
        operator_per_lease(lease_operators), "lease_id", "left"
    )


def unreported_cycles(
    production_report: DataFrame, production_cycle: DataFrame
) -> DataFrame:
    """Summarize each lease's cycles that have no report, including their total allowable."""
    unreported_df = cycle_summaries(production_report, production_cycle).filter(
        F.col("reports") == 0
    )
    return unreported_df.groupBy(*LEASE_KEY).agg(
        F.count("*").alias("cycle_count"),
        F.min("rpt_cycle_key_yymm").alias("first_cycle_key"),
        F.max("rpt_cycle_key_yymm").alias("last_cycle_key"),
        F.coalesce(F.sum("oil_allowable_cycle_bbls"), F.lit(0)).alias("allowable_bbl"),
    )


def posting_lag(production_report: DataFrame) -> DataFrame:
    """Summarize each month's posting lag in days after month end, with counts of corrected and EDI reports."""
    # Month and posting date combinations have low cardinality, so aggregate before parsing the dates.
    posting_cols = [
        F.col(name) for name in ("posting_year", "posting_month", "posting_day")
    ]
    daily_counts = production_report.groupBy("rpt_cycle_key_yymm", *posting_cols).agg(
        F.count("*").alias("reports"),
        F.count_if(F.col("corrected_report_flag") == codes.YES).alias("corrected"),
        F.count_if(F.col("filed_by_edi_flag") == codes.YES).alias("by_edi"),
    )
    daily_counts = daily_counts.withColumn(
        "report_month", cycle_month(F.col("rpt_cycle_key_yymm"))
    ).dropna(subset=["report_month"])
    posting_date = date_from_parts(*posting_cols, EARLIEST_POSTING_YEAR)
    daily_counts = daily_counts.withColumn(
        "lag", F.datediff(posting_date, F.last_day("report_month"))
    )
    dated_count = F.sum(F.when(F.isnotnull("lag"), F.col("reports")).otherwise(0))
    return daily_counts.groupBy("report_month").agg(
        F.sum("reports").alias("report_count"),
        F.sum("corrected").alias("corrected_count"),
        F.sum("by_edi").alias("edi_count"),
        dated_count.alias("dated_count"),
        F.try_divide(F.sum(F.col("lag") * F.col("reports")), dated_count).alias(
            "mean_lag_days"
        ),
        F.max("lag").alias("max_lag_days"),
    )


def idle_wells_by_operator(
    lease_months: DataFrame,
    wells: DataFrame,
    lease_operators: DataFrame,
    lookback_months: int = 12,
) -> DataFrame:
    """Count each operator's unplugged wells, and those on leases with no oil in the last `lookback_months` of data."""
    month = month_index(F.col("report_month"))
    leases = (
        _filter_valid_months(lease_months)
        .groupBy("lease_id")
        .agg(
            F.max(month).alias("last_report"),
            F.max(F.when(F.col("largest_report_bbl") > 0, month)).alias("last_oil"),
        )
    )
    leases, metrics = stage_with_metrics(leases, "leases", latest=F.max("last_report"))
    producing_leases = leases.filter(
        F.col("last_oil") + lookback_months > metrics["latest"]
    )

    # Each well belongs to one lease, so distinct well counts are additive across leases.
    unplugged_wells = wells.filter(~F.col("is_plugged"))
    well_counts = unplugged_wells.groupBy("lease_id").agg(
        F.count_distinct("api_number").alias("wells")
    )
    is_idle = F.isnull("last_oil")
    return (
        well_counts.join(operator_per_lease(lease_operators), "lease_id")
        .join(producing_leases, "lease_id", "left")
        .groupBy("operator_number", "organization_name")
        .agg(
            F.sum("wells").alias("unplugged_wells"),
            F.sum(F.when(is_idle, F.col("wells")).otherwise(0)).alias("idle_wells"),
            F.count_if(is_idle).alias("idle_leases"),
        )
    )


def decline_fit(lease_months: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit an exponential decline curve per lease and forecast the month after its last producing month.

    The curve is a log-linear least-squares fit to the lease's positive volumes. It only needs running
    moments, so a lease's monthly rows never have to be collected in memory.
    """
    x = month_index(F.col("report_month"))
    y = F.log("largest_report_bbl")
    slope = F.regr_slope(y, x)
    return (
        _filter_valid_months(lease_months)
        .filter(F.col("largest_report_bbl") > 0)
        .groupBy(*LEASE_KEY)
        .agg(
            F.count("*").alias("month_count"),
            F.max("report_month").alias("last_month"),
            F.exp(slope).alias("monthly_factor"),
            F.exp(F.avg(y) + slope * (F.max(x) + 1 - F.avg(x))).alias("forecast_bbl"),
        )
        .filter(F.col("month_count") >= min_months)
    )


def revisions(earlier_months: DataFrame, later_months: DataFrame) -> DataFrame:
    """Return the lease-months present in both extracts whose oil or gas volumes differ."""
    join_key = [*LEASE_KEY, "report_month"]

    def select_volumes(lease_months: DataFrame, prefix: str) -> DataFrame:
        oil = F.col("oil_production_bbl")
        gas = F.col("casinghead_gas_mcf")
        return lease_months.select(
            *join_key, oil.alias(f"{prefix}_oil_bbl"), gas.alias(f"{prefix}_gas_mcf")
        )

    joined_df = select_volumes(earlier_months, "earlier").join(
        select_volumes(later_months, "later"), join_key
    )
    is_unchanged = F.equal_null("earlier_oil_bbl", "later_oil_bbl") & F.equal_null(
        "earlier_gas_mcf", "later_gas_mcf"
    )
    return joined_df.filter(~is_unchanged).withColumn(
        "oil_change_bbl", F.col("later_oil_bbl") - F.col("earlier_oil_bbl")
    )


def _filter_valid_months(lease_months: DataFrame) -> DataFrame:
    """Keep rows whose cycle key is a valid month and add `lease_id`."""
    return lease_months.dropna(subset=["report_month"]).withColumn(
        "lease_id", lease_id()
    )
