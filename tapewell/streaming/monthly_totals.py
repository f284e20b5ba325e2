"""Oil production totals by month and district, updated incrementally as reports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewell.formats import CYCLE_KEY
from tapewell.functions.dates import cycle_month
from tapewell.operators.joins import salted_join
from tapewell.plans.districts import district_name
from tapewell.sources.tables import TableFolder
from tapewell.streaming.arrivals import start
from tapewell.streaming.carry import BatchStateStore
from tapewell.streaming.live_table import LiveTable

TOTALS_TABLE = "monthly_totals"
_GROUP_COLUMNS = ("report_month", "district_code")
_TOTAL_COLUMN = "total_oil_production_bbl"


def total_reports(
    reports: DataFrame,
    production_cycle: DataFrame,
    store: TableFolder,
    checkpoint: str,
    **trigger
) -> StreamingQuery:
    """Overwrite the live table `TOTALS_TABLE` after each batch to match the view over all reports received so far.

    Reports can arrive months late, so no watermark is used. Running totals are kept in a
    `BatchStateStore` rather than in streaming state, because only a batch plan can pre-aggregate the
    reports before joining them to their cycles and salt hot keys in that join.
    """
    state_store = BatchStateStore(checkpoint)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        cycle_totals_df = batch_df.groupBy(*CYCLE_KEY).agg(
            F.sum("oil_production_bbl").alias(_TOTAL_COLUMN)
        )
        joined_df = salted_join(
            production_cycle.select(*CYCLE_KEY), cycle_totals_df, CYCLE_KEY
        )
        increment_df = joined_df.withColumn(
            "report_month", cycle_month(F.col("rpt_cycle_key_yymm"))
        ).select(*_GROUP_COLUMNS, _TOTAL_COLUMN)
        totals_df = (
            state_store.add_to(increment_df, batch_id)
            .groupBy(*_GROUP_COLUMNS)
            .agg(F.sum(_TOTAL_COLUMN).alias(_TOTAL_COLUMN))
        )
        totals_df = state_store.hand_on(totals_df, batch_id)
        LiveTable(store, TOTALS_TABLE).replace(
            totals_df.select(
                *_GROUP_COLUMNS, district_name().alias("district_name"), _TOTAL_COLUMN
            )
        )

    return start(reports.writeStream, update_totals, checkpoint, **trigger)
