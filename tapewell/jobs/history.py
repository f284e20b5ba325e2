"""Maintain a cumulative production history table, since each tape holds only the last 26 months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tapewell.formats import LEASE_KEY
from tapewell.operators.joins import salted_join
from tapewell.plans.analytics import OIL_PRODUCTION
from tapewell.sources.files import SharedPath
from tapewell.sources.scratch import stage_with_metrics
from tapewell.sources.tables import TableFolder

MERGE_KEY = (*LEASE_KEY, "report_month")
HISTORY_SCHEMA = StructType(
    [*OIL_PRODUCTION.schema, StructField("origin", StringType())]
)
_PENDING, _APPLIED = "pending\n", "applied\n"


class ProductionHistory:
    """Oil production history partitioned by month, with each row tagged with its `origin` at ingestion.

    A merge rewrites only the months present in its input. Partition overwrites are not atomic, so the new
    contents are written to a journal first. If a merge is interrupted, the next one replays the journal.
    Rows with a null `report_month` are dropped.
    """

    def __init__(self, folder: TableFolder, name: str = "production_history") -> None:
        self.folder = folder
        self.name = name
        self._journal = f"{name}_journal"
        self._journal_state = SharedPath(
            folder.spark, f"{folder.folder}/_{self._journal}.state"
        )

    def read(self) -> DataFrame:
        return self.folder.read(self.name, HISTORY_SCHEMA).select(HISTORY_SCHEMA.names)

    def start(self, oil_production: DataFrame, origin: str) -> None:
        """Initialize the history with the given rows, overwriting any existing history."""
        self._journal_state.write_text(_APPLIED)
        self._write(
            _to_history_rows(oil_production, origin), partition_overwrite="static"
        )

    def merge(self, oil_production: DataFrame, origin: str) -> None:
        """Upsert by lease and month: replace all stored rows for matching keys and insert the rest."""
        self.complete_stopped_merge()
        # Cycle keys encode at most 1,200 months, so collect them as literals to enable partition pruning.
        months = F.collect_set(F.col("report_month").cast("string"))
        updates_df, metrics = stage_with_metrics(
            _to_history_rows(oil_production, origin), "merge", months=months
        )
        affected_df = self.read().filter(
            F.col("report_month").isin(
                [F.lit(m).cast("date") for m in metrics["months"]]
            )
        )
        unchanged_df = salted_join(
            affected_df,
            updates_df.select(*MERGE_KEY).distinct(),
            MERGE_KEY,
            "left_anti",
        )
        self.folder.replace(self._journal, updates_df.unionByName(unchanged_df))
        self._journal_state.write_text(_PENDING)
        self.complete_stopped_merge()

    def complete_stopped_merge(self) -> None:
        """Apply the journal if it is pending. This is idempotent."""
        if self._journal_state.read_text() == _PENDING:
            self._write(
                self.folder.read(self._journal, HISTORY_SCHEMA),
                partition_overwrite="dynamic",
            )
            self._journal_state.write_text(_APPLIED)

    def _write(self, df: DataFrame, partition_overwrite: str) -> None:
        # Rebalance so that a small month is written as one file and a large month is split across tasks.
        writer = df.hint("rebalance", "report_month").write.option(
            "partitionOverwriteMode", partition_overwrite
        )
        writer.parquet(
            self.folder.path(self.name), mode="overwrite", partitionBy="report_month"
        )


def _to_history_rows(oil_production: DataFrame, origin: str) -> DataFrame:
    valid_df = oil_production.dropna(subset=["report_month"])
    return valid_df.withColumn("origin", F.lit(origin)).select(HISTORY_SCHEMA.names)
