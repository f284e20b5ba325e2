"""A small state table persisted between micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapewell.sources.tables import TableFolder


@dataclass(frozen=True)
class BatchStateStore:
    """State for `foreachBatch`, stored in the stream's checkpoint directory.

    On restart, Spark replays at most the last batch. Batches alternate between two slots, so a
    replayed batch finds the previous batch's state intact and storage stays bounded.
    """

    checkpoint: str

    def add_to(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union `df` with the previous batch's state, which must have the same columns."""
        if batch_id == 0:
            return df
        return df.unionByName(self._slots(df).read(_slot(batch_id - 1), df.schema))

    def hand_on(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save `df` as the state for the next batch and read it back."""
        return self._slots(df).replace(_slot(batch_id), df)

    def _slots(self, df: DataFrame) -> TableFolder:
        return TableFolder(df.sparkSession, f"{self.checkpoint}/carry")


def _slot(batch_id: int) -> str:
    return "odd" if batch_id % 2 else "even"
