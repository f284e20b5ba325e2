"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tapewell.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Sets the fallback directory in local mode when no checkpoint directory is configured. Ignored on a cluster.
LOCAL_SCRATCH_VARIABLE = "TAPEWELL_LOCAL_SCRATCH"

_SCOPED_FOLDERS: ContextVar[list[SharedPath]] = ContextVar("scratch folders")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory accessible to all executors and return its path.

    It is deleted when the innermost `scratch_scope` exits, or on application exit if no scope is active.
    """
    path = f"{_shared_root(spark).rstrip('/')}/tapewell-{label}-{uuid.uuid4().hex}"
    scratch_dir = SharedPath(spark, path)
    scratch_dir.make_temporary_folder()
    _SCOPED_FOLDERS.get([]).append(scratch_dir)
    return path


@contextmanager
def scratch_scope() -> Iterator[Callable[[], None]]:
    """Delete the scratch directories created within this context on exit.

    Call the yielded function to retain them if DataFrames that depend on them must outlive the context.
    """
    scope_dirs = []
    parent_scope_dirs = _SCOPED_FOLDERS.get([])

    def move_to_parent_scope() -> None:
        parent_scope_dirs.extend(scope_dirs)
        scope_dirs.clear()

    token = _SCOPED_FOLDERS.set(scope_dirs)
    try:
        yield move_to_parent_scope
    finally:
        _SCOPED_FOLDERS.reset(token)
        for scratch_dir in scope_dirs:
            scratch_dir.remove()


def stage(rows: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a scratch table and read it back.

    This truncates lineage like `checkpoint()`, but also allows column pruning downstream and gives
    Spark size statistics for the table.
    """
    return stage_result(rows.sparkSession, lambda: rows, label, partition_by)


def stage_result(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    label: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Stage the result of `compute`, then delete any intermediate scratch tables it created."""
    path = f"{scratch_folder(spark, label)}/rows"
    with scratch_scope():
        df = compute()
        df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and compute the named aggregates in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        label,
    )
    return staged_df, observation.get


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_SCRATCH_VARIABLE)
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return root
