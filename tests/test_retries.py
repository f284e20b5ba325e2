"""Test retries of tasks that fail midway, as on executor loss. The failures are simulated."""

import random

from pyspark import TaskContext
from pyspark.sql import functions as F

from tapewell.session import overridden
from tapewell.sources.scratch import stage_with_metrics
from tapewell.sources.tapes import write_flat_files
from tests.records import tape

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retry_does_not_duplicate_staged_rows_or_metrics(spark):
    with overridden(spark, SMALL_BATCH_CONF):
        staged_df, metrics = stage_with_metrics(
            fail_first_attempt(spark.range(100, numPartitions=2)),
            "trial",
            n=F.count("*"),
        )
    assert metrics == {"n": 100} and staged_df.count() == 100


def test_task_retry_does_not_duplicate_flat_file_records(spark, tmp_path):
    records = [random.Random(seed).randbytes(5000) for seed in range(100)]
    with overridden(spark, SMALL_BATCH_CONF):
        write_flat_files(
            fail_first_attempt(tape(spark, records).coalesce(2)), str(tmp_path)
        )
    assert b"".join(
        part.read_bytes() for part in sorted(tmp_path.rglob("*.ebc"))
    ) == b"".join(records)
