"""Read and write tapes. Regardless of storage format, a tape is a DataFrame with `ordinal` and `record` columns."""

import threading
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapewell.formats import TAPE_SCHEMA
from tapewell.formats.layout import TapeFormat
from tapewell.sources.files import SharedPath
from tapewell.sources.fixed_records import (
    FixedRecordDataSource,
    file_sizes,
    new_subfolder,
    write_file,
)

_REGISTERED_SETTING = "spark.tapewell.fixedRecords.registered"
_REGISTRATION_LOCK = threading.Lock()

# Maps the URI of each tape written by this process to the output subdirectory it last created.
_OWN_SUBFOLDERS: dict[str, SharedPath] = {}


def is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_tape(
    spark: SparkSession,
    path: str,
    tape_format: TapeFormat,
    partial_record: str = "fail",
    **options: str | int,
) -> DataFrame:
    """Read a tape from a Parquet table if the path ends in `.parquet`, otherwise from flat files using `options`."""
    if is_table(path):
        return spark.read.schema(TAPE_SCHEMA).parquet(path)
    return read_flat_files(
        spark, path, tape_format.record_length, partialRecord=partial_record, **options
    )


def stored_sizes(spark: SparkSession, path: str) -> list[int] | None:
    """Return a tape's flat file sizes from metadata without scanning them, or None for a Parquet table."""
    return None if is_table(path) else file_sizes(SharedPath(spark, path).uri())


def read_flat_files(
    spark: SparkSession, path: str, record_length: int, **options: str | int
) -> DataFrame:
    """Read a file, or a directory's files in name order, assigning consecutive record ordinals from 0.

    `options` are passed to the `fixed_records` data source.
    """
    register_source(spark)
    options = {
        "recordLength": record_length,
        "minSplits": spark.sparkContext.defaultParallelism,
    } | options
    return (
        spark.read.format(FixedRecordDataSource.name())
        .options(**options)
        .load(SharedPath(spark, path).uri())
    )


def write_flat_files(records_df: DataFrame, path: str) -> None:
    """Overwrite the tape in a directory with the `record` column. Rows must already be sorted in tape order.

    The previous files are deleted if this process wrote them. Otherwise they are only omitted from the manifest.
    """
    spark = records_df.sparkSession
    register_source(spark)
    uri = SharedPath(spark, path).uri()
    subfolder = new_subfolder()
    records_df.select("record").write.save(
        uri, FixedRecordDataSource.name(), mode="overwrite", subfolder=subfolder
    )
    previous_dir, _OWN_SUBFOLDERS[uri] = _OWN_SUBFOLDERS.get(uri), SharedPath(
        spark, f"{path}/{subfolder}"
    )
    if previous_dir:
        previous_dir.remove()


def write_named_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's `data` to the file given by its `name` column. `output_dir` must already exist."""
    uri = SharedPath(files_df.sparkSession, output_dir).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*batch.columns):
                write_file(uri, name.as_py(), data.as_buffer())
            yield batch.select(["name"])

    files_df.select("name", "data").mapInArrow(
        write_partition, "name string"
    ).write.save(format="noop", mode="overwrite")


def register_source(spark: SparkSession) -> None:
    """Register the `fixed_records` data source in this session and make it available to the calling thread."""
    # Spark resolves the format through the thread's active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    with _REGISTRATION_LOCK:
        # Track registration by session ID, because other sessions may inherit the config but not the data sources.
        if spark.conf.get(_REGISTERED_SETTING, None) != (
            session_id := spark._jsparkSession.sessionUUID()
        ):
            spark.dataSource.register(FixedRecordDataSource)
            spark.conf.set(_REGISTERED_SETTING, session_id)
