"""Read and write directories of Parquet tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewell.formats import (
    CHUNK_SCHEMA,
    DECODED_SCHEMAS,
    P4_HISTORY_TAPE,
    PRODUCTION_FILES,
    TAPE_FORMATS,
    TAPE_SCHEMA,
)
from tapewell.session import run_concurrently
from tapewell.sources.files import SharedPath

log = logging.getLogger(__name__)

FIXED_SCHEMAS = (
    DECODED_SCHEMAS
    | {tape_format.tape_name: TAPE_SCHEMA for tape_format in TAPE_FORMATS}
    | {P4_HISTORY_TAPE: TAPE_SCHEMA, PRODUCTION_FILES: CHUNK_SCHEMA}
)


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as `<name>.parquet`, on any file system accessible to Spark."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Tapes and decoded tables default to their fixed schema, even when empty."""
        schema = schema or FIXED_SCHEMAS.get(name)
        return (
            self.spark.read.schema(schema).parquet(self.path(name))
            if schema
            else self.read_as_stored(name)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        return self.spark.read.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, creating any missing directories, and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        log.info("wrote %s", self.path(name))
        return self.read(name, df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def is_complete(self, name: str) -> bool:
        """Return whether the table's last write completed, based on its `_SUCCESS` marker."""
        return SharedPath(self.spark, f"{self.path(name)}/_SUCCESS").exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return TableFolder(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
