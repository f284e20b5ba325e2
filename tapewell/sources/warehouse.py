"""The warehouse: a Spark catalog database whose tables and views dashboards query by name."""

import json
import logging
import threading
from collections.abc import Iterable
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tapewell.functions.sql_text import identifier, literal
from tapewell.sources.files import SharedPath
from tapewell.sources.tables import TableFolder

log = logging.getLogger(__name__)

_SLOTS = ("blue", "green")


class Warehouse:
    """A catalog database, created on first use, whose tables are stored in `folder`.

    Tables are published with a blue-green swap. A load writes to the inactive slot and then points the
    catalog at it, so dashboards never see a partial write and a failed load leaves the live table unchanged.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str) -> None:
        self.spark = spark
        self.database = database
        # Qualify the path, or the catalog would resolve a relative path against its own default directory.
        self.folder = str(SharedPath(spark, folder))
        self._creating = threading.Lock()

    def qualified(self, name: str) -> str:
        """Return the qualified SQL identifier of a table or view."""
        return f"{identifier(self.database)}.{identifier(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.qualified(name))

    def replace_table(self, name: str, df: DataFrame) -> int:
        """Overwrite a table and return its new row count."""
        active_slot = self._served_copy(name) or self._live_copy(name)
        inactive_slot = next(slot for slot in _SLOTS if slot != active_slot)
        stored_df = self._copies(name).replace(inactive_slot, df)
        self._register(name, inactive_slot, stored_df)
        self._live_marker(name).write_text(inactive_slot)
        row_count = self.read(name).count()
        log.info("loaded %d rows into %s.%s", row_count, self.database, name)
        return row_count

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view. It is evaluated on each read, so it always reflects the current table data."""
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        log.info("published view %s.%s", self.database, name)

    def is_complete(self, name: str) -> bool:
        """Return whether the slot marked as active contains a fully written table."""
        active_slot = self._live_copy(name)
        return active_slot in _SLOTS and self._copies(name).is_complete(active_slot)

    def attach(self, names: Iterable[str]) -> None:
        """Register tables written by an earlier application if they are missing from the catalog."""
        for name in names:
            if not self.spark.catalog.tableExists(
                self.qualified(name)
            ) and self.is_complete(name):
                active_slot = self._live_copy(name)
                self._register(name, active_slot, self._copies(name).read(active_slot))

    def _register(self, name: str, slot: str, stored_df: DataFrame) -> None:
        table = self.qualified(name)
        location = literal(self._copies(name).path(slot))
        if self.spark.catalog.tableExists(table):
            if self.read(name).dtypes == stored_df.dtypes:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        self._create_database()
        self.spark.sql(
            f"CREATE TABLE {table} ({stored_df.schema.toDDL()}) USING parquet LOCATION {location}"
        )

    def _create_database(self) -> None:
        with self._creating:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)} LOCATION {literal(self.folder)}"
            )

    def _copies(self, name: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.folder}/{name}")

    def _live_marker(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{name}/_LIVE")

    def _served_copy(self, name: str) -> str | None:
        """Return the slot the catalog points to. After an interruption, it can be one load ahead of the marker."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return None
        metadata_json = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)} AS JSON"
        ).first()[0]
        return PurePosixPath(json.loads(metadata_json)["location"]).stem

    def _live_copy(self, name: str) -> str | None:
        """Return the slot recorded by the last successful load, for use with non-persistent catalogs."""
        return self._live_marker(name).read_text()


class SessionWarehouse(Warehouse):
    """A warehouse for a temporary directory. It uses temporary views, so nothing is persisted in the catalog."""

    def qualified(self, name: str) -> str:
        return identifier(f"{self.database}_{name}")

    def replace_view(self, name: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {self.qualified(name)} AS {query}"
        )

    def _register(self, name: str, slot: str, stored_df: DataFrame) -> None:
        stored_df.createOrReplaceTempView(self.qualified(name))

    def _served_copy(self, name: str) -> str | None:
        return None
