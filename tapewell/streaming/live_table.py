"""A small table that supports concurrent reads while a stream repeatedly overwrites it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapewell.sources.files import SharedPath
from tapewell.sources.tables import TableFolder

NUM_SLOTS = 3
_MARKER = "_VERSION-"


@dataclass(frozen=True)
class LiveTable:
    """A versioned table. Each version overwrites the oldest slot and is committed by an empty marker file.

    The latest version is therefore always complete, and remains readable for two more batches.
    """

    store: TableFolder
    name: str

    def read(self) -> DataFrame:
        version = self._newest_version()
        if version < 0:
            raise FileNotFoundError(
                f"no version of {self.name} has been written to {self.store.folder} yet"
            )
        return self.store.read(self._copy(version))

    def replace(self, df: DataFrame) -> None:
        version = self._newest_version() + 1
        self.store.replace(self._copy(version), df)
        SharedPath(
            self.store.spark,
            f"{self.store.path(self._copy(version))}/{_MARKER}{version}",
        ).write_text("")

    def _copy(self, version: int) -> str:
        return f"{self.name}/copy-{version % NUM_SLOTS}"

    def _newest_version(self) -> int:
        slot_paths = (
            SharedPath(self.store.spark, self.store.path(self._copy(slot)))
            for slot in range(NUM_SLOTS)
        )
        markers = (
            name
            for path in slot_paths
            for name in path.names_within()
            if name.startswith(_MARKER)
        )
        return max((int(name.removeprefix(_MARKER)) for name in markers), default=-1)
