"""Input and output locations for a refresh. All settings are required and have no defaults."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, fields

from tapewell.formats.layout import TapeFormat

ENVIRONMENT_PREFIX = "TAPEWELL_"


class MissingSettingsError(ValueError):
    """Raised when required settings are missing."""


@dataclass(frozen=True)
class Settings:
    """Source and destination settings for a refresh.

    Each tape is a flat file, a directory of flat files, or a table whose path ends in `.parquet`.
    Decoded tables are written to `store_dir`, and Parquet exports of the analytics tables to `export_dir`.
    The warehouse is the catalog database `database`, with its tables stored in `warehouse_dir`.
    """

    production_tape: str
    p4_tape: str
    p5_tape: str
    wells_tape: str
    store_dir: str
    export_dir: str
    warehouse_dir: str
    database: str

    def __post_init__(self) -> None:
        if missing := [name for name in self.names() if not getattr(self, name)]:
            details = ", ".join(
                f"{name} ({environment_variable(name)})" for name in missing
            )
            raise MissingSettingsError(f"missing settings: {details}")
        if self.export_dir.rstrip("/") == self.warehouse_dir.rstrip("/"):
            raise ValueError(
                "export_dir and warehouse_dir must differ: one is loaded from the other"
            )

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, **overrides: str | None
    ) -> "Settings":
        """Load settings from environment variables. Non-empty `overrides` take precedence."""
        values = {
            name: environment.get(environment_variable(name)) for name in cls.names()
        }
        return cls(
            **values | {name: value for name, value in overrides.items() if value}
        )

    def tape_path(self, tape_format: TapeFormat) -> str:
        return getattr(self, tape_format.tape_name)


def environment_variable(setting: str) -> str:
    return ENVIRONMENT_PREFIX + setting.upper()
