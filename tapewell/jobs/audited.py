"""Write-audit-publish: tables are validated as a group and persisted only if the whole group passes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapewell.sources.tables import TableFolder
from tapewell.validation.gate import Verdict, validate


@dataclass(frozen=True)
class Audited:
    """Tables and their validation result. The tables are readable whether or not they were `written`."""

    tables: Mapping[str, DataFrame]
    verdict: Verdict
    written: bool = False

    def store(self, folder: TableFolder) -> "Audited":
        """Overwrite all of these tables in `folder`, or write nothing if a hard check failed."""
        if not self.verdict.passed:
            return self
        return Audited(folder.replace_all(self.tables), self.verdict, written=True)


def audit(tables: Mapping[str, DataFrame]) -> Audited:
    """Validate the tables without writing them."""
    return Audited(tables, validate(tables))
