"""Pre-write validation: check a group of tables and decide whether they can be written."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapewell.session import run_concurrently
from tapewell.validation.checks import check
from tapewell.validation.rules import HARD, SOFT
from tapewell.validation.suites import SUITES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Failure:
    """A rule that a table failed."""

    table_name: str
    column_name: str
    rule_name: str
    severity: str
    n_failed: int

    def __str__(self) -> str:
        return f"{self.table_name}.{self.column_name} fails {self.rule_name} in {self.n_failed} rows"


class ValidationError(Exception):
    """Raised when hard checks fail. `failures` holds all of them, not only the first."""

    def __init__(self, failures: Iterable[Failure]) -> None:
        self.failures = tuple(failures)
        super().__init__("hard checks failed: " + "; ".join(map(str, self.failures)))


@dataclass(frozen=True)
class Verdict:
    """The validation result for a group of tables, with all hard and soft failures."""

    failures: tuple[Failure, ...] = ()

    @classmethod
    def of_all(cls, results: Iterable["Verdict"]) -> "Verdict":
        return cls(
            tuple(
                dict.fromkeys(
                    failure for result in results for failure in result.failures
                )
            )
        )

    @property
    def hard(self) -> list[Failure]:
        return [failure for failure in self.failures if failure.severity == HARD]

    @property
    def soft(self) -> list[Failure]:
        return [failure for failure in self.failures if failure.severity == SOFT]

    @property
    def passed(self) -> bool:
        return not self.hard

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise ValidationError(self.hard)


def validate(tables: Mapping[str, DataFrame], weight: str | None = None) -> Verdict:
    """Validate each table against its suite and log the failures. Tables without a suite pass.

    Only one count per rule is collected to the driver. Use `failure_cases` to list the failing values.
    See `check` for `weight`.
    """
    table_names = [name for name in tables if name in SUITES]
    if not table_names:
        return Verdict()

    def validate_table(name: str) -> Verdict:
        failed = [
            row
            for row in check(tables[name], SUITES[name], weight).collect()
            if not row.passed
        ]
        return Verdict(
            tuple(
                Failure(name, r.column_name, r.rule_name, r.severity, r.n_failed)
                for r in failed
            )
        )

    result = Verdict.of_all(
        run_concurrently(
            tables[table_names[0]].sparkSession, validate_table, table_names
        ).values()
    )
    for failure in result.soft:
        log.warning("soft check: %s", failure)
    if result.passed:
        log.info("%s passed the hard checks", ", ".join(table_names))
    else:
        log.error("%s", ValidationError(result.hard))
    return result
