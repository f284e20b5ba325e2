"""Validation rule types and constructors. Only `not_null` and `null_rate` treat a null as a violation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tapewell.functions.sql_text import identifier, literal, literals
from tapewell.functions.text import BLANK, WHITESPACE, anchor_pattern

HARD, SOFT = "hard", "soft"


@dataclass(frozen=True)
class ValueRule:
    """A row-level rule on a single column.

    `is_broken` is a SQL predicate that matches invalid rows. Violations are reported only when the
    fraction of invalid rows reaches `threshold`.
    """

    column: str
    name: str
    is_broken: str
    threshold: float = 0.0

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def failing_rows(self, row_count_sql: str) -> str:
        """Return SQL for the number of failures among `row_count_sql` rows with the same value."""
        return f"if({self.is_broken}, {row_count_sql}, 0)"


@dataclass(frozen=True)
class KeyRule:
    """A uniqueness rule that treats nulls as equal. `spared` rows per duplicate key do not count as failures."""

    columns: tuple[str, ...]
    name: str
    spared: int
    column = "key"

    def failing_rows(self, row_count_sql: str) -> str:
        """Return SQL for the number of failures for a key, given that key's total row count."""
        return f"if({row_count_sql} > 1, {row_count_sql} - {self.spared}, 0)"


Rule = ValueRule | KeyRule


@dataclass(frozen=True)
class Suite:
    """The validation rules for one table. `schema` gives the expected type of each checked column."""

    schema: StructType
    hard: Sequence[Rule]
    soft: Sequence[Rule] = ()

    def __post_init__(self) -> None:
        if (
            len({rule.columns for rule, _ in self.rules if isinstance(rule, KeyRule)})
            > 1
        ):
            raise ValueError("the key rules of a suite must agree on the key")
        if unknown_columns := set(self.columns) - set(self.schema.names):
            raise ValueError(
                f"rules name columns that the schema lacks: {sorted(unknown_columns)}"
            )

    @property
    def rules(self) -> list[tuple[Rule, str]]:
        """All rules as (rule, severity) pairs."""
        return [(rule, HARD) for rule in self.hard] + [
            (rule, SOFT) for rule in self.soft
        ]

    @property
    def columns(self) -> list[str]:
        """The columns referenced by at least one rule."""
        return list(
            dict.fromkeys(column for rule, _ in self.rules for column in rule.columns)
        )

    @property
    def key(self) -> tuple[str, ...]:
        """The key columns, or an empty tuple if the suite has no key rule."""
        return next(
            (rule.columns for rule, _ in self.rules if isinstance(rule, KeyRule)), ()
        )

    def without(self, columns: set[str]) -> "Suite":
        """Return a copy of the suite without the rules that reference any of `columns`."""
        hard, soft = (
            [rule for rule in rules if columns.isdisjoint(rule.columns)]
            for rules in (self.hard, self.soft)
        )
        return Suite(self.schema, hard, soft)


def not_null(column: str) -> ValueRule:
    return ValueRule(column, "not_null", f"{identifier(column)} IS NULL")


def null_rate(column: str, threshold: float) -> ValueRule:
    """Require the fraction of null values to stay below `threshold`."""
    return ValueRule(column, "null_rate", f"{identifier(column)} IS NULL", threshold)


def not_blank(column: str) -> ValueRule:
    return ValueRule(column, "not_blank", _matches(column, BLANK))


def length(column: str, n_chars: int) -> ValueRule:
    return ValueRule(column, "length", f"length({identifier(column)}) <> {n_chars}")


def digits(column: str, n_digits: int) -> ValueRule:
    """Require exactly `n_digits` digits."""
    return ValueRule(
        column, "digits", "NOT " + _matches(column, f"[0-9]{{{n_digits}}}")
    )


def padded_digits(column: str) -> ValueRule:
    """Require one or more digits, allowing leading and trailing whitespace."""
    return ValueRule(
        column, "digits", "NOT " + _matches(column, f"{WHITESPACE}*[0-9]+{WHITESPACE}*")
    )


def in_set(column: str, *allowed: str) -> ValueRule:
    return ValueRule(
        column, "in_set", f"{identifier(column)} NOT IN ({literals(*allowed)})"
    )


def in_range(column: str, bounds: tuple[float, float]) -> ValueRule:
    """Require values to be within `bounds`, inclusive."""
    low, high = map(literal, bounds)
    return ValueRule(
        column, "in_range", f"{identifier(column)} NOT BETWEEN {low} AND {high}"
    )


def non_negative(column: str) -> ValueRule:
    return ValueRule(column, "non_negative", f"{identifier(column)} < 0")


def unique(*columns: str) -> KeyRule:
    """Require a unique key, counting every row of a duplicate key as a failure."""
    return KeyRule(columns, "unique", spared=0)


def no_duplicates(*columns: str) -> KeyRule:
    """Require a unique key, counting all but one row of a duplicate key as failures."""
    return KeyRule(columns, "repeats", spared=1)


def _matches(column: str, pattern: str) -> str:
    return f"{identifier(column)} RLIKE {literal(anchor_pattern(pattern))}"
