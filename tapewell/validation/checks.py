"""Run a validation suite: count the rows that violate each rule and list the failing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.functions.sql_text import identifier, literal, literals
from tapewell.operators.relational import union_all
from tapewell.validation.rules import HARD, KeyRule, Rule, Suite, ValueRule

NULL_TEXT = "<null>"
REPORT_COLUMNS = ("column_name", "rule_name", "severity", "n_failed", "passed")


def check(df: DataFrame, suite: Suite, weight: str | None = None) -> DataFrame:
    """Return a validation report with one row per rule and the columns in `REPORT_COLUMNS`.

    All rules are evaluated in a single scan. A key rule adds one shuffle, of one row per key and task.
    For pre-aggregated input, `weight` names the column that holds the original row count.

    A checked column that is missing or has the wrong type is reported as one hard failure in place of
    its rules, even in an empty table. Columns that no rule references are ignored.
    """
    errors = schema_errors(df, suite)
    suite = suite.without(set(errors))
    results = [
        _result_sql(column, error, HARD, "_rows", "false")
        for column, error in errors.items()
    ]
    for index, (rule, severity) in enumerate(suite.rules):
        n_failed = _counter_column(index)
        if isinstance(rule, ValueRule) and rule.threshold:
            n_failed = f"if(try_divide({n_failed}, _rows) >= {literal(rule.threshold)}, {n_failed}, 0)"
        results.append(
            _result_sql(rule.column, rule.name, severity, n_failed, f"{n_failed} = 0")
        )
    counts_df = _count_violations(df, suite, identifier(weight) if weight else "1")
    return counts_df.selectExpr(
        f"stack({len(results)}, {', '.join(results)}) AS ({', '.join(REPORT_COLUMNS)})"
    )


def failure_cases(df: DataFrame, suite: Suite) -> DataFrame:
    """Return the distinct values that fail hard rules: `column_name`, `rule_name`, `failure_case`, `n_rows`.

    A duplicate key is formatted as its values joined by '|'. Rules on a column that is missing or has
    the wrong type are skipped.
    """
    rules = suite.without(set(schema_errors(df, suite))).hard
    value_rules = [rule for rule in rules if isinstance(rule, ValueRule)]
    invalid_df = df.filter(
        " OR ".join(f"({rule.is_broken})" for rule in value_rules) or "false"
    )
    violations_sql = ", ".join(
        f"if({rule.is_broken}, {_failure_case_sql(rule)}, NULL)" for rule in value_rules
    )
    case_dfs = [
        invalid_df.selectExpr(
            f"explode(array({violations_sql})) AS offence", "1L AS n_rows"
        )
    ]
    for rule in rules:
        if isinstance(rule, KeyRule):
            duplicates_df = df.groupBy(*rule.columns).count().filter("count > 1")
            case_dfs.append(
                duplicates_df.selectExpr(
                    f"{_failure_case_sql(rule)} AS offence",
                    f"{rule.failing_rows('count')} AS n_rows",
                )
            )
    violation = F.col("offence").cast(
        "struct<column_name: string, rule_name: string, failure_case: string>"
    )
    return (
        union_all(case_dfs)
        .withColumn("offence", violation)
        .filter("offence IS NOT NULL")
        .groupBy("offence.column_name", "offence.rule_name", "offence.failure_case")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def schema_errors(df: DataFrame, suite: Suite) -> dict[str, str]:
    """Map each checked column that does not match the schema to the rule it fails: 'present' or 'type'."""
    actual_types = {field.name: field.dataType for field in df.schema}
    return {
        column: "type" if column in actual_types else "present"
        for column in suite.columns
        if actual_types.get(column) != suite.schema[column].dataType
    }


def _count_violations(df: DataFrame, suite: Suite, weight: str) -> DataFrame:
    """Return a single row with the total row count (`_rows`) and a violation count for each rule."""
    pending_rules = {
        _counter_column(index): rule for index, (rule, _) in enumerate(suite.rules)
    }
    count_exprs = {"_rows": weight}
    if suite.key:
        # Evaluate rules on the key columns after the shuffle, so that fewer columns are shuffled.
        pre_shuffle_counters = [
            name
            for name, rule in pending_rules.items()
            if not set(rule.columns) <= set(suite.key)
        ]
        count_exprs |= {
            name: pending_rules.pop(name).failing_rows(weight)
            for name in pre_shuffle_counters
        }
        df = df.groupBy(*suite.key).agg(
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()]
        )
        count_exprs = {name: name for name in count_exprs}
    count_exprs |= {
        name: rule.failing_rows(count_exprs["_rows"])
        for name, rule in pending_rules.items()
    }
    return df.selectExpr(
        *[f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items()]
    )


def _counter_column(index: int) -> str:
    return f"_rule_{index}"


def _result_sql(
    column: str, rule_name: str, severity: str, n_failed: str, passed: str
) -> str:
    return f"{literals(column, rule_name, severity)}, {n_failed}, {passed}"


def _failure_case_sql(rule: Rule) -> str:
    values = [
        f"coalesce(string({identifier(column)}), {literal(NULL_TEXT)})"
        for column in rule.columns
    ]
    return f"struct({literals(rule.column, rule.name)}, concat_ws('|', {', '.join(values)}))"
