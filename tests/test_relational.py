"""Test min_row_per_key against a plain Python reference implementation."""

from itertools import product

import pytest

from tapewell.operators.relational import literal_table, min_row_per_key
from tests.compare import assert_same_rows

SCHEMA = "key int, a string, b double, c string"


@pytest.mark.parametrize(
    "compared, used", [("abc", "abc"), ("abc", "a"), ("ab", "ab"), ("a", "a")]
)
def test_min_row_per_key_orders_nulls_last_regardless_of_selected_columns(
    spark, compared, used
):
    combinations = list(product(["", "x", None], [-1.0, 2.0, None], ["A", "a", None]))
    groups = {
        key or None: [first, second, first]
        for key, (first, second) in enumerate(product(combinations, repeat=2))
    }
    df = literal_table(
        spark, [(key, *row) for key, group in groups.items() for row in group], SCHEMA
    )
    expected = [
        (
            key,
            *min(group, key=lambda row: [(value is None, value) for value in row])[
                : len(used)
            ],
        )
        for key, group in groups.items()
    ]
    result_df = min_row_per_key(df.repartition(3), ["key"], list(compared))
    assert_same_rows(result_df.select("key", *used).collect(), expected)


def test_min_row_per_key_handles_empty_input(spark):
    df = literal_table(spark, [], SCHEMA)
    result_df = min_row_per_key(df, ["key"], list("abc"))
    assert result_df.schema == df.schema and result_df.isEmpty()
