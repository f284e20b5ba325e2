import random
from itertools import accumulate

import numpy as np
import pytest

from tapewell.operators.quantiles import approximate_quantiles, exact_quantiles
from tapewell.operators.relational import literal_table
from tapewell.operators.running import BLOCK_BITS, forward_fill, running_sum
from tests.compare import collect_sorted_rows

POSITIONS = sorted(
    {-(2**63), 2**63 - 1, *range(-150, 150), *range(0, 2**50, 2**45 + 1)}
)


@pytest.mark.parametrize("block_bits", [BLOCK_BITS, (0,), (2, 1, 3)])
@pytest.mark.parametrize("include_current", [True, False])
def test_forward_fill_matches_sequential_loop(spark, block_bits, include_current):
    rng = random.Random(1)
    rows = [
        (position, f"v{position}" if rng.random() < 0.05 else None)
        for position in POSITIONS
    ]
    filled = list(
        accumulate((value for _, value in rows), lambda last, value: value or last)
    )
    expected = list(zip(POSITIONS, filled if include_current else [None, *filled]))

    shuffled_df = literal_table(
        spark, rng.sample(rows, len(rows)), "position bigint, value string"
    )
    assert (
        collect_sorted_rows(
            forward_fill(
                shuffled_df, "position", ["value"], include_current, block_bits
            )
        )
        == expected
    )


def test_running_sum_matches_sequential_loop(spark):
    amounts = [index % 7 - 2 for index in range(len(POSITIONS))]
    df = literal_table(spark, zip(POSITIONS, amounts), "position bigint, amount int")
    assert collect_sorted_rows(running_sum(df, "position", ["amount"], (3, 2))) == list(
        zip(POSITIONS, accumulate(amounts))
    )


def test_running_sum_resets_for_each_group(spark):
    df = literal_table(
        spark,
        [(pos % 3, pos, 1) for pos in POSITIONS],
        "file int, position bigint, amount int",
    )
    expected = sorted(
        (pos % 3, pos, sum(p <= pos and p % 3 == pos % 3 for p in POSITIONS))
        for pos in POSITIONS
    )
    assert (
        collect_sorted_rows(running_sum(df, "position", ["amount"], within=["file"]))
        == expected
    )


@pytest.mark.parametrize(
    "values", [[5], [0] * 400 + [int(1.03**power) for power in range(700)]]
)
def test_exact_quantiles_match_numpy(spark, values):
    quantiles = ["0.0", "0.25", "0.5", "0.999", "1.0"]
    df = literal_table(spark, [(value,) for value in [*values, None]], "x bigint")
    expected = [
        (q, pytest.approx(np.quantile(values, float(q))), len(values))
        for q in quantiles
    ]
    assert collect_sorted_rows(exact_quantiles(df, "x", quantiles)) == expected


def test_approximate_quantiles_are_null_for_empty_input(spark):
    empty_df = literal_table(spark, [], "x bigint")
    assert collect_sorted_rows(
        approximate_quantiles(empty_df, "x", ["0.5", "0.9"], 0.01)
    ) == [("0.5", None, 0), ("0.9", None, 0)]
