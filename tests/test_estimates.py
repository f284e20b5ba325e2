"""Validate approximate queries against exact results, and the plug model against holdout wells."""

import bisect

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapewell.plans.analytics import OIL_WELLS
from tapewell.plans.plug_model import FEATURE_COLUMNS, plug_probabilities
from tapewell.plans.profiles import estimated_wells_by_district
from tapewell.queries.cross_check import load_sql
from tapewell.queries.profiles import (
    approx_depth_quantiles,
    approx_distinct_by_district,
)
from tapewell.queries.workspace import build_from_decoded_tables
from tapewell.sources.scratch import stage
from tapewell.sources.tables import read_table
from tests.compare import connect, collect_sorted_rows
from tests.records import table


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    depths = sorted(
        depth
        for (depth,) in connect(data_dir).sql(load_sql("parts/raw_depths")).fetchall()
    )
    quantiles = collect_sorted_rows(approx_depth_quantiles(spark, data_dir))
    assert [q for q, _, _ in quantiles] == ["0.5", "0.9", "0.95", "0.99", "0.999"]
    for q, depth, n in quantiles:
        min_rank = bisect.bisect_left(depths, depth) + 1
        max_rank = bisect.bisect_right(depths, depth)
        tolerance = 0.0005 * n + 1
        assert (
            n == len(depths)
            and min_rank <= max_rank
            and min_rank - tolerance <= float(q) * n <= max_rank + tolerance
        )


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates_and_order(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    exact_counts = connect(data_dir).sql(
        "SELECT district_code, count(*), count(DISTINCT api_number), count(DISTINCT lease_nbr)"
        " FROM wells_completion WHERE oil_code = 'O' GROUP BY ALL ORDER BY ALL"
    )
    estimates = collect_sorted_rows(approx_distinct_by_district(spark, data_dir))
    assert estimates == [
        (
            district,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for district, row_count, *distinct_counts in exact_counts.fetchall()
    ]

    completions_df = read_table(spark, data_dir, "wells_completion")
    estimates_with_duplicates = collect_sorted_rows(
        estimated_wells_by_district(
            completions_df.union(completions_df).repartition(5, "well_nbr")
        )
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_distinct_count_includes_empty_string_and_excludes_null(spark):
    completions_df = table(
        spark, "wells_completion", {"api_number": None, "lease_nbr": ""}
    )
    assert collect_sorted_rows(estimated_wells_by_district(completions_df)) == [
        ("08", 1, 0, 1)
    ]


def test_plug_model_ranks_holdout_wells_without_label_leakage(spark, data_root):
    wells_df = stage(
        build_from_decoded_tables(OIL_WELLS, spark, str(data_root / "sf0.01")), "wells"
    )
    unique_wells = (
        wells_df.toPandas()
        .drop_duplicates("api_number", keep=False)
        .set_index("api_number")
    )
    scored = (
        plug_probabilities(wells_df)
        .toPandas()
        .set_index("api_number")
        .sort_index()
        .join(unique_wells[list(FEATURE_COLUMNS)])
    )
    assert (
        list(scored.index) == sorted(unique_wells.index)
        and scored.plug_probability.between(0, 1).all()
    )
    assert (
        scored.groupby(list(FEATURE_COLUMNS), dropna=False)
        .plug_probability.nunique()
        .max()
        == 1
    )

    holdout = scored[scored.is_holdout & scored.orig_compl_year.notna()]
    age_baseline_auc = compute_roc_auc(holdout.is_plugged, -holdout.orig_compl_year)
    assert (
        compute_roc_auc(holdout.is_plugged, holdout.plug_probability)
        > age_baseline_auc - 0.01
    )
    assert holdout.plug_probability.mean() == pytest.approx(
        holdout.is_plugged.mean(), abs=0.05
    )

    flipped_labels_df = wells_df.withColumn(
        "is_plugged", F.col("is_plugged") != F.col("api_number").rlike("[05]$")
    )
    retrained_scores = [
        probability
        for _, probability in collect_sorted_rows(
            plug_probabilities(flipped_labels_df), "api_number", "plug_probability"
        )
    ]
    assert retrained_scores == pytest.approx(list(scored.plug_probability), abs=1e-9)


@pytest.mark.parametrize(
    "training, expected",
    [([], 0.5), ([{"api_number": "1", "is_plugged": True}], 2 / 3)],
)
def test_plug_model_falls_back_to_smoothed_rate_without_both_classes(
    spark, training, expected
):
    wells_df = table(
        spark, "wells", {"api_number": "5", "is_plugged": False}, *training
    )
    assert set(
        collect_sorted_rows(plug_probabilities(wells_df), "plug_probability")
    ) == {(expected,)}
