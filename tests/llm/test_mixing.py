from collections import Counter
from math import exp, factorial

import numpy as np
import pytest

from tapewell.llm import mixing
from tapewell.llm.mixing import mix_sources, poisson_quantiles
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture
def docs(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'large' WHEN id < 10000 THEN 'small' END AS source"
    )
    return spark.range(14_000).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text", source_expr
    )


@pytest.mark.parametrize("mean", [0, 0.01, 1, 7.5])
def test_quantiles_invert_poisson_cdf(mean):
    cdf = np.cumsum(
        [exp(-mean) * mean**count / factorial(count) for count in range(60)]
    )
    probabilities = np.linspace(0, 0.99999, 500)
    assert list(poisson_quantiles(probabilities, mean)) == [
        np.argmax(cdf > p) for p in probabilities
    ]


def test_large_mean_does_not_underflow():
    counts = poisson_quantiles((np.arange(10_000) + 0.5) / 10_000, 1e6)
    assert (counts.mean(), counts.var()) == pytest.approx((1e6, 1e6), rel=0.002)


def test_mix_matches_source_weights_and_is_shuffled(docs):
    mixed = (
        mix_sources(docs, {"large": 1, "small": 3, "absent": 5}, epochs=2)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"large": 7000, "small": 21_000}, rel=0.04
    )
    assert Counter(row.source for row in mixed[:2000]) == pytest.approx(
        {"large": 500, "small": 1500}, rel=0.15
    )

    copy_counts = Counter(row.doc_id for row in mixed if row.source == "small")
    assert np.var(list(copy_counts.values())) == pytest.approx(21, rel=0.15)
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed, mixed[1:])) < 50


def test_default_weights_scale_with_power_of_source_size(docs):
    source_counts = Counter(row.source for row in mix_sources(docs).collect())
    assert source_counts == pytest.approx(
        {"large": 7000, "small": 14_000 / 6, None: 14_000 / 3}, rel=0.06
    )


def test_mix_depends_on_seed_but_not_partitioning_or_execution_settings(
    docs, monkeypatch
):
    docs = docs.filter("doc_id % 20 = 0")
    mixed = collect_sorted_rows(
        mix_sources(docs, epochs=5), "position", "doc_id", "copy"
    )
    assert mixed != collect_sorted_rows(
        mix_sources(docs, epochs=5, seed=1), "position", "doc_id", "copy"
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 1)
    monkeypatch.setattr(mixing, "COPIES_PER_LIST", 2)
    assert mixed == collect_sorted_rows(
        mix_sources(docs.repartition(5), epochs=5), "position", "doc_id", "copy"
    )


def test_uses_one_python_worker_per_task(docs):
    plan = mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("Range (")


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS),
        "rate",
        "copy",
        "position",
        "_source",
        "_count",
        "size",
    )
    mixed = mix_sources(docs, exponent=1, epochs=12).drop("text").collect()
    assert {row.doc_id for row in mixed} == {row[0] for row in EDGE_CASE_ROWS} and {
        row.size for row in mixed
    } == {"clash"}
    assert sorted(row.position for row in mixed) == list(range(len(mixed)))
    assert set(Counter(row.copy for row in mixed if row.doc_id == 1007).values()) == {2}


def test_returns_empty_mix_without_matching_sources_and_rejects_negative_weights(spark):
    assert mix_sources(create_documents_df(spark, [])).count() == 0
    assert (
        mix_sources(create_documents_df(spark, [(1, "text")]), {"absent": 1}).count()
        == 0
    )
    with pytest.raises(ValueError):
        mix_sources(create_documents_df(spark, []), {"web": -1})
