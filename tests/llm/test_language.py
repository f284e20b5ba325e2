import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapewell.llm import language, queries
from tapewell.llm.language import fit_language_model, identify_language
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_rows(seeds: range, n_words: int) -> list[tuple]:
    languages = list(LANGUAGES)
    return [
        (seed, generate_text(seed, n_words, languages[seed % 3]), languages[seed % 3])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_documents_df(
            spark,
            [*make_labelled_rows(range(60), 200), (60, None, "de"), (61, "zzz", None)],
        )
    )


def test_identifies_language_of_short_unseen_texts(spark, model):
    predictions_df = identify_language(
        create_documents_df(spark, make_labelled_rows(range(100, 190), 8)), model
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )


def test_prediction_uses_full_text_not_prefix(model):
    text = generate_text(1, 10_000, "fr") + " " + generate_text(2, 30_000, "de")
    assert list(model.predict(pa.array([text]))["lang_pred"]) == ["de"]


def test_scores_are_independent_of_batching_and_block_boundaries(model, monkeypatch):
    texts = pa.array(["an", "der the", "", "le ing qq", "é"])
    unbatched_scores = [
        model.predict(texts[index : index + 1])["score"][0]
        for index in range(len(texts))
    ]
    monkeypatch.setattr(language, "CHARACTERS_PER_BLOCK", 3)
    assert model.predict(texts)["score"] == pytest.approx(unbatched_scores)


def test_unigram_probabilities_match_observed_frequencies(spark):
    model = fit_language_model(
        create_documents_df(spark, [(1, "A" * 699 + "b" * 300, "x"), (2, "c", None)]),
        max_order=1,
    )
    likelihoods = np.exp(model.log_likelihoods[model.log_likelihoods != 0])
    assert sorted(likelihoods) == pytest.approx([0.001, 0.3, 0.699], abs=0.002)


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "日本語のテキストです")]
    predictions = identify_language(
        with_conflicting_columns(
            create_documents_df(spark, rows), "score", "LANG_PRED"
        ),
        model,
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(doc_id, 0) for doc_id in (1000, 1001, 1002, 1003)}
    assert next(row.score for row in predictions if row.doc_id == 1) < 0.3


def test_tie_resolves_to_first_language_in_sort_order(spark):
    model = fit_language_model(
        create_documents_df(spark, [(1, "same", "y"), (2, "same", "x")])
    )
    assert collect_sorted_rows(
        identify_language(create_documents_df(spark, [(1, "same")]), model),
        "lang_pred",
        "score",
    ) == [("x", 0.5)]


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert identify_language(create_documents_df(spark, []), model).count() == 0
    assert collect_sorted_rows(
        identify_language(create_documents_df(spark, [(1, "word")]), model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.language_id(spark, data_dir).filter("held_out")
    labelled_df = predictions_df.join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    n_held_out, n_correct = labelled_df.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert n_held_out > 200 and n_correct >= 0.98 * n_held_out
