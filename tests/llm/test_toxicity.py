import random

import numpy as np
import pytest

from tapewell.llm import queries
from tapewell.llm.label_model import fit_label_model
from tapewell.llm.toxicity import fit_toxicity_model, score_toxicity
from tapewell.operators.relational import literal_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

# The toxic texts in these tests are synthetic, and the slang and foreign insults are invented.
KNOWN_INSULTS = ["idiot", "moron", "stupid", "pathetic", "loser"]
SLANG_INSULTS = ["grok", "snarb"]
FOREIGN_INSULTS = ["zorblaxer", "zorblaxung", "zorblaxkeit", "zorblaxlich"]


def generate_toxic_text(seed: int, insults: list[str], n_insults: int = 6) -> str:
    return f"{generate_text(seed, 60)} {' '.join(random.Random(seed).choices(insults, k=n_insults))} {generate_text(-seed - 1, 60)}"


def create_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


def predict_toxic(spark, model, texts: list[str]) -> list[bool]:
    return [
        row.score >= 0.5
        for row in sorted(
            score_toxicity(
                create_documents_df(spark, enumerate(texts)), model
            ).collect()
        )
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.01, 0.1, 0.3], [0.8, 0.6, 0.5, 0.7, 0.3]])
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.class_shares[1] == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.08
    )
    assert model.correlations[3, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.7


def test_classifier_generalizes_beyond_labelling_functions_without_labels(spark):
    rows = [
        (
            seed,
            (
                generate_toxic_text(seed, KNOWN_INSULTS + SLANG_INSULTS, 9)
                if seed % 5 == 0
                else generate_text(seed)
            ),
        )
        for seed in range(400)
    ]
    model = fit_toxicity_model(
        create_documents_df(spark, rows), create_labels_df(spark, [])
    )
    assert predict_toxic(
        spark, model, [generate_toxic_text(500, KNOWN_INSULTS), generate_text(501), ""]
    ) == [True, False, False]
    assert {"grok", "snarb"} <= set(model.classifier.terms)


def test_learns_new_vocabulary_from_few_labels_and_handles_edge_cases(spark):
    rows = [
        (
            seed,
            (
                generate_toxic_text(seed, FOREIGN_INSULTS)
                if seed % 5 == 0
                else generate_text(seed)
            ),
        )
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(60)] + [
        (0, 0),
        (0, 1),
        (70, None),
        (None, 1),
        (9999, 1),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS),
        "score",
        "toxic",
        "text_hash",
        "votes",
    )
    model = fit_toxicity_model(
        docs,
        with_conflicting_columns(create_labels_df(spark, labels), "text"),
        sample_size=300,
    )
    assert predict_toxic(
        spark, model, [generate_toxic_text(500, ["zorblaxisch"]), generate_text(501)]
    ) == [True, False]

    scored_rows = score_toxicity(docs, model).collect()
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.5} == set(
        range(0, 400, 5)
    )


@pytest.mark.parametrize("copies_are_labelled", [True, False])
def test_near_duplicates_of_long_toxic_text_count_once_in_training(
    spark, copies_are_labelled
):
    rows = [
        (
            seed,
            (
                generate_toxic_text(seed, FOREIGN_INSULTS)
                if seed % 5 == 0
                else generate_text(seed)
            ),
        )
        for seed in range(400)
    ]
    long_text = f"{generate_text(1000, 20_000, 'de')} {generate_toxic_text(1000, KNOWN_INSULTS, 200)}"
    duplicate_rows = [
        (seed, replace_random_words(long_text, seed, 200)) for seed in range(1000, 1200)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(200)]
    labels += [(seed, 1) for seed, _ in duplicate_rows if copies_are_labelled]
    model = fit_toxicity_model(
        create_documents_df(spark, rows + duplicate_rows),
        create_labels_df(spark, labels),
    )
    assert predict_toxic(
        spark,
        model,
        [
            generate_toxic_text(500, FOREIGN_INSULTS),
            generate_text(501),
            generate_text(502, 2000, "de"),
        ],
    ) == [True, False, False]
    assert not set(model.classifier.terms) & set(long_text.split())
    assert model.label_model.class_shares[1] == pytest.approx(0.2, abs=0.02)


def test_keeps_all_discriminative_terms(spark):
    # Each synthetic word appears three times in each of two toxic texts, which are shuffled differently.
    words = [f"{number:04}word" for number in range(5000)]
    rows = [
        (seed, " ".join(random.Random(seed).sample(words * 3, 3 * len(words))))
        for seed in range(2)
    ]
    rows += [(seed, generate_text(seed)) for seed in range(2, 40)]
    model = fit_toxicity_model(
        create_documents_df(spark, rows),
        create_labels_df(spark, [(seed, int(seed < 2)) for seed, _ in rows]),
    )
    assert set(words) <= set(model.classifier.terms)
    assert set(words) == set(
        next(voter.terms for voter in model.voters if voter.name == "learned words")
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert predict_toxic(spark, model, []) == [] and predict_toxic(
        spark, model, [generate_text(1), None]
    ) == [False, False]


def test_precision_and_recall_on_held_out_sample_documents(spark, data_root):
    scored_df = queries.toxicity_scores(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    rows = scored_df.join(
        spark.read.parquet(str(data_root / "sf0.1/labels.parquet")), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(
        row.toxic for row in rows
    ) > 50 and true_positives >= 0.95 * sum(row.predicted for row in rows)
