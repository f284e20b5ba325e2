"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Voters (labelling functions) vote on each text: fixed lexicons and patterns, plus lexicons learned from any labels.
2. A generative label model estimates the voters' accuracy and redundancy from the votes on all texts.
3. Its posteriors label a sample, to which a sparse logistic regression over words and stems is fitted. That
   classifier produces the score, and also generalizes to terms that no voter covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.llm.frames import (
    compute_and_checkpoint,
    map_text_batches,
    sanitize_text,
    with_text_metrics,
)
from tapewell.llm.label_model import LabelModel, fit_label_model
from tapewell.llm.sketches import with_canonical_key, with_minhash_sketch
from tapewell.llm.voters import (
    STEM_LENGTHS,
    VOTERS,
    Lexicon,
    Terms,
    Voter,
    apply_voters,
)
from tapewell.sources.scratch import scratch_scope, stage

# Bounds the size of the vote pattern histogram, which is collected to the driver.
MAX_VOTERS = 16

# A term is predictive if its G statistic and purity (fraction of occurrences in toxic texts) meet these thresholds.
MIN_EVIDENCE = 15
LEXICON_PURITY, FEATURE_PURITY = 0.8, 0.5
MAX_TERM_COUNT_PER_TEXT = 3

SPARSITY = 0.5
GRADIENT_STEPS = 1500


@dataclass(frozen=True, eq=False)
class Classifier:
    """A logistic regression on log(1 + count) of each term, and of each fixed lexicon's total hits.

    The first two weights are the intercept and the text length coefficient.
    """

    terms: list[str]
    lexicons: list[Lexicon]
    weights: np.ndarray

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-feature matrix in COO format: rows, columns and values."""
        terms = Terms(texts)
        lexicon_features = [
            np.log1p(terms.hits(lexicon.terms)) for lexicon in self.lexicons
        ]
        dense = np.column_stack(
            [np.ones(len(texts)), np.log1p(terms.n_words / 1000), *lexicon_features]
        )
        (dense_rows, dense_columns), (rows, columns, counts) = np.nonzero(
            dense
        ), terms.counts(self.terms)
        return (
            np.append(dense_rows, rows),
            np.append(dense_columns, dense.shape[1] + columns),
            np.append(dense[dense_rows, dense_columns], np.log1p(counts)),
        )

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        rows, columns, values = self.features(texts)
        return {"score": _sigmoid(np.bincount(rows, self.weights[columns] * values))}


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """The fitted classifier, with the voters and label model retained for inspection."""

    voters: list[Voter]
    label_model: LabelModel
    classifier: Classifier


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = VOTERS,
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the `text` of `docs` and on `labels` (`doc_id`, `toxic` 0 or 1), which may be empty.

    Votes are counted over all documents. Lexicons and the classifier are fitted on a deterministic sample of at
    most `sample_size` distinct labelled texts and as many unlabelled ones. Null labels and labels of unknown
    documents are ignored. A text with conflicting labels is treated as toxic, and null text as empty.

    Exact and near-duplicates with the same label count once in the sample and once per vote pattern; otherwise the
    benign words of a heavily duplicated text would be learned as toxic. All predictive terms in the sample are kept.
    """
    if not 0 < len(voters) <= MAX_VOTERS - 1 - len(STEM_LENGTHS):
        raise ValueError(
            f"there must be a voter, and with the learned lexicons at most {MAX_VOTERS}"
        )
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    lexicons = [voter for voter in voters if isinstance(voter, Lexicon)]
    with scratch_scope():
        groups = compute_and_checkpoint(
            docs.sparkSession,
            lambda: _group_near_duplicates(texts, labels),
            "toxicity-groups",
        )
        sample_keys = stage(_choose_sample(groups, sample_size), "toxicity-choice")
        sample = stage(
            texts.join(F.broadcast(sample_keys), ["doc_id", "text_hash"]).distinct(),
            "toxicity-sample",
        )
        voters = [*voters, *_learn_lexicons(sample.filter(F.isnotnull("toxic")))]
        label_model = _fit_label_model_from_texts(texts, groups, voters)

        def compute_posteriors(batch: pa.Array) -> dict[str, np.ndarray]:
            return {
                "posterior": label_model.posterior(apply_voters(Terms(batch), voters))
            }

        # Observed labels take precedence over the label model's posteriors.
        sample = with_text_metrics(
            sample, compute_posteriors, "posterior double", F.col("text")
        )
        sample = stage(
            sample.withColumn("toxic", F.coalesce("toxic", "posterior")),
            "toxicity-posteriors",
        )
        terms = _select_predictive_terms(sample, FEATURE_PURITY)
        classifier = _fit_classifier(
            sample,
            Classifier(terms, lexicons, np.zeros(2 + len(lexicons) + len(terms))),
        )
    return ToxicityModel(voters, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each full `text`, replacing any column of that name. Requires no shuffle.

    Null or empty text gets the baseline score of a text with no signals, and equal texts get equal scores. Every
    row is returned, and empty input produces empty output.
    """
    return with_text_metrics(
        docs, model.classifier.score, "score double", sanitize_text()
    )


def _group_near_duplicates(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per `text_hash` with a `doc_id`, its label, and its canonical text's hash as `original`.

    Texts with different labels are never grouped, since a few added words can make a clean text toxic.
    """
    labels = labels.groupBy("doc_id").agg(
        F.max((F.col("toxic").cast("int") > 0).cast("double")).alias("toxic")
    )
    by_hash = (
        with_minhash_sketch(texts.filter(F.isnotnull("doc_id")))
        .join(labels, "doc_id", "left")
        .groupBy("text_hash")
    )
    distinct_texts = by_hash.agg(
        F.min("doc_id").alias("doc_id"),
        F.max("toxic").alias("toxic"),
        F.first("sketch").alias("sketch"),
    )
    return with_canonical_key(
        stage(distinct_texts, "toxicity-sketches"), "text_hash", within="toxic"
    )


def _choose_sample(groups: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` labelled and `size` unlabelled canonical documents, taking the lowest text hashes."""
    canonical_df = groups.filter("text_hash = original").drop("original")
    labelled, unlabelled = (
        canonical_df.filter(predicate("toxic")).orderBy("text_hash").limit(size)
        for predicate in (F.isnotnull, F.isnull)
    )
    return labelled.union(unlabelled)


def _learn_lexicons(labelled: DataFrame) -> list[Lexicon]:
    """Build lexicons of terms found almost only in toxic texts: one for words and one per stem length."""
    terms = _select_predictive_terms(labelled, LEXICON_PURITY)
    term_lists = {"learned words": [term for term in terms if not term.endswith("*")]}
    term_lists |= {
        f"learned stems of {n}": [term for term in terms if term[n:] == "*"]
        for n in STEM_LENGTHS
    }
    return [
        Lexicon(name, entries, min_hits=2, min_share=0.005)
        for name, entries in term_lists.items()
        if entries
    ]


def _select_predictive_terms(sample: DataFrame, min_purity: float) -> list[str]:
    """Return all terms strongly associated with `toxic`, which may be a probability."""

    def count_terms(batch: pa.RecordBatch) -> dict:
        terms = Terms(batch["text"])
        rows, columns, counts = terms.counts()
        uses = np.minimum(counts, MAX_TERM_COUNT_PER_TEXT)
        toxic_uses = uses * batch["toxic"].to_numpy()[rows]
        return {
            "term": terms.spellings,
            "uses": np.bincount(columns, uses),
            "toxic": np.bincount(columns, toxic_uses),
        }

    def g_component(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 1e-9,
            2 * observed * F.log(observed / (expected_rate * F.col("uses"))),
        ).otherwise(0)

    n_toxic, n_texts = sample.agg(F.sum("toxic"), F.count("*")).first()
    base_rate = ((n_toxic or 0) + 0.5) / (n_texts + 1)
    term_counts = map_text_batches(
        sample, count_terms, "term string, uses double, toxic double"
    ).groupBy("term")
    term_counts = term_counts.agg(
        *[F.round(F.sum(name), 6).alias(name) for name in ("uses", "toxic")]
    )
    g_stat = g_component(F.col("toxic"), base_rate) + g_component(
        F.col("uses") - F.col("toxic"), 1 - base_rate
    )
    predictive_df = term_counts.filter(
        (F.col("toxic") >= max(min_purity, base_rate) * F.col("uses"))
        & (g_stat >= MIN_EVIDENCE)
    )
    candidates = sorted(predictive_df.collect())

    # Drop stems that occur no more often than a more specific term, as they would only add false positives.
    redundant_stems = {
        (f"{term[:n]}*", uses)
        for term, uses, _ in candidates
        for n in STEM_LENGTHS
        if term[n:] != "*"
    }
    return [term for term, uses, _ in candidates if (term, uses) not in redundant_stems]


def _fit_label_model_from_texts(
    texts: DataFrame, groups: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    bits = 1 << np.arange(len(voters))
    votes_df = with_text_metrics(
        texts,
        lambda batch: {"votes": apply_voters(Terms(batch), voters) @ bits},
        "votes long",
        F.col("text"),
    )
    votes_df = (
        votes_df.select("text_hash", "votes")
        .distinct()
        .join(groups, "text_hash", "left")
    )
    votes_df = votes_df.select(
        F.coalesce("original", "text_hash"), "votes", "toxic"
    ).distinct()
    histogram = (
        votes_df.groupBy("votes", "toxic")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("toxic", "ascending")])
    )
    patterns, labels, counts = (column.to_numpy() for column in histogram.columns)
    return fit_label_model(patterns[:, None] & bits > 0, counts, labels)


def _fit_classifier(sample: DataFrame, untrained: Classifier) -> Classifier:
    """Minimize the cross-entropy against `toxic` using accelerated projected gradient descent.

    Term weights are constrained to be non-negative and the length weight non-positive. An L1 penalty keeps most at 0.
    """

    def extract_features(batch: pa.RecordBatch) -> dict:
        rows, columns, values = untrained.features(batch["text"])
        return {name: batch[name].take(rows) for name in ("text_hash", "toxic")} | {
            "column": columns,
            "value": values,
        }

    features = map_text_batches(
        sample,
        extract_features,
        "text_hash long, toxic double, column long, value double",
    ).toArrow()
    features = features.sort_by([("text_hash", "ascending"), ("column", "ascending")])
    _, toxic, columns, values = (column.to_numpy() for column in features.columns)
    rows = np.cumsum(columns == 0) - 1
    targets = toxic[columns == 0]
    n_weights = len(untrained.weights)

    step_size = 4 / (
        np.bincount(columns, values * np.bincount(rows, values)[rows], n_weights) + 1
    )
    lower_bounds = np.zeros(n_weights)
    upper_bounds = np.full(n_weights, np.inf)
    penalty = np.full(n_weights, SPARSITY)
    lower_bounds[:2], upper_bounds[1], penalty[:2] = -np.inf, 0, (0, -SPARSITY)
    weights = lookahead = untrained.weights
    for iteration in range(GRADIENT_STEPS):
        errors = _sigmoid(np.bincount(rows, lookahead[columns] * values)) - targets
        gradient = np.bincount(columns, errors[rows] * values, n_weights) + penalty
        # One non-toxic pseudo-observation keeps scores low when there is no training signal.
        gradient[0] += _sigmoid(lookahead[0])
        weights, prev_weights = (lookahead - step_size * gradient).clip(
            lower_bounds, upper_bounds
        ), weights
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return replace(untrained, weights=weights)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
