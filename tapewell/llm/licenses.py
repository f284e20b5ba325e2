"""License notice detection using an exact set-containment join between text blocks and templates.

Tokens are word bigrams, so matching is sensitive to word order but ignores line breaks and punctuation. Blocks
are twice as long as the longest template and overlap by half, so every notice fits entirely within one. Tokens
are ordered by corpus frequency, and candidates must pass the prefix, length and positional filters of
Xiao et al. (2008) before their overlap is computed. None of these filters causes false negatives.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewell.llm.arrays import distinct, offsets_to_parent_indices, run_offsets
from tapewell.llm.frames import compute_and_checkpoint, sanitize_text, with_text_metrics
from tapewell.llm.license_texts import TEMPLATES, LicenseTemplate
from tapewell.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    lookup_indices,
    split_words,
)
from tapewell.operators.relational import literal_table
from tapewell.sources.scratch import stage

_SCAN_SCHEMA = (
    "n_words long, mentions array<struct<word: long, label: string>>,"
    " blocks array<struct<first_word: long, tokens: array<int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
    phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan for license notices, returning `doc_id`, `n_words`, `matches` and `mentions` for each input row.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    A match is a block containing at least `threshold` of a template's tokens, reported as `first_word`, `label`
    and `containment`. Only the top-scoring templates per block and family are kept, including ties. A mention
    is an exact occurrence of one of the `phrases`, reported as its `word` index and the phrase's `label`.

    Texts are scanned in full regardless of length, and null text is treated as empty. Rows with null or
    duplicate IDs are scanned independently. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scanner = _LicenseScanner(templates, phrases or {})

    def scan() -> DataFrame:
        scanned = with_text_metrics(
            docs.select("doc_id", "text"), scanner.scan, _SCAN_SCHEMA, sanitize_text()
        ).drop("text")
        scanned = stage(
            scanned.withColumn("row", F.monotonically_increasing_id()), "license-blocks"
        )
        block_matches = _containment_join(
            scanned.select("row", F.inline("blocks")), scanner, threshold
        )

        max_containment = F.max("containment").over(
            Window.partitionBy("row", "first_word", "family")
        )
        block_matches = block_matches.withColumn("best", max_containment).filter(
            "containment = best"
        )
        matches = F.array_sort(
            F.collect_set(F.struct("first_word", "label", "containment"))
        )
        joined = scanned.join(
            block_matches.groupBy("row").agg(matches.alias("matches")), "row", "left"
        )
        return joined.select(
            "doc_id",
            "n_words",
            F.coalesce("matches", F.array()).alias("matches"),
            "mentions",
        )

    return compute_and_checkpoint(docs.sparkSession, scan, "licenses")


class _LicenseScanner:
    """Extracts phrase mentions and each block's template tokens; other tokens cannot contribute to an overlap."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
    ) -> None:
        tokenized = _words(
            pa.array(
                [*(template.text for template in templates), *phrases], pa.string()
            )
        )
        sequences = [
            tokenized.ids[start:end].astype(np.int64)
            for start, end in pairwise(tokenized.offsets)
        ]
        self.templates = templates
        self.vocabulary = tokenized.vocabulary.to_pylist()
        self.phrases = list(zip(sequences[len(templates) :], phrases.values()))
        bigrams = [
            self._pair(word_ids[:-1], word_ids[1:])
            for word_ids in sequences[: len(templates)]
        ]
        if not bigrams or not all(map(len, bigrams + sequences)):
            raise ValueError(
                "there must be a template; each needs two words, and each phrase one"
            )
        self.pairs = distinct(np.concatenate(bigrams))
        self.token_sets = [
            np.searchsorted(self.pairs, distinct(template_bigrams))
            for template_bigrams in bigrams
        ]
        self.stride = max(map(len, bigrams))

    def scan(self, texts: pa.Array) -> dict:
        words = _words(texts)
        word_ids = lookup_indices(words.vocabulary, self.vocabulary)[words.ids]
        rows = offsets_to_parent_indices(words.offsets)
        return {
            "n_words": np.diff(words.offsets),
            "mentions": self._mentions(word_ids, rows, words.offsets),
            "blocks": self._blocks(word_ids, rows, words.offsets),
        }

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * len(self.vocabulary) + second

    def _mentions(
        self, word_ids: np.ndarray, rows: np.ndarray, offsets: np.ndarray
    ) -> list[list[tuple]]:
        mentions = [[] for _ in offsets[1:]]
        for phrase, label in self.phrases:
            positions = np.flatnonzero(word_ids == phrase[0])
            positions = positions[
                positions + len(phrase) <= offsets[rows[positions] + 1]
            ]
            for i, word_id in enumerate(phrase):
                positions = positions[word_ids[positions + i] == word_id]
            for position in positions:
                mentions[rows[position]].append(
                    (position - offsets[rows[position]], label)
                )
        return [sorted(row_mentions) for row_mentions in mentions]

    def _blocks(
        self, word_ids: np.ndarray, rows: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        positions = np.flatnonzero(
            (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (rows[:-1] == rows[1:])
        )
        bigrams = self._pair(word_ids[positions], word_ids[positions + 1])
        in_template = np.isin(bigrams, self.pairs)
        positions = positions[in_template]
        tokens = np.searchsorted(self.pairs, bigrams[in_template])

        # A block's ID is the position of its first word in the batch. Each token belongs to at most two blocks.
        text_start = offsets[rows[positions]]
        curr_block = positions - (positions - text_start) % self.stride
        prev_block = np.maximum(curr_block - self.stride, text_start)
        block_ids, tokens = np.divmod(
            distinct(np.append(prev_block, curr_block) << 32 | np.tile(tokens, 2)),
            1 << 32,
        )
        block_offsets = run_offsets(block_ids)
        starts = block_ids[block_offsets[:-1]]
        columns = [
            starts - offsets[rows[starts]],
            pa.ListArray.from_arrays(block_offsets, tokens.astype(np.int32)),
        ]
        blocks = pa.StructArray.from_arrays(columns, ["first_word", "tokens"])
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), blocks)


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), LETTERS_AND_DIGITS)


def _containment_join(
    blocks: DataFrame, scanner: _LicenseScanner, threshold: float
) -> DataFrame:
    """Return all (block, template) pairs where the block contains at least `threshold` of the template's tokens."""
    frequencies = np.zeros(len(scanner.pairs), np.int64)
    for token, count in (
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    ):
        frequencies[token] = count
    token_ranks = np.argsort(np.argsort(frequencies, kind="stable"))
    rank_lookup = F.expr(f"array({', '.join(map(str, token_ranks))})")
    blocks = blocks.withColumn(
        "tokens", F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    )

    min_fraction = Fraction(threshold).limit_denominator(10_000)
    templates = literal_table(
        blocks.sparkSession,
        [
            (
                i,
                template.label,
                template.family,
                np.sort(token_ranks[tokens]),
                ceil(min_fraction * len(tokens)),
            )
            for i, (template, tokens) in enumerate(
                zip(scanner.templates, scanner.token_sets)
            )
        ],
        "template int, label string, family string, wanted array<int>, needed int",
    )
    prefixes = templates.selectExpr(
        "template",
        "needed",
        "size(wanted) AS n_wanted",
        "posexplode(wanted) AS (wanted_place, token)",
    ).filter("n_wanted - wanted_place >= needed")

    # Length and prefix filters: the block needs enough tokens both in total and from the matched token onward.
    probes = blocks.select("*", F.posexplode("tokens").alias("place", "token"))
    hits = probes.join(F.broadcast(prefixes), "token")
    hits = hits.filter("size(tokens) >= needed").filter(
        "size(tokens) - place >= needed"
    )

    # Positional filter: the overlap is at most the matches so far plus the tokens after the last match.
    max_overlap = F.count("*") + F.min(
        F.expr("least(size(tokens) - place, n_wanted - wanted_place) - 1")
    )
    candidates = hits.groupBy("row", "first_word", "tokens", "template", "needed").agg(
        max_overlap.alias("at_most")
    )
    candidates = candidates.filter("at_most >= needed").join(
        F.broadcast(templates), ["template", "needed"]
    )

    overlap = F.size(F.array_intersect("tokens", "wanted"))
    verified = candidates.filter(overlap >= F.col("needed"))
    return verified.select(
        "row",
        "first_word",
        "label",
        "family",
        (overlap / F.size("wanted")).alias("containment"),
    )
