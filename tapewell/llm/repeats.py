"""Exact substring deduplication across documents by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum match length. Each shard of the corpus sorts its suffixes locally and
emits their BWTs. Merging these yields longest common prefixes (LCPs), and so the intervals of equal windows. In
each interval the window is kept in the document with the smallest id and removed from the others.

A single global merge would need one shuffle of the corpus per byte of window length, so the work is first
partitioned losslessly into many small merges:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a fixed, shorter length. Equal windows
   have equal anchors, and adjacent windows usually share one.
2. A `Census` drops anchors that occur in only one document and routes the rest to a bucket based on their first
   occurrence. All copies of a passage are therefore shuffled to the same bucket in long contiguous chunks.
3. A hot anchor, which occurs in very many documents, is split across several buckets. Duplicates found there are
   final; the few remaining windows are compared in a further, much smaller pass where each is its own anchor.

Hashes are used only for routing. The merge alone determines whether two windows are equal, so the result is exact.
"""

from dataclasses import dataclass
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.llm import bwt
from tapewell.llm.arrays import (
    HASH_MULTIPLIER,
    batch_slices,
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    is_run_start,
    segment_sums,
)
from tapewell.llm.census import Census
from tapewell.llm.frames import compute_and_checkpoint, sanitize_text, with_text_metrics
from tapewell.llm.words import to_binary_array, flatten_bytes
from tapewell.operators.relational import union_all
from tapewell.sources.scratch import stage_with_metrics

TEXT_PER_BUCKET = 1 << 20
WINDOWS_PER_STRING = 512
SYMBOLS_PER_SORT = 1 << 16
WINDOWS_PER_SCAN = 1 << 14

# Per-shard anchor stats are packed into 16 bits: the 4 KiB block of the first occurrence, and the document count.
_BLOCK_BITS, _COUNT_BITS = 12, 7
_MAX_COUNT = (1 << _COUNT_BITS) - 1

# Source location of a string in a BWT. Equal strings within a shard are stored once, with multiple origins.
_ORIGIN = np.dtype(
    [
        ("string", "i4"),
        ("doc_id", "i8"),
        ("text_hash", "i8"),
        ("start", "i4"),
        ("is_split", "?"),
    ]
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    docs_per_merge: int = 100,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove from each `text` all substrings of at least `min_bytes` bytes that also occur under a smaller `doc_id`.

    Substrings are matched against the original input and never span two documents. Every row is returned, with

    - `n_bytes` and `n_removed`: the UTF-8 size of its text, and the number of bytes removed;
    - `removed`: the maximal removed spans as byte offsets `start` and `end`, in order;
    - `kept_bytes`: the remaining bytes, concatenated;
    - `kept_text`: the remaining text, without partial characters left at span boundaries.

    These replace columns of the same name. Null text is treated as empty. A text is unchanged if it is too short,
    only repeats itself, or has a null `doc_id`. Rows with the same `doc_id` are not deduplicated against each
    other. A very long text is processed whole, in one shard. Empty input produces empty output.

    `docs_per_merge` and `shard_bytes` control task size and never affect the result.
    """
    if min_bytes < 1 or docs_per_merge < 4:
        raise ValueError("min_bytes must be at least 1, and docs_per_merge at least 4")
    join_keys = {
        "_doc_id": F.col("doc_id").cast("long"),
        "_text_hash": F.xxhash64(sanitize_text()),
    }
    texts = docs.select(
        *join_keys.values(), F.lit(0).cast("long"), sanitize_text().cast("binary")
    )
    texts = texts.toDF("doc_id", "text_hash", "start", "bytes")
    texts = texts.filter(F.isnotnull("doc_id") & (F.length("bytes") >= min_bytes))

    def aggregate_spans_by_doc() -> DataFrame:
        spans = _find_duplicate_spans(
            texts, min_bytes, docs_per_merge, shard_bytes
        ).groupBy("doc_id", "text_hash")
        return spans.agg(
            *[F.sort_array(F.collect_list(bound)) for bound in ("start", "end")]
        ).toDF(*join_keys, "_starts", "_ends")

    spans = compute_and_checkpoint(docs.sparkSession, aggregate_spans_by_doc, "repeats")
    return with_text_metrics(
        docs.drop(*spans.columns)
        .withColumns(join_keys)
        .join(spans, list(join_keys), "left"),
        _remove_spans,
        "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>,"
        " kept_bytes binary, kept_text string",
        sanitize_text().cast("binary"),
        F.col("_starts"),
        F.col("_ends"),
    ).drop(*spans.columns)


def _find_duplicate_spans(
    passages: DataFrame, min_bytes: int, docs_per_merge: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte ranges covering exactly the windows that occur in an earlier document."""
    duplicate_dfs = []
    unresolved_bytes = passages.agg(F.sum(F.length("bytes"))).first()[0] or 0
    for pass_idx in count():
        anchor_bytes = min_bytes if pass_idx else max(1, min_bytes * 3 // 5)
        dedup = _DedupPass(
            Census.of(unresolved_bytes, shard_bytes),
            min_bytes,
            anchor_bytes,
            docs_per_merge,
            pass_idx,
        )
        result_df, metrics = stage_with_metrics(
            dedup.run(passages), "windows", undecided=F.sum(F.length("bytes"))
        )
        duplicate_dfs.append(result_df.filter("is_repeat"))
        passages = result_df.filter(~F.col("is_repeat")).select(passages.columns)
        if not (unresolved_bytes := metrics["undecided"]):
            return union_all(duplicate_dfs)


class _Runs(NamedTuple):
    """Runs of consecutive windows that share a value. `start` is a byte offset within the shard."""

    passage: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    value: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Runs":
        return _Runs(*(column[selection] for column in self))

    def joined(self) -> "_Runs":
        """Merge adjacent runs that have the same passage and value."""
        first_idx = np.flatnonzero(
            is_run_start(self.passage) | is_run_start(self.value)
        )
        return self.take(first_idx)._replace(
            n_windows=np.add.reduceat(self.n_windows, first_idx)
        )

    def cut_to(self, max_windows: int) -> "_Runs":
        """Split runs into chunks of at most `max_windows` windows."""
        n_parts = -(-self.n_windows // max_windows)
        parent = self.take(offsets_to_parent_indices(lengths_to_offsets(n_parts)))
        offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * max_windows
        return parent._replace(
            start=parent.start + offsets,
            n_windows=np.minimum(parent.n_windows - offsets, max_windows),
        )


@dataclass(frozen=True)
class _DedupPass:
    """One deduplication pass: count and route anchors, build per-shard BWTs, and merge them by bucket."""

    census: Census
    window_bytes: int
    anchor_bytes: int
    docs_per_merge: int
    seed: int

    def run(self, passages: DataFrame) -> DataFrame:
        """Return the runs of duplicate windows, plus the unresolved runs with their bytes."""
        bwt_df = self.census.run(
            passages,
            self.report,
            self.route,
            self.transform,
            "bucket long, transform binary, origins binary",
        )
        return bwt_df.groupBy("bucket").applyInArrow(
            lambda bucket: self.merge(bucket),
            "doc_id long, text_hash long, start long, end long, is_repeat boolean, bytes binary",
        )

    def report(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's anchor keys and their packed stats (first block and document count)."""
        shard = _sort_shard(shard)
        runs = self._anchored(*flatten_bytes(shard["bytes"].combine_chunks()))
        keys, key_idx = self.census.keys(runs.value)
        doc_idx = np.cumsum(is_run_start(shard["doc_id"].to_numpy()))[runs.passage]
        n_documents = np.bincount(distinct(key_idx << 31 | doc_idx) >> 31)
        first_pos = np.full(len(keys), runs.start[-1])
        np.minimum.at(first_pos, key_idx, runs.start)
        return keys, (
            first_pos >> _BLOCK_BITS << _COUNT_BITS
            | np.minimum(n_documents, _MAX_COUNT)
        ).astype(np.uint16)

    def route(
        self, offsets: np.ndarray, shards: np.ndarray, stats: np.ndarray
    ) -> np.ndarray:
        """Return 0 for a single-document anchor, otherwise its 1-based bucket with a split flag in the lowest bit.

        Split counts are powers of two so that adjacent anchors of a passage are partitioned the same way.
        """
        anchor = offsets_to_parent_indices(offsets)
        n_documents = segment_sums(stats & _MAX_COUNT, offsets)[anchor]
        shared = np.flatnonzero(n_documents > 1)
        anchor = anchor[shared]
        shards = shards[shared]
        blocks = stats[shared] >> _COUNT_BITS
        n_parts = 1 << np.ceil(
            np.log2(np.maximum(n_documents[shared] / self.docs_per_merge, 1))
        ).astype(np.int64)
        _, first_idx, part_idx = np.unique(
            anchor << 32 | shards % n_parts, return_index=True, return_inverse=True
        )
        is_split = np.bincount(anchor[first_idx])[anchor] > 1
        location_hash = (
            mix64(shards[first_idx] << 16 | blocks[first_idx]) >> np.uint64(32)
        ).astype(np.int64)
        n_buckets = self.census.n_shards * ceil(
            self.census.shard_bytes / TEXT_PER_BUCKET
        )
        routes = np.zeros(len(stats), np.uint32)
        routes[shared] = (location_hash[part_idx] % n_buckets + 1) << 1 | is_split
        return routes

    def transform(self, shard: pa.Table, routes: np.ndarray) -> pa.Table:
        """Build one BWT per bucket from the distinct strings that the shard routes to it."""
        shard = _sort_shard(shard)
        data, offsets = flatten_bytes(shard["bytes"].combine_chunks())
        runs = self._anchored(data, offsets)
        runs = runs._replace(value=routes[self.census.keys(runs.value)[1]]).joined()
        runs = runs.take(runs.value > 0).cut_to(WINDOWS_PER_STRING)
        runs = runs.take(np.argsort(runs.value, kind="stable"))

        origins = np.zeros(len(runs.start), _ORIGIN)
        origins["start"] = (
            shard["start"].to_numpy()[runs.passage] + runs.start - offsets[runs.passage]
        )
        origins["is_split"] = runs.value & 1
        for name in ("doc_id", "text_hash"):
            origins[name] = shard[name].to_numpy()[runs.passage]

        lengths = runs.n_windows + self.window_bytes - 1
        batches = list(
            batch_slices(lengths_to_offsets(lengths + 1), SYMBOLS_PER_SORT)
        ) or [slice(0)]
        return pa.concat_tables(
            _build_bucket_bwts(
                data,
                runs.start[batch],
                lengths[batch],
                runs.value[batch] >> 1,
                origins[batch],
            )
            for batch in batches
        ).combine_chunks()

    def merge(self, bucket: pa.Table) -> pa.Table:
        """Merge a bucket's BWTs and flag duplicate windows using the minimum `doc_id` of each LCP interval."""
        bwt_data, offsets = flatten_bytes(bucket["transform"].combine_chunks())
        merged = bwt.merge(bwt_data, offsets, self.window_bytes)
        string_offsets = np.append(
            0, np.flatnonzero(merged.symbols == bwt.TERMINATOR) + 1
        )

        packed, packed_offsets = flatten_bytes(bucket["origins"].combine_chunks())
        origins = packed.view(_ORIGIN)
        first_strings = np.searchsorted(string_offsets, offsets)
        string_idx = (
            origins["string"]
            + first_strings[
                offsets_to_parent_indices(packed_offsets // _ORIGIN.itemsize)
            ]
        )
        min_doc_ids = np.full(len(string_offsets) - 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, string_idx, origins["doc_id"])

        # Suffix status: from its interval's earliest document (0), duplicate (1), or shorter than a window (-1).
        doc_ids = np.repeat(min_doc_ids, np.diff(string_offsets))[merged.suffixes]
        intervals = np.append(
            np.flatnonzero(merged.common_prefixes < self.window_bytes), len(doc_ids)
        )
        statuses = np.empty(len(doc_ids), np.int8)
        statuses[merged.suffixes] = doc_ids > np.minimum.reduceat(
            doc_ids, intervals[:-1]
        ).repeat(np.diff(intervals))
        statuses[string_offsets[1:, None] - 1 - np.arange(self.window_bytes)] = -1

        # Expand each string's runs of equal status to all its origins, skipping the final run of short suffixes.
        runs = run_offsets(statuses)
        first_runs = np.searchsorted(runs, string_offsets)
        n_runs = np.diff(first_runs)[string_idx] - 1
        run_idx = concat_ranges(first_runs[string_idx], n_runs)
        origins = origins.repeat(n_runs)
        string_idx = string_idx.repeat(n_runs)
        is_duplicate = (statuses[runs[run_idx]] == 1) | (
            origins["doc_id"] > min_doc_ids[string_idx]
        )
        is_unresolved = origins["is_split"] & ~is_duplicate
        start = origins["start"] + runs[run_idx] - string_offsets[string_idx]
        length = np.diff(runs)[run_idx] + self.window_bytes - 1
        unresolved_length = length * is_unresolved
        return pa.table(
            {
                "doc_id": origins["doc_id"].copy(),
                "text_hash": origins["text_hash"].copy(),
                "start": start,
                "end": start + length,
                "is_repeat": is_duplicate,
                "bytes": to_binary_array(
                    merged.symbols[concat_ranges(runs[run_idx], unresolved_length)] - 1,
                    lengths_to_offsets(unresolved_length),
                ),
            }
        ).filter(is_duplicate | is_unresolved)

    def _anchored(self, data: np.ndarray, offsets: np.ndarray) -> _Runs:
        """Return the runs of windows that lie within one passage and share an anchor."""
        window_ends = offsets[1:] - self.window_bytes + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets], is_boundary[window_ends] = True, True
        starts, anchors = [], []
        for offset in range(0, window_ends[-1], WINDOWS_PER_SCAN):
            chunk = data[offset : offset + WINDOWS_PER_SCAN + self.window_bytes - 1]
            hashes = _substring_hashes(chunk, self.anchor_bytes, self.seed)
            min_hashes = _sliding_min(hashes, self.window_bytes - self.anchor_bytes + 1)
            changes = np.flatnonzero(
                is_run_start(min_hashes)
                | is_boundary[offset : offset + len(min_hashes)]
            )
            starts.append(offset + changes)
            anchors.append(min_hashes[changes])
        start = np.concatenate(starts)
        passage = np.searchsorted(offsets, start, "right") - 1
        runs = _Runs(
            passage,
            start,
            np.diff(start, append=window_ends[-1]),
            np.concatenate(anchors),
        )
        return runs.take(start < window_ends[passage])


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_hash", "start")]
    )


def _substring_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash every substring of `length` bytes using prefix doubling."""
    hashes = mix64(np.arange(256) + 256 * seed + 1).take(data)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] ^ hashes[:-step] >> np.uint64(29)
        ) * HASH_MULTIPLIER + hashes[step:]
        covered += step
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_bucket_bwts(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    origins: np.ndarray,
) -> pa.Table:
    """Return one row per bucket with its BWT and origins. The input strings must be sorted by bucket."""
    dict_codes = (
        to_binary_array(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        .dictionary_encode()
        .indices
    )
    _, unique_idx, string_idx = np.unique(
        buckets << 31 | dict_codes.to_numpy(), return_index=True, return_inverse=True
    )
    bucket_offsets = run_offsets(buckets)
    unique_offsets = run_offsets(buckets[unique_idx])
    origins["string"] = (
        string_idx - unique_offsets[offsets_to_parent_indices(bucket_offsets)]
    )

    # UTF-8 never uses the byte 255, so adding one makes room for the terminator.
    offsets = lengths_to_offsets(lengths[unique_idx] + 1)
    symbols = (
        data.take(
            concat_ranges(starts[unique_idx], lengths[unique_idx] + 1), mode="clip"
        )
        + 1
    )
    symbols[offsets[1:] - 1] = bwt.TERMINATOR
    return pa.table(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "transform": to_binary_array(
                bwt.transform(symbols, offsets[unique_offsets]), offsets[unique_offsets]
            ),
            "origins": to_binary_array(origins, bucket_offsets),
        }
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> dict[str, list]:
    """Merge and remove each text's spans. Starts and ends are sorted separately; end < next start marks a gap."""
    columns = {
        name: []
        for name in ("n_bytes", "n_removed", "removed", "kept_bytes", "kept_text")
    }
    for text, start, end in zip(
        *(column.to_numpy(zero_copy_only=False) for column in (texts, starts, ends))
    ):
        removed = []
        if start is not None:
            is_gap = start[1:] > end[:-1]
            removed = list(
                zip(
                    start[np.append(True, is_gap)].tolist(),
                    end[np.append(is_gap, True)].tolist(),
                )
            )
        boundaries = [0, *(bound for span in removed for bound in span), len(text)]
        kept_parts = [text[lo:hi] for lo, hi in zip(boundaries[::2], boundaries[1::2])]
        columns["n_bytes"].append(len(text))
        columns["n_removed"].append(len(text) - sum(map(len, kept_parts)))
        columns["removed"].append(removed)
        columns["kept_bytes"].append(b"".join(kept_parts))
        columns["kept_text"].append(
            "".join(part.decode(errors="ignore") for part in kept_parts)
        )
    return columns
