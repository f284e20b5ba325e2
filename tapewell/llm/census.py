"""Aggregate hashes across the corpus and return the per-hash results to each shard.

Text produces a hash every few bytes, so shuffling one row per hash would cost many times the size of the text.
Instead, documents are partitioned into shards of a few megabytes, and each shard sends its distinct hashes once,
packed into one request row per hash range. Each range reduces the values from all shards by hash and
sends back packed responses. The shard then recomputes its hashes and aligns the results with them.

A hot key costs its range only a few bytes per shard, so it does not cause task skew.
Hashes are truncated for the shuffle: distinct hashes may collide, but equal hashes always map to the same key.

Shard size grows with the square root of the corpus size, which keeps the packed rows full, up to a per-task
limit. Beyond a few tens of gigabytes, packing degrades, at worst to one row per distinct hash in a shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from tapewell.llm.words import to_binary_array, flatten_bytes

MIN_SHARD_BYTES = 2 << 20
MAX_SHARD_BYTES = 16 << 20
SHARDS_PER_RANGE = 2


@dataclass(frozen=True)
class Census:
    """The partitioning of one exchange. The number of shards determines the number of hash ranges."""

    n_shards: int
    shard_bytes: int

    @classmethod
    def of(cls, text_bytes: int, shard_bytes: int | None = None) -> "Census":
        shard_bytes = shard_bytes or min(
            max(64 * isqrt(text_bytes), MIN_SHARD_BYTES), MAX_SHARD_BYTES
        )
        return cls(max(1, ceil(text_bytes / shard_bytes)), shard_bytes)

    def keys(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct truncated hashes in ascending order, and each input hash's index into them."""
        return np.unique(
            hashes % np.uint64(ceil(self.n_shards / SHARDS_PER_RANGE) << 32),
            return_inverse=True,
        )

    def run(
        self,
        df: DataFrame,
        map_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        reduce_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
        finalize_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Hash-partition rows into shards by `doc_id`, and return the output of `finalize_fn` for each shard.

        `map_fn(shard)` returns the shard's `keys` and one unsigned integer value per key.
        `reduce_fn(offsets, shard_ids, values)` receives a range's entries, sorted by key and shard, with the offsets
        of each key's group, and returns one unsigned result per entry. Results of 0 add almost no shuffle cost.
        `finalize_fn(shard, results)` receives the results in the order of the shard's keys.
        None of the callbacks may depend on row order within a shard, which can change when a task is retried.
        """

        def map_shard(shard: pa.Table) -> pa.Table:
            return _pack_requests(shard["shard"][0].as_py(), *map_fn(shard))

        def reduce_range(requests: pa.Table) -> pa.Table:
            return _build_responses(requests.sort_by("shard"), reduce_fn)

        def finalize_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
            return finalize_fn(shard, _unpack_responses(responses.sort_by("range")))

        # Both groupings by shard reuse the same shuffle.
        shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(self.n_shards))
        map_groups, finalize_groups = (
            df.withColumn("shard", shard_id).groupBy("shard") for _ in range(2)
        )
        requests_df = map_groups.applyInArrow(
            map_shard, "range long, shard long, keys binary, facts binary"
        )
        responses_df = requests_df.groupBy("range").applyInArrow(
            reduce_range,
            "range long, shard long, n_keys long, is_answered binary, answers binary",
        )
        return finalize_groups.cogroup(responses_df.groupBy("shard")).applyInArrow(
            finalize_shard, schema
        )


def _pack_requests(shard_id: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    key_range = (keys >> np.uint64(32)).astype(np.int64)
    offsets = run_offsets(key_range)
    return pa.table(
        {
            "range": key_range[offsets[:-1]],
            "shard": np.full(len(offsets) - 1, shard_id),
            "keys": to_binary_array(keys.astype(np.uint32), offsets),
            "facts": to_binary_array(values, offsets),
        }
    )


def _build_responses(requests: pa.Table, reduce_fn: Callable) -> pa.Table:
    data, byte_offsets = flatten_bytes(requests["keys"].combine_chunks())
    keys = data.view(np.uint32)
    offsets = byte_offsets // 4
    shard_ids = requests["shard"].to_numpy()[offsets_to_parent_indices(offsets)]
    values = _unpack_uints(requests["facts"], len(keys))

    # Sorting keys packed with their indices is stable, and several times faster than an argsort.
    sorted_pairs = np.sort(
        keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    )
    sort_order = sorted_pairs.astype(np.uint32)
    sorted_results = reduce_fn(
        run_offsets(sorted_pairs >> np.uint64(32)),
        shard_ids[sort_order],
        values[sort_order],
    )
    results = np.empty_like(sorted_results)
    results[sort_order] = sorted_results

    nonzero_indices = np.flatnonzero(results)
    n_keys = np.diff(offsets)
    bitmap_offsets = lengths_to_offsets(-(-n_keys // 8))
    bits = np.zeros(8 * bitmap_offsets[-1], bool)
    bits[concat_ranges(8 * bitmap_offsets[:-1], n_keys)[nonzero_indices]] = True
    return pa.table(
        {
            "range": requests["range"],
            "shard": requests["shard"],
            "n_keys": n_keys,
            "is_answered": to_binary_array(np.packbits(bits), bitmap_offsets),
            "answers": to_binary_array(
                results[nonzero_indices], np.searchsorted(nonzero_indices, offsets)
            ),
        }
    )


def _unpack_responses(responses: pa.Table) -> np.ndarray:
    data, offsets = flatten_bytes(responses["is_answered"].combine_chunks())
    is_nonzero = np.unpackbits(data).view(bool)[
        concat_ranges(8 * offsets[:-1], responses["n_keys"].to_numpy())
    ]
    nonzero_results = _unpack_uints(responses["answers"], np.count_nonzero(is_nonzero))
    results = np.zeros(len(is_nonzero), np.int64)
    results[is_nonzero] = nonzero_results
    return results


def _unpack_uints(packed: pa.ChunkedArray, count: int) -> np.ndarray:
    """Decode the concatenated binary values as `count` unsigned integers of equal width."""
    data, _ = flatten_bytes(packed.combine_chunks())
    return data.view(f"u{len(data) // count}") if count else data
