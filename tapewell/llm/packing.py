"""Pack token chunks into fixed-length sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its size depends on the sequence length and not on
the corpus size. Each chunk is then assigned to a slot in the plan by its global rank.
"""

from collections import Counter
from collections.abc import Mapping
from heapq import heappop, heappush
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.llm.frames import with_row_index
from tapewell.llm.tokens import TOKEN_DTYPE
from tapewell.operators.relational import literal_table
from tapewell.session import shuffle_partitions
from tapewell.sources.scratch import stage

TOKENS_PER_BLOCK = 1 << 22
BLOCKS_PER_PARTITION = 4


class PackingPattern(NamedTuple):
    """A layout shared by `n_packs` sequences, each with chunks of the given `lengths` totalling `used` tokens."""

    used: int
    lengths: tuple[int, ...]
    n_packs: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Build packing patterns by assigning lengths, in descending order, to the least-filled packs."""
    patterns: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], n_packs: int) -> None:
        if lengths and n_packs:
            heappush(patterns, PackingPattern(sum(lengths), lengths, n_packs))

    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned and patterns and patterns[0].used + length <= capacity:
            shortest = heappop(patterns)
            n_assigned = min(n_unassigned, shortest.n_packs)
            push_pattern((*shortest.lengths, length), n_assigned)
            push_pattern(shortest.lengths, shortest.n_packs - n_assigned)
            n_unassigned -= n_assigned
        # No existing pack has room for the remaining chunks, so fill each new pack with as many as fit.
        n_full, remainder = divmod(n_unassigned, capacity // length)
        push_pattern((length,) * (capacity // length), n_full)
        push_pattern((length,) * remainder, 1)
    return sorted(patterns, reverse=True)


def pack_pieces(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` based on its `length`. Both start at 0 and leave no gaps.

    Existing columns with these names are overwritten; all others are preserved. Chunks of equal length are ordered
    by a content hash, and duplicate chunks each get their own slot. Raises ValueError if a length is null, below 1
    or above `capacity`. Empty input returns an empty DataFrame.
    """
    chunks_df = stage(
        chunks_df.drop("sequence_id", "offset", "_rank", "_blocks", "_slot"), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots_df = literal_table(
        chunks_df.sparkSession,
        _slots(shortest_pack_first(histogram, capacity)),
        "length long, _slot struct<first_rank: long, n_ranks: long, per_pack: long, sequence: long, offset: long>",
    )
    slot = F.col("_slot")
    rank_in_slot = F.col("_rank") - slot.first_rank
    assigned_df = (
        _rank_pieces(chunks_df, histogram)
        .join(F.broadcast(slots_df), "length")
        .filter(rank_in_slot.between(0, slot.n_ranks - 1))
    )
    return assigned_df.withColumns(
        {
            "sequence_id": slot.sequence
            + F.call_function("div", rank_in_slot, slot.per_pack),
            "offset": slot.offset + rank_in_slot % slot.per_pack * F.col("length"),
        }
    ).drop("_rank", "_slot")


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ordered `doc_ids` and `lengths`, `n_tokens` and concatenated `token_ids`.

    Token ids are padded to `capacity` unless the token count is a power of two, which can be batched as is.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.reduce(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little")),
    )
    return sequences_df.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, concatenated)
        .otherwise(padded)
        .alias("token_ids"),
    )


def _rank_pieces(chunks_df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank chunks by length and content hash. Frequent lengths are split into hash ranges sorted independently."""
    spark = chunks_df.sparkSession
    lengths = sorted(histogram)
    n_tokens = sum(length * count for length, count in histogram.items())
    block_tokens = min(
        TOKENS_PER_BLOCK, n_tokens / (BLOCKS_PER_PARTITION * shuffle_partitions(spark))
    )
    n_blocks = [ceil(length * histogram[length] / block_tokens) for length in lengths]
    blocks_df = literal_table(
        spark,
        zip(lengths, zip(accumulate(n_blocks, initial=0), n_blocks)),
        "length long, _blocks struct<first: long, n: long>",
    )
    content_hash = F.xxhash64(F.struct(chunks_df["*"])).bitwiseAND((1 << 63) - 1)
    block_id = F.col("_blocks.first") + F.shiftright(
        F.shiftright(content_hash, 32) * F.col("_blocks.n"), 31
    )
    return with_row_index(
        chunks_df.join(F.broadcast(blocks_df), "length"),
        "_rank",
        block_id,
        content_hash,
    ).drop("_blocks")


def _slots(patterns: list[PackingPattern]) -> list[tuple]:
    """Return the chunk rank range and its starting sequence and offset for each distinct length in each pattern."""
    slots, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in Counter(pattern.lengths).items():
            slots.append(
                (length, per_pack * pattern.n_packs, per_pack, sequence_id, offset)
            )
            offset += length * per_pack
        sequence_id += pattern.n_packs
    slots.sort()
    first_ranks = accumulate((n_ranks for _, n_ranks, *_ in slots), initial=0)
    return [
        (length, (first_rank, *rest))
        for first_rank, (length, *rest) in zip(first_ranks, slots)
    ]
