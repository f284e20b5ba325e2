"""Graph algorithms whose iteration count is logarithmic in the size of the graph.

Each iteration is staged in the shared checkpoint directory. This truncates the lineage, so plans stay small
and losing an executor costs at most the current iteration.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewell.operators.joins import splittable_join
from tapewell.operators.relational import union_all
from tapewell.sources.scratch import stage, stage_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Assign a `component` label to every `node` that has an edge (`a`, `b`) to another node.

    The label is an arbitrary node of the component. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each iteration ranks the nodes by a newly seeded hash and merges each node into the
    lowest-ranked node it is known to be connected to. On average this removes at least a quarter of the nodes,
    regardless of topology. Tasks process partition-local batches of at most `edges_per_batch` edges,
    so the edges of a high-degree node never have to be shuffled to a single task.
    """
    node_type = edges.schema["a"].dataType.simpleString()

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_local_component_roots, _rebatch(batches, edges_per_batch))

    merges = []
    for seed in count():
        edges = edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct()
        edges, metrics = stage_with_metrics(edges, "edges", remaining=F.count("*"))
        if not metrics["remaining"]:
            break
        ranked = edges.withColumns(
            {
                f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        local_roots = ranked.mapInArrow(
            find_local_roots, f"node {node_type}, rank bigint, component {node_type}"
        )
        min_roots = local_roots.groupBy("node").agg(
            F.min(F.struct("rank", "component")).alias("best")
        )
        merges.append(stage(min_roots.select("node", "best.component"), "merges"))
        edges = _relabel_nodes(_relabel_nodes(edges, "a", merges[-1]), "b", merges[-1])

    labels = merges.pop() if merges else edges.toDF("node", "component")
    for previous_merge in reversed(merges):
        labels = stage(_relabel_nodes(previous_merge, "component", labels), "labels")
    return labels


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to the terminal `target` of its chain using pointer jumping.

    Nodes must be unique. Returns each node's final `target` and the number of `hops`; both are null
    if the chain leads into a cycle. Each iteration doubles the distance covered and resolves at least one
    node of every unresolved acyclic chain, so an iteration that resolves none means that only
    cyclic chains remain.
    """
    pending = pointers.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("done"),
    )
    pending, resolved = stage(pending, "pointers"), []
    while True:
        successors = union_all([pending, *resolved]).toDF(
            "target", "next_target", "next_hops", "next_done"
        )
        advanced = splittable_join(pending, successors, ["target"], "left").select(
            "node",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_done", F.lit(True)).alias("done"),
        )
        advanced, metrics = stage_with_metrics(
            advanced, "pointers", done=F.count_if("done"), rows=F.count("*")
        )
        resolved.append(advanced.filter("done"))
        pending = advanced.filter(~F.col("done"))
        if metrics["done"] in (0, metrics["rows"]):
            return union_all([*resolved, pending.select("node")]).drop("done")


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label, leaving unlabelled nodes unchanged."""
    joined = splittable_join(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup the input into batches of `size` rows. The last batch may be smaller."""
    buffered, remaining = [], size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffered, batch[:remaining]])
            batch = batch[remaining:]
            buffered = []
            remaining = size
        buffered.append(batch)
        remaining -= len(batch)
    if remaining < size:
        yield pa.Table.from_batches(buffered)


def _local_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within this batch of edges."""
    encoded = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    endpoints = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[endpoints] = np.concatenate([edges["a_rank"], edges["b_rank"]])

    # Renumber the nodes in rank order so that the lowest index has the lowest rank.
    rank_order = np.argsort(ranks)
    nodes = encoded.dictionary.take(rank_order)
    ranks = ranks[rank_order]
    a, b = np.split(np.argsort(rank_order)[endpoints], 2)

    parent = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return pa.record_batch(
        [nodes, ranks[parent], nodes.take(parent)], ["node", "rank", "component"]
    )
