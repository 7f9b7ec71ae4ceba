"""Connected components by randomised contraction.

Each iteration ranks the nodes with a newly seeded hash and merges every node into the lowest-ranked node in its
neighbourhood. The graph shrinks by a constant factor per iteration in expectation, so even a long chain converges in
a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Before each iteration, every task contracts its local edges into star graphs with the same connectivity, which
resolves small components immediately. Once the remaining edges fit in a single task, one last local contraction
completes the computation.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize
from ledgerloom.skew import skew_safe_join, max_group_rows

# Number of Arrow batches a task contracts at a time, which bounds its memory usage.
_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for every `node` connected to another, given an edge list with columns `a` and `b`.

    The label is one of the component's nodes. Edges are range-partitioned by node, so give related nodes a common
    prefix to have them processed by the same task.
    """
    mappings = []
    for seed in itertools.count():
        edges = materialize(
            edges.filter(F.col("a") != F.col("b")).select("a", "b"), "edges"
        )
        if edges.count() <= max_group_rows(edges):
            break
        edges = materialize(
            _contract_local_components(
                edges.distinct().orderBy("a", "b"), seed, _BATCHES_PER_CHUNK
            ),
            "stars",
        )
        mappings.append(materialize(_label_by_min_neighbour(edges, seed), "merges"))
        # Both sides are materialized, so adaptive query execution can split partitions skewed by high-degree nodes.
        for endpoint in ("a", "b"):
            edges = edges.join(
                mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.withColumn(endpoint, F.col("component")).drop("component")

    star_edges = _contract_local_components(edges.coalesce(1), seed, None)
    endpoints = star_edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("component")
    )
    labels = materialize(endpoints.distinct(), "components")
    for mapping in reversed(mappings):
        joined = skew_safe_join(mapping, labels.toDF("component", "final"), "component")
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component")),
            "components",
        )
    return labels


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a copy of an in-memory union-find forest with the edges between `left` and `right` added.

    `roots[i]` is the lowest index connected to `i`.
    """
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _rank(node_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_col)


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(_rank(name, seed).alias("rank"), F.col(name).alias("node"))
            for name in ("a", "b")
        )
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _contract_local_components(
    edges: DataFrame, seed: int, batches_per_chunk: int | None
) -> DataFrame:
    ranked_edges = edges.withColumns(
        {"rank_a": _rank("a", seed), "rank_b": _rank("b", seed)}
    )
    return ranked_edges.mapInArrow(
        partial(_contract_partition, batches_per_chunk), edges.schema
    )


def _contract_partition(
    batches_per_chunk: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, link every node directly to the lowest-ranked node of its component in that chunk."""
    while chunk := list(itertools.islice(batches, batches_per_chunk)):
        endpoints = pa.concat_arrays(
            [batch[name] for name in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate(
            [batch[name] for name in ("rank_a", "rank_b") for batch in chunk]
        )
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        left, right = np.split(np.argsort(rank_order)[endpoints.indices], 2)

        roots = merge_roots(np.arange(len(nodes)), left, right)
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes.take(roots[leaves]), "b": nodes.take(leaves)})
