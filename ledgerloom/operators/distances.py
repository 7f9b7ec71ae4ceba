"""Multi-source shortest distances over the graph of users who share a payer.

Spark computes connected components in a number of iterations logarithmic in their size. Components that fit in one
task use an in-memory breadth-first search (BFS), regardless of depth. Only oversized components use a distributed,
level-by-level BFS.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import union_by_name
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import cached, materialize, new_scratch_path, task_count
from ledgerloom.skew import SkewAwareGroups


def compute_shortest_distances(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute `distance` and `nearest_origin` for each `user_id` in `edges` that is reachable from an origin.

    Ties are broken by the lowest origin ID. `edges` must contain distinct (`user_id`, `payer`) rows, with a bounded
    number of users per payer.
    """
    user_node, payer_node = (
        F.concat(F.lit(prefix), name)
        for prefix, name in (("user ", "user_id"), ("payer ", "payer"))
    )
    labels = connected_components(
        edges.select(payer_node.alias("a"), user_node.alias("b"))
    )
    labelled_edges = (
        edges.withColumn("node", payer_node).join(labels, "node").drop("node")
    )
    with_origin_flag = labelled_edges.join(
        origins.withColumn("is_origin", F.lit(True)), "user_id", "left"
    )
    components = SkewAwareGroups.of(
        materialize(with_origin_flag, "components"), "component"
    )

    partitioned = components.light.repartition("component").sortWithinPartitions(
        "component"
    )
    distances = partitioned.mapInArrow(
        _bfs_components, "user_id string, distance int, nearest_origin string"
    )
    return (
        distances
        if components.heavy is None
        else distances.unionByName(_distributed_bfs(components.heavy))
    )


def _bfs_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    results = (
        row
        for _, component_edges in itertools.groupby(edges, itemgetter("component"))
        for row in _local_bfs(component_edges)
    )
    row_type = pa.struct(
        {"user_id": pa.string(), "distance": pa.int32(), "nearest_origin": pa.string()}
    )
    while rows := list(itertools.islice(results, 10_000)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _local_bfs(edges: Iterable[dict]) -> Iterator[tuple[str, int, str]]:
    payers_by_user = defaultdict(list)
    users_by_payer = defaultdict(list)
    frontier = {}
    for edge in edges:
        payers_by_user[edge["user_id"]].append(edge["payer"])
        users_by_payer[edge["payer"]].append(edge["user_id"])
        if edge["is_origin"]:
            frontier[edge["user_id"]] = edge["user_id"]
    # The frontier stays sorted by origin, so each user is first visited from the nearest origin with the lowest ID.
    frontier, visited, distance = dict(sorted(frontier.items())), set(frontier), 0
    while frontier:
        next_frontier = {}
        for user_id, origin in frontier.items():
            yield user_id, distance, origin
            unvisited = {
                neighbour
                for payer in payers_by_user[user_id]
                for neighbour in users_by_payer.pop(payer, ())
            } - visited
            next_frontier |= dict.fromkeys(unvisited, origin)
            visited |= unvisited
        frontier, distance = next_frontier, distance + 1


def _distributed_bfs(edges: DataFrame) -> DataFrame:
    """Run a level-by-level BFS, writing each level once. The graph is pre-partitioned, so only frontiers are shuffled."""
    spark = edges.sparkSession
    levels_path = new_scratch_path(spark, "levels")
    reader = spark.read.schema("user_id string, nearest_origin string")
    adjacency = edges.groupBy("payer").agg(F.collect_list("user_id").alias("circle"))
    adjacency = adjacency.select(F.explode("circle").alias("user_id"), "circle")
    frontier = (
        edges.filter("is_origin")
        .selectExpr("user_id", "user_id AS nearest_origin")
        .distinct()
    )
    recent_levels = []
    with cached(
        adjacency.repartition(task_count(spark, edges), "user_id").sortWithinPartitions(
            "user_id"
        )
    ) as adjacency:
        for distance in itertools.count():
            frontier.write.parquet(f"{levels_path}/distance={distance}")
            level = reader.parquet(f"{levels_path}/distance={distance}")
            if level.isEmpty():
                return reader.parquet(levels_path).select(
                    "user_id", F.col("distance").cast("int"), "nearest_origin"
                )
            # The graph is undirected, so any visited neighbour is in the current or previous level.
            recent_levels = [level.select("user_id"), *recent_levels[:1]]
            neighbours = adjacency.join(level, "user_id").select(
                F.explode("circle").alias("user_id"), "nearest_origin"
            )
            is_visited = F.bool_or(F.isnull("nearest_origin")).alias("seen")
            candidates = union_by_name([neighbours, *recent_levels]).groupBy("user_id")
            frontier = (
                candidates.agg(
                    F.min("nearest_origin").alias("nearest_origin"), is_visited
                )
                .filter("NOT seen")
                .drop("seen")
            )
