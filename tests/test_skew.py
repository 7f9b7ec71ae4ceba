import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.ids import assign_unique_ids
from ledgerloom.operators.nearest import find_latest_in_range
from ledgerloom.skew import SkewAwareGroups, replicate_rows, skew_safe_join
from tests.support import collect_tuples, with_settings


@pytest.fixture
def skewed(spark):
    """Return 300 rows with skewed keys: a third have the key `hot` and a tenth of the rest have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 10 != 1, (F.col("id") % 40).cast("string")
    )
    value = F.when(F.col("id") % 7 != 0, (F.col("id") * 37) % 101 - 50)
    return spark.range(300).select("id", key.alias("key"), value.alias("value"))


def test_skew_handling_is_skipped_without_hot_keys(skewed):
    assert SkewAwareGroups.of(skewed, "key").heavy is None


def test_only_groups_over_limit_are_treated_as_skewed(skewed):
    assert set(
        collect_tuples(SkewAwareGroups.of(skewed, "key", limit=15).heavy, "key")
    ) == {("hot",), (None,)}


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_on_skewed_groups_match_brute_force(skewed, inclusive):
    aggregates = {
        "sums": {"summed": F.col("value")},
        "maxima": {"most": F.col("value")},
    }
    result_df = (
        SkewAwareGroups.of(skewed, "key", limit=15)
        .running([F.desc("id")], **aggregates, inclusive=inclusive)
        .rows
    )
    rows = collect_tuples(skewed)
    for row_id, key, _, running_sum, running_max in collect_tuples(result_df):
        window_values = [
            v
            for i, k, v in rows
            if k == key and v is not None and (i > row_id or inclusive and i == row_id)
        ]
        assert (running_sum, running_max) == (
            (sum(window_values), max(window_values)) if window_values else (None, None)
        )
    assert result_df.count() == len(rows)


def test_hot_key_is_distributed_evenly_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    numbered_df = (
        SkewAwareGroups.of(df, "key", limit=1_000)
        .running(["id"], sums={"number": F.lit(1)})
        .rows
    )
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("number") == F.col("id") + 1)
    )
    partition_sizes = [size for _, size in collect_tuples(partition_counts_df)]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 7_000


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_safe_join_matches_regular_join(spark, skewed, everything_is_hot, how):
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["hot", "7", "absent"], "label": [1, 2, 3]})
    )
    assert collect_tuples(
        skew_safe_join(skewed, lookup_df, "key", how=how)
    ) == collect_tuples(skewed.join(lookup_df, "key", how))


def test_row_numbers_are_consecutive_within_each_group(skewed, either_route):
    numbered_rows = collect_tuples(
        SkewAwareGroups.of(skewed, "key").numbered(["id"], "number").rows,
        "key",
        "id",
        "number",
    )
    for _, group in itertools.groupby(numbered_rows, key=lambda row: row[0]):
        row_numbers = [number for _, _, number in group]
        assert row_numbers == list(range(1, len(row_numbers) + 1))
    assert len(numbered_rows) == 300


@pytest.mark.parametrize(
    "old_id", ["id", "xxhash64(id)", "9223372036854775807 - id * 1000000000000"]
)
def test_assign_unique_ids_avoids_collisions(spark, old_id):
    existing_ids_df = spark.range(50_000).selectExpr(f"{old_id} AS txn_id")
    new_ids_df = assign_unique_ids(
        spark.range(200_000), ["id"], existing_ids_df
    ).select("txn_id")
    assert new_ids_df.union(existing_ids_df).distinct().count() == 250_000


def test_replicate_rows_emits_each_index_once_and_skips_non_positive_counts(spark):
    counts_df = spark.createDataFrame(pa.table({"n": [None, -1, 0, 1, 2_501]}))
    assert collect_tuples(replicate_rows(counts_df, F.col("n"), "index")) == [
        (1, 0),
        *((2_501, i) for i in range(2_501)),
    ]


@pytest.mark.parametrize(
    ("largest", "classes"), [(6, 0), (300, 0), (300, 2), (10**17, 0)]
)
def test_find_latest_in_range_matches_brute_force(
    spark, either_route, largest, classes
):
    rng = random.Random(largest)
    targets = [
        {
            "key": rng.randrange(2),
            "target": i,
            "at": rng.randrange(-40, 40),
            "size": rng.randrange(largest),
        }
        for i in range(150)
    ]
    ranges = (
        sorted(rng.choice(targets)["size"] + rng.randrange(-1, 2) for _ in range(2))
        for _ in range(150)
    )
    probes = [
        {
            "key": rng.randrange(3),
            "probe": i,
            "at": rng.randrange(-40, 60),
            "low": low,
            "high": high,
        }
        for i, (low, high) in enumerate(ranges)
    ]
    expected = {}
    for p, t in itertools.product(
        probes, sorted(targets, key=lambda t: (t["at"], t["target"]))
    ):
        if (
            p["key"] == t["key"]
            and p["at"] - 9 <= t["at"] <= p["at"]
            and p["low"] <= t["size"] <= p["high"]
        ):
            expected[p["probe"]] = t["target"]
    input_dfs = (
        spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in (probes, targets)
    )
    matched_df = find_latest_in_range(
        *input_dfs, ["key"], look_back=9, classes_per_octave=classes
    )
    assert dict(collect_tuples(matched_df, "probe", "target")) == expected


def test_connected_components_finds_chain_star_and_cycle_across_partitions(spark):
    chain = random.Random(0).sample([f"n{i}" for i in range(400)], 400)
    star = [f"leaf{i}" for i in range(100)]
    cycle = ["x", "y", "z", "x"]
    pairs = [
        *itertools.pairwise(chain),
        *(("hub", leaf) for leaf in star),
        *itertools.pairwise(cycle),
        ("me", "me"),
    ]
    edges_df = spark.createDataFrame(
        pa.Table.from_pylist([{"a": a, "b": b} for a, b in pairs * 2])
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labelled_nodes = collect_tuples(
            connected_components(edges_df), "component", "node"
        )
    components = [
        sorted(node for _, node in group)
        for _, group in itertools.groupby(labelled_nodes, key=lambda row: row[0])
    ]
    assert sorted(components) == sorted(
        [sorted(chain), sorted(["hub", *star]), ["x", "y", "z"]]
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(spark.sql("SELECT 'n' AS a, 'n' AS b")).count() == 0
