import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.neighbours import (
    QuantizationSettings,
    Quantizer,
    find_nearest_neighbours,
    unpack_signs,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_table, collect_tuples


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def assert_close_to_brute_force(actual, rows, k, min_recall):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    exact_scores, top_k_pairs = {}, set()
    for query_id, query in zip(ids, vectors):
        if query_id % 20 == 0:
            scores = {
                (query_id, vec_id): score
                for vec_id, score in zip(ids, vectors @ query)
                if vec_id != query_id
            }
            exact_scores |= scores
            top_k_pairs |= set(
                sorted(scores, key=lambda pair: (-scores[pair], pair))[:k]
            )
    assert len(actual) == len(top_k_pairs)
    assert [score for *_, score in actual] == pytest.approx(
        [exact_scores[q, vec_id] for q, _, vec_id, _ in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len(
        top_k_pairs & {(q, vec_id) for q, _, vec_id, _ in actual}
    ) >= min_recall * len(top_k_pairs)


def test_estimates_are_unbiased_and_error_bounds_hold_and_prune_candidates():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((4_000, 50)) + 3
    queries = rng.standard_normal((50, 50))
    quantizer = Quantizer.around(vectors.mean(axis=0))
    codes, scale, error = quantizer.encode(vectors)
    assert codes.shape == (4_000, 32)
    estimates = quantizer.estimate(queries, unpack_signs(codes), scale)
    exact = queries @ vectors.T
    std_error = np.linalg.norm(queries, axis=1)[:, None] * error
    z_scores = (estimates - exact) / std_error
    assert (
        abs(z_scores.mean()) < 0.02
        and z_scores.std() < 1.05
        and (z_scores < -2.5).mean() < 0.01
    )
    assert (estimates + 2.5 * std_error >= np.sort(exact)[:, [-20]]).mean() < 0.06


def test_recall_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((8, 24))[rng.integers(8, size=1_500)]
    rows = list(
        zip(
            range(-700, 800),
            (
                (centroids + rng.standard_normal((1_500, 24))) * rng.random((1_500, 1))
            ).tolist(),
        )
    )
    vectors = embeddings(spark, rows)
    settings = QuantizationSettings(shard_rows=400, block_rows=30)
    actual = collect_tuples(
        find_nearest_neighbours(
            vectors.filter("vec_id % 20 = 0"), vectors, 10, settings
        )
    )
    assert_close_to_brute_force(actual, rows, 10, 0.98)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    rng = np.random.default_rng(2)
    duplicate = (3 * rng.standard_normal(16)).tolist()
    vectors = embeddings(
        spark,
        [
            (n, duplicate if n % 3 == 0 else rng.standard_normal(16).tolist())
            for n in range(900)
        ],
    )
    actual = collect_tuples(
        find_nearest_neighbours(vectors.filter("vec_id = 6"), vectors, 5),
        "rank",
        "vec_id",
    )
    assert actual == [(1, 0), (2, 3), (3, 9), (4, 12), (5, 15)]


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [float("nan"), 1],
        [1, float("inf")],
        [-float("inf"), 1],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (2, [-1, -2]),
        (2, [-1, -2]),
        (3, [0, 1]),
        (3, [2, 0]),
        (None, [9, 9]),
    ]
    vectors = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    expected = [
        (1, 1, 3, 2),
        (1, 2, 2, -1),
        (2, 1, 1, -1),
        (2, 2, 3, -2),
        (3, 1, 1, 2),
        (3, 2, 2, -2),
    ]
    assert collect_tuples(find_nearest_neighbours(vectors, vectors)) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows)
        ).count()
        == 0
    )


def test_job_recall_on_sample_data(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table(data_dir / "sf0.1", "embeddings")
    ]
    assert_close_to_brute_force(
        collect_tuples(jobs.nearest_embeddings(spark, str(data_dir / "sf0.1"))),
        rows,
        20,
        0.99,
    )
