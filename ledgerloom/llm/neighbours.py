"""Approximate nearest neighbours by inner product, from randomly rotated one-bit codes.

A vector is stored as the signs of its rotated offset from a centre, with two correction scalars. The signs give an
unbiased estimate of any inner product, and the scalars bound its error (Gao and Long, "RaBitQ", 2024). Only vectors
whose upper bound reaches the current k-th best are scored exactly, so there is no fixed number of candidates to tune.

Every block of queries meets every shard of the index. A task holds one block and one shard, both of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import make_struct_array, expand_struct

# Bounds on the numbers in one shard, in one block of queries, and in the estimates that a task holds at a time.
_MAX_SHARD_VALUES = 4_000_000
_MAX_BLOCK_VALUES = 1_000_000
_MAX_ESTIMATES_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class QuantizationSettings:
    """Codes have `bits_per_dimension` signs per component. The centre is the mean of `centre_sample` vectors.

    The error bound lies `confidence` standard deviations above the estimate. `shard_rows` and `block_rows` override
    the sizes that follow from the length of the codes.
    """

    bits_per_dimension: int = 4
    confidence: float = 2.5
    centre_sample: int = 1_024
    seed: int = 0
    shard_rows: int | None = None
    block_rows: int | None = None


@dataclass(frozen=True)
class Quantizer:
    """A centre, and the rows of a random rotation that act on vectors padded with zeros to the length of a code."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(
        cls, centre: np.ndarray, settings: QuantizationSettings = QuantizationSettings()
    ) -> Quantizer:
        bits = 64 * math.ceil(len(centre) * settings.bits_per_dimension / 64)
        basis, _ = np.linalg.qr(
            np.random.default_rng(settings.seed).standard_normal((bits, len(centre)))
        )
        return cls(centre, basis.T)

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, the `scale` that makes their inner products unbiased, and the standard `error` of those."""
        directions, lengths = _normalize_vectors(vectors - self.centre)
        rotated = directions @ self.rotation
        alignment = np.where(
            lengths > 0, np.abs(rotated).sum(axis=1) / math.sqrt(self.bits), 1
        )
        error = np.sqrt(np.maximum(1 - alignment**2, 0) / (self.bits - 1)) / alignment
        return (
            np.packbits(rotated > 0, axis=1),
            lengths / (alignment * math.sqrt(self.bits)),
            lengths * error,
        )

    def estimate(
        self, queries: np.ndarray, signs: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """The inner product of each query with each vector, from `unpack_signs` of its code."""
        directions, lengths = _normalize_vectors(queries)
        agreement = (directions @ self.rotation).astype(np.float32) @ signs.T
        return agreement * scale * lengths[:, None] + (queries @ self.centre)[:, None]


def unpack_signs(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1


@dataclass(frozen=True)
class QuantizedIndex:
    """`size` vectors as `rows` of `vec_id`, `embedding`, `code`, `scale` and `error`, fit to be stored and reused."""

    quantizer: Quantizer
    rows: DataFrame
    size: int


def build_index(
    vectors: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> QuantizedIndex:
    """Encode every usable row of `vec_id` and `embedding`. Other columns are unused, and repeated rows count once.

    A row is unusable if its id is null, or if its vector is null, zero, has a null or non-finite component, or is not
    of the most common length.
    """
    vectors = _filter_valid_vectors(vectors)
    commonest = (
        vectors.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimensions, size = commonest or (1, 0)
    vectors = vectors.filter(F.size("embedding") == dimensions)
    quantizer = Quantizer.around(
        _estimate_centroid(vectors, size, dimensions, settings), settings
    )

    def encode(embeddings: pa.Array) -> pa.Array:
        step = max(_MAX_SHARD_VALUES // quantizer.bits, 1)
        parts = (
            _to_matrix(embeddings[start : start + step], dimensions)
            for start in range(0, len(embeddings), step)
        )
        codes, scale, error = map(np.concatenate, zip(*map(quantizer.encode, parts)))
        return make_struct_array(
            code=pa.array(map(bytes, codes), pa.binary()), scale=scale, error=error
        )

    encoded = F.arrow_udf(encode, "code binary, scale double, error double")(
        "embedding"
    )
    return QuantizedIndex(quantizer, expand_struct(vectors.distinct(), encoded), size)


def search_index(
    index: QuantizedIndex,
    queries: DataFrame,
    k: int = 20,
    settings: QuantizationSettings = QuantizationSettings(),
) -> DataFrame:
    """Each usable query's `k` largest inner products found: `query_id`, `rank` from 1, `vec_id` and the exact `score`.

    A query never finds its own id, and ties go to the smaller id. If an id has several vectors, the best of them
    counts. Without queries or vectors the result is empty.
    """
    quantizer = index.quantizer
    dimensions = len(index.quantizer.centre)
    queries = _filter_valid_vectors(queries).filter(F.size("embedding") == dimensions)
    shards = max(
        math.ceil(
            index.size
            / (settings.shard_rows or max(_MAX_SHARD_VALUES // quantizer.bits, k))
        ),
        1,
    )
    blocks = math.ceil(
        queries.count()
        / (settings.block_rows or max(_MAX_BLOCK_VALUES // dimensions, 1))
    )
    blocks = max(
        blocks, queries.sparkSession.sparkContext.defaultParallelism // shards, 1
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, quantizer, k, settings.confidence)

    coded = index.rows.withColumn("shard", _hash_partition_id(shards)).withColumn(
        "block", _explode_partition_ids(blocks)
    )
    asked = (
        queries.distinct()
        .withColumn("block", _hash_partition_id(blocks))
        .withColumn("shard", _explode_partition_ids(shards))
    )
    tiles = asked.groupBy("block", "shard").cogroup(coded.groupBy("block", "shard"))
    found = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    ).repartition("query_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: QuantizationSettings = QuantizationSettings(),
) -> DataFrame:
    """`search_index` over an index that is built for this one search."""
    return search_index(build_index(vectors, settings), queries, k, settings)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.col("vec_id").isNotNull()
    )
    # NaN sorts above every number, infinity included.
    largest = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    return rows.filter(
        (largest > 0) & (largest < float("inf")) & ~F.exists("embedding", F.isnull)
    )


def _hash_partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), parts).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _estimate_centroid(
    vectors: DataFrame, count: int, dimensions: int, settings: QuantizationSettings
) -> np.ndarray:
    draw = F.pmod(F.xxhash64("vec_id", F.lit(settings.seed)), max(count, 1))
    sample = vectors.filter(draw < settings.centre_sample).orderBy(
        draw, "vec_id", "embedding"
    )
    drawn = _to_matrix(
        sample.limit(settings.centre_sample).toArrow()["embedding"].combine_chunks(),
        dimensions,
    )
    return drawn.sum(axis=0) / max(len(drawn), 1)


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def _search_shard(
    block: pa.Table, shard: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> pa.Table:
    queries, vectors = (
        _to_matrix(rows["embedding"].combine_chunks(), len(quantizer.centre))
        for rows in (block, shard)
    )
    ids, scale, error = (
        shard[name].to_numpy() for name in ("vec_id", "scale", "error")
    )
    signs = unpack_signs(
        np.frombuffer(b"".join(shard["code"].to_numpy()), np.uint8).reshape(
            -1, quantizer.bits // 8
        )
    )
    query_ids = block["vec_id"].to_numpy()
    step = max(_MAX_ESTIMATES_PER_BATCH // max(len(ids), 1), 1)

    found = [(query_ids[:0], ids[:0], scale[:0])]
    for start in range(0, len(queries) if len(ids) else 0, step):
        part = slice(start, start + step)
        estimates = quantizer.estimate(queries[part], signs, scale)
        for query_id, query, estimate in zip(
            query_ids[part], queries[part], estimates, strict=True
        ):
            # The exact scores of the best estimates set the bar that the others' upper bounds must reach.
            likely = np.argpartition(estimate, max(len(ids) - 2 * k - 1, 0))[
                -2 * k - 1 :
            ]
            _, scores = _rerank(query_id, query, likely, ids, vectors, k)
            bar = scores[-1] if len(scores) == k else -np.inf
            hopeful = estimate + confidence * np.linalg.norm(query) * error >= bar
            hopeful[likely] = True
            nearest, scores = _rerank(
                query_id, query, np.flatnonzero(hopeful), ids, vectors, k
            )
            found.append((np.full(len(nearest), query_id), nearest, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*found)],
        ["query_id", "vec_id", "score"],
    )


def _rerank(
    query_id: int,
    query: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The best `k` distinct ids among `rows`, and their exact scores."""
    rows = rows[ids[rows] != query_id]
    # Unlike a matrix product, this adds up every row in the same order, so equal vectors tie exactly.
    scores = (vectors[rows] * query).sum(axis=1)
    order = np.lexsort((ids[rows], -scores))
    best = order[np.sort(np.unique(ids[rows][order], return_index=True)[1])[:k]]
    return ids[rows][best], scores[best]
