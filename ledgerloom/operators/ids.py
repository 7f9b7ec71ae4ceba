"""Surrogate key generation for rows without a transaction id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NUM_BUCKETS = 1 << 16
_MAX_ID = 2**63 - 1

# Existing ids are bucketed by their top ten bits, so at most 1,024 rows are collected to the driver.
_ID_BUCKET_SHIFT = 54


def assign_unique_ids(
    df: DataFrame, key_cols: Sequence[str], taken: DataFrame | None = None
) -> DataFrame:
    """Add a `txn_id` that is unique across `df` and `taken`. `key_cols` must uniquely identify each row.

    Rows are numbered within hash buckets and the buckets are interleaved. The ids are not consecutive, but they
    need no global sort and are deterministic regardless of partitioning.
    """
    gap_start, gap_end = (0, _MAX_ID) if taken is None else _find_largest_id_gap(taken)
    bucket = F.pmod(F.xxhash64(*key_cols), _NUM_BUCKETS)
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    checked_id = F.when(F.col("txn_id") < gap_end, F.col("txn_id")).otherwise(
        F.raise_error("No room left for new ids.")
    )
    return df.withColumn(
        "txn_id", row_index * _NUM_BUCKETS + bucket + 1 + gap_start
    ).withColumn("txn_id", checked_id)


def _find_largest_id_gap(taken: DataFrame) -> tuple[int, int]:
    """Return the exclusive bounds of the largest unused id range between buckets or above the maximum id.

    Unless the existing ids are hashes, the lower bound is simply the maximum id.
    """
    id_ranges = (
        taken.groupBy(F.shiftright("txn_id", _ID_BUCKET_SHIFT))
        .agg(F.min("txn_id"), F.max("txn_id"))
        .collect()
    )
    _, min_ids, max_ids = zip(*sorted(id_ranges or [(0, 0, 0)]), strict=True)
    return max(
        zip(max_ids, (*min_ids[1:], _MAX_ID), strict=True),
        key=lambda gap: gap[1] - gap[0],
    )
