"""Hamming-distance similarity search over 64-bit codes, using a hierarchical index in Gray code order.

Codes that are adjacent in Gray order share most of their leading bits. Each index node covers a contiguous range of
codes and stores their common bit pattern, with a mask of the shared bits. Two nodes are compared only on bits not
already compared for their parents, and the pair of subtrees is pruned once the accumulated distance exceeds the
threshold (Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries", 2015).

Codes within Hamming distance `d` match exactly in at least one of `d + 1` blocks, so there is one tree per block and
block value, and most trees fit in a single task. Oversized trees are split into pages, and their upper-level nodes
are compared using joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import integer_divide
from ledgerloom.operators.graph import merge_roots
from ledgerloom.session import materialize, task_count
from ledgerloom.skew import SkewAwareGroups, max_group_rows

_FAN_OUT = 4
_GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)

# Small trees are batched into search groups of roughly this many codes.
_MAX_CODES_PER_SEARCH = 50_000

# Maximum number of node pairs expanded at once, which bounds a search's memory usage.
_MAX_FRONTIER_PAIRS = 16_384


def find_spanning_edges(codes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) that connect the distinct `code` values within Hamming distance `max_distance`.

    The edges give the same connected components as the full set of matching pairs. Each search emits only a spanning
    forest, so the edge count for a dense cluster is linear in its size.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    block_bits = 64 // (max_distance + 1)
    rotations = F.explode(
        F.lit([block * block_bits for block in range(max_distance + 1)])
    )
    # Rotate each copy of a code to put its block in the leading bits, so that the Gray order starts from that block.
    entries = codes_df.select("code", rotations.alias("turn")).select(
        "code",
        "turn",
        F.expr("shiftleft(code, turn) | shiftrightunsigned(code, 64 - turn)").alias(
            "bits"
        ),
    )
    tree_key = F.struct("turn", F.shiftrightunsigned("bits", 64 - block_bits))
    trees = SkewAwareGroups.of(
        entries.select("code", "bits", F.xxhash64(tree_key).alias("tree")), "tree"
    )

    n_groups = max(
        4 * task_count(codes_df.sparkSession),
        codes_df.count() * (max_distance + 1) // _MAX_CODES_PER_SEARCH,
    )
    search_df = trees.light.withColumns(
        {"search": F.array(F.pmod("tree", n_groups)), "page": F.lit(0).cast("bigint")}
    )
    if trees.heavy is not None:
        search_df = search_df.unionByName(_plan_paged_searches(trees, max_distance))

    def search_group(entries: pa.Table) -> pa.Table:
        return _build_spanning_forest(entries, max_distance)

    return search_df.groupBy("search").applyInArrow(search_group, "a bigint, b bigint")


def _plan_paged_searches(trees: SkewAwareGroups, max_distance: int) -> DataFrame:
    """Split oversized trees into pages and create a search group for each page pair that survives pruning."""
    ranked_df = (
        trees.apply(_add_gray_rank).numbered(["gray_rank", "code"], "place").heavy
    )
    page = integer_divide(F.col("place") - 1, max_group_rows(ranked_df))
    paged_df = materialize(
        ranked_df.select("code", "bits", "tree", page.alias("page")), "pages"
    )
    search_pages_df = _find_candidate_page_pairs(paged_df, max_distance).select(
        "tree",
        F.array("tree", "left", "right").alias("search"),
        F.explode(F.array_distinct(F.array("left", "right"))).alias("page"),
    )
    return search_pages_df.join(paged_df, ["tree", "page"])


def _add_gray_rank(entries: DataFrame) -> DataFrame:
    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, shift))

    return entries.withColumn(
        "gray_rank", F.aggregate(F.lit(list(_GRAY_SHIFTS)), "bits", xor_shift)
    )


def _find_candidate_page_pairs(paged_df: DataFrame, max_distance: int) -> DataFrame:
    """Traverse each tree top-down, keeping node pairs (`left`, `right`) whose shared bits are within `max_distance`."""

    def aggregate_nodes(
        df: DataFrame, node: Column, ones: Column | str, zeros: Column | str
    ) -> DataFrame:
        shared_bits = F.bit_and(ones).alias("ones"), F.bit_and(zeros).alias("zeros")
        return df.groupBy("tree", node.alias("node")).agg(*shared_bits)

    leaves_df = materialize(
        aggregate_nodes(paged_df, F.col("page"), "bits", F.bitwise_not("bits")),
        "page-nodes",
    )
    last_page = leaves_df.agg(F.max("node")).first()[0]
    span = 1
    while span <= last_page:
        span *= _FAN_OUT

    pairs_df = leaves_df.filter("node = 0").select(
        "tree", F.col("node").alias("left"), F.col("node").alias("right")
    )
    while span := span // _FAN_OUT:
        nodes_df = aggregate_nodes(
            leaves_df, integer_divide(F.col("node"), span), "ones", "zeros"
        )
        child_df = nodes_df.select(
            "tree",
            integer_divide(F.col("node"), _FAN_OUT),
            F.struct("node", "ones", "zeros"),
        )
        expanded_df = pairs_df.join(
            child_df.toDF("tree", "left", "a"), ["tree", "left"]
        )
        expanded_df = expanded_df.join(
            child_df.toDF("tree", "right", "b"), ["tree", "right"]
        )
        min_distance = F.expr("bit_count(a.ones & b.zeros | a.zeros & b.ones)")
        candidates_df = expanded_df.filter(
            (F.col("a.node") <= F.col("b.node")) & (min_distance <= max_distance)
        )
        pairs_df = materialize(
            candidates_df.selectExpr("tree", "a.node AS left", "b.node AS right"),
            "page-pairs",
        )
    return pairs_df


def _build_spanning_forest(entries: pa.Table, max_distance: int) -> pa.Table:
    """Build the spanning forest for one search group: a batch of complete trees, a single page, or a page pair."""
    code, bits, tree, page = (
        entries[name].to_numpy() for name in ("code", "bits", "tree", "page")
    )
    gray_rank = bits = bits.view(np.uint64)
    for shift in _GRAY_SHIFTS:
        gray_rank = gray_rank ^ (gray_rank >> np.uint64(shift))
    order = np.lexsort((gray_rank, page, tree))
    code = code[order]
    bits = bits[order]
    tree = tree[order]
    page = page[order]

    roots = indices = np.arange(len(code))
    candidate_start = (
        indices + 1 if page[0] == page[-1] else np.searchsorted(page, page, "right")
    )
    for left, right in _iter_close_pairs(
        bits, candidate_start, np.searchsorted(tree, tree, "right"), max_distance
    ):
        roots = merge_roots(roots, left, right)
    is_non_root = roots != indices
    return pa.table({"a": code[roots[is_non_root]], "b": code[is_non_root]})


def _build_tree_levels(bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the node patterns and masks for each tree level, from the leaves (individual codes) up to the root."""
    ones, zeros = bits, ~bits
    levels = [(ones, ones | zeros)]
    while len(ones) > 1:
        starts = np.arange(0, len(ones), _FAN_OUT)
        ones = np.bitwise_and.reduceat(ones, starts)
        zeros = np.bitwise_and.reduceat(zeros, starts)
        levels.append((ones, ones | zeros))
    return levels


def _iter_close_pairs(
    bits: np.ndarray,
    candidate_start: np.ndarray,
    candidate_end: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose codes are within Hamming distance `max_distance`.

    Index `i` is only paired with indices from `candidate_start[i]` (inclusive) to `candidate_end[i]` (exclusive).
    """
    levels = _build_tree_levels(bits)
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [
        (
            len(levels) - 1,
            *np.zeros((2, 1), np.int64),
            np.zeros(1, np.uint64),
            np.zeros(1, np.uint8),
        )
    ]
    while stack:
        level, left, right, compared_mask, distances = stack.pop()
        (pattern, mask), span = levels[level], _FAN_OUT**level
        shared_mask = mask.take(left, mode="clip") & mask.take(right, mode="clip")
        diff_bits = pattern.take(left, mode="clip") ^ pattern.take(right, mode="clip")
        distances = distances + np.bitwise_count(
            diff_bits & shared_mask & ~compared_mask
        )
        candidates = np.flatnonzero(
            (distances <= max_distance)
            & (left <= right)
            & (candidate_start.take(left * span, mode="clip") < (right + 1) * span)
            & (right * span < candidate_end.take((left + 1) * span - 1, mode="clip"))
        )
        for start in range(0, len(candidates), _MAX_FRONTIER_PAIRS):
            batch = candidates[start : start + _MAX_FRONTIER_PAIRS]
            if level == 0:
                yield left[batch], right[batch]
                continue
            next_left = (left[batch, None] * _FAN_OUT + left_child).ravel()
            next_right = (right[batch, None] * _FAN_OUT + right_child).ravel()
            parent_state = (
                np.repeat(values[batch], _FAN_OUT**2)
                for values in (shared_mask, distances)
            )
            stack.append((level - 1, next_left, next_right, *parent_state))
