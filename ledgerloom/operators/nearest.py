"""As-of join with a range condition: match each probe to the latest prior target whose size is within its range.

Time is bucketed into blocks the length of the look-back window, so each probe searches two blocks per join key.
Blocks with few probes or few targets use a pairwise join. Skewed blocks, with many of both, would take quadratic time
that way, so they use a segment-tree-style index: each size range is decomposed into a few aligned cells, each target
is indexed under the cells that contain its size, and the latest target is forward-filled over time within each cell.
Both strategies give exact results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import union_by_name, integer_divide
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups

# A block uses the pairwise join if that takes at most this many comparisons per row.
MAX_COMPARISONS_SETTING = "spark.ledgerloom.maxComparisonsPerRow"
DEFAULT_MAX_COMPARISONS = 200

# Each level's cells are four times as wide as those of the level below.
_LEVEL_BITS = 2
_BRANCHING = 1 << _LEVEL_BITS


def find_latest_in_range(
    probes: DataFrame,
    targets: DataFrame,
    join_keys: Sequence[str],
    look_back: int,
    classes_per_octave: int = 0,
) -> DataFrame:
    """Return the join keys, `probe` and latest matching `target` for each probe that has a match.

    Args:
        probes: Rows with the join keys, a unique `probe`, and integer columns `at`, `low` and `high`.
        targets: Rows with the join keys, `target`, and integer columns `at` and `size` (non-negative).
            Ties on `at` are broken by the greatest `target`.
        join_keys: Columns that must be equal between a probe and a target.
        look_back: A target qualifies if its `at` is between the probe's `at - look_back` and `at`, inclusive.
        classes_per_octave: Number of log-scale size buckets per doubling of size, used to subdivide blocks.
            This improves performance when ranges are narrow.
    """
    max_comparisons = int(
        probes.sparkSession.conf.get(
            MAX_COMPARISONS_SETTING, str(DEFAULT_MAX_COMPARISONS)
        )
    )
    block_keys = [*join_keys, "block", "size_class"]
    block = integer_divide(F.col("at") - F.pmod("at", look_back + 1), look_back + 1)
    low_class, high_class, size_class = (
        F.floor(F.log2(F.greatest(name, F.lit(1))) * classes_per_octave)
        for name in ("low", "high", "size")
    )
    probes = (
        probes.dropna(subset=join_keys)
        .withColumn("block", F.explode(F.array(block - 1, block)))
        .withColumn("size_class", F.explode(F.sequence(low_class, high_class)))
    )
    targets = targets.dropna(subset=join_keys).select(
        *join_keys,
        block.alias("block"),
        size_class.alias("size_class"),
        "size",
        F.struct("at", "target").alias("found"),
    )

    skewed_blocks = _find_skewed_blocks(probes, targets, block_keys, max_comparisons)
    if skewed_blocks.isEmpty():
        candidates = _match_pairwise(probes, targets, block_keys)
    else:
        skewed_blocks = materialize(skewed_blocks, "crowded-blocks")
        unskewed_dfs = (
            df.join(skewed_blocks, block_keys, "left_anti") for df in (probes, targets)
        )
        skewed_dfs = (df.join(skewed_blocks, block_keys) for df in (probes, targets))
        candidates = _match_pairwise(*unskewed_dfs, block_keys).unionByName(
            _match_by_cell_index(*skewed_dfs, block_keys)
        )
    return (
        candidates.filter(
            F.col("found.at").between(F.col("at") - look_back, F.col("at"))
        )
        .groupBy("probe", *join_keys)
        .agg(F.max("found")["target"].alias("target"))
    )


def _find_skewed_blocks(
    probes: DataFrame, targets: DataFrame, block_keys: list[str], max_comparisons: int
) -> DataFrame:
    """Return blocks over the comparison limit, each with its `largest` target size and the index's `top_level`."""
    probe_count = F.col("probes").cast("double")
    target_count = F.col("targets")
    max_cell_width = F.greatest(
        F.least(F.col("widest"), F.col("largest")) + 1, F.lit(1)
    )
    return (
        union_by_name([probes, targets])
        .groupBy(*block_keys)
        .agg(
            F.count("low").alias("probes"),
            F.count("size").alias("targets"),
            F.max("size").alias("largest"),
            F.max(F.col("high") - F.col("low")).alias("widest"),
        )
        .filter(
            probe_count * target_count > max_comparisons * (probe_count + target_count)
        )
        .withColumn(
            "top_level",
            ((F.length(F.bin(max_cell_width)) - 1) / _LEVEL_BITS).cast("int"),
        )
        .select(*block_keys, "largest", "top_level")
    )


def _match_pairwise(
    probes: DataFrame, targets: DataFrame, block_keys: list[str]
) -> DataFrame:
    # Force a sort-merge join: both sides grow with the data, and their stored size is a poor estimate once expanded.
    pairs = probes.join(targets.hint("merge"), block_keys).filter(
        F.col("size").between(F.col("low"), F.col("high"))
    )
    return pairs.select(*block_keys, "probe", "at", "found")


def _match_by_cell_index(
    probes: DataFrame, targets: DataFrame, block_keys: list[str]
) -> DataFrame:
    level = F.explode(F.sequence(F.lit(0), "top_level"))
    probe_cells = (
        probes.withColumn("level", level)
        .withColumns(
            {
                "first": _cell_index(F.col("low") - 1) + 1,
                "end": _cell_index(F.least("high", "largest") + 1),
            }
        )
        .select(
            *block_keys,
            "level",
            F.explode(_boundary_cells(F.col("first"), F.col("end"))).alias("cell"),
            "at",
            "probe",
        )
    )
    target_cells = (
        targets.groupBy(*block_keys, "top_level", "size", "found.at")
        .agg(F.max("found").alias("filed"))
        .withColumn("level", level)
        .select(
            *block_keys,
            "level",
            _cell_index(F.col("size")).alias("cell"),
            "at",
            "filed",
        )
    )
    # Target rows have a null `probe`, so they sort before probes with the same `at`.
    cell_groups = SkewAwareGroups.of(
        union_by_name([probe_cells, target_cells]), *block_keys, "level", "cell"
    )
    forward_filled = cell_groups.running(
        ("at", "probe", "filed"), maxima={"found": F.col("filed")}
    ).rows
    return forward_filled.filter(F.col("probe").isNotNull()).select(
        *block_keys, "probe", "at", "found"
    )


def _cell_index(size: Column) -> Column:
    return F.call_function("shiftright", size, F.col("level") * _LEVEL_BITS)


def _boundary_cells(start: Column, end: Column) -> Column:
    """Return the cells in [`start`, `end`) whose parent extends outside that range. Higher levels cover the rest."""

    def is_boundary_cell(cell: Column) -> Column:
        first_sibling = cell - F.pmod(cell, _BRANCHING)
        return (
            (cell >= start)
            & (cell < end)
            & ((first_sibling < start) | (first_sibling + _BRANCHING > end))
        )

    candidate_cells = [
        cell
        for offset in range(_BRANCHING - 1)
        for cell in (start + offset, end - 1 - offset)
    ]
    return F.array_distinct(F.filter(F.array(*candidate_cells), is_boundary_cell))
