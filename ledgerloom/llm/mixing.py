"""Source mixing to target weights using pivotal sampling (dependent rounding).

A source with a sampling rate of 1.4 includes every document once, and a second time with probability 0.4. Independent
sampling would miss the target because of variance. Pivotal sampling instead randomly transfers probability between two
undecided documents until one reaches 0 or 1, preserving each one's expectation and their combined expected word count
(Deville and Tillé, "Unequal probability sampling without replacement through a splitting method", 1998).

Documents are paired in a tree reduction over their hash prefixes. Each node passes at most one undecided document to
its parent, so a source of any size is distributed across all tasks, and the result is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import union_by_name
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.llm.frames import word_count
from ledgerloom.session import materialize
from ledgerloom.skew import skew_safe_join

MAX_COPIES = 3

# Length in bits of the hash prefix that identifies a node at each level of a source's tree, from leaves to root.
_TREE_LEVELS = (16, 8, 0)

_PROBABILITY_EPSILON = 1e-9


def compute_source_targets(
    source_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Add a `target` column to a DataFrame of `source` and `source_size`.

    A fraction `share` of the total size is allocated to sources in proportion to `weight`. Each target is capped at
    `max_copies` times the source size, and the excess is redistributed among the other sources. Null is a valid source.
    A source with a missing, null or negative weight gets a target of 0. Duplicate weights for a source are summed.
    """
    weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    joined = source_sizes.join(
        weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_copies
    weighted_sources = joined.select(
        "source", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
    )
    sources = materialize(weighted_sources, "sources")

    # Water-filling: raise the words per unit of weight as sources reach their cap, until no more sources are capped.
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (share * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size` (in words), `source_size`, `target` and `copies` for each input row.

    `copies` is the source's sampling rate rounded up or down. The resulting word count is within half a document of
    the source's target (see `compute_source_targets`). Texts that are null or contain no words have size 0 and no
    copies. Null ids are allowed. Rows with the same id, source and text are rounded together. Other columns are ignored.
    """
    copy_counts = _round_copy_counts(docs, weights, share, max_copies, seed)
    columns = "document.doc_id", "source", "size", "source_size", "target", "copies"
    return (
        docs.select(_document_key(seed)).join(copy_counts, "document").select(*columns)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its copy count from `plan_mix`, leaving all columns unchanged."""
    copy_counts = (
        _round_copy_counts(docs, weights, share, max_copies, seed)
        .filter("copies > 0")
        .select("document", "copies")
    )
    sampled_docs = docs.select(_document_key(seed), F.struct("*").alias("row")).join(
        copy_counts, "document"
    )
    return sampled_docs.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _document_key(seed: int) -> Column:
    return F.struct(
        SeededRandom(seed, "doc_id", "source", "text").bits("place").alias("place"),
        "doc_id",
    ).alias("document")


def _round_copy_counts(
    docs: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Compute copy counts as one materialized row per distinct `document`, so AQE can split a skewed join on it."""
    doc_counts = docs.groupBy(
        _document_key(seed), "source", word_count("text").alias("size")
    ).count()
    sampling_units = materialize(
        doc_counts.withColumn("words", F.col("size") * F.col("count")).drop("count"),
        "sizes",
    )
    source_sizes = sampling_units.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    targets = compute_source_targets(source_sizes, weights, share, max_copies)

    join_key = F.struct("source").alias("origin")
    sampling_rate = F.when(
        F.col("size") > 0,
        F.least(F.col("target") / F.col("source_size"), F.lit(max_copies)),
    ).otherwise(0)
    undecided_df = (
        skew_safe_join(
            sampling_units.select("*", join_key),
            targets.select(join_key, "source_size", "target"),
            "origin",
        )
        .withColumns(
            {
                "whole": F.floor(sampling_rate),
                "chance": sampling_rate - F.floor(sampling_rate),
            }
        )
        .drop("origin")
    )

    decided_dfs = []
    for prefix_bits in _TREE_LEVELS:
        reduced_df = materialize(
            _reduce_level(undecided_df, prefix_bits, seed), "rounding"
        )
        is_undecided = F.col("chance").between(
            _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON
        )
        decided_dfs.append(reduced_df.filter(~is_undecided))
        undecided_df = reduced_df.filter(is_undecided)
    # A document still undecided at the root cannot be paired, so round it in the direction closest to the target.
    copies = (F.col("whole") + F.round("chance")).cast("int")
    return union_by_name([*decided_dfs, undecided_df]).withColumn("copies", copies)


def _reduce_level(undecided_df: DataFrame, prefix_bits: int, seed: int) -> DataFrame:
    prefix = (
        F.shiftrightunsigned("document.place", 64 - prefix_bits)
        if prefix_bits
        else F.lit(0)
    )
    draw = SeededRandom(seed, "document").uniform(f"level {prefix_bits}")
    keyed_df = undecided_df.withColumns(
        {"node": F.xxhash64("source", prefix), "draw": draw}
    )
    # Process large documents first so that the one left undecided tends to be small.
    sorted_df = keyed_df.repartition("node").sortWithinPartitions(
        "node", F.desc("words"), "document"
    )
    return sorted_df.mapInArrow(
        partial(_pivotal_sample_nodes, undecided_df.columns), undecided_df.schema
    )


def _pivotal_sample_nodes(
    columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each undecided row with the previous one in its node (the pivot), carrying the pivot across batches."""
    carryover = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if carryover is None else pa.concat_tables([carryover, table])
        nodes, word_counts, probs, draws = (
            table[name].to_numpy().tolist()
            for name in ("node", "words", "chance", "draw")
        )
        pivot = None
        for i, node in enumerate(nodes):
            if not _is_undecided(probs[i]):
                continue
            if pivot is None or nodes[pivot] != node:
                pivot = i
                continue
            probs[pivot], probs[i] = pivotal_step(
                probs[pivot], word_counts[pivot], probs[i], word_counts[i], draws[i]
            )
            pivot = next((j for j in (pivot, i) if _is_undecided(probs[j])), None)

        table = table.set_column(
            table.schema.get_field_index("chance"), table.field("chance"), [probs]
        )
        is_pivot = np.arange(len(nodes)) == pivot
        carryover = table.filter(is_pivot)
        yield from table.filter(~is_pivot).select(columns).to_batches()
    if carryover is not None:
        yield from carryover.select(columns).to_batches()


def pivotal_step(
    first_prob: float,
    first_words: int,
    second_prob: float,
    second_words: int,
    draw: float,
) -> tuple[float, float]:
    """Transfer expected words between two documents until one's probability is 0 or 1.

    For a uniform `draw`, both probabilities are unchanged in expectation.
    """
    gain = min((1 - first_prob) * first_words, second_prob * second_words)
    loss = min(first_prob * first_words, (1 - second_prob) * second_words)
    delta = gain if draw * (gain + loss) < loss else -loss
    return first_prob + delta / first_words, second_prob - delta / second_words


def _is_undecided(prob: float) -> bool:
    return _PROBABILITY_EPSILON <= prob <= 1 - _PROBABILITY_EPSILON
