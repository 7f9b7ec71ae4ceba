"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.draws import SeededRandom
from ledgerloom.llm.words import CHUNK_BYTES, WORD_PATTERN, chunks


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function to a text column as an Arrow UDF, processing each batch in size-limited chunks."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[chunk]) for chunk in chunks(texts, max_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names.

    The `inline` generator blocks predicate pushdown, so the struct is evaluated once however its fields are used.
    """
    field_names = df.select(struct).schema[0].dataType.names
    return df.drop(*field_names).select("*", F.inline(F.array(struct)))


def balanced_sample(
    df: DataFrame, label: str, key: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`, with roughly the same number for each label.

    Rare labels keep all their rows. The result contains only the `key` and `label` columns, deduplicated.
    """
    df = df.filter(F.col(label).isNotNull()).select(key, label).distinct()
    sizes = df.groupBy(label).count().limit(max_rows + 1).collect()
    if len(sizes) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every {label}.")
    label_size = (
        F.create_map(*(F.lit(value) for row in sizes for value in row))[F.col(label)]
        if sizes
        else F.lit(0)
    )
    # Redistribute the quota that rare labels leave unused among the remaining labels.
    counts = sorted(count for _, count in sizes)
    cumsum = itertools.accumulate(counts, initial=0)
    quota = max(
        (
            (max_rows - used) / n_left
            for used, n_left in zip(cumsum, range(len(counts), 0, -1))
        ),
        default=0,
    )
    # Scale a uniform draw by the label's row count to estimate each row's rank within its label.
    expected_rank = SeededRandom(seed, key).uniform("sample") * label_size
    return (
        df.filter(expected_rank < quota)
        .orderBy(expected_rank, key, label)
        .limit(max_rows)
    )
