"""Map-side aggregation and deduplication, applied before the shuffle to a stateful operator.

Spark has no map-side combine for streaming deduplication or custom state, so every row of a hot key would be sent to
one task. These stateless steps emit each key at most once per input chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Aggregation needs several times the memory of its input, whereas deduplication needs little more than one copy.
_AGGREGATE_CHUNK_BYTES = 4 << 20
_DEDUPLICATE_CHUNK_BYTES = 16 << 20


def aggregate_within_partitions(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute partial aggregates by key. `aggregates` maps each column to `sum`, `min` or `max`."""
    result_columns = [
        *keys,
        *(f"{column}_{function}" for column, function in aggregates.items()),
    ]

    def aggregate_chunk(chunk: pa.Table) -> pa.Table:
        aggregated = chunk.group_by(keys, use_threads=False).aggregate(
            list(aggregates.items())
        )
        return aggregated.select(result_columns).rename_columns([*keys, *aggregates])

    return _map_arrow_chunks(
        df.select(*keys, *aggregates), aggregate_chunk, _AGGREGATE_CHUNK_BYTES
    )


def deduplicate_within_partitions(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key within each chunk of a partition."""

    def deduplicate_chunk(chunk: pa.Table) -> pa.Table:
        return chunk.take(pc.index_in(chunk[key].unique(), chunk[key]))

    return _map_arrow_chunks(df, deduplicate_chunk, _DEDUPLICATE_CHUNK_BYTES)


def _map_arrow_chunks(
    df: DataFrame, transform: Callable[[pa.Table], pa.Table], chunk_bytes: int
) -> DataFrame:
    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := _read_next_chunk(batches, chunk_bytes):
            yield from transform(pa.Table.from_batches(chunk)).to_batches()

    return df.mapInArrow(transform_partition, df.schema.toNullable())


def _read_next_chunk(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> list[pa.RecordBatch]:
    chunk, bytes_read = [], 0
    while bytes_read < chunk_bytes and (batch := next(batches, None)) is not None:
        chunk.append(batch)
        bytes_read += batch.nbytes
    return chunk
