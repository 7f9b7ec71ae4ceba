"""Order-preserving packing of documents into training windows using dynamic programming.

Documents are concatenated into one token stream, so the only decision is where to cut it. The cost is each window's
padding plus a penalty for each cut inside a document. The minimum cost of ending a window at a boundary depends on the
minimum over the boundaries at most one window earlier, which a monotonic queue provides in constant time.

The stream is split into shards at documents selected by a hash of their ids, and the shards are distributed across
tasks. Each shard is solved exactly, one bounded batch at a time, so the result is independent of partitioning.
"""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import union_by_name
from ledgerloom.functions.draws import SeededRandom
from ledgerloom.llm.tokens import SentenceEncoder
from ledgerloom.llm.words import lengths_to_offsets, chunks, ranges
from ledgerloom.session import materialize, task_count
from ledgerloom.skew import SkewAwareGroups

# Limits the size of the broadcast list of shard boundaries. A corpus that would need more gets larger shards instead.
MAX_SHARDS = 1_000_000

_PIECE_SCHEMA = """
    doc_id bigint, copy int, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary
"""


@dataclass(frozen=True)
class PackingSettings:
    """Settings for the window size, the end-of-document token id, and the cut penalties (in padding tokens).

    A sentence longer than `long_sentence` tokens may also be cut mid-sentence, every `inner_step` tokens.
    """

    window: int = 2_048
    end_id: int = 1
    sentence_penalty: int = 32
    inner_penalty: int = 128
    long_sentence: int = 96
    inner_step: int = 16
    shard_bytes: int = 2 << 20
    stretch_tokens: int = 2_000_000


class _EncodedDocument(NamedTuple):
    shard: int
    doc_id: int | None
    copy: int
    ids: np.ndarray
    sentence_ends: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    rules: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    A piece covers `length` of the document's `doc_tokens` tokens from `start`, and is located at `offset` in
    `sequence_id`. `ids` holds its token ids as little-endian uint32 values. Sequence ids increase with `doc_id`, with
    gaps between shards. A null or empty text yields only the end-of-document token, and a long text spans as many
    sequences as needed.

    Rows with duplicate ids are all packed and are numbered by the 0-based `copy` column. Later copies go at the end of
    their shard to keep duplicates apart. If an id has too many rows for one task, its later copies go to overflow
    shards after all other shards. Rows with a null id are ordered by a hash of their text. Columns other than `doc_id`
    and `text` are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(SentenceEncoder(tokenizer_path))
    doc_id = F.col("doc_id").cast("bigint")
    keyed_docs = docs.select(
        doc_id, "text", F.coalesce(doc_id, F.xxhash64("text")).alias("place")
    )
    copy_index = (
        F.row_number().over(
            Window.partitionBy("shard", "place").orderBy("doc_id", "text")
        )
        - 1
    )
    sorted_docs = (
        _assign_shards(keyed_docs, rules.shard_bytes)
        .repartition(task_count(docs.sparkSession, docs), "shard")
        .withColumn("copy", F.coalesce("copy", copy_index))
        .sortWithinPartitions("shard", "copy", "place")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_docs in itertools.groupby(
            _encode_documents(batches, encoder.value), lambda doc: doc.shard
        ):
            sequence_id = shard << 32
            for doc_batch in _batch_by_token_count(shard_docs, rules.stretch_tokens):
                pieces = _pack_batch(doc_batch, sequence_id, rules)
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return sorted_docs.mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window_size: int = PackingSettings.window
) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id` with `ids`, piece start `offsets`, `length` and `padding`.

    A sequence whose length is a power of two needs no padding, since it can be batched with others of the same length.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    length = F.sum("length")
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
        length.alias("length"),
        F.when(F.bit_count(length) == 1, 0)
        .otherwise(window_size - length)
        .alias("padding"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window_size: int
) -> list[int]:
    """Return the cuts, from 0 to the last position, that minimise total padding plus penalties.

    `positions` must be ascending, and consecutive positions must be at most `window_size` apart.
    """
    # Cumulative padding is num_windows * window_size - position, so at a given position it is enough to compare
    # num_windows * window_size + penalties. The queue holds the cuts within one window, in ascending order of that cost.
    queue = deque([(0, 0)])
    predecessors = {}
    for position, penalty in zip(positions, penalties, strict=True):
        while queue[0][1] < position - window_size:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += window_size + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))

    cuts = [positions[-1]]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _assign_shards(keyed_docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a `shard` column, and a `copy` column that is populated only for hot keys.

    A document starts a new shard with probability proportional to its size.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    doc_sizes = materialize(keyed_docs.select("place", size.alias("size")), "sizes")
    shard_bytes = max(
        shard_bytes, 2 * (doc_sizes.agg(F.sum("size")).first()[0] or 0) // MAX_SHARDS
    )
    sampled_keys = (
        doc_sizes.filter(
            SeededRandom(0, "place").chance("shard", F.col("size") / shard_bytes)
        )
        .select("place")
        .distinct()
    )
    shard_starts = (
        sampled_keys.orderBy("place").limit(MAX_SHARDS).toArrow()["place"].to_numpy()
    )
    broadcast_starts = keyed_docs.sparkSession.sparkContext.broadcast(shard_starts)

    def lookup_shard(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_starts.value, sort_keys.to_numpy(), "right")
        )

    primary_shard = F.arrow_udf(lookup_shard, "bigint")("place")
    key_groups = SkewAwareGroups.of(doc_sizes, "place")
    if key_groups.heavy is None:
        return keyed_docs.withColumns(
            {"shard": primary_shard, "copy": F.lit(None).cast("int")}
        )

    num_overflow_shards = (
        key_groups.heavy.agg(F.sum("size")).first()[0] // shard_bytes + 1
    )
    overflow_shard = (
        len(shard_starts) + 1 + F.pmod(F.xxhash64("place", "copy"), num_overflow_shards)
    )
    all_docs = union_by_name(
        [
            keyed_docs.filter(~key_groups.is_hot),
            _add_copy_index(keyed_docs.filter(key_groups.is_hot)),
        ]
    )
    return all_docs.withColumn(
        "shard", F.when(F.col("copy") > 0, overflow_shard).otherwise(primary_shard)
    )


def _add_copy_index(keyed_docs: DataFrame) -> DataFrame:
    """Add a `copy` column without shuffling all rows of an id to a single task.

    Identical rows are ordered by a tiebreaker, which is materialized so that task retries cannot change it.
    """
    materialized_docs = materialize(
        keyed_docs.withColumn("tie", F.monotonically_increasing_id()), "copies"
    )
    numbered_docs = (
        SkewAwareGroups.of(materialized_docs, "place")
        .numbered(["doc_id", F.xxhash64("text"), "tie"], "copy")
        .rows
    )
    return numbered_docs.withColumn("copy", (F.col("copy") - 1).cast("int")).drop("tie")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: SentenceEncoder
) -> Iterator[_EncodedDocument]:
    for docs in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        keys = zip(*(docs[name].to_pylist() for name in ("shard", "doc_id", "copy")))
        for key, encoded in zip(keys, encoder(docs["text"]), strict=True):
            yield _EncodedDocument(*key, *encoded)


def _batch_by_token_count(
    docs: Iterator[_EncodedDocument], max_tokens: int
) -> Iterator[list[_EncodedDocument]]:
    batch, token_count = [], 0
    for doc in docs:
        batch.append(doc)
        token_count += len(doc.ids) + 1
        if token_count >= max_tokens:
            yield batch
            batch, token_count = [], 0
    if batch:
        yield batch


def _pack_batch(
    docs: list[_EncodedDocument], first_sequence_id: int, rules: PackingSettings
) -> pa.RecordBatch:
    end_token = np.array([rules.end_id], np.uint32)
    token_stream = np.concatenate(
        [ids for doc in docs for ids in (doc.ids, end_token)], dtype="<u4"
    )
    doc_offsets = lengths_to_offsets([len(doc.ids) + 1 for doc in docs])
    positions, penalties = _find_candidate_cuts(docs, doc_offsets, rules)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), rules.window)
    )

    piece_offsets = np.union1d(doc_offsets, cuts)
    piece_starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, piece_starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, piece_starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer(piece_offsets * token_stream.itemsize),
        pa.py_buffer(token_stream),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array([doc.doc_id for doc in docs], pa.int64()).take(
                doc_indices
            ),
            "copy": pa.array([doc.copy for doc in docs], pa.int32()).take(doc_indices),
            "start": piece_starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": piece_starts - cuts[sequence_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_starts), buffers
            ).cast(pa.binary()),
        }
    )


def _find_candidate_cuts(
    docs: list[_EncodedDocument], doc_offsets: np.ndarray, rules: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position at which a window may end, and the penalty for cutting there."""
    sentence_counts = [len(doc.sentence_ends) for doc in docs]
    sentence_ends = np.concatenate([doc.sentence_ends for doc in docs]) + np.repeat(
        doc_offsets[:-1], sentence_counts
    )
    penalty_at = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalty_at[sentence_ends] = rules.sentence_penalty
    # Treat the end-of-document token as part of the last sentence.
    penalty_at[doc_offsets[1:] - 1] = -1
    penalty_at[doc_offsets] = 0

    boundaries = np.flatnonzero(penalty_at >= 0)
    sentence_lengths = np.diff(boundaries)
    step = min(rules.inner_step, rules.window)
    inner_cut_counts = np.where(
        sentence_lengths > min(rules.long_sentence, rules.window),
        (sentence_lengths - 1) // step,
        0,
    )
    penalty_at[
        np.repeat(boundaries[:-1], inner_cut_counts)
        + step * ranges(np.ones_like(inner_cut_counts), inner_cut_counts)
    ] = rules.inner_penalty
    positions = np.flatnonzero(penalty_at >= 0)[1:]
    return positions, penalty_at[positions]
