"""Distributed index that finds the reference blocks each document must be parsed against.

Indexing every window would shuffle several times the size of the text, so the index is built in two stages. Identical
windows have the same anchor (minimizer), the smallest hash among their half-width word n-grams, and adjacent windows
usually share an anchor. The first stage indexes these runs of windows by anchor and resolves runs that exactly
duplicate an earlier one. The second stage indexes individual windows, but only for runs that share an anchor with a
different run.

Entries are shuffled as packed arrays, grouped into buckets of bounded size. A key that a task sees many times is
resolved among that task's own entries and sent to its hash bucket at most twice, so even a passage that appears in a
third of all documents causes no skew.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerloom.llm.words import (
    Words,
    lengths_to_offsets,
    chunks,
    is_duplicated,
    ranges,
    mix_hash64,
    slide,
    hash_windows,
)
from ledgerloom.session import task_count

# An entry represents `windows` consecutive windows. `key` is the part of the hash not already implied by the bucket,
# and `content` is a hash of all the entry's words.
_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("content", "<u8"),
        ("windows", "<u2"),
        ("start", "<i4"),
        ("doc", "<i8"),
    ]
)
_POSITION_SCHEMA = "doc bigint, start int"
_BLOCK_SCHEMA = "doc bigint, source bigint, block int"

# Target amount of input text whose entries go into one bucket.
_TEXT_BYTES_PER_BUCKET = 16 << 20

# (hashes used for bucketing, entries)
_HashedEntries = tuple[np.ndarray, np.ndarray]


def find_matching_blocks(
    corpus: DataFrame, text_bytes: int, width: int, block_windows: int
) -> DataFrame:
    """Return distinct (`doc`, `source`, `block`) rows for a (`doc`, `text`) corpus of total size `text_bytes`.

    If a window of `width` words also occurs earlier, one of the blocks listed for its document contains the start of
    an earlier occurrence. Block `b` of a source holds the windows starting from word `b * block_windows`.
    """
    num_buckets = max(
        4 * task_count(corpus.sparkSession), text_bytes // _TEXT_BYTES_PER_BUCKET
    )

    def find_source_blocks(packets: pa.Table) -> pa.Table:
        entries = _filter_duplicate_keys(_unpack_entries(packets))
        is_first = _is_first_occurrence(entries)
        sources = entries[is_first][np.cumsum(is_first)[~is_first] - 1]
        first_blocks = sources["start"] // block_windows
        block_counts = (
            (sources["start"] + sources["windows"] - 1) // block_windows
            - first_blocks
            + 1
        )
        pairs = {
            "doc": entries["doc"][~is_first].repeat(block_counts),
            "source": sources["doc"].repeat(block_counts),
        }
        return pa.table(
            pairs | {"block": ranges(first_blocks, block_counts).astype(np.int32)}
        )

    run_buckets = _group_by_bucket(
        corpus, partial(_build_run_entries, width), num_buckets
    )
    shared_starts = (
        run_buckets.applyInArrow(_find_shared_positions, _POSITION_SCHEMA)
        .groupBy("doc")
        .agg(F.collect_set("start").alias("shared"))
    )
    window_buckets = _group_by_bucket(
        corpus.join(shared_starts, "doc"),
        partial(_build_window_entries, width),
        num_buckets,
    )
    matches = run_buckets.applyInArrow(find_source_blocks, _BLOCK_SCHEMA).union(
        window_buckets.applyInArrow(find_source_blocks, _BLOCK_SCHEMA)
    )
    # The generator is an optimiser barrier, so all consumers of the result reuse the shuffle below it.
    return matches.distinct().select(F.inline(F.array(F.struct("*"))))


def _find_anchor_runs(
    words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, window count and anchor of each run of windows with the same anchor position."""
    anchor_width = (width + 1) // 2
    ngram_hashes = hash_windows(hashes, anchor_width)
    positions = words.window_starts(width)
    anchors = slide(ngram_hashes, width - anchor_width + 1, np.minimum)[positions]
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (
        (np.diff(anchors) != 0)
        | (np.diff(positions) != 1)
        | (ngram_hashes[positions] == anchors)[:-1]
    )
    return (
        positions[is_run_start],
        np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)),
        anchors[is_run_start],
    )


def _build_run_entries(width: int, docs: pa.RecordBatch) -> _HashedEntries:
    words = Words.of(docs["text"])
    hashes = words.hashes()
    positions, counts, anchors = _find_anchor_runs(words, hashes, width)
    # A run has at most `width` windows, so its first and last windows cover all of its words.
    window_hashes = hash_windows(hashes, width)
    content_hashes = (
        mix_hash64(window_hashes[positions] + counts.astype(np.uint64))
        + window_hashes[positions + counts - 1]
    )
    return mix_hash64(anchors), _build_entries(
        content_hashes, positions, counts, words, docs
    )


def _build_window_entries(width: int, docs: pa.RecordBatch) -> _HashedEntries:
    words = Words.of(docs["text"])
    hashes = words.hashes()
    positions, counts, _ = _find_anchor_runs(words, hashes, width)
    shared_starts = (
        np.repeat(words.bounds[:-1], docs["shared"].value_lengths())
        + docs["shared"].flatten().to_numpy()
    )
    window_starts = ranges(positions, counts * np.isin(positions, shared_starts))
    content_hashes = hash_windows(hashes, width)[window_starts]
    return content_hashes, _build_entries(content_hashes, window_starts, 1, words, docs)


def _build_entries(
    content_hashes: np.ndarray,
    positions: np.ndarray,
    window_counts: np.ndarray | int,
    words: Words,
    docs: pa.RecordBatch,
) -> np.ndarray:
    rows = words.rows()[positions]
    entries = np.zeros(len(positions), _ENTRY_DTYPE)
    entries["content"], entries["windows"] = content_hashes, window_counts
    entries["doc"], entries["start"] = (
        docs["doc"].to_numpy()[rows],
        positions - words.bounds[rows],
    )
    return entries


def _group_by_bucket(
    docs: DataFrame,
    entries_fn: Callable[[pa.RecordBatch], _HashedEntries],
    num_buckets: int,
) -> GroupedData:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_bucket_ids = itertools.count(
            num_buckets + (TaskContext.get().partitionId() << 32)
        )
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield _pack_entries(
                    *entries_fn(batch[chunk]), num_buckets, next(local_bucket_ids)
                )

    # Local deduplication depends on which rows share a chunk, so a retried task must see them in the same order.
    return (
        docs.sortWithinPartitions("doc", "text")
        .mapInArrow(assign_buckets, "bucket bigint, entries binary")
        .groupBy("bucket")
    )


def _pack_entries(
    hashes: np.ndarray, entries: np.ndarray, num_buckets: int, local_bucket_id: int
) -> pa.RecordBatch:
    """Serialise entries into one row per bucket, routing all entries with a duplicated hash to `local_bucket_id`.

    For each duplicated hash, the first occurrences of up to two distinct contents also go to its hash bucket. Two are
    enough for that bucket to detect that the hash has more than one distinct content.
    """
    entries["key"] = hashes >> np.uint64(32)
    is_duplicate = is_duplicated(hashes)
    duplicate_idx = np.flatnonzero(is_duplicate)
    duplicate_idx = duplicate_idx[
        _argsort_entries(entries[duplicate_idx], hashes[duplicate_idx])
    ]
    distinct_idx = duplicate_idx[_is_first_occurrence(entries[duplicate_idx])]
    first_two_idx = distinct_idx[
        np.arange(len(distinct_idx))
        - np.searchsorted(hashes[distinct_idx], hashes[distinct_idx])
        < 2
    ]
    global_idx = np.concatenate([np.flatnonzero(~is_duplicate), first_two_idx])

    target_buckets = (hashes[global_idx] % np.uint64(num_buckets)).astype(np.int64)
    bucket_ids, bucket_sizes = np.unique(target_buckets, return_counts=True)
    sorted_entries = entries[
        np.concatenate(
            [global_idx[np.argsort(target_buckets, kind="stable")], duplicate_idx]
        )
    ]
    buffers = lengths_to_offsets(
        np.append(bucket_sizes, len(duplicate_idx))
    ) * _ENTRY_DTYPE.itemsize, sorted_entries.view(np.uint8)
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(bucket_ids) + 1, [None, *map(pa.py_buffer, buffers)]
    )
    return pa.record_batch(
        {
            "bucket": np.append(bucket_ids, local_bucket_id),
            "entries": packed.cast(pa.binary()),
        }
    )


def _unpack_entries(packets: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(packets["entries"].to_numpy()), _ENTRY_DTYPE)


def _argsort_entries(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.lexsort((entries["start"], entries["doc"], entries["content"], keys))


def _filter_duplicate_keys(entries: np.ndarray) -> np.ndarray:
    """Return the entries whose key occurs more than once, sorted by key, content, doc and start."""
    entries = entries[is_duplicated(entries["key"])]
    return entries[_argsort_entries(entries, entries["key"])]


def _is_first_occurrence(entries: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(entries), bool)
    is_first[1:] = (np.diff(entries["key"]) != 0) | (np.diff(entries["content"]) != 0)
    return is_first


def _find_shared_positions(packets: pa.Table) -> pa.Table:
    entries = _filter_duplicate_keys(_unpack_entries(packets))
    distinct_entries = entries[_is_first_occurrence(entries)]
    colliding_entries = distinct_entries[is_duplicated(distinct_entries["key"])]
    return pa.table(
        {"doc": colliding_entries["doc"], "start": colliding_entries["start"]}
    )
