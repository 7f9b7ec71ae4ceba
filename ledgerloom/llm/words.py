"""Vectorized word splitting, hashing and caching for batches of texts in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# A word is a run of anything but ASCII whitespace. `bytes.split()` and Arrow's ASCII kernels split the same way.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target number of text bytes a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 4 << 20

_SENTENCE_END_PATTERN = r"""[.!?。！？]["')\]»”’]*$"""
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split `texts` into consecutive chunks of about `max_bytes` each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, to_utf8_bytes(texts)), np.uint64, len(texts)
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _GOLDEN_RATIO
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO
    return values


def slide(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeated doubling. The halves passed to `merge` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width = current_width + step
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each sliding window of `width` values."""
    return slide(hashes, width, lambda left, right: mix_hash64(left) + right)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of values that appear more than once."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[ties]] = mask[order[ties + 1]] = True
    return mask


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a batch of texts. Text `i` has word ids `ids[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            lengths_to_offsets(word_lists.value_lengths().fill_null(0)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is deterministic across tasks."""
        return hash_texts(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all windows of `width` words that fit within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def sentence_ends(self) -> np.ndarray:
        """Return each sentence's exclusive end position, in order. The end of a text always ends a sentence."""
        is_sentence_end = pc.match_substring_regex(
            self.vocabulary, _SENTENCE_END_PATTERN
        ).to_numpy(zero_copy_only=False)[self.ids]
        is_sentence_end[self.bounds[1:][self.counts > 0] - 1] = True
        return np.flatnonzero(is_sentence_end) + 1


class WordCache:
    """Memoizes an expensive per-word function. The cache is cleared once it exceeds `capacity` words.

    Python workers reuse broadcast values across tasks, so a broadcast cache stays warm for a whole stage.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], capacity: int = 2_000_000
    ) -> None:
        self._function = function
        self._capacity = capacity
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the function's results for `words`, which must be distinct, computing only the cache misses."""
        if len(self._words) > self._capacity:
            self._forget()
        words, hashes = words.cast(pa.large_string()), hash_texts(words)
        order = np.argsort(hashes)
        slots = np.zeros(len(words), np.int32)
        is_cached = np.zeros(len(words), bool)
        if len(self._words):
            slots[order] = self._slots.take(
                np.searchsorted(self._hashes, hashes[order]), mode="clip"
            )
            is_cached = pc.equal(self._words.take(slots), words).to_numpy(
                zero_copy_only=False
            )

        misses = order[~is_cached[order]]
        slots[misses] = len(self._words) + np.arange(len(misses))
        results = self._function(words.take(misses))
        insert_positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
        self._slots = np.insert(self._slots, insert_positions, slots[misses])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._results = (
            results
            if self._results is None
            else pa.concat_arrays([self._results, results])
        )
        return self._results.take(slots)

    def _forget(self) -> None:
        self._hashes, self._slots = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._words, self._results = pa.array([], pa.large_string()), None
