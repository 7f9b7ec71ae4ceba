"""Gap-weighted subsequence kernel for words (Lodhi et al., "Text classification using string kernels", 2002).

Similarity is based on shared character subsequences, which need not be contiguous. Each gap lowers an occurrence's
weight, so a misspelling with an inserted or deleted letter stays close to the original word.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.words import chunks, ranges, mix_hash64, hash_texts

# Subsequences are hashed to feature indices of this many bits.
_FEATURE_BITS = 22
_GAP_BITS = 4

# Approximate size of each batch of words that is expanded into subsequences.
_MAX_BATCH_BYTES = 50_000


def letters(words: pa.Array) -> pa.Array:
    """Lowercase the words and strip non-letters, which undoes obfuscation with inserted dots, asterisks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "")


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of `length` characters with at most `max_gaps` skipped, counting word boundary markers.

    `whole_word` is the fraction of the kernel's weight given to an exact match on the whole word, so that a harmless
    word can be distinguished from an offensive one with a similar spelling.
    """

    length: int = 5
    max_gaps: int = 2
    decay: float = 0.95
    whole_word: float = 0.1

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as COO arrays (word index, feature, value). Their inner products give the kernel."""
        words = letters(words)
        padded_words = [f"^{word}$" for word in words.to_pylist()]
        chars = np.frombuffer("".join(padded_words).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        word_idx = np.repeat(
            np.arange(len(padded_words)), [len(word) for word in padded_words]
        )

        occurrences = []
        for offsets in itertools.combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(word_idx[: -offsets[-1]] == word_idx[offsets[-1] :])
            hashes = mix_hash64(chars[starts])
            for offset in offsets:
                hashes = mix_hash64(hashes + chars[starts + offset])
            gaps = offsets[-1] + 1 - self.length
            occurrences.append(
                (word_idx[starts] << _FEATURE_BITS | _hash_to_feature_index(hashes))
                << _GAP_BITS
                | gaps
            )

        flat_idx, gaps = np.divmod(np.sort(np.concatenate(occurrences)), 1 << _GAP_BITS)
        is_first = np.diff(flat_idx, prepend=-1) != 0
        values = np.bincount(
            np.cumsum(is_first) - 1, (self.decay ** np.arange(self.max_gaps + 1))[gaps]
        )
        rows = flat_idx[is_first] >> _FEATURE_BITS
        columns = flat_idx[is_first] & ((1 << _FEATURE_BITS) - 1)
        values = values * np.sqrt(
            (1 - self.whole_word) / np.bincount(rows, values**2)[rows]
        )
        nonempty_rows = np.flatnonzero(pc.binary_length(words))
        return (
            np.append(rows, nonempty_rows),
            np.append(
                columns, _hash_to_feature_index(hash_texts(words))[nonempty_rows]
            ),
            np.append(values, np.full(len(nonempty_rows), self.whole_word**0.5)),
        )


class Landmarks:
    """Fixed reference words to compare others against. A space-separated entry is one landmark, the sum of its words."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]) -> None:
        self.kernel = kernel
        self.words = pa.array(words, pa.string())
        members = pc.split_pattern(self.words, " ")
        self._members = members.flatten()
        self._owners = members.value_parent_indices().to_numpy()
        rows, columns, values = kernel.features(self._members)
        order = np.argsort(columns)
        self._rows = self._owners[rows[order]]
        self._columns = columns[order]
        self._values = values[order]

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between `words` (rows) and the landmarks (columns)."""
        rows, columns, values = self.kernel.features(words)
        is_shared = np.isin(columns, self._columns, kind="table")
        rows = rows[is_shared]
        columns = columns[is_shared]
        values = values[is_shared]
        starts = np.searchsorted(self._columns, columns)
        counts = np.searchsorted(self._columns, columns, "right") - starts
        match_idx = ranges(starts, counts)
        shape = (len(words), len(self.words))
        flat_idx = np.repeat(rows, counts) * shape[1] + self._rows[match_idx]
        return np.bincount(
            flat_idx,
            np.repeat(values, counts) * self._values[match_idx],
            np.prod(shape),
        ).reshape(shape)

    def whitening(self) -> np.ndarray:
        """Return the Nystroem matrix, which projects similarities to vectors whose inner products approximate the kernel."""
        gram = np.zeros((len(self.words), len(self.words)))
        np.add.at(gram, self._owners, self.similarities(self._members))
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def expansion(self, coefficients: np.ndarray) -> KernelExpansion:
        return KernelExpansion(
            self.kernel, self._columns, self._values * coefficients[self._rows]
        )


@dataclass(frozen=True)
class KernelExpansion:
    """A weighted sum of landmark similarities, precomputed as one weight per subsequence feature."""

    kernel: SubsequenceKernel
    columns: np.ndarray
    values: np.ndarray

    @cached_property
    def _weights(self) -> np.ndarray:
        return np.bincount(self.columns, self.values, 1 << _FEATURE_BITS).astype(
            np.float32
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        scores = np.zeros(len(words))
        for chunk in chunks(words, _MAX_BATCH_BYTES):
            rows, columns, values = self.kernel.features(words[chunk])
            scores[chunk] = np.bincount(
                rows, values * self._weights[columns], len(scores[chunk])
            )
        return pa.array(scores)


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
