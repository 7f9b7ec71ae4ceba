"""Encode texts as token ids with sentence boundary offsets."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerloom.llm.words import WordCache, Words, to_utf8_bytes, lengths_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_WORDS_PER_CALL = 512
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿА-я]+)(?P<marks>[.,;:!?]*)$"
_LOWER_CASE_WORD_PATTERN = r"^[a-zß-öø-ÿа-я]+$"
_SENTENCE_BOUNDARY_PATTERN = re.compile(r"""[.!?。！？]["')\]»”’]*(?=\s)""")
_WHITESPACE_TEST_TEXT = " It's  one,\ttwo.\r\n\n3 4\x0b\x0cfive "
_CASE_FOLDING_TEST_TEXT = "Words. ÉTÉ, tall; Дом: really?! Etc..."


class SentenceEncoder:
    """Encodes texts with a tokenizer loaded from a `tokenizers` file, by default from the `TOKENIZER_DIR` directory.

    If the tokenizer discards whitespace, a word's ids do not depend on its context. In that case ids are cached per
    word and only cache misses are encoded, which is several times faster. If a test string shows that the tokenizer
    is also case-insensitive and splits off punctuation, "Word," and "word." share a cache entry and their trailing
    punctuation is encoded separately.
    """

    def __init__(self, path: str | None = None) -> None:
        self._tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        encode = partial(_encode_word_batches, self._tokenizer)
        ignores_whitespace = (
            encode(pa.array([_WHITESPACE_TEST_TEXT])).flatten()
            == encode(pa.array(_WHITESPACE_TEST_TEXT.split())).flatten()
        )
        encode_words = partial(
            _encode_words, self._tokenizer, _build_lower_case_tokenizer(self._tokenizer)
        )
        self._word_ids = WordCache(encode_words) if ignores_whitespace else None
        test_words = pa.array(_CASE_FOLDING_TEST_TEXT.split())
        self._folds = (
            encode(test_words).flatten()
            == encode(_split_trailing_punctuation(test_words)).flatten()
        )

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and the token offsets of its sentence ends. Nulls are treated as empty."""
        return self._whole(texts) if self._word_ids is None else self._by_word(texts)

    def _by_word(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = Words.of(texts)
        encoded = self._vocabulary_ids(words.vocabulary).take(words.ids)
        token_ids = encoded.flatten().to_numpy()
        token_offsets = lengths_to_offsets(encoded.value_lengths())
        sentence_ends = words.sentence_ends()
        ends_per_text = np.split(
            token_offsets[sentence_ends],
            np.searchsorted(sentence_ends, words.bounds[1:-1], "right"),
        )
        for (start, end), ends in zip(
            itertools.pairwise(token_offsets[words.bounds]), ends_per_text, strict=True
        ):
            yield token_ids[start:end], ends - start

    def _vocabulary_ids(self, vocabulary: pa.Array) -> pa.Array:
        if not self._folds:
            return self._word_ids(vocabulary)
        word_parts = _split_trailing_punctuation(vocabulary).dictionary_encode()
        encoded = self._word_ids(word_parts.dictionary).take(word_parts.indices)
        return pa.ListArray.from_arrays(encoded.offsets[::2], encoded.values)

    def _whole(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text in _decode_utf8(texts):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            sentence_ends = [
                match.end() for match in _SENTENCE_BOUNDARY_PATTERN.finditer(text)
            ]
            yield np.array(encoding.ids, np.uint32), np.searchsorted(
                [start for start, _ in encoding.offsets], sentence_ends
            )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each plain word into lower-cased letters and trailing punctuation. Other words yield themselves and ''."""
    letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
    word_parts = pa.concat_arrays(
        [pc.coalesce(pc.utf8_lower(letters), words), punctuation.fill_null("")]
    )
    return word_parts.take(np.arange(len(word_parts)).reshape(2, -1).T.ravel())


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def _build_lower_case_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Return a copy without the normalizer (a quarter of encoding time) if it is a no-op on lower-case words."""
    letters = "".join(
        char
        for char in map(chr, range(0x500))
        if re.fullmatch(_LOWER_CASE_WORD_PATTERN, char)
    )
    if (
        tokenizer.normalizer is None
        or tokenizer.normalizer.normalize_str(letters) != letters
    ):
        return tokenizer
    tokenizer_copy = Tokenizer.from_str(tokenizer.to_str())
    tokenizer_copy.normalizer = None
    return tokenizer_copy


def _encode_words(
    tokenizer: Tokenizer, for_lower_case: Tokenizer, words: pa.Array
) -> pa.Array:
    is_lower = pc.match_substring_regex(words, _LOWER_CASE_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    parts = _encode_word_batches(
        tokenizer, words.filter(~is_lower)
    ), _encode_word_batches(for_lower_case, words.filter(is_lower))
    return pa.concat_arrays(parts).take(np.argsort(np.argsort(is_lower, kind="stable")))


def _encode_word_batches(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    batches = (
        _decode_utf8(words[start : start + _WORDS_PER_CALL])
        for start in range(0, len(words), _WORDS_PER_CALL)
    )
    token_ids = (
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        for batch in batches
    )
    return pa.chunked_array(token_ids, pa.list_(pa.uint32())).combine_chunks()
