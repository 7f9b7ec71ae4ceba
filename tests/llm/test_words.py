"""Tests for the array helpers and the per-task pair search, using generated input and no Spark session."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.gray_index import _iter_close_pairs
from ledgerloom.llm.tokens import SentenceEncoder
from ledgerloom.llm.words import WordCache, Words, chunks
from tests.llm.corpus import words_of
from tests.llm.test_packing import encode, vocabulary

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aBé.,'s \t\n\x0b\x1c\xa0́İΣß<|>7я"), min_size=1, max_size=8
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_word_splitting_and_chunking_are_lossless(texts):
    array = pa.array(texts, pa.string())
    words = Words.of(array)
    decoded_words = words.vocabulary.take(words.ids).to_pylist()
    assert [
        decoded_words[start:end] for start, end in itertools.pairwise(words.bounds)
    ] == list(map(words_of, texts))
    assert [text for chunk in chunks(array, 5) for text in texts[chunk]] == texts


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sets(st.text("abc", max_size=3))))
def test_cache_returns_correct_results_when_capacity_is_exceeded(batches):
    cache = WordCache(pc.utf8_upper, capacity=6)
    for words in map(list, batches):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]


def test_per_word_encoding_matches_full_text_encoding():
    rng = np.random.default_rng(0)
    alphabet = [
        *map(chr, range(0x460)),
        *"aBé.,!'s \t\n" * 90,
        "क़",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(alphabet[index] for index in rng.integers(len(alphabet), size=60))
        for _ in range(2_000)
    ]
    assert [(*ids, 1) for ids, _ in SentenceEncoder()(pa.array(texts))] == encode(
        texts, vocabulary()
    )


@HYPOTHESIS_SETTINGS
@given(st.sets(st.integers(0, 4_095), min_size=1, max_size=90), st.integers(0, 4))
def test_tree_search_returns_each_pair_within_hamming_distance_once(
    codes, max_distance
):
    sorted_codes = np.array(sorted(codes), np.uint64)
    batches = _iter_close_pairs(
        sorted_codes,
        np.arange(len(sorted_codes)) + 1,
        np.full(len(sorted_codes), len(sorted_codes)),
        max_distance,
    )
    pairs = itertools.combinations(range(len(sorted_codes)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if int(sorted_codes[a] ^ sorted_codes[b]).bit_count() <= max_distance
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected
