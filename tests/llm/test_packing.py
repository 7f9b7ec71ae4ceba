import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import jobs
from ledgerloom.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import read_table, collect_dicts, collect_tuples, with_settings


def vocabulary(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(texts, tokenizer_path):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [(*encoding.ids, 1) for encoding in encodings]


def sort_pieces(pieces):
    return sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))


def assert_contiguous(pieces, window):
    sequence_lengths = Counter()
    for piece in sort_pieces(pieces):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


def unpack_sequences(pieces):
    tokens_by_doc = defaultdict(list)
    for piece in sort_pieces(pieces):
        token_ids = tokens_by_doc[piece["doc_id"], piece["copy"], piece["doc_tokens"]]
        assert piece["start"] == len(token_ids)
        token_ids += np.frombuffer(piece["ids"], "<u4").tolist()
    assert all(
        len(tokens) == doc_tokens
        for (_, _, doc_tokens), tokens in tokens_by_doc.items()
    )
    return Counter(
        (doc_id, tuple(tokens)) for (doc_id, _, _), tokens in tokens_by_doc.items()
    )


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_match_brute_force_minimum_cost(seed):
    rng = random.Random(seed)
    positions = list(itertools.accumulate(rng.randint(1, 10) for _ in range(11)))
    penalties = {position: rng.choice([0, 2, 15]) for position in positions}

    def compute_cost(cuts):
        lengths = [end - start for start, end in itertools.pairwise(cuts)]
        total = sum(16 - length for length in lengths) + sum(
            penalties[cut] for cut in cuts[1:]
        )
        return total if max(lengths) <= 16 else float("inf")

    candidates = (
        inner_cuts
        for count in range(11)
        for inner_cuts in itertools.combinations(positions[:-1], count)
    )
    min_cost = min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )
    assert (
        compute_cost(find_optimal_cuts(positions, list(penalties.values()), 16))
        == min_cost
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_round_trip_on_edge_cases(spark, name):
    rows = [
        *make_edge_case_rows(),
        (1, "x" * 3_000),
        (2, "It's <|endoftext|> é ́ΟΔΟΣ 12,5!? (Done.) 　 ok"),
    ]
    settings = PackingSettings(window=64, shard_bytes=500, stretch_tokens=300)
    pieces = collect_dicts(
        pack_documents(
            with_conflicting_columns(documents(spark, rows)), vocabulary(name), settings
        )
    )
    assert_contiguous(pieces, 64)
    doc_ids, texts = zip(*rows)
    assert unpack_sequences(pieces) == Counter(
        zip(doc_ids, encode(texts, vocabulary(name)))
    )


def test_preserves_order_and_cuts_at_sentence_boundaries_regardless_of_partitioning(
    spark,
):
    rows = [
        (n * 1_001 - 9_999, "One short line. And then another! " * (n % 9))
        for n in range(300)
    ]
    settings = PackingSettings(window=50, shard_bytes=5_000, stretch_tokens=700)
    docs = documents(spark, rows)
    pieces = sort_pieces(collect_dicts(pack_documents(docs, rules=settings)))
    positions = [(piece["doc_id"], piece["start"]) for piece in pieces]
    assert (
        positions == sorted(positions)
        and len({piece["sequence_id"] >> 32 for piece in pieces}) > 2
    )
    assert {piece["start"] % 4 for piece in pieces} == {0} and any(
        piece["start"] for piece in pieces
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            sort_pieces(
                collect_dicts(pack_documents(docs.repartition(5), rules=settings))
            )
            == pieces
        )


def test_high_sentence_penalty_pads_instead_of_splitting_documents(spark):
    docs = documents(spark, [(doc_id, "One short line. " * 5) for doc_id in range(30)])
    no_penalty_df, high_penalty_df = (
        pack_documents(docs, rules=PackingSettings(40, sentence_penalty=penalty))
        for penalty in (0, 99)
    )
    assert (
        collect_tuples(assemble_sequences(high_penalty_df, 40), "length", "padding")
        == [(21, 19)] * 30
    )
    assert assemble_sequences(no_penalty_df, 40).count() <= 17


def test_sequences_concatenate_pieces_in_order_and_separate_duplicates(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c")])
    (sequence,) = collect_dicts(assemble_sequences(pack_documents(docs)))
    expected = [
        token_id for token_ids in encode("abca", vocabulary()) for token_id in token_ids
    ]
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == expected
    assert (sequence["offsets"], sequence["padding"]) == ([0, 2, 4, 6], 0)


def test_distributes_skewed_doc_id_across_shards(spark, everything_is_hot):
    rows = [
        *((n, f"Line {n}.") for n in range(60)),
        *[(7, "The same line again.")] * 500,
        (7, None),
        (None, "No id."),
    ]
    docs = documents(spark, rows)
    settings = PackingSettings(window=32, shard_bytes=1_000)
    pieces = sort_pieces(collect_dicts(pack_documents(docs, rules=settings)))
    assert_contiguous(pieces, 32)
    doc_ids, texts = zip(*rows)
    assert unpack_sequences(pieces) == Counter(
        zip(doc_ids, encode(texts, vocabulary()))
    )

    first_pieces = [
        piece for piece in pieces if piece["start"] == 0 and piece["doc_id"] is not None
    ]
    assert [piece["doc_id"] for piece in first_pieces if piece["copy"] == 0] == list(
        range(60)
    )
    assert sorted(
        piece["copy"] for piece in first_pieces if piece["doc_id"] == 7
    ) == list(range(502))
    assert (
        max(Counter(piece["sequence_id"] >> 32 for piece in first_pieces).values())
        < 100
    )
    assert (
        sort_pieces(collect_dicts(pack_documents(docs.repartition(5), rules=settings)))
        == pieces
    )


def test_handles_empty_input_and_null_text(spark):
    assert pack_documents(documents(spark, [])).count() == 0
    assert collect_tuples(
        pack_documents(documents(spark, [(1, None)])), "length", "doc_tokens"
    ) == [(1, 1)]


def test_job_packs_sample_data_with_low_padding(spark, data_dir):
    docs = read_table(data_dir / "sf0.01", "documents")
    tokens_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            encode((doc["text"] for doc in docs), vocabulary()),
        )
    )
    pieces = collect_dicts(jobs.packed_pieces(spark, str(data_dir / "sf0.01")))
    for piece in pieces:
        expected_tokens = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(expected_tokens, "<u4").tobytes()
        )
    sequence_lengths = assert_contiguous(pieces, 2_048)
    assert (
        sequence_lengths.total()
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 2_048 * len(sequence_lengths)
    )
