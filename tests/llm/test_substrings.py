import hashlib
import random

import duckdb
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import jobs, sql
from ledgerloom.llm.substrings import drop_repeated_passages, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    read_table,
    collect_dicts,
    collect_tuples,
    with_settings,
)

# Force many small batches so duplicate passages are matched across batches (in shared buckets) as well as within one.
MANY_BATCHES_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_document_sort_key(doc_id, text):
    return (
        2**63 - 1 - (xxh64_intdigest((text or "").encode(), 42) >> 16)
        if doc_id is None
        else doc_id
    )


def deduplicate_substrings_brute_force(rows, width):
    """Yield the document ID, word count, removed word count and remaining text for each row."""
    tokenized = [
        (doc_id, get_document_sort_key(doc_id, text), words_of(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, words in tokenized:
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            first_seen[window] = min(
                first_seen.get(window, (sort_key, start)), (sort_key, start)
            )
    for doc_id, sort_key, words in tokenized:
        starts = (
            i
            for i in range(len(words) - width + 1)
            if first_seen[tuple(words[i : i + width])] < (sort_key, i)
        )
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def summarize_results(results):
    return [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(words_of(row["text"])),
        )
        for row in results
    ]


def generate_overlapping_texts(seed, alphabet):
    """Generate texts that copy spans from each other, using a small vocabulary so short repeats also occur by chance."""
    rng, texts = random.Random(seed), []
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 6)):
            source = rng.choice([*texts, words])
            start = rng.randint(0, len(source))
            words += source[start : start + rng.randint(1, 90)] + rng.choices(
                alphabet, k=rng.randint(0, 30)
            )
        texts.append(words)
    return list(zip(rng.sample(range(-200, 200), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "block", "alphabet"),
    [(20, 64, "abcdefgh"), (7, 3, "ab"), (1, 5, "abcdefghijkl")],
)
def test_deduplication_matches_brute_force_and_factors_reconstruct_texts(
    spark, width, block, alphabet
):
    rows = [
        *generate_overlapping_texts(width, alphabet),
        (900, "z " * 300),
        (901, "p q r " * 50),
    ]
    with with_settings(spark, MANY_BATCHES_CONF):
        results = collect_dicts(
            remove_repeated_passages(documents(spark, rows), width, block)
        )
    assert_same_rows(
        summarize_results(results),
        list(deduplicate_substrings_brute_force(rows, width)),
    )

    reconstructed = {}
    for row in sorted(results, key=lambda row: row["doc_id"]):
        literals, words = iter(words_of(row["text"])), reconstructed.setdefault(
            row["doc_id"], []
        )
        for factor in row["factors"]:
            words += [next(literals) for _ in range(factor["start"] - len(words))]
            for offset in range(factor["length"]):
                words.append(
                    reconstructed[factor["source_doc_id"]][
                        factor["source_start"] + offset
                    ]
                )
        words += literals
    assert reconstructed == {doc_id: words_of(text) for doc_id, text in rows}


def test_detects_window_spanning_factor_boundary(spark):
    rows = [(1, "a b c d e x"), (2, "y d e f g z"), (3, "a b c d e f g h")]
    last_doc = collect_dicts(
        remove_repeated_passages(documents(spark, rows), 4).filter("doc_id = 3")
    )[0]
    assert last_doc["text"] == "h"
    assert [tuple(factor.values()) for factor in last_doc["factors"]] == [
        (0, 5, 1, 0),
        (5, 2, 2, 3),
    ]


def test_duplicate_spanning_many_blocks_is_single_factor(spark):
    text = generate_text(1, 1_000)
    duplicate = collect_dicts(
        remove_repeated_passages(documents(spark, [(1, text), (2, text)])).filter(
            "doc_id = 2"
        )
    )[0]
    assert duplicate["factors"] == [
        {"start": 0, "length": 1_000, "source_doc_id": 1, "source_start": 0}
    ]


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    shared_text = generate_text(1, 40)
    rows = [
        *make_edge_case_rows(),
        *(
            (
                n,
                f"{generate_text(n + 50, 15)} {shared_text} {generate_text(-n - 900, 9)}",
            )
            for n in range(200)
        ),
    ]
    rows += [
        (None, shared_text),
        (1_020, f"{generate_text(2, 3)} {generate_text(8, 60)}"),
    ]
    results = collect_dicts(
        remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        summarize_results(results), list(deduplicate_substrings_brute_force(rows, 20))
    )
    assert {
        (row["doc_id"], row["text"]) for row in results if not row["n_removed"]
    } <= set(rows)


def test_rows_with_null_ids_are_separate_documents(spark):
    shared_text = generate_text(1, 40)
    rows = [(None, f"{shared_text} ending{n}") for n in range(30)]
    assert collect_tuples(
        remove_repeated_passages(documents(spark, rows)), "n_removed"
    ) == [(0,), *[(40,)] * 29]


def test_skewed_doc_id_matches_brute_force(spark, everything_is_hot):
    shared_text = generate_text(1, 40)
    hot_key_text = generate_text(2, 30)
    rows = [
        (1, shared_text),
        *[(2, f"{hot_key_text} {shared_text}")] * 400,
        *[(2, None)] * 3,
        (2, ""),
        (3, f"{hot_key_text} end"),
        (None, hot_key_text),
    ]
    results = collect_dicts(
        remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        summarize_results(results), list(deduplicate_substrings_brute_force(rows, 20))
    )
    assert {row["rest"] for row in results} == {"mine"} and sum(
        row["text"] is None for row in results
    ) == 3


def test_drop_repeated_passages_preserves_whitespace_and_schema(spark):
    shared_text = generate_text(1, 25)
    rows = [
        (1, shared_text),
        (2, f"Top\n\n{shared_text}  end\tline\n"),
        (3, shared_text),
        (4, None),
        (5, f"a {shared_text}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "text", "n_chars", "n_words") == [
        (1, shared_text, len(shared_text), "mine"),
        (2, "Top\n\nend\tline\n", 14, "mine"),
        (4, None, None, "mine"),
        (5, "a", 1, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_matches_brute_force_and_sql_on_sample_data(spark, data_dir):
    actual = collect_tuples(jobs.repeated_passages(spark, str(data_dir / "sf0.01")))
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table(data_dir / "sf0.01", "documents")
    ]
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in deduplicate_substrings_brute_force(rows, 20)
    ]
    assert_same_rows(actual, expected)
    connection = duckdb.connect()
    table = connection.read_parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    assert_same_rows(
        actual, table.query("documents", sql.REPEATED_PASSAGES_SQL).fetchall()
    )
