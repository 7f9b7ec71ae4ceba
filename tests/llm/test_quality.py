import base64
import random
from collections import Counter

import pytest
import zstandard

from ledgerloom.llm import jobs
from ledgerloom.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_compression_bands,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import read_table, collect_dicts, collect_tuples

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def noise(seed, num_lines):
    rng = random.Random(seed)
    return "\n".join(
        base64.b85encode(rng.randbytes(60)).decode() for _ in range(num_lines)
    )


def generate_clean_texts():
    return [
        generate_text(100 * size + n, size) for size in (45, 700) for n in range(80)
    ]


def generate_pipe_delimited_text(seed, num_words):
    # Synthetic low-quality text: prose with a pipe between words.
    return generate_text(seed, num_words).replace(" ", " | ")


def test_base_metrics_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b\n \n \na b\na b\r\n#<é>|"),
        (2, "x " * 6),
        (3, "a b c"),
        (4, "d e a b c d e"),
    ]
    assessed = collect_dicts(
        assess_quality(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(assessed) == len(rows)
    for row in assessed:
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == compute_base_metrics(
            row["text"]
        )
        assert not (row["base_failed"] and row["kept"])


def test_reports_rejection_reason_for_each_failure_type(spark):
    repetitive_text = " ".join(f"{'=' * 60}{number}" for number in range(80))
    texts_by_reason = {
        None: generate_text(1, 900),
        "too_few_words": generate_text(2, 9),
        "repeated_words": " ".join([generate_text(3, 30)] * 2),
        "repetitive": repetitive_text,
        "incompressible": noise(4, 60),
        "odd_chunks": f"{repetitive_text} {noise(5, 70)}",
    }
    assessed = assess_quality(documents(spark, enumerate(texts_by_reason.values())))
    assert collect_tuples(assessed, "doc_id", "reason") == list(
        enumerate(texts_by_reason)
    )


def test_compression_ratio_covers_full_text_and_thresholds_decrease_with_length(spark):
    texts = [generate_text(1, 20), generate_text(2, 400), generate_text(3, 20_000)]
    assessed = collect_dicts(
        assess_quality(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress
    assert [row["ratio"] for row in assessed] == [
        len(compress(text.encode())) / len(text) for text in texts
    ]
    assert [row["n_chunks"] for row in assessed] == [
        0,
        *(-(-len(text) // 1_024) for text in texts[1:]),
    ]
    for threshold_col in ("min_ratio", "max_ratio"):
        assert (
            assessed[0][threshold_col]
            > assessed[1][threshold_col]
            > assessed[2][threshold_col]
        )
    assert QualityRules().band(1_024) == pytest.approx((0.28, 0.76))


def test_fitted_thresholds_reject_mildly_repetitive_text_and_short_noise(spark):
    # Synthetic noise with enough words to pass the base rules.
    short_noise = " ".join(
        base64.b85encode(random.Random(n).randbytes(16)).decode() for n in range(14)
    )
    clean_texts = [
        *generate_clean_texts(),
        generate_text(1, 15),
        generate_text(2, 200),
        generate_text(3, 20_000),
    ]
    reasons_by_text = {
        generate_pipe_delimited_text(4, 520): "repetitive",
        short_noise: "incompressible",
        generate_pipe_delimited_text(5, 20_000): "odd_chunks",
    }
    docs = documents(spark, enumerate([*reasons_by_text, *clean_texts]))
    assert collect_tuples(
        assess_quality(docs).filter("NOT kept"), "doc_id", "reason"
    ) == list(enumerate(reasons_by_text.values()))
    assert sorted(
        row["text"] for row in collect_dicts(drop_low_quality(docs))
    ) == sorted(clean_texts)


def test_low_quality_duplicates_do_not_bias_fitted_thresholds(spark):
    bad_text = generate_pipe_delimited_text(4, 520)
    clean_texts = generate_clean_texts()
    docs = documents(
        spark,
        enumerate(
            [*clean_texts, *[bad_text] * 200, *(f"{bad_text} {n}" for n in range(200))]
        ),
    )
    assert collect_tuples(drop_low_quality(docs), "doc_id") == [
        (n,) for n in range(len(clean_texts))
    ]


def test_fitted_thresholds_are_independent_of_partitioning_and_apply_to_new_data(spark):
    docs = documents(spark, enumerate(generate_clean_texts()))
    rules = fit_compression_bands(docs.coalesce(1))
    assert rules == fit_compression_bands(docs.repartition(7))
    new_docs = documents(
        spark, enumerate([generate_text(1, 700), generate_pipe_delimited_text(4, 520)])
    )
    assert collect_tuples(assess_quality(new_docs, rules), "doc_id", "reason") == [
        (0, None),
        (1, "repetitive"),
    ]


def test_repeated_word_threshold_is_inclusive(spark):
    unique_words = [f"w{number}" for number in range(40)]
    rows = [
        (1, " ".join([*"abcde", *unique_words, *"abcde"])),
        (2, " ".join([*"abcde", *unique_words[1:], *"abcde"])),
    ]
    assert collect_tuples(
        assess_quality(documents(spark, rows)), "doc_id", "base_failed"
    ) == [(1, False), (2, True)]


def test_filter_preserves_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, generate_text(1, 200)), (1, generate_text(1, 200)), (2, None)]
        )
    )
    assert collect_dicts(drop_low_quality(docs)) == collect_dicts(
        docs.filter("doc_id = 1")
    )
    assert drop_low_quality(documents(spark, [])).count() == 0


def test_report_keeps_high_quality_sample_documents(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    report = {
        row["doc_id"]: row
        for row in collect_dicts(jobs.quality_report(spark, str(sample_dir)))
    }
    for doc in read_table(sample_dir, "documents"):
        assert tuple(
            report[doc["doc_id"]][name] for name in BASE_METRIC_COLUMNS
        ) == compute_base_metrics(doc["text"])
    good_rows = [
        report[label["doc_id"]]
        for label in read_table(sample_dir, "labels")
        if label["quality"]
    ]
    assert all(row["kept"] for row in good_rows if not row["base_failed"])


def test_report_rejects_low_quality_documents_that_pass_base_rules(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    report = {
        row["doc_id"]: row
        for row in collect_dicts(
            jobs.quality_report(spark, str(sample_dir)).filter("NOT base_failed")
        )
    }
    labels = [
        label for label in read_table(sample_dir, "labels") if label["doc_id"] in report
    ]
    good_rows, bad_rows = (
        [report[label["doc_id"]] for label in labels if label["quality"] == value]
        for value in (1, 0)
    )
    assert all(row["kept"] for row in good_rows)
    assert sum(row["kept"] for row in bad_rows) < 0.5 * len(bad_rows)
    long_bad_rows = [row for row in bad_rows if row["n_chunks"] > 4]
    assert sum(row["kept"] for row in long_bad_rows) < 0.05 * len(long_bad_rows)
