import itertools
import random
import zlib

import numpy as np
import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.frames import balanced_sample
from ledgerloom.llm.language import (
    LanguageModel,
    LanguageSettings,
    generate_codewords,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, collect_dicts, collect_tuples

LANGUAGES = [f"l{number}" for number in range(9)]


def generate_language_text(language, seed, num_words):
    """Generate text in a synthetic language. All languages share an alphabet but use different syllables."""
    rng = random.Random(language)
    return generate_text(
        seed,
        num_words,
        [rng.choice("bdgklmnprstжш") + rng.choice("aeiouéя") for _ in range(14)],
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [*LANGUAGES * 20, *["l0"] * 400]
    rows = [
        (n, generate_language_text(language, n, 60), language)
        for n, language in enumerate(labels)
    ]
    docs = documents(
        spark,
        [*rows, *make_edge_case_rows(), (None, None, "ghost"), (1, "12 34", "digits")],
    )
    return train_language_model(
        with_conflicting_columns(docs), LanguageSettings(max_texts=200)
    )


def make_stub_model(codewords, reliability=None):
    uniform = np.full(codewords.shape, 1 / codewords.shape[1])
    return LanguageModel(
        [],
        codewords,
        uniform if reliability is None else reliability,
        np.zeros(0),
        np.zeros(0),
    )


@pytest.mark.parametrize(("languages", "wrong_bits"), [(4, 1), (6, 7), (9, 5), (40, 8)])
def test_codewords_correct_bit_errors(languages, wrong_bits):
    codewords = generate_codewords(languages)
    rng = np.random.default_rng(1)
    assert (
        min((a != b).sum() for a, b in itertools.combinations(codewords, 2))
        > 2 * wrong_bits
    )
    assert (abs(codewords.sum(axis=0)) < languages).all()
    flips = rng.permuted(
        np.where(np.arange(codewords.shape[1]) < wrong_bits, -1, 1) * abs(codewords),
        axis=1,
    )
    assert make_stub_model(codewords).losses(codewords * flips).argmin(
        axis=1
    ).tolist() == list(range(languages))


def test_decoding_weights_bits_by_reliability():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[2.0, -2.0, -2.0]])
    assert make_stub_model(codewords).losses(margins).argmin() == 1
    assert (
        make_stub_model(codewords, np.array([[0.8, 0.1, 0.1]] * 2))
        .losses(margins)
        .argmin()
        == 0
    )


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == LANGUAGES
    rows = [
        (n, generate_language_text(language, 5_000 + n, 25).upper(), language)
        for n, language in enumerate(LANGUAGES * 10)
    ]
    predictions = collect_dicts(identify_language(documents(spark, rows), model))
    assert all(
        row["lang_pred"] == row["lang"] and not row["ambiguous"] for row in predictions
    )


def test_scores_full_text_and_flags_even_mixture_as_ambiguous(spark, model):
    mixtures = [
        (
            n,
            f"{generate_language_text('l1', 1, 20 * n)} {generate_language_text('l2', 2, 2_000 - 20 * n)}",
        )
        for n in range(5, 96)
    ]
    predictions = collect_dicts(
        identify_language(documents(spark, mixtures), model).orderBy("doc_id")
    )
    extremes = [
        (row["lang_pred"], row["ambiguous"])
        for row in (predictions[0], predictions[-1])
    ]
    assert extremes == [("l2", False), ("l1", False)]
    least_confident = min(predictions, key=lambda row: row["score"])
    assert (
        least_confident["ambiguous"]
        and 35 < least_confident["doc_id"] < 65
        and {least_confident["lang_pred"], least_confident["runner_up"]} == {"l1", "l2"}
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 34 €"), (2, "😀"), (3, "字")]
    predictions = collect_dicts(
        identify_language(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(char.isalpha() for char in row["text"] or ""):
            assert row["lang_pred"] in LANGUAGES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["ambiguous"]) == (
                "und",
                0,
                True,
            )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, "text", None)], [("und", 0)]), ([(1, "text", "en")], [("en", 1)])],
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    docs = documents(spark, rows)
    assert (
        collect_tuples(
            identify_language(docs, train_language_model(docs)), "lang_pred", "score"
        )
        == expected
    )


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id < 4 THEN 'rare' WHEN id > 9 THEN 'common' END AS label"
    )
    label_counts = dict(
        collect_tuples(
            balanced_sample(df, "label", "id", 100, 0).groupBy("label").count()
        )
    )
    assert (
        label_counts.keys() == {"rare", "common"}
        and label_counts["rare"] == 4
        and 30 < label_counts["common"] <= 96
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_table(data_dir / "sf0.01", "documents")
    }
    report = collect_dicts(jobs.language_report(spark, str(data_dir / "sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in report
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in report
                if row["held_out"]
            ]
        )
        > 0.98
    )
