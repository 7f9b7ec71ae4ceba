import itertools
import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.string_kernel import Landmarks, SubsequenceKernel
from ledgerloom.llm.toxicity import (
    ToxicitySettings,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table, collect_dicts, collect_tuples

# Mild insults injected into synthetic text to create toxic examples.
INSULTS = ["nitwit", "dunderhead", "blockhead", "scoundrel"]


def inject_word(text, word, seed=0):
    words = text.split()
    words.insert(random.Random(seed).randint(0, len(words)), word)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_text(n, 80)
            if n % 5
            else inject_word(generate_text(n, 80), INSULTS[n // 5 % 4], n)
        )
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (1_000, 1),
        (1_001, 0),
        (1_020, 0),
        (None, 1),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    return train_toxicity_model(docs_df, make_labels_df(spark, labels))


def compute_reference_kernel(left_word, right_word, kernel):
    def compute_subsequence_weights(word):
        padded, weights = f"^{word}$", Counter()
        for indices in itertools.combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[index] for index in indices)] += (
                    kernel.decay**gaps
                )
        return weights

    a = compute_subsequence_weights(left_word)
    b = compute_subsequence_weights(right_word)
    cosine = sum(a[key] * b[key] for key in a) / (
        math.hypot(*a.values()) * math.hypot(*b.values()) or 1
    )
    return (1 - kernel.whole_word) * cosine + kernel.whole_word * (
        left_word == right_word != ""
    )


def test_kernel_matches_reference_and_landmark_features_reproduce_it():
    kernel = SubsequenceKernel()
    landmark_words = ["nitwit", "banana", "größe", "at"]
    words = [*landmark_words, "nitwiit", "nitit", "bananana", "grösse", "a", ""]
    landmarks = Landmarks(kernel, landmark_words)
    similarities = landmarks.similarities(pa.array(words))
    assert similarities == pytest.approx(
        np.array(
            [
                [
                    compute_reference_kernel(word, landmark, kernel)
                    for landmark in landmark_words
                ]
                for word in words
            ]
        )
    )
    features = similarities @ landmarks.whitening()
    assert features @ features[:4].T == pytest.approx(similarities)
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    assert landmarks.expansion(coefficients)(
        pa.array(words)
    ).to_numpy() == pytest.approx(similarities @ coefficients, 1e-5)


def test_multi_word_landmark_equals_sum_of_its_words():
    kernel = SubsequenceKernel()
    words = pa.array(["nitwit", "banana", "bananas", "nitwiit"])
    per_word = Landmarks(kernel, ["nitwit", "banana", "bananas"]).similarities(words)
    grouped_landmarks = Landmarks(kernel, ["nitwit banana", "bananas"])
    similarities = grouped_landmarks.similarities(words)
    assert similarities == pytest.approx(
        np.column_stack([per_word[:, 0] + per_word[:, 1], per_word[:, 2]])
    )
    features = similarities @ grouped_landmarks.whitening()
    assert features @ (features[0] + features[1]) == pytest.approx(similarities[:, 0])


def test_learns_all_insults_when_they_outnumber_landmarks(spark):
    # Use random strings as synthetic insults.
    insults = [
        "".join(random.Random(n).choices(string.ascii_lowercase, k=9))
        for n in range(520)
    ]
    assert len(insults) > ToxicitySettings().landmarks
    toxic_texts = [
        inject_word(generate_text(n, 6), word, n) for n, word in enumerate(insults * 7)
    ]
    texts = [*toxic_texts, *(generate_text(10_000 + n, 150) for n in range(800))]
    labels_df = make_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert len(model.landmarks) <= ToxicitySettings().landmarks

    unseen_texts = [
        inject_word(generate_text(20_000 + n, 30), word, n)
        for n, word in enumerate(insults)
    ]
    unseen_texts += [generate_text(30_000 + n, 30) for n in range(200)]
    flagged_ids = collect_tuples(
        score_toxicity(documents(spark, enumerate(unseen_texts)), model).filter(
            "predicted = 1"
        ),
        "doc_id",
    )
    assert len(flagged_ids) == len(insults)
    assert flagged_ids == [(n,) for n in range(len(insults))]


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    variants = [
        *INSULTS,
        "NITWIT!",
        "n.i.t.w.i.t",
        "s c o u n d r e l",
        "dunderrhead",
        "blockxhead",
        "scondrel",
    ]
    toxic_texts = [
        inject_word(generate_text(900 + n, 120), word, n)
        for n, word in enumerate(variants)
    ]
    texts = [
        *toxic_texts,
        f"{generate_text(5_000, 20_000)} nitwit",
        *(generate_text(2_000 + n, 200) for n in range(60)),
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert collect_tuples(scored_df.filter("predicted = 1"), "doc_id") == [
        (n,) for n in range(len(toxic_texts) + 1)
    ]
    assert "nitwit" in scored_df.filter("doc_id = 0").first().sentence


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scored_rows = collect_dicts(score_toxicity(docs_df.coalesce(1), model))
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row["score"] < 0.7 for row in scored_rows
    )
    assert {(row["sentence"], row["margin"]) for row in scored_rows[:3]} == {
        (None, model.bias)
    }
    repartitioned_df = score_toxicity(docs_df.repartitionByRange(9, "doc_id"), model)
    assert sorted(
        row["score"] for row in collect_dicts(repartitioned_df)
    ) == pytest.approx(sorted(row["score"] for row in scored_rows))


def test_trains_on_labelled_sentences(spark):
    texts = [
        generate_text(n, 9) if n % 4 else inject_word(generate_text(n, 9), "nitwit", n)
        for n in range(200)
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(150)])
    scored_df = score_toxicity(
        docs_df,
        train_toxicity_model(
            docs_df, labels_df, ToxicitySettings(max_texts=100, refits=1)
        ),
    )
    assert collect_tuples(scored_df.filter("predicted = 1"), "doc_id") == [
        (n,) for n in range(0, 200, 4)
    ]


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), ([(1, "some text")], [(1, 1)]), ([(1, "")], [(1, 0)])],
)
def test_predicts_non_toxic_when_training_data_is_insufficient(spark, rows, labels):
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_labels_df(spark, labels))
    )
    assert collect_tuples(scored_df, "predicted") == [(0,)] * len(rows)


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    scored_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(jobs.toxicity_scores(spark, str(data_dir / "sf0.1")))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.7) for row in scored_by_id.values()
    )
    labels = [
        label
        for label in read_table(data_dir / "sf0.1", "labels")
        if scored_by_id[label["doc_id"]]["held_out"]
    ]
    confusion_matrix = Counter(
        (label["toxic"], scored_by_id[label["doc_id"]]["predicted"]) for label in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.88
    )
    # Allow some false positives: three of the sample's languages have benign words within one or two edits of an insult.
    assert (
        confusion_matrix[0, 0] / (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0.95
    )
