"""Toxicity classification using an SVM with a subsequence string kernel and Nyström approximation.

The kernel between two sentences is the sum of `string_kernel` over their distinct words, and a text's score is that of
its most toxic sentence. Labels may apply to sentences or whole documents. Most sentences in a toxic document are
harmless, so only those containing a cue word (one that occurs almost exclusively in toxic texts) are labelled toxic.
Every sentence in a clean text is considered clean, and each refit adds the highest-scoring ones as hard negatives.
Word counting and sentence selection run in Spark; only the sentences selected from a bounded sample are collected to
the driver.
"""

from __future__ import annotations

import math
import random
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.frames import (
    balanced_sample,
    apply_text_udf,
    make_struct_array,
    expand_struct,
)
from ledgerloom.llm.string_kernel import Landmarks, SubsequenceKernel, letters
from ledgerloom.llm.words import (
    WordCache,
    Words,
    lengths_to_offsets,
    ranges,
    hash_texts,
    hash_windows,
)
from ledgerloom.session import cached

DEFAULT_TOXICITY_THRESHOLD = 0.7

# Matches the space between two single letters, as in a word that is s p e l l e d out.
_LETTER_SPACING_PATTERN = r" (?=\p{L}(?!\p{L}))(?<=(?<!\p{L})\p{L} )"

# A word is a cue if the log-likelihood ratio of a toxic rate of _MIN_CUE_PRECISION versus the base rate
# is at least _MIN_CUE_EVIDENCE.
_MIN_CUE_PRECISION = 0.9
_MIN_CUE_EVIDENCE = 8.0

_MAX_MISSPELLING_POSITIONS = 8
_SENTENCES_PER_BATCH = 250

# Scales margins to logits, so that SVM margins of -1 and +1 score about 0.05 and 0.95.
_SIGMOID_STEEPNESS = 3.0

WordScorer = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class ToxicitySettings:
    """Model settings. `max_texts` caps the training sample. Sentences over `sentence_words` words are scored in chunks.

    Each cue contributes up to `sentences_per_cue` toxic examples. `landmarks` only caps the size of the Nyström basis.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    max_texts: int = 8_000
    landmarks: int = 512
    sentences_per_cue: int = 12
    sentence_words: int = 16
    refits: int = 4
    cost: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM. A sentence's margin is `bias` plus the weighted kernel sum over its words and the `landmarks`."""

    settings: ToxicitySettings
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    def word_scores(self) -> WordScorer:
        return Landmarks(self.settings.kernel, self.landmarks).expansion(
            self.coefficients
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the `text` of the `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Samples at most `settings.max_texts` ids, about half of them toxic if enough are available. Null labels, ids and
    texts are ignored, and duplicate rows count once. If no cue words are found, the model predicts nothing as toxic.
    """
    labels = labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("toxic"))
    sampled_labels_df = balanced_sample(
        labels, "toxic", "doc_id", settings.max_texts, settings.seed
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(sampled_labels_df), "doc_id")
    )
    repartitioned_df = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    deduplicated_df = (
        repartitioned_df.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )
    model = ToxicityModel(settings, [], np.zeros(0), -1.0)

    with cached(deduplicated_df) as sample_df:
        cues = _find_cue_words(sample_df)
        if not cues:
            return model
        examples = _sample_sentences_by_cue(cues, sample_df.filter("toxic"), settings)
        toxic = sorted(set(_augment_with_misspellings(examples, settings.seed)))
        # Reuse these sentences as negatives with the cues removed, so the SVM does not learn context words as toxic.
        cue_removals = dict.fromkeys(cues, "")
        clean = {
            _replace_spellings(sentence, cue_removals)
            for sentences in examples.values()
            for sentence in sentences
        }
        cue_landmarks = _group_cues_into_landmarks(
            cues, max(settings.landmarks // 2, 1)
        )
        model, negative_word_counts = (
            ToxicityModel(settings, cue_landmarks, np.ones(len(cue_landmarks)), 0.0),
            Counter(),
        )
        for _ in range(settings.refits):
            word_scores = model.word_scores()
            top_sentence = _most_toxic_sentence_column(
                sample_df, word_scores, settings.sentence_words
            )["sentence"]
            hard_negatives = sorted(
                {
                    sentence or ""
                    for (sentence,) in sample_df.filter("NOT toxic")
                    .select(top_sentence)
                    .collect()
                }
            )
            clean.update(hard_negatives)
            negative_word_counts.update(
                filter(None, _find_most_toxic_words(hard_negatives, word_scores))
            )
            # Fill the remaining landmarks with the harmless words most often confused with the cues.
            landmarks = list(
                dict.fromkeys(
                    [*cue_landmarks, *dict(negative_word_counts.most_common())]
                )
            )[: settings.landmarks]
            model = _fit(toxic, sorted(clean), landmarks, settings)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each full `text`, adding its most toxic `sentence`, `margin`, `score` (0 to 1) and `predicted` (0 or 1).

    Rows are scored independently without a shuffle, so duplicate rows get identical results. Ties go to the first
    sentence. A text that is null or has no words gets a null sentence and the model's bias as its margin. Other columns
    pass through, except that existing columns with the same names as the added ones are replaced.
    """
    scored_df = expand_struct(
        docs,
        _most_toxic_sentence_column(
            docs, model.word_scores(), model.settings.sentence_words
        ),
    )
    margin = F.col("margin") + model.bias
    score = 1 / (1 + F.exp(-_SIGMOID_STEEPNESS * margin))
    return scored_df.withColumns(
        {
            "margin": margin,
            "score": score,
            "predicted": (score >= threshold).cast("int"),
        }
    )


def _find_cue_words(sample_df: DataFrame) -> list[str]:
    """Return all cue words, ordered by descending evidence.

    A word counts at most once per text and once per pair of neighbouring words, so near-duplicates add no evidence.
    """
    occurrences_df = sample_df.select(
        "toxic",
        F.inline(
            apply_text_udf(
                _extract_distinct_word_contexts,
                "text",
                "array<struct<word string, context bigint>>",
            )
        ),
    )
    chars_by_label = dict(
        sample_df.groupBy("toxic").agg(F.sum(F.length("text"))).collect()
    )
    if not chars_by_label.get(True) or not chars_by_label.get(False):
        return []
    base_rate = chars_by_label[True] / sum(chars_by_label.values())
    precision = max(_MIN_CUE_PRECISION, (1 + base_rate) / 2)
    log_ratio = F.when(F.col("toxic"), math.log(precision / base_rate)).otherwise(
        math.log((1 - precision) / (1 - base_rate))
    )
    evidence_df = (
        occurrences_df.distinct()
        .groupBy("word")
        .agg(F.sum(log_ratio.cast("decimal(8,3)")).alias("evidence"))
    )
    cues_df = evidence_df.filter(F.col("evidence") >= _MIN_CUE_EVIDENCE).orderBy(
        F.desc("evidence"), "word"
    )
    return [row.word for row in cues_df.collect() if row.word]


def _group_cues_into_landmarks(cues: list[str], max_landmarks: int) -> list[str]:
    """Assign cues round-robin to at most `max_landmarks` landmarks. An omitted cue would look like any other word."""
    return [
        " ".join(cues[i::max_landmarks]) for i in range(min(max_landmarks, len(cues)))
    ]


def _extract_distinct_word_contexts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    spellings = letters(words.vocabulary).dictionary_encode()
    word_ids = spellings.indices.to_numpy()[words.ids]
    contexts = hash_windows(
        np.pad(hash_texts(spellings.dictionary)[word_ids], 1), 3
    ).view(np.int64)
    first_positions = np.sort(
        np.unique(words.rows() << 32 | word_ids, return_index=True)[1]
    )
    # The context of a text's first and last word would include words from other texts, so use the text length instead.
    for boundary in (words.bounds[:-1], words.bounds[1:] - 1):
        contexts[boundary[words.counts > 0]] = pc.binary_length(texts).to_numpy()[
            words.counts > 0
        ]
    occurrences = make_struct_array(
        word=spellings.dictionary.take(word_ids[first_positions]),
        context=contexts[first_positions],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_positions, words.bounds), occurrences
    )


def _sample_sentences_by_cue(
    cues: list[str], texts: DataFrame, settings: ToxicitySettings
) -> dict[str, list[str]]:
    sentence_pattern = rf"(?:\S++(?<![.!?])\s++){{0,{settings.sentence_words - 1}}}\S++"
    sentences_df = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(sentence_pattern), 0)).alias(
            "sentence"
        )
    )
    words = F.split(F.regexp_replace(F.lower("sentence"), r"[^\p{L}\s]+", ""), r"\s+")
    matches_df = sentences_df.withColumn(
        "cue", F.explode(F.filter(words, lambda word: word.isin(cues)))
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("cue").orderBy(F.xxhash64("sentence", F.lit(settings.seed)))
    )
    sampled_df = matches_df.withColumn("turn", row_number).filter(
        F.col("turn") <= settings.sentences_per_cue
    )
    return dict(
        sorted(
            sampled_df.groupBy("cue")
            .agg(F.sort_array(F.collect_list("sentence")))
            .collect()
        )
    )


def _most_toxic_sentence_column(
    docs: DataFrame, word_scores: WordScorer, max_words: int
) -> Column:
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(WordCache(word_scores))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return _find_most_toxic_sentences(
            Words.of(texts), broadcast_cache.value, max_words
        )

    return apply_text_udf(
        score_batch,
        F.regexp_replace("text", _LETTER_SPACING_PATTERN, ""),
        "sentence string, margin double",
    )


def _find_most_toxic_sentences(
    words: Words, word_scores: WordScorer, max_words: int
) -> pa.StructArray:
    bounds = np.concatenate([[0], words.sentence_ends()])
    chunk_counts = -(-np.diff(bounds) // max_words)
    bounds = np.append(
        np.repeat(bounds[:-1], chunk_counts)
        + max_words * ranges(np.zeros_like(chunk_counts), chunk_counts),
        bounds[-1],
    )
    sentence_ids, word_ids = _distinct_text_word_pairs(
        Words(words.ids, words.vocabulary, bounds)
    )
    margins = np.bincount(
        sentence_ids, word_scores(words.vocabulary).to_numpy()[word_ids], len(bounds)
    )

    # Texts with no words get index -1, the empty sentinel sentence after the last real one.
    text_offsets = np.searchsorted(bounds, words.bounds).tolist()
    top_ids = np.array(
        [
            low + margins[low:high].argmax() if high > low else -1
            for low, high in zip(text_offsets, text_offsets[1:])
        ]
    )
    lengths = np.diff(bounds, append=bounds[-1])[top_ids]
    sentence_words = words.vocabulary.take(words.ids[ranges(bounds[top_ids], lengths)])
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), sentence_words, mask=pa.array(lengths == 0)
    )
    return make_struct_array(
        sentence=pc.binary_join(word_lists, " "), margin=margins[top_ids].astype(float)
    )


def _distinct_text_word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, word id) pairs as two arrays."""
    pairs = np.sort(words.rows() << 32 | words.ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_most_toxic_words(sentences: list[str], word_scores: WordScorer) -> list[str]:
    return letters(
        _find_most_toxic_sentences(Words.of(pa.array(sentences)), word_scores, 1).field(
            "sentence"
        )
    ).to_pylist()


def _augment_with_misspellings(
    examples: dict[str, list[str]], seed: int
) -> Iterator[str]:
    """Yield each cue's sentences, plus variants with one letter of the cue doubled, inserted or deleted.

    The kernel places a misspelling close to the original; these examples stop the decision boundary separating them.
    """
    rng = random.Random(seed)
    for cue, sentences in examples.items():
        yield from sentences
        positions = range(1, len(cue)) if len(cue) > 3 else ()
        for position in rng.sample(
            positions, min(len(positions), _MAX_MISSPELLING_POSITIONS)
        ):
            prefix, suffix = cue[:position], cue[position:]
            spellings = [
                prefix + suffix[0] + suffix,
                prefix + rng.choice(string.ascii_lowercase) + suffix,
            ]
            spellings += (
                [prefix + suffix[1:]] if len(cue) > 5 and len(suffix) > 1 else []
            )
            yield from (
                _replace_spellings(rng.choice(sentences), {cue: spelling})
                for spelling in spellings
            )


def _replace_spellings(sentence: str, replacements: dict[str, str]) -> str:
    return " ".join(
        replacements.get(word, word)
        for word in letters(pa.array(sentence.split())).to_pylist()
    )


def _fit(
    toxic: list[str],
    clean: list[str],
    landmark_words: list[str],
    settings: ToxicitySettings,
) -> ToxicityModel:
    landmarks = Landmarks(settings.kernel, landmark_words)
    sentences = pa.array([*toxic, *clean])
    whitening = landmarks.whitening()
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
        batch_slice = slice(start, start + _SENTENCES_PER_BATCH)
        batch = Words.of(sentences[batch_slice])
        bag_of_words = np.zeros((len(batch.counts), len(batch.vocabulary)), np.float32)
        bag_of_words[batch.rows(), batch.ids] = 1
        features[batch_slice, :-1] = (
            bag_of_words
            @ landmarks.similarities(batch.vocabulary).astype(np.float32)
            @ whitening
        )

    labels = np.repeat(np.float32([1, -1]), [len(sentences) - len(clean), len(clean)])
    weights = _fit_svm(features, labels, settings.cost)
    return ToxicityModel(
        settings, landmark_words, whitening @ weights[:-1], float(weights[-1])
    )


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, max_steps: int = 50
) -> np.ndarray:
    """Minimise the squared L2 norm plus `cost` times the squared hinge loss, using Newton steps on the support vectors."""
    support_mask = np.ones(len(features), bool)
    for _ in range(max_steps):
        support_vectors = features[support_mask]
        weights = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(features.shape[1]) / cost,
            support_vectors.T @ labels[support_mask],
        )
        previous_mask = support_mask
        support_mask = labels * (features @ weights.astype(np.float32)) < 1
        if (support_mask == previous_mask).all():
            break
    return weights
