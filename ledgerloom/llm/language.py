"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a binary classifier over byte n-grams, so decoding
to the nearest codeword tolerates a few bit errors (Dietterich and Bakiri, 1995). Decoding uses the logistic loss of
each bit, weighted by how reliably that bit is predicted for the language (Escalera et al., "On the decoding process
in ternary error-correcting output codes", 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.draws import SeededRandom
from ledgerloom.llm.frames import (
    balanced_sample,
    apply_text_udf,
    make_struct_array,
    expand_struct,
)
from ledgerloom.llm.words import to_utf8_bytes

UNDETERMINED = "und"

# Maps non-letter ASCII characters to spaces.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_MAX_NGRAM_LENGTH = 4

# Use an exhaustive code (one bit per binary split of the languages) for up to this many languages.
_EXHAUSTIVE_CODE_LIMIT = 6


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language classifier.

    `max_texts` limits the training sample. An excerpt of each sampled text is also used as a training example, so
    that the model learns to classify short texts.
    """

    max_texts: int = 1_600
    feature_bits: int = 12
    excerpt_chars: int = 40
    steps: int = 120
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    `codewords` (values 1 or -1) and `reliability` have shape (languages, bits). `weights` has shape (features, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each row of bit margins against each language's codeword."""
        pos_weights, neg_weights = (
            self.reliability * (self.codewords == bit) for bit in (1, -1)
        )
        return (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )


def generate_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Generate a code matrix of 1 and -1 with large Hamming distances between rows and no constant columns."""
    if n_languages <= _EXHAUSTIVE_CODE_LIMIT:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        2 * (np.arange(n_languages)[:, None] % 2) - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def train_language_model(
    docs_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a language classifier on a class-balanced sample of at most `settings.max_texts` texts.

    Only the `text` and `lang` columns are used. Rows with a null `lang` or no letters are ignored, and duplicate rows
    are dropped. If no training data remains, the model predicts `und` (undetermined) for every text.
    """
    valid_df = docs_df.filter(F.col("text").rlike(r"\p{L}")).select(
        F.xxhash64("text").alias("key"), "lang", "text"
    )
    sample_keys_df = balanced_sample(
        valid_df, "lang", "key", settings.max_texts, settings.seed
    )
    sample_df = valid_df.join(
        F.broadcast(sample_keys_df), ["key", "lang"]
    ).dropDuplicates(["key", "lang"])
    n_offsets = F.greatest(F.length("text") - settings.excerpt_chars, F.lit(1))
    offset = SeededRandom(settings.seed, "key").below("excerpt", n_offsets)
    examples_df = sample_df.select(
        "lang",
        "key",
        F.posexplode(
            F.array("text", F.substring("text", offset + 1, settings.excerpt_chars))
        ),
    )
    packed = apply_text_udf(
        partial(_pack_ngram_vectors, settings.feature_bits),
        F.make_valid_utf8("col"),
        "binary",
    )
    rows = sorted(
        examples_df.select("lang", "key", "pos", packed.alias("profile")).collect()
    )

    languages, labels = np.unique([row.lang for row in rows], return_inverse=True)
    flat_features = np.frombuffer(b"".join(row.profile for row in rows), np.float16)
    features = flat_features.reshape(len(rows), 1 << settings.feature_bits).astype(
        np.float32
    )
    codewords = generate_codewords(len(languages), settings.seed)
    weights, biases = _fit_logistic_regressions(
        features, codewords[labels], settings.steps
    )

    correct_counts = np.zeros(codewords.shape)
    np.add.at(
        correct_counts, labels, (features @ weights + biases) * codewords[labels] > 0
    )
    reliability = (correct_counts + 1) / (correct_counts + 1).sum(axis=1, keepdims=True)
    return LanguageModel(languages.tolist(), codewords, reliability, weights, biases)


def identify_language(
    docs_df: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Classify each full `text`, adding the columns `lang_pred`, `score` (0 to 1), `runner_up` and `ambiguous`.

    A prediction is ambiguous if its score exceeds the runner-up's by less than `min_lead`. Ties are broken by language
    sort order. Texts that are null or contain no letters are labelled `und` with score 0 and marked ambiguous. Rows
    are classified independently, without a shuffle. Input columns are preserved, except that any with the same name as
    an output column are replaced.
    """
    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return expand_struct(
        docs_df,
        apply_text_udf(
            partial(_predict_languages, model, min_lead),
            F.make_valid_utf8("text"),
            schema,
        ),
    )


def _compute_ngram_vector(text: bytes, feature_bits: int) -> np.ndarray:
    """Return a unit vector of the square roots of the relative frequencies of hashed 2- to 4-byte n-grams."""
    normalized = b" %s " % b" ".join(text.translate(_LETTER_TRANSLATION_TABLE).split())
    ngrams = unigrams = np.frombuffer(normalized, np.uint8).astype(np.uint32)
    counts = np.zeros(1 << feature_bits, np.int64)
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams[:-1] << 8 | unigrams[length - 1 :]
        counts += np.bincount(
            (ngrams * np.uint32(0x9E3779B1)) >> (32 - feature_bits),
            minlength=len(counts),
        )
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _pack_ngram_vectors(feature_bits: int, texts: pa.Array) -> pa.Array:
    vectors = (
        _compute_ngram_vector(text, feature_bits)
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    )
    return pa.array(
        [vector.astype(np.float16).tobytes() for vector in vectors], pa.binary()
    )


def _fit_logistic_regressions(
    features: np.ndarray, targets: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and a bias per column of `targets` by Nesterov accelerated gradient descent on unit-norm features."""
    n_samples = max(len(features), 1)
    targets = targets.astype(np.float32)
    mean = features.sum(axis=0) / n_samples
    # The last row holds the bias for the mean-centred features. Their norm is below 1, so a step size of 4 is safe.
    params = lookahead = np.zeros((features.shape[1] + 1, targets.shape[1]), np.float32)
    for step in range(steps):
        margins = features @ lookahead[:-1] + (lookahead[-1] - mean @ lookahead[:-1])
        errors = targets * np.exp(-np.logaddexp(0, targets * margins)) / n_samples
        err_sum = errors.sum(axis=0)
        prev = params
        params = lookahead + 4 * np.vstack(
            [(errors.T @ features).T - np.outer(mean, err_sum), err_sum]
        )
        lookahead = params + step / (step + 3) * (params - prev)
    return params[:-1], params[-1] - mean @ params[:-1]


def _predict_languages(
    model: LanguageModel, min_lead: float, texts: pa.Array
) -> pa.StructArray:
    feature_bits = len(model.weights).bit_length() - 1
    margins = np.array(
        [
            _compute_ngram_vector(text, feature_bits) @ model.weights
            for text in to_utf8_bytes(pc.utf8_lower(texts))
        ]
    )
    # Each codeword's weights sum to 1, so scale the loss by the number of independent bits that identify a language.
    likelihoods = np.exp(
        -model.losses(margins + model.biases) * math.log2(max(len(model.languages), 2))
    )
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    scores = likelihoods / likelihoods.sum(axis=1, keepdims=True) * has_letter[:, None]

    # Prepend two zero-score columns so that the stable sort picks `und` as both top labels when all scores are zero.
    scores = np.pad(scores, ((0, 0), (2, 0)))
    labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages])
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :2]
    best_score, runner_up_score = np.take_along_axis(scores, top_indices, axis=1).T
    return make_struct_array(
        lang_pred=labels.take(top_indices[:, 0]),
        score=best_score,
        runner_up=labels.take(top_indices[:, 1]),
        ambiguous=best_score - runner_up_score < min_lead,
    )
