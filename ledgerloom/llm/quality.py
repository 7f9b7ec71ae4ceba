"""Document quality filtering based on compression ratio bands.

Prose has a fairly stable compression ratio (compressed size / raw size). A much lower ratio indicates repetitive
text, and a much higher one indicates noise or encoded data. The ratio falls as texts get longer, so the thresholds
depend on length. Fixed-size chunks are checked too, because a text that is half repetitive and half random can have
a normal overall ratio.

The typical ratio varies more between corpora than between junk and prose, so the thresholds are fitted on the corpus
itself: for each length class, they are set a margin below and above the median ratio.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from statistics import median

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import first_matching_label
from ledgerloom.llm.frames import apply_text_udf, make_struct_array, expand_struct
from ledgerloom.llm.words import (
    Words,
    to_utf8_bytes,
    lengths_to_offsets,
    is_duplicated,
    mix_hash64,
    hash_windows,
)

# (length in bytes, min compression ratio, max compression ratio). Bounds are interpolated on log length.
# Very short texts grow when compressed, because of the frame header.
# These are hard bounds that any prose should satisfy. Fitted bounds can only narrow them.
PROSE_COMPRESSION_BANDS = (
    (16, 0.80, 2.00),
    (64, 0.55, 1.30),
    (256, 0.38, 1.05),
    (1_024, 0.28, 0.76),
    (4_096, 0.22, 0.70),
    (16_384, 0.18, 0.66),
    (65_536, 0.15, 0.64),
)

SYMBOLS = b"#*$%&|<>"

_CLASSES_PER_DOUBLING = 2

# Distance from the median to a quartile of a normal distribution, in standard deviations.
_NORMAL_QUARTILE_Z_SCORE = 0.6745

_PROFILE_SCHEMA = "n_words bigint, n_repeat_words bigint, length_class bigint, family bigint, ratio double, chunk_ratio double"

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    ratio double, min_ratio double, max_ratio double,
    n_chunks bigint, n_repetitive_chunks bigint, n_incompressible_chunks bigint
"""


@dataclass(frozen=True)
class CompressionBands:
    """Fitted (length class, min ratio, max ratio) tuples for `whole` texts and their `chunks`, sorted by class."""

    whole: tuple[tuple[int, float, float], ...] = ()
    chunks: tuple[tuple[int, float, float], ...] = ()


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A length class is fitted only if it has at least `min_class_texts` texts after near-duplicates are collapsed. Its
    bounds are `deviations` robust standard deviations from the median, but no closer than the margins, which are
    fractions of the median. The upper margin is wide because a few names, numbers or keys make good prose much less
    compressible.
    """

    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    level: int = 3
    chunk_bytes: int = 1_024
    max_odd_chunks_percent: int = 40
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_class_texts: int = 30
    deviations: float = 4.0
    margin_below: float = 0.07
    chunk_margin_below: float = 0.04
    margin_above: float = 0.30
    measured: CompressionBands | None = None

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hard lower and upper ratio bounds for the given text lengths in bytes."""
        band_lengths, min_ratios, max_ratios = zip(*self.bands, strict=True)
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(band_lengths), min_ratios), np.interp(
            log_lengths, np.log(band_lengths), max_ratios
        )

    def whole_limits(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max accepted whole-text ratio for the given text lengths.

        Ratios fall with length, so an unfitted class can safely take its lower bound from the next longer fitted
        class and its upper bound from the next shorter one.
        """
        (hard_min, hard_max), length_classes = self.band(
            lengths
        ), _compute_length_classes(lengths)
        fitted_classes, fitted_min, fitted_max = np.array(
            [(-1, 0, np.inf), *self.measured.whole, (np.inf, 0, np.inf)]
        ).T
        longer_idx = np.searchsorted(fitted_classes, length_classes)
        shorter_idx = np.searchsorted(fitted_classes, length_classes, "right") - 1
        return np.maximum(hard_min, fitted_min[longer_idx]), np.minimum(
            hard_max, fitted_max[shorter_idx]
        )

    def chunk_limits(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max accepted chunk ratio for the given text lengths.

        Chunks have a fixed size, so an unfitted class takes both bounds from the next shorter fitted class.
        """
        hard_min, hard_max = self.band(self.chunk_bytes)
        fitted_classes, fitted_min, fitted_max = np.array(
            [(-1, 0, np.inf), *self.measured.chunks]
        ).T
        shorter_idx = (
            np.searchsorted(fitted_classes, _compute_length_classes(lengths), "right")
            - 1
        )
        return np.maximum(hard_min, fitted_min[shorter_idx]), np.minimum(
            hard_max, fitted_max[shorter_idx]
        )


def fit_compression_bands(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> QualityRules:
    """Return a copy of `rules` with bands fitted on the `docs` that pass the base rules and the hard bounds.

    Duplicates and near-duplicates count once, so they cannot bias the fit. Only a few numbers per document are
    shuffled, and one row per length class is collected. The result is independent of row order and partitioning.
    """
    profiles = docs.select(
        F.inline(
            F.array(
                apply_text_udf(partial(_profile_texts, rules), "text", _PROFILE_SCHEMA)
            )
        )
    )
    too_short, too_repetitive = _check_base_rules(rules)
    # Round to bound the number of distinct values that the exact percentile has to hold in memory.
    deduped_ratios = (
        profiles.filter(~too_short & ~too_repetitive & F.col("ratio").isNotNull())
        .groupBy("length_class", "family")
        .agg(
            F.round(F.min("ratio"), 3).alias("whole"),
            F.round(F.min("chunk_ratio"), 3).alias("chunks"),
        )
    )
    quartiles = (
        F.percentile(name, [0.25, 0.5, 0.75]).alias(name)
        for name in ("whole", "chunks")
    )
    summary = deduped_ratios.groupBy("length_class").agg(
        F.count("*").alias("texts"), *quartiles
    )
    class_stats = sorted(
        summary.filter(F.col("texts") >= rules.min_class_texts).collect()
    )

    def compute_bounds(
        p25: float, p50: float, p75: float, margin_below: float
    ) -> tuple[float, float]:
        scale = rules.deviations / _NORMAL_QUARTILE_Z_SCORE
        lower_offset = max(scale * (p50 - p25), margin_below * p50)
        upper_offset = max(scale * (p75 - p50), rules.margin_above * p50)
        return p50 - lower_offset, p50 + upper_offset

    whole_bands = tuple(
        (row.length_class, *compute_bounds(*row.whole, rules.margin_below))
        for row in class_stats
    )
    chunk_bands = tuple(
        (row.length_class, *compute_bounds(*row.chunks, rules.chunk_margin_below))
        for row in class_stats
        if row.chunks
    )
    return replace(rules, measured=CompressionBands(whole_bands, chunk_bands))


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics for each full `text`, a `kept` flag and a rejection `reason`. Text is never shuffled.

    Besides the compression metrics, the added columns are `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in windows that occur more
    than once in the text) and `base_failed` (too few words, or too many repeated words).

    Unless `rules` comes from `fit_compression_bands`, an extra pass over `docs` fits the bands first. Duplicate rows
    get identical results. Other columns pass through, but are overwritten if they share a name with an added column.
    Null text is treated as empty: it has a ratio of 1, no chunks and too few words.
    """
    if rules.measured is None:
        rules = fit_compression_bands(docs, rules)
    metrics_df = expand_struct(
        docs, apply_text_udf(partial(_compute_metrics, rules), "text", _METRICS_SCHEMA)
    )
    too_short, too_repetitive = _check_base_rules(rules)
    n_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = first_matching_label(
        {
            "too_few_words": too_short,
            "repeated_words": too_repetitive,
            "repetitive": F.col("ratio") < F.col("min_ratio"),
            "incompressible": F.col("ratio") > F.col("max_ratio"),
            "odd_chunks": 100 * n_outlier_chunks
            > rules.max_odd_chunks_percent * F.col("n_chunks"),
        }
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns unchanged."""
    assessed = assess_quality(docs.select("text", F.struct("*").alias("row")), rules)
    return assessed.filter("kept").select("row.*")


def _check_base_rules(rules: QualityRules) -> tuple[Column, Column]:
    """Return two failure conditions: too few words, and too many repeated words."""
    too_short = F.col("n_words") < rules.min_words
    return too_short, 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )


def _compute_length_classes(lengths: np.ndarray) -> np.ndarray:
    return (_CLASSES_PER_DOUBLING * np.log2(np.maximum(lengths, 1))).astype(np.int64)


def _make_compression_ratio_fn(level: int) -> Callable[[bytes], float]:
    compress = zstandard.ZstdCompressor(level, write_content_size=False).compress
    return lambda text: len(compress(text)) / len(text) if text else 1.0


def _profile_texts(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    """Compute the per-text statistics used to fit the bands. `ratio` is null if it is outside the hard bounds."""
    words = Words.of(texts)
    raw_texts = to_utf8_bytes(texts)
    ratio_fn = _make_compression_ratio_fn(rules.level)
    lengths = np.array([len(text) for text in raw_texts])
    ratios = np.array([ratio_fn(text) for text in raw_texts])
    chunk_ratios = [
        [ratio_fn(chunk) for chunk in _split_fixed_chunks(text, rules.chunk_bytes)]
        for text in raw_texts
    ]
    hard_min, hard_max = rules.band(lengths)
    return make_struct_array(
        n_words=words.counts,
        n_repeat_words=_sum_by_text(
            words, _repeated_window_mask(words, rules.repeat_window)
        ),
        length_class=_compute_length_classes(lengths),
        family=_compute_minhashes(words, rules.repeat_window),
        ratio=pa.array(ratios, mask=(ratios < hard_min) | (ratios > hard_max)),
        chunk_ratio=pa.array(
            [median(values) if values else None for values in chunk_ratios],
            pa.float64(),
        ),
    )


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    raw_texts = to_utf8_bytes(texts)
    ratio_fn = _make_compression_ratio_fn(rules.level)
    lengths = np.array([len(text) for text in raw_texts])
    chunk_ratios = [
        [ratio_fn(chunk) for chunk in _split_fixed_chunks(text, rules.chunk_bytes)]
        for text in raw_texts
    ]
    chunk_mins, chunk_maxes = (
        bounds.tolist() for bounds in rules.chunk_limits(lengths)
    )
    min_ratios, max_ratios = rules.whole_limits(lengths)
    return make_struct_array(
        n_words=words.counts,
        word_chars=_sum_by_text(
            words, pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        n_symbols=[
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        n_dup_lines=[_count_duplicate_lines(text) for text in raw_texts],
        n_repeat_words=_sum_by_text(
            words, _repeated_window_mask(words, rules.repeat_window)
        ),
        ratio=[ratio_fn(text) for text in raw_texts],
        min_ratio=min_ratios,
        max_ratio=max_ratios,
        n_chunks=[len(ratios) for ratios in chunk_ratios],
        n_repetitive_chunks=[
            sum(ratio < lower for ratio in ratios)
            for ratios, lower in zip(chunk_ratios, chunk_mins)
        ],
        n_incompressible_chunks=[
            sum(ratio > upper for ratio in ratios)
            for ratios, upper in zip(chunk_ratios, chunk_maxes)
        ],
    )


def _split_fixed_chunks(text: bytes, size: int) -> list[bytes]:
    """Split `text` into chunks of exactly `size` bytes; the last may overlap. Text shorter than `size` yields none."""
    last_start = len(text) - size
    return (
        [
            text[start : start + size]
            for start in (*range(0, last_start, size), last_start)
        ]
        if last_start >= 0
        else []
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words, width: int) -> np.ndarray:
    row_scoped_hashes = mix_hash64((words.rows() << 32 | words.ids).view(np.uint64))
    starts = words.window_starts(width)
    repeated_starts = starts[
        is_duplicated(hash_windows(row_scoped_hashes, width)[starts])
    ]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(width):
        mask[repeated_starts + offset] = True
    return mask


def _compute_minhashes(words: Words, width: int) -> np.ndarray:
    """Return one MinHash per text. Exact duplicates always share it, and near-duplicates usually do."""
    starts = words.window_starts(width)
    minhashes = np.full(len(words.counts), np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes,
        words.rows()[starts],
        hash_windows(words.hashes(), width)[starts].view(np.int64),
    )
    return minhashes


def _sum_by_text(words: Words, values: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[words.bounds])
