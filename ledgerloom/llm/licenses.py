"""Licence detection in text using prioritised signature rules.

Rules are indexed by their first word (the keyword). A prefilter finds candidate positions with one set lookup per word,
and only that keyword's rules are evaluated against the words that follow, so hundreds of rules cost little more than
one. The scan is row-local and uses only built-in functions: it needs no shuffle and is linear in the text length.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import typed_literal
from ledgerloom.llm.frames import expand_struct
from ledgerloom.llm.license_rules import MAX_RULE_WORDS, RULES, VETO_LABEL, LicenseRule

# Phrases that are always reported with these labels, regardless of any rule matches around them.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_CONFIDENCE = 0.5

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_LIST_SCHEMA = "array<struct<label: string, priority: int, confidence: double>>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan the full `text` of each row and add licence detection columns.

    A word is a run of digits, letters and non-ASCII characters.

    `detections` lists the rule matches with their `start` and `end` word offsets. Among matches starting at the same
    word, the longest is selected, with ties broken by lower priority number and then by rule order. A match is
    suppressed if it is contained in another match or overlaps one with a lower priority number.

    `n_base`, `first_word`, `last_word` and `base_labels` summarise all occurrences of the fixed `phrases`. `labels` is
    the sorted, comma-separated union of phrase and rule labels. `score` is the highest confidence, or 0 if nothing
    matches. `n_words` is the word count.

    Null text is treated as empty: no occurrences, null `first_word` and `last_word`, and empty labels. Rows are
    processed independently, so duplicate rows get identical results. Input columns pass through unless they share a
    name with an output column, in which case they are overwritten.
    """
    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )

    def scan_words(words: Column) -> Column:
        keywords = {rule.keyword for rule in rules} | {
            phrase.split()[0] for phrase in phrases
        }
        return _evaluate_once(
            _find_keyword_hits(words, keywords),
            lambda hits: _detect_licenses(F.size(words), hits, rules, phrases),
        )

    return expand_struct(
        docs,
        _evaluate_once(
            _evaluate_once(
                F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0),
                scan_words,
            ),
            _build_report,
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _slice_array(items: Column, start: Column, end: Column) -> Column:
    """Return the items in [`start`, `end`), clamped to bounds. Inside a lambda, `slice` would copy the whole array."""
    indexes = F.sequence(F.greatest(start, F.lit(0)), F.least(end, F.size(items)) - 1)
    return F.transform(indexes, lambda index: items[index])


def _find_keyword_hits(words: Column, keywords: set[str]) -> Column:
    """Prefilter `words`, returning the `start`, `keyword` and `snippet` of words at each keyword occurrence."""
    starts = F.array_compact(
        F.transform(
            words, lambda word, start: F.when(word.isin(sorted(keywords)), start)
        )
    )
    return F.transform(
        starts,
        lambda start: F.struct(
            start.alias("start"),
            words[start].alias("keyword"),
            F.concat(
                F.array_join(_slice_array(words, start, start + MAX_RULE_WORDS), " "),
                F.lit(" "),
            ).alias("snippet"),
        ),
    )


def _detect_licenses(
    word_count: Column,
    hits: Column,
    rules: Sequence[LicenseRule],
    phrases: Mapping[str, str],
) -> Column:
    def match_phrases(hit: Column) -> Column:
        start = hit["start"].alias("start")
        phrase_matches = (
            F.when(
                hit["snippet"].startswith(f"{phrase} "),
                F.struct(start, F.lit(label).alias("label")),
            )
            for phrase, label in phrases.items()
        )
        return F.array_compact(
            F.array(
                F.lit(None).cast("struct<start: int, label: string>"), *phrase_matches
            )
        )

    matches = F.array_compact(
        F.transform(hits, lambda hit: _find_best_match(hit, rules))
    )
    return F.struct(
        word_count.alias("n_words"),
        F.flatten(F.transform(hits, match_phrases)).alias("places"),
        _evaluate_once(
            _evaluate_once(matches, _drop_contained), _drop_lower_priority
        ).alias("detections"),
    )


def _find_best_match(hit: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the best match among the rules for the hit's keyword, or null if none matches."""
    sorted_rules = sorted(rules, key=attrgetter("keyword", "priority"))
    best_candidate = F.when(F.lit(False), None)
    snippet = hit["snippet"]
    for keyword, keyword_rules in itertools.groupby(
        enumerate(sorted_rules), lambda entry: entry[1].keyword
    ):
        # All matches are prefixes of the snippet, so the lexicographic maximum is the longest match.
        candidates = (
            F.struct(
                F.regexp_extract(snippet, f"^(?:{rule.pattern}) ", 0).alias("words"),
                F.lit(-rank).alias("rank"),
            )
            for rank, rule in keyword_rules
        )
        best_candidate = best_candidate.when(
            hit["keyword"] == keyword, F.array_max(F.array(*candidates))
        )

    def build_match(candidate: Column) -> Column:
        rule = typed_literal(
            [rule._asdict() for rule in sorted_rules], _RULE_LIST_SCHEMA
        )[-candidate["rank"]]
        end = hit["start"] + F.regexp_count(candidate["words"], F.lit(" "))
        return F.when(
            candidate["words"] != "",
            rule.withField("start", hit["start"]).withField("end", end),
        )

    return _evaluate_once(best_candidate, build_match)


def _drop_overlapping(
    matches: Column, is_suppressed_by: Callable[[Column, Column], Column]
) -> Column:
    """Drop every match that is suppressed by a neighbouring match.

    Matches have distinct, ascending starts and a bounded length, so only nearby matches can overlap.
    """

    def should_keep(match: Column, index: Column) -> Column:
        neighbours = _slice_array(
            matches, index - MAX_RULE_WORDS, index + MAX_RULE_WORDS
        )
        return ~F.exists(neighbours, lambda other: is_suppressed_by(match, other))

    return F.filter(matches, should_keep)


def _drop_contained(matches: Column) -> Column:
    return _drop_overlapping(
        matches,
        lambda match, other: (other["start"] < match["start"])
        & (other["end"] >= match["end"]),
    )


def _drop_lower_priority(matches: Column) -> Column:
    def is_suppressed_by(match: Column, other: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        return overlaps & (other["priority"] < match["priority"])

    return F.filter(
        _drop_overlapping(matches, is_suppressed_by),
        lambda match: match["label"] != VETO_LABEL,
    )


def _build_report(found: Column) -> Column:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_matches = found["places"]
    detections = found["detections"]
    base_score = F.when(F.size(phrase_matches) > 0, BASE_CONFIDENCE).otherwise(0.0)
    return F.struct(
        found["n_words"].cast("bigint").alias("n_words"),
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(phrase_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(phrase_matches["label"]).alias("base_labels"),
        format_labels(F.concat(phrase_matches["label"], detections["label"])).alias(
            "labels"
        ),
        F.greatest(F.array_max(detections["confidence"]), base_score).alias("score"),
        detections.alias("detections"),
    )
