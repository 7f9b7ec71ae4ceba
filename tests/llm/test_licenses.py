import random
import re

import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.license_rules import RULES, VETO_LABEL, LicenseRule
from ledgerloom.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import read_table, collect_dicts, collect_tuples

BASE_METRIC_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": "bsd-3-clause,gpl-2+",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "GNU Affero General Public License version 3 or later": "agpl-3",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "This is not in the public domain. Tous droits réservés.": "proprietary",
    "It is not released under the GNU General Public License, version 2.": "",
    "It is not licensed under the MIT license.": "mit",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software": "mit",
    "Please submit licenses to the general public by Friday, cc by email.": "",
}


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_base_metrics(text):
    words, matches = tokenize(text), []
    for phrase, label in BASE_PHRASES.items():
        phrase_words = phrase.split()
        matches += [
            (pos, label)
            for pos in range(len(words))
            if words[pos : pos + len(phrase_words)] == phrase_words
        ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def detect_licenses_brute_force(text):
    """Return reference detections, with no prefilter and no limit on match length or overlap comparisons."""
    padded_text = f" {' '.join(tokenize(text))} "
    matches = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f" (?=({rule.pattern}) )", padded_text):
            start = padded_text.count(" ", 0, match.start())
            matches.append(
                (
                    start,
                    start + len(match[1].split()),
                    rule.priority,
                    rule_index,
                    rule.label,
                )
            )
    outermost = [
        m
        for m in matches
        if not any(
            o[0] <= m[0] and o[1] >= m[1] and (o[:2] != m[:2] or o < m) for o in matches
        )
    ]
    resolved = [
        m
        for m in outermost
        if not any(o[0] < m[1] and m[0] < o[1] and o[2] < m[2] for o in outermost)
    ]
    return sorted(
        (start, end, label)
        for start, end, _, _, label in resolved
        if label != VETO_LABEL
    )


def generate_matching_text(pattern, rng):
    """Generate text matching the pattern by expanding character classes, groups and optional parts, innermost first."""
    text = re.sub(r"\[(.)[^]]*\]", r"\1", pattern.replace("[^ ]+", "word"))
    while "(" in text:
        group = re.search(r"\(\?:([^()]*)\)(\?|\+|\{0,10\}\?)?", text)
        replacement = (
            ""
            if group[2] == "?" and rng.random() < 0.3
            else rng.choice(group[1].split("|"))
        )
        text = (
            text[: group.start()] + replacement.replace("?", "") + text[group.end() :]
        )
    return text.replace("?", "")


def test_assigns_expected_labels_to_notices(spark):
    scanned = collect_dicts(scan_licenses(documents(spark, enumerate(NOTICES))))
    assert {row["text"]: row["labels"] for row in scanned} == NOTICES
    assert all((0 < row["score"] <= 1) == bool(row["labels"]) for row in scanned)


def test_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(0)
    examples = [generate_matching_text(rule.pattern, rng) for rule in RULES]
    assert len(RULES) > 250 and all(
        re.fullmatch(rule.pattern, text) for rule, text in zip(RULES, examples)
    )
    fragments = [
        " ".join(text.split()[rng.randrange(2) :]) for text in [*examples, *NOTICES] * 3
    ]
    texts = [
        " ... so, ".join(examples),
        *(" ".join(rng.sample(fragments, 60)) for _ in range(12)),
    ]
    for row in collect_dicts(scan_licenses(documents(spark, enumerate(texts)))):
        actual = [
            (match["start"], match["end"], match["label"])
            for match in row["detections"]
        ]
        assert actual == detect_licenses_brute_force(row["text"])


def test_resolves_overlaps_by_length_then_priority_then_rule_order(spark):
    rules = [
        LicenseRule("first", "a b", 2, 0.1),
        LicenseRule("second", "a b", 2, 0.2),
        LicenseRule("long", "a b c", 3, 0.3),
        LicenseRule("inner", "b", 1, 0.4),
        LicenseRule("urgent", "c d", 1, 0.5),
    ]
    scanned = scan_licenses(
        documents(spark, enumerate(["a b", "a b c", "a b c d", "ab b"])), rules, {}
    )
    expected = [
        (0, "first", 0.1),
        (1, "long", 0.3),
        (2, "urgent", 0.5),
        (3, "inner", 0.4),
    ]
    assert collect_tuples(scanned, "doc_id", "labels", "score") == expected
    with pytest.raises(ValueError, match="plain word"):
        scan_licenses(documents(spark, []), [LicenseRule("x", "licen[sc]e x", 1, 1.0)])


def test_handles_edge_cases_and_large_match_counts(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "CC_BY_NC " * 20_000),
        (2, "under the MİT license écc by nc cc\x00by\x7fnc"),
    ]
    scanned = collect_dicts(
        scan_licenses(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(scanned) == len(rows)
    for row in scanned:
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == compute_base_metrics(
            row["text"]
        )
        assert row["labels"] == row["base_labels"]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_job_matches_reference_without_python_udfs_or_shuffles(spark, data_dir):
    report = jobs.license_report(spark, str(data_dir / "sf0.01"))
    expected = [
        (doc["doc_id"], *compute_base_metrics(doc["text"]))
        for doc in read_table(data_dir / "sf0.01", "documents")
    ]
    assert collect_tuples(report, "doc_id", *BASE_METRIC_COLUMNS) == sorted(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        report._jdf.queryExecution().executedPlan().toString(),
    )
