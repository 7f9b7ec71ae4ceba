"""Helpers for parsing raw transaction descriptions from bank feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import null_if_empty

CHANNELS = ("FPS", "BACS", "POS", "DD", "SO", "ATM", "CHQ", "CASH")
FILLER_WORDS = ("DEP", "CREDIT", "FROM", "TO")
SALARY_WORDS = ("PAYROLL", "SALARY", "WAGES")

# These two channel prefixes often appear without a trailing space, e.g. POSCORNERSHOP.
CHANNEL_PREFIX_PATTERN = r"\A(POS|DD)"
REFERENCE_CODE_PATTERN = "REF(?:[:/]|(?=[0-9]))([A-Z0-9]+)"
WEEK_NUMBER_PATTERN = "WK([0-9]{1,2})"


def whole_word(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words when not adjacent to another letter A-Z."""
    return "(?<![A-Z])(?:{})(?![A-Z])".format("|".join(words))


def contains_word(text: Column, *words: str) -> Column:
    """Check for any whole-word match. The substring check runs first as it rejects most rows far faster than regex."""
    return contains_any(text, *words) & text.rlike(whole_word(words))


def contains_any(text: Column, *substrings: str) -> Column:
    condition = F.lit(False)
    for substring in substrings:
        condition |= text.contains(substring)
    return condition


def normalize_words(text: Column) -> Column:
    """Replace each run of characters other than A-Z with a single space, then trim. Expects uppercase text."""
    return F.trim(F.regexp_replace(text, "[^A-Z]+", " "))


def remove_spaces(text: Column) -> Column:
    return F.replace(text, F.lit(" "), F.lit(""))


def payer(description: Column | str = "description_raw") -> Column:
    """Extract a counterparty key without a lookup table: the first non-stopword of five or more letters."""
    regex = "(?<![A-Z])(?!{})[A-Z]{{5,}}".format(
        whole_word(("CREDIT", *SALARY_WORDS, "REFUND"))
    )
    return null_if_empty(
        F.regexp_extract(
            F.regexp_replace(F.upper(description), CHANNEL_PREFIX_PATTERN, ""), regex, 0
        )
    )
