"""Match bank feed text against the lookup table of known counterparties.

Spacing in feed text is unreliable, so aliases of five or more letters match as substrings, ignoring non-letters.
Shorter aliases must match a whole word to avoid false positives inside other words. If several aliases match, the one
with the lowest priority value is selected, with ties broken by the lowest ID.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import typed_literal
from ledgerloom.functions.feed_text import normalize_words, remove_spaces
from ledgerloom.session import materialize
from ledgerloom.skew import skew_safe_join

LONG_ALIAS_MIN_LENGTH = 5

# Lookup tables up to this size are compiled into a regex and broadcast. Larger ones are matched with a shuffle join.
MAX_COMPILED_ALIASES = 10_000


def match_counterparties(
    df: DataFrame,
    counterparties: DataFrame,
    text: Column | str = "description_raw",
    max_compiled: int = MAX_COMPILED_ALIASES,
    *,
    upper_text: str | None = None,
) -> DataFrame:
    """Add a `party` struct with the best match's `name`, `source_type`, `category` and `mcc`, or null if unmatched.

    If the text is already available in uppercase, pass that column's name as `upper_text` to reuse it.
    """
    uppercased = F.col(upper_text) if upper_text else F.upper(text)
    lookup = counterparties.filter(F.col("alias").rlike(r"\A[A-Z]+\z"))
    aliases = lookup.select("priority", "alias_id", "alias")
    parties = lookup.select(
        F.col("alias_id").alias("_alias_id"),
        F.struct("name", "source_type", "category", "mcc").alias("party"),
    )
    ranked_aliases = (
        aliases.orderBy("priority", "alias_id").limit(max_compiled + 1).collect()
    )
    if len(ranked_aliases) <= max_compiled:
        best_alias_id = _match_alias_by_regex(
            [row.alias for row in ranked_aliases],
            [row.alias_id for row in ranked_aliases],
        )
        with_alias_id = df.withColumn("_text", uppercased).withColumn(
            "_alias_id", best_alias_id
        )
        matched = with_alias_id.join(F.broadcast(parties), "_alias_id", "left")
    else:
        normalized = df.withColumn("_words", normalize_words(uppercased))
        best_matches = skew_safe_join(
            _match_aliases_by_join(normalized, aliases), parties, "_alias_id"
        )
        matched = skew_safe_join(normalized, best_matches, "_words")
    return matched.select(*df.columns, "party")


def fill_merchants(ledger: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Add `counterparty` and `category`, and fill null `merchant_name` and `mcc` values from the matched POS merchant."""
    merchant = F.when(F.col("party.source_type") == "pos", F.col("party"))
    enriched_cols = {
        "counterparty": F.col("party.name"),
        "category": F.col("party.category"),
        "merchant_name": F.coalesce("merchant_name", merchant["name"]),
        "mcc": F.coalesce("mcc", merchant["mcc"]),
    }
    return (
        match_counterparties(ledger, counterparties)
        .withColumns(enriched_cols)
        .drop("party")
    )


def _match_alias_by_regex(aliases: Sequence[str], alias_ids: Sequence[int]) -> Column:
    """Return the ID of the best-matching alias in `_text` without a shuffle. `aliases` must be sorted best first."""
    rank_by_alias = {
        alias: index for index, alias in reversed(list(enumerate(aliases)))
    }
    long_aliases = sorted(
        alias for alias in rank_by_alias if len(alias) >= LONG_ALIAS_MIN_LENGTH
    )
    short_aliases = sorted(
        alias for alias in rank_by_alias if len(alias) < LONG_ALIAS_MIN_LENGTH
    )

    # The regex returns only the longest alias at each position, so use the best rank of that alias and its prefixes.
    # Spark map lookups are linear scans, so bucket the ranks by the alias's first letter.
    rank_buckets: dict[str, dict[str, int]] = {}
    for alias, rank in rank_by_alias.items():
        prefix_ranks = (
            rank_by_alias.get(alias[:end], rank)
            for end in range(LONG_ALIAS_MIN_LENGTH, len(alias))
        )
        rank_buckets.setdefault(alias[0], {})[alias] = min([rank, *prefix_ranks])
    rank_map = typed_literal(rank_buckets, "map<string, map<string, int>>")

    letters = F.regexp_replace("_text", "[^A-Z]+", "")
    matches = F.concat(
        F.regexp_extract_all(
            letters, F.lit(f"(?=({_build_trie_regex(long_aliases)}))"), 1
        ),
        F.regexp_extract_all(
            "_text", F.lit(f"(?<![A-Z]){_build_trie_regex(short_aliases)}(?![A-Z])"), 0
        ),
    )
    best_rank = F.array_min(
        F.transform(matches, lambda alias: rank_map[F.substring(alias, 1, 1)][alias])
    )
    return F.get(typed_literal(alias_ids, "array<bigint>"), best_rank)


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted words. Common prefixes are factored out so they are tested only once."""
    if len(words) <= 1:
        return words[0] if words else "(?!)"
    branches = {
        letter: letter + _build_trie_regex([word[1:] for word in group])
        for letter, group in itertools.groupby(
            filter(None, words), key=lambda word: word[0]
        )
    }
    # Branches are tried sequentially, so guard large alternations with a first-letter lookahead to fail fast.
    lookahead = "(?=[{}])".format("".join(branches)) if len(branches) > 3 else ""
    alternation = (
        "{}(?:{})".format(lookahead, "|".join(branches.values()))
        if len(branches) > 1
        else "".join(branches.values())
    )
    return f"(?:{alternation})?" if "" in words else alternation


def _match_aliases_by_join(normalized: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the best-matching alias ID for each distinct `_words` value by joining candidate substrings to aliases."""
    alias_ranks = aliases.groupBy("alias").agg(
        F.min(F.struct("priority", "alias_id")).alias("rank")
    )
    lengths = (
        aliases.filter(F.length("alias") >= LONG_ALIAS_MIN_LENGTH)
        .select(F.collect_set(F.length("alias")))
        .scalar()
    )
    texts = normalized.select("_words").distinct()
    short_candidates = texts.withColumn(
        "alias", F.explode(F.split("_words", " "))
    ).filter(F.length("alias") < LONG_ALIAS_MIN_LENGTH)
    long_candidates = (
        texts.withColumns(
            {"letters": remove_spaces(F.col("_words")), "lengths": lengths}
        )
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("letters"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("letters") - F.col("length") + 1)),
        )
        .select("_words", F.substr("letters", "start", "length").alias("alias"))
    )
    matches = skew_safe_join(
        short_candidates.unionByName(long_candidates), alias_ranks, "alias", how="inner"
    )
    return materialize(
        matches.groupBy("_words").agg(F.min("rank")["alias_id"].alias("_alias_id")),
        "alias-matches",
    )
