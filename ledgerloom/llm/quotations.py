"""Thread reconstruction for messages that quote each other, such as emails and forum posts.

The quotes in a reply identify its parent. Quoted passages are split by nesting level, normalised and hashed, then
joined on the hash to the messages where they first appeared. The links form reply trees, which are flattened into
threads with the quotes stripped. Only built-in DataFrame functions are used, and no step collects a whole
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import (
    first_matching_label,
    union_by_name,
    integer_divide,
)
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups, skew_safe_join

# MULTILINE and UNIX_LINES: these patterns treat only a line feed as a line terminator.
_REGEX_FLAGS = "(?md)"
_CODE_FENCE_PATTERN = r"^```(?s:.*?)^```"
_QUOTED_LINE_PATTERN = r"^[ \t]*+>.*+\n?"
_ATTRIBUTION_PATTERN = (
    r"^(?=.*:[ \t]*+\n\s*+>).*?(?:wrote|writes|said|schrieb|a écrit|escribió).*+\n"
)
_QUOTE_MARKER_PATTERN = r"(?:^|\G)[ \t]*+>"
_QUOTE_BLOCK_PATTERN = r"^(>++).*+(?:\n\1(?!>).*+)*+"
_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])\s|\n[ \t]*+\n"


def reconstruct_threads(messages: DataFrame, min_chars: int = 3) -> DataFrame:
    """Assign messages (`conv_id`, `turn`, `role`, `text`) to threads, one row each, with quotes stripped from `text`.

    A message's parent is the earlier message in its conversation that it quotes most at the outermost matched nesting
    level (`link` is 'quoted'). The first fallback is the message quoted one level below it in another reply
    ('nested'), and the second is the preceding message ('sequence'). A passage that appears in several messages is
    attributed to the first, and ties in quoted length go to the later message. Passages with fewer than `min_chars`
    alphanumeric characters are ignored.

    The first reply to a message continues its thread at the next `position`. Each later reply starts a new thread at
    position 0, with `parent_id` marking the branch point. `thread_id` is the thread's first `message_id`.

    Duplicate rows are dropped. Null `conv_id`s form one conversation, null turns sort last, and distinct messages with
    the same turn are ordered by hash. Null text is treated as empty, and a quote-only message is kept with empty
    text. Fenced code is never parsed as a quote. Other columns are ignored.
    """
    normalised_text = F.regexp_replace(F.coalesce("text", F.lit("")), r"\r\n?", "\n")
    sort_keys = (
        F.isnull("turn").alias("no_turn"),
        "turn",
        F.xxhash64("role", F.lit(0), "text").alias("digest"),
    )
    keyed = messages.select(
        F.struct("conv_id", *sort_keys).alias("message"),
        "role",
        normalised_text.alias("text"),
    )

    hashed_messages = keyed.select(
        "message",
        _hash_passages(_strip_quotes("text"), min_chars)["passage"].alias("written"),
        _extract_quotes("text", min_chars).alias("quotes"),
    )
    links = materialize(
        _find_parent_links(
            materialize(hashed_messages.dropDuplicates(["message"]), "passages")
        ),
        "links",
    )
    unquoted = keyed.withColumn("text", _strip_quotes("text")).dropDuplicates(
        ["message"]
    )
    return (
        unquoted.join(links, "message")
        .join(_compute_thread_positions(links), "message")
        .select(
            "message.conv_id",
            F.xxhash64("opening").alias("thread_id"),
            "position",
            F.xxhash64("message").alias("message_id"),
            "message.turn",
            "role",
            "text",
            F.when(F.col("parent").isNotNull(), F.xxhash64("parent")).alias(
                "parent_id"
            ),
            F.col("parent.turn").alias("parent_turn"),
            "link",
            "quote_depth",
        )
    )


def build_chat_samples(threads: DataFrame, max_messages: int = 64) -> DataFrame:
    """Split each thread from `reconstruct_threads` into training samples of up to `max_messages` ordered `messages`."""
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "role", F.col("text").alias("content")))
    )
    part = integer_divide(F.col("position"), max_messages).alias("part")
    return threads.groupBy("conv_id", "thread_id", part).agg(
        F.transform(
            sorted_messages, lambda message: message.dropFields("position")
        ).alias("messages")
    )


def _strip_quotes(text_col: str) -> Column:
    stripped = F.regexp_replace(
        text_col,
        f"{_REGEX_FLAGS}({_CODE_FENCE_PATTERN})|{_QUOTED_LINE_PATTERN}|{_ATTRIBUTION_PATTERN}",
        "$1",
    )
    return F.btrim(stripped, F.lit(" \t\n"))


def _hash_passages(text: Column, min_chars: int) -> Column:
    """Return the hash and length of each line and sentence. Sentences still match when a quote is re-wrapped."""
    passages = F.array_union(
        F.split(text, "\n"), F.split(text, _SENTENCE_BOUNDARY_PATTERN)
    )
    normalised = F.transform(
        passages,
        lambda passage: F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", ""),
    )
    return F.transform(
        F.filter(
            F.array_distinct(normalised), lambda passage: F.length(passage) >= min_chars
        ),
        lambda passage: F.struct(
            F.xxhash64(passage).alias("passage"), F.length(passage).alias("chars")
        ),
    )


def _extract_quotes(text_col: str, min_chars: int) -> Column:
    """Return the `depth` and `passages` of each block of consecutive quoted lines at the same nesting level."""
    cleaned = F.regexp_replace(
        text_col, f"{_REGEX_FLAGS}{_CODE_FENCE_PATTERN}|{_ATTRIBUTION_PATTERN}", ""
    )
    normalised = F.regexp_replace(cleaned, _REGEX_FLAGS + _QUOTE_MARKER_PATTERN, ">")
    return F.transform(
        F.regexp_extract_all(normalised, F.lit(_REGEX_FLAGS + _QUOTE_BLOCK_PATTERN), 0),
        lambda block: F.struct(
            F.length(F.regexp_extract(block, "^>+", 0)).alias("depth"),
            _hash_passages(
                F.regexp_replace(block, f"{_REGEX_FLAGS}^>+", ""), min_chars
            ).alias("passages"),
        ),
    )


def _find_parent_links(hashed_messages: DataFrame) -> DataFrame:
    """Return each `message` with its `parent`, `link` type, `quote_depth` and whether it directly `follows` its parent."""
    join_key = F.struct("message.conv_id", "passage").alias("key")
    own_passages = hashed_messages.select(
        "message", F.explode("written").alias("passage")
    )
    passage_sources = own_passages.groupBy(join_key).agg(
        F.min("message").alias("original")
    )
    quoted_passages = hashed_messages.select("message", F.inline("quotes")).select(
        "message", "depth", F.inline("passages")
    )
    matches = skew_safe_join(
        quoted_passages.select("*", join_key), passage_sources, "key", how="inner"
    ).filter(F.col("original") < F.col("message"))

    quoted_lengths = (
        matches.groupBy("message", "depth", "original")
        .agg(F.sum("chars").alias("chars"))
        .repartition("message")
    )
    best_per_depth = quoted_lengths.groupBy("message", "depth").agg(
        F.max(F.struct("chars", "original"))["original"].alias("original")
    )
    chain = F.sort_array(F.collect_list(F.struct("depth", "original"))).alias("chain")
    quote_chains = materialize(best_per_depth.groupBy("message").agg(chain), "quoted")

    outer = F.col("col")
    inner = F.get("chain", F.col("pos") + 1)
    nested_links = (
        quote_chains.select("chain", F.posexplode("chain"))
        .filter(
            (inner["depth"] == outer["depth"] + 1)
            & (inner["original"] < outer["original"])
        )
        .groupBy(outer["original"].alias("message"))
        .agg(F.max(inner["original"]).alias("nested"))
    )

    quote_depth = F.coalesce(F.array_max("quotes.depth"), F.lit(0)).alias("quote_depth")
    conversations = SkewAwareGroups.of(
        hashed_messages.select("message", "message.conv_id", quote_depth), "conv_id"
    )
    sequence_links = conversations.running(
        ["message"], maxima={"sequence": F.col("message")}, inclusive=False
    ).rows
    quoted_links = quote_chains.select(
        "message", F.col("chain")[0]["original"].alias("quoted")
    )
    link_types = ("quoted", "nested", "sequence")
    link = first_matching_label(
        {link_type: F.col(link_type).isNotNull() for link_type in link_types}
    )
    candidates = sequence_links.join(quoted_links, "message", "left").join(
        nested_links, "message", "left"
    )
    links = candidates.withColumns({"parent": F.coalesce(*link_types), "link": link})
    follows_parent = (
        (F.col("parent") == F.col("sequence")).eqNullSafe(True).alias("follows")
    )
    return links.select("message", "parent", "link", "quote_depth", follows_parent)


def _compute_thread_positions(links: DataFrame) -> DataFrame:
    """Return each message's thread root (`opening`) and its `position` in the thread.

    A run of messages that each reply to the previous one is resolved in a single step. After that, each iteration of
    pointer jumping doubles the number of runs traversed.
    """
    first_replies = (
        links.filter(F.col("parent").isNotNull())
        .groupBy("parent")
        .agg(F.min("message").alias("message"))
    )
    thread_links = links.select("message", "message.conv_id", "follows").join(
        first_replies, "message", "left"
    )
    run_start = F.when(~F.col("follows"), F.struct("number", "message", "parent"))
    numbered = SkewAwareGroups.of(thread_links, "conv_id").numbered(
        ["message"], "number"
    )
    pointers = numbered.running(["message"], maxima={"run": run_start}).rows.selectExpr(
        "message",
        "coalesce(run.parent, run.message) AS opening",
        "number - run.number + int(run.parent IS NOT NULL) AS position",
        "run.parent IS NULL AS done",
    )

    resolved_dfs = []
    while True:
        pointers = materialize(pointers, "threads")
        resolved_dfs.append(pointers.filter("done"))
        unresolved = pointers.filter("NOT done")
        if unresolved.isEmpty():
            return union_by_name(resolved_dfs).drop("done")
        ancestors = union_by_name([*resolved_dfs, unresolved]).toDF(
            "opening", "further", "steps", "arrived"
        )
        joined = unresolved.join(ancestors, "opening")
        pointers = joined.selectExpr(
            "message",
            "further AS opening",
            "position + steps AS position",
            "arrived AS done",
        )
