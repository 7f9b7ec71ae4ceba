"""Removing repeated passages by relative Lempel-Ziv parsing.

The corpus is its own reference, cut into overlapping blocks of words. `reference_index` finds the blocks that have
something in common with each document, and their words are brought to it. The document is then factored greedily:
from left to right, each factor is the longest run of words that one of its blocks holds earlier in the corpus. A
greedy parse can cut a repeated window in two, so the windows across each factor's end are checked as well.

Hashes only propose matches. Every factor is confirmed word by word, so nothing unique is ever removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import union_by_name
from ledgerloom.llm.reference_index import find_matching_blocks
from ledgerloom.llm.words import (
    WORD_PATTERN,
    to_utf8_bytes,
    lengths_to_offsets,
    chunks,
    ranges,
    hash_windows,
)
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups, skew_safe_join

MIN_WORDS = 20

# A row without an id gets one of the last 2 ** _SPARE_ID_BITS.
_MAX_DOC_ID = 2**63 - 1
_SPARE_ID_BITS = 48

_ADDED_COLUMNS = ("n_words", "n_removed", "factors")
_WORD_REGEX = re.compile(WORD_PATTERN.encode())


class RepeatedSpan(NamedTuple):
    """`length` words from word `start` of a document, which equal those from `source_start` of `source_doc_id`."""

    start: int
    length: int
    source_doc_id: int
    source_start: int


class _Passage(NamedTuple):
    """One reference block, or several that adjoin."""

    source: int
    start: int
    words: list[bytes]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, block_windows: int = 64
) -> DataFrame:
    """Cut from each `text` every word that lies in a run of `min_words` words that also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or further left under the same id, and is judged on the input.
    What is left keeps its spacing. `n_words`, `n_removed` and the removed `factors` are added, in place of any columns
    of those names. Which earlier copy a factor names can depend on partitioning; the removed words do not.

    Every row is returned, with its other columns unchanged. Null, empty and short texts stay as they are. Rows without
    an id come last, ordered by a hash of their texts. Equal rows are not earlier than each other, so they get equal
    results.
    """
    spare_id = _MAX_DOC_ID - F.shiftrightunsigned(
        F.xxhash64("text"), 64 - _SPARE_ID_BITS
    )
    doc = F.coalesce(F.col("doc_id").cast("bigint"), spare_id)
    ids = SkewAwareGroups.of(
        docs.select(
            doc.alias("doc"), "text", F.struct("*").dropFields("text").alias("rest")
        ),
        "doc",
    )
    parse = partial(_parse_corpus, min_words, block_windows)
    parsed = (
        parse(ids.light) if ids.heavy is None else _parse_distinct_texts(ids, parse)
    )
    own = (
        name if name == "text" else F.col("rest")[name].alias(name)
        for name in docs.drop(*_ADDED_COLUMNS).columns
    )
    return parsed.select(*own, *_ADDED_COLUMNS)


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The same columns after `remove_repeated_passages`, without the documents that lost all their words.

    If there is an `n_chars` column, it is brought up to date wherever the text changed.
    """
    wrapped = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    parsed = remove_repeated_passages(wrapped, min_words).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return parsed.select(row.alias("row")).select("row.*")


def _parse_distinct_texts(
    ids: SkewAwareGroups, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """One row stands for all of an oversized id that have its text, and they look up its result."""
    heavy = ids.heavy.withColumn(
        "key", F.concat_ws(":", F.col("doc").cast("string"), F.sha2("text", 256))
    )
    rows = union_by_name([ids.light, heavy.dropDuplicates(["key"])])
    parsed = materialize(
        parse(rows.select("doc", "text", F.struct("key", "rest").alias("rest"))),
        "parsed",
    )
    parsed = parsed.select("rest.*", "text", *_ADDED_COLUMNS)
    is_shared = F.col("key").isNotNull()
    repeats = skew_safe_join(
        heavy.select("key", "rest"), parsed.filter(is_shared).drop("rest"), "key"
    )
    return union_by_name([parsed.filter(~is_shared), repeats])


def _parse_corpus(min_words: int, block_windows: int, rows: DataFrame) -> DataFrame:
    """For rows of `doc`, `text` and `rest`: the same `rest`, what is left of the `text`, and the added columns."""
    text_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Every pass takes all of the columns, so that they share one shuffle of the texts.
    corpus = rows.repartition("doc")

    wanted = find_matching_blocks(corpus, text_bytes, min_words, block_windows)
    sources = wanted.groupBy(F.col("source").alias("doc")).agg(
        F.collect_set("block").alias("blocks")
    )
    blocks = corpus.join(sources, "doc").mapInArrow(
        partial(_extract_reference_blocks, min_words, block_windows),
        "source bigint, block int, start bigint, words binary",
    )
    gathered = F.sort_array(F.collect_list(F.struct("source", "start", "words"))).alias(
        "blocks"
    )
    references = wanted.join(blocks, ["source", "block"]).groupBy("doc").agg(gathered)

    factors = "array<struct<{}>>".format(
        ", ".join(f"{name} bigint" for name in RepeatedSpan._fields)
    )
    added = dict(zip(_ADDED_COLUMNS, ("bigint", "bigint", factors), strict=True))
    shape = corpus.select(
        "rest",
        "text",
        *(F.lit(None).cast(kind).alias(name) for name, kind in added.items()),
    )
    return corpus.join(references, "doc", "left").mapInArrow(
        partial(_parse_documents, min_words), shape.schema
    )


def _extract_reference_blocks(
    width: int, block_windows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "source": pa.int64(),
            "block": pa.int32(),
            "start": pa.int64(),
            "words": pa.binary(),
        }
    )
    for docs in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        found = set()
        for doc, text, blocks in zip(
            docs["doc"].to_pylist(),
            to_utf8_bytes(docs["text"]),
            docs["blocks"].to_pylist(),
        ):
            words = text.split()
            for block in blocks:
                start = block * block_windows
                found.add(
                    (
                        doc,
                        block,
                        start,
                        b" ".join(words[start : start + block_windows + width - 1]),
                    )
                )
        yield pa.record_batch([list(column) for column in zip(*sorted(found))], schema)


def _parse_documents(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    factor_lists = pa.list_(pa.struct(dict.fromkeys(RepeatedSpan._fields, pa.int64())))
    for docs in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        texts, counts, parses = [], [], []
        for doc, text, blocks in zip(
            docs["doc"].to_pylist(),
            to_utf8_bytes(docs["text"]),
            docs["blocks"].to_pylist(),
        ):
            words = text.split()
            factors = (
                list(
                    _find_repeated_spans(
                        doc, words, _merge_adjacent_blocks(blocks, width), width
                    )
                )
                if blocks
                else []
            )
            texts.append(_remove_spans(text, factors) if factors else text)
            counts.append(len(words))
            parses.append(factors)
        is_null = docs["text"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "rest": docs["rest"],
                "text": pa.array(texts, pa.binary(), is_null).view(pa.string()),
                "n_words": counts,
                "n_removed": [
                    sum(factor.length for factor in factors) for factors in parses
                ],
                "factors": pa.array(parses, factor_lists),
            }
        )


def _merge_adjacent_blocks(blocks: list[dict], width: int) -> list[_Passage]:
    """Join sorted blocks where they adjoin, so that a factor can run on from one into the next."""
    passages: list[_Passage] = []
    for block in blocks:
        words = block["words"].split()
        if passages and (last := passages[-1]).source == block["source"]:
            offset = block["start"] - last.start
            if offset <= len(last.words) and last.words[offset:] == words[: width - 1]:
                last.words.extend(words[width - 1 :])
                continue
        passages.append(_Passage(block["source"], block["start"], words))
    return passages


def _find_repeated_spans(
    doc: int, words: list[bytes], passages: list[_Passage], width: int
) -> Iterator[RepeatedSpan]:
    """Disjoint factors that cover exactly the windows of `words` that some passage holds earlier."""
    lengths = np.array([len(passage.words) for passage in passages])
    bounds = lengths_to_offsets(lengths)
    windows = np.maximum(lengths - width + 1, 0)
    places = ranges(bounds[:-1], windows)
    owners = np.repeat(np.arange(len(passages)), windows)
    seeds = _hash_word_windows(
        [word for passage in passages for word in passage.words], width
    )[places]
    index = np.argsort(seeds, kind="stable")
    own_seeds = _hash_word_windows(words, width)
    lows, highs = (
        np.searchsorted(seeds[index], own_seeds, side) for side in ("left", "right")
    )
    seeded = np.flatnonzero(highs > lows)

    covered = turn = 0
    while turn < len(seeded):
        start = int(seeded[turn])
        hits = index[lows[start] : highs[start]][::-1]
        longest = RepeatedSpan(start, 0, doc, start)
        # Only each passage's first hit is followed, which keeps periodic text from costing quadratic time.
        for owner, place in dict(
            zip(owners[hits].tolist(), places[hits].tolist())
        ).items():
            passage, offset = passages[owner], place - int(bounds[owner])
            if (passage.source, passage.start + offset) < (doc, start):
                length = _common_prefix_length(words, start, passage.words, offset)
                if length >= longest.length:
                    longest = RepeatedSpan(
                        start, length, passage.source, passage.start + offset
                    )
        if longest.length >= width:
            overlap = max(covered - start, 0)
            covered = start + longest.length
            yield longest._replace(
                start=start + overlap,
                length=longest.length - overlap,
                source_start=longest.source_start + overlap,
            )
        # Go on with the first window that reaches past the factor's end, not with the first that starts there.
        turn = max(turn + 1, int(np.searchsorted(seeded, covered - width + 1)))


def _hash_word_windows(words: list[bytes], width: int) -> np.ndarray:
    return hash_windows(
        np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), width
    )


def _common_prefix_length(
    words: list[bytes], start: int, others: list[bytes], other_start: int
) -> int:
    limit = min(len(words) - start, len(others) - other_start)
    return next(
        (
            step
            for step in range(limit)
            if words[start + step] != others[other_start + step]
        ),
        limit,
    )


def _remove_spans(text: bytes, factors: list[RepeatedSpan]) -> bytes:
    """Each removed word takes the white space after it along, and a removed ending also that before it."""
    starts = [*(word.start() for word in _WORD_REGEX.finditer(text)), len(text)]
    kept, position = [], 0
    for factor in factors:
        kept.append(text[position : starts[factor.start]])
        position = starts[factor.start + factor.length]
    return (
        b"".join(kept) + text[position:]
        if position < len(text)
        else b"".join(kept).rstrip()
    )
