"""Recover complete objects from replies that are not a single valid JSON array."""

from __future__ import annotations

import ast
import json
import re
import warnings
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import compute_once
from ledgerloom.operators import replies
from ledgerloom.session import text_task_count

_WHITESPACE_PATTERN = "[ \t\n\r]*"
_OBJECT_ARRAY_START_PATTERN = re.compile(rf"\[{_WHITESPACE_PATTERN}(?=\{{)")
_COMMA_PATTERN = re.compile(f"{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}")
_ARRAY_END_PATTERN = re.compile(rf"{_WHITESPACE_PATTERN}\]")

_RECOVERED_TYPE = pa.struct({"texts": pa.list_(pa.string()), "unfinished": pa.bool_()})

# Replies can be tens of kilobytes and are copied several times during parsing, so keep batches small to limit memory.
_REPLIES_PER_BATCH = 50


def recover_malformed_replies(raw_replies: DataFrame) -> DataFrame:
    """Return the `bad_json` and `not_array` replies, deduplicated by `reply_id`, with their recoverable `elements`.

    Elements come from the first array of objects, up to its first malformed value, falling back to a Python list
    literal. `unfinished` is true if the array is unterminated. The result can be parsed like classified replies.
    """
    classified = replies.classify_replies(
        raw_replies.withColumn("_content", F.col("content"))
    )
    malformed = classified.filter(F.col("status").isin("bad_json", "not_array")).drop(
        "text", "elements"
    )
    recover_udf = F.arrow_udf(
        _recover_batches, "texts array<string>, unfinished boolean"
    )
    deduplicated = malformed.repartition(
        text_task_count(malformed), "reply_id"
    ).dropDuplicates(["reply_id"])
    recovered = compute_once(deduplicated, _found=recover_udf("_content"))
    elements = F.transform("_found.texts", lambda text: F.try_parse_json(text))
    return compute_once(
        recovered, elements=elements, unfinished=F.col("_found.unfinished")
    ).drop("_content", "_found")


def _recover_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), _REPLIES_PER_BATCH):
            contents = batch.slice(start, _REPLIES_PER_BATCH).to_pylist()
            yield pa.array(
                [
                    _parse_partial_json(text) or _parse_python_literal(text)
                    for text in contents
                ],
                _RECOVERED_TYPE,
            )


def _parse_partial_json(content: str) -> dict | None:
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    decoder = json.JSONDecoder(parse_constant=reject_constant, parse_int=str)
    texts = []
    delimiter = _OBJECT_ARRAY_START_PATTERN.search(content)
    while delimiter:
        position = delimiter.end()
        try:
            _, position = decoder.raw_decode(content, position)
        except (ValueError, RecursionError):
            break
        texts.append(content[delimiter.end() : position])
        delimiter = _COMMA_PATTERN.match(content, position)
    return (
        {"texts": texts, "unfinished": not _ARRAY_END_PATTERN.match(content, position)}
        if texts
        else None
    )


def _parse_python_literal(content: str) -> dict:
    try:
        with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
            value = ast.literal_eval(content.strip())
    except (SyntaxError, ValueError, TypeError, RecursionError, MemoryError):
        value = None
    items = value if isinstance(value, list) else []
    return {
        "texts": [
            json.dumps(item, skipkeys=True, default=lambda _: None) for item in items
        ],
        "unfinished": False,
    }
