"""Run a DataFrame of chat requests through a caller-supplied model client."""

from __future__ import annotations

import hashlib
import itertools
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.errors import RunAbortedError
from ledgerloom.functions.columns import integer_divide
from ledgerloom.session import task_count
from ledgerloom.sources.journal import Journal

MAX_IN_FLIGHT = 64

_OUTCOME_SCHEMA = pa.schema(
    {
        "reply_id": pa.int64(),
        "completed_at": pa.timestamp("us", "UTC"),
        "content": pa.string(),
        "error": pa.string(),
        "prompt_tokens": pa.int32(),
        "completion_tokens": pa.int32(),
        "attempts": pa.int32(),
    }
)

# Replies can be tens of kilobytes each, so return them to Spark in small batches.
_REPLIES_PER_BATCH = 500


@dataclass(frozen=True)
class Completion:
    """A model reply with the token usage and ID reported by the provider."""

    content: str | None
    prompt_tokens: int | None = None
    completion_tokens: int | None = None
    reply_id: int | None = None


class ChatClient(Protocol):
    """A thread-safe callable that returns a chat completion. The client is responsible for timeouts and backoff."""

    def __call__(
        self,
        messages: list[dict] | None,
        *,
        model: str,
        temperature: float,
        max_tokens: int,
    ) -> Completion | str | None: ...


@dataclass(frozen=True)
class ModelSettings:
    """Default model settings for requests that do not specify their own."""

    model: str = "quillon-2"
    temperature: float = 0.2
    max_tokens: int = 4096

    def fill(self, requests: DataFrame) -> DataFrame:
        """Add any missing settings columns to the requests and fill nulls with the defaults."""
        defaults = {name: F.lit(value) for name, value in asdict(self).items()}
        overrides = {
            name: F.coalesce(name, value)
            for name, value in defaults.items()
            if name in requests.columns
        }
        return requests.withColumns(defaults | overrides)


class OfflineHashClient:
    """An offline client for dry runs that replies with the SHA-256 hash of the prompt."""

    def __call__(self, messages: list[dict] | None, **settings: object) -> str:
        prompt = messages[-1]["content"] if messages and messages[-1] else None
        if not prompt:
            raise ValueError("no prompt")
        return f'```json\n["{hashlib.sha256(prompt.encode()).hexdigest()}"]\n```'


def build_reply_schema(requests: DataFrame) -> StructType:
    """Build the output schema of `call_model` for the given requests."""
    return StructType(
        [
            *requests.drop("messages", "_turn").schema,
            *from_arrow_schema(_OUTCOME_SCHEMA),
        ]
    )


def call_model(
    requests: DataFrame,
    make_client: Callable[[], ChatClient],
    max_in_flight: int,
    attempts: int = 1,
    journal: Journal | None = None,
    max_unsaved: int = 1,
) -> DataFrame:
    """Call the model for each request and replace `messages` with the reply. `error` is set if all `attempts` fail.

    Each task creates one client, and the total thread count across tasks never exceeds `max_in_flight`. The requests
    must include their model settings. Every action on the result repeats the calls, so write it out before using it.

    With a `journal`, `_turn` must number the requests from 1. They are split into waves of `max_unsaved` requests, and
    each wave is distributed round-robin across partitions (lanes). Each task checkpoints its part of a wave before
    starting the next. A `RunAbortedError` is then recorded in the journal instead of being raised, and the result
    contains the checkpointed replies.
    """
    if min(max_in_flight, attempts) < 1:
        raise ValueError("max_in_flight and attempts must be at least 1.")
    num_tasks = min(max_in_flight, task_count(requests.sparkSession))
    if journal is None:
        partition_fn = partial(
            _complete_partition, make_client, max_in_flight // num_tasks, attempts
        )
        return (
            requests.drop("_turn")
            .repartition(num_tasks, "request_id")
            .mapInArrow(partition_fn, build_reply_schema(requests))
        )

    num_lanes = min(
        num_tasks, max_unsaved, requests.sparkSession.sparkContext.defaultParallelism
    )
    row_index = F.col("_turn") - 1
    checkpoint_cols = {
        "_wave": integer_divide(row_index, max_unsaved),
        "_lane": (row_index % max_unsaved % num_lanes).cast("int"),
    }
    partitioned = (
        requests.withColumns(checkpoint_cols)
        .repartitionById(num_lanes, "_lane")
        .sortWithinPartitions("_wave", "_lane")
    )
    partition_fn = partial(
        _complete_journaled_partition,
        make_client,
        max_in_flight // num_lanes,
        attempts,
        journal,
    )
    return partitioned.drop("_turn").mapInArrow(
        partition_fn, build_reply_schema(requests)
    )


def _complete_partition(
    make_client: Callable[[], ChatClient],
    threads: int,
    attempts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    send_request = partial(_complete_with_retries, make_client(), attempts)
    with ThreadPoolExecutor(threads) as pool:
        yield from _complete_batches(pool, send_request, batches)


def _complete_journaled_partition(
    make_client: Callable[[], ChatClient],
    threads: int,
    attempts: int,
    journal: Journal,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    send_request = partial(_complete_with_retries, make_client(), attempts)
    with ThreadPoolExecutor(threads) as pool:
        for (wave, lane), chunks in itertools.groupby(
            _split_by_wave(batches), key=lambda chunk: chunk[0]
        ):
            if not (reply_batches := journal.stored(wave, lane)):
                if (stop_marker := journal.stopped()) and wave >= stop_marker["wave"]:
                    continue
                try:
                    reply_batches = list(
                        _complete_batches(
                            pool, send_request, (requests for _, requests in chunks)
                        )
                    )
                except RunAbortedError as exc:
                    journal.stop(wave, str(exc))
                    return
                journal.store(wave, lane, reply_batches)
            yield from reply_batches


def _split_by_wave(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split a partition's sorted requests at wave boundaries and yield each chunk keyed by `(wave, lane)`."""
    for batch in batches:
        requests = batch.drop_columns(["_wave", "_lane"])
        for start, end in itertools.pairwise(
            [0, *pc.run_end_encode(batch["_wave"]).run_ends.to_pylist()]
        ):
            yield (
                batch["_wave"][start].as_py(),
                batch["_lane"][start].as_py(),
            ), requests[start:end]


def _complete_batches(
    pool: ThreadPoolExecutor,
    send_request: Callable[[dict], dict],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _REPLIES_PER_BATCH):
            requests = batch.slice(start, _REPLIES_PER_BATCH)
            calls = requests.select(
                ["messages", "model", "temperature", "max_tokens"]
            ).to_pylist()
            outcomes = pa.RecordBatch.from_pylist(
                list(pool.map(send_request, calls)), _OUTCOME_SCHEMA
            )
            passthrough = requests.drop_columns("messages")
            yield pa.record_batch(
                passthrough.columns + outcomes.columns,
                passthrough.schema.names + _OUTCOME_SCHEMA.names,
            )


def _complete_with_retries(client: ChatClient, attempts: int, call: dict) -> dict:
    messages = call.pop("messages")
    for attempt in range(1, attempts + 1):
        try:
            reply = client(messages, **call)
            outcome = (
                {"content": reply}
                if reply is None or isinstance(reply, str)
                else dict(vars(reply))
            )
            break
        except RunAbortedError:
            raise
        except Exception as exc:
            outcome = {"error": str(exc) or type(exc).__name__}
    if outcome.get("reply_id") is None:
        outcome["reply_id"] = uuid.uuid4().int >> 65
    return outcome | {"attempts": attempt, "completed_at": time.time_ns() // 1_000}
