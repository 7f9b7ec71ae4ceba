"""Build chat requests and match duplicate requests to cached replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import union_by_name, integer_divide
from ledgerloom.functions.dates import MICROS_PER_SECOND
from ledgerloom.schemas import PERSONA_FIELDS
from ledgerloom.session import materialize
from ledgerloom.skew import SkewAwareGroups, replicate_rows

BATCH_SETTINGS = ("num_users", "batch_size")


def fill_template(template: str, **values: Column) -> Column:
    """Substitute each `{name}` placeholder in argument order. Other braces, e.g. in sample JSON, need no escaping."""
    text = F.lit(template)
    for name, value in values.items():
        text = F.replace(text, F.lit(f"{{{name}}}"), value.cast("string"))
    return text


def build_user_message(prompt: Column) -> Column:
    """Return a chat messages array containing a single user message."""
    return F.array(F.struct(F.lit("user").alias("role"), prompt.alias("content")))


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Return one row per null or non-positive setting that prevents a run from being batched."""
    settings = runs.unpivot("run_id", list(BATCH_SETTINGS), "setting", "value")
    return settings.filter(F.col("value").isNull() | (F.col("value") <= 0))


def plan_persona_batches(runs: DataFrame) -> DataFrame:
    """Split each valid run into batches of `batch_size` users. The last batch may be smaller."""
    num_users = F.col("num_users")
    batch_size = F.col("batch_size")
    valid_runs = runs.filter((num_users > 0) & (batch_size > 0))
    return (
        replicate_rows(
            valid_runs,
            integer_divide(num_users - 1, F.greatest(batch_size, F.lit(1))) + 1,
            "batch_id",
        )
        .withColumn("batch_start", F.col("batch_id") * batch_size)
        .withColumn(
            "batch_n", F.least(batch_size, num_users - F.col("batch_start")).cast("int")
        )
    )


def build_persona_requests(batches: DataFrame, template: str) -> DataFrame:
    """Add a `messages` column to each batch, substituting `{n}` and `{batch}` in the template.

    The batch number makes each prompt unique, so equal-sized batches do not get the same cached reply.
    """
    prompt = fill_template(template, n=F.col("batch_n"), batch=F.col("batch_id"))
    return batches.withColumn("messages", build_user_message(prompt))


def build_ledger_requests(
    personas: DataFrame, template: str, months: int, **extra_fields: Column
) -> DataFrame:
    """Add a `messages` column to each persona, substituting `{months}`, `extra_fields` and `{persona}` (pretty JSON)."""
    persona_json = F.to_json(
        F.struct("user_id", *PERSONA_FIELDS),
        {"pretty": "true", "ignoreNullFields": "false"},
    )
    # Substitute the persona last so that braces in its text are not treated as placeholders.
    prompt = fill_template(
        template, months=F.lit(months), **extra_fields, persona=persona_json
    )
    return personas.withColumn("messages", build_user_message(prompt))


def request_fingerprint() -> Column:
    """Return a SHA-256 hash of a request's messages and model settings, for use as a cache key."""
    # Adding zero normalises -0.0 to 0.0; the two would otherwise serialise differently.
    request = F.struct(
        "messages",
        "model",
        (F.col("temperature") + 0.0).alias("temperature"),
        "max_tokens",
    )
    return F.sha2(F.to_json(request, {"ignoreNullFields": "false"}), 256)


def match_cached_replies(
    requests: DataFrame, replies: DataFrame, ttl_seconds: int = 3_600
) -> DataFrame:
    """Match each request to the latest reply, at most `ttl_seconds` old, to another request with the same fingerprint.

    This is an as-of join: requests and replies are unioned, ordered by time within each fingerprint, and the latest
    reply is forward-filled. A heavily repeated prompt therefore costs a sort rather than a quadratic join.
    """
    fingerprint = request_fingerprint().alias("fingerprint")
    hashed_requests = materialize(
        requests.select("request_id", "requested_at", fingerprint), "fingerprints"
    )
    successful_replies = (
        replies.filter(F.col("error").isNull())
        .select("completed_at", "reply_id", "request_id")
        .distinct()
    )
    events = union_by_name(
        [
            hashed_requests.select(
                "fingerprint", F.col("requested_at").alias("at"), "request_id"
            ),
            successful_replies.join(hashed_requests, "request_id").select(
                "fingerprint",
                F.col("completed_at").alias("at"),
                F.struct(*successful_replies.columns).alias("reply"),
            ),
        ]
    )

    # Reply rows have a null request_id, so they sort before requests with the same timestamp.
    sort_columns = ("at", "request_id", "reply")
    reply = F.col("reply")
    latest_reply = F.col("newest")
    superseded_reply = F.when(
        reply["request_id"] != latest_reply["request_id"], latest_reply
    )
    forward_filled = (
        SkewAwareGroups.of(events, "fingerprint")
        .running(sort_columns, maxima={"newest": reply}, inclusive=False)
        .running(sort_columns, maxima={"newest_of_another_request": superseded_reply})
        .rows.filter(reply.isNull())
    )
    candidate = F.when(
        latest_reply["request_id"] == F.col("request_id"),
        F.col("newest_of_another_request"),
    ).otherwise(latest_reply)
    is_within_ttl = (
        F.unix_micros("at") - F.unix_micros(candidate["completed_at"])
        <= ttl_seconds * MICROS_PER_SECOND
    )
    return forward_filled.withColumn("hit", F.when(is_within_ttl, candidate)).select(
        "request_id",
        F.when(F.col("hit").isNull(), "pending").otherwise("cached").alias("status"),
        "hit.reply_id",
        "hit.completed_at",
    )
