"""Parse raw model replies into typed personas and transactions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import variants
from ledgerloom.functions.columns import compute_once, first_matching_label
from ledgerloom.schemas import (
    PERSONA_FIELDS,
    REPLY_FIELDS,
    STAGES,
    TRANSACTION_FIELDS,
    to_sql_type,
)


def union_stage_replies(
    persona_replies: DataFrame, ledger_replies: DataFrame
) -> DataFrame:
    """Union the two reply tables on their common columns, tagging each reply with its `stage`."""
    persona_df, ledger_df = (
        replies.select(
            F.lit(stage).alias("stage"), "reply_id", "request_id", *REPLY_FIELDS
        )
        for stage, replies in zip(
            STAGES, (persona_replies, ledger_replies), strict=True
        )
    )
    return persona_df.unionByName(ledger_df)


def classify_replies(replies: DataFrame) -> DataFrame:
    """Replace `content` with `text` (code fences stripped), a `status` and, if that is `ok`, the array `elements`.

    A reply is usable when the call succeeded and the text is exactly one strict JSON array. Otherwise the status
    gives the failure reason: `call_error`, `empty`, `bad_json` or `not_array`.
    """
    variants.allow_duplicate_json_keys(replies.sparkSession)
    text = F.col("text")
    wrapped_json = F.col("_enclosed")
    has_error = F.col("error").isNotNull()
    stripped = compute_once(
        replies, text=variants.strip_code_fences(F.col("content"))
    ).drop("content")
    status = first_matching_label(
        {
            "call_error": has_error,
            "empty": text == "",
            "bad_json": ~variants.is_single_json_value(wrapped_json, text),
        },
        default="ok",
    )
    parsed = compute_once(
        stripped.withColumn(
            "_enclosed", F.when(~has_error, variants.parse_wrapped_json(text))
        ),
        status=status,
        elements=variants.unwrap_json_value(wrapped_json, "array<variant>"),
    )
    is_not_array = is_usable() & F.col("elements").isNull()
    return (
        parsed.drop("_enclosed")
        .withColumn(
            "status", F.when(is_not_array, "not_array").otherwise(F.col("status"))
        )
        .withColumn("elements", F.when(is_usable(), F.col("elements")))
    )


def is_usable() -> Column:
    return F.col("status") == "ok"


def object_count() -> Column:
    """Count the JSON objects in a classified reply's `elements`; null if the reply is not usable."""
    return F.array_size(F.filter("elements", variants.is_object))


def completion_order() -> Column:
    return F.struct("completed_at", "reply_id")


def get_latest_usable_replies(classified_replies: DataFrame, key: str) -> DataFrame:
    """Return the latest usable reply for each key. Spark keeps only one row per key and task before the shuffle."""
    latest_first_window = Window.partitionBy(key).orderBy(
        F.desc("completed_at"), F.desc("reply_id")
    )
    ranked = classified_replies.filter(is_usable()).withColumn(
        "_rank", F.row_number().over(latest_first_window)
    )
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def get_failed_replies(classified_replies: DataFrame, key: str) -> DataFrame:
    """Return the distinct unusable replies with their failure reasons."""
    return (
        classified_replies.filter(~is_usable())
        .select(key, "reply_id", "status", "error")
        .distinct()
    )


def explode_elements(classified_replies: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode usable replies into one row per array element, with `keep_cols`, a zero-based `position` and `item`."""
    return classified_replies.select(
        *keep_cols, F.posexplode("elements").alias("position", "item")
    )


def explode_objects(classified_replies: DataFrame, *keep_cols: str) -> DataFrame:
    return explode_elements(classified_replies, *keep_cols).filter(
        variants.is_object(F.col("item"))
    )


def extract_item_fields(keys: Iterable[str]) -> Column:
    """Extract the given keys from `item` as a struct of variants, so that each is looked up only once."""
    return F.col("item").try_cast(to_sql_type(dict.fromkeys(keys, "variant")))


def format_user_id(index: Column) -> Column:
    return F.format_string("user_%05d", index)


def parse_transactions(classified_replies: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse each JSON object into a typed row, using the reply's `user_id` rather than any the model generated."""
    raw = F.col("_raw")
    fields = {
        name: variants.cast_variant(raw[name], field_type)
        for name, field_type in TRANSACTION_FIELDS.items()
    }
    fields["mcc"] = variants.variant_to_string(raw["mcc"], "STRING", "BIGINT")
    objects = explode_objects(classified_replies, "user_id", *keep_cols).withColumn(
        "_raw", extract_item_fields(TRANSACTION_FIELDS)
    )
    return objects.select(
        "user_id",
        *keep_cols,
        "position",
        *(value.alias(name) for name, value in fields.items()),
    )


def explode_persona_batches(
    classified_replies: DataFrame, *keep_cols: str
) -> DataFrame:
    """Explode persona batches into one row per element, with its `user_id` and `rejection` reason, if any.

    Elements beyond the batch size are rejected because their ids belong to the next batch.
    """
    rejection = first_matching_label(
        {
            "not_object": ~variants.is_object(F.col("item")),
            "beyond_batch": F.col("position") >= F.col("batch_n"),
        }
    )
    return explode_elements(
        classified_replies, "batch_start", "batch_n", "reply_id", *keep_cols
    ).withColumns(
        {
            "user_id": format_user_id(F.col("batch_start") + F.col("position")),
            "rejection": rejection,
        }
    )


def parse_personas(
    classified_replies: DataFrame, *keep_cols: str, beyond_batch: bool = False
) -> DataFrame:
    """Parse each accepted element into a nested, typed persona. `average_income` is the unrounded declared average.

    If `beyond_batch` is true, objects beyond the batch size are also included, with a null `user_id`.
    """
    raw = F.col("_raw")
    is_accepted = F.col("rejection").isNull()
    objects = explode_persona_batches(classified_replies, *keep_cols).filter(
        variants.is_object(F.col("item")) if beyond_batch else is_accepted
    )
    return objects.withColumn("_raw", extract_item_fields(PERSONA_FIELDS)).select(
        "batch_start",
        F.when(is_accepted, F.col("user_id")).alias("user_id"),
        "reply_id",
        *keep_cols,
        (F.col("batch_start") + F.col("position")).alias("user_index"),
        *(
            variants.cast_variant(raw[name], field_type).alias(name)
            for name, field_type in PERSONA_FIELDS.items()
        ),
        declared_average(raw["income_streams"]).alias("average_income"),
    )


def declared_average(income_streams: Column) -> Column:
    """Extract the average monthly income from an `income_streams` variant, by its canonical key or its alias."""
    return variants.get_typed_field(
        income_streams, "average_monthly_income_in_gbp", "double"
    )
