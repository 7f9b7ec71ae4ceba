"""Audit raw model replies for conformance to the requested format. Expects replies from `classify_replies`."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import variants
from ledgerloom.functions.columns import (
    all_matching_labels,
    first_matching_label,
    union_by_name,
)
from ledgerloom.operators.replies import (
    explode_elements,
    explode_objects,
    is_usable,
    extract_item_fields,
    format_user_id,
)
from ledgerloom.schemas import (
    CURRENCIES,
    RISK_FLAGS,
    FIELD_ALIASES,
    SOURCE_TYPES,
    TRANSACTION_FIELDS,
    TRANSACTION_TYPES,
)
from ledgerloom.session import materialize
from ledgerloom.skew import replicate_rows

INCOME_STATISTIC_KEYS = dict(
    zip(
        ("average_income", "variance_percent", "deviation"),
        FIELD_ALIASES.items(),
        strict=True,
    )
)


def extract_income_statistics(classified_replies: DataFrame) -> DataFrame:
    """Extract each persona's three income statistics.

    `from_short` counts the values read from a short alias. `conflict` is true if a canonical key and its alias hold
    different values.
    """
    field_names = [key for pair in FIELD_ALIASES.items() for key in pair]
    parsed = (
        explode_objects(classified_replies, "reply_id")
        .withColumn("item", variants.field(F.col("item"), "income_streams"))
        .withColumn("_raw", extract_item_fields(field_names))
        .withColumns(
            {
                key: variants.variant_to_number(F.col("_raw")[key], "double")
                for key in field_names
            }
        )
    )
    col_pairs = {
        name: (F.col(canonical), F.col(alias))
        for name, (canonical, alias) in INCOME_STATISTIC_KEYS.items()
    }
    alias_count = sum(
        (canonical.isNull() & alias.isNotNull()).cast("int")
        for canonical, alias in col_pairs.values()
    )
    has_conflict = reduce(
        operator.or_, (canonical != alias for canonical, alias in col_pairs.values())
    )
    return parsed.select(
        "reply_id",
        "position",
        *(F.coalesce(*pair).alias(name) for name, pair in col_pairs.items()),
        alias_count.alias("from_short"),
        has_conflict.eqNullSafe(True).alias("conflict"),
    )


def find_transaction_violations(classified_replies: DataFrame) -> DataFrame:
    """Return one row per element and violated field rule, validating the raw JSON before any type conversion."""
    raw = F.col("_raw")

    def is_one_of(name: str, *allowed: str) -> Column:
        return raw[name].cast("string").isin(*allowed).eqNullSafe(True)

    def is_missing_text(name: str) -> Column:
        return F.coalesce(variants.variant_to_string(raw[name]), F.lit("")) == ""

    amount = F.when(variants.is_number(raw["amount"]), raw["amount"].try_cast("double"))
    opposite_sign_type = F.when(amount < 0, "CREDIT").when(amount > 0, "DEBIT")
    violations = all_matching_labels(
        {
            "timestamp": variants.cast_variant(raw["timestamp"], "timestamp").isNull(),
            "amount": amount.isNull(),
            "transaction_type": ~is_one_of("transaction_type", *TRANSACTION_TYPES),
            "sign": raw["transaction_type"].cast("string") == opposite_sign_type,
            "currency": ~is_one_of("currency", *CURRENCIES),
            "description_raw": is_missing_text("description_raw"),
            "is_income": variants.variant_to_boolean(raw["is_income"]).isNull(),
            "risk_flag": ~variants.is_null_or_missing(raw["risk_flag"])
            & ~is_one_of("risk_flag", *RISK_FLAGS),
            "source_type": ~is_one_of("source_type", *SOURCE_TYPES),
            "merchant_name": is_one_of("source_type", "pos")
            & is_missing_text("merchant_name"),
        }
    )
    return (
        explode_elements(classified_replies, "reply_id", "user_id")
        .withColumn("_raw", extract_item_fields(TRANSACTION_FIELDS))
        .withColumn(
            "rule",
            F.explode(
                F.when(raw.isNull(), F.lit(["not_object"])).otherwise(violations)
            ),
        )
        .select("reply_id", "position", "rule", "user_id")
    )


def extract_object_fields(classified_replies: DataFrame) -> DataFrame:
    """Convert each object to a map of keys to JSON strings. Unlike columns, map keys can differ only by case."""
    fields = F.transform_values(
        F.col("item").try_cast("map<string, variant>"),
        lambda _, value: F.to_json(value),
    )
    return (
        explode_objects(classified_replies, "stage", "reply_id")
        .withColumn("fields", fields)
        .drop("item")
    )


def compute_field_coverage(objects: DataFrame) -> DataFrame:
    """Count, per stage and field, the objects with a non-null value and the replies that contain the field.

    `objects` is the output of `extract_object_fields`.
    """
    # Each object is counted under its first key, or under null if it has none, so the same pass gives the total.
    is_first_key = F.coalesce("index", F.lit(0)) == 0
    return (
        objects.select(
            "stage",
            "reply_id",
            F.posexplode_outer("fields").alias("index", "field", "value"),
        )
        .groupBy("stage", "field")
        .agg(
            F.count_if(is_first_key).alias("objects"),
            F.count_if(F.col("value") != "null").alias("filled_rows"),
            F.count_distinct("reply_id").alias("replies"),
        )
        .withColumn("total_rows", F.sum("objects").over(Window.partitionBy("stage")))
        .filter(F.col("stage").isNotNull() & F.col("field").isNotNull())
        .select("stage", "field", "total_rows", "filled_rows", "replies")
    )


def fill_missing_fields(objects: DataFrame, coverage: DataFrame) -> DataFrame:
    """Pad each object to include every field seen in its stage, using null for missing values."""
    fields_by_stage = coverage.groupBy("stage").agg(
        F.sort_array(F.collect_list("field")).alias("_seen")
    )
    padded_fields = F.map_from_arrays(
        "_seen", F.transform("_seen", lambda key: F.try_element_at("fields", key))
    )
    return (
        objects.join(fields_by_stage, "stage", "left")
        .withColumn("fields", padded_fields)
        .drop("_seen")
    )


def find_id_gaps_and_collisions(classified_replies: DataFrame) -> DataFrame:
    """Find the user ids that would be unused, duplicated or unplanned if every object in a batch were accepted."""
    is_object = F.transform("elements", variants.is_object).alias("is_object")
    latest_reply = F.max(
        F.when(is_usable(), F.struct("completed_at", "reply_id", is_object))
    ).alias("latest")
    batches = materialize(
        classified_replies.groupBy("batch_start").agg(
            F.max("batch_n").alias("batch_n"), latest_reply
        ),
        "batches",
    )
    planned = replicate_rows(
        batches.drop("latest"), F.col("batch_n"), "position"
    ).withColumn("is_planned", F.lit(True))
    received = batches.select(
        "batch_start", F.posexplode("latest.is_object").alias("position", "is_object")
    )

    assignment_count = F.col("claims")
    is_planned = F.col("plans") > 0
    problem = first_matching_label(
        {
            "collision": assignment_count > 1,
            "gap": is_planned & (assignment_count == 0),
            "unplanned": ~is_planned & (assignment_count == 1),
        }
    )
    return (
        union_by_name([planned, received])
        .groupBy((F.col("batch_start") + F.col("position")).alias("index"))
        .agg(
            F.count_if("is_object").alias("claims"),
            F.count_if("is_planned").alias("plans"),
        )
        .select(
            format_user_id(F.col("index")).alias("user_id"),
            problem.alias("problem"),
            "claims",
        )
        .filter(F.col("problem").isNotNull())
    )
