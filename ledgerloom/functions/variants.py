"""Strict parsing of model-generated JSON.

`from_json` is too permissive here: it ignores trailing text, coerces any value to a string if the schema asks for one,
and nulls out a whole array because of one invalid element. Values are therefore parsed as VARIANT, and each is cast
only if its JSON type matches the type expected for its field.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_iso_date, parse_iso_timestamp
from ledgerloom.functions.money import DECIMAL_PATTERN
from ledgerloom.schemas import FIELD_ALIASES, STRING_ARRAY_TYPE, TypeSpec
from ledgerloom.session import set_conf_if_unset

# The characters with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value. They are valid JSON, but Spark rejects them by default."""
    set_conf_if_unset(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def strip_code_fences(content: Column) -> Column:
    """Strip an optional Markdown code fence and surrounding whitespace. Null becomes an empty string."""
    whitespace = F.lit(WHITESPACE)
    without_opening_fence = F.regexp_replace(
        F.btrim(F.coalesce(content, F.lit("")), whitespace), r"\A```(json)?", ""
    )
    return F.btrim(F.rtrim(without_opening_fence, F.lit("`")), whitespace)


def parse_wrapped_json(text: Column) -> Column:
    """Parse the text wrapped in a JSON array as `[text, hash(text)]`; see `is_single_json_value`."""
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def is_single_json_value(wrapped: Column, text: Column) -> Column:
    """Check whether the text was exactly one JSON value.

    Spark's parser stops after the first value and ignores the rest, so the hash acts as a sentinel: with any trailing
    content, it is no longer found at index 1.
    """
    return F.try_variant_get(wrapped, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def unwrap_json_value(wrapped: Column, data_type: str = "variant") -> Column:
    return F.try_variant_get(wrapped, "$[0]", data_type)


def field(value: Column, key: str) -> Column:
    """Return the field with exactly this key, or null if it is missing or the value is not an object."""
    return F.try_variant_get(value, f"$.{key}", "variant")


def items(value: Column) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return value.try_cast("array<variant>")


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def is_null_or_missing(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def variant_to_string(value: Column, *json_types: str) -> Column:
    """Cast the value to a string if its type is one of `json_types` (STRING by default), otherwise return null."""
    return F.when(
        F.schema_of_variant(value).isin(*json_types or ("STRING",)),
        value.cast("string"),
    )


def variant_to_number(value: Column, data_type: str) -> Column:
    """Cast a JSON number or plain decimal string to `data_type`, returning null for anything else."""
    text = value.cast("string")
    return F.when(is_number(value) | text.rlike(DECIMAL_PATTERN), text).try_cast(
        data_type
    )


def variant_to_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def variant_to_integer(value: Column) -> Column:
    """Cast a JSON integer or a string of digits to an int, returning null for anything else."""
    return F.coalesce(
        variant_to_string(value, "BIGINT"),
        F.regexp_extract(variant_to_string(value), r"\A\d+\z", 0),
    ).try_cast("int")


def get_typed_field(value: Column, key: str, type_spec: TypeSpec) -> Column:
    """Extract a field and cast it to `type_spec`, falling back to the key's alias if the result is null."""
    field_names = (key, FIELD_ALIASES[key]) if key in FIELD_ALIASES else (key,)
    return F.coalesce(
        *(cast_variant(field(value, name), type_spec) for name in field_names)
    )


def cast_variant(value: Column, type_spec: TypeSpec) -> Column:
    """Recursively cast a variant to a type spec from `schemas`. Only the mismatched fields or elements become null."""
    match type_spec:
        case dict():
            record = F.struct(
                *(
                    get_typed_field(value, key, spec).alias(key)
                    for key, spec in type_spec.items()
                )
            )
            return F.when(is_object(value), record)
        case [element_spec]:
            return F.transform(
                items(value), lambda item: cast_variant(item, element_spec)
            )
        case "string":
            return variant_to_string(value)
        case "boolean":
            return variant_to_boolean(value)
        case "int":
            return variant_to_integer(value)
        case "date":
            return parse_iso_date(value.cast("string"))
        case "timestamp":
            return parse_iso_timestamp(value.cast("string"))
    return (
        value.try_cast(STRING_ARRAY_TYPE)
        if type_spec == STRING_ARRAY_TYPE
        else variant_to_number(value, type_spec)
    )
