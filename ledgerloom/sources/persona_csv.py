"""Parse persona CSV files, whose nested columns hold JSON or, when written by pandas, Python literals."""

from __future__ import annotations

import ast
import warnings
from json import dumps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import variants
from ledgerloom.functions.columns import all_matching_labels
from ledgerloom.operators.replies import declared_average
from ledgerloom.schemas import PERSONA_FIELDS
from ledgerloom.sources.csv_reader import read_records

PERSONA_COLUMNS = (*PERSONA_FIELDS, "user_id")
_NESTED_FIELDS = {
    name: field_type
    for name, field_type in PERSONA_FIELDS.items()
    if field_type not in ("string", "int")
}


def decode_personas(
    inspected_df: DataFrame, file_col: str, *, keep_empty_text: bool = False
) -> DataFrame:
    """Parse the records of the valid files into the nested persona schema.

    A nested field that cannot be parsed is set to null and listed in `undecodable`. `average_income` is the declared
    average as written, before rounding to pence.
    """
    parsed_df = _parse_nested_columns(
        read_records(
            inspected_df, file_col, PERSONA_COLUMNS, keep_empty_text=keep_empty_text
        )
    )
    typed_cols = {
        field: variants.cast_variant(_value(field), field_type)
        for field, field_type in _NESTED_FIELDS.items()
    }
    # pandas writes an integer column with missing values as floats, such as 41.0.
    typed_cols["age"] = F.regexp_extract("age", r"\A(-?\d+)(\.0+)?\z", 1).try_cast(
        "int"
    )
    return parsed_df.select(
        file_col,
        "record_no",
        *(
            typed_cols.get(column, F.col(column)).alias(column)
            for column in PERSONA_COLUMNS
        ),
        declared_average(_value("income_streams")).alias("average_income"),
        all_matching_labels(
            {
                field: F.col(field).isNotNull() & _value(field).isNull()
                for field in _NESTED_FIELDS
            }
        ).alias("undecodable"),
    )


def _value(field: str) -> Column:
    return F.col(f"{field}_value")


def _parse_nested_columns(df: DataFrame) -> DataFrame:
    """Add a `<field>_value` variant per nested field. The much slower Python UDF parses only what the JVM cannot."""
    variants.allow_duplicate_json_keys(df.sparkSession)
    text, wrapped = F.col("_text"), F.col("_enclosed")
    parsed_value = F.when(
        variants.is_single_json_value(wrapped, text),
        variants.unwrap_json_value(wrapped),
    )
    for field in _NESTED_FIELDS:
        df = (
            df.withColumn("_text", _normalize_quotes(F.col(field)))
            .withColumn("_enclosed", variants.parse_wrapped_json(text))
            .withColumn(f"{field}_value", parsed_value)
        )

    to_json_udf = F.arrow_udf(_convert_literals_to_json, "string")
    fallbacks = {
        field: F.try_parse_json(
            to_json_udf(F.when(_value(field).isNull(), F.col(field)))
        )
        for field in _NESTED_FIELDS
    }
    return df.withColumns(
        {
            f"{field}_value": F.coalesce(_value(field), fallbacks[field])
            for field in _NESTED_FIELDS
        }
    )


def _normalize_quotes(cell: Column) -> Column:
    """Replace single quotes with double quotes where it is safe, which turns most Python literals into valid JSON."""
    return F.when(cell.rlike(r'["\\]|null|true|false'), cell).otherwise(
        F.replace(cell, F.lit("'"), F.lit('"'))
    )


def _convert_literals_to_json(cells: pa.Array) -> pa.Array:
    def convert(cell: str) -> str | None:
        try:
            return dumps(ast.literal_eval(cell), allow_nan=False)
        except (SyntaxError, ValueError, TypeError, RecursionError, MemoryError):
            return None

    with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
        return pa.array(
            [cell and convert(cell) for cell in cells.to_pylist()], pa.string()
        )
