"""General-purpose column helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true, or `default` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all rules whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in rules.items()))
    )


def literal_map(entries: Mapping[str, str | int | float]) -> Column:
    """Build a map literal. All values must have the same type."""
    value_type = {str: "string", int: "bigint", float: "double"}[
        type(next(iter(entries.values())))
    ]
    return typed_literal(entries, f"map<string, {value_type}>")


def typed_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of the given Spark type. It is sent to the JVM in one call and constant-folded."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    With `withColumns`, Catalyst inlines a column's expression into every filter that references it and pushes the
    filter down toward the scan. A single-row generator blocks that predicate pushdown, so it is evaluated only once.
    """
    computed = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(computed)),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
