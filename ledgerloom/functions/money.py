"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import as_column
from ledgerloom.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"


def parse_amount(text: Column) -> Column:
    """Parse a decimal string, rounding to pence half away from zero. Text with symbols, commas or words gives null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast(MONEY_TYPE)


def to_pence(amount: Column | str) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def from_pence(pence: Column | str, data_type: str = MONEY_TYPE) -> Column:
    return (as_column(pence).cast("decimal(20,0)") * F.expr("0.01")).cast(data_type)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the amounts that match the optional `condition`, returning zero if there are none."""
    filtered_amount = (
        as_column(amount) if condition is None else F.when(condition, as_column(amount))
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if `denominator` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def squared_pence(amount: Column | str) -> Column:
    """Square the amount in pence as an integer-valued double, so that sums of squares do not depend on row order."""
    pence = (as_column(amount) * 100).cast("double")
    return pence * pence


def sample_stddev(count: Column, amount_sum: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation in pounds from a count, a sum and a sum of `squared_pence`."""
    variance_numerator = F.greatest(
        count * sum_of_squares - squared_pence(amount_sum), F.lit(0.0)
    )
    return F.sqrt(F.try_divide(variance_numerator, count * (count - 1))) / 100
