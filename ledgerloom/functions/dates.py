"""UTC date and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_ISO_TIMESTAMP_PATTERN = rf"\A{_ISO_DATE_PATTERN}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}(:?\d{{2}})?)\z"


def to_utc_date(timestamp: Column | str = "timestamp") -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str = "timestamp") -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.trunc(to_utc_date(timestamp), "week")


def utc_month_start(timestamp: Column | str = "timestamp") -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(to_utc_date(timestamp), "month")


def second_of_day(timestamp: Column | str = "timestamp") -> Column:
    return F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY)


def timestamp_from_date(day: Column | str, seconds: Column | int = 0) -> Column:
    """Return the timestamp `seconds` after midnight UTC on `day`."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + seconds
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an offset or Z, returning null if it is invalid."""
    return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0).try_cast("timestamp")


def parse_iso_date(text: Column) -> Column:
    """Parse the ISO 8601 date at the start of the text, returning null if it is missing or invalid."""
    return F.regexp_extract(text, rf"\A{_ISO_DATE_PATTERN}(?!\d)", 0).try_cast("date")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with a +00:00 offset, including fractional seconds only if non-zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("+00:00"))


def to_local_time(ledger: DataFrame, time_zone: str) -> DataFrame:
    """Shift transaction timestamps so that daily, weekly and monthly reports use `time_zone` instead of UTC."""
    return ledger.withColumn("timestamp", F.from_utc_timestamp("timestamp", time_zone))


@dataclass(frozen=True)
class Period:
    """A date range of whole calendar months, starting on `first_day`."""

    first_day: date
    months: int

    def __post_init__(self) -> None:
        if self.first_day.day != 1 or self.months < 1:
            raise ValueError(
                "A period starts on the first of a month and lasts at least one month."
            )

    def month_start(self, offset: int) -> date:
        """Return the first day of the month `offset` months into the period."""
        year, month = divmod(
            self.first_day.year * 12 + self.first_day.month - 1 + offset, 12
        )
        return date(year, month + 1, 1)

    @property
    def month_starts(self) -> list[date]:
        return [self.month_start(offset) for offset in range(self.months)]

    @property
    def end(self) -> date:
        """The exclusive end date, i.e. the first day after the period."""
        return self.month_start(self.months)

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.end - self.first_day).days

    def last(self, months: int) -> Period:
        """Return the last `months` months of the period, or the whole period if it is shorter."""
        months = min(months, self.months)
        return Period(self.month_start(self.months - months), months)

    def contains(self, timestamp: Column | str = "timestamp") -> Column:
        return ~is_before_date(self.first_day, timestamp) & is_before_date(
            self.end, timestamp
        )


def is_before_date(day: date, timestamp: Column | str = "timestamp") -> Column:
    """Check whether the timestamp is before `day`, in a form that supports Parquet predicate pushdown."""
    return as_column(timestamp) < F.lit(datetime.combine(day, time.min, UTC))


DEFAULT_PERIOD = Period(date(2025, 1, 1), 6)
