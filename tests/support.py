"""Test helpers for building small tables and comparing results."""

import csv
import math
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.nearest import MAX_COMPARISONS_SETTING
from ledgerloom.plans import sql
from ledgerloom.schemas import TABLE_SCHEMAS, to_schema_ddl
from ledgerloom.skew import MAX_GROUP_ROWS_SETTING

# Thresholds low enough that even small inputs trigger the skew-handling code paths.
LOW_LIMITS_CONF = {MAX_GROUP_ROWS_SETTING: "3", MAX_COMPARISONS_SETTING: "1"}


def at(text):
    """Parse a string such as '03-01 12:00' as a UTC timestamp. The year defaults to 2025."""
    return datetime.fromisoformat(text if text[4:5] == "-" else f"2025-{text}").replace(
        tzinfo=UTC
    )


def to_money(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def make_txn(txn_id, timestamp_str, amount, **overrides):
    """Build a ledger row, defaulting to user `u1` and currency GBP unless overridden."""
    row = {
        "txn_id": txn_id,
        "user_id": "u1",
        "currency": "GBP",
        "received_at": at("07-01"),
    }
    return (
        row
        | {"timestamp": timestamp_str and at(timestamp_str), "amount": to_money(amount)}
        | overrides
    )


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows,
        to_arrow_schema(StructType.fromDDL(to_schema_ddl(TABLE_SCHEMAS[table_name]))),
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame with the named table's schema. Fields missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(tables_dir, table_name, rows, part="all"):
    """Write the rows as a Parquet part file of the named table under `tables_dir`."""
    table_path = Path(tables_dir) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_path / f"{part}.parquet")


def read_table(tables_dir, table_name):
    return pq.read_table(Path(tables_dir) / f"{table_name}.parquet").to_pylist()


def collect_dicts(df):
    """Collect rows as dicts, with timestamps in UTC regardless of the local time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@contextmanager
def with_settings(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def finished_tasks(spark):
    """Yield a list that is populated on exit with the metrics of each Spark task run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_tasks = status_store.taskList(stage_id, 0, 2**31 - 1)
        metric_options = (
            stage_tasks.apply(index).taskMetrics()
            for index in range(stage_tasks.size())
        )
        task_metrics.extend(
            option.get() for option in metric_options if option.isDefined()
        )


def max_shuffle_records_read(task_metrics):
    return max(metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics)


def max_bytes_read(task_metrics):
    return max(
        metrics.inputMetrics().bytesRead()
        + metrics.shuffleReadMetrics().localBytesRead()
        for metrics in task_metrics
    )


def create_duckdb_connection(tables_dir):
    """Create an in-memory DuckDB connection with a view for each table in `tables_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if (path := Path(tables_dir) / f"{name}.parquet").exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_sql(result_df, job_name, tables_dir):
    """Assert that a job's result has the same columns and rows as its reference SQL query, ignoring row order."""
    expected = create_duckdb_connection(tables_dir).sql(sql.load_sql(job_name))
    assert result_df.columns == list(expected.columns)
    assert_same_rows(collect_tuples(result_df), expected.fetchall())


def assert_same_rows(actual, expected):
    actual, expected = (
        [tuple(map(_assume_utc, row)) for row in rows] for rows in (actual, expected)
    )
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def _assume_utc(value):
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _is_close(got, wanted):
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-12) if both_floats else got == wanted
