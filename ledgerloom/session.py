"""SparkSession configuration and helpers for storing intermediate tables in a shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TUNING_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, which makes wide projections several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Optimise skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Target on-disk input size per task, used when the session's partition count would produce larger tasks.
_BYTES_PER_TASK = 64 << 20

# Prompts and replies decompress to 10x their on-disk size or more, so text-heavy tasks use a smaller target.
TEXT_BYTES_PER_TASK_SETTING = "spark.ledgerloom.textBytesPerTask"
DEFAULT_TEXT_BYTES_PER_TASK = 8 << 20

_created_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_made", default=None
)


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which affect performance but not results."""
    conf = {**STARTUP_SETTINGS, **TUNING_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("ledgerloom").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def task_count(spark: SparkSession, rows: DataFrame | None = None) -> int:
    """Return the task count for a stage that is expensive even on small input, scaled up if `rows` reads large files."""
    min_tasks = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return (
        min_tasks
        if rows is None
        else max(min_tasks, _estimate_input_bytes(rows) // _BYTES_PER_TASK)
    )


def text_task_count(rows: DataFrame) -> int:
    """Return the task count for a stage that sorts or buffers long text, scaled to keep input per task bounded."""
    bytes_per_task = int(
        rows.sparkSession.conf.get(
            TEXT_BYTES_PER_TASK_SETTING, str(DEFAULT_TEXT_BYTES_PER_TASK)
        )
    )
    return max(
        task_count(rows.sparkSession), _estimate_input_bytes(rows) // bytes_per_task
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    # Skip sources of unknown size, which report Long.MaxValue.
    return sum(
        size for scan in scans if (size := scan.relation().sizeInBytes()) < 2**63 - 1
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`, which every executor can reach and which outlives them."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
        root = sc.getCheckpointDir()
    scratch_path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    if (created_paths := _created_scratch_paths.get()) is not None:
        created_paths.append(scratch_path)
    return scratch_path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this scope on exit. Results must be written elsewhere."""
    created_paths: list[str] = []
    token = _created_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _created_scratch_paths.reset(token)
        for scratch_path in created_paths:
            path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)


def materialize(
    rows: DataFrame, label: str, *partition_by: str, rows_per_file: int | None = None
) -> DataFrame:
    """Write `rows` to the scratch directory and read it back, truncating its lineage.

    Uses Parquet rather than `checkpoint()` so that downstream steps get column pruning and accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, label)
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
