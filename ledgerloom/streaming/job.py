"""Base class for streaming jobs, covering output locations, query startup and catch-up runs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.schemas import to_schema_ddl
from ledgerloom.session import task_count
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.stages.output import OutputLayout

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Start queries one at a time, so that one cannot unset its temporary session defaults while another is starting.
_STREAM_START_LOCK = threading.Lock()


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under `output` and resumes from the checkpoint on restart.

    Spark replays an interrupted micro-batch. Table writes are idempotent: a batch already committed is ignored.
    """

    name: str
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: OutputLayout) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the streaming query. `trigger_options` are passed to `DataStreamWriter.trigger`."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.output.folder}/checkpoints/{self.name}"
        )
        with _STREAM_START_LOCK, _apply_stream_defaults(self.spark, self.settings):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def table(
        self, name: str, columns: dict[str, str], *partition_by: str
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, self.output.table(name), to_schema_ddl(columns), partition_by
        )


@contextmanager
def _apply_stream_defaults(
    spark: SparkSession, of_job: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a starting query can copy them.

    State is never evicted, so it is kept on disk in RocksDB rather than on the heap. The shuffle partition count is set
    up front because state partitions cannot be coalesced later.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(task_count(spark)),
        **of_job,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
