"""Versioned Parquet tables that support safe overwrites and upserts."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.errors import MissingInputError
from ledgerloom.skew import skew_safe_join
from ledgerloom.sources.journal import Journal
from ledgerloom.sources.locations import (
    glob_paths,
    resolve_arrow_filesystem,
    qualify_path,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table where each write adds a `version=<number>.<full or delta>.<attempt>` directory.

    Versions are immutable and never deleted. A write is committed once Spark creates its `_SUCCESS` marker, so
    readers never see partial writes, and the cost of an upsert depends only on the changed rows. The table consists
    of the latest full version plus subsequent deltas. Only one writer at a time is supported. The exception to
    immutability is a `journal`, which is written incrementally and then superseded by its batch's delta.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(self._live_versions())

    def next_number(self) -> int:
        """Return the next version number. Frequent writers can increment it locally and pass it to `append_batch`."""
        return self._last_number() + 1

    def save(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the rows read back from storage."""
        return self._write(df, self.next_number(), "full")

    def append(self, df: DataFrame) -> DataFrame:
        """Append a delta and return its rows read back from storage."""
        return self._write(df, self.next_number(), "delta")

    def append_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a streaming batch as a delta. If the batch is replayed, readers see only one attempt.

        Replays are written rather than skipped because Spark saves a batch's state only as its rows are consumed.
        """
        return self._write(df, batch_id, "delta")

    @contextmanager
    def journal(self, batch_id: int, schema: StructType) -> Iterator[Journal]:
        """Yield a journal that tasks write to while the job runs. Call `append_batch` for the batch inside the block.

        Readers see the journal's rows as the batch until the delta is committed, or permanently if the commit
        fails. The journal is deleted once it is superseded.
        """
        version = self._new_version(
            self.spark.createDataFrame([], schema).limit(0), batch_id, "begun"
        )
        location = qualify_path(self.spark, f"{self.path}/version={version}")
        yield Journal(location)
        if version not in self._live_versions():
            filesystem, journal_dir = resolve_arrow_filesystem(location)
            filesystem.delete_dir(journal_dir)

    def compact(self, df: DataFrame) -> None:
        """Write `df`, the resolved contents of this table, as a full snapshot for readers to start from.

        Call this only while the writer is stopped. Older versions are no longer read and can be left to expire.
        """
        self._write(df, self._last_number(), "full")

    def read(self) -> DataFrame:
        """Return all rows from the latest full version and subsequent deltas."""
        return self._load(self._live_versions()).drop("version")

    def latest(self) -> DataFrame:
        """Return the rows of the most recent write."""
        return self._load(self._live_versions()[-1:]).drop("version")

    def current(self, *keys: str) -> DataFrame:
        """Resolve upserts: for each key, return all its rows from the latest version that contains it."""
        versions = self._live_versions()
        df = self._load(versions)
        if len(versions) > 1:
            updated_keys = (
                self._load(versions[1:])
                .groupBy(*keys)
                .agg(F.max("version").alias("_newest"))
            )
            is_current = F.col("_newest").isNull() | (
                F.col("version") == F.col("_newest")
            )
            df = (
                skew_safe_join(df, updated_keys, *keys)
                .filter(is_current)
                .select(df.columns)
            )
        return df.drop("version")

    def _write(
        self, df: DataFrame, version_number: int, version_type: str
    ) -> DataFrame:
        return self._load(
            [self._new_version(df, version_number, version_type)], df.schema
        ).select(df.columns)

    def _new_version(
        self, df: DataFrame, version_number: int, version_type: str
    ) -> str:
        version = f"{version_number:010d}.{version_type}.{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*self.partition_by).parquet(f"{self.path}/version={version}")
        return version

    def _load(
        self, versions: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if versions:
            reader = self.spark.read.option("basePath", self.path)
            paths = (f"{self.path}/version={version}" for version in versions)
            return (reader.schema(schema) if schema else reader).parquet(*paths)
        if not schema:
            raise MissingInputError(f"Nothing has been written to {self.path}.")
        return (
            self.spark.createDataFrame([], schema)
            .limit(0)
            .withColumn("version", F.lit(""))
        )

    def _last_number(self) -> int:
        versions = self._live_versions()
        return int(versions[-1].partition(".")[0]) if versions else -1

    def _live_versions(self) -> list[str]:
        markers = glob_paths(self.spark, self.path, "version=*/_SUCCESS")
        attempts = sorted(
            marker.split("/")[-2].removeprefix("version=") for marker in markers
        )
        # Keep one attempt per version number. Sort order sets the precedence: "full" > "delta" > "begun".
        versions = list(
            {attempt.partition(".")[0]: attempt for attempt in attempts}.values()
        )
        last_full_index = max(
            (index for index, version in enumerate(versions) if ".full." in version),
            default=0,
        )
        return versions[last_full_index:]


def save(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the rows read back from storage."""
    return VersionedTable(df.sparkSession, path, partition_by=partition_by).save(df)


def report(problems: DataFrame, path: str, description: str) -> None:
    """Save `problems` as a report table and log a warning if it is not empty."""
    if count := save(problems, path).count():
        log.warning("%d %s; see %s", count, description, path)
