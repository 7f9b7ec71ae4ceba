"""Read the input tables, stored under one directory as `<name>.parquet` files or directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.errors import MissingInputError
from ledgerloom.schemas import TABLE_SCHEMAS, to_schema_ddl
from ledgerloom.session import TUNING_SETTINGS, set_conf_if_unset
from ledgerloom.sources.locations import exists
from ledgerloom.sources.versioned import VersionedTable

# By default a file stream ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Tables:
    """Reads the input tables with their declared schemas, and applies any tuning settings the session has not set."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        for key, value in TUNING_SETTINGS.items():
            set_conf_if_unset(self.spark, key, value)

    def read(self, name: str) -> DataFrame:
        """Read `<name>.parquet`, falling back to the versioned table `<name>` so one job's output can feed the next."""
        schema = to_schema_ddl(TABLE_SCHEMAS[name])
        if exists(self.spark, parquet_path := f"{self.folder}/{name}.parquet"):
            return self.spark.read.schema(schema).parquet(parquet_path)
        versioned_table = VersionedTable(self.spark, f"{self.folder}/{name}", schema)
        if not versioned_table.exists():
            raise MissingInputError(f"There is no {name} table in {self.folder}.")
        return (
            versioned_table.current("user_id")
            if name == "ledger"
            else versioned_table.read()
        )

    def stream(self, name: str, max_files_per_batch: int = 1_000) -> DataFrame:
        """Read a table as a file stream that picks up newly added files."""
        if not exists(self.spark, f"{self.folder}/{name}.parquet"):
            raise MissingInputError(
                f"There is no {name}.parquet in {self.folder} to follow."
            )
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        # The file source treats a plain path as a directory; a glob pattern also matches a single file.
        return reader.schema(to_schema_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def spread(self, name: str, *, as_stream: bool = False) -> DataFrame:
        """Read a table for expensive per-row work, such as parsing text.

        A table with too few partitions to use all cores is repartitioned first. A large one is returned as is.
        """
        batch_df = self.read(name)
        cores = self.spark.sparkContext.defaultParallelism
        df = self.stream(name) if as_stream else batch_df
        return (
            df.repartition(cores, df.columns[0])
            if 2 * batch_df.rdd.getNumPartitions() <= cores
            else df
        )
