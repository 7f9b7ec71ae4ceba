"""Write CSV files whose names are derived from the data, such as one `<user_id>.csv` per user.

`partitionBy` would produce a directory of part files per user. Here Spark groups, sorts and serializes the records,
and each task streams them into their final files. Records for an oversized file are sorted and serialized in parallel
to part files in the shared scratch directory, which are then concatenated. Either way there is one file per name,
committed by a rename once it is complete, and files with other names are never modified.
"""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.csv_text import format_csv_record
from ledgerloom.session import new_scratch_path, scratch_scope, task_count
from ledgerloom.skew import SkewAwareGroups, SortOrder
from ledgerloom.sources.locations import resolve_arrow_filesystem, qualify_path

# Maximum file name length on common filesystems.
_MAX_NAME_BYTES = 255
_COPY_BUFFER_BYTES = 8 << 20


def is_valid_output_path(name: Column) -> Column:
    """Check that a relative path is valid and stays inside the output directory. A slash creates a subdirectory."""

    def is_valid_segment(segment: Column) -> Column:
        return (
            ~segment.isin("", ".", "..")
            & ~segment.contains("\0")
            & (F.octet_length(segment) <= _MAX_NAME_BYTES)
        )

    return F.forall(F.split(name, "/"), is_valid_segment).eqNullSafe(True)


def write_csv_files(
    df: DataFrame,
    name: Column,
    order_by: SortOrder,
    layouts: Mapping[str, Sequence[str]],
    *,
    header_only: Column | bool = False,
    arranged: bool = False,
) -> int:
    """Write each row to the file `name`, sorted by `order_by`, and return the number of files written.

    Names are not sanitized. An invalid one fails the job, so filter with `is_valid_output_path` first to avoid that.

    Args:
        layouts: output directory -> columns. Multiple layouts of the same rows share one shuffle.
        header_only: marks a placeholder row for a file with no records.
        arranged: each file's rows are already contiguous in one partition and sorted by `order_by`, as they are
            right after exploding a single row. They are then written without a shuffle and computed only once.
    """
    spark = df.sparkSession
    headers = {
        qualify_path(spark, directory): ",".join(columns) + "\n"
        for directory, columns in layouts.items()
    }
    line_cols = [
        F.when(
            ~F.lit(header_only),
            format_csv_record(df.schema[column] for column in columns),
        ).alias(f"_line{index}")
        for index, columns in enumerate(layouts.values())
    ]
    light_df = df.withColumn("_name", name)
    heavy_df = None
    if not arranged:
        groups = SkewAwareGroups.of(light_df, "_name")
        light_df = groups.light.repartition(
            task_count(spark, groups.light), "_name"
        ).sortWithinPartitions("_name", *order_by)
        heavy_df = groups.heavy
    counts_df = light_df.select("_name", *line_cols).mapInArrow(
        partial(_write_partition, headers), "files bigint"
    )

    with scratch_scope(spark):
        if heavy_df is not None:
            keyed_df = heavy_df.withColumn("_file", F.xxhash64("_name"))
            ranged_df = keyed_df.filter(~F.lit(header_only)).repartitionByRange(
                task_count(spark, keyed_df), "_file", *order_by
            )
            part_dirs = [
                qualify_path(spark, new_scratch_path(spark, "csv-parts"))
                for _ in line_cols
            ]
            for line_col, directory in zip(line_cols, part_dirs, strict=True):
                lines_df = ranged_df.sortWithinPartitions("_file", *order_by).select(
                    "_file", line_col
                )
                lines_df.write.partitionBy("_file").option("maxRecordsPerFile", 0).text(
                    directory, compression="none"
                )
            names_df = (
                keyed_df.select("_name", "_file")
                .distinct()
                .repartition(task_count(spark), "_file")
            )
            counts_df = counts_df.unionByName(
                names_df.mapInArrow(
                    partial(_merge_part_files, headers, part_dirs), "files bigint"
                )
            )
        return sum(row.files for row in counts_df.collect())


class _OutputFolder:
    """Per-task handle for creating files in an output directory."""

    def __init__(self, location: str, header: str) -> None:
        self._filesystem, self._root = resolve_arrow_filesystem(location)
        self._header = header.encode()
        self._known_folder = None

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        if name is None or {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a file inside the output folder.")
        path = f"{self._root}/{name}"
        if (parent_dir := posixpath.dirname(path)) != self._known_folder:
            self._filesystem.create_dir(parent_dir)
            self._known_folder = parent_dir
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
        with self._filesystem.open_output_stream(temp_path) as stream:
            stream.write(self._header)
            yield stream
        self._filesystem.move(temp_path, path)


def _write_partition(
    headers: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    output_dirs = list(itertools.starmap(_OutputFolder, headers.items()))
    files_written = 0
    for name, runs in itertools.groupby(_runs(batches), key=lambda run: run[0]):
        with ExitStack() as stack:
            streams = [
                stack.enter_context(output_dir.create(name))
                for output_dir in output_dirs
            ]
            for _, *chunks in runs:
                for stream, chunk in zip(streams, chunks, strict=True):
                    stream.write(chunk)
        files_written += len(output_dirs)
    yield pa.record_batch({"files": [files_written]})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Split sorted batches into runs by file name. Each run is the name followed by its CSV bytes for each layout."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    for batch in batches:
        name_runs = pc.run_end_encode(batch["_name"])
        offsets = [0, *name_runs.run_ends.to_pylist()]
        chunks = []
        for lines in batch.columns[1:]:
            terminated = pc.binary_join_element_wise(
                lines.cast(pa.large_binary()), empty, newline
            ).fill_null(empty)
            chunks.append(
                pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, terminated), empty
                ).to_pylist()
            )
        yield from zip(name_runs.values.to_pylist(), *chunks, strict=True)


def _merge_part_files(
    headers: Mapping[str, str], parts: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        for layout, location in zip(headers.items(), parts, strict=True):
            filesystem, path = resolve_arrow_filesystem(
                f"{location}/_file={row['_file']}"
            )
            entries = filesystem.get_file_info(
                arrow_fs.FileSelector(path, allow_not_found=True)
            )
            part_paths = {
                int(part.base_name.split("-")[1]): part.path
                for part in entries
                if part.extension == "txt"
            }
            with _OutputFolder(*layout).create(row["_name"]) as stream:
                for _, part_path in sorted(part_paths.items()):
                    with filesystem.open_input_stream(part_path) as source:
                        while chunk := source.read(_COPY_BUFFER_BYTES):
                            stream.write(chunk)
        yield pa.record_batch({"files": [len(parts)]})
