"""Read CSV files of any size into rows of bounded size.

Each row's `content` is self-contained CSV: the file's header followed by a contiguous block of its records. A small
file becomes one row. A large file is scanned once to find its record boundaries, and its blocks are then read and
parsed in parallel. Metadata that requires a full scan of the file is attached to each row in the `block` column.
"""

from __future__ import annotations

import codecs
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ledgerloom.session import task_count
from ledgerloom.sources.locations import resolve_arrow_filesystem, qualify_path

BLOCK_BYTES_SETTING = "spark.ledgerloom.csvBlockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20

_BLOCK_ARROW_TYPE = pa.struct(
    {
        "number": pa.int64(),
        "records_before": pa.int64(),
        "file_records": pa.int64(),
        "malformed": pa.bool_(),
        "digest": pa.string(),
    }
)
BLOCK_TYPE = from_arrow_type(_BLOCK_ARROW_TYPE)

_FILE_LIST_SCHEMA = pa.schema({"file_name": pa.string(), "length": pa.int64()})
_BLOCK_PLAN_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "spans": pa.list_(pa.list_(pa.int64())),
        "block": _BLOCK_ARROW_TYPE,
    }
)
_BLOCK_CONTENT_SCHEMA = pa.schema(
    {"file_name": pa.string(), "content": pa.binary(), "block": _BLOCK_ARROW_TYPE}
)

# A quote opens a quoted cell only at the start of a cell, and a newline ends a record only outside a quoted cell.
_QUOTED_CELL_PATTERN = re.compile(rb'(?<![^,\n])"(?:[^"]++|"")*+"')
_RECORD_PATTERN = re.compile(
    rb'(?:[^"\n]++|%s|(?<=[^,\n])")*+\n' % _QUOTED_CELL_PATTERN.pattern
)

_ROWS_PER_BATCH = 1_000


def list_files(
    spark: SparkSession, directory: str, *, recursive: bool = False
) -> DataFrame:
    """List the relative `file_name` and `length` of all files, even hidden or empty. A missing directory has none."""
    list_batches = partial(
        _list_file_batches, qualify_path(spark, directory), recursive
    )
    return spark.range(1, numPartitions=1).mapInArrow(
        list_batches, from_arrow_schema(_FILE_LIST_SCHEMA)
    )


def read_blocks(files_df: DataFrame, directory: str) -> DataFrame:
    """Read the listed files into rows of `file_name`, `content` and `block`. `block` is null for small files."""
    spark = files_df.sparkSession
    location = qualify_path(spark, directory)
    num_partitions = task_count(spark)
    block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))
    return (
        files_df.repartition(num_partitions, "file_name")
        .mapInArrow(
            partial(_plan_blocks, location, block_bytes),
            from_arrow_schema(_BLOCK_PLAN_SCHEMA),
        )
        .repartition(num_partitions, "file_name", "block.number")
        .mapInArrow(partial(_load, location), from_arrow_schema(_BLOCK_CONTENT_SCHEMA))
        .selectExpr(
            "file_name", "make_valid_utf8(CAST(content AS string)) AS content", "block"
        )
    )


def _list_file_batches(
    location: str, recursive: bool, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_filesystem(location)
    entries = filesystem.get_file_info(
        arrow_fs.FileSelector(root, allow_not_found=True, recursive=recursive)
    )
    prefix_len = len(root.rstrip("/")) + 1
    files = (
        {"file_name": entry.path[prefix_len:], "length": entry.size}
        for entry in entries
        if entry.is_file
    )
    return _to_record_batches(files, _FILE_LIST_SCHEMA)


def _plan_blocks(
    location: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_filesystem(location)

    def split_file(file_name: str, length: int) -> list[dict]:
        if length <= block_bytes:
            return [{"file_name": file_name, "spans": [(0, length)]}]
        with filesystem.open_input_file(f"{root}/{file_name}") as file:
            return [
                block | {"file_name": file_name}
                for block in _find_blocks(file, block_bytes)
            ]

    return _to_record_batches(
        (
            block
            for batch in batches
            for file in batch.to_pylist()
            for block in split_file(**file)
        ),
        _BLOCK_PLAN_SCHEMA,
    )


def _find_blocks(file: pa.NativeFile, block_bytes: int) -> Iterator[dict]:
    """Split a file at record boundaries. Each block lists the byte `spans` of the header and of its own records."""
    hasher, file_size = hashlib.sha256(), file.size()
    block_starts: list[tuple[int, int]] = []
    record_count = 0
    header_commas = None
    malformed = False
    for record, end in _iter_records(file, block_bytes, hasher):
        if record is None:
            malformed = True
        elif header_commas is None:
            header_commas = _QUOTED_CELL_PATTERN.sub(b"", record).count(b",")
            block_starts.append((end, 0))
        else:
            record_count += 1
            malformed |= (
                record.count(b",") > header_commas
                and _QUOTED_CELL_PATTERN.sub(b"", record).count(b",") > header_commas
            )
            if block_starts[-1][0] + block_bytes <= end < file_size:
                block_starts.append((end, record_count))

    file_metadata = {
        "file_records": record_count,
        "malformed": malformed,
        "digest": hasher.hexdigest(),
    }
    if malformed or not block_starts:
        yield {"spans": [], "block": file_metadata | {"number": 0}}
        return
    for index, ((start, records_before), (end, _)) in enumerate(
        itertools.pairwise([*block_starts, (file_size, record_count)])
    ):
        block = file_metadata | {"number": index, "records_before": records_before}
        yield {"spans": [(0, block_starts[0][0]), (start, end)], "block": block}


def _iter_records(
    file: pa.NativeFile, read_bytes: int, hasher: hashlib._Hash
) -> Iterator[tuple[bytes | None, int]]:
    """Yield each non-blank record (None for an unclosed quote) and its end offset, feeding every byte to `hasher`."""
    hasher.update(head := file.read(len(codecs.BOM_UTF8)))
    buffer = head.removeprefix(codecs.BOM_UTF8)
    chunk = True
    offset = len(head) - len(buffer)
    file_size = file.size()
    while chunk:
        hasher.update(chunk := file.read(max(read_bytes, len(buffer))))
        buffer, position = buffer + (chunk or b"\r\n"), 0
        while match := _RECORD_PATTERN.match(buffer, position):
            position = match.end()
            if match[0] not in (b"\n", b"\r\n"):
                yield match[0], min(offset + position, file_size)
        buffer = buffer[position:]
        offset = offset + position
    if buffer:
        yield None, file_size


def _load(location: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_filesystem(location)
    rows, buffered_bytes = [], 0
    for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{root}/{row['file_name']}") as file:
            row["content"] = b"".join(
                file.read_at(end - start, start) for start, end in row["spans"]
            )
        rows.append(row)
        buffered_bytes += len(row["content"])
        if buffered_bytes >= DEFAULT_BLOCK_BYTES or len(rows) == _ROWS_PER_BATCH:
            yield from _to_record_batches(rows, _BLOCK_CONTENT_SCHEMA)
            rows, buffered_bytes = [], 0
    yield from _to_record_batches(rows, _BLOCK_CONTENT_SCHEMA)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
