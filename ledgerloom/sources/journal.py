"""Small Parquet checkpoints that tasks write while their job is running, so results survive an interruption."""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.sources.locations import resolve_arrow_filesystem

# Spark's readers skip names that begin with an underscore or a dot.
_STOP_MARKER = "_stopped"


class Journal:
    """Stores one file per wave of work and lane in an existing directory, given as a `qualify_path` location."""

    def __init__(self, location: str) -> None:
        self._filesystem, self._folder = resolve_arrow_filesystem(location)

    def stored(self, wave: int, lane: int) -> list[pa.RecordBatch] | None:
        """Return the batches checkpointed by an earlier task attempt, or None if there are none."""
        content = self._get(f"{wave}-{lane}.parquet")
        return content and pq.ParquetFile(pa.BufferReader(content)).read().to_batches()

    def store(self, wave: int, lane: int, batches: list[pa.RecordBatch]) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_batches(batches),
            buffer,
            use_dictionary=False,
            write_statistics=False,
        )
        self._put(f"{wave}-{lane}.parquet", buffer.getvalue())

    def stop(self, wave: int, reason: str) -> None:
        """Write a stop marker that tells the other tasks and the caller that the run ends at this wave."""
        self._put(_STOP_MARKER, json.dumps({"wave": wave, "reason": reason}).encode())

    def stopped(self) -> dict | None:
        """Return the `wave` and `reason` from the stop marker, or None if there is no marker."""
        marker = self._get(_STOP_MARKER)
        return marker and json.loads(marker)

    def _get(self, name: str) -> bytes | None:
        if not self._filesystem.get_file_info(path := f"{self._folder}/{name}").is_file:
            return None
        with self._filesystem.open_input_stream(path) as stream:
            return stream.read()

    def _put(self, name: str, content: bytes | pa.Buffer) -> None:
        temp_path = f"{self._folder}/.{uuid.uuid4().hex}.tmp"
        with self._filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        self._filesystem.move(temp_path, f"{self._folder}/{name}")
