"""Parquet tables with exactly-once writes, keyed by batch ID.

Each batch is written to its own directory and becomes visible once the write commits. Batches
replayed after a restart are therefore skipped, and partial writes are never read.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeferry import tuning
from lakeferry.storage import Folder, ManagedFolder, write_table


@dataclass(frozen=True)
class AppendedTable:
    """A table that appends each batch. Batches must arrive in increasing ID order."""

    folder: Folder
    _written: deque[int] = field(default_factory=deque, init=False, repr=False)

    def has(self, batch_id: int) -> bool:
        return self._batch(batch_id).is_committed()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the batch. If already committed, read it without evaluating `df`."""
        if self.has(batch_id):
            return self.read(df.schema, [batch_id])
        self._written.append(batch_id)
        return write_table(df, self._batch(batch_id).path, replace=True)

    def remove_own_before(self, batch_id: int) -> None:
        """Delete batches older than `batch_id` that were written by this instance."""
        while self._written and self._written[0] < batch_id:
            ManagedFolder(
                self.folder.spark, self._batch(self._written.popleft()).path
            ).remove()

    def batch_ids(self) -> list[int]:
        names = [
            name
            for name in self.folder.child_names()
            if re.fullmatch(r"batch-\d+", name)
        ]
        if names and not self.folder.child(names[-1]).is_committed():
            names.pop()
        return [int(name.removeprefix("batch-")) for name in names]

    def read(
        self, schema: StructType | str | None = None, batch_ids: list[int] | None = None
    ) -> DataFrame:
        """Read `batch_ids`, or all batches by default. Pass `schema` to skip schema inference."""
        ids = self.batch_ids() if batch_ids is None else batch_ids
        return _read(self.folder, [self._batch(batch_id) for batch_id in ids], schema)

    def _batch(self, batch_id: int) -> Folder:
        return self.folder.child(f"batch-{batch_id:010d}")


@dataclass(frozen=True)
class _Segment:
    folder: Folder
    first_batch: int
    last_batch: int


@dataclass(frozen=True)
class MergedTable:
    """A table that upserts each batch, keeping one row per key.

    Rewriting a large table for every batch would soon dominate processing time. Instead, the table
    is stored as a few segments, each covering consecutive batches and larger than all newer ones
    combined. A write compacts only the small segments; the rest are merged on read.

    Attributes:
        fold: Reduces rows to one per key, preserving the schema. Applying it to any subsets of the
            rows first must not change the result.
        grace_batches: Number of batches to retain a superseded segment so readers can finish.
            An instance deletes only the segments it wrote.
    """

    folder: Folder
    fold: Callable[[DataFrame], DataFrame]
    grace_batches: int = 600
    _written: set[str] = field(default_factory=set, init=False, repr=False)
    _replaced: deque[tuple[int, ManagedFolder]] = field(
        default_factory=deque, init=False, repr=False
    )

    def has(self, batch_id: int) -> bool:
        return any(segment.last_batch >= batch_id for segment in self._live_segments())

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the batch, unless it or a later batch is already committed."""
        live_segments = self._live_segments()
        if live_segments and live_segments[0].last_batch >= batch_id:
            return
        to_compact = self._worth_rewriting(live_segments)
        first_batch = to_compact[-1].first_batch if to_compact else batch_id
        if to_compact:
            existing_df = _read(
                self.folder, [segment.folder for segment in to_compact], changes.schema
            )
            changes = changes.unionByName(existing_df)
        target = self.folder.child(f"segment-{first_batch:010d}-{batch_id:010d}")
        write_table(self.fold(changes), target.path, replace=True)
        self._written.add(target.path)
        self._retire(to_compact, batch_id)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table as of its latest batch. Pass `schema` to skip schema inference."""
        live_segments = self._live_segments()
        df = _read(self.folder, [segment.folder for segment in live_segments], schema)
        return df if len(live_segments) == 1 else self.fold(df)

    def last_batch_id(self) -> int | None:
        return next((segment.last_batch for segment in self._live_segments()), None)

    def superseded_paths(self) -> list[str]:
        """Return paths of superseded segments not yet deleted, including those of earlier runs."""
        live_segments = self._live_segments()
        older_segments = [
            s
            for s in self._segments()
            if live_segments and s.last_batch < live_segments[0].last_batch
        ]
        return [
            segment.folder.path
            for segment in older_segments
            if segment not in live_segments
        ]

    def _retire(self, compacted: list[_Segment], batch_id: int) -> None:
        for path in self._written & {segment.folder.path for segment in compacted}:
            self._written.remove(path)
            self._replaced.append((batch_id, ManagedFolder(self.folder.spark, path)))
        while self._replaced and self._replaced[0][0] + self.grace_batches <= batch_id:
            self._replaced.popleft()[1].remove()

    def _segments(self) -> list[_Segment]:
        matches = (
            re.fullmatch(r"segment-(\d+)-(\d+)", name)
            for name in self.folder.child_names()
        )
        segments = [
            _Segment(self.folder.child(m[0]), int(m[1]), int(m[2]))
            for m in matches
            if m
        ]
        return sorted(segments, key=lambda segment: segment.last_batch, reverse=True)

    def _live_segments(self) -> list[_Segment]:
        """Return the committed segments that cover each batch exactly once, newest first."""
        live_segments, min_covered_batch = [], math.inf
        for segment in self._segments():
            if segment.last_batch < min_covered_batch and segment.folder.is_committed():
                live_segments.append(segment)
                min_covered_batch = segment.first_batch
        return live_segments

    def _worth_rewriting(self, live_segments: list[_Segment]) -> list[_Segment]:
        """Select the segments to compact, newest first.

        The selection ends at the oldest segment that is within the rewrite threshold or no larger
        than all newer segments combined.
        """
        threshold_bytes = tuning.REWRITE_BYTES.get(self.folder.spark)
        n_to_compact, newer_bytes = 0, 0
        for count, segment in enumerate(live_segments, start=1):
            size = segment.folder.size_in_bytes()
            if size <= max(threshold_bytes, newer_bytes):
                n_to_compact = count
            newer_bytes += size
        return live_segments[:n_to_compact]


@dataclass(frozen=True)
class CompactedTable(MergedTable):
    """A `MergedTable` that keeps all rows: `fold` only controls the layout within a segment.

    Batches are appended until there are `max_segments` segments, then compacted to keep reads fast.
    """

    max_segments: int = 16

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return _read(
            self.folder, [segment.folder for segment in self._live_segments()], schema
        )

    def _worth_rewriting(self, live_segments: list[_Segment]) -> list[_Segment]:
        return (
            super()._worth_rewriting(live_segments)
            if len(live_segments) >= self.max_segments
            else []
        )


def _read(
    table_dir: Folder, data_dirs: list[Folder], schema: StructType | str | None
) -> DataFrame:
    if not data_dirs:
        raise FileNotFoundError(f"No batch has been stored in {table_dir.path} yet.")
    reader = (
        table_dir.spark.read if schema is None else table_dir.spark.read.schema(schema)
    )
    return reader.parquet(*(data_dir.path for data_dir in data_dirs))
