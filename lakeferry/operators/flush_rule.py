"""Python-side steps of `timed_batching`, each operating on Arrow batches of bounded blocks."""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FlushRule:
    """Limits a batch to `size` rows arriving less than `wait_micros` after its first row."""

    size: int
    wait_micros: int

    def cuts(
        self, timestamps: pa.Array, block_sizes: pa.Array, entry_offsets: pa.Array
    ) -> pa.Array:
        """Return each block's batch start offsets, followed by the end offset of its last batch."""
        results = []
        for block, size, entry_offset in zip(
            _iter_blocks(timestamps), block_sizes.to_pylist(), entry_offsets.to_pylist()
        ):
            boundaries = [entry_offset]
            while boundaries[-1] < size:
                boundaries.append(self._batch_end(block, boundaries[-1]))
            results.append(boundaries)
        return pa.array(results, pa.list_(pa.int32()))

    def handovers(self, timestamps: pa.Array, block_sizes: pa.Array) -> pa.Array:
        """Map each block's entry offsets to (next block's entry offset, batches started)."""
        results = []
        for block, size in zip(_iter_blocks(timestamps), block_sizes.to_pylist()):
            transitions = [(offset - size, 0) for offset in range(len(block) + 1)]
            for start in reversed(range(size)):
                next_offset, n_batches = transitions[self._batch_end(block, start)]
                transitions[start] = (next_offset, n_batches + 1)
            results.append(transitions[: self.size])
        return pa.array(results, pa.list_(pa.list_(pa.int32())))

    def _batch_end(self, timestamps: list[int], start: int) -> int:
        deadline = timestamps[start] + self.wait_micros
        return bisect_left(
            timestamps, deadline, start + 1, min(start + self.size, len(timestamps))
        )


def _iter_blocks(timestamps: pa.Array) -> Iterator[list[int]]:
    """Yield one block at a time as a Python list to avoid converting a whole Arrow batch."""
    values = timestamps.values.to_numpy()
    offsets = timestamps.offsets.to_numpy()
    return (values[start:end].tolist() for start, end in pairwise(offsets))


def chain_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate entry offsets and batch counts through blocks presorted by tenant and position."""
    current_tenant = None
    entry_offset = 0
    total_batches = 0
    for batch in batches:
        entry_offsets, batches_before = [], []
        for tenant, transitions in zip(
            batch["tenant_id"].to_pylist(), batch["handovers"]
        ):
            if tenant != current_tenant:
                current_tenant = tenant
                entry_offset = 0
                total_batches = 0
            entry_offset, n_batches = transitions[entry_offset].as_py()
            total_batches += n_batches
            entry_offsets.append(entry_offset)
            batches_before.append(total_batches)
        yield pa.record_batch(
            {
                "tenant_id": batch["tenant_id"],
                "start": batch["next_start"],
                "entry": pa.array(entry_offsets, pa.int64()),
                "batches_before": pa.array(batches_before, pa.int64()),
            }
        )
