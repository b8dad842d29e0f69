"""Texts in pieces of bounded size for the Python side of an operator."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at a time; one longer text makes a slice of its own size.
SLICE_BYTES = 4 << 20


def return_memory() -> None:
    """Give unused memory back to the system.

    Spark goes on using a Python worker from stage to stage, and what an earlier one has freed would still count as the worker's.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, cut where the texts of ``column`` reach ``limit`` bytes."""
    return_memory()
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // limit)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)
