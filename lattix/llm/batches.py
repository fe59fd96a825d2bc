"""Arrow batches cut to a size in bytes, so that long texts never pile up in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that a task works on at once; a longer single text is a batch of its own.
BATCH_BYTES = 8 << 20


def text_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Texts as one array with 64-bit offsets, nulls read as empty texts."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(pa.large_string()).fill_null("")


def by_bytes(batch: pa.RecordBatch, columns: list[str], limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``columns`` hold about ``limit`` bytes each, in order."""
    if not batch.num_rows:
        return
    sizes = np.zeros(batch.num_rows, np.int64)
    for name in columns:
        lengths = pa.compute.binary_length(batch.column(name)).fill_null(0)
        sizes += lengths.to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
    # Workers wait for their next task with what they hold now.
    pa.default_memory_pool().release_unused()
