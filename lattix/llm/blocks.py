"""Comparing the members of groups pair by pair, in cells of bounded size.

A group of more than ``limit`` members is cut into blocks, and each pair of
blocks makes a cell, so that no task holds a whole large group and every pair
of members meets in exactly one cell.  What leaves a cell are sums and one link
for each member, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs compared at a time.
PAIRS = 1 << 18
_CELL = ["_key", "_i", "_j"]


def cells(members: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Members of groups of two or more, dealt out to cells and sorted by them.

    Adds ``_key``, ``_i``, ``_j`` (the cell) and ``_side``: a cell with _i = _j
    compares all its members with each other, any other those of side 0 with
    those of side 1.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / limit).cast("int")
    own = F.pmod(F.xxhash64(F.col(member), F.lit(7)), blocks).cast("int")
    dealt = members.join(sizes, key).withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    dealt = dealt.withColumns(
        {
            "_key": F.col(key),
            "_i": F.least("_own", "_other"),
            "_j": F.greatest("_own", "_other"),
            "_side": (F.col("_own") > F.col("_other")).cast("int"),
        }
    ).drop("_n", "_own", "_other")
    return dealt.repartition(*_CELL).sortWithinPartitions(*_CELL, "_side")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows again, in tables that never end inside a cell."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in _CELL]
        new = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        begins = [0, *new] if tuple(k[0] for k in keys) != last else [*new]
        if len(begins):
            kept.append(batch.slice(0, begins[-1]))
            if table := pa.Table.from_batches(kept):
                yield table.combine_chunks()
            kept = []
        kept.append(batch.slice(begins[-1] if len(begins) else 0))
        last = tuple(k[-1] for k in keys)
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()
    pa.default_memory_pool().release_unused()


def bounds(table: pa.Table) -> np.ndarray:
    """Where each cell of a table begins, and the table's end."""
    keys = [table.column(c).to_numpy() for c in _CELL]
    new = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])


def pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs that the table's cells compare, PAIRS or so at a time."""
    cuts, rows = bounds(table), np.arange(table.num_rows)
    end = np.repeat(cuts[1:], np.diff(cuts))
    side = table.column("_side").to_numpy()
    within = table.column("_i").to_numpy() == table.column("_j").to_numpy()
    ones = np.concatenate([[0], np.cumsum(side)])
    begin = np.where(within, rows + 1, np.where(side == 0, end - (ones[end] - ones[rows]), end))
    counts = end - begin
    part = (np.cumsum(counts) - counts) // PAIRS
    steps = [0, *(np.flatnonzero(np.diff(part)) + 1), len(rows)]
    for a, b in zip(steps, steps[1:]):
        n = counts[a:b]
        left = np.repeat(rows[a:b], n)
        right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n - begin[a:b], n)
        yield left, right


def join(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``label`` (for each row the first one that it reaches) after more links."""
    open_ = label[left] != label[right]
    left, right = left[open_], right[open_]
    while len(left):
        a, b = label[left], label[right]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]
        open_ = label[left] != label[right]
        left, right = left[open_], right[open_]
    return label


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that it reaches over the given links."""
    return join(np.arange(n), left, right)
