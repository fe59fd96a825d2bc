"""Rows dealt out by ranges of an id, with bounds that the driver knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_below(column: str, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` lie below the id (0 for a null id)."""
    if not bounds:
        return F.lit(0)
    below = F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b < F.col(column))
    return F.size(below)


def range_bounds(df: DataFrame, column: str, parts: int) -> list[int]:
    """At most ``parts - 1`` ids that cut the rows into ranges of about equal counts."""
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    return sorted({int(b) for b in df.approxQuantile(column, shares, 0.2 / parts)})


def default_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
