"""Writing explanation tables and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_patterns_parquet(df: DataFrame, out_dir: str, name: str) -> str | None:
    """Save a table as Parquet ``patterns_<name>``, replacing an earlier one.

    An empty name writes nothing.
    """
    if not name:
        return None
    path = f"{out_dir.rstrip('/')}/patterns_{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_patterns_csv(df: DataFrame, out_dir: str, name: str, order_by: str = "id") -> str | None:
    """Save a table as one header CSV part ordered by ``order_by``, replacing.

    The table is small (one row per pattern), so a single partition is
    fine; ``coalesce(1)`` avoids a shuffle and the sort runs in that task.
    Empty strings are quoted so they stay distinct from NULL.
    """
    if not name:
        return None
    path = f"{out_dir.rstrip('/')}/patterns_{name}_csv"
    (
        df.coalesce(1)
        .sortWithinPartitions(order_by)
        .write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def snapshot(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the named Parquet snapshot and continue from the copy."""
    spark: SparkSession = df.sparkSession
    path = f"{base_dir.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
