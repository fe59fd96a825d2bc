"""Monitoring the frame export: daily rates, homes, nulls, incremental cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.functions.dates import hours, micros_between, utc_date
from lattix.plans.common import deduplicated_frames
from lattix.schema import FEATURES, FRAMES
from lattix.session import output_dir, persist
from lattix.sources import tables
from lattix.sources.versioned import latest, write_next


def daily_outcome_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day of slot_start: frames, valid, positives, rate, late arrivals."""
    f = deduplicated_frames(spark, sf_dir)
    valid = F.col("target").isin(0, 1)
    late = micros_between(F.col("loaded_at"), F.col("slot_start")) > F.lit(hours(1))
    out = f.groupBy(utc_date(F.col("slot_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.when(valid, 1).otherwise(0)).cast("long").alias("valid"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late"),
    )
    return out.select(
        "day", "frames", "valid", "positives",
        F.when(F.col("valid") > 0, F.col("positives") / F.col("valid").cast("double")).alias("rate"),
        "late",
    )


def home_error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per home: valid frames, positives and rate, with the home's attributes."""
    f = deduplicated_frames(spark, sf_dir).where(F.col("target").isin(0, 1))
    per_home = f.groupBy("home_id").agg(
        F.count(F.lit(1)).alias("frames"), F.sum("target").cast("long").alias("positives")
    )
    homes = tables.homes(spark, sf_dir).select("home_id", "region", "home_type", "plan")
    return per_home.join(homes, "home_id", "left").select(
        "home_id", "region", "home_type", "plan", "frames", "positives",
        (F.col("positives") / F.col("frames").cast("double")).alias("rate"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULL count and share, from one aggregation."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.when(F.col(f"`{c}`").isNull(), 1).otherwise(0)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("nulls")) for i, c in enumerate(cols)]
    )
    exp = counts.select(F.col("_rows").cast("long").alias("rows"), F.explode(entries).alias("e"))
    return exp.select(
        F.col("e.column_name").alias("column_name"),
        "rows",
        F.col("e.nulls").alias("nulls"),
        F.when(F.col("rows") > 0, F.col("e.nulls") / F.col("rows").cast("double")).alias("share"),
    )


def feature_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return null_profile(tables.frames(spark, sf_dir))


# --------------------------------------------------------------------------
# Incremental cells.

CELL_KEYS = FEATURES


def batch_cells(frames: DataFrame, batch_col: str) -> DataFrame:
    """Cells of valid rows per batch, with the latest loaded_at."""
    v = frames.where(F.col("target").isin(0, 1))
    return v.groupBy(F.col(batch_col).alias("batch"), *CELL_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("target").cast("long").alias("positives"),
        F.max("loaded_at").alias("last_loaded"),
    )


def merge_cells(spark: SparkSession, path: str, batches: DataFrame) -> int:
    """Upsert batches of cells into the persisted cell table.

    The table's rows are its cells and, with a ``batch`` and no counts, the
    batches merged so far.  Both are written as one version, so a merge that
    fails changes nothing and a repeated one is recognised.  Cells equal on all
    features (NULL-safe) add their counts; new cells are inserted.
    """
    current = latest(spark, path)
    incoming = batches
    if current is not None:
        merged_before = current.where(F.col("batch").isNotNull()).select("batch")
        incoming = batches.join(merged_before, "batch", "left_anti")
    recorded = incoming.select("batch").distinct()
    cells = incoming.drop("batch")
    if current is not None:
        recorded = recorded.unionByName(merged_before)
        cells = cells.unionByName(current.where(F.col("batch").isNull()).drop("batch"))
    cells = cells.groupBy(*CELL_KEYS).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("positives").cast("long").alias("positives"),
        F.max("last_loaded").alias("last_loaded"),
    )
    return write_next(cells.unionByName(recorded, allowMissingColumns=True), path)


def merged_cells(spark: SparkSession, path: str) -> DataFrame | None:
    """The persisted cells: features, rows, positives and last_loaded."""
    table = latest(spark, path)
    return None if table is None else table.where(F.col("batch").isNull()).select(*CELL_KEYS, "rows", "positives", "last_loaded")


def incremental_cells_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily batches (by loaded_at date) merged in date order into a persisted cell table.

    All days' cells come from one pass over the frames.
    """
    path = output_dir(spark, "incremental_cells", sf_dir)
    frames = tables.frames(spark, sf_dir).withColumn("_day", utc_date(F.col("loaded_at")))
    cells = persist(batch_cells(frames, "_day"))
    days = sorted(r[0] for r in cells.select("batch").distinct().collect())
    for day in days:
        merge_cells(spark, path, cells.where(F.col("batch") == F.lit(day)))
    table = merged_cells(spark, path)
    return cells.select(*CELL_KEYS, "rows", "positives", "last_loaded") if table is None else table


# Reference SQL (DuckDB) for the jobs above.

DAILY_OUTCOME_RATES_SQL = """
WITH f AS (SELECT DISTINCT ON (id) * FROM room_frames)
SELECT CAST(timezone('UTC', slot_start) AS DATE) AS day, count(*) AS frames,
       count(*) FILTER (WHERE target IN (0, 1)) AS valid,
       count(*) FILTER (WHERE target = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE target IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE target = 1) / count(*) FILTER (WHERE target IN (0, 1)) END AS rate,
       count(*) FILTER (WHERE loaded_at > slot_start + INTERVAL 1 HOUR) AS late
FROM f GROUP BY 1
"""

HOME_ERROR_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT ON (id) * FROM room_frames WHERE target IN (0, 1)),
h AS (SELECT home_id, count(*) AS frames, sum(target) AS positives FROM f GROUP BY home_id)
SELECT h.home_id, homes.region, homes.home_type, homes.plan, frames, positives,
       positives / frames AS rate
FROM h LEFT JOIN homes USING (home_id)
"""

FEATURE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) - count({f.name}) AS nulls, "
    f"(count(*) - count({f.name})) / count(*) AS share FROM room_frames"
    for f in FRAMES.fields
)
