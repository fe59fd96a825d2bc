"""Current occupancy labels: an order-insensitive, idempotent merge.

The persisted table keeps, per frame, the winning revision (latest
``labeled_at``, ties to the larger ``label_id``) and the set of revision ids
seen.  Merging takes the larger winner and the union of the sets, so
applying revisions in any order, in any batches, or twice gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.sources.versioned import latest, write_next

WINNER = "winner"


def _winner(prefix: str = "") -> F.Column:
    return F.struct(
        F.col(f"{prefix}labeled_at").alias("labeled_at"),
        F.col(f"{prefix}label_id").alias("label_id"),
        F.col(f"{prefix}occupied").alias("occupied"),
        F.col(f"{prefix}source").alias("source"),
    )


def summarise(revisions: DataFrame) -> DataFrame:
    """Per frame: winning revision and the set of revision ids (map-side combined)."""
    return revisions.groupBy("frame_id").agg(
        F.max(_winner()).alias(WINNER), F.collect_set("label_id").alias("label_ids")
    )


def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two summaries by frame_id."""
    c, b = current.alias("c"), batch.alias("b")
    j = c.join(b, F.col("c.frame_id") == F.col("b.frame_id"), "full_outer")
    return j.select(
        F.coalesce(F.col("c.frame_id"), F.col("b.frame_id")).alias("frame_id"),
        F.greatest(F.col(f"c.{WINNER}"), F.col(f"b.{WINNER}")).alias(WINNER),
        F.array_sort(
            F.array_union(
                F.coalesce(F.col("c.label_ids"), F.array().cast("array<bigint>")),
                F.coalesce(F.col("b.label_ids"), F.array().cast("array<bigint>")),
            )
        ).alias("label_ids"),
    )


def merge_into(spark: SparkSession, path: str, revisions: DataFrame) -> int:
    """Upsert a batch of revisions into the persisted current-labels table."""
    batch = summarise(revisions)
    current = latest(spark, path)
    merged = batch if current is None else combine(current, batch)
    return write_next(merged, path)


def as_current(summary: DataFrame) -> DataFrame:
    """The table's public form: one row per frame with its winning revision."""
    return summary.select(
        "frame_id",
        F.col(f"{WINNER}.label_id").alias("label_id"),
        F.col(f"{WINNER}.occupied").alias("occupied"),
        F.col(f"{WINNER}.source").alias("source"),
        F.col(f"{WINNER}.labeled_at").alias("labeled_at"),
        F.size("label_ids").cast("long").alias("revisions"),
    )


def current_labels(spark: SparkSession, path: str) -> DataFrame:
    summary = latest(spark, path)
    if summary is None:
        raise ValueError(f"no current-labels table at {path}")
    return as_current(summary)
