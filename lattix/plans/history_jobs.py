"""Outcomes and error rates as they were at a time: labels known by then, and when rates shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.functions.dates import days, utc_hour_start
from lattix.operators.cells import feature_cells
from lattix.operators.frequent import matching_patterns
from lattix.plans.common import deduplicated_frames
from lattix.plans.ingest_jobs import CURRENT_LABELS_SQL
from lattix.schema import FEATURES
from lattix.session import persist
from lattix.sources import tables

KNOWN_AFTER_DAYS = 14
#: A frame with more than one of so many revisions is joined by a broadcast; there can be no more such frames.
HOT_SHARE = 1000
#: Bits that a further period costs, and the difference up to which costs are equal.
PERIOD_BITS, TOLERANCE = 10.0, 5e-7

OUTCOMES_AS_KNOWN_SQL = f"""
WITH f AS (SELECT DISTINCT ON (id) id, pred, loaded_at + INTERVAL 336 HOUR AS known_until FROM room_frames),
k AS (SELECT f.id, any_value(f.pred) AS pred, any_value(known_until) AS known_until,
             arg_max(label_id, (labeled_at, label_id)) AS label_id, arg_max_null(l.occupied, (labeled_at, label_id)) AS occupied
      FROM f JOIN presence_labels l ON l.frame_id = f.id AND l.labeled_at <= f.known_until GROUP BY f.id)
SELECT k.id, k.known_until, k.label_id, k.occupied, CAST(k.pred = 0 AND k.occupied = 1 AS INTEGER) AS fn,
       k.occupied IS DISTINCT FROM c.occupied AS revised
FROM k JOIN ({CURRENT_LABELS_SQL}) c ON c.frame_id = k.id
WHERE k.pred IN (0, 1) AND k.occupied IN (0, 1)
"""


def revisions_of(frames: DataFrame, labels: DataFrame) -> DataFrame:
    """Every revision beside its frame (``id``), also where a few frames have very many."""
    many = labels.groupBy("frame_id").count().where(F.col("count") > labels.count() / HOT_SHARE).select("frame_id")
    hot = persist(frames.join(F.broadcast(many), F.col("id") == F.col("frame_id")).drop("frame_id"))
    few = labels.join(F.broadcast(many), "frame_id", "left_anti")
    on = F.col("id") == F.col("frame_id")
    return labels.join(F.broadcast(hot), on).unionByName(few.join(frames, on))


def outcomes_as_known(spark: SparkSession, sf_dir: str, after_days: int = KNOWN_AFTER_DAYS) -> DataFrame:
    """The false-negative outcome of each frame by the labels known some days after it was loaded.

    Revisions are reduced to the latest known and the latest of all before they are shuffled.
    """
    until = F.timestamp_micros(F.unix_micros("loaded_at") + F.lit(days(after_days))).alias("known_until")
    frames = deduplicated_frames(spark, sf_dir).where(F.col("pred").isin(0, 1)).select("id", "pred", until)
    revision = F.struct("labeled_at", "label_id", "occupied")
    latest = revisions_of(frames, tables.labels(spark, sf_dir)).groupBy("id", "pred", "known_until").agg(
        F.max(F.when(F.col("labeled_at") <= F.col("known_until"), revision)).alias("known"), F.max(revision).alias("now")
    )
    occupied = F.col("known.occupied")
    return latest.where(occupied.isin(0, 1)).select(
        "id",
        "known_until",
        "known.label_id",
        "known.occupied",
        ((F.col("pred") == 0) & (occupied == 1)).cast("int").alias("fn"),
        (~occupied.eqNullSafe(F.col("now.occupied"))).alias("revised"),
    )


def periods(rows: np.ndarray, positives: np.ndarray) -> list[int]:
    """Where the periods of the cheapest division of a series begin.

    A period costs 10 bits and the entropy of its outcomes.  Among equally cheap
    divisions that with fewer periods is taken, then that whose first different
    period begins earlier.  A beginning that has fallen behind by more than a period's
    cost is not looked at again, so long series take little more than linear time.
    """
    size = len(rows)
    n, k = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (rows, positives))
    cost, count, following = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    ends = np.array([size])
    for at in range(size - 1, -1, -1):
        total, ones = n[ends] - n[at], k[ends] - k[at]
        bits = np.zeros(len(ends))
        for part in (ones, total - ones):
            some = part > 0
            bits[some] -= part[some] * np.log2(part[some] / total[some])
        whole = bits + PERIOD_BITS + cost[ends]
        tied = np.flatnonzero(whole <= whole.min() + TOLERANCE)
        chosen = tied[np.lexsort((ends[tied], count[ends[tied]]))[0]]
        cost[at], count[at], following[at] = whole[chosen], count[ends[chosen]] + 1, ends[chosen]
        ends = np.append(ends[whole - PERIOD_BITS <= whole.min() + TOLERANCE], at)
    starts, at = [], 0
    while at < size:
        starts.append(at)
        at = following[at]
    return starts


def _periods_of(hours: pd.DataFrame) -> pd.DataFrame:
    """The periods of one pattern, from its rows by hour."""
    hours = hours.sort_values("hour")
    starts = periods(hours["rows"].to_numpy(), hours["positives"].to_numpy())
    n, k = (np.add.reduceat(hours[c].to_numpy(), starts) for c in ("rows", "positives"))
    return pd.DataFrame(
        {
            "book_id": hours["book_id"].iloc[0],
            "pattern_no": hours["pattern_no"].iloc[0],
            "period": np.arange(1, len(starts) + 1),
            "first_hour": hours["hour"].to_numpy()[starts],
            "last_hour": hours["hour"].to_numpy()[np.array([*starts[1:], len(hours)]) - 1],
            "support": n,
            "rate": k / n,
            "shift": pd.Series(k / n).diff(),
        }
    )


def error_rate_shifts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When the outcome rate of each saved pattern shifted, and by how much.

    Frames are counted by hour and pattern first, so one pattern's series grows
    with time alone.
    """
    frames = tables.frames(spark, sf_dir).withColumn("hour", utc_hour_start(F.col("slot_start")))
    cells = feature_cells(frames, FEATURES, keys=["hour"])
    books = tables.books(spark, sf_dir).select("book_id", "pattern_no", *FEATURES)
    hours = matching_patterns(cells, books, FEATURES).groupBy("pattern.book_id", "pattern.pattern_no", "hour").agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives")
    )
    hours = hours.withColumn("hour", F.unix_micros("hour"))
    found = hours.groupBy("book_id", "pattern_no").applyInPandas(
        _periods_of,
        "book_id int, pattern_no int, period int, first_hour bigint, last_hour bigint, support bigint, rate double, shift double",
    )
    times = {c: F.timestamp_micros(c) for c in ("first_hour", "last_hour")}
    # pandas has no NULL of its own for numbers.
    return found.withColumns(times).withColumn("shift", F.when(F.col("period") > 1, F.col("shift")))
