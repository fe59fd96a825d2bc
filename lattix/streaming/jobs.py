"""Structured Streaming jobs over arriving frames and label revisions.

Every job reads a file stream (the frame export's Parquet files, in the
order the source lists them), keeps its progress and state in a checkpoint
folder, and writes to a fault-tolerant sink: a Parquet file sink for row
streams, or a versioned table upserted per micro-batch for running
aggregates (replaying a batch writes the same values, so a restart neither
loses nor double-counts rows).  ``availableNow`` processes what has arrived
and stops, which is also how a scheduled incremental run would use them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.functions.dates import days, micros_between, utc_date, utc_hour_start
from lattix.functions.measures import row_loss
from lattix.operators.labels import as_current, combine, summarise
from lattix.operators.model import MATCHED, Q, RUN, estimate_by_run, feature_fields_of, load_books
from lattix.schema import FEATURES, FRAMES, LABELS
from lattix.session import output_dir, stream_source, table_path
from lattix.sources import tables
from lattix.sources.versioned import latest, write_next

LATE_AFTER_DAYS = 2

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def frame_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FRAMES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source(spark, path))


def on_time(df: DataFrame) -> DataFrame:
    """Valid rows that arrived at most two days after their slot."""
    late = micros_between(F.col("loaded_at"), F.col("slot_start")) > F.lit(days(LATE_AFTER_DAYS))
    return df.where(F.col("target").isin(0, 1) & ~late)


def _null_safe_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]):
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def upsert_latest(spark: SparkSession, path: str, changed: DataFrame, keys: Sequence[str]) -> None:
    """Replace the rows of ``keys`` that ``changed`` carries; keep all others."""
    current = latest(spark, path)
    if current is None:
        write_next(changed, path)
        return
    cur = current.alias("c")
    new = changed.alias("n")
    kept = cur.join(new, _null_safe_keys(cur, new, keys), "left_anti")
    write_next(kept.unionByName(changed), path)


def run_to_end(stream: DataFrame, checkpoint: str, sink: str | None = None,
               batch_fn=None, mode: str = "append") -> None:
    """Process everything available, then stop.

    State that grows with the stream, such as the ids seen, is kept in RocksDB:
    on the executors' disks and in the checkpoint, not in their memory.
    """
    stream.sparkSession.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True)
    if batch_fn is not None:
        q = w.foreachBatch(batch_fn).start()
    else:
        q = w.format("parquet").option("path", sink).start()
    q.awaitTermination()


# --------------------------------------------------------------------------
# Feature cells.


def cell_stream(frames: DataFrame) -> DataFrame:
    """Running cells of valid, on-time rows (every delivered copy counts)."""
    return on_time(frames).groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("positives")
    )


def run_cell_stream(spark: SparkSession, source: str, base: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the cell stream from ``source``; return the cell table."""
    table = f"{base}/cells"

    def emit(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, table, batch, FEATURES)

    run_to_end(cell_stream(frame_stream(spark, source, max_files)), f"{base}/checkpoint",
               batch_fn=emit, mode="update")
    out = latest(spark, table)
    return out.select(*FEATURES, "rows", "positives") if out is not None else out


def stream_feature_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cells maintained continuously from the frame stream, late rows ignored."""
    return run_cell_stream(spark, table_path(sf_dir, "room_frames"), output_dir(spark, "stream_cells", sf_dir))


# --------------------------------------------------------------------------
# Scoring and monitoring with a saved table.


def _book_model(spark: SparkSession, sf_dir: str, book_id: int):
    books = tables.books(spark, sf_dir).where(F.col("book_id") == book_id)
    model = load_books(books, FEATURES)
    return {0: next(iter(model.values()))}


def scored_stream(frames: DataFrame, model, fields) -> DataFrame:
    est = estimate_by_run(frames.withColumn(RUN, F.lit(0)), model, fields)
    return est.drop(RUN)


def stream_score_frames(spark: SparkSession, sf_dir: str, book_id: int = 5) -> DataFrame:
    """Every arriving frame with its matched-pattern count and estimate."""
    fields = feature_fields_of(tables.frames(spark, sf_dir), FEATURES)
    model = _book_model(spark, sf_dir, book_id)
    base = output_dir(spark, "stream_score", sf_dir)
    src = frame_stream(spark, table_path(sf_dir, "room_frames"))
    out = scored_stream(src, model, fields).select(
        "id", "slot_start", F.size(F.col(MATCHED)).cast("int").alias("matched"), F.col(Q).alias("q")
    )
    run_to_end(out, f"{base}/checkpoint", sink=f"{base}/scores")
    return spark.read.schema(out.schema).parquet(f"{base}/scores")


def hourly_stream(frames: DataFrame, model, fields) -> DataFrame:
    """Hourly windows of on-time valid rows under a saved table.

    Lateness is a property of each row, so rows may arrive in any order and
    there is no watermark; the state is one row per hour.
    """
    est = scored_stream(on_time(frames), model, fields).withColumn(
        "loss", row_loss(F.col("target").cast("double"), F.col(Q))
    )
    return (
        est.groupBy(F.window("slot_start", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("target").cast("long").alias("positives"),
            F.sum(F.col(Q)).alias("sum_q"),
            F.sum("loss").alias("kl"),
        )
        .select(F.col("window.start").alias("window_start"), "rows", "positives", "sum_q", "kl")
    )


def stream_hourly_divergence(spark: SparkSession, sf_dir: str, book_id: int = 5) -> DataFrame:
    """Per hour of slot_start: rows, positives, mean estimate and divergence."""
    fields = feature_fields_of(tables.frames(spark, sf_dir), FEATURES)
    model = _book_model(spark, sf_dir, book_id)
    base = output_dir(spark, "stream_hourly", sf_dir)
    table = f"{base}/hours"

    def emit(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, table, batch, ["window_start"])

    src = frame_stream(spark, table_path(sf_dir, "room_frames"))
    run_to_end(hourly_stream(src, model, fields), f"{base}/checkpoint", batch_fn=emit, mode="update")
    out = latest(spark, table)
    return out.select(
        "window_start", "rows", "positives",
        (F.col("sum_q") / F.col("rows").cast("double")).alias("mean_q"), "kl",
    )


# --------------------------------------------------------------------------
# De-duplication, labels, alerts.


def stream_dedupe_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each frame id emitted once, however late its copies arrive.

    The ids seen so far live in the query's state store (checkpointed), so
    the guarantee holds across restarts.
    """
    base = output_dir(spark, "stream_dedupe", sf_dir)
    src = frame_stream(spark, table_path(sf_dir, "room_frames")).dropDuplicates(["id"])
    run_to_end(src, f"{base}/checkpoint", sink=f"{base}/frames")
    return spark.read.schema(FRAMES).parquet(f"{base}/frames")


def run_label_stream(spark: SparkSession, source: str, base: str) -> DataFrame:
    table = f"{base}/current_labels"

    def emit(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        incoming = summarise(batch)
        current = latest(s, table)
        write_next(incoming if current is None else combine(current, incoming), table)

    src = spark.readStream.schema(LABELS).parquet(stream_source(spark, source))
    run_to_end(src, f"{base}/checkpoint", batch_fn=emit)
    return as_current(latest(spark, table))


def stream_label_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label revisions from a stream merged into the current-labels table per batch."""
    return run_label_stream(spark, table_path(sf_dir, "presence_labels"), output_dir(spark, "stream_labels", sf_dir))


MIN_FRAMES = 20
MIN_RATE = 0.3


def home_day_stream(frames: DataFrame) -> DataFrame:
    """Per home and UTC day: distinct on-time valid frames and positives.

    Rows and their copies may arrive in any order, so the ids seen stay in the
    state store, on disk (:func:`run_to_end`).
    """
    once = on_time(frames).dropDuplicates(["id"])
    return once.groupBy("home_id", F.window("slot_start", "1 day")).agg(
        F.count(F.lit(1)).alias("frames"), F.sum("target").cast("long").alias("positives")
    ).select("home_id", F.to_date(utc_hour_start(F.col("window.start"))).alias("_d"),
             F.col("window.start").alias("day_start"), "frames", "positives")


def stream_home_error_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Home-days with at least 20 distinct frames and a false-negative rate of 0.3 or more."""
    base = output_dir(spark, "stream_alerts", sf_dir)
    table = f"{base}/home_days"

    def emit(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, table, batch, ["home_id", "day_start"])

    src = frame_stream(spark, table_path(sf_dir, "room_frames"))
    run_to_end(home_day_stream(src), f"{base}/checkpoint", batch_fn=emit, mode="update")
    out = latest(spark, table)
    rate = F.col("positives") / F.col("frames").cast("double")
    return out.where((F.col("frames") >= MIN_FRAMES) & (rate >= MIN_RATE)).select(
        "home_id", utc_date(F.col("day_start")).alias("day"), "frames", "positives", rate.alias("rate")
    )


# Reference SQL (DuckDB) for the final results of the streams above.

_ON_TIME_SQL = """SELECT * FROM room_frames
WHERE target IN (0, 1) AND loaded_at <= slot_start + INTERVAL 2 DAY"""

STREAM_FEATURE_CELLS_SQL = f"""
SELECT room, mode, light, motion, door, firmware, count(*) AS rows, sum(target) AS positives
FROM ({_ON_TIME_SQL}) v GROUP BY room, mode, light, motion, door, firmware
"""

_BOOK5_MATCH = " AND ".join(f"(b.{f} IS NULL OR b.{f} = v.{f})" for f in FEATURES)

_BOOK5_ESTIMATES = f"""
SELECT v.rid, any_value(v.id) AS id, any_value(v.slot_start) AS slot_start, any_value(v.target) AS target,
       any_value(v.loaded_at) AS loaded_at, count(*) AS matched, 1.0 / (1.0 + pow(2.0, -sum(b.weight))) AS q
FROM (SELECT row_number() OVER () AS rid, * FROM room_frames) v
JOIN pattern_books b ON b.book_id = 5 AND {_BOOK5_MATCH}
GROUP BY v.rid
"""

STREAM_SCORE_FRAMES_SQL = f"""
SELECT id, slot_start, CAST(matched AS INTEGER) AS matched, q FROM ({_BOOK5_ESTIMATES}) e
"""

STREAM_DEDUPE_FRAMES_SQL = "SELECT DISTINCT ON (id) * FROM room_frames"

STREAM_HOURLY_DIVERGENCE_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, slot_start) AS window_start, count(*) AS rows, sum(target) AS positives,
       avg(q) AS mean_q,
       sum(CASE WHEN target = q THEN 0.0
                WHEN target = 1 THEN CASE WHEN q = 0 THEN 9.0 ELSE -log2(q) END
                ELSE CASE WHEN q = 1 THEN 9.0 ELSE -log2(1 - q) END END) AS kl
FROM ({_BOOK5_ESTIMATES}) e
WHERE target IN (0, 1) AND loaded_at <= slot_start + INTERVAL 2 DAY
GROUP BY 1
"""

STREAM_LABEL_UPSERT_SQL = """
SELECT frame_id, arg_max(label_id, (labeled_at, label_id)) AS label_id,
       arg_max_null(occupied, (labeled_at, label_id)) AS occupied,
       arg_max_null(source, (labeled_at, label_id)) AS source,
       max(labeled_at) AS labeled_at, count(DISTINCT label_id) AS revisions
FROM presence_labels GROUP BY frame_id
"""

STREAM_HOME_ERROR_ALERTS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (id) * FROM ({_ON_TIME_SQL}) v),
d AS (SELECT home_id, CAST(timezone('UTC', slot_start) AS DATE) AS day, count(*) AS frames,
             sum(target) AS positives FROM f GROUP BY 1, 2)
SELECT home_id, day, frames, positives, positives / frames AS rate FROM d
WHERE frames >= 20 AND positives / frames >= 0.3
"""
