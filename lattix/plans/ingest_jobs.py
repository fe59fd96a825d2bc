"""Loading, validating and labelling the frame export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattix.functions.dates import utc_date
from lattix.operators.labels import current_labels, merge_into
from lattix.plans.common import deduplicated_frames
from lattix.schema import FEATURES
from lattix.session import output_dir, persist
from lattix.sources import tables
from lattix.sources.sinks import snapshot
from lattix.sources.text import as_text, read_csv, write_csv
from lattix.sources.versioned import latest, write_next

KEYS = ["id", "home_id", "slot_start"]


def clean_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def rejection_reason() -> F.Column:
    """Why a frame row cannot be used; NULL for a valid row."""
    key_missing = F.col("id").isNull() | F.col("home_id").isNull() | F.col("slot_start").isNull()
    return (
        F.when(key_missing, F.lit("null_key"))
        .when(F.col("target").isNull(), F.lit("null_outcome"))
        .when(~F.col("target").isin(0, 1), F.lit("bad_outcome"))
    )


def split_frames(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with reason) of the frame export."""
    tagged = frames.withColumn("_reason", rejection_reason())
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).select(
        "id", "home_id", "target", F.col("_reason").alias("reason")
    )
    return valid, rejected


def ingest(spark: SparkSession, sf_dir: str, out: str) -> tuple[str, str]:
    """Write the clean frame table (one row per id) and the quarantine beside it."""
    frames = tables.frames(spark, sf_dir)
    valid, rejected = split_frames(frames)
    clean = valid.dropDuplicates(["id"])
    clean_dir, quarantine_dir = clean_path(out, "frames"), clean_path(out, "quarantine")
    clean.write.mode("overwrite").parquet(clean_dir)
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return clean_dir, quarantine_dir


def ingest_room_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean frame table: valid rows, one per id, every column as stored."""
    clean_dir, _ = ingest(spark, sf_dir, output_dir(spark, "ingest", sf_dir))
    return spark.read.parquet(clean_dir)


def quarantine_room_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rejected frame row with the first reason that applies."""
    _, quarantine_dir = ingest(spark, sf_dir, output_dir(spark, "ingest", sf_dir))
    return spark.read.parquet(quarantine_dir)


def read_frames_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The frame export as a header CSV would carry it: every column text."""
    return as_text(tables.frames(spark, sf_dir))


def firmware_version(firmware: F.Column) -> F.Column:
    """One spelling for texts that differ by case or by white space at either end."""
    return F.lower(F.regexp_replace(firmware, "(?U)^[\\s\u00a0]+|[\\s\u00a0]+$", ""))


def extend_codes(spark: SparkSession, path: str, seen: DataFrame) -> DataFrame:
    """The persisted dictionary (version, code) with new versions added.

    ``seen`` has each version and the ``day`` on which it was first loaded; new
    versions get the next free codes by day, then text.  Codes never change.
    """
    known = latest(spark, path)
    if known is not None:
        seen = seen.join(known, "version", "left_anti")
    highest = None if known is None else known.agg(F.max("code")).first()[0]
    first = 0 if highest is None else highest + 1
    # One row for each firmware version, few at any number of frames.
    number = F.row_number().over(Window.orderBy("day", "version")) - 1
    new = persist(seen.select("version", (number + first).cast("int").alias("code")))
    if known is not None and new.isEmpty():
        return known
    write_next(new if known is None else known.unionByName(new), path)
    return latest(spark, path)


def encode_frame_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid frames with whole-number features only, written as a header CSV and read back."""
    out = output_dir(spark, "coded_frames", sf_dir)
    frames = tables.frames(spark, sf_dir).where(F.col("target").isin(0, 1))
    frames = frames.withColumn("version", firmware_version(F.col("firmware")))
    seen = frames.where(F.col("version").isNotNull()).groupBy("version").agg(F.min(utc_date(F.col("loaded_at"))).alias("day"))
    codes = extend_codes(spark, clean_path(out, "firmware_codes"), seen)
    coded = frames.dropDuplicates(["id"]).join(codes, "version", "left").select(
        "id", *[F.col("code").alias(f) if f == "firmware" else F.col(f) for f in FEATURES], "target"
    )
    path = clean_path(out, "frames_csv")
    write_csv(coded, path)
    return read_csv(spark, path, coded.schema)


def parquet_snapshot(spark: SparkSession, sf_dir: str, name: str = "frames") -> DataFrame:
    """The frame export saved as a named snapshot and read back."""
    return snapshot(tables.frames(spark, sf_dir), output_dir(spark, "snapshots"), name)


def merge_presence_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current label per frame, merged into a persisted table."""
    path = clean_path(output_dir(spark, "labels", sf_dir), "current_labels")
    merge_into(spark, path, tables.labels(spark, sf_dir))
    return current_labels(spark, path)


def error_outcomes(frames: DataFrame, labels: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """fp/fn per frame from its prediction and its current label (both 0 or 1).

    ``carried`` names frame columns to keep, so that no later step joins the frames again.
    """
    lab = labels.where(F.col("occupied").isin(0, 1)).select(F.col("frame_id").alias("id"), "occupied")
    fr = frames.where(F.col("pred").isin(0, 1)).select("id", "pred", *carried)
    j = fr.join(lab, "id", "inner")
    return j.select(
        "id",
        "pred",
        "occupied",
        ((F.col("pred") == 1) & (F.col("occupied") == 0)).cast("int").alias("fp"),
        ((F.col("pred") == 0) & (F.col("occupied") == 1)).cast("int").alias("fn"),
        *carried,
    )


def _labels_now(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = clean_path(output_dir(spark, "labels", sf_dir), "current_labels")
    merge_into(spark, path, tables.labels(spark, sf_dir))
    return current_labels(spark, path)


def derive_error_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """False-positive and false-negative flags of labelled frames."""
    return error_outcomes(deduplicated_frames(spark, sf_dir), _labels_now(spark, sf_dir))


def explain_input(frames: DataFrame, labels: DataFrame, homes: DataFrame) -> DataFrame:
    """One row per labelled frame: features, home attributes, target = fn."""
    outcomes = error_outcomes(frames, labels, ["home_id", *FEATURES])
    h = homes.select("home_id", "region", "home_type")
    rows = outcomes.join(h, "home_id", "left")
    return rows.select("id", *FEATURES, "region", "home_type", F.col("fn").cast("int").alias("target"))


def prepare_explain_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The explain-ready table, written (replacing the previous one) and read back."""
    frames = deduplicated_frames(spark, sf_dir)
    rows = explain_input(frames, _labels_now(spark, sf_dir), tables.homes(spark, sf_dir))
    path = clean_path(output_dir(spark, "explain_input", sf_dir), "fn_input")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frames whose exported flag differs from the flag derived from their label."""
    frames = deduplicated_frames(spark, sf_dir)
    exported = frames.where(F.col("target").isin(0, 1))
    j = error_outcomes(exported, _labels_now(spark, sf_dir), ["target"])
    return j.where(F.col("target") != F.col("fn")).select("id", "target", "fn", "pred", "occupied")


# Reference SQL (DuckDB) for the jobs above.

QUARANTINE_SQL = """
SELECT id, home_id, target,
       CASE WHEN id IS NULL OR home_id IS NULL OR slot_start IS NULL THEN 'null_key'
            WHEN target IS NULL THEN 'null_outcome' ELSE 'bad_outcome' END AS reason
FROM room_frames
WHERE id IS NULL OR home_id IS NULL OR slot_start IS NULL OR target IS NULL OR target NOT IN (0, 1)
"""

CURRENT_LABELS_SQL = """
SELECT frame_id, arg_max(label_id, (labeled_at, label_id)) AS label_id,
       arg_max_null(occupied, (labeled_at, label_id)) AS occupied,
       arg_max_null(source, (labeled_at, label_id)) AS source,
       max(labeled_at) AS labeled_at, count(DISTINCT label_id) AS revisions
FROM presence_labels GROUP BY frame_id
"""

ERROR_OUTCOMES_SQL = f"""
WITH f AS (SELECT DISTINCT ON (id) * FROM room_frames),
c AS ({CURRENT_LABELS_SQL})
SELECT f.id, f.pred, c.occupied,
       CAST(f.pred = 1 AND c.occupied = 0 AS INTEGER) AS fp,
       CAST(f.pred = 0 AND c.occupied = 1 AS INTEGER) AS fn
FROM f JOIN c ON c.frame_id = f.id
WHERE f.pred IN (0, 1) AND c.occupied IN (0, 1)
"""

INGEST_SQL = """
SELECT DISTINCT ON (id) * FROM room_frames
WHERE id IS NOT NULL AND home_id IS NOT NULL AND slot_start IS NOT NULL AND target IN (0, 1)
"""

LABEL_DISAGREEMENT_SQL = f"""
WITH f AS (SELECT DISTINCT ON (id) id, target FROM room_frames WHERE target IN (0, 1)),
o AS ({ERROR_OUTCOMES_SQL})
SELECT f.id, f.target, o.fn, o.pred, o.occupied FROM f JOIN o USING (id) WHERE f.target <> o.fn
"""

PREPARE_EXPLAIN_INPUT_SQL = f"""
WITH f AS (SELECT DISTINCT ON (id) * FROM room_frames), o AS ({ERROR_OUTCOMES_SQL})
SELECT o.id, f.room, f.mode, f.light, f.motion, f.door, f.firmware, h.region, h.home_type, o.fn AS target
FROM o JOIN f USING (id) LEFT JOIN homes h ON h.home_id = f.home_id
"""
