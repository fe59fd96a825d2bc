"""End-to-end explanation jobs on the smart-home tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.functions.dates import utc_date
from lattix.functions.measures import cell_loss
from lattix.plans.common import deduplicated_frames
from lattix.plans.explain import explain, explain_cumulative
from lattix.plans.ingest_jobs import _labels_now, error_outcomes, explain_input
from lattix.plans.lattice_jobs import reading_edges
from lattix.plans.train import Settings
from lattix.schema import FEATURES, FRAMES, HOME_FEATURES, READINGS
from lattix.session import output_dir, table_path
from lattix.sources import tables
from lattix.sources.sinks import write_patterns_csv, write_patterns_parquet
from lattix.sources.tables import read_declared
from lattix.sources.text import read_csv

TABLE_COLUMNS = ["id", *FEATURES, "support", "observation", "multiplier", "gain", "kl"]


def run_explanation(
    spark: SparkSession,
    input_path: str,
    outcome: str = "target",
    rounds: int = 9,
    sample_size: int | None = 100,
    threshold: float = 1.0,
    seed: int = 0,
    out_dir: str | None = None,
    name: str | None = None,
    state_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Explain ``outcome`` of the frame export at ``input_path``; save and return (table, trace).

    The export is read with its declared schema; rows whose outcome is not
    0 or 1 are set aside.  The table is written as Parquet ``patterns_<name>``
    and one header CSV ordered by id (``name`` defaults to the outcome).
    """
    frames = read_declared(spark, input_path, FRAMES)
    settings = Settings(rounds=rounds, sample_size=sample_size, threshold=threshold, seed=seed)
    model = explain(frames, outcome, FEATURES, settings=settings, state_dir=state_dir)
    if out_dir is not None:
        model.save(out_dir, outcome if name is None else name)
    return model.patterns.select(*TABLE_COLUMNS), model.trace


def explain_false_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten-pattern explanation of the exported false-negative flag, saved."""
    table, _ = run_explanation(
        spark, table_path(sf_dir, "room_frames"), "target", out_dir=output_dir(spark, "explain_fn")
    )
    return table


def explanation_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total divergence after each pattern was added and the weights refitted."""
    _, trace = run_explanation(spark, table_path(sf_dir, "room_frames"), "target")
    return trace


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the model predicts occupancy: the prediction itself as the outcome."""
    frames = tables.frames(spark, sf_dir)
    model = explain(frames, "pred", FEATURES)
    model.save(output_dir(spark, "explain_pred"), "pred")
    return model.patterns.select(*TABLE_COLUMNS)


def explain_all_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explanation with every occurring pattern as a candidate in every round."""
    frames = tables.frames(spark, sf_dir)
    model = explain(frames, "target", FEATURES, settings=Settings(sample_size=None))
    return model.patterns.select(*TABLE_COLUMNS)


def _explain_by(spark: SparkSession, sf_dir: str, attribute: str) -> DataFrame:
    """A separate false-negative explanation per value of a home attribute (NULL is a group too)."""
    frames = tables.frames(spark, sf_dir)
    homes = tables.homes(spark, sf_dir).select("home_id", attribute)
    rows = frames.join(homes, "home_id", "left")
    model = explain(rows, "target", FEATURES, run_col=attribute)
    return model.patterns.select(attribute, *TABLE_COLUMNS)


def explain_per_home_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the model misses occupancy, for each type of home."""
    return _explain_by(spark, sf_dir, "home_type")


def explain_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the model misses occupancy, for each region."""
    return _explain_by(spark, sf_dir, "region")


READING_BINS = [f"{r}_bin" for r in READINGS]


def binned_readings(frames: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Readings as quantile codes 0..k (NULL stays NULL, lux error code -1 is -1)."""
    out = frames
    for r in READINGS:
        cuts = edges[r]
        code = F.lit(len(cuts))
        for i in reversed(range(len(cuts))):
            code = F.when(F.col(r) <= F.lit(cuts[i]), F.lit(i)).otherwise(code)
        expr = F.when(F.col(r).isNull(), F.lit(None))
        if r == "lux":
            expr = expr.when(F.col(r) == -1, F.lit(-1))
        out = out.withColumn(f"{r}_bin", expr.otherwise(code).cast("int"))
    return out


def frames_with_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The frames with their readings as quintile codes too.

    The edges come from one approximate-quantile pass over distinct frames
    (lux's -1 error code is excluded from its edges and kept as its own code).
    """
    frames = tables.frames(spark, sf_dir)
    dedup = frames.dropDuplicates(["id"]).withColumn(
        "lux", F.when(F.col("lux") != -1, F.col("lux"))
    )
    edges: dict[str, list[float]] = {r: [] for r in READINGS}
    for row in reading_edges(dedup).collect():
        edges[row["reading"]].append(row["edge"])
    return binned_readings(frames, {r: sorted(v) for r, v in edges.items()})


def explain_binned_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """False negatives explained over the six features plus binned raw readings."""
    feats = [*FEATURES, *READING_BINS]
    model = explain(frames_with_bins(spark, sf_dir), "target", feats)
    return model.patterns.select("id", *feats, "support", "observation", "multiplier", "gain", "kl")


HOLDOUT_START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def holdout_divergence(spark: SparkSession, sf_dir: str, split: dt.datetime = HOLDOUT_START) -> DataFrame:
    """Explain earlier frames; measure the table and its root on later frames."""
    frames = tables.frames(spark, sf_dir).where(F.col("target").isin(0, 1))
    cut = F.lit(int(split.timestamp() * 1_000_000))
    early = F.unix_micros(F.col("slot_start")) < cut
    model = explain(frames.where(early), "target", FEATURES)
    states = model.states[0]
    train_rows = int(states.patterns[0]["support"] or 0)
    root_obs = states.patterns[0]["observation"]
    last = max(p["id"] for p in states.patterns)
    train_kl = states.kl[last]
    test = frames.where(~early).groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("positives")
    )
    est = model.transform(test)
    r = root_obs if root_obs is not None else 0.0
    root_est = test.select(cell_loss(F.col("rows"), F.col("positives"), F.lit(float(r))).alias("root_loss"))
    test_kl = est.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.sum(cell_loss(F.col("rows"), F.col("positives"), F.col("q"))), F.lit(0.0)).alias("test_kl"),
    )
    root_kl = root_est.agg(F.coalesce(F.sum("root_loss"), F.lit(0.0)).alias("test_kl_root"))
    tk = test_kl.collect()[0]
    rk = root_kl.collect()[0]
    return spark.createDataFrame(
        [(train_rows, int(tk["test_rows"]), float(train_kl), float(tk["test_kl"]), float(rk["test_kl_root"]))],
        "train_rows bigint, test_rows bigint, train_kl double, test_kl double, test_kl_root double",
    )


def score_with_learned_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivered frame scored by the learned false-negative table."""
    frames = tables.frames(spark, sf_dir)
    model = explain(frames, "target", FEATURES)
    return model.transform(frames.select("id", *FEATURES)).select("id", "matched", "q")


def explain_labelled_false_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """From raw frames, labels and homes to a saved explanation of label-derived misses."""
    out = output_dir(spark, "explain_labelled_fn")
    frames = deduplicated_frames(spark, sf_dir)
    labels = _labels_now(spark, sf_dir)
    rows = explain_input(frames, labels, tables.homes(spark, sf_dir))
    rows.write.mode("overwrite").parquet(f"{out}/explain_input")
    ready = spark.read.parquet(f"{out}/explain_input")
    feats = [*FEATURES, *HOME_FEATURES]
    model = explain(ready, "target", feats)
    model.save(out, "fn")
    return model.patterns.select("id", *feats, "support", "observation", "multiplier", "gain", "kl")


def explain_false_positives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the model raises false positives, from outcomes derived from labels."""
    frames = deduplicated_frames(spark, sf_dir)
    rows = error_outcomes(frames, _labels_now(spark, sf_dir), FEATURES)
    model = explain(rows, "fp", FEATURES)
    model.save(output_dir(spark, "explain_fp"), "fp")
    return model.patterns.select(*TABLE_COLUMNS)


def daily_explanation_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each day's explanation over everything loaded so far, one dated partition per day."""
    frames = tables.frames(spark, sf_dir).withColumn("day", utc_date(F.col("loaded_at")))
    last_day = frames.agg(F.max("day")).collect()[0][0]
    model = explain_cumulative(frames, "day", "target", FEATURES, last_day=last_day)
    table = model.patterns.select("day", *TABLE_COLUMNS)
    path = f"{output_dir(spark, 'daily_refresh', sf_dir)}/tables"
    (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    return table


def resume_explanation_run(spark: SparkSession, sf_dir: str, stop_after: int = 4) -> DataFrame:
    """An explanation stopped after a round and resumed from its saved state."""
    state = f"{output_dir(spark, 'resume', sf_dir)}/state"
    frames = tables.frames(spark, sf_dir)
    explain(frames, "target", FEATURES, state_dir=state, stop_after_round=stop_after)
    model = explain(frames, "target", FEATURES, state_dir=state)
    return model.patterns.select(*TABLE_COLUMNS)


def save_explanation_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each saved book written as patterns_book<b> (Parquet and one CSV), read back."""
    out = output_dir(spark, "saved_books")
    books = tables.books(spark, sf_dir)
    ids = sorted(r[0] for r in books.select("book_id").distinct().collect())
    parts = []
    for b in ids:
        t = books.where(F.col("book_id") == b).select(
            F.col("pattern_no").alias("id"), *FEATURES, F.col("weight").alias("multiplier")
        )
        name = f"book{b}"
        write_patterns_parquet(t, out, name)
        write_patterns_csv(t, out, name)
        parts.append(spark.read.parquet(f"{out}/patterns_{name}").withColumn("book_id", F.lit(b)))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("book_id", "id", *FEATURES, "multiplier")


def explain_csv(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    outcome: str = "target",
    name: str | None = None,
    features: list[str] | None = None,
    settings: Settings | None = None,
    schema: T.StructType | None = None,
    id_col: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """From a header CSV of model errors to saved explanation tables.

    The file has the row's id, the outcome and any features; columns are bound
    by their header names, in any order.  Features are all other columns unless
    named.  With a ``schema`` its columns are read with their types; without
    one, types are taken from the values, such as whole numbers.  The table is written as Parquet ``patterns_<name>`` and one header CSV
    ordered by id.
    """
    frames = read_csv(spark, input_path, schema, infer=schema is None)
    if schema is None:
        features = features or [c for c in frames.columns if c not in (id_col, outcome)]
    model = explain(frames, outcome, features, id_col, settings=settings)
    model.save(out_dir, outcome if name is None else name)
    return model.patterns, model.trace
