"""An explanation that is mined again only when newer frames contradict it."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.functions.dates import utc_date
from lattix.functions.measures import np_pattern_loss
from lattix.operators.cells import feature_cells, valid_rows
from lattix.operators.fit import pattern_measures
from lattix.operators.model import RUN, estimate_by_run, feature_fields_of
from lattix.plans.explain import explain
from lattix.plans.train import Settings
from lattix.schema import FEATURES
from lattix.session import output_dir, persist
from lattix.sources import tables

#: Bits that a pattern may lose on newer frames before the explanation is mined again.
MOST_LOSS = 10.0
_CHECKS = "day date, loss double"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What earlier calls wrote below ``path``, or nothing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(schema).parquet(path) if exists else spark.createDataFrame([], schema)


def daily_losses(cells: DataFrame, patterns: list[dict], days: list[dt.date]) -> list[float]:
    """For each day the largest loss of any pattern over the cells of all days up to it."""
    scored = estimate_by_run(cells.withColumn(RUN, F.lit(0)), {0: patterns}, feature_fields_of(cells, FEATURES))
    # One row for each day and pattern.
    found = pattern_measures(scored.withColumn(RUN, F.col("day"))).collect()
    place, ids = {d: n for n, d in enumerate(days)}, {p["id"]: n for n, p in enumerate(patterns)}
    sums = np.zeros((len(days), len(patterns), 3))
    for r in found:
        sums[place[r[RUN]], ids[r.id]] = r.n, r.positives, r.sum_q
    n, k, q = np.moveaxis(sums.cumsum(0), 2, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np_pattern_loss(n, k / n, q / n).max(1).tolist()


def refresh(
    frames: DataFrame,
    folder: str,
    last_day: dt.date | None = None,
    most_loss: float = MOST_LOSS,
    settings: Settings | None = None,
) -> DataFrame:
    """Check the explanation on every day of loading up to ``last_day`` that was not checked before.

    The first day's frames are explained.  On each later day the current table's patterns are
    measured on the frames loaded since it was made; if one loses more than
    ``most_loss`` bits, everything loaded so far is explained anew.

    Each table is a partition of ``folder``/tables, named by its day; the largest
    losses are kept in ``folder``/checks.  A day counts as checked once its loss is
    written, after its table, so a call that failed is taken up where it stopped.
    """
    spark = frames.sparkSession
    frames = valid_rows(frames).withColumn("day", utc_date(F.col("loaded_at")))
    if last_day is not None:
        frames = frames.where(F.col("day") <= F.lit(last_day))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feature_fields_of(frames, FEATURES))
    schema = f"trigger_loss double, id int, {fields}, support bigint, observation double, multiplier double, gain double, kl double, day date"
    columns = ["day", "trigger_loss", "id", *FEATURES, "support", "observation", "multiplier", "gain", "kl"]
    cells = persist(feature_cells(frames, FEATURES, keys=["day"]))
    days = sorted(r.day for r in cells.select("day").distinct().collect())
    checked = _read(spark, f"{folder}/checks", _CHECKS).agg(F.max("day")).first()[0]
    made = _read(spark, f"{folder}/tables", schema).where(F.col("day") <= F.lit(checked)).agg(F.max("day")).first()[0] if checked else None
    while left := [d for d in days if checked is None or d > checked]:
        if made is None:
            losses, new = [None], left[0]
        else:
            table = spark.read.schema(schema).parquet(f"{folder}/tables").where(F.col("day") == F.lit(made))
            patterns = [{**r.asDict(), "w": r.multiplier} for r in table.collect()]
            since = [d for d in days if d > made]
            losses = daily_losses(cells.where(F.col("day") > F.lit(made)), patterns, since)[-len(left) :]
            over = [n for n, loss in enumerate(losses) if loss > most_loss]
            new = left[over[0]] if over else None
            losses = losses[: over[0] + 1] if over else losses
        if new is not None:
            found = explain(frames.where(F.col("day") <= F.lit(new)), "target", FEATURES, settings=settings).patterns
            found = found.withColumn("trigger_loss", F.lit(losses[-1]).cast("double"))
            found.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tables/day={new}")
            made = new
        done = list(zip(left, losses))
        spark.createDataFrame(done, _CHECKS).coalesce(1).write.mode("append").parquet(f"{folder}/checks")
        checked = done[-1][0]
    return _read(spark, f"{folder}/tables", schema).select(*columns)


def refresh_outdated_explanation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every explanation of the false negatives that was current at some time, with the loss that called for it."""
    return refresh(tables.frames(spark, sf_dir), output_dir(spark, "refreshed_explanation", sf_dir))
