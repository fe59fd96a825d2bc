"""Catalogues of patterns: the closed ones, the significant ones, and the riskiest one of each new frame."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lattix.functions.hashing import seeded_numbers
from lattix.functions.measures import information_gain
from lattix.functions.patterns import constants
from lattix.operators.cells import feature_cells
from lattix.operators.frequent import closed_only, frequent_patterns, matching_patterns, same_values
from lattix.operators.mining import expand_to_ancestors
from lattix.operators.profiles import cube, score_against_rate
from lattix.plans.common import frame_cells, overall, valid_frames
from lattix.schema import FEATURES, HOME_FEATURES
from lattix.session import persist
from lattix.sources import tables

LEAST_SUPPORT = 50
NEW_FROM = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SHUFFLES, MOST_P = 99, 0.05
#: Rows whose random numbers one task draws, and cells that it counts before it passes them on.
ROWS_DRAWN, CELLS_HELD = 1_000_000, 50_000


def closed_patterns(spark: SparkSession, sf_dir: str, least: int = LEAST_SUPPORT) -> DataFrame:
    """Well-supported patterns of frames and homes, one for each set of rows: that with the most constants."""
    features = ["home_id", *HOME_FEATURES, *FEATURES]
    homes = tables.homes(spark, sf_dir).select("home_id", *HOME_FEATURES)
    cells = feature_cells(tables.frames(spark, sf_dir), ["home_id", *FEATURES]).join(homes, "home_id", "left")
    frequent = frequent_patterns(cells, features, least, implied=False)
    return closed_only(frequent, features).select(*FEATURES, "home_id", *HOME_FEATURES, "support", "positives")


def riskiest_known_pattern(spark: SparkSession, sf_dir: str, since: dt.datetime = NEW_FROM, least: int = LEAST_SUPPORT) -> DataFrame:
    """For every frame from ``since`` on, the pattern of earlier frames with the highest outcome rate that it matches.

    Frames of equal features are looked up once: in the patterns of their home, and, whatever
    their home, in those that hold for all homes.
    """
    features = ["home_id", *FEATURES]
    new = F.unix_micros("slot_start") >= F.lit(int(since.timestamp() * 1_000_000))
    known = persist(frequent_patterns(feature_cells(valid_frames(spark, sf_dir).where(~new), features), features, least))
    frames = tables.frames(spark, sf_dir).where(new).dropDuplicates(["id"]).select("id", *features)
    place = F.struct(
        (-F.col("pattern.positives") / F.col("pattern.support")).alias("rate"),
        (-F.col("pattern.support")).alias("support"),
        constants([F.col(f"pattern.{f}") for f in features]).alias("constants"),
        *[F.col(f"pattern.{f}").alias(f) for f in features],
    )

    def best(patterns: DataFrame, by: list[str]) -> DataFrame:
        asked = tables.frames(spark, sf_dir).where(new).select(*by).distinct()
        return matching_patterns(asked, patterns, by).groupBy(*by).agg(F.min(place).alias("best"))

    at_home = best(known.where(F.col("home_id").isNotNull()), features)
    anywhere = best(known.where(F.col("home_id").isNull()), FEATURES)
    found = frames.alias("f").join(at_home.alias("h"), same_values("f", "h", features), "left").join(anywhere.alias("a"), same_values("f", "a", FEATURES), "left")
    found = found.select("f.id", F.least("h.best", "a.best").alias("best"))
    return found.select("id", *[F.col(f"best.{f}").alias(f) for f in features], (-F.col("best.support")).alias("support"), (-F.col("best.rate")).alias("rate"))


def drawn_cells(rows: DataFrame, shuffles: int, low: int, high: int) -> DataFrame:
    """What the random numbers of each shuffle say of the rows, in one pass.

    For each cell that a task meets, ``counts`` holds its rows, then for each shuffle those
    whose number lies below ``low``.  Rows whose number lies between ``low`` and ``high``
    are returned themselves, with ``shuffle`` and ``number``.
    """
    added = {"counts": T.ArrayType(T.LongType()), "shuffle": T.IntegerType(), "number": T.LongType(), "id": T.LongType()}
    schema = T.StructType([*rows.select(*FEATURES).schema.fields, *(T.StructField(c, t) for c, t in added.items())])
    kinds = to_arrow_schema(schema)

    def told(known: dict, counts: np.ndarray) -> pa.RecordBatch:
        table = counts[: len(known)]
        lists = pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.ravel())
        columns = [pa.array(c, kinds.field(f).type) for f, c in zip(FEATURES, zip(*known))]
        return pa.RecordBatch.from_arrays([*columns, lists.cast(kinds.field("counts").type), *(pa.nulls(len(table), kinds.field(c).type) for c in ("shuffle", "number", "id"))], schema=kinds)

    def draw(batches):
        known, counts = {}, np.zeros((0, shuffles + 1), np.int64)
        for batch in batches:
            code = np.zeros(batch.num_rows, np.int64)
            for f in FEATURES:
                values = batch.column(f).dictionary_encode()
                own = values.indices.fill_null(len(values.dictionary)).to_numpy(zero_copy_only=False)
                code = np.unique(code * (len(values.dictionary) + 1) + own, return_inverse=True)[1]
            first = np.unique(code, return_index=True)[1]
            cells = zip(*(batch.column(f).take(pa.array(first)).to_pylist() for f in FEATURES))
            at = np.array([known.setdefault(cell, len(known)) for cell in cells], np.int64)
            if len(known) > len(counts):
                counts = np.concatenate([counts, np.zeros((len(known), shuffles + 1), np.int64)])
            ids, here, near = batch.column("id").to_numpy(), [np.bincount(code, minlength=len(first))], []
            for shuffle, numbers in enumerate(seeded_numbers(ids, range(1, shuffles + 1)), 1):
                here.append(np.bincount(code[numbers < low], minlength=len(first)))
                between = np.flatnonzero((numbers >= low) & (numbers <= high))
                near.append((np.full(len(between), shuffle, np.int32), numbers[between].astype(np.int64), between))
            counts[at] += np.column_stack(here)
            shuffle, number, between = map(np.concatenate, zip(*near))
            part = batch.take(pa.array(between))
            yield pa.RecordBatch.from_arrays([*(part.column(f) for f in FEATURES), pa.nulls(len(between), kinds.field("counts").type), pa.array(shuffle), pa.array(number), part.column("id")], schema=kinds)
            if len(known) > CELLS_HELD:
                yield told(known, counts)
                known, counts = {}, counts[:0]
        if known:
            yield told(known, counts)

    return rows.select("id", *FEATURES).mapInArrow(draw, schema)


def shuffled_cells(rows: DataFrame, n_rows: int, positives: int, shuffles: int) -> DataFrame:
    """For each cell ``counts``: its rows, then those that get outcome 1 in each shuffle.

    These are the first ``positives`` rows in the order of random number and id.  The
    last of them has a number close to the outcome rate, so only rows near it are sorted.
    """
    spark, rate = rows.sparkSession, positives / n_rows
    rows = rows.select("id", *FEATURES).repartition(max(spark.sparkContext.defaultParallelism, n_rows // ROWS_DRAWN + 1))
    width = 6 * math.sqrt(rate * (1 - rate) / n_rows) + 6 / n_rows
    while True:
        low, high = (min(max(int((rate + side) * 2**32), 0), 2**32 - 1) for side in (-width, width))
        drawn = persist(drawn_cells(rows, shuffles, low, high))
        counted, near = drawn.where(F.col("counts").isNotNull()), drawn.where(F.col("counts").isNull())
        before = counted.agg(*[F.sum(F.col("counts")[n]) for n in range(1, shuffles + 1)]).first()
        found = {r.shuffle: r["count"] for r in near.groupBy("shuffle").count().collect()}
        if all(b < positives <= b + found.get(n, 0) for n, b in enumerate(before, 1)):
            break
        # Many copies of a row can push the last one out of the range.
        width *= 8
    left = F.element_at(F.array(*[F.lit(positives - b) for b in before]), F.col("shuffle"))
    # All copies of a row have the same features, so any of them may have the outcome.
    rank = F.row_number().over(Window.partitionBy("shuffle").orderBy("number", "id"))
    more = near.withColumn("left", rank <= left).where("left").groupBy("shuffle", *FEATURES).agg(F.count("*").alias("n"))
    own = F.transform(F.sequence(F.lit(0), F.lit(shuffles)), lambda n: F.when(n == F.col("shuffle"), F.col("n")).otherwise(F.lit(0)))
    return summed(counted.select(*FEATURES, "counts").unionByName(more.select(*FEATURES, own.alias("counts"))), shuffles)


def summed(cells: DataFrame, shuffles: int) -> DataFrame:
    """The ``counts`` of equal features added up, place by place."""
    sums = [F.sum(F.col("counts")[n]) for n in range(shuffles + 1)]
    return cells.groupBy(*FEATURES).agg(F.array(*sums).alias("counts"))


def best_by_chance(cells: DataFrame, rate: float, shuffles: int) -> DataFrame:
    """The largest gain of any pattern in each shuffle of the outcomes."""
    patterns = summed(expand_to_ancestors(cells, FEATURES, ["counts"]), shuffles)
    sums = patterns.select(F.col("counts")[0].alias("n"), F.posexplode("counts").alias("shuffle", "k")).where("shuffle > 0")
    gain = information_gain(F.col("n"), F.col("k") / F.col("n"), F.lit(rate))
    return sums.groupBy("shuffle").agg(F.max(F.round(gain, 6)).alias("best"))


def significant_patterns(spark: SparkSession, sf_dir: str, shuffles: int = SHUFFLES, most: float = MOST_P) -> DataFrame:
    """Patterns whose gain the best pattern of randomly shuffled outcomes reaches in at most 5 of 100 cases."""
    frames = valid_frames(spark, sf_dir)
    cells = frame_cells(spark, sf_dir, persisted=True)
    n_rows, positives = overall(cells)
    scored = score_against_rate(cube(cells, FEATURES), positives / n_rows if n_rows else 0.0)
    by_chance = []
    if positives:
        drawn = persist(shuffled_cells(frames, n_rows, positives, shuffles))
        # One number for each shuffle.
        by_chance = [r.best for r in best_by_chance(drawn, positives / n_rows, shuffles).collect()]
    reached = F.size(F.filter(F.array(*map(F.lit, by_chance)).cast("array<double>"), lambda b: b >= F.round("gain", 6)))
    tested = scored.withColumn("p_value", (reached + (shuffles + 1 - len(by_chance))) / F.lit(float(shuffles + 1)))
    return tested.where(F.col("p_value") <= most).select(*FEATURES, "support", "positives", "gain", "p_value")
