"""Outcome profiles over the pattern lattice: cube, iceberg, top gains.

All of them start from feature cells, so the data is read and grouped once;
expanding a cell into its ``2^d`` ancestors is an ``explode`` of bit masks
followed by a map-side-combined aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lattix.functions.measures import information_gain, starting_weight
from lattix.functions.patterns import selection_order
from lattix.operators.mining import count_constants, expand_to_ancestors
from lattix.operators.model import qcol


def cube(cells: DataFrame, features: Sequence[str], max_constants: int | None = None) -> DataFrame:
    """Support and positives of every pattern matching some cell row.

    A row's NULL value is never a constant, so no pattern holds a NULL
    constant and each pattern appears once.
    """
    exp = expand_to_ancestors(
        cells.select(*[qcol(f) for f in features], "rows", "positives"),
        features,
        ["rows", "positives"],
        max_constants=max_constants,
    )
    return exp.groupBy(*[qcol(f) for f in features]).agg(
        F.sum("rows").cast("long").alias("support"),
        F.sum("positives").cast("long").alias("positives"),
    ).withColumn("constants", count_constants(features))


def score_against_rate(patterns: DataFrame, rate: float) -> DataFrame:
    """Observation, gain and starting weight of each pattern with every q = rate."""
    a = F.col("positives") / F.col("support").cast("double")
    return patterns.withColumn("observation", a).withColumn(
        "gain", information_gain(F.col("support"), F.col("observation"), F.lit(rate))
    ).withColumn("multiplier", starting_weight(F.col("observation"), F.lit(rate)))


def top_patterns(scored: DataFrame, features: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` non-root patterns in selection order, ranked 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n merged in one task,
    so only ``n`` rows per partition move.
    """
    order = selection_order(F.col("gain"), [qcol(f) for f in features])
    top = scored.where(F.col("constants") > 0).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def value_text(df: DataFrame, f: str) -> F.Column:
    """A feature value as text: integers in plain decimal, strings unchanged."""
    return qcol(f).cast("string")


def one_feature_rates(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per (feature, value): rows, positives and rate."""
    entries = F.array(
        *[F.struct(F.lit(f).alias("feature"), value_text(cells, f).alias("value")) for f in features]
    )
    exp = cells.select(F.explode(entries).alias("e"), "rows", "positives")
    return (
        exp.groupBy(F.col("e.feature").alias("feature"), F.col("e.value").alias("value"))
        .agg(F.sum("rows").cast("long").alias("rows"), F.sum("positives").cast("long").alias("positives"))
        .withColumn("rate", F.col("positives") / F.col("rows").cast("double"))
    )


def two_feature_rates(cells: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per pair of features (in order) and value pair: rows, positives and rate."""
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_a"),
                value_text(cells, a).alias("value_a"),
                F.lit(b).alias("feature_b"),
                value_text(cells, b).alias("value_b"),
            )
            for a, b in combinations(features, 2)
        ]
    )
    exp = cells.select(F.explode(entries).alias("e"), "rows", "positives")
    return (
        exp.groupBy(
            F.col("e.feature_a").alias("feature_a"),
            F.col("e.value_a").alias("value_a"),
            F.col("e.feature_b").alias("feature_b"),
            F.col("e.value_b").alias("value_b"),
        )
        .agg(F.sum("rows").cast("long").alias("rows"), F.sum("positives").cast("long").alias("positives"))
        .withColumn("rate", F.col("positives") / F.col("rows").cast("double"))
    )
