"""Measuring saved explanation tables against data.

Every measure here depends on a row only through its feature values (and
outcome), so it is computed on cells: rows are grouped once, then each cell
is estimated under every saved table by a literal-model projection.  The
work per table is proportional to the number of cells, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.functions.measures import cell_loss, pattern_loss, row_loss, scaling_change
from lattix.operators.model import Q, RUN, Model, estimate_every_run, qcol
from lattix.operators.fit import pattern_measures


def estimated_cells(cells: DataFrame, model: Model, fields: Sequence[T.StructField]) -> DataFrame:
    """Each cell under each table: ``_run``, cell columns, ``_matched``, ``_s``, ``_q``."""
    return estimate_every_run(cells, model, fields)


def divergence(est: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per run (and keys): valid rows, positives and summed row loss in bits."""
    return est.groupBy(RUN, *[qcol(k) for k in keys]).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("positives").cast("long").alias("positives"),
        F.sum(cell_loss(F.col("rows"), F.col("positives"), F.col(Q))).alias("kl"),
        F.sum(F.col("rows") * F.col(Q)).alias("sum_q"),
    )


def pattern_fit(est: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per stored pattern: n, p_mean, q_mean and loss (n = 0 gives loss 0).

    ``patterns`` lists every ``(_run, id)`` so unmatched patterns appear.
    """
    m = pattern_measures(est)
    joined = patterns.join(m, [RUN, "id"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    p_mean = F.when(n > 0, F.col("positives") / n.cast("double"))
    q_mean = F.when(n > 0, F.col("sum_q") / n.cast("double"))
    out = joined.select(
        "*", n.alias("_n"), p_mean.alias("p_mean"), q_mean.alias("q_mean")
    ).drop("n").withColumnRenamed("_n", "n")
    return out.withColumn("loss", pattern_loss(F.col("n"), F.col("p_mean"), F.col("q_mean")))


def next_weights(fitted: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per run, the one-step update of the pattern with the largest loss above threshold."""
    order = F.struct(
        (F.lit(0.0) - F.col("loss")).alias("_l"),
        F.col("id").alias("_id"),
        F.col("loss"),
        F.col("p_mean"),
        F.col("q_mean"),
        F.col("weight"),
    )
    best = fitted.where(F.col("loss") > F.lit(threshold)).groupBy(RUN).agg(F.min(order).alias("_b"))
    return best.select(
        F.col(RUN),
        F.col("_b._id").alias("id"),
        F.col("_b.loss").alias("loss"),
        F.col("_b.p_mean").alias("p_mean"),
        F.col("_b.q_mean").alias("q_mean"),
        (F.col("_b.weight") + scaling_change(F.col("_b.p_mean"), F.col("_b.q_mean"))).alias("new_weight"),
    )


def row_losses(est_rows: DataFrame, outcome: str = "target") -> DataFrame:
    """Per estimated row: its loss in bits."""
    return est_rows.withColumn("loss", row_loss(qcol(outcome).cast("double"), F.col(Q)))

