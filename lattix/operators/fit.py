"""Fitting pattern weights by iterative scaling.

Rows that match the same set of patterns share one estimate, so a table of
``k`` patterns splits the data into at most ``2^(k-1)`` *signature groups*
(the root matches every row).  One distributed aggregation builds that
summary; every scaling step is then exact arithmetic on it, done per run in
``applyInPandas``.  A fit therefore costs one pass over the cells however
many steps it takes, and each task holds one run's bounded summary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.functions.measures import (
    np_cell_loss,
    np_estimate,
    np_pattern_loss,
    np_scaling_change,
)
from lattix.operators.model import MATCHED, Q, RUN, Model

DEFAULT_THRESHOLD = 1.0
DEFAULT_MAX_STEPS = 5000

FIT_SCHEMA = T.StructType(
    [
        T.StructField(RUN, T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("steps", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("p_mean", T.DoubleType()),
        T.StructField("q_mean", T.DoubleType()),
        T.StructField("kl", T.DoubleType()),
        T.StructField("saturated", T.BooleanType()),
    ]
)


def signature_summary(estimated_cells: DataFrame) -> DataFrame:
    """Group estimated cells by run and matched-pattern set."""
    return estimated_cells.groupBy(F.col(RUN), F.col(MATCHED).alias("signature")).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("positives").cast("long").alias("positives"),
    )


def pattern_measures(estimated_cells: DataFrame) -> DataFrame:
    """Per (run, pattern id): support n, positives and summed estimate."""
    exploded = estimated_cells.select(
        F.col(RUN), F.explode(F.col(MATCHED)).alias("id"), "rows", "positives", F.col(Q)
    )
    return exploded.groupBy(RUN, "id").agg(
        F.sum("rows").cast("long").alias("n"),
        F.sum("positives").cast("long").alias("positives"),
        F.sum(F.col("rows") * F.col(Q)).alias("sum_q"),
    )


def _fit_one(
    sig: Sequence[Sequence[int]],
    rows: np.ndarray,
    positives: np.ndarray,
    ids: list[int],
    weights: list[float],
    threshold: float,
    max_steps: int,
) -> dict:
    order = np.argsort(np.asarray(ids), kind="stable")
    ids = [ids[i] for i in order]
    w = np.asarray([weights[i] for i in order], dtype=float)
    pos = {pid: j for j, pid in enumerate(ids)}
    member = np.zeros((len(sig), len(ids)), dtype=float)
    for g, s in enumerate(sig):
        for pid in s:
            j = pos.get(int(pid))
            if j is not None:
                member[g, j] = 1.0
    n = member.T @ rows
    pos_sum = member.T @ positives
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(n > 0, pos_sum / n, np.nan)
    steps = 0
    converged = False
    while True:
        q = np_estimate(member @ w)
        with np.errstate(divide="ignore", invalid="ignore"):
            b = np.where(n > 0, (member.T @ (rows * q)) / n, np.nan)
        loss = np_pattern_loss(n, a, b)
        over = loss > threshold
        if not over.any():
            converged = True
            break
        if steps >= max_steps:
            break
        j = int(np.argmax(np.where(over, loss, -np.inf)))
        w[j] = w[j] + np_scaling_change(float(a[j]), float(b[j]))
        steps += 1
    kl = float(np_cell_loss(rows, positives, q).sum())
    saturated = bool((((q == 1.0) & (positives > 0)) | ((q == 0.0) & (rows - positives > 0))).any())
    return {
        "saturated": saturated,
        "id": ids,
        "weight": w,
        "steps": steps,
        "converged": converged,
        "loss": loss,
        "n": n.astype(np.int64),
        "p_mean": a,
        "q_mean": b,
        "kl": kl,
    }


def fit_summary(
    summary: DataFrame,
    model: Model,
    threshold: float = DEFAULT_THRESHOLD,
    max_steps: int = DEFAULT_MAX_STEPS,
) -> DataFrame:
    """Fit every run's weights on its signature summary; one row per pattern.

    Starting weights come from ``model``; the driver-side model is bounded
    (runs x patterns) and travels in the task closure.
    """
    start = {
        run: ([int(p["id"]) for p in pats], [float(p["w"]) for p in pats])
        for run, pats in model.items()
    }

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        run = int(pdf[RUN].iloc[0])
        ids, weights = start[run]
        res = _fit_one(
            list(pdf["signature"]),
            pdf["rows"].to_numpy(dtype=float),
            pdf["positives"].to_numpy(dtype=float),
            ids,
            weights,
            threshold,
            max_steps,
        )
        k = len(res["id"])
        return pd.DataFrame(
            {
                RUN: np.full(k, run, dtype=np.int32),
                "id": np.asarray(res["id"], dtype=np.int32),
                "weight": res["weight"],
                "steps": np.full(k, res["steps"], dtype=np.int32),
                "converged": np.full(k, res["converged"], dtype=bool),
                "loss": res["loss"],
                "n": res["n"],
                "p_mean": res["p_mean"],
                "q_mean": res["q_mean"],
                "kl": np.full(k, res["kl"]),
                "saturated": np.full(k, res["saturated"], dtype=bool),
            }
        )

    return summary.groupBy(RUN).applyInPandas(fit_group, schema=FIT_SCHEMA)
