"""Compressing rows into feature cells.

An estimate depends only on a row's feature values, so every fitting and
scoring step can run on *cells*: one row per distinct feature combination
(NULL grouped as its own value) with the number of rows and positives.  The
cell table's size is bounded by the number of distinct combinations, not by
the number of rows, and the grouping is a map-side-combined aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lattix.operators.model import RUN, qcol


def valid_outcome(outcome: str = "target") -> Column:
    """A row can be explained when its outcome is 0 or 1."""
    return qcol(outcome).isin(0, 1)


def valid_rows(df: DataFrame, outcome: str = "target") -> DataFrame:
    return df.where(valid_outcome(outcome))


def feature_cells(
    df: DataFrame,
    features: Sequence[str],
    outcome: str = "target",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Cells of valid rows: ``keys``, features, ``rows`` and ``positives``."""
    return (
        valid_rows(df, outcome)
        .groupBy(*[qcol(k) for k in keys], *[qcol(f) for f in features])
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(qcol(outcome).cast("long")).alias("positives"),
        )
    )


def run_cells(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cells per run from bound rows ``(_run, features..., p)``."""
    return rows.groupBy(F.col(RUN), *[qcol(f) for f in features]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("p")).cast("long").alias("positives"),
    )
