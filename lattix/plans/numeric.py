"""Explaining a number instead of a yes/no outcome.

A row's estimate is the summed weight of the patterns that it matches.  The same
rounds as for a yes/no outcome apply, with squared error in place of bits: a
pattern that matches ``n`` rows of mean outcome ``a`` and mean estimate ``b``
loses, or would gain, ``n * (a - b)^2``, and a fitting step moves its weight by ``a - b``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.functions.hashing import seeded_uniform
from lattix.functions.patterns import selection_order
from lattix.operators.frequent import same_values
from lattix.operators.mining import expand_to_ancestors
from lattix.operators.model import MATCHED, S, apply_model, checked_broadcast, feature_fields_of, pattern_array, qcol
from lattix.plans.train import Settings
from lattix.schema import FEATURES
from lattix.session import output_dir, persist
from lattix.sources import tables
from lattix.sources.sinks import write_patterns_csv, write_patterns_parquet


def fit(groups: Sequence, patterns: list[dict], settings: Settings) -> float:
    """Move the weight of the worst pattern until no loss passes the threshold; returns the squared error left.

    ``groups`` are rows that match the same patterns, with their number, and their outcomes'
    sum and sum of squares.  Fills in every pattern's weight, support and observation.
    """
    ids = [p["id"] for p in patterns]
    member = np.array([[i in g.matched for i in ids] for g in groups], float)
    rows, total, squares = (np.array([g[c] for g in groups], float) for c in ("rows", "total", "squares"))
    n = member.T @ rows
    a = member.T @ total / n
    weights = np.array([p["w"] for p in patterns], float)
    for _ in range(settings.max_steps):
        b = member.T @ (rows * (member @ weights)) / n
        loss = n * (a - b) ** 2
        if loss.max() <= settings.threshold:
            break
        worst = int(loss.argmax())
        weights[worst] += a[worst] - b[worst]
    for p, weight, support, observation in zip(patterns, weights.tolist(), n.tolist(), a.tolist()):
        p |= {"w": weight, "support": int(support), "observation": observation}
    estimate = member @ weights
    return float((squares - 2 * estimate * total + rows * estimate**2).sum())


def next_pattern(cells: DataFrame, rows: DataFrame, patterns: list[dict], features: Sequence[str], settings: Settings) -> dict | None:
    """The best new pattern among the generalisations of the sampled rows, scored on all rows.

    ``cells`` and ``rows`` carry their estimate under the current weights.
    """
    cells = cells.withColumn("estimates", F.col("rows") * F.col(S))
    names = [qcol(f) for f in features]
    if settings.sample_size is None:
        wanted = None
    else:
        key = F.abs(F.col("y") - F.col(S)) / (F.lit(1.0) - F.col("u"))
        sample = rows.withColumn("key", key).orderBy("key", "id").limit(settings.sample_size)
        wanted = expand_to_ancestors(sample.select(*names), features, []).distinct()
    candidates = expand_to_ancestors(cells.select(*names, "rows", "total", "estimates"), features, ["rows", "total", "estimates"])
    if wanted is not None:
        side = checked_broadcast(wanted.alias("w"), settings.sample_size << len(features))
        candidates = candidates.alias("c").join(side, same_values("c", "w", features), "left_semi")
    sums = candidates.groupBy(*names).agg(*[F.sum(c).alias(c) for c in ("rows", "total", "estimates")])
    known = [reduce(lambda x, y: x & y, [qcol(f).eqNullSafe(F.lit(p[f])) for f in features]) for p in patterns]
    a, b = F.col("total") / F.col("rows"), F.col("estimates") / F.col("rows")
    scored = sums.where(~reduce(lambda x, y: x | y, known)).select(*names, (a - b).alias("w"), (F.col("rows") * (a - b) * (a - b)).alias("gain"))
    best = scored.orderBy(*selection_order(F.col("gain"), names)).first()
    return best and best.asDict()


def explain_number(df: DataFrame, outcome: str, features: Sequence[str], id_col: str = "id", settings: Settings | None = None) -> DataFrame:
    """A short table of patterns that say most about where ``outcome`` is higher or lower than expected.

    Rows whose outcome is NULL or not finite are left out.  Returns id, the features (NULL = wildcard),
    support, observation (mean outcome), multiplier (weight), gain when chosen, and sse, the
    squared error over all rows once the pattern was added and fitted.
    """
    settings = settings or Settings()
    spark, fields = df.sparkSession, feature_fields_of(df, features)
    y = qcol(outcome).cast("double")
    u = seeded_uniform(qcol(id_col), settings.seed)
    rows = df.select(qcol(id_col).alias("id"), *[qcol(f) for f in features], y.alias("y"), u.alias("u"))
    rows = persist(rows.where(F.abs("y") < float("inf")))
    cells = rows.groupBy(*[qcol(f) for f in features]).agg(
        F.count("*").alias("rows"), F.sum("y").alias("total"), F.sum(F.col("y") * F.col("y")).alias("squares")
    )
    cells = persist(cells)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    schema = f"id int, {schema}, support bigint, observation double, multiplier double, gain double, sse double"
    if cells.isEmpty():
        return spark.createDataFrame([], schema)
    patterns = [{"id": 0, **dict.fromkeys(features), "w": 0.0, "gain": 0.0}]
    while True:
        matched = apply_model(cells, pattern_array(patterns, fields), features)
        groups = matched.groupBy(F.col(MATCHED).alias("matched")).agg(*[F.sum(c).alias(c) for c in ("rows", "total", "squares")])
        # At most one group for each set of the few patterns.
        patterns[-1]["sse"] = fit(groups.collect(), patterns, settings)
        if len(patterns) > settings.rounds:
            break
        table = pattern_array(patterns, fields)
        best = next_pattern(apply_model(cells, table, features), apply_model(rows, table, features), patterns, features, settings)
        if best is None:
            break
        patterns.append({"id": len(patterns), **best})
    made = [tuple(p[c] for c in ("id", *features, "support", "observation", "w", "gain", "sse")) for p in patterns]
    return spark.createDataFrame(made, schema)


def explain_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where it is warmer or colder than expected: ten patterns over the six features, saved."""
    table = explain_number(tables.frames(spark, sf_dir), "temp_c", FEATURES)
    out = output_dir(spark, "explain_temperature")
    write_patterns_parquet(table, out, "temp_c")
    write_patterns_csv(table, out, "temp_c")
    return table
