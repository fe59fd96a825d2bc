"""Mining the next pattern: sample, candidates, exact scores, choice.

Candidates are the generalisations (ancestors) of a small sample of rows;
their statistics are exact over the whole table.  Two plans compute them:

* the *LCA route*: pair every cell with every sample row, group pairs by
  their lowest common ancestor, expand each distinct LCA into its
  ancestors and divide out ``m``, the number of sample rows a candidate
  matches (a candidate generalises the LCA of two rows exactly when it
  matches both);
* the *ancestor route*: expand every cell into its ancestors and keep those
  that are ancestors of a sample row.

Both give the same numbers; the cheaper one is chosen by width (``2^d``
ancestors per cell against ``s`` pairs per cell).  Every step is a
DataFrame aggregation; the sample (``s`` rows per run) and the candidate
set (at most ``s * 2^d`` per run) are the only broadcast sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lattix.functions.measures import information_gain, starting_weight
from lattix.functions.patterns import constants, lowest_common_ancestor
from lattix.operators.model import PATS, RUN, Q, checked_broadcast, qcol, sql_name

DEFAULT_SAMPLE = 100

#: Up to so many features, one constant array lists the masks of all patterns.
LISTED_FEATURES = 8


def sample_key(p: Column, q: Column, u: Column) -> Column:
    """Rows the estimate explains best get the smallest keys."""
    return F.abs(p - q) / (F.lit(1.0) - u)


def top_per_run(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "_rank") -> DataFrame:
    """First ``n`` rows per run in the given order.

    Planned as a window group limit: each map task keeps at most ``n`` rows
    per run before the shuffle, so a huge run never lands whole in one task.
    """
    w = Window.partitionBy(RUN).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def residual_sample(
    estimated_rows: DataFrame, size: int = DEFAULT_SAMPLE, runs: int | None = None, descending: bool = False
) -> DataFrame:
    """The ``size`` rows per run with the smallest key, ties by smaller id.

    ``estimated_rows`` carries ``_run``, ``id``, ``p``, ``u`` and ``_q``.  With
    a single run the first rows are a plain top-k (each task keeps its first
    ``size`` and one task merges them, no shuffle of rows).  ``descending``
    takes the largest keys instead: the rows the estimate explains worst.
    """
    keyed = estimated_rows.withColumn("key", sample_key(F.col("p"), F.col(Q), F.col("u")))
    order = [F.col("key").desc() if descending else F.col("key").asc(), F.col("id").asc()]
    if runs == 1:
        return keyed.orderBy(*order).limit(size)
    return top_per_run(keyed, order, size).drop("_rank")


def expand_to_ancestors(
    df: DataFrame,
    features: Sequence[str],
    carry: Sequence[str],
    keep_source: bool = False,
    max_constants: int | None = None,
) -> DataFrame:
    """One row per (input row, ancestor); ancestor features under their own names.

    On a few features the ``2^d`` bit masks are one constant array; masks that
    would keep a NULL value as a constant (or more than ``max_constants``
    constants) are dropped by an ordinary, code-generated filter.  On more
    features each row gets the masks of its own constants only.
    """
    d = len(features)
    anc = [f"IF((_mask & {1 << j}L) != 0, {sql_name(f)}, NULL) AS {sql_name(f)}" for j, f in enumerate(features)]
    src = [f"{sql_name(f)} AS {sql_name('lca_' + f)}" for f in features] if keep_source else []
    kept = [sql_name(c) for c in carry if c not in features]
    if d > LISTED_FEATURES:
        own = ", ".join(f"IF({sql_name(f)} IS NULL, NULL, {1 << j}L)" for j, f in enumerate(features))
        grow = "all" if max_constants is None else f"filter(all, m -> bit_count(m) < {max_constants})"
        masks = f"aggregate(array_compact(array({own})), array(0L), (all, bit) -> concat(all, transform({grow}, m -> m | bit)))"
        return df.selectExpr(*[sql_name(c) for c in df.columns], f"explode({masks}) AS _mask").selectExpr(*kept, *src, *anc)
    masks = list(range(1 << d))
    if max_constants is not None:
        masks = [m for m in masks if bin(m).count("1") <= max_constants]
    null_bits = " + ".join(f"IF({sql_name(f)} IS NULL, {1 << j}, 0)" for j, f in enumerate(features))
    exploded = df.selectExpr(
        *[sql_name(c) for c in df.columns], f"explode(array({', '.join(map(str, masks))})) AS _mask"
    ).where(F.expr(f"(_mask & ({null_bits})) = 0"))
    return exploded.selectExpr(*kept, *src, *anc)


def lca_aggregate(
    estimated_cells: DataFrame, sample: DataFrame, features: Sequence[str], sample_rows: int
) -> DataFrame:
    """Per run and LCA of (cell row, sample row) pairs: pairs, sum_p, sum_q."""
    cells = estimated_cells.select(
        F.col(RUN), *[qcol(f) for f in features], "rows", "positives", F.col(Q)
    )
    samp = sample.select(F.col(RUN).alias("_srun"), *[qcol(f).alias(f"_s_{f}") for f in features])
    pairs = cells.join(
        checked_broadcast(samp, sample_rows), F.col(RUN).eqNullSafe(F.col("_srun")), "inner"
    )
    lca = [lowest_common_ancestor(qcol(f), F.col(f"_s_{f}")).alias(f) for f in features]
    return (
        pairs.select(F.col(RUN), *lca, "rows", "positives", F.col(Q))
        .groupBy(RUN, *[qcol(f) for f in features])
        .agg(
            F.sum("rows").cast("long").alias("pairs"),
            F.sum("positives").cast("double").alias("sum_p"),
            F.sum(F.col("rows") * F.col(Q)).alias("sum_q"),
        )
    )


def expand_ancestors(lcas: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every distinct generalisation of each LCA, carrying its measures."""
    return expand_to_ancestors(
        lcas, features, [RUN, "pairs", "sum_p", "sum_q"], keep_source=True
    )


def candidate_totals(expanded: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sum LCA measures per ancestor: m times each candidate's true totals."""
    return expanded.groupBy(RUN, *[qcol(f) for f in features]).agg(
        F.sum("pairs").cast("long").alias("pairs"),
        F.sum("sum_p").alias("sum_p"),
        F.sum("sum_q").alias("sum_q"),
    )


def sample_ancestors(sample: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per run, each ancestor of a sample row with ``m``, the rows it matches."""
    exp = expand_to_ancestors(sample.select(F.col(RUN), *[qcol(f) for f in features]), features, [RUN])
    return exp.groupBy(RUN, *[qcol(f) for f in features]).agg(F.count(F.lit(1)).alias("m"))


def scored(totals: DataFrame, features: Sequence[str]) -> DataFrame:
    """Support, observation, gain and starting weight from exact totals.

    ``totals`` holds ``n``, ``positives`` and ``sum_q`` per candidate.
    """
    n = F.col("n").cast("double")
    a = F.col("positives") / n
    b = F.col("sum_q") / n
    return totals.select(
        F.col(RUN),
        *[qcol(f) for f in features],
        F.col("n").cast("long").alias("support"),
        a.alias("observation"),
        b.alias("_b"),
    ).select(
        "*",
        information_gain(F.col("support"), F.col("observation"), F.col("_b")).alias("gain"),
        starting_weight(F.col("observation"), F.col("_b")).alias("multiplier"),
    )


def candidates_by_lca(
    estimated_cells: DataFrame, sample: DataFrame, features: Sequence[str], sample_rows: int
) -> DataFrame:
    """Exact scores of every ancestor of a sample row, by the LCA route."""
    totals = candidate_totals(
        expand_ancestors(lca_aggregate(estimated_cells, sample, features, sample_rows), features),
        features,
    )
    m = sample_ancestors(sample, features)
    bound = sample_rows * (1 << len(features))
    t = totals.alias("t")
    mm = checked_broadcast(m, bound).alias("m")
    on = F.col(f"t.{RUN}").eqNullSafe(F.col(f"m.{RUN}")) & reduce(
        lambda x, y: x & y, [F.col(f"t.`{f}`").eqNullSafe(F.col(f"m.`{f}`")) for f in features]
    )
    exact = t.join(mm, on, "inner").select(
        F.col(f"t.{RUN}").alias(RUN),
        *[F.col(f"t.`{f}`").alias(f) for f in features],
        (F.col("t.pairs") / F.col("m.m")).cast("long").alias("n"),
        (F.col("t.sum_p") / F.col("m.m")).alias("positives"),
        (F.col("t.sum_q") / F.col("m.m")).alias("sum_q"),
    )
    return scored(exact, features)


def candidates_by_ancestors(
    estimated_cells: DataFrame,
    sample: DataFrame | None,
    features: Sequence[str],
    sample_rows: int = 0,
) -> DataFrame:
    """Exact scores by the ancestor route; all patterns when ``sample`` is None."""
    cells = estimated_cells.select(
        F.col(RUN), *[qcol(f) for f in features], "rows", "positives",
        (F.col("rows") * F.col(Q)).alias("_rq"),
    )
    exp = expand_to_ancestors(cells, features, [RUN, "rows", "positives", "_rq"])
    if sample is not None:
        allowed = sample_ancestors(sample, features).drop("m")
        bound = sample_rows * (1 << len(features))
        e = exp.alias("e")
        al = checked_broadcast(allowed, bound).alias("a")
        on = F.col(f"e.{RUN}").eqNullSafe(F.col(f"a.{RUN}")) & reduce(
            lambda x, y: x & y, [F.col(f"e.`{f}`").eqNullSafe(F.col(f"a.`{f}`")) for f in features]
        )
        exp = e.join(al, on, "left_semi")
    totals = exp.groupBy(RUN, *[qcol(f) for f in features]).agg(
        F.sum("rows").cast("long").alias("n"),
        F.sum("positives").cast("long").alias("positives"),
        F.sum("_rq").alias("sum_q"),
    )
    return scored(totals, features)


def score_candidates(
    estimated_cells: DataFrame,
    sample: DataFrame | None,
    features: Sequence[str],
    sample_rows: int = 0,
    route: str = "auto",
    runs: int = 1,
) -> DataFrame:
    """Exact scores of the candidate patterns, by the route that is cheaper for each run."""
    if sample is None:
        return candidates_by_ancestors(estimated_cells, None, features)
    if route == "auto":
        per_run = max(1, sample_rows // max(1, runs))
        route = "ancestors" if (1 << len(features)) <= per_run else "lca"
    if route == "lca":
        return candidates_by_lca(estimated_cells, sample, features, sample_rows)
    return candidates_by_ancestors(estimated_cells, sample, features, sample_rows)


def select_pattern(candidates: DataFrame, models: DataFrame, features: Sequence[str], runs: int) -> DataFrame:
    """Per run, the best candidate not already in that run's table.

    The (small) model table is joined on ``_run``; known patterns drop out by
    a NULL-safe comparison with the run's own patterns, and the first
    candidate in selection order is the minimum of one ordering struct per
    run, a map-side-combined aggregation.  The new id is the table's largest
    id plus one.
    """
    joined = candidates.join(checked_broadcast(models, runs), RUN, "inner")
    same = " AND ".join(f"k.{sql_name(f)} <=> {sql_name(f)}" for f in features)
    constants_sql = " + ".join(f"IF({sql_name(f)} IS NULL, 0, 1)" for f in features)
    fields = ", ".join(
        [f"0.0D - round(gain, 6) AS _g", f"{constants_sql} AS _c"]
        + [f"{sql_name(f)} AS _f{j}" for j, f in enumerate(features)]
        + ["support", "observation", "gain", "multiplier"]
    )
    fresh = joined.where(F.expr(f"NOT exists({PATS}, k -> {same})"))
    best = fresh.groupBy(RUN).agg(
        F.expr(f"min(struct({fields}))").alias("_best"), F.first("_next_id").alias("id")
    )
    return best.selectExpr(
        RUN,
        "CAST(id AS INT) AS id",
        *[f"_best._f{j} AS {sql_name(f)}" for j, f in enumerate(features)],
        "_best.support AS support",
        "_best.observation AS observation",
        "_best.gain AS gain",
        "_best.multiplier AS multiplier",
    )


def count_constants(features: Sequence[str]) -> Column:
    return constants([qcol(f) for f in features])
