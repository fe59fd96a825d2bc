"""Building explanation tables: root, rounds of fit and mining, final fit.

Many independent tables (*runs*: one per home type, per day, ...) are built
in lockstep: each round is the same handful of Spark jobs whatever the
number of runs, and every job works on two inputs prepared once:

* ``cells``: per run, one row per distinct feature combination with its
  row and positive counts;
* ``reservoir``: per run, cell and outcome, the rows that can ever enter a
  residual sample.  Within one cell and outcome every row shares its
  estimate, so the sample key grows with the seeded uniform ``u`` (ties by
  id) and only the first ``s`` rows by ``(u, id)`` can be drawn.  Each
  group's rows are first tested against a threshold on ``u`` derived from
  the group's size, so only about ``s + 6 sqrt(s) + 20`` rows per group are
  shuffled, and a group that came out short is recomputed exactly.  In the
  rare round where an estimate equals an outcome exactly (all keys 0, drawn
  by id), the sample is taken from a scan of the rows instead.  If most
  rows would be kept, as with many small cells, all are.

The driver keeps only the explanation tables themselves (runs x patterns)
and, per round, the chosen patterns (one per run).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.functions.hashing import seeded_uniform
from lattix.operators.best_pattern import best_pattern
from lattix.operators.cells import run_cells
from lattix.operators.fit import DEFAULT_MAX_STEPS, DEFAULT_THRESHOLD, fit_summary, signature_summary
from lattix.operators.mining import (
    DEFAULT_SAMPLE,
    LISTED_FEATURES,
    residual_sample,
    score_candidates,
    select_pattern,
)
from lattix.operators.model import Q, RUN, Model, checked_broadcast, estimate_joined, model_table, qcol, sql_name
from lattix.session import persist

# Runs are mapped to small integers on the driver; more than this many
# independent tables in one call is a sign of a wrong run key.
MAX_RUNS = 100_000
#: If samples may need a larger share of the rows than this, all of them are kept for sampling.
MOST_ROWS = 0.5

@dataclass
class Settings:
    """How an explanation table is built."""

    rounds: int = 9
    sample_size: int | None = DEFAULT_SAMPLE  # None: every pattern is a candidate
    threshold: float = DEFAULT_THRESHOLD
    seed: int = 0
    max_steps: int = DEFAULT_MAX_STEPS
    route: str = "auto"  # candidate plan: "auto", "lca" or "ancestors"
    min_gain: float | None = None  # stop a run when the best gain is smaller
    prefer: str = "low"  # sample the best-explained rows ("low") or the worst ("high")


@dataclass
class Prepared:
    """Inputs of a (multi-run) explanation, persisted once."""

    cells: DataFrame
    reservoir: DataFrame | None
    feature_fields: list[T.StructField]
    runs: list = field(default_factory=lambda: [0])
    run_field: T.StructField | None = None
    # Bound rows (``_run``, id, features, p, u), read again only in the rare
    # round where an estimate equals an outcome exactly, or when the sample
    # prefers the worst-explained rows.
    rows: DataFrame | None = None
    # Features of which a pattern fixes one at most share a group, and how
    # patterns of equal gain are ordered (see ``best_pattern``).
    groups: list[int] | None = None
    place: Callable[[tuple], Sequence] = list

    @property
    def features(self) -> list[str]:
        return [f.name for f in self.feature_fields]


def _feature_fields(df: DataFrame, features: Sequence[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    missing = [f for f in features if f not in by_name]
    if missing:
        raise ValueError(f"unknown feature columns: {missing}")
    reserved = {"id", "support", "observation", "multiplier", "gain", "kl", "p", RUN}
    clash = [f for f in features if f in reserved or f.startswith("_")]
    if clash:
        raise ValueError(f"feature names clash with output columns: {clash}")
    if len(set(features)) != len(features):
        raise ValueError("a feature is listed twice")
    if not features:
        raise ValueError("no features to explain")
    return [T.StructField(f, by_name[f].dataType) for f in features]


def _group_counts(cells: DataFrame, features: Sequence[str], partition: Sequence[str]) -> DataFrame:
    """Rows per (partition, cell, outcome) group, from the cell table."""
    per_outcome = F.explode(
        F.array(
            F.struct(F.lit(1.0).alias("p"), F.col("positives").alias("n")),
            F.struct(F.lit(0.0).alias("p"), (F.col("rows") - F.col("positives")).alias("n")),
        )
    )
    return (
        cells.select(*[qcol(c) for c in partition], *[qcol(f) for f in features], per_outcome.alias("_g"))
        .select("*", F.col("_g.p").alias("p"), F.col("_g.n").alias("n"))
        .drop("_g")
        .where(F.col("n") > 0)
    )


def keep_partial_top(spark: SparkSession, size: int) -> None:
    """Let tasks keep only their first ``size`` rows of each group before a shuffle, however many that is."""
    limit = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(limit)) < size:
        spark.conf.set(limit, size)


def _first_by_u(rows: DataFrame, keys: Sequence, size: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("u").asc(), F.col("id").asc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= size).drop("_r")


def threshold_reservoir(
    rows: DataFrame, cells: DataFrame, n_cells: int, features: Sequence[str], size: int,
    partition: Sequence[str] = (RUN,), expected: float | None = None,
) -> DataFrame:
    """Per (partition, cell, outcome), the first ``size`` rows by (u, id).

    u is uniform, so in a group of n rows the first ``size`` have u below
    about size/n.  Each row is first tested against its group's threshold
    (``size + 6 sqrt(size) + 20`` expected survivors, joined from the
    broadcast cell counts), so only about that many rows per group reach the
    shuffle instead of all of them.  A group that kept fewer than it needs,
    which happens with negligible probability, is recomputed without the
    threshold, so the result is always exact.  A cell table too large to
    broadcast is joined by the plan that the optimizer picks.
    """
    keep_partial_top(rows.sparkSession, size)
    keys = [*partition, *features, "p"]
    key_cols = [qcol(k) for k in keys]
    groups = _group_counts(cells, features, partition)
    if expected is None:
        expected = size + 6.0 * size**0.5 + 20.0
    groups = groups.withColumn("_t", F.least(F.lit(1.0), F.lit(expected) / F.col("n")))
    g = checked_broadcast(groups, 2 * n_cells).alias("g")
    r = rows.alias("r")
    on = reduce(lambda x, y: x & y, [F.col(f"r.{sql_name(k)}").eqNullSafe(F.col(f"g.{sql_name(k)}")) for k in keys])
    kept = r.join(g, on, "inner").where(F.col("r.u") < F.col("g._t")).select("r.*")
    first = persist(_first_by_u(kept, key_cols, size))
    counts = first.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_k"))
    c = counts.alias("c")
    g2 = groups.alias("g")
    on2 = reduce(lambda x, y: x & y, [F.col(f"g.{sql_name(k)}").eqNullSafe(F.col(f"c.{sql_name(k)}")) for k in keys])
    short = (
        g2.join(checked_broadcast(c, 2 * n_cells), on2, "left")
        .where(F.coalesce(F.col("c._k"), F.lit(0)) < F.least(F.col("g.n"), F.lit(size)))
        .select(*[F.col(f"g.{sql_name(k)}").alias(k) for k in keys])
    )
    redo_keys = persist(short)
    if redo_keys.isEmpty():
        return first
    rk = redo_keys.alias("k")
    r2 = rows.alias("r")
    on3 = reduce(lambda x, y: x & y, [F.col(f"r.{sql_name(k)}").eqNullSafe(F.col(f"k.{sql_name(k)}")) for k in keys])
    redo = _first_by_u(r2.join(rk, on3, "left_semi"), key_cols, size)
    f = first.alias("f")
    on4 = reduce(lambda x, y: x & y, [F.col(f"f.{sql_name(k)}").eqNullSafe(F.col(f"k.{sql_name(k)}")) for k in keys])
    return persist(f.join(redo_keys.alias("k"), on4, "left_anti").unionByName(redo))


def prepare(
    bound: DataFrame,
    features: Sequence[str],
    run_col: str | None = None,
    sample_size: int | None = DEFAULT_SAMPLE,
    seed: int | Column = 0,
) -> Prepared:
    """Persist cells and sample reservoir of bound rows ``(id, features, p)``.

    With ``run_col``, each distinct value (NULL included) is its own run.  If
    that column holds arrays, a row belongs to the run of each of their
    elements; such rows are counted before they are repeated.
    """
    spark = bound.sparkSession
    fields = _feature_fields(bound, features)
    cols = [F.col("id"), *[qcol(f) for f in features], F.col("p").cast("double").alias("p")]
    run_field = None
    runs: list = [0]
    if run_col is None:
        rows = bound.select(F.lit(0).cast("int").alias(RUN), *cols)
    else:
        run_field = next(f for f in bound.schema.fields if f.name == run_col)
        shared = isinstance(run_field.dataType, T.ArrayType)
        each = qcol(run_col)
        if shared:
            run_field = T.StructField(run_col, run_field.dataType.elementType)
            each = F.explode(each).alias(run_col)
        else:
            # Often the result of a join: written once, narrow, and read by every step below.
            bound = persist(bound)
        values = [r[0] for r in bound.select(qcol(run_col)).distinct().select(each).distinct().limit(MAX_RUNS + 1).collect()]
        if len(values) > MAX_RUNS:
            raise ValueError(f"more than {MAX_RUNS} runs")
        runs = sorted(values, key=lambda v: (v is not None, v))
        mapping = spark.createDataFrame(
            [(i, v) for i, v in enumerate(runs)],
            T.StructType([T.StructField(RUN, T.IntegerType()), T.StructField("_value", run_field.dataType)]),
        )

        def by_run(df: DataFrame, columns: Sequence) -> DataFrame:
            own = df.select(*columns, each)
            return own.join(F.broadcast(mapping), qcol(run_col).eqNullSafe(F.col("_value")), "inner").drop(run_col, "_value")

        rows = by_run(bound, cols)
    rows = rows.withColumn("u", seeded_uniform(F.col("id"), seed))
    if run_col is not None and shared:
        names = [qcol(f) for f in features]
        counted = bound.groupBy(qcol(run_col), *names).agg(F.count(F.lit(1)).alias("rows"), F.sum("p").cast("long").alias("positives"))
        totals = by_run(counted, [*names, "rows", "positives"]).groupBy(RUN, *names)
        cells = persist(totals.agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives")))
    else:
        cells = persist(run_cells(rows, features))
    n_cells = cells.count()
    if n_cells == 0:
        raise ValueError("no rows with a 0/1 outcome to explain")
    reservoir = None
    if sample_size is not None:
        # More rows than needed give the same samples, so where cells are small nothing is sorted out.
        n = F.col("n")
        kept = _group_counts(cells, features, (RUN,)).agg(F.sum(F.least(n, F.lit(sample_size))) / F.sum(n)).first()[0]
        if kept > MOST_ROWS:
            rows = reservoir = persist(rows)
        else:
            reservoir = threshold_reservoir(rows, cells, n_cells, features, sample_size)
    return Prepared(cells, reservoir, fields, runs, run_field, rows=rows)


def _expiry(size: int):
    """Per (cell, outcome) group: the first day each row leaves the top ``size``.

    Rows are taken in (u, id) order; a row stays among the first ``size`` of
    every day until ``size`` rows ahead of it have been loaded, i.e. until
    the ``size``-th smallest loading day among the rows ahead of it.
    """

    def run(pdf):
        import heapq

        import numpy as np

        pdf = pdf.sort_values(["u", "id"], kind="stable")
        ahead: list[int] = []  # max-heap (negated) of the smallest loading days ahead
        end = np.empty(len(pdf), dtype=np.int64)
        never = np.iinfo(np.int32).max
        for i, load in enumerate(pdf["_load"].to_numpy()):
            end[i] = -ahead[0] if len(ahead) == size else never
            if len(ahead) < size:
                heapq.heappush(ahead, -int(load))
            elif load < -ahead[0]:
                heapq.heapreplace(ahead, -int(load))
        return pdf.assign(_end=end.astype(np.int32))

    return run


def replay_reservoir(per_day: DataFrame, features: Sequence[str], size: int, n_days: int) -> DataFrame:
    """Per-day reservoirs (first ``size`` by u per day and group) of cumulative runs.

    Each row of the per-loading-day reservoirs is emitted for exactly the
    days on which it is among the first ``size`` of everything loaded so
    far, so the output is the union of the per-day reservoirs and no larger.
    A group holds at most ``size`` rows per loading day.
    """
    schema = T.StructType(list(per_day.schema.fields) + [T.StructField("_end", T.IntegerType())])
    ended = per_day.groupBy(*[qcol(f) for f in features], F.col("p")).applyInPandas(_expiry(size), schema)
    last = F.least(F.col("_end"), F.lit(n_days)) - 1
    return (
        ended.where(F.col("_end") > F.col("_load"))
        .withColumn(RUN, F.explode(F.sequence(F.col("_load"), last)))
        .drop("_load", "_end")
    )


def prepare_cumulative(
    bound: DataFrame,
    features: Sequence[str],
    day_col: str,
    sample_size: int | None = DEFAULT_SAMPLE,
    seed: int = 0,
    last_day=None,
) -> Prepared:
    """One run per calendar day D, over the rows whose ``day_col`` is on or before D.

    Days run from the first day with rows to ``last_day`` (default: the last
    day with rows); days after the last load repeat the last input.

    Cells and reservoirs are built per loading day first, then each is
    replayed into every later day and re-limited, so no row is copied.
    """
    spark = bound.sparkSession
    fields = _feature_fields(bound, features)
    span = bound.agg(F.min(qcol(day_col)).alias("lo"), F.max(qcol(day_col)).alias("hi")).collect()[0]
    if span["lo"] is None:
        raise ValueError("no rows to explain")
    first, last = span["lo"], max(span["hi"], last_day) if last_day is not None else span["hi"]
    n_days = (last - first).days + 1
    if n_days > MAX_RUNS:
        raise ValueError(f"more than {MAX_RUNS} days")
    runs = [first + dt.timedelta(days=i) for i in range(n_days)]
    load = F.datediff(qcol(day_col), F.lit(first)).cast("int")
    rows = bound.select(
        load.alias("_load"),
        F.col("id"),
        *[qcol(f) for f in features],
        F.col("p").cast("double").alias("p"),
    ).withColumn("u", seeded_uniform(F.col("id"), seed))
    daily = persist(rows.groupBy("_load", *[qcol(f) for f in features]).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("p").cast("long").alias("positives")
    ))
    replay = F.explode(F.sequence(F.col("_load"), F.lit(n_days - 1)))
    cells = persist(
        daily.withColumn(RUN, replay)
        .groupBy(RUN, *[qcol(f) for f in features])
        .agg(F.sum("rows").cast("long").alias("rows"), F.sum("positives").cast("long").alias("positives"))
    )
    reservoir = None
    if sample_size is not None:
        per_day = threshold_reservoir(rows, daily, daily.count(), features, sample_size, partition=["_load"])
        reservoir = persist(replay_reservoir(per_day, features, sample_size, n_days))
    replayed_rows = rows.withColumn(RUN, replay).drop("_load")
    run_field = T.StructField(day_col, T.DateType())
    return Prepared(cells, reservoir, fields, runs, run_field, rows=replayed_rows)


# --------------------------------------------------------------------------
# The loop.


@dataclass
class RunState:
    patterns: list[dict]
    kl: dict[int, float] = field(default_factory=dict)
    finished: bool = False
    saturated: bool = False  # some estimate equals its rows' outcome exactly
    fitted: dict[int, list[dict]] = field(default_factory=dict)  # the table as fitted after each pattern


def _root(fields: Sequence[T.StructField]) -> dict:
    return {"id": 0, **{f.name: None for f in fields}, "w": 0.0, "gain": 0.0,
            "support": None, "observation": None}


def _model(states: dict[int, RunState], active: Sequence[int]) -> Model:
    return {r: states[r].patterns for r in active}


def _restrict(df: DataFrame, active: Sequence[int], total: int) -> DataFrame:
    if len(active) == total:
        return df
    return df.where(F.col(RUN).isin(list(active)))


def fit_runs(prep: Prepared, states: dict[int, RunState], active: list[int], settings: Settings) -> dict:
    """Fit the weights of every active run; updates ``states`` in place."""
    model = _model(states, active)
    models = model_table(prep.cells.sparkSession, model, prep.feature_fields)
    cells = _restrict(prep.cells, active, len(prep.runs))
    est = estimate_joined(cells, models, len(active), prep.features)
    fitted = fit_summary(signature_summary(est), model, settings.threshold, settings.max_steps)
    report = {}
    for row in fitted.collect():
        st = states[row[RUN]]
        for p in st.patterns:
            if p["id"] == row["id"]:
                p["w"] = row["weight"]
                p["support"] = int(row["n"])
                p["observation"] = row["p_mean"]
        last = max(p["id"] for p in st.patterns)
        st.kl[last] = row["kl"]
        st.saturated = bool(row["saturated"])
        report[row[RUN]] = (row["steps"], row["converged"])
    for r in report:
        states[r].fitted[max(p["id"] for p in states[r].patterns)] = [dict(p) for p in states[r].patterns]
    return report


def mine_runs(prep: Prepared, states: dict[int, RunState], active: list[int], settings: Settings) -> dict[int, dict]:
    """One mining round for every active run; returns the chosen pattern per run.

    Sample, candidates, scores and choice form a single Spark job; only the
    chosen patterns (one per run) reach the driver.
    """
    model = _model(states, active)
    models = model_table(prep.cells.sparkSession, model, prep.feature_fields)
    cells = estimate_joined(_restrict(prep.cells, active, len(prep.runs)), models, len(active), prep.features)
    # On many features pairing each cell with each sample row costs more than searching their patterns.
    searched = len(prep.features) > LISTED_FEATURES and settings.route == "auto" and len(active) == 1
    if prep.groups or searched or settings.sample_size is None and len(prep.features) > LISTED_FEATURES:
        cells = persist(cells.select(RUN, *[qcol(f) for f in prep.features], "rows", "positives", Q))
        samples: dict[int, list[dict]] = {}
        if settings.sample_size is not None:
            drawn = draw_sample(prep, models, active, settings.sample_size, exact=prep.reservoir is None or None, prefer=settings.prefer)
            for row in drawn.collect():
                samples.setdefault(row[RUN], []).append(row.asDict())
        found = {
            r: best_pattern(cells.where(F.col(RUN) == r), prep.features, model[r], prep.groups, samples.get(r), prep.place)
            for r in active
        }
        return {r: {**best, "id": max(p["id"] for p in model[r]) + 1} for r, best in found.items() if best}
    sample = None
    sample_rows = 0
    if settings.sample_size is not None:
        sample = draw_sample(prep, models, active, settings.sample_size,
                             exact=any(states[r].saturated for r in active), prefer=settings.prefer)
        sample_rows = settings.sample_size * len(active)
    candidates = score_candidates(cells, sample, prep.features, sample_rows, settings.route, len(active))
    chosen = select_pattern(candidates, models, prep.features, len(active)).collect()
    return {r[RUN]: r.asDict() for r in chosen}


def any_exact(prep: Prepared, models: DataFrame, active: list[int]) -> bool:
    """Whether some cell's estimate equals the outcome of some of its rows."""
    est = estimate_joined(_restrict(prep.cells, active, len(prep.runs)), models, len(active), prep.features)
    hit = ((F.col(Q) == 1.0) & (F.col("positives") > 0)) | ((F.col(Q) == 0.0) & (F.col("rows") > F.col("positives")))
    return bool(est.where(hit).limit(1).count())


def draw_sample(prep: Prepared, models: DataFrame, active: list[int], size: int,
                exact: bool | None = None, prefer: str = "low") -> DataFrame:
    """The residual sample of every active run, drawn from the reservoir.

    When some estimate equals its rows' outcome exactly (``exact``; found
    from the cells when not given), those rows all have key 0 and are drawn
    by id, which the reservoir does not order by; that round scans the bound
    rows instead.
    """
    if prefer not in ("low", "high"):
        raise ValueError("prefer must be 'low' or 'high'")
    if prefer == "high":
        # The largest keys come from the largest u; the reservoir keeps the
        # smallest, so this preference scans the bound rows every round.
        rows = estimate_joined(_restrict(prep.rows, active, len(prep.runs)), models, len(active), prep.features)
        return residual_sample(rows, size, len(active), descending=True).select(
            RUN, "id", *[qcol(f) for f in prep.features], "p"
        )
    if exact is None:
        exact = any_exact(prep, models, active)
    if exact:
        rows = estimate_joined(_restrict(prep.rows, active, len(prep.runs)), models, len(active), prep.features)
        return residual_sample(rows, size, len(active)).select(RUN, "id", *[qcol(f) for f in prep.features], "p")
    res = estimate_joined(_restrict(prep.reservoir, active, len(prep.runs)), models, len(active), prep.features)
    return residual_sample(res, size, len(active)).select(RUN, "id", *[qcol(f) for f in prep.features], "p")


def _state_rows(states: dict[int, RunState], fields: Sequence[T.StructField]) -> list[tuple]:
    out = []
    for run, st in states.items():
        for p in st.patterns:
            out.append((run, p["id"], *[p[f.name] for f in fields], float(p["w"]),
                        p["support"], p["observation"], float(p["gain"]),
                        st.kl.get(p["id"]), st.finished))
    return out


def _state_schema(fields: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        [T.StructField(RUN, T.IntegerType()), T.StructField("id", T.IntegerType())]
        + list(fields)
        + [
            T.StructField("w", T.DoubleType()),
            T.StructField("support", T.LongType()),
            T.StructField("observation", T.DoubleType()),
            T.StructField("gain", T.DoubleType()),
            T.StructField("kl", T.DoubleType()),
            T.StructField("finished", T.BooleanType()),
        ]
    )


def save_state(spark: SparkSession, path: str, round_no: int, states: dict[int, RunState],
               fields: Sequence[T.StructField]) -> None:
    """Persist the tables and trace after a completed round (one folder per round)."""
    df = spark.createDataFrame(_state_rows(states, fields), _state_schema(fields))
    df.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/round={round_no}")


def load_state(spark: SparkSession, path: str, fields: Sequence[T.StructField]):
    """Latest completed round and its tables, or None when nothing was saved."""
    try:
        df = spark.read.schema(
            T.StructType(list(_state_schema(fields).fields) + [T.StructField("round", T.IntegerType())])
        ).parquet(path)
        last = df.agg(F.max("round")).collect()[0][0]
    except Exception as exc:  # nothing saved yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return None
        raise
    if last is None:
        return None
    states: dict[int, RunState] = {}
    for r in df.where(F.col("round") == last).collect():
        d = r.asDict()
        st = states.setdefault(d[RUN], RunState(patterns=[]))
        st.patterns.append({"id": d["id"], **{f.name: d[f.name] for f in fields}, "w": d["w"],
                            "support": d["support"], "observation": d["observation"], "gain": d["gain"]})
        if d["kl"] is not None:
            st.kl[d["id"]] = d["kl"]
        st.finished = bool(d["finished"])
    for st in states.values():
        st.patterns.sort(key=lambda p: p["id"])
    return last, states


def train(
    prep: Prepared,
    settings: Settings | None = None,
    state_dir: str | None = None,
    stop_after_round: int | None = None,
    initial: dict[int, RunState] | None = None,
) -> dict[int, RunState]:
    """Run the whole explanation for every run; resumable from ``state_dir``.

    Runs begin with their root alone, or with the tables in ``initial``.
    """
    settings = settings or Settings()
    spark = prep.cells.sparkSession
    all_runs = list(range(len(prep.runs)))
    states = {r: RunState(patterns=[_root(prep.feature_fields)]) for r in all_runs}
    states.update(initial or {})
    start = 1
    if state_dir is not None:
        loaded = load_state(spark, state_dir, prep.feature_fields)
        if loaded is not None:
            last, saved = loaded
            states.update(saved)
            start = last + 1
    for round_no in range(start, settings.rounds + 1):
        active = [r for r in all_runs if not states[r].finished]
        if not active:
            break
        fit_runs(prep, states, active, settings)
        chosen = mine_runs(prep, states, active, settings)
        for r in active:
            pick = chosen.get(r)
            if pick is None or (settings.min_gain is not None and pick["gain"] < settings.min_gain):
                states[r].finished = True
                continue
            states[r].patterns.append(
                {"id": pick["id"], **{f: pick[f] for f in prep.features}, "w": pick["multiplier"],
                 "support": pick["support"], "observation": pick["observation"], "gain": pick["gain"]}
            )
        if state_dir is not None:
            save_state(spark, state_dir, round_no, states, prep.feature_fields)
        if stop_after_round is not None and round_no >= stop_after_round:
            return states
    # A run that stopped early was fitted in its last round; the others
    # still need the fit of their newest pattern.
    active = [r for r in all_runs if max(p["id"] for p in states[r].patterns) not in states[r].kl]
    if active:
        fit_runs(prep, states, active, settings)
    return states


def patterns_frame(prep: Prepared, states: dict[int, RunState], run_name: str | None = None) -> DataFrame:
    """The explanation tables: run value (when named), id, features and measures."""
    spark = prep.cells.sparkSession
    fields = prep.feature_fields
    rows = []
    for run, st in sorted(states.items()):
        value = prep.runs[run]
        for p in sorted(st.patterns, key=lambda p: p["id"]):
            rows.append((value, p["id"], *[p[f.name] for f in fields], p["support"],
                         p["observation"], float(p["w"]), float(p["gain"]), st.kl.get(p["id"])))
    run_type = prep.run_field.dataType if prep.run_field is not None else T.IntegerType()
    schema = T.StructType(
        [T.StructField("_value", run_type), T.StructField("id", T.IntegerType())]
        + list(fields)
        + [
            T.StructField("support", T.LongType()),
            T.StructField("observation", T.DoubleType()),
            T.StructField("multiplier", T.DoubleType()),
            T.StructField("gain", T.DoubleType()),
            T.StructField("kl", T.DoubleType()),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    if run_name is None:
        return df.drop("_value")
    return df.withColumnRenamed("_value", run_name)


def trace_frame(prep: Prepared, states: dict[int, RunState], run_name: str | None = None) -> DataFrame:
    """Divergence after each pattern was added and the weights refitted."""
    spark = prep.cells.sparkSession
    rows = []
    for run, st in sorted(states.items()):
        for pid in sorted(st.kl):
            rows.append((prep.runs[run], pid, st.kl[pid]))
    run_type = prep.run_field.dataType if prep.run_field is not None else T.IntegerType()
    schema = T.StructType(
        [T.StructField("_value", run_type), T.StructField("round", T.IntegerType()),
         T.StructField("kl", T.DoubleType())]
    )
    df = spark.createDataFrame(rows, schema)
    if run_name is None:
        return df.drop("_value")
    return df.withColumnRenamed("_value", run_name)
