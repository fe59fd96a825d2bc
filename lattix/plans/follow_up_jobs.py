"""Questions about an explanation itself: is it stable, how long should it be, what is new in it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.functions.measures import cell_loss
from lattix.operators.cells import feature_cells
from lattix.operators.fit import pattern_measures
from lattix.operators.model import Q, RUN, estimate_by_run, estimate_joined, model_table
from lattix.plans.common import valid_frames
from lattix.plans.explain import explain
from lattix.plans.train import RunState, Settings, prepare, train
from lattix.schema import FEATURES

SEEDS = 10
FOLDS, MOST_PATTERNS = 5, 20
SHIFT_START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def seed_stability(spark: SparkSession, sf_dir: str, seeds: int = SEEDS) -> DataFrame:
    """Every pattern found under any of the sample seeds: in how many tables, and how well those fit.

    All seeds' tables are built in the same Spark jobs.
    """
    frames = valid_frames(spark, sf_dir).select("id", *FEATURES, "target")
    rows = frames.withColumn("seed", F.sequence(F.lit(0), F.lit(seeds - 1)))
    tables = explain(rows, "target", FEATURES, run_col="seed", seed_by_run=True).patterns
    last = tables.groupBy("seed").agg(F.max_by("kl", "id").alias("final"))
    return tables.join(last, "seed").groupBy(*FEATURES).agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.min("id").cast("int").alias("first_id"),
        F.min("final").alias("kl_min"),
        F.avg("final").alias("kl_mean"),
        F.max("final").alias("kl_max"),
    )


def choose_pattern_count(spark: SparkSession, sf_dir: str, folds: int = FOLDS, most: int = MOST_PATTERNS) -> DataFrame:
    """Divergence on homes trained on and on homes left out, by the number of patterns."""
    frames = valid_frames(spark, sf_dir).select("id", *FEATURES, "target", F.pmod("home_id", F.lit(folds)).cast("int").alias("own"))
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("own"))
    model = explain(frames.withColumn("fold", others), "target", FEATURES, run_col="fold", settings=Settings(rounds=most - 1))
    # One table for each fold and number of patterns: folds x most in all.
    stages, train_kl = {}, {}
    for run, state in model.states.items():
        for n in range(most):
            last = min(n, max(state.fitted))
            stages[run * most + n], train_kl[run * most + n] = state.fitted[last], state.kl[last]
    run_of = F.create_map(*[F.lit(x) for run, fold in enumerate(model.prep.runs) for x in (fold, run * most)])
    cells = feature_cells(frames, FEATURES, keys=["own"])
    first = F.try_element_at(run_of, F.col("own"))
    cells = cells.select(
        F.explode(F.sequence(first, first + most - 1)).alias(RUN),
        *[F.col(f).alias(alias) for alias, f in model.names.items()],
        "rows",
        "positives",
    )
    fields = model.prep.feature_fields
    scored = estimate_joined(cells, model_table(spark, stages, fields), len(stages), [f.name for f in fields])
    loss = F.sum(cell_loss(F.col("rows"), F.col("positives"), F.col(Q)))
    test_kl = {r[RUN]: r.kl for r in scored.groupBy(RUN).agg(loss.alias("kl")).collect()}
    sums = [[sum(kl[s] for s in test_kl if s % most == n) for kl in (train_kl, test_kl)] for n in range(most)]
    best = min(range(most), key=lambda n: (round(sums[n][1], 6), n))
    rows = [(n + 1, float(a), float(b), n == best) for n, (a, b) in enumerate(sums)]
    return spark.createDataFrame(rows, "patterns int, train_kl double, test_kl double, best boolean")


def explain_error_shift(spark: SparkSession, sf_dir: str, start: dt.datetime = SHIFT_START) -> DataFrame:
    """An explanation of earlier frames, carried on over later ones alone: what is new in the errors."""
    frames = valid_frames(spark, sf_dir).select("id", *FEATURES, "target", "slot_start")
    later = F.unix_micros("slot_start") >= F.lit(int(start.timestamp() * 1_000_000))
    before = explain(frames.where(~later), "target", FEATURES)
    carried = before.states[0].patterns
    aliased = [F.col(f).alias(alias) for alias, f in before.names.items()]
    settings = Settings()
    rows = frames.where(later).select("id", *aliased, F.col("target").cast("double").alias("p"))
    final, fields = carried, before.prep.feature_fields
    # Without later frames there is nothing new to find.
    if not rows.isEmpty():
        prep = prepare(rows, list(before.names), None, settings.sample_size, settings.seed)
        final = train(prep, settings, initial={0: RunState(patterns=[dict(p) for p in carried])})[0].patterns
    cells = feature_cells(frames.withColumn(RUN, later.cast("int")), FEATURES, keys=[RUN]).select(RUN, *aliased, "rows", "positives")
    matched = pattern_measures(estimate_by_run(cells, {0: final, 1: final}, fields)).collect()
    found = {(r[RUN], r.id): (r.n, r.positives / r.n) for r in matched}
    weights = {p["id"]: p["w"] for p in carried}
    table = []
    for p in final:
        then, now = (found.get((period, p["id"]), (0, None)) for period in (0, 1))
        gain = None if p["id"] in weights else float(p["gain"])
        table.append((p["id"], *[p[a] for a in before.names], *then, *now, weights.get(p["id"]), float(p["w"]), gain))
    features = ", ".join(f"{f} {frames.schema[f].dataType.simpleString()}" for f in FEATURES)
    return spark.createDataFrame(
        table,
        f"id int, {features}, earlier_support bigint, earlier_observation double, support bigint, observation double, "
        "earlier_multiplier double, multiplier double, gain double",
    )
