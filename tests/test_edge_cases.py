"""Edge cases of the explanation run, on small tables made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from lattix.plans.explain import explain
from lattix.plans.train import Settings


def test_all_zero_outcome_converges_without_nan(spark):
    df = spark.createDataFrame([(i, i % 3, 0) for i in range(30)], "id int, a int, target int")
    model = explain(df, "target", ["a"], settings=Settings(rounds=2))
    rows = model.patterns.orderBy("id").collect()
    assert rows[0]["multiplier"] <= -9.0
    assert all(not math.isnan(r["kl"]) and r["kl"] <= 1.0 + 1e-9 for r in rows)


def test_stops_early_when_no_candidate_is_left(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, 2, 0), (4, 2, 0)], "id int, a int, target int")
    model = explain(df, "target", ["a"], settings=Settings(rounds=9))
    pats = [(r["id"], r["a"]) for r in model.patterns.orderBy("id").collect()]
    assert len(pats) == 3
    assert len({p[1] for p in pats}) == 3  # no pattern repeats
    assert sorted(r["round"] for r in model.trace.collect()) == [0, 1, 2]


def test_odd_feature_names(spark):
    rows = [(i, i % 2, i % 3, 1 if i % 2 == 0 else 0) for i in range(40)]
    df = spark.createDataFrame(rows, "id int, q int, `a b.c` int, target int")
    model = explain(df, "target", ["q", "a b.c"], settings=Settings(rounds=2))
    got = model.patterns.orderBy("id").collect()
    assert got[1]["q"] == 0 or got[1]["q"] == 1
    assert got[0]["support"] == 40


def test_feature_named_like_an_output_column_is_rejected(spark):
    df = spark.createDataFrame([(1, 1, 1)], "id int, gain int, target int")
    with pytest.raises(ValueError):
        explain(df, "target", ["gain"])


def test_invalid_outcomes_are_set_aside_or_rejected(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 2, None), (4, 2, 0)], "id int, a int, target int")
    model = explain(df, "target", ["a"], settings=Settings(rounds=1))
    assert model.patterns.where(F.col("id") == 0).collect()[0]["support"] == 2
    with pytest.raises(ValueError):
        explain(df, "target", ["a"], drop_invalid=False)


def test_null_values_match_only_the_wildcard(spark):
    rows = [(i, None if i < 10 else i % 2, 1 if i < 10 else 0) for i in range(30)]
    df = spark.createDataFrame(rows, "id int, a int, target int")
    model = explain(df, "target", ["a"], settings=Settings(rounds=3, sample_size=None))
    pats = model.patterns.collect()
    assert all(r["a"] is not None for r in pats if r["id"] > 0)
    assert sum(1 for r in pats if r["a"] is None) == 1


def test_repeated_rows_each_count(spark):
    rows = [(1, 1, 1)] * 5 + [(2, 2, 0)] * 3
    df = spark.createDataFrame(rows, "id int, a int, target int")
    model = explain(df, "target", ["a"], settings=Settings(rounds=1))
    root = model.patterns.where(F.col("id") == 0).collect()[0]
    assert root["support"] == 8
    assert root["observation"] == pytest.approx(5 / 8)


def test_empty_string_is_a_value(spark):
    rows = [(i, "" if i % 2 else "x", i % 2) for i in range(20)]
    df = spark.createDataFrame(rows, "id int, fw string, target int")
    model = explain(df, "target", ["fw"], settings=Settings(rounds=1, sample_size=None))
    got = model.patterns.where(F.col("id") == 1).collect()[0]
    assert got["fw"] in ("", "x")
    assert got["support"] == 10


def test_min_gain_stops_a_run(spark):
    rows = [(i, i % 3, i % 2, 1 if (i % 3 == 0 and i % 2 == 0) else 0) for i in range(120)]
    df = spark.createDataFrame(rows, "id int, a int, b int, target int")
    full = explain(df, "target", ["a", "b"], settings=Settings(rounds=4, sample_size=None)).patterns.collect()
    gains = sorted(r["gain"] for r in full if r["id"] > 0)
    cut = explain(df, "target", ["a", "b"],
                  settings=Settings(rounds=4, sample_size=None, min_gain=gains[-1] - 1e-9)).patterns.collect()
    assert len(cut) == 2


def test_prefer_high_samples_the_worst_explained_rows(spark, sf_small):
    from lattix.plans import train as T
    from lattix.sources import tables
    from lattix.schema import FEATURES
    from lattix.operators.model import model_table
    from brute import uniform

    frames = tables.frames(spark, sf_small)
    bound = frames.where(F.col("target").isin(0, 1)).select("id", *FEATURES, F.col("target").cast("double").alias("p"))
    prep = T.prepare(bound, FEATURES, sample_size=10)
    model = {0: [{"id": 0, **{f: None for f in FEATURES}, "w": -3.0}]}
    models = model_table(spark, model, prep.feature_fields)
    high = sorted(r["id"] for r in T.draw_sample(prep, models, [0], 10, prefer="high").collect())
    pdf = bound.toPandas()
    q = 1.0 / (1.0 + 2.0 ** 3.0)
    pdf["key"] = [abs(p - q) / (1 - uniform(int(i))) for p, i in zip(pdf["p"], pdf["id"])]
    want = sorted(pdf.sort_values(["key", "id"], ascending=[False, True]).head(10)["id"].tolist())
    assert high == want
    model_run = explain(frames, "target", FEATURES, settings=Settings(rounds=2, prefer="high"))
    assert model_run.patterns.count() == 3


def test_no_valid_rows_is_an_error(spark):
    df = spark.createDataFrame([(1, 1, 2), (2, 2, None)], "id int, a int, target int")
    with pytest.raises(ValueError):
        explain(df, "target", ["a"])


def test_transform_scores_rows_with_their_own_table(spark):
    rows = [(i, i % 2, i % 3, 1 if (i % 2 == 0) == (i % 3 == 0) else 0) for i in range(60)]
    df = spark.createDataFrame(rows, "id int, grp int, a int, target int")
    model = explain(df, "target", ["a"], run_col="grp", settings=Settings(rounds=2, sample_size=None))
    scored = {r["id"]: r for r in model.transform(df).collect()}
    for g in (0, 1):
        alone = explain(df.where(F.col("grp") == g), "target", ["a"], settings=Settings(rounds=2, sample_size=None))
        for r in alone.transform(df.where(F.col("grp") == g)).collect():
            assert scored[r["id"]]["q"] == pytest.approx(r["q"], abs=1e-12)
            assert scored[r["id"]]["matched"] == r["matched"]
