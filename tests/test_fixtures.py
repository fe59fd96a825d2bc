"""Hand-worked small tables: one mining round and a short end-to-end run."""

import pytest
from pyspark.sql import functions as F

from lattix.operators import mining
from lattix.operators.model import Q, RUN, model_table
from lattix.plans.explain import explain
from lattix.plans.train import Settings


def test_four_rows_one_round(spark):
    rows = [(1, 1, 1, 1), (2, 1, 2, 1), (3, 2, 1, 0), (4, None, 1, 0)]
    df = spark.createDataFrame(rows, "id int, a int, b int, target int")
    cells = df.groupBy("a", "b").agg(F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("positives"))
    cells = cells.withColumn(RUN, F.lit(0)).withColumn(Q, F.lit(0.5))
    sample = df.where(F.col("id").isin(1, 2)).withColumn(RUN, F.lit(0))
    lcas = {(r["a"], r["b"]): (r["pairs"], r["sum_p"], r["sum_q"])
            for r in mining.lca_aggregate(cells, sample, ["a", "b"], 2).collect()}
    assert lcas == {(1, 1): (1, 1.0, 0.5), (1, 2): (1, 1.0, 0.5), (1, None): (2, 2.0, 1.0),
                    (None, 1): (2, 0.0, 1.0), (None, None): (2, 0.0, 1.0)}
    expanded = mining.expand_ancestors(mining.lca_aggregate(cells, sample, ["a", "b"], 2), ["a", "b"])
    assert expanded.count() == 13
    for route in ("lca", "ancestors"):
        scored = {(r["a"], r["b"]): r for r in mining.score_candidates(cells, sample, ["a", "b"], 2, route).collect()}
        assert scored[(1, None)]["support"] == 2 and scored[(1, None)]["gain"] == pytest.approx(2.0)
        assert scored[(None, 1)]["support"] == 3
        assert scored[(None, 1)]["gain"] == pytest.approx(0.245112, abs=1e-6)
        assert scored[(None, 1)]["multiplier"] == pytest.approx(-0.584963, abs=1e-6)
        assert scored[(None, 2)]["gain"] == pytest.approx(1.0)
        assert scored[(None, None)]["gain"] == 0.0
        fields = [f for f in df.schema.fields if f.name in ("a", "b")]
        root = model_table(spark, {0: [{"id": 0, "a": None, "b": None, "w": 0.0}]}, fields)
        cands = mining.score_candidates(cells, sample, ["a", "b"], 2, route)
        best = mining.select_pattern(cands, root, ["a", "b"], 1).collect()
        assert [(b["id"], b["a"], b["b"]) for b in best] == [(1, 1, None)]


def small_table(spark):
    # rows / positives per (room, light, motion), made up for the test
    counts = {
        (0, 0, 0): (30, 3), (0, 0, 1): (20, 2), (0, 1, 0): (25, 2), (0, 1, 1): (15, 3),
        (1, 0, 0): (20, 17), (1, 0, 1): (16, 14), (1, 1, 0): (24, 5), (1, 1, 1): (10, 2),
        (2, 0, 0): (18, 0), (2, 0, 1): (22, 12), (2, 1, 0): (26, 0), (2, 1, 1): (14, 7),
    }
    rows, i = [], 0
    for (room, light, motion), (n, k) in sorted(counts.items()):
        for j in range(n):
            i += 1
            rows.append((i, room, light, motion, 1 if j < k else 0))
    return spark.createDataFrame(rows, "id int, room int, light int, motion int, target int")


EXPECTED = [
    (0, None, None, None, 240, 0.279167, -1.947288, 0.0, 205.035084),
    (1, 1, 0, None, 36, 0.861111, 4.000807, 38.498581, 159.435356),
    (2, 2, None, 0, 44, 0.0, -9.0, 14.635533, 144.831964),
    (3, 2, None, 1, 36, 0.527778, 2.107752, 13.053185, 131.778778),
]


@pytest.mark.parametrize("sample_size", [None, 10_000])
def test_small_end_to_end(spark, sample_size):
    df = small_table(spark)
    model = explain(df, "target", ["room", "light", "motion"],
                    settings=Settings(rounds=3, sample_size=sample_size))
    got = model.patterns.orderBy("id").collect()
    assert len(got) == len(EXPECTED)
    for r, e in zip(got, EXPECTED):
        assert (r["id"], r["room"], r["light"], r["motion"], r["support"]) == e[:5]
        assert r["observation"] == pytest.approx(e[5], abs=1e-6)
        assert r["multiplier"] == pytest.approx(e[6], abs=1e-5)
        assert r["gain"] == pytest.approx(e[7], abs=1e-5)
        assert r["kl"] == pytest.approx(e[8], abs=1e-5)
    trace = [(t["round"], t["kl"]) for t in model.trace.orderBy("round").collect()]
    assert [t[0] for t in trace] == [0, 1, 2, 3]
