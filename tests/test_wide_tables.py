"""Tables with many features: the search finds what listing every pattern finds."""

import random
import time

import pytest
from pyspark.sql import functions as F

from lattix.operators import best_pattern as search
from lattix.operators.best_pattern import best_pattern, constant_sums
from lattix.operators.mining import expand_to_ancestors, score_candidates, select_pattern
from lattix.operators.model import Q, RUN, model_table, feature_fields_of
from lattix.plans.explain import explain
from lattix.plans.train import Settings

FEATURES = ["a", "b", "c", "d", "e"]


def _cells(spark, seed):
    # Made-up cells with NULLs, ties, equal columns and estimates that differ by cell.
    random.seed(seed)
    rows = []
    for _ in range(300):
        a, b, c = (random.choice([None, 0, 1, 2]) for _ in range(3))
        n = random.choice([1, 1, 2, 30])
        positives = sum(random.random() < (0.7 if a == 1 and b == 2 else 0.1) for _ in range(n))
        rows.append((0, a, b, c, a, random.choice(["x", "y", "", None]), n, positives, random.choice([0.1, 0.2, 0.6])))
    return spark.createDataFrame(rows, f"{RUN} int, a int, b int, c int, d int, e string, rows bigint, positives bigint, {Q} double")


@pytest.mark.parametrize("seed", range(4))
def test_equals_listing_all_patterns(spark, seed):
    cells = _cells(spark, seed)
    known = [{"id": 0, **dict.fromkeys(FEATURES), "w": 0.0}]
    for _ in range(3):
        models = model_table(spark, {0: known}, feature_fields_of(cells, FEATURES))
        expected = select_pattern(score_candidates(cells, None, FEATURES), models, FEATURES, 1).first().asDict()
        found = best_pattern(cells, FEATURES, known)
        assert {f: found[f] for f in FEATURES} == {f: expected[f] for f in FEATURES}
        for name in ("support", "observation", "gain", "multiplier"):
            assert found[name] == pytest.approx(expected[name])
        known.append({"id": len(known), **{f: found[f] for f in FEATURES}, "w": 0.0})


def test_best_of_thirty_features(spark):
    # Outcomes follow three constants together, one of which says nothing alone.
    features = [f"f{n}" for n in range(30)]
    random.seed(1)
    rows = []
    for n in range(4000):
        values = [random.randrange(3) for _ in features]
        rows.append((n, *values, int(values[3] == 1 and values[17] == 2 and values[29] == 0 or random.random() < 0.02)))
    table = spark.createDataFrame(rows, f"id int, {', '.join(f'{f} int' for f in features)}, target int")
    found = explain(table, "target", features, settings=Settings(sample_size=None, rounds=1)).patterns.where("id = 1").first()
    assert {f: found[f] for f in features if found[f] is not None} == {"f3": 1, "f17": 2, "f29": 0}


def test_ancestors_of_mostly_null_rows(spark):
    features = [f"f{n}" for n in range(20)]
    row = spark.range(200).select(*[(F.lit(n) if n % 7 == 0 else F.lit(None).cast("int")).alias(f) for n, f in enumerate(features)], F.lit(1).alias("n"))
    began = time.time()
    assert expand_to_ancestors(row, features, ["n"]).groupBy(*features).count().count() == 8
    assert expand_to_ancestors(row, features, ["n"], max_constants=1).groupBy(*features).count().count() == 4
    assert time.time() - began < 30


def test_constants_of_all_features_are_counted_in_one_pass(spark):
    features = [f"f{n}" for n in range(12)]
    cells = spark.range(50).select(*[(F.col("id") % (n + 2)).alias(f) for n, f in enumerate(features)], F.lit(1).alias("rows"), F.lit(0).alias("positives"), F.lit(0.5).alias(Q))
    jobs = []
    for some in (features[:1], features):
        group = f"constants of {len(some)}"
        spark.sparkContext.setJobGroup(group, group)
        found = constant_sums(cells, some)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
    assert [list(part["value"]) for _, part in found.groupby("feature")] == [list(range(n + 2)) for n in range(12)]


def test_constants_that_all_rows_share_are_not_combined(spark, monkeypatch):
    features = [f"f{n}" for n in range(14)]
    rows = [(*[7] * 13, n % 4, 10, 9 if n % 4 == 2 else 1, 0.3) for n in range(40)]
    cells = spark.createDataFrame(rows, f"{', '.join(f'{f} int' for f in features)}, rows bigint, positives bigint, {Q} double")
    asked, count = [], search.pattern_sums
    monkeypatch.setattr(search, "pattern_sums", lambda *a: asked.append(len(a[3])) or count(*a))
    found = best_pattern(cells, features, [dict.fromkeys(features)])
    assert {f: found[f] for f in features if found[f] is not None} == {"f13": 2}
    assert sum(asked) < 100
