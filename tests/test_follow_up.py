"""Stability, length and shift of explanations, explanations by region, coded features."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lattix.plans import explain_jobs, follow_up_jobs, ingest_jobs
from lattix.plans.explain import explain, explain_cumulative
from lattix.plans.train import Settings
from lattix.schema import FEATURES
from lattix.sources import tables
from lattix.sources.versioned import latest, versions


def _patterns(rows):
    return {tuple(r[f] for f in FEATURES): r for r in rows}


def _loss(rows, model):
    """Summed row losses of frames under a model, row by row."""
    q, p = F.col("q"), F.col("target")
    loss = F.when(p == q, 0.0).when(p == 1, -F.log2(F.greatest(q, F.lit(2.0**-9)))).otherwise(-F.log2(F.greatest(1 - q, F.lit(2.0**-9))))
    return model.transform(rows).agg(F.sum(loss)).first()[0]


@pytest.fixture(scope="module")
def valid(spark, sf_small):
    return tables.frames(spark, sf_small).where(F.col("target").isin(0, 1))


def test_seeds_agree_with_single_runs(spark, sf_small, valid):
    found = _patterns(follow_up_jobs.seed_stability(spark, sf_small, seeds=2).collect())
    single = [explain(valid, "target", FEATURES, settings=Settings(seed=s)).patterns.collect() for s in (0, 1)]
    finals = [max(rows, key=lambda r: r.id).kl for rows in single]
    assert set(found) == set(_patterns(single[0])) | set(_patterns(single[1]))
    assert sum(r.runs for r in found.values()) == len(single[0]) + len(single[1])
    root = found[(None,) * len(FEATURES)]
    assert (root.runs, root.first_id) == (2, 0)
    assert (root.kl_min, root.kl_max) == pytest.approx((min(finals), max(finals)))


def test_left_out_homes_are_measured_directly(spark, sf_small, valid):
    got = follow_up_jobs.choose_pattern_count(spark, sf_small, folds=2, most=3).orderBy("patterns").collect()
    assert [r.patterns for r in got] == [1, 2, 3] and sum(r.best for r in got) == 1
    train_kl = test_kl = 0.0
    for fold in (0, 1):
        own = F.pmod("home_id", F.lit(2)) == fold
        model = explain(valid.where(~own), "target", FEATURES, settings=Settings(rounds=2))
        train_kl, test_kl = train_kl + _loss(valid.where(~own), model), test_kl + _loss(valid.where(own), model)
    assert (got[2].train_kl, got[2].test_kl) == pytest.approx((train_kl, test_kl), rel=1e-6)


def test_shift_carries_the_earlier_table_on(spark, sf_small, valid):
    got = sorted(follow_up_jobs.explain_error_shift(spark, sf_small).collect(), key=lambda r: r.id)
    later = F.col("slot_start") >= F.lit(follow_up_jobs.SHIFT_START)
    earlier = explain(valid.where(~later), "target", FEATURES).patterns.orderBy("id").collect()
    assert [r.id for r in got] == list(range(len(got))) and len(_patterns(got)) == len(got) > len(earlier)
    assert [r.earlier_multiplier for r in got[: len(earlier)]] == pytest.approx([r.multiplier for r in earlier])
    assert all((r.gain is None) == (r.id < len(earlier)) == (r.earlier_multiplier is not None) for r in got)
    assert (got[0].earlier_support, got[0].support) == (valid.where(~later).count(), valid.where(later).count())
    assert all(r.multiplier == r.earlier_multiplier for r in got if not r.support)


def test_regions_cover_all_rows(spark, sf_small, valid):
    roots = explain_jobs.explain_by_region(spark, sf_small).where("id = 0").collect()
    assert sum(r.support for r in roots) == valid.count()
    assert len(roots) == len({r.region for r in roots}) > 1


def test_codes_never_change(spark, sf_small, valid, tmp_path):
    coded = ingest_jobs.encode_frame_features(spark, sf_small)
    assert coded.count() == valid.select("id").distinct().count()
    assert set(dict(coded.dtypes).values()) == {"int", "bigint"}
    path = str(tmp_path / "codes")
    days = [[("b", "2026-03-02"), ("", "2026-03-02")], [("b", "2026-03-02"), ("a", "2026-03-03"), ("c", "2026-03-03")], [("a", "2026-03-01")]]
    for seen in days:
        ingest_jobs.extend_codes(spark, path, spark.createDataFrame(seen, "version string, day string"))
    assert dict(latest(spark, path).collect()) == {"": 0, "b": 1, "a": 2, "c": 3}
    assert versions(spark, path) == [1, 2]
    texts = spark.createDataFrame([(t,) for t in ["3.1-RC ", " 3.1-rc", "3.1-Rc", "", " ", None]], "t string")
    assert [r[0] for r in texts.select(ingest_jobs.firmware_version(F.col("t"))).collect()] == ["3.1-rc"] * 3 + ["", "", None]


def test_no_later_frames_leave_the_earlier_table(spark, sf_small):
    end = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    got = follow_up_jobs.explain_error_shift(spark, sf_small, end).collect()
    assert got and all((r.support, r.observation, r.gain) == (0, None, None) and r.multiplier == r.earlier_multiplier for r in got)


def test_codes_after_an_empty_dictionary(spark, tmp_path):
    path = str(tmp_path / "codes")
    seen = "version string, day string"
    assert ingest_jobs.extend_codes(spark, path, spark.createDataFrame([], seen)).count() == 0
    found = ingest_jobs.extend_codes(spark, path, spark.createDataFrame([("b", "1"), ("a", "2")], seen)).collect()
    assert sorted(map(tuple, found)) == [("a", 1), ("b", 0)]


def test_cumulative_tables_take_any_feature_names(spark):
    rows = [(n, n % 2, n % 3, dt.date(2026, 3, 1 + n % 2), int(n % 6 == 1)) for n in range(120)]
    table = spark.createDataFrame(rows, "id int, rows int, u int, day date, target int")
    found = explain_cumulative(table, "day", features=["rows", "u"], settings=Settings(rounds=1)).patterns
    assert found.columns[:4] == ["day", "id", "rows", "u"] and found.select("day").distinct().count() == 2


def test_rows_of_several_tables(spark):
    rows = [(n, n % 3, n % 2, [0, 1] if n % 5 else [1], int(n % 6 == 1)) for n in range(120)] + [(200, 1, 1, [], 1)]
    table = spark.createDataFrame(rows, "id int, a int, b int, part array<int>, target int")
    found, repeated = (
        explain(t, "target", ["a", "b"], run_col="part", settings=Settings(rounds=2), seed_by_run=True).patterns.orderBy("part", "id").collect()
        for t in (table, table.withColumn("part", F.explode("part")))
    )
    assert found == repeated and {r.part: r.support for r in found if r.id == 0} == {0: 96, 1: 120}


@pytest.mark.parametrize("job", [follow_up_jobs.seed_stability, follow_up_jobs.choose_pattern_count])
def test_frames_are_handed_over_once(spark, sf_small, valid, monkeypatch, job):
    class Handed(Exception):
        pass

    def take(df, *_, **__):
        raise Handed(df.count())

    monkeypatch.setattr(follow_up_jobs, "explain", take)
    with pytest.raises(Handed, match=f"^{valid.count()}$"):
        job(spark, sf_small)
