"""Rows in any order of arrival, interrupted merges, and inputs of other layouts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lattix.plans import explain_jobs
from lattix.plans.explain import explain
from lattix.plans.train import Settings
from lattix.sources import tables
from lattix.sources.text import as_text, read_csv
from lattix.streaming import jobs


@pytest.fixture(scope="module")
def scattered(spark, sf_small, tmp_path_factory):
    """A copy of the tables whose frames lie in eight files, in no order of time."""
    folder = tmp_path_factory.mktemp("scattered")
    frames = tables.frames(spark, sf_small)
    frames.repartition(8, F.xxhash64("id", "loaded_at")).write.parquet(f"{folder}/room_frames.parquet")
    tables.books(spark, sf_small).write.parquet(f"{folder}/pattern_books.parquet")
    return str(folder)


@pytest.fixture
def one_file_per_batch(monkeypatch):
    whole = jobs.frame_stream
    monkeypatch.setattr(jobs, "frame_stream", lambda spark, path, max_files=None: whole(spark, path, 1))


def _sorted(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("job", ["stream_hourly_divergence", "stream_home_error_alerts", "stream_dedupe_frames"])
def test_streams_do_not_depend_on_the_order_of_arrival(spark, sf_small, scattered, one_file_per_batch, monkeypatch, job):
    monkeypatch.setattr(jobs, "MIN_FRAMES", 2)
    once = getattr(jobs, job)(spark, sf_small)
    many = getattr(jobs, job)(spark, scattered)
    if job == "stream_dedupe_frames":
        once, many = once.select("id"), many.select("id")
    assert _sorted(many) == _sorted(once)
    assert once.count()


def _rows(n):
    return [(i, i % 3, i % 2, (i // 2) % 2, i % 5, int(i % 3 == 0 and i % 2 == 0)) for i in range(n)]


def test_features_may_have_any_name(spark):
    plain = spark.createDataFrame(_rows(120), "id long, a int, b int, c int, d int, target int")
    named = plain.toDF("id", "k", "rows", "positives", "u", "target")
    settings = Settings(rounds=3, sample_size=20)
    expected = explain(plain, settings=settings).patterns.orderBy("id").collect()
    model = explain(named, settings=settings)
    assert [tuple(r) for r in model.patterns.orderBy("id").collect()] == [tuple(r) for r in expected]
    assert model.patterns.columns[1:5] == ["k", "rows", "positives", "u"]
    scored = model.transform(named)
    assert set(scored.columns) == {*named.columns, "matched", "s", "q"} and scored.count() == 120


def test_csv_columns_are_bound_by_name(spark, tmp_path):
    data = spark.createDataFrame(_rows(120), "id long, f1 int, f2 int, f3 int, f4 int, target int")
    tables_of = []
    for name, columns in (("a", data.columns), ("b", ["target", "f2", "f4", "id", "f1", "f3"])):
        data.select(*columns).write.option("header", True).csv(str(tmp_path / name))
        settings = Settings(rounds=2, sample_size=20)
        table, _ = explain_jobs.explain_csv(spark, str(tmp_path / name), str(tmp_path / f"out_{name}"), settings=settings)
        saved = spark.read.parquet(str(tmp_path / f"out_{name}" / "patterns_target"))
        assert saved.count() == table.count() == 3
        tables_of.append({r.id: (r.f1, r.f2, r.f3, r.f4, r.support) for r in table.collect()})
        back = read_csv(spark, str(tmp_path / name), data.schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, data.collect()))
    assert tables_of[0] == tables_of[1]
    with pytest.raises(ValueError, match="other"):
        read_csv(spark, str(tmp_path / "a"), data.withColumnRenamed("f1", "other").schema)


def test_saved_state_belongs_to_its_input(spark, tmp_path):
    settings = Settings(rounds=2, sample_size=20)
    small = spark.createDataFrame(_rows(60), "id long, a int, b int, c int, d int, target int")
    large = spark.createDataFrame(_rows(600), small.schema)
    state = str(tmp_path / "state")
    explain(small, settings=settings, state_dir=state)
    with_state = explain(large, settings=settings, state_dir=state).patterns.orderBy("id").collect()
    assert with_state == explain(large, settings=settings).patterns.orderBy("id").collect()


def test_text_does_not_depend_on_the_session_zone(spark):
    rows = spark.sql(
        "SELECT timestamp'2026-03-08 02:30:00 UTC' AS at, 5.0E-4D AS small, -1.25E-7D AS less, 1.5E10D AS large, 12345678.5D AS odd, 21.5D AS plain"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = tuple(as_text(rows).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == "2026-03-08 02:30:00"
    assert got[1:] == ("0.0005", "-0.000000125", "15000000000.0", "12345678.5", "21.5")
