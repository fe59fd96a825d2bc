"""Sampling from the reservoir, label merges, resumed runs and streams."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from lattix.functions.hashing import seeded_uniform
from lattix.operators import mining
from lattix.operators.labels import current_labels, merge_into
from lattix.operators.model import RUN, estimate_joined, model_table
from lattix.plans import train as T
from lattix.plans.explain import explain
from lattix.schema import FEATURES
from lattix.sources import tables
from lattix.streaming.jobs import run_cell_stream


def _bound(spark, sf_small):
    df = tables.frames(spark, sf_small)
    return df.where(F.col("target").isin(0, 1)).select(
        "id", *FEATURES, F.col("target").cast("double").alias("p")
    )


@pytest.mark.parametrize("weight", [0.3, -2.0, 60.0])
def test_reservoir_sample_equals_full_scan(spark, sf_small, weight):
    bound = _bound(spark, sf_small)
    prep = T.prepare(bound, FEATURES, sample_size=20)
    # a made-up table: root plus one pattern, including a saturating weight
    model = {0: [{"id": 0, **{f: None for f in FEATURES}, "w": -2.5},
                 {"id": 1, **{f: None for f in FEATURES}, "room": 5, "w": weight}]}
    models = model_table(spark, model, prep.feature_fields)
    from_reservoir = T.draw_sample(prep, models, [0], 20).select("id").collect()
    rows = bound.withColumn(RUN, F.lit(0)).withColumn("u", seeded_uniform(F.col("id"), 0))
    full = mining.residual_sample(estimate_joined(rows, models, 1, FEATURES), 20).select("id").collect()
    assert sorted(r[0] for r in from_reservoir) == sorted(r[0] for r in full)


def test_candidate_routes_agree(spark, sf_small):
    bound = _bound(spark, sf_small)
    prep = T.prepare(bound, FEATURES, sample_size=30)
    model = {0: [{"id": 0, **{f: None for f in FEATURES}, "w": -3.0}]}
    models = model_table(spark, model, prep.feature_fields)
    cells = estimate_joined(prep.cells, models, 1, FEATURES)
    sample = spark.createDataFrame(T.draw_sample(prep, models, [0], 30).collect())
    a = mining.score_candidates(cells, sample, FEATURES, 30, "ancestors")
    b = mining.score_candidates(cells, sample, FEATURES, 30, "lca")
    def rows(df):
        return sorted((tuple((r[f] is not None, str(r[f])) for f in FEATURES), r["support"], round(r["gain"], 6))
                      for r in df.collect())
    assert rows(a) == rows(b)


def test_label_merge_is_idempotent_and_order_free(spark, sf_small):
    labels = tables.labels(spark, sf_small)
    base = tempfile.mkdtemp(prefix="lattix-labels-")
    one, two = f"{base}/one", f"{base}/two"
    merge_into(spark, one, labels)
    early = labels.where(F.col("label_id") % 2 == 0)
    late = labels.where(F.col("label_id") % 2 == 1)
    merge_into(spark, two, late)
    merge_into(spark, two, early)
    merge_into(spark, two, early)
    a = sorted(tuple(r) for r in current_labels(spark, one).collect())
    b = sorted(tuple(r) for r in current_labels(spark, two).collect())
    assert a == b


def test_resumed_run_equals_uninterrupted(spark, sf_small):
    frames = tables.frames(spark, sf_small)
    settings = T.Settings(rounds=4)
    whole = explain(frames, "target", FEATURES, settings=settings).patterns.orderBy("id").collect()
    state = tempfile.mkdtemp(prefix="lattix-state-")
    explain(frames, "target", FEATURES, settings=settings, state_dir=state, stop_after_round=2)
    resumed = explain(frames, "target", FEATURES, settings=settings, state_dir=state).patterns.orderBy("id").collect()
    assert [tuple(r[f] for f in ["id", *FEATURES, "support"]) for r in whole] == \
           [tuple(r[f] for f in ["id", *FEATURES, "support"]) for r in resumed]
    for a, b in zip(whole, resumed):
        assert a["multiplier"] == pytest.approx(b["multiplier"], abs=1e-9)
        assert a["kl"] == pytest.approx(b["kl"], abs=1e-6)


def test_stream_cells_survive_a_restart(spark, sf_small):
    frames = spark.read.parquet(os.path.join(sf_small, "room_frames.parquet"))
    stage = tempfile.mkdtemp(prefix="lattix-stream-")
    frames.repartition(4).write.parquet(f"{stage}/parts")
    files = sorted(f for f in os.listdir(f"{stage}/parts") if f.endswith(".parquet"))
    landing = f"{stage}/landing"
    os.makedirs(landing)
    for f in files[:2]:
        shutil.copy(f"{stage}/parts/{f}", f"{landing}/{f}")
    run_cell_stream(spark, landing, f"{stage}/restarted", max_files=1)
    for f in files[2:]:
        shutil.copy(f"{stage}/parts/{f}", f"{landing}/{f}")
    restarted = run_cell_stream(spark, landing, f"{stage}/restarted", max_files=1)
    single = run_cell_stream(spark, landing, f"{stage}/single")
    key = lambda r: tuple((x is not None, str(x)) for x in r)
    assert sorted((tuple(r) for r in restarted.collect()), key=key) == sorted((tuple(r) for r in single.collect()), key=key)
    late = (F.unix_micros("loaded_at") - F.unix_micros("slot_start")) > 2 * 86_400_000_000
    expected = frames.where(F.col("target").isin(0, 1) & ~late).count()
    assert restarted.agg(F.sum("rows")).collect()[0][0] == expected


@pytest.mark.parametrize("expected", [None, 3.0])
def test_threshold_reservoir_is_exact(spark, data_dir, expected):
    # expected=3 makes most thresholds too tight, so the exact fallback runs
    bound = _bound(spark, os.path.join(data_dir, "sf0.01"))
    rows = bound.withColumn(RUN, F.lit(0)).withColumn("u", seeded_uniform(F.col("id"), 0))
    cells = rows.groupBy(RUN, *FEATURES).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("p").cast("long").alias("positives"))
    got = T.threshold_reservoir(rows, cells, cells.count(), FEATURES, 5, expected=expected)
    want = T._first_by_u(rows, [F.col(c) for c in [RUN, *FEATURES, "p"]], 5)
    assert sorted(r["id"] for r in got.select("id").collect()) == sorted(r["id"] for r in want.select("id").collect())


def test_csv_round_trip_keeps_text_and_nulls(spark, data_dir):
    from lattix.schema import FRAMES
    from lattix.sources.text import read_csv, write_csv

    frames = tables.frames(spark, os.path.join(data_dir, "odd"))
    path = os.path.join(tempfile.mkdtemp(prefix="lattix-csv-"), "frames")
    write_csv(frames, path)
    back = read_csv(spark, path, FRAMES)
    assert back.count() == frames.count()
    assert back.exceptAll(frames).count() == 0 and frames.exceptAll(back).count() == 0
    assert back.where(F.col("firmware") == "").count() == frames.where(F.col("firmware") == "").count()


def test_csv_files_hold_few_rows(spark):
    """A file whose values span lines is read by one task, so one large partition becomes several files."""
    from lattix.sources.text import read_csv, write_csv

    path = os.path.join(tempfile.mkdtemp(prefix="lattix-csv-"), "notes")
    notes = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('line\\n', id) AS note")
    write_csv(notes, path, file_rows=300)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    back = read_csv(spark, path, notes.schema, multi_line=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, notes.collect()))


def test_many_small_cells_are_sampled_without_sorting_rows_out(spark, monkeypatch):
    from lattix.plans import explain as plan, train

    def refused(*args, **kwargs):
        raise AssertionError("rows of small cells were sorted out")

    features = [f"f{i}" for i in range(9)]
    rows = [(i, *[(i * 7 + i // (j + 2)) % 3 for j in range(9)], int(i % 5 == 0 or i % 3 == 1)) for i in range(400)]
    frames = spark.createDataFrame(rows, f"id long, {', '.join(f'{f} int' for f in features)}, target int")
    asked = {"rounds": 2, "sample_size": 10}
    monkeypatch.setattr(train, "MOST_ROWS", 2.0)
    sorted_out = plan.explain(frames, "target", features, settings=train.Settings(route="lca", **asked)).patterns.collect()
    monkeypatch.undo()
    monkeypatch.setattr(train, "threshold_reservoir", refused)
    found = plan.explain(frames, "target", features, settings=train.Settings(**asked)).patterns.collect()
    assert [r[: len(features) + 2] for r in found] == [r[: len(features) + 2] for r in sorted_out]
