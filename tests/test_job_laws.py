"""Jobs without reference SQL, against direct computations and their laws."""

import csv
import glob
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lattix.plans import book_jobs, explain_jobs, ingest_jobs, step_jobs
from lattix.schema import FEATURES
from lattix.sources import tables

from brute import fit_table, mine_once


@pytest.fixture(scope="module")
def frames_pd(sf_small):
    return pd.read_parquet(os.path.join(sf_small, "room_frames.parquet"))


@pytest.fixture(scope="module")
def books_pd(sf_small):
    return pd.read_parquet(os.path.join(sf_small, "pattern_books.parquet")).sort_values(["book_id", "pattern_no"])


def _patterns(book):
    return [tuple(None if pd.isna(r[f]) else (int(r[f]) if f != "firmware" else r[f]) for f in FEATURES)
            for _, r in book.iterrows()]


def test_fit_weights_equals_direct_fit(spark, sf_small, frames_pd, books_pd):
    got = {(r["book_id"], r["pattern_no"]): r for r in book_jobs.fit_weights(spark, sf_small).collect()}
    for book_id, book in books_pd.groupby("book_id"):
        w, steps, converged, losses = fit_table(frames_pd, FEATURES, _patterns(book), list(book["weight"]))
        for (_, row), wj, lj in zip(book.iterrows(), w, losses):
            g = got[(book_id, row["pattern_no"])]
            assert g["weight"] == pytest.approx(wj, abs=1e-6)
            assert g["steps"] == steps and g["converged"] == converged
            assert g["loss"] == pytest.approx(lj, abs=1e-6)
            if converged:
                assert g["loss"] <= 1.0 + 1e-9


def test_apply_weight_update_changes_one_weight(spark, sf_small, books_pd):
    upd = book_jobs.apply_weight_update(spark, sf_small).toPandas().sort_values(["book_id", "pattern_no"])
    step = {(r["book_id"], r["pattern_no"]): r["new_weight"] for r in book_jobs.scaling_step(spark, sf_small).collect()}
    assert len(upd) == len(books_pd)
    for (_, a), (_, b) in zip(upd.iterrows(), books_pd.iterrows()):
        key = (a["book_id"], a["pattern_no"])
        if key in step:
            assert a["weight"] == pytest.approx(step[key])
            assert not pd.isna(a["observation"])
        else:
            assert a["weight"] == b["weight"] and pd.isna(a["observation"])


def test_mine_pattern_equals_direct_round(spark, sf_small, frames_pd, books_pd):
    book = books_pd[books_pd["book_id"] == 5]
    want = mine_once(frames_pd, FEATURES, _patterns(book), list(book["weight"]))
    got = step_jobs.mine_pattern(spark, sf_small).collect()
    assert len(got) == 1
    g = got[0]
    assert tuple(g[f] for f in FEATURES) == want[0]
    assert g["support"] == want[1] and g["id"] == book["pattern_no"].max() + 1
    assert g["gain"] == pytest.approx(want[2], abs=1e-6)
    assert g["multiplier"] == pytest.approx(want[3], abs=1e-6)
    appended = step_jobs.append_pattern(spark, sf_small).orderBy("id").collect()
    assert [r["id"] for r in appended] == list(range(len(book) + 1))


def test_snapshot_and_text_keep_every_row(spark, sf_small, frames_pd):
    snap = ingest_jobs.parquet_snapshot(spark, sf_small)
    again = ingest_jobs.parquet_snapshot(spark, sf_small)
    orig = tables.frames(spark, sf_small)
    assert snap.exceptAll(orig).count() == 0 and orig.exceptAll(snap).count() == 0
    assert again.count() == len(frames_pd)
    text = ingest_jobs.read_frames_text(spark, sf_small)
    ids = sorted(int(r["id"]) for r in text.select("id").collect())
    assert ids == sorted(frames_pd["id"].tolist())
    stamp = re.compile(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d*[1-9])?$")
    assert all(stamp.match(r["slot_start"]) for r in text.select("slot_start").collect())
    assert text.where(F.col("firmware") == "").count() == int((frames_pd["firmware"] == "").sum())


def test_saved_books_read_back_and_csv_is_ordered(spark, sf_small, books_pd):
    spark.conf.set("lattix.output.dir", os.path.join(os.path.dirname(spark.sparkContext.getCheckpointDir().replace("file:", "")), "outputs-books"))
    try:
        got = explain_jobs.save_explanation_outputs(spark, sf_small).toPandas()
        out = spark.conf.get("lattix.output.dir") + "/saved_books"
    finally:
        spark.conf.unset("lattix.output.dir")
    assert len(got) == len(books_pd)
    assert (got["firmware"] == "").sum() == (books_pd["firmware"] == "").sum()
    parts = glob.glob(f"{out}/patterns_book9_csv/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], newline="") as fh:
        lines = fh.read().splitlines()
    rows = list(csv.reader(lines))
    assert rows[0][0] == "id" and [int(r[0]) for r in rows[1:]] == sorted(int(r[0]) for r in rows[1:])
    assert any('""' in line for line in lines[1:])  # the empty firmware is quoted, unlike NULL


def test_home_type_tables_cover_their_groups(spark, sf_small, frames_pd):
    per = explain_jobs.explain_per_home_type(spark, sf_small).toPandas()
    roots = per[per["id"] == 0]
    assert roots["support"].sum() == int(frames_pd["target"].isin([0, 1]).sum())
    assert per.groupby("home_type", dropna=False)["id"].max().le(9).all()


def test_each_run_equals_a_separate_explanation(spark, sf_small):
    from lattix.plans.explain import explain
    from lattix.plans.train import Settings

    frames = tables.frames(spark, sf_small)
    homes = tables.homes(spark, sf_small).select("home_id", "home_type")
    rows = frames.join(homes, "home_id", "left")
    settings = Settings(rounds=3)
    together = explain(rows, "target", FEATURES, run_col="home_type", settings=settings).patterns
    groups = [r[0] for r in rows.select("home_type").distinct().collect()]
    cols = ["id", *FEATURES, "support"]
    for g in groups[:2]:
        cond = F.col("home_type").isNull() if g is None else F.col("home_type") == g
        alone = explain(rows.where(cond), "target", FEATURES, settings=settings).patterns.orderBy("id").collect()
        got = together.where(cond).orderBy("id").collect()
        assert [tuple(r[c] for c in cols) for r in got] == [tuple(r[c] for c in cols) for r in alone]
        for a, b in zip(got, alone):
            assert a["multiplier"] == pytest.approx(b["multiplier"], abs=1e-9)
            assert a["kl"] == pytest.approx(b["kl"], abs=1e-6)


def test_scoring_and_holdout_laws(spark, sf_small, frames_pd):
    import math

    scored = explain_jobs.score_with_learned_table(spark, sf_small).toPandas()
    assert len(scored) == len(frames_pd)
    assert all(0 in list(m) for m in scored["matched"])
    joined = scored.merge(frames_pd.drop_duplicates("id")[["id", *FEATURES]], on="id")
    per_cell = joined.groupby([joined[f].astype(str) for f in FEATURES])["q"].nunique()
    assert (per_cell == 1).all()

    got = explain_jobs.holdout_divergence(spark, sf_small).collect()[0]
    valid = frames_pd[frames_pd["target"].isin([0, 1])]
    cut = pd.Timestamp("2026-05-01", tz="UTC")
    train, test = valid[valid["slot_start"] < cut], valid[valid["slot_start"] >= cut]
    assert got["train_rows"] == len(train) and got["test_rows"] == len(test)
    r = train["target"].mean()
    q = 1.0 / (1.0 + 2.0 ** (-math.log2(r / (1 - r))))
    want = sum(-math.log2(q) if t == 1 else -math.log2(1 - q) for t in test["target"])
    assert got["test_kl_root"] == pytest.approx(want, rel=1e-9)
    assert got["test_kl"] < got["test_kl_root"] * 1.05
