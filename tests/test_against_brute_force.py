"""Full explanation runs against the direct single-machine statement in brute.py."""

import os

import pandas as pd
import pytest

from lattix.plans.explain import explain
from lattix.plans.train import Settings
from lattix.schema import FEATURES
from lattix.sources import tables

from brute import explain as brute_explain


def _compare(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g["id"] == w["id"]
        assert tuple(g[f] for f in FEATURES) == tuple(w[f] for f in FEATURES)
        assert g["support"] == w["support"]
        assert g["observation"] == pytest.approx(w["observation"], abs=1e-9)
        assert g["gain"] == pytest.approx(w["gain"], abs=1e-6)
        assert g["multiplier"] == pytest.approx(w["multiplier"], abs=1e-6)
        assert g["kl"] == pytest.approx(w["kl"], abs=1e-5)


@pytest.mark.parametrize("folder,rounds,sample", [("sf0.001", 9, True), ("odd", 4, True), ("sf0.001", 3, False)])
def test_explanation_matches_direct_statement(spark, data_dir, folder, rounds, sample):
    path = os.path.join(data_dir, folder)
    frames = tables.frames(spark, path)
    settings = Settings(rounds=rounds, sample_size=100 if sample else None)
    got = [r.asDict() for r in explain(frames, "target", FEATURES, settings=settings).patterns.orderBy("id").collect()]
    pdf = pd.read_parquet(os.path.join(path, "room_frames.parquet"))
    want = brute_explain(pdf, FEATURES, rounds=rounds, sample=sample)
    _compare(got, want)
