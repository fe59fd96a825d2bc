import datetime as dt
import tempfile

import pytest

from lattix.functions.measures import np_pattern_loss
from lattix.plans.explain import explain
from lattix.plans.refresh_jobs import refresh
from lattix.plans.train import Settings
from lattix.schema import FEATURES

SHORT = Settings(rounds=1)


def test_days_together_or_one_at_a_time(spark, sf_small):
    frames = spark.read.parquet(f"{sf_small}/room_frames.parquet").where("loaded_at < '2026-03-08'")
    # A table made up for the test: from the sixth of March on all outcomes are turned round.
    frames = frames.selectExpr("* EXCEPT (target)", "IF(loaded_at < '2026-03-06', target, 1 - target) AS target").where("target IN (0, 1)")
    whole = refresh(frames, tempfile.mkdtemp(prefix="lattix-refresh-"), settings=SHORT)
    folder = tempfile.mkdtemp(prefix="lattix-refresh-")
    for day in (4, 6, 20):
        parts = refresh(frames, folder, dt.date(2026, 3, day), settings=SHORT)
    found = sorted(map(tuple, whole.collect()), key=lambda r: r[:3:2])
    again = sorted(map(tuple, parts.collect()), key=lambda r: r[:3:2])
    assert [r[:9] for r in found] == [r[:9] for r in again]
    days = sorted({r[0] for r in found})
    assert dt.date(2026, 3, 6) in days and found[0][1] is None
    checks = spark.read.parquet(f"{folder}/checks").collect()
    assert len({r.day for r in checks}) == len(checks) == frames.selectExpr("to_date(loaded_at)").distinct().count()
    # The loss that called for the second table, worked out from the first one's rows.
    first, second = days[:2]
    model = explain(frames.where(f"to_date(loaded_at) <= '{first}'"), "target", FEATURES, settings=SHORT)
    newer = model.transform(frames.where(f"to_date(loaded_at) > '{first}' AND to_date(loaded_at) <= '{second}'")).collect()
    losses = []
    for p in range(SHORT.rounds + 1):
        own = [r for r in newer if p in r.matched]
        if own:
            losses.append(float(np_pattern_loss(len(own), sum(r.target for r in own) / len(own), sum(r.q for r in own) / len(own))))
    assert max(losses) == pytest.approx(next(r[1] for r in found if r[0] == second))
