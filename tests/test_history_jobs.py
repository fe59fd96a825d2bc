import itertools
import math
import random

import duckdb
import numpy as np
import pytest

from lattix.plans import history_jobs
from lattix.plans.history_jobs import OUTCOMES_AS_KNOWN_SQL, error_rate_shifts, outcomes_as_known, periods
from lattix.schema import FEATURES


def test_outcomes_as_known(spark, sf_small, monkeypatch):
    db = duckdb.connect()
    db.execute("SET timezone = 'UTC'")
    for name in ("room_frames", "presence_labels"):
        db.execute(f"CREATE VIEW {name} AS FROM '{sf_small}/{name}.parquet'")
    expected = {(i, until.timestamp(), *rest) for i, until, *rest in db.execute(OUTCOMES_AS_KNOWN_SQL).fetchall()}
    # Then with every frame of two revisions or more taken as one that has very many.
    for share in (history_jobs.HOT_SHARE, 10**9):
        monkeypatch.setattr(history_jobs, "HOT_SHARE", share)
        found = outcomes_as_known(spark, sf_small).collect()
        assert {(r.id, r.known_until.timestamp(), *r[2:]) for r in found} == expected and len(found) == len(expected)


def _cheapest(rows, positives):
    """All divisions of a short series."""
    best = None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(rows)), n) for n in range(len(rows))):
        starts, cost = [0, *cuts], 0.0
        for a, b in zip(starts, [*cuts, len(rows)]):
            n, k = sum(rows[a:b]), sum(positives[a:b])
            cost += 10 - sum(x * math.log2(x / n) for x in (k, n - k) if x)
        made = (round(cost, 6), len(starts), starts)
        best = min(best or made, made)
    return best[2]


def test_periods_are_the_cheapest():
    random.seed(2)
    for _ in range(60):
        rates = [random.choice([0.05, 0.9])] * 4 + [random.choice([0.05, 0.5])] * 5
        rows = [random.randint(1, 30) for _ in rates]
        positives = [sum(random.random() < p for _ in range(n)) for n, p in zip(rows, rates)]
        assert periods(np.array(rows), np.array(positives)) == _cheapest(rows, positives)
    # Equal costs on both sides of an hour without a lean: the earlier start is taken.
    assert periods(np.array([20, 2, 20]), np.array([0, 1, 20])) == _cheapest([20, 2, 20], [0, 1, 20])


def test_shifts_of_saved_patterns(spark, sf_small):
    found = sorted(error_rate_shifts(spark, sf_small).collect(), key=lambda r: (r.book_id, r.pattern_no, r.period))
    frames = [f for f in spark.read.parquet(f"{sf_small}/room_frames.parquet").collect() if f.target in (0, 1)]
    books = {(b.book_id, b.pattern_no): b for b in spark.read.parquet(f"{sf_small}/pattern_books.parquet").collect()}
    supports = {}
    for key, b in books.items():
        matched = [f for f in frames if all(b[c] is None or b[c] == f[c] for c in FEATURES)]
        if matched:
            supports[key] = (len(matched), sum(f.target for f in matched))
    assert {(r.book_id, r.pattern_no) for r in found} == supports.keys()
    for key, of in itertools.groupby(found, key=lambda r: (r.book_id, r.pattern_no)):
        of = list(of)
        assert [r.period for r in of] == list(range(1, len(of) + 1)) and of[0].shift is None
        assert sum(r.support for r in of) == supports[key][0]
        assert sum(r.support * r.rate for r in of) == pytest.approx(supports[key][1])
        for a, b in zip(of, of[1:]):
            assert a.first_hour <= a.last_hour < b.first_hour and b.shift == pytest.approx(b.rate - a.rate)
