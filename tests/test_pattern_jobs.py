"""Catalogues of patterns against listing every pattern of every row."""

import collections
import datetime as dt
import hashlib
import math
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from lattix.functions.hashing import seeded_numbers, seeded_uniform
from lattix.operators.frequent import estimate_by_tables, closed_only, frequent_patterns, matching_patterns
from lattix.plans.pattern_jobs import closed_patterns, riskiest_known_pattern, shuffled_cells, significant_patterns
from lattix.schema import FEATURES


def _generalised(values):
    out = [()]
    for v in values:
        out = [p + (x,) for p in out for x in ([None] if v is None else [None, v])]
    return out


def _rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def _supports(rows):
    found = collections.defaultdict(lambda: [0, 0])
    for (values, target), n in collections.Counter(rows).items():
        for p in _generalised(values):
            found[p][0] += n
            found[p][1] += n * target
    return found


def test_closed_patterns(spark, sf_small):
    homes = {h.home_id: h for h in _rows(spark, sf_small, "homes")}
    rows = [
        ((*(f[c] for c in FEATURES), f.home_id, homes[f.home_id].region, homes[f.home_id].home_type), f.target)
        for f in _rows(spark, sf_small, "room_frames")
        if f.target in (0, 1)
    ]
    frequent = {p: tuple(s) for p, s in _supports(rows).items() if s[0] >= 50}
    wider = {(p[:n] + (None,) + p[n + 1 :], s[0]) for p, s in frequent.items() for n, v in enumerate(p) if v is not None}
    expected = {(*p, *s) for p, s in frequent.items() if (p, s[0]) not in wider}
    assert {tuple(r) for r in closed_patterns(spark, sf_small).collect()} == expected


def test_riskiest_known_pattern(spark, sf_small):
    features, since = ["home_id", *FEATURES], dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc).timestamp()
    frames = _rows(spark, sf_small, "room_frames")
    new = {f.id: tuple(f[c] for c in features) for f in frames if f.slot_start.timestamp() >= since}
    earlier = [(tuple(f[c] for c in features), f.target) for f in frames if f.id not in new and f.target in (0, 1)]
    known = {p: s for p, s in _supports(earlier).items() if s[0] >= 50}

    def order(p):
        n, k = known[p]
        return (-k / n, -n, sum(v is not None for v in p), [(v is not None, v) for v in p])

    expected = set()
    for i, values in new.items():
        best = min((p for p in _generalised(values) if p in known), key=order)
        expected.add((i, *best, known[best][0], known[best][1] / known[best][0]))
    assert {tuple(r) for r in riskiest_known_pattern(spark, sf_small).collect()} == expected


def test_significant_patterns(spark, sf_small):
    rows = [(f.id, tuple(f[c] for c in FEATURES), f.target) for f in _rows(spark, sf_small, "room_frames") if f.target in (0, 1)]
    positives = sum(t for _, _, t in rows)
    rate = positives / len(rows)

    def gain(n, k):
        a = k / n
        return n * sum(x * math.log2(x / y) for x, y in ((a, rate), (1 - a, 1 - rate)) if x)

    best = []
    for shuffle in range(1, 20):
        drawn = sorted((int(hashlib.md5(f"{shuffle}:{i}".encode()).hexdigest()[:8], 16), i, str(v), v) for i, v, _ in rows)
        sums = _supports([(v, int(n < positives)) for n, (*_, v) in enumerate(drawn)])
        best.append(round(max(gain(*s) for s in sums.values()), 6))
    expected = {}
    for p, (n, k) in _supports([(v, t) for _, v, t in rows]).items():
        value = (1 + sum(b >= round(gain(n, k), 6) for b in best)) / 20
        if value <= 0.05:
            expected[p] = (n, k, gain(n, k), value)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in significant_patterns(spark, sf_small, shuffles=19).collect()}
    assert found.keys() == expected.keys() and expected
    for p, values in found.items():
        assert values == pytest.approx(expected[p])


def test_numbers_of_many_seeds_are_those_of_each(spark):
    ids = [0, 7, -5, 5_000_000_000_001, 2**63 - 1, -(2**63)]
    for seed, numbers in zip(range(8, 102), seeded_numbers(np.array(ids), range(8, 102))):
        assert numbers.tolist() == [int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) for i in ids]
    drawn = spark.createDataFrame([(i,) for i in ids], "id long").select(seeded_uniform(F.col("id"), 101)).collect()
    assert [r[0] * 2**32 for r in drawn] == numbers.tolist()


@pytest.mark.parametrize("copies", [1, 400])
def test_shuffles_give_the_outcome_to_the_first_rows(spark, copies):
    """Also where many copies of a row lie on both sides of the last one."""
    rows = [(i, i % 3, None, 1, 0, i % 2, "v" if i % 5 else None) for i in range(40) for _ in range(copies if i % 4 else 1)]
    frames = spark.createDataFrame(rows, "id long, room int, mode int, light int, motion int, door int, firmware string")
    positives, expected = len(rows) // 3, collections.defaultdict(lambda: [0] * 13)
    for _, *values in rows:
        expected[tuple(values)][0] += 1
    for shuffle in range(1, 13):
        order = sorted(rows, key=lambda r: (hashlib.md5(f"{shuffle}:{r[0]}".encode()).hexdigest()[:8], r[0]))
        for _, *values in order[:positives]:
            expected[tuple(values)][shuffle] += 1
    found = shuffled_cells(frames, len(rows), positives, 12).collect()
    assert {tuple(r)[:6]: r.counts for r in found} == expected


def test_a_million_patterns(spark):
    """Rows are looked up by their own values, so the number of patterns hardly matters."""
    patterns = spark.range(1_000_000).selectExpr("CAST(id AS INT) a", "IF(id % 2 = 0, CAST(id % 7 AS INT), NULL) b", "CAST(NULL AS INT) c")
    rows = spark.createDataFrame([(1, 6, None), (2, 2, 5), (2, 3, 5), (None, 2, 5)], "a int, b int, c int")
    found = matching_patterns(rows, patterns, ["a", "b", "c"]).select("a", "b", "pattern.*").collect()
    assert sorted(map(tuple, found)) == [(1, 6, 1, None, None), (2, 2, 2, 2, None)]


def test_rows_of_a_home_are_dealt_once(spark):
    """All patterns that fix the first feature are counted where its rows lie, and give the closed ones without the implied ones."""
    rows = [(h, h % 2 or None, str(i % 3), i % (h + 1), 1 + i % 2, i % 2) for h in range(4) for i in range(12)]
    cells = spark.createDataFrame([*rows, (None, 1, "0", 0, 5, 2)], "home int, region int, a string, b int, rows bigint, positives bigint")
    features = ["home", "region", "a", "b"]
    frequent = frequent_patterns(cells, features, 5)
    plan = frequent._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*\bhome#", plan)) == 1
    few = frequent_patterns(cells, features, 5, implied=False)
    assert few.count() < frequent.count()
    closed = set(map(tuple, closed_only(frequent, features).collect()))
    assert closed and closed == set(map(tuple, closed_only(few, features).collect()))


def test_rows_meet_only_patterns_of_their_home(spark):
    """A row is not looked up for sets of features that no pattern of its home fixes."""
    patterns = spark.createDataFrame([(1, 1, None), (2, None, 2), (None, 3, 2)], "home int, a int, b int")
    rows = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 3, 2), (None, 3, 2)], "home int, a int, b int")
    found = matching_patterns(rows, patterns, ["home", "a", "b"]).select("home", "a", "b", "pattern.*").collect()
    assert set(map(tuple, found)) == {(1, 1, 2, 1, 1, None), (2, 1, 2, 2, None, 2), (3, 3, 2, None, 3, 2), (None, 3, 2, None, 3, 2)}


def test_no_rows_and_no_patterns(spark):
    cells = spark.createDataFrame([], "a int, b string, rows bigint, positives bigint")
    frequent = frequent_patterns(cells, ["a", "b"], 1)
    assert closed_only(frequent, ["a", "b"]).count() == 0
    assert matching_patterns(cells, frequent, ["a", "b"]).count() == 0


def test_estimates_under_a_million_patterns(spark):
    """Each row is estimated under each table, also where none of a table's patterns match it."""
    many = spark.range(1_000_000).selectExpr("1 _run", "CAST(id AS INT) id", "CAST(id AS INT) a", "CAST(NULL AS STRING) b", "0.5D w")
    more = spark.createDataFrame([(1, 2_000_000, None, None, 1.0), (2, 7, 3, "x", -1100.0), (2, 5, 3, None, 2.0)], "_run int, id int, a int, b string, w double")
    rows = spark.createDataFrame([(1, 3, "x"), (2, 3, "x"), (3, None, ""), (4, 5, None)], "id int, a int, b string")
    found = estimate_by_tables(rows, many.union(more), ["a", "b"])
    assert {(r.id, r._run): (r._matched, r._s, r._q) for r in found.collect()} == {
        **{(i, 1): ([3, 2_000_000], 1.5, 1 / (1 + 2**-1.5)) for i in (1, 2)},
        **{(i, 2): ([5, 7], -1098.0, 0.0) for i in (1, 2)},
        (3, 1): ([2_000_000], 1.0, 1 / 1.5),
        (4, 1): ([5, 2_000_000], 1.5, 1 / (1 + 2**-1.5)),
        (3, 2): ([], 0.0, 0.5),
        (4, 2): ([], 0.0, 0.5),
    }
