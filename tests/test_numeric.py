"""The explanation of a number against the same rounds worked out row by row."""

import hashlib
import itertools
import math

import pytest

from lattix.plans.numeric import explain_number, explain_temperature
from lattix.schema import FEATURES


def _direct(rows, rounds=9, size=100):
    """``rows`` of (id, feature values, outcome)."""
    width = len(rows[0][1])

    def matches(p, v):
        return all(x is None or x == y for x, y in zip(p, v))

    def means(p, weights):
        of = [(y, sum(w for q, w in weights.items() if matches(q, v))) for _, v, y in rows if matches(p, v)]
        return len(of), sum(y for y, _ in of) / len(of), sum(e for _, e in of) / len(of)

    weights, table = {(None,) * width: 0.0}, [[(None,) * width, 0.0]]
    while True:
        while True:
            found = [(p, *means(p, weights)) for p in weights]
            loss, worst = max((n * (a - b) ** 2, -i) for i, (_, n, a, b) in enumerate(found))
            if loss <= 1:
                break
            p, _, a, b = found[-worst]
            weights[p] += a - b
        estimates = [sum(w for q, w in weights.items() if matches(q, v)) for _, v, _ in rows]
        table[-1].append(sum((y - e) ** 2 for (_, _, y), e in zip(rows, estimates)))
        if len(table) > rounds:
            break
        keys = []
        for (i, v, y), e in zip(rows, estimates):
            u = int(hashlib.md5(f"0:{i}".encode()).hexdigest()[:8], 16) / 2**32
            keys.append((abs(y - e) / (1 - u), i, str(v), v))
        sample = {v for *_, v in sorted(keys)[:size]}
        options = {p for v in sample for p in itertools.product(*[(None,) if x is None else (None, x) for x in v])} - weights.keys()
        if not options:
            break
        scored = []
        for p in options:
            n, a, b = means(p, weights)
            scored.append((-round(n * (a - b) ** 2, 6), sum(x is not None for x in p), [(x is not None, x) for x in p], p, a - b))
        gain, _, _, p, weight = min(scored)
        weights[p] = weight
        table.append([p, -gain])
    return [(*p, *means(p, weights)[:2], weights[p], gain, sse) for p, gain, sse in table]


def test_equals_the_direct_rounds(spark):
    # Made-up rows with NULLs, repeats and outcomes that are no numbers.
    rows = [(n, (n % 3 or None, "xyz"[n % 5 % 3]), 20 + 5 * (n % 3 == 1) - 3 * (n % 5 == 2) + n % 7 / 10) for n in range(400)]
    rows += rows[:9]
    odd = [(1000, (1, "x"), None), (1001, (1, "x"), math.nan), (1002, (1, "x"), math.inf)]
    table = spark.createDataFrame([(i, *v, y) for i, v, y in rows + odd], "id int, a int, b string, y double")
    found = [tuple(r)[1:] for r in explain_number(table, "y", ["a", "b"]).orderBy("id").collect()]
    expected = _direct(rows)
    assert len(found) == len(expected) > 5
    for f, e in zip(found, expected):
        assert f[:3] == e[:3] and f[3:] == pytest.approx(e[3:], abs=1e-5)
    assert explain_number(table.limit(0), "y", ["a", "b"]).count() == 0


def test_temperature(spark, sf_small):
    table = explain_temperature(spark, sf_small).orderBy("id").collect()
    assert [r.id for r in table] == list(range(10)) and len({r[1:7] for r in table}) == 10
    assert all(a.sse > b.sse for a, b in zip(table, table[1:]))
    assert table[0].support == spark.read.parquet(f"{sf_small}/room_frames.parquet").where("abs(temp_c) < double('inf')").count()
    assert len(FEATURES) == 6
