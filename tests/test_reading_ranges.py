"""Patterns with ranges against listing every one that a sample row matches."""

import itertools
import math
import random

import pytest

from lattix.operators.best_pattern import best_pattern
from lattix.operators.model import Q
from lattix.plans.train import Settings

WIDTHS = [1, 2, 4]


def _gain(n, k, s):
    a, b = k / n, s / n
    return n * sum(x * math.log2(x / y) for x, y in ((a, b), (1 - a, 1 - b)) if x)


@pytest.mark.parametrize("seed", range(3))
def test_best_pattern_of_a_sample(spark, seed):
    # Made-up cells: a feature and a reading in nested ranges.
    random.seed(seed)
    cells = []
    for _ in range(200):
        a, x = random.choice([None, 0, 1]), random.choice([None, *range(-4, 12)])
        n = random.choice([1, 1, 3])
        cells.append((a, x, n, sum(random.random() < (0.6 if x in (4, 5, 6) else 0.1) for _ in range(n)), random.choice([0.1, 0.2])))
    sample = [c[:2] for c in cells[:6]]
    options = {}
    for a, x in sample:
        spans = [None] + ([(x // w * w, x // w * w + w) for w in WIDTHS] if x is not None else [])
        for p in itertools.product({None, a}, spans):
            own = [c for c in cells if p[0] in (None, c[0]) and (p[1] is None or c[1] is not None and p[1][0] <= c[1] < p[1][1])]
            n, k, s = (sum(f(c) for c in own) for f in (lambda c: c[2], lambda c: c[3], lambda c: c[2] * c[4]))
            options[p] = (-round(_gain(n, k, s), 6), sum(v is not None for v in p), [(v is not None, v) for v in p])
    best = min((p for p in options if p != (None, None)), key=options.get)

    columns = ["a", *(f"x{w}" for w in WIDTHS)]
    rows = [(a, *(None if x is None else x // w for w in WIDTHS), n, k, q) for a, x, n, k, q in cells]
    table = spark.createDataFrame(rows, f"{', '.join(f'{c} int' for c in columns)}, rows bigint, positives bigint, {Q} double")

    def place(values):
        held = [(v * w, v * w + w) for v, w in zip(values[1:], WIDTHS) if v is not None]
        return [values[0], held[0] if held else None]

    drawn = [dict(zip(columns, r)) for r in rows[:6]]
    found = best_pattern(table, columns, [dict.fromkeys(columns)], [0, 1, 1, 1], drawn, place)
    assert tuple(place([found[c] for c in columns])) == best
    assert found["gain"] == pytest.approx(-options[best][0], abs=1e-5)
