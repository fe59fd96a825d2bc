"""A direct, single-machine statement of the explanation algorithm, for tests.

Rows are grouped into cells with pandas and every quantity is computed by
plain loops over candidate patterns; nothing here shares code with the
library, so agreement is evidence for both.
"""

from __future__ import annotations

import hashlib
import math
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pandas as pd

NINE = 9.0


def uniform(i: int, seed: int = 0) -> float:
    return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) / 2**32


def loss(n, a, b):
    if n == 0 or a == b:
        return 0.0
    if a == 0:
        return float(n) if b == 1 else -n * math.log2(1 - b)
    if a == 1:
        return float(n) if b == 0 else -n * math.log2(b)
    if b == 0:
        return n * (NINE * a + (1 - a) * math.log2(1 - a))
    if b == 1:
        return n * (a * math.log2(a) + NINE * (1 - a))
    return n * (a * math.log2(a / b) + (1 - a) * math.log2((1 - a) / (1 - b)))


def step(a, b):
    if a == b:
        return 0.0
    if a == 0 or b == 1:
        return -NINE
    if a == 1 or b == 0:
        return NINE
    return math.log2(a / b) + math.log2((1 - b) / (1 - a))


def start_weight(a, b):
    if a == b:
        return 0.0
    if a == 0 or b == 1:
        return -NINE
    if b == 0:
        return NINE
    return math.log2(a / b)


def row_loss(p, q):
    if p == q:
        return 0.0
    if p == 1:
        return NINE if q == 0 else -math.log2(q)
    return NINE if q == 1 else -math.log2(1 - q)


def round6(x: float) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal("1e-6"), rounding=ROUND_HALF_UP))


class Table:
    def __init__(self, df: pd.DataFrame, features: list[str], outcome: str = "target"):
        self.features = features
        self.rows = df[df[outcome].isin([0, 1])].copy()
        self.rows["p"] = self.rows[outcome].astype(float)
        key = [self.rows[f].astype(object).where(self.rows[f].notna(), None) for f in features]
        self.rows["_cell"] = list(zip(*key))
        cells = self.rows.groupby("_cell", dropna=False).agg(n=("p", "size"), k=("p", "sum"))
        self.cells = list(cells.index)
        self.n = cells["n"].to_numpy(float)
        self.k = cells["k"].to_numpy(float)

    def mask(self, pattern) -> np.ndarray:
        return np.array(
            [all(v is None or (c[j] is not None and c[j] == v) for j, v in enumerate(pattern)) for c in self.cells]
        )


def explain(df: pd.DataFrame, features: list[str], rounds=9, s=100, threshold=1.0, seed=0, outcome="target",
            sample=True):
    t = Table(df, features, outcome)
    d = len(features)
    root = tuple([None] * d)
    pats, w, gains = [root], [0.0], [0.0]
    masks = [t.mask(root)]
    kl = {}

    def estimates():
        total = sum(wj * m for wj, m in zip(w, masks))
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.power(2.0, -np.asarray(total, float)))

    def fit():
        while True:
            q = estimates()
            losses = []
            for m in masks:
                n = t.n[m].sum()
                a = t.k[m].sum() / n if n else 0.0
                b = (t.n[m] * q[m]).sum() / n if n else 0.0
                losses.append((loss(n, a, b), a, b))
            best = max(range(len(masks)), key=lambda j: (losses[j][0] > threshold, losses[j][0], -j))
            if losses[best][0] <= threshold:
                break
            w[best] += step(losses[best][1], losses[best][2])
        q = estimates()
        kl[len(pats) - 1] = float(sum(t.k * [row_loss(1, x) for x in q] + (t.n - t.k) * [row_loss(0, x) for x in q]))
        return q

    for _ in range(rounds):
        q = fit()
        cell_q = dict(zip(t.cells, q))
        if sample:
            r = t.rows.copy()
            r["q"] = [cell_q[c] for c in r["_cell"]]
            r["u"] = [uniform(int(i), seed) for i in r["id"]]
            r["key"] = (r["p"] - r["q"]).abs() / (1 - r["u"])
            chosen = r.sort_values(["key", "id"], kind="stable").head(s)
            cands = set()
            for c in chosen["_cell"]:
                idx = [j for j in range(d) if c[j] is not None]
                for size in range(len(idx) + 1):
                    for keep in combinations(idx, size):
                        cands.add(tuple(c[j] if j in keep else None for j in range(d)))
        else:
            cands = set()
            for c in t.cells:
                idx = [j for j in range(d) if c[j] is not None]
                for size in range(len(idx) + 1):
                    for keep in combinations(idx, size):
                        cands.add(tuple(c[j] if j in keep else None for j in range(d)))
        scored = []
        for cand in cands - set(pats):
            m = t.mask(cand)
            n = t.n[m].sum()
            a = t.k[m].sum() / n
            b = (t.n[m] * q[m]).sum() / n
            order = (-round6(loss(n, a, b)), sum(v is not None for v in cand),
                     tuple((v is not None, v if v is not None else 0) for v in cand))
            scored.append((order, cand, loss(n, a, b), start_weight(a, b)))
        if not scored:
            break
        scored.sort(key=lambda x: x[0])
        _, cand, g, sw = scored[0]
        pats.append(cand)
        w.append(sw)
        gains.append(g)
        masks.append(t.mask(cand))
    fit()
    out = []
    for i, (pat, m) in enumerate(zip(pats, masks)):
        n = t.n[m].sum()
        out.append({"id": i, **dict(zip(features, pat)), "support": int(n), "observation": t.k[m].sum() / n,
                    "multiplier": w[i], "gain": gains[i], "kl": kl[i]})
    return out


def fit_table(df: pd.DataFrame, features: list[str], patterns: list[tuple], weights: list[float],
              threshold: float = 1.0, max_steps: int = 5000, outcome: str = "target"):
    """Iterative scaling of a fixed pattern list; returns (weights, steps, converged, losses)."""
    t = Table(df, features, outcome)
    masks = [t.mask(p) for p in patterns]
    w = list(weights)
    steps = 0
    while True:
        total = sum(wj * m for wj, m in zip(w, masks))
        with np.errstate(over="ignore"):
            q = 1.0 / (1.0 + np.power(2.0, -np.asarray(total, float)))
        stats = []
        for m in masks:
            n = t.n[m].sum()
            a = t.k[m].sum() / n if n else 0.0
            b = (t.n[m] * q[m]).sum() / n if n else 0.0
            stats.append((loss(n, a, b), a, b))
        best = max(range(len(masks)), key=lambda j: (stats[j][0] > threshold, stats[j][0], -j))
        if stats[best][0] <= threshold:
            return w, steps, True, [x[0] for x in stats]
        if steps >= max_steps:
            return w, steps, False, [x[0] for x in stats]
        w[best] += step(stats[best][1], stats[best][2])
        steps += 1


def mine_once(df: pd.DataFrame, features: list[str], patterns: list[tuple], weights: list[float],
              s: int = 100, seed: int = 0, outcome: str = "target"):
    """One mining round under fixed weights: (pattern, support, gain, starting weight)."""
    t = Table(df, features, outcome)
    d = len(features)
    masks = [t.mask(p) for p in patterns]
    total = sum(wj * m for wj, m in zip(weights, masks))
    with np.errstate(over="ignore"):
        q = 1.0 / (1.0 + np.power(2.0, -np.asarray(total, float)))
    cell_q = dict(zip(t.cells, q))
    r = t.rows.copy()
    r["q"] = [cell_q[c] for c in r["_cell"]]
    r["u"] = [uniform(int(i), seed) for i in r["id"]]
    r["key"] = (r["p"] - r["q"]).abs() / (1 - r["u"])
    chosen = r.sort_values(["key", "id"], kind="stable").head(s)
    cands = set()
    for c in chosen["_cell"]:
        idx = [j for j in range(d) if c[j] is not None]
        for size in range(len(idx) + 1):
            for keep in combinations(idx, size):
                cands.add(tuple(c[j] if j in keep else None for j in range(d)))
    best = None
    for cand in cands - set(patterns):
        m = t.mask(cand)
        n = t.n[m].sum()
        a = t.k[m].sum() / n
        b = (t.n[m] * q[m]).sum() / n
        order = (-round6(loss(n, a, b)), sum(v is not None for v in cand),
                 tuple((v is not None, v if v is not None else 0) for v in cand))
        if best is None or order < best[0]:
            best = (order, cand, int(n), loss(n, a, b), start_weight(a, b))
    return None if best is None else best[1:]
