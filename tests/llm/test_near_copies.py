"""Near-copies of texts and vectors against comparisons of all pairs."""

import collections
import re

import numpy as np
import pytest

from lattix.llm import blocks, near_copies, near_vectors
from lattix.llm.components import connected_components

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(items, near):
    """For each id the number of its links and the smallest id that it reaches."""
    links, parent = collections.Counter(), {k: k for k, _ in items}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for n, (a, x) in enumerate(items):
        for b, y in items[:n]:
            if near(x, y):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (links[k], root(k)) for k, _ in items}


def near_sets(x, y):
    return bool(x and y) and len(x & y) >= 0.8 * len(x | y)


def made_up_texts():
    """A chain of edited copies, exact copies, short and empty texts, made up for the test."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 5000, 300)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "One  two"), (1005, "one two three")]
    for i in range(60):
        base = list(base)
        base[int(rng.integers(0, 300))] = f"new{i}"
        rows.append((i, " ".join(base)))
    return rows + [(2000, rows[-1][1]), (2001, rows[-1][1].upper())]


@pytest.mark.parametrize("cell", [500, 7])
def test_text_classes_equal_all_pairs(spark, documents, monkeypatch, cell):
    monkeypatch.setattr(near_copies, "TEXT_CELL", cell)
    monkeypatch.setattr(near_copies, "SIGNATURE_CELL", cell)
    rows = made_up_texts() + ([(k + 5000, t) for k, t in documents[1]] if cell > 7 else [])
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in rows], "doc_id long, text string, id int, component string")
    found = {r.doc_id: (r.n_links, r.class_id) for r in near_copies.near_copies(docs).collect()}
    assert found == all_pairs([(k, shingles(t)) for k, t in rows], near_sets)


def test_no_documents(spark):
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_candidates_at_the_threshold_survive():
    """The least matches keep all but a millionth of pairs at the threshold."""
    rng = np.random.default_rng(0)
    values = rng.random((200_000, near_copies.BANDS * near_copies.ROWS)) < near_copies.THRESHOLD
    agreed = values.cumsum(1)[:, near_copies.STEP - 1 :: near_copies.STEP]
    assert (agreed < near_copies.least_matches()).any(1).mean() < 1e-3


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(500, 400), (400, 450), (7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 400: 400, 450: 400, 500: 400}


@pytest.mark.parametrize("cell", [1000, 20])
def test_vector_classes_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(near_vectors, "CELL", cell)
    rng = np.random.default_rng(5)
    base = rng.standard_normal((300, 64))
    near = base[:100] + 0.045 * np.sqrt(64) * rng.standard_normal((100, 64)) * rng.random((100, 1))
    group = base[0] + 0.2 * rng.standard_normal((60, 64))
    vectors = np.concatenate([base, near, group, group[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 2 if i < 300 else (i - 300) % 2)) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [float("inf")] * 64, [1.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    found = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    units = [(k, (label, np.array(v, float) / np.linalg.norm(np.array(v, float)))) for k, v, label in rows[: len(vectors)]]
    expected = all_pairs(units, lambda x, y: x[0] == y[0] and x[1] @ y[1] >= 0.93)
    links = sum(n for n, _ in expected.values())
    assert links and sum(found[k].n_links for k in expected) >= 0.99 * links
    assert all(found[k].n_links <= n for k, (n, _) in expected.items())
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values())
    assert all(found[k].n_links == 0 and found[k].kept for k in found if k >= 1000)


def test_every_pair_of_a_group_meets_once(spark):
    members = spark.createDataFrame([(g, i) for g, n in ((1, 23), (2, 2), (3, 1)) for i in range(n)], "g long, i long")
    met = collections.Counter()
    for partition in blocks.cells(members, "g", "i", 5).rdd.glom().collect():
        if partition:
            import pyarrow as pa

            table = pa.Table.from_pylist([r.asDict() for r in partition])
            g, i = table.column("g").to_pylist(), table.column("i").to_pylist()
            for left, right in blocks.pairs(table):
                met.update((g[a], *sorted((i[a], i[b]))) for a, b in zip(left, right))
    assert set(met.values()) == {1} and len(met) == 23 * 22 // 2 + 1


def test_vectors_of_every_length_are_compared(spark):
    rows = [(n, [1.0] * (1 + n % 2) + [0.01 * n], 1) for n in range(8)]
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")).collect()}
    for i, x, _ in rows:
        alike = [y for j, y, _ in rows if j != i and len(x) == len(y) and np.dot(x, y) >= 0.93 * np.linalg.norm(x) * np.linalg.norm(y)]
        assert found[i] == len(alike)
    assert min(found.values()) > 0
