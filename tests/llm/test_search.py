import collections
import math
import re

from lattix.llm import search as module
from lattix.llm.search import rank_documents, search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _terms(text):
    return collections.Counter(TERM.findall((text or "").translate(LOWER)))


def _direct(docs, items, top=10):
    """Every document scored for every item."""
    counted = [(doc_id, _terms(text)) for doc_id, text in docs]
    counted = [(doc_id, c, c.total()) for doc_id, c in counted if c]
    n_docs, total = len(counted), sum(n for _, _, n in counted)
    held = collections.Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, c, n in counted:
            m = 25 + 75 * n * n_docs // total
            score = sum(
                k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, k in _terms(text).items()
                if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out |= {(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores)[:top], 1)}
    return out


def test_equals_scoring_everything(spark, sf_small, documents):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    assert {tuple(r) for r in rank_documents(spark, sf_small).collect()} == _direct(documents[1], items)


def test_bounds_and_blocks_change_nothing(spark, sf_small, documents, monkeypatch):
    items = spark.read.parquet(f"{sf_small}/benchmark.parquet").limit(12)
    expected = {tuple(r) for r in search(documents[0], items, 3).collect()}
    monkeypatch.setattr(module, "PASS_TERMS", 60)
    assert {tuple(r) for r in search(documents[0].repartition(7), items, 3).collect()} == expected


def test_odd_rows(spark):
    docs = [(1, "Red fox"), (2, "red FOX"), (3, None), (4, ""), (5, "!!!"), (None, "red fox"), (6, "été été"), (7, "fox " * 5000), (2, "red FOX")]
    items = [(1, "fox red"), (2, "ÉTÉ été"), (3, None), (4, "nothing here"), (None, "fox")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int")
    queries = spark.createDataFrame([(*i, 1) for i in items + items[:1]], "item_id int, text string, number int")
    assert {tuple(r) for r in search(table, queries).collect()} == _direct(docs, items)
    assert search(table.limit(0), queries).count() == 0
    assert search(table, queries.limit(0)).count() == 0
