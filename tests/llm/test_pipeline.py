"""The stages from documents to training sequences on small tables."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_sequences_follow_the_mix(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STRETCH", 1)
    # Blocks of the mix: 16 of the large source and 4 of the small one, which is read twice as often as its volume.
    rows = [(i, "word " * 400, "small" if i % 5 == 0 else "large") for i in range(1000)] + [(None, "a", "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert {r.doc_id for r in packed} == {r[0] for r in rows}
    sequences = {r.sequence_id for r in packed}
    assert sequences == set(range(len(sequences)))
    last = max(r.sequence_id for r in packed if r.doc_id is not None and r.doc_id % 5 == 0)
    assert 0.5 < last / len(sequences) < 0.7


def test_one_row_of_each_class_stays(spark):
    # Texts made up for the test: a class with a repeated id, one with null ids only, and texts without copies.
    a, b = (" ".join(f"{k}{i}" for i in range(60)) for k in "ab")
    rows = [(1, a), (1, a), (2, a + " more"), (None, a), (None, b), (None, b), (None, "alone"), (7, "other"), (7, "another one"), (8, "")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    expected = [(1, a), (None, b), (None, "alone"), (7, "other"), (7, "another one"), (8, "")]
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, expected))
