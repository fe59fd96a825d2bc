"""Toxicity, language model and fingerprints: held-out accuracy and direct computations."""

import collections
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lattix.llm import fingerprints, language_model, toxicity

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def labelled(spark, n, seed):
    """Texts of random words, one in four with made-up insults."""
    rng, insults = random.Random(seed), ["zorgface", "blatherskunk", "muckwit", "grubling"]
    rows = []
    for i in range(n):
        text = [f"word{rng.randint(0, 400)}" for _ in range(rng.randint(5, 80))]
        if i % 4 == 0:
            for _ in range(rng.randint(1, 4)):
                text.insert(rng.randint(0, len(text)), rng.choice(insults) + rng.choice(["", "!", ","]))
        rows.append((i, " ".join(text), int(i % 4 == 0), 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")


def test_toxicity_on_texts_not_learned_from(spark):
    known, new = labelled(spark, 400, 1), labelled(spark, 200, 2)
    model = toxicity.ToxicityModel.learn(known.drop("toxic"), known.select("doc_id", "toxic"))
    found = model.score(new).collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "toxic", "score"}
    wrong = [r.doc_id for r in found if (r.score >= toxicity.THRESHOLD) != bool(r.toxic)]
    assert len(wrong) <= 4
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 50_000)], "doc_id long, text string")
    assert [r.score < toxicity.THRESHOLD for r in model.score(odd).collect()] == [True] * 3
    assert model.score(odd.limit(0)).count() == 0


def test_toxicity_features_take_little_memory():
    texts = pa.array(["You zorgface! Some w0rds, and m0re of them. " * 50] * 1000)
    toxicity._features(texts[:1], np.zeros(1, np.uint64))
    tracemalloc.start()
    toxicity._features(texts, np.zeros(1, np.uint64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * texts.nbytes


@pytest.mark.parametrize("label, expected", [(0, 0.0), (1, 1.0), (None, 0.0)])
def test_toxicity_with_one_class_or_none(spark, label, expected):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, label), (2, label)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.ToxicityModel.learn(docs, labels).score(docs).collect()} == {expected}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_next_words_share_all_probability(spark, tmp_path, order):
    texts = ["a b a c", "a b b a", "c a b", "", None, "b b b a c c"] * 2 + ["a d"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path), order)
    for context in ("a", "b", "c a", "a b", "unseen", "d"):
        total = sum(10 ** model.score_tokens(pa.array([f"{context} {w}"]))[0]["score"][-2] for w in ["a", "b", "c", "d", "new"])
        total += 10 ** model.score_tokens(pa.array([context]))[0]["score"][-1]
        assert total == pytest.approx(1)


def test_language_model_counts_and_gain(spark, documents, tmp_path):
    table, rows = documents
    train = [(k, t) for k, t in rows if k % 5]
    model = language_model.train(table.filter("doc_id % 5 != 0"), str(tmp_path))
    counts = collections.Counter(w for _, t in train for w in [*words(t), None])
    size, distinct = sum(counts.values()), len(counts)
    base = score = 0.0
    for r in model.score(table.select("doc_id", "text")).collect():
        tokens = [*words(dict(rows)[r.doc_id]), None]
        direct = sum(math.log10((counts[w] + 1) / (size + distinct + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), size)
        assert r.base_score == pytest.approx(direct)
        if r.doc_id % 5 == 0:
            base, score = base + r.base_score, score + r.score
    assert score > 0.95 * base


def kneser_ney(texts, text, order):
    """log10 of each token's probability by interpolated modified Kneser-Ney, counted in plain dictionaries."""

    def padded(t):
        return ["<s>"] * (order - 1) + words(t) + ["</s>"]

    counts = {order: collections.Counter()}
    for tokens in map(padded, texts):
        counts[order].update(tuple(tokens[i - order + 1 : i + 1]) for i in range(order - 1, len(tokens)))
    for k in range(order - 1, 0, -1):
        counts[k] = collections.Counter(gram[1:] for gram in counts[k + 1])

    def discount(k, count):
        n = [sum(c == i for c in counts[k].values()) for i in range(5)]
        i = min(count, 3)
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        return min(max(i - (i + 1) * y * (n[i + 1] / n[i] if n[i] else 0), 0.1), i - 0.1) if i else 0

    def chance(gram):
        k = len(gram)
        if not k:
            return 1 / (len(counts[1]) + 1)
        follow = [c for g, c in counts[k].items() if g[:-1] == gram[:-1]]
        if not follow:
            return chance(gram[1:])
        count = counts[k][gram]
        return (count - discount(k, count) + sum(discount(k, c) for c in follow) * chance(gram[1:])) / sum(follow)

    tokens = padded(text)
    return [math.log10(chance(tuple(tokens[i - order + 1 : i + 1]))) for i in range(order - 1, len(tokens))]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_direct_computation(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(language_model, "CELL_BYTES", 100)
    rng = random.Random(order)
    texts = [" ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(0, 12))) for _ in range(60)] + ["h " * 700, "g h " * 300, "A b"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5), str(tmp_path), order)
    for text in ["", "a b c", "h h h h", "g h g h", "new h g", "a new b", *texts[:10]]:
        assert list(model.score_tokens(pa.array([text]))[0]["score"]) == pytest.approx(kneser_ney(texts, text, order))


@pytest.mark.parametrize("numbers", [[], [0], [255, 256, 0], [1 << 47, 3], [(1 << 64) - 1]])
def test_squeezed_numbers_return(numbers):
    numbers = np.array(numbers, np.uint64)
    assert (language_model.restored(language_model.squeezed(numbers)) == numbers).all()


def test_words_further_back_count(spark, tmp_path):
    texts = ["x b c", "y b d"] * 5
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path))
    right, wrong = (model.score_tokens(pa.array([t]))[0]["score"][2] for t in ("x b c", "x b d"))
    assert right > wrong + 0.1


def test_packets_name_common_words_by_number():
    rng = np.random.default_rng(3)
    every = np.sort(rng.integers(2, 1 << 48, 3000, dtype=np.uint64))
    words = [rng.choice(every, 5000) for _ in range(3)]
    rows, sums = language_model.add_up(words, None)[1:]
    size = {}
    for known in (0, 2500):
        common = language_model.CommonWords(np.concatenate([[language_model.BEGIN, language_model.END], every[:known]]))
        packets = [r.column("packet")[0].as_py() for r in language_model.packed(words, None, 4, common)]
        size[known] = sum(len(c) for p in packets for c in p)
        parts = [language_model.unpacked(p, 3, common) for p in packets]
        back = language_model.add_up([np.concatenate(c) for c in zip(*(w for w, _ in parts))], np.concatenate([s for _, s in parts], axis=1))
        assert all((a == b).all() for a, b in zip(rows, back[1])) and (sums == back[2]).all()
    assert size[2500] < 0.7 * size[0]


@pytest.mark.parametrize("n, most", [(500_000, 6), (20_000, 12)])
def test_stored_ngrams_are_small_and_found(tmp_path, n, most):
    hashed = np.unique(np.random.default_rng(4).integers(0, 1 << 64, n, dtype=np.uint64))
    known, count = hashed[::2], np.arange(len(hashed[::2]), dtype=np.uint64) % np.uint64(250) + np.uint64(1)
    known, count = np.concatenate([known, known + np.uint64(1 << 17)]), np.concatenate([count, count])
    order = np.argsort(known)
    known, count = known[order], count[order]
    language_model._write(f"{tmp_path}/1-0", 1, known, count, count, {"count": count})
    assert (tmp_path / "1-0").stat().st_size < most * len(known)
    level = language_model._Level(str(tmp_path), 1, 1)
    assert (level.find(known, ["count"])[0] == count.astype(np.int64)).all()
    assert not level.find(hashed[1::2], ["count"])[0].any()


def test_language_model_of_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.train(empty, str(tmp_path))
    row = model.score(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_known for r in row] == [0, 0] and all(math.isfinite(r.score) for r in row)


def shingles(text):
    found = words(text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_fingerprints_estimate_and_merge(documents):
    texts = [t for _, t in documents[1]][:60] + ["", "a b", "x " * 30_000]
    edited = [t[: len(t) * 2 // 3] + " and something else" for t in texts]
    made = fingerprints.sketch_texts(pa.array(texts + edited + texts))
    n = len(texts)
    for text, other, a, b, again in zip(texts, edited, made, made[n:], made[2 * n :]):
        x, y = shingles(text), shingles(other)
        assert fingerprints.to_text(a) == fingerprints.to_text(again)
        assert (fingerprints.from_text(fingerprints.to_text(a)) == a).all()
        assert fingerprints.resemblance(a, b) == pytest.approx(len(x & y) / len(x | y), abs=0.2)
        assert fingerprints.distinct_shingles(a) == pytest.approx(len(x), rel=0.35)
        assert fingerprints.containment(a, b) == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.3)
        assert (fingerprints.merge(a, b) == fingerprints.merge(b, a)).all()
        assert fingerprints.distinct_shingles(fingerprints.merge(a, b)) == pytest.approx(len(x | y), rel=0.35)


def test_fingerprint_columns(spark):
    rows = spark.createDataFrame([(1, "a b c d e f", None, "z"), (2, None, "", "y")], "id long, one string, two string, one_fingerprint string")
    found = fingerprints.fingerprint(rows, "one", ("two",)).orderBy("id").collect()
    assert found[0].asDict().keys() == {"id", "one_fingerprint", "two_fingerprint", "two_likeness"}
    assert [r.two_likeness for r in found] == [0.0, 1.0] and found[1].one_fingerprint == ""
