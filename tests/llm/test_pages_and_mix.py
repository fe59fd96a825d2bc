"""Web archives, URL filter and source mixing against direct computations."""

import collections
import gzip
import hashlib
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lattix.llm import mixing, urls, warc


def test_archives_read_back_at_any_range_size(spark, tmp_path):
    random.seed(4)
    nested = gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\n\r\n")
    payloads = [b"", b"x" * 100, b"y" * 99, nested * 50 + b"z", random.randbytes(5000) + b"\x1f\x8b\x08" + nested + random.randbytes(9000)]
    rows = [(i, f"http://x/{i}\n é", random.choice(payloads)) for i in range(200)] + [(999, None, None)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, payload binary, digest int")
    warc.write_archives(pages, str(tmp_path))
    archives = warc.list_archives(spark, str(tmp_path))
    same = collections.defaultdict(list)
    for k, _, p in rows:
        same[p or b""].append(k)
    for size in (700, 1 << 30):
        found = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(archives, size).collect()}
        assert len(found) == len(rows)
        for k, _, p in rows:
            p, r = p or b"", found[k]
            first = min(same[p])
            revisit = len(p) >= 100 and k != first
            assert (r.payload_bytes, r.payload_digest) == (len(p), hashlib.sha256(p).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first}") if revisit else ("response", None))
            assert bytes(r.payload) == (b"" if revisit else p)


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, payload binary")
    assert warc.read_archives(warc.write_archives(none, str(tmp_path))).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string, good int")).count() == 0


def _parts(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host, best = host.translate({i: i + 32 for i in range(65, 91)}), None
    for text, _ in urls.RULES:
        name, _, below = text.partition("/")
        if (host == name or host.endswith(f".{name}")) and path.startswith(f"/{below}"):
            best = max(best or "", text, key=len)
    return host, path, best


def test_rules_and_templates(spark):
    odd = [None, "", "x", "http://", "http://A/b://c", "http://É.org/", "ftp://a.org", "a://b#/c", "://org/\nx", "http://example.org/en/12?x",
           "https://WWW.Example.org/es/", "http://notexample.org/es/", "http://a.com/de/", "http://a.com/fr", "http://x.com/fr/#a"]
    rows = [(i, f"http://U.x/{'user' if i % 2 else 'spam'}/n{'abcdefghij'[i % 10] * (i // 10 + 1)}/p?q", i % 2 if i % 3 else None) for i in range(400)]
    rows += [(1000 + i, u, None) for i, u in enumerate(odd)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, good int, template string")
    found = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    verdicts = dict(urls.RULES)
    for k, url, _ in rows:
        host, path, rule = _parts(url)
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == (verdicts[rule] if rule else "allow" if k >= 1000 or k % 2 else "block")
    tree = urls.template_tree(pages.select(urls.host_of(F.col("url")).alias("host"), urls.path_of(F.col("url")).alias("path"), "good"))
    assert {r.template for r in tree.filter("host = 'u.x'").collect()} == {"/user/*/p", "/spam/*/p"}


def test_branches_are_told_apart_at_any_depth(spark):
    deep = "/s" * 900
    rows = [(i, f"http://h.x/a/b/c/d/{'good' if i % 2 else 'bad'}/{i}/z", i % 2) for i in range(200)]
    rows += [(1000 + i, f"http://long.x{deep}", 0) for i in range(60)] + [(2000 + i, f"http://long.x/t{i % 3}", 1) for i in range(60)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int")).collect()
    assert {r.page_id: r.verdict for r in found} == {k: "allow" if good else "block" for k, _, good in rows}


def _ideal(blocks, shares, turn):
    """Blocks that an ideal mix has read of each source after ``turn`` blocks in all."""
    time = read = Fraction(0)
    for end in sorted({Fraction(blocks[k], shares[k]) for k in blocks}):
        rate = sum(shares[k] for k in blocks if Fraction(blocks[k], shares[k]) > time)
        if read + (end - time) * rate >= turn:
            time += (turn - read) / rate
            break
        time, read = end, read + (end - time) * rate
    return {k: min(Fraction(blocks[k]), time * shares[k]) for k in blocks}


def _assert_less_than_a_block_off(order, blocks, weights):
    """``order`` has the source read at each turn."""
    read = collections.Counter()
    for turn, source in enumerate(order, 1):
        read[source] += 1
        ideal = _ideal(blocks, weights, turn)
        assert all(abs(ideal[k] - read[k]) < 1 for k in blocks)
    assert read == blocks


@pytest.mark.parametrize("weighted", [False, True])
def test_no_source_is_a_block_off(spark, weighted):
    random.seed(6)
    blocks = {f"s{i}": random.randint(1, 60) for i in range(5)} | {"hot": 150}
    docs = [(i, k, "x" * 10, 1) for i, k in enumerate(k for k in blocks for _ in range(blocks[k]))]
    weights = {k: random.random() + 0.1 for k in list(blocks)[:4]} if weighted else None
    table = spark.createDataFrame(docs, "doc_id long, source string, text string, turn int")
    found = mixing.mix_sources(table, weights, block_chars=10).collect()
    exact = {k: Fraction(weights.get(k, min(weights.values())) if weighted else blocks[k] ** 0.5) for k in blocks}
    order = sorted(found, key=lambda r: r.turn)
    assert [r.turn for r in order] == list(range(len(docs)))
    read = collections.Counter()
    for r in order:
        assert r.block == read[r.source]
        read[r.source] += 1
    _assert_less_than_a_block_off([r.source for r in order], blocks, exact)


@pytest.mark.parametrize(
    "blocks, weights",
    [([900, 9], [0.999, 0.001]), ([200] + [2] * 60, [0.039] + [0.961 / 60] * 60), ([300, 1, 40, 7], [1e-3, 5.0, 0.3, 0.3])],
)
def test_small_weights_hold_exactly(blocks, weights):
    turns = mixing.schedule(blocks, weights)
    order = [k for _, k in sorted((t, k) for k, of_source in enumerate(turns) for t in of_source.tolist())]
    _assert_less_than_a_block_off(order, dict(enumerate(blocks)), {k: Fraction(w) for k, w in enumerate(weights)})


def test_sources_of_no_weight_come_last():
    assert [t.tolist() for t in mixing.schedule([2, 1, 2], [0.0, 1.0, 0.0])] == [[1, 3], [0], [2, 4]]


def test_mix_keeps_odd_documents(spark):
    rows = [(1, None, None), (None, "a", ""), (2, "a", "x" * 500_000), (2, "a", "x"), (3, "a", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert mixing.mix_sources(docs).count() == len(rows) and mixing.mix_sources(docs.limit(0)).count() == 0


def test_repeated_labels_keep_each_page_once(spark, tmp_path):
    spark.createDataFrame([(1, "http://a.net/en/7"), (2, "http://a.net/en/8")], "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(7, 1, 0), (7, 1, 0), (7, 0, 0), (8, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(r.page_id for r in urls.judge_pages(spark, str(tmp_path)).collect()) == [1, 2]
