"""Near-copies of documents: an exact Jaccard join on word shingles.

Texts that agree on a band of MinHash values are candidates.  Candidates
compare their MinHash values some at a time and give up once it has become too
unlikely that they reach the threshold (Bayesian pruning).  The groups that the
surviving pairs connect are then compared exactly, shingle by shingle.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.llm.batches import by_bytes
from lattix.llm.blocks import bounds, cells, join, pairs, roots, whole_cells
from lattix.llm.components import connected_components
from lattix.llm.tables import store
from lattix.llm.words import mix, ngram_hashes, word_hashes
from lattix.session import table_path

SHINGLE_WORDS, THRESHOLD = 5, 0.8
#: A pair at the threshold shares none of the bands once in some 10,000 cases.
BANDS, ROWS = 25, 5
#: MinHash values compared before each look at the odds, and the odds to give up at.
STEP, TOLERANCE = 25, 1e-6
#: Members of a group that are compared in one cell.
SIGNATURE_CELL, TEXT_CELL = 2000, 500


@lru_cache(maxsize=1)
def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    return seeds[::2] | np.uint32(1), seeds[1::2]


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending, and where each text's begin."""
    hashes, first = ngram_hashes(*word_hashes(texts), SHINGLE_WORDS)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def min_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """BANDS x ROWS MinHash values of each text; texts without shingles have the largest."""
    out = np.full((len(first) - 1, BANDS * ROWS), 0xFFFFFFFF, np.uint32)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        low = (hashes >> np.uint64(32)).astype(np.uint32) ^ hashes.astype(np.uint32)
        for k, (a, b) in enumerate(zip(*_hash_functions())):
            out[some, k] = np.minimum.reduceat((low ^ b) * a, first[:-1][some])
    return out


@lru_cache(maxsize=1)
def least_matches() -> list[int]:
    """How many of the first STEP, 2 STEP, ... values must agree to go on.

    With any resemblance as likely beforehand, the odds that m of n agreeing
    values come from one of at least t are those of at most m hits in n + 1
    trials of chance t.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        odds = 0.0
        for m in range(n + 1):
            odds += comb(n + 1, m) * THRESHOLD**m * (1 - THRESHOLD) ** (n + 1 - m)
            if odds >= TOLERANCE:
                break
        out.append(m)
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """id, a key of its set of shingles, its bands' keys, and one byte of each MinHash value."""

    def sign(batches):
        for whole in batches:
            for batch in by_bytes(whole, ["text"]):
                hashes, first = shingles(batch.column("text"))
                some = np.flatnonzero(np.diff(first))
                values = min_hashes(hashes, first)[some]
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(h)])[first] for h in (mix(hashes), mix(hashes + np.uint64(1)))]
                keys = [(s[1:] - s[:-1])[some].view(np.int64) for s in sums]
                bands = np.zeros((len(some), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(31) + values[:, row::ROWS])
                bytes_ = np.ascontiguousarray(values.astype(np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(some)),
                        *map(pa.array, keys),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, np.int32), bands.ravel().view(np.int64)),
                        pa.FixedSizeBinaryArray.from_buffers(
                            pa.binary(BANDS * ROWS), len(some), [None, pa.py_buffer(bytes_)]
                        ).cast(pa.binary()),
                    ],
                    ["id", "set_a", "set_b", "bands", "values"],
                )

    return docs.mapInArrow(sign, "id bigint, set_a bigint, set_b bigint, bands array<bigint>, values binary")


def _likely_links(batches):
    """One link for each member of a band to the first one that it likely resembles, over others or not."""
    least = least_matches()
    for table in whole_cells(batches):
        values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
        ids = table.column("id").to_numpy()
        root = np.arange(len(ids))
        for left, right in pairs(table):
            same = np.zeros(len(left), np.int32)
            for step, most in enumerate(least):
                part = slice(step * STEP, (step + 1) * STEP)
                same += (values[left, part] == values[right, part]).sum(1, dtype=np.int32)
                go = same >= most
                left, right, same = left[go], right[go], same[go]
            root = join(root, left, right)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def common_shingles(hashes: np.ndarray, first: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many shingles each two of the texts share."""
    n = len(first) - 1
    text = np.repeat(np.arange(n), np.diff(first))
    distinct, term, count = np.unique(hashes, return_inverse=True, return_counts=True)
    number = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[term]
    text, number = text[number >= 0], number[number >= 0]
    order = np.argsort(number, kind="stable")
    text, number = text[order], number[order]
    shared = np.zeros((n, n), np.float64)
    for a in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        low, high = np.searchsorted(number, [a, a + width])
        present = np.zeros((n, width), np.float32)
        present[text[low:high], number[low:high] - a] = 1
        shared += present @ present.T
    return shared


def _links(batches):
    """For each member of a cell: documents that it resembles, and the first text that it reaches."""
    for table in whole_cells(batches):
        cuts = bounds(table)
        ids, copies, side = (table.column(c).to_numpy() for c in ("id", "copies", "_side"))
        across = table.column("_i").to_numpy() != table.column("_j").to_numpy()
        out = []
        for a, b in zip(cuts, cuts[1:]):
            hashes, first = shingles(table.column("text").slice(a, b - a))
            shared, sizes = common_shingles(hashes, first), np.diff(first)
            near = shared >= THRESHOLD * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
            np.fill_diagonal(near, False)
            if across[a]:
                near &= side[a:b, None] != side[None, a:b]
            root = roots(b - a, *np.nonzero(np.triu(near)))
            out.append((ids[a:b], near @ copies[a:b], ids[a:b][root]))
        columns = [np.concatenate(x) for x in zip(*out)]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["a", "n_links", "b"])


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of each document, and the number of others that it resembles directly.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; a class is what links connect, named by its
    smallest id.  Returns ``key``, ``n_links`` and ``class_id``.  A text of
    fewer words has one shingle; null and empty texts are linked with nothing.
    Equal sets of shingles are compared once.  Rows that repeat an id get the same
    class; a null id is in no class.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = store(signatures(docs), "signatures")
    sets = signed.groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("values").alias("values")
    )
    sets = store(sets, "shingle_sets")
    members = sets.select("id", F.explode("bands").alias("band"))
    often = members.groupBy("band").count().filter("count > 1").select("band")
    members = members.join(often, "band").join(sets.select("id", "values"), "id")
    likely = cells(members, "band", "id", SIGNATURE_CELL).mapInArrow(_likely_links, "a bigint, b bigint")
    groups = connected_components(likely)
    texts = groups.join(sets.select("id", "copies"), "id").join(docs, "id").dropDuplicates(["id"])
    exact = cells(texts, "component", "id", TEXT_CELL).mapInArrow(_links, "a bigint, n_links bigint, b bigint")
    exact = store(exact, "near_links")
    classes = connected_components(exact.select("a", "b")).withColumnRenamed("component", "class_id")
    counts = exact.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("linked"))
    found = sets.select("set_a", "set_b", "id", "copies").join(counts, "id", "left").join(classes, "id", "left")
    found = found.select(
        "set_a",
        "set_b",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    ).filter("n_links > 0")
    linked = signed.select("id", "set_a", "set_b").join(found, ["set_a", "set_b"]).dropDuplicates(["id"]).select("id", "n_links", "class_id")
    return docs.select("id").join(linked, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "id").alias("class_id")
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near-copies."""
    return near_copies(spark.read.parquet(table_path(sf_dir, "documents")))
