"""Ranked lexical search by hashed max-sketches.

Terms are weighted by how few documents hold them, and a document's term
counts by its length (BM25 in whole numbers).  Each document's impacts are
folded into a short sketch: a term goes to the slot that its hash names, and a
slot keeps its largest impact.  Looking up all queries in a batch of sketches is
one matrix product and gives upper bounds of all scores.  Documents are then
scored exactly in descending order of their bounds, until no bound reaches the
last of the best scores so far.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattix.llm.batches import by_bytes
from lattix.llm.tables import store
from lattix.llm.tokens import gather
from lattix.llm.words import span_hashes, text_bytes, word_spans
from lattix.session import table_path

TOP = 10
#: Slots of the shortest sketch; longer texts have more, two for each distinct term.
LEAST_SLOTS = 256
#: Distinct terms of the items that are searched for in one pass over the documents.
PASS_TERMS = 200_000
#: Numbers in a matrix of sketches, which bounds what a task holds.
CELLS = 1 << 22
#: Bounds are worked out in single precision and raised by more than its error.
SLACK = np.float32(1.001)
#: Documents scored exactly before the bounds are looked at again.
STEP = 32

_NO_ID = np.iinfo(np.int64).max

# Letters, digits and everything beyond ASCII make up terms.
_BETWEEN = np.ones(256, bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _BETWEEN[_low:_high] = False


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term, and each text's first term number."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_spans(raw, offsets, _BETWEEN)
    return span_hashes(raw, starts, ends), first


def counted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each text's distinct terms, and the texts' lengths in terms."""
    hashes, first = terms(texts)
    lengths = np.diff(first)
    text = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((hashes, text))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(at, append=len(hashes)), lengths


@dataclass
class Items:
    """Some of the queries: their terms, ascending, and how often each item holds each."""

    ids: list
    vocabulary: np.ndarray
    item: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number in the vocabulary, -1 for others."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)


def item_terms(items: DataFrame) -> DataFrame:
    """item, term and count of every item's distinct terms."""

    def count(batches):
        for whole in batches:
            for batch in by_bytes(whole, ["text"]):
                text, hashes, counts, _ = counted_terms(batch.column("text"))
                columns = [batch.column("item").take(pa.array(text)), pa.array(hashes.view(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "term", "count"])

    kind = items.schema["item"].dataType.simpleString()
    return items.mapInArrow(count, f"item {kind}, term bigint, count bigint")


def passes(found: DataFrame):
    """The items in blocks of a bounded number of terms; each block is searched for in one pass."""
    blocks = -(-found.count() // PASS_TERMS)
    for n in range(blocks):
        rows = found.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == n).toArrow()
        ids = rows.column("item").combine_chunks().dictionary_encode("encode")
        vocabulary, term = np.unique(rows.column("term").to_numpy().view(np.uint64), return_inverse=True)
        yield Items(ids.dictionary.to_pylist(), vocabulary, ids.indices.to_numpy(), term, rows.column("count").to_numpy())


def _statistics(items: Items, batches):
    """Documents that hold each term; under -1 those that hold any, under -2 all their terms."""
    held = np.zeros(len(items.vocabulary) + 2, np.int64)
    for whole in batches:
        for batch in by_bytes(whole, ["text"]):
            _, hashes, _, lengths = counted_terms(batch.column("text"))
            at = items.find(hashes)
            held[:-2] += np.bincount(at[at >= 0], minlength=len(held) - 2)
            held[-1] += np.count_nonzero(lengths)
            held[-2] += lengths.sum()
    some = np.flatnonzero(held)
    number = np.where(some < len(held) - 2, some, some - len(held))
    yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(held[some])], ["term", "held"])


def impacts(counts: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, for each unit of its weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * length_part)


@dataclass
class Scorer:
    """Scores documents for some items, given the statistics of all documents."""

    items: Items
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def __post_init__(self):
        items = self.items
        order = np.argsort(items.item, kind="stable")
        self.term, self.weight = items.term[order], (self.weights[items.term] * items.count)[order]
        self.first = np.searchsorted(items.item[order], np.arange(len(items.ids) + 1))
        self.item = items.item[order]
        self.tables: dict[int, np.ndarray] = {}

    def table(self, slots: int) -> np.ndarray:
        """Weight of each item's terms in each slot of a sketch."""
        if slots not in self.tables:
            made = np.zeros((slots, len(self.items.ids)), np.float32)
            slot = (self.items.vocabulary[self.term] & np.uint64(slots - 1)).astype(np.int64)
            np.add.at(made, (slot, self.item), self.weight)
            self.tables = {s: t for s, t in self.tables.items() if s <= LEAST_SLOTS * 8} | {slots: made}
        return self.tables[slots]

    def exact(self, item: int, docs: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The documents' scores for one item; ``keys`` name (document, term) pairs in order."""
        part = slice(self.first[item], self.first[item + 1])
        wanted = docs[:, None] * len(self.items.vocabulary) + self.term[part]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], 0) @ self.weight[part]

    def batches(self, batch: pa.RecordBatch):
        """Groups of a batch's documents with their bounds for all items, and their exact impacts."""
        text, hashes, counts, lengths = counted_terms(batch.column("text"))
        if not len(text):
            return
        # In Python's numbers, as length times documents may pass 64 bits.
        part = np.array([25 + 75 * n * self.n_docs // self.n_terms for n in lengths.tolist()], np.int64)
        value = impacts(counts, part[text])
        number = self.items.find(hashes)
        known = number >= 0
        keys, values = text[known] * len(self.items.vocabulary) + number[known], value[known]
        if not len(keys):
            return
        distinct = np.bincount(text, minlength=len(lengths))
        slots = np.maximum(LEAST_SLOTS, 2 ** np.ceil(np.log2(np.maximum(distinct, 1) * 2)).astype(np.int64))
        first = np.concatenate([[0], np.cumsum(distinct)])
        # Documents without a term of any item score nothing.
        holds = np.zeros(len(lengths), bool)
        holds[text[known]] = True
        for size in np.unique(slots[holds]).tolist():
            docs = np.flatnonzero(holds & (slots == size))
            rows = max(1, CELLS // size)
            for a in range(0, len(docs), rows):
                some = docs[a : a + rows]
                sketch = np.zeros((len(some), size), np.float32)
                at = gather(np.arange(len(text)), first[some], distinct[some])
                slot = np.repeat(np.arange(len(some)) * size, distinct[some]) + (hashes[at] & np.uint64(size - 1)).astype(np.int64)
                np.maximum.at(sketch.reshape(-1), slot, value[at].astype(np.float32))
                yield some, (sketch @ self.table(size)) * SLACK, keys, values


def _rank(scorer: Scorer, top: int, batches):
    """Each item's best documents of one task."""
    n_items = len(scorer.items.ids)
    best = [np.zeros((0, 2), np.int64) for _ in range(n_items)]
    least = np.ones(n_items, np.float32)
    for whole in batches:
        for batch in by_bytes(whole, ["text"]):
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for docs, bounds, keys, values in scorer.batches(batch):
                for item in np.flatnonzero((bounds >= least).any(0)).tolist():
                    bound = bounds[:, item]
                    order = np.flatnonzero(bound >= least[item])
                    order = order[np.argsort(-bound[order], kind="stable")]
                    for a in range(0, len(order), STEP):
                        some = order[a : a + STEP]
                        if bound[some[0]] < least[item]:
                            break
                        scores = scorer.exact(item, docs[some], keys, values)
                        new = np.column_stack([scores, ids[docs[some]]])[scores > 0]
                        both = np.concatenate([best[item], new])
                        best[item] = both[np.lexsort((both[:, 1], -both[:, 0]))[:top]]
                        if len(best[item]) == top:
                            # Rounded down, so that no document with an equal score is left out.
                            least[item] = np.nextafter(np.float32(best[item][-1, 0]), np.float32(0))
    found = np.concatenate([np.zeros((0, 2), np.int64), *best])
    number = np.repeat(np.arange(n_items, dtype=np.int32), list(map(len, best)))
    columns = [pa.array(number), pa.array(found[:, 1]), pa.array(found[:, 0])]
    yield pa.RecordBatch.from_arrays(columns, ["number", "doc_id", "score"])


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents for each item: item_id, rank, doc_id and score.

    ``docs`` holds doc_id (a whole number) and text, ``items`` item_id and text;
    other columns are not read.  Terms are runs of letters, digits and characters
    beyond ASCII, with A-Z taken as a-z.  Equal scores rank by ascending doc_id, rows without an id last.  Documents that share no
    term with an item are not returned for it, so items without terms have no
    rows.  Every row of ``docs`` counts as a document of its own; of items with
    equal ids the one with the smallest text is searched for.

    Items are searched for in blocks of bounded size, each of which goes over
    all documents twice: to count the documents that hold its terms, and to
    rank them.  A task sends on ``top`` documents for each item.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.groupBy(F.col("item_id").alias("item")).agg(F.min("text").alias("text"))
    kind = items.schema["item"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    for block in passes(store(item_terms(items), "item_terms")):
        counted = docs.select("text").mapInArrow(partial(_statistics, block), "term bigint, held bigint")
        held = np.zeros(len(block.vocabulary) + 2, np.int64)
        # One row for each term of the block.
        for term, n in counted.groupBy("term").agg(F.sum("held")).collect():
            held[term] = n
        n_docs, n_terms = int(held[-1]), int(held[-2])
        if not n_docs:
            continue
        # Terms that no document holds add nothing to any score.
        weights = [floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) if n else 0 for n in held[:-2].tolist()]
        scorer = Scorer(block, np.array(weights, np.int64), n_docs, n_terms)
        ranked = docs.mapInArrow(partial(_rank, scorer, top), "number int, doc_id bigint, score bigint")
        names = spark.createDataFrame(list(enumerate(block.ids)), f"number int, item_id {kind}")
        result = result.unionByName(ranked.join(F.broadcast(names), "number").drop("number"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = result.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    named = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id")
    return best.select("item_id", "rank", named, "score")


def rank_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs, items = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "benchmark"))
    return search(docs, items)
