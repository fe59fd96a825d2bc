"""Best-fit packing of documents into training sequences of a fixed length.

Best-fit decreasing puts each document, longest first, into the open sequence
with the least room that still holds it.  Documents of equal length are
interchangeable, so the packing is worked out on how many there are of each
length: a table no longer than a sequence, whatever the size of the corpus.
Each document then finds its place by its rank among those of its length.

Documents that come in an order worth keeping are packed stretch by stretch:
only those of one stretch share sequences, which are numbered along the order.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattix.llm.batches import by_bytes
from lattix.llm.ranges import default_parts
from lattix.llm.tables import store
from lattix.llm.tokens import encoder, read_tokenizer
from lattix.session import table_path

SEQUENCE_TOKENS = 1024
#: Bytes of text encoded at once; workers keep their tokenizer beside the arrays made from them.
ENCODED_BYTES = 2 << 20


class OpenRooms:
    """A segment tree over the rooms 0..capacity that tells which have open sequences."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` with an open sequence."""
        at = length + self._leaves
        while not self._any[at]:
            while at & 1:  # a right child: all larger rooms lie beyond its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if self._any[2 * at] else 2 * at + 1
        return at - self._leaves

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences from ``first`` on, with ``room`` tokens left in each."""
        if count and room:
            self._runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self._runs[room].pop()
        self._mark(room)
        return run

    def _mark(self, room: int) -> None:
        at = room + self._leaves
        self._any[at] = bool(self._runs[room])
        while at > 1:
            at >>= 1
            self._any[at] = self._any[2 * at] or self._any[2 * at + 1]


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` documents of each length, longest first.

    Each entry (length, first, last, each, sequence, offset) puts the
    documents with ranks ``first`` to ``last`` (exclusive) of a length, ``each``
    to a sequence, into consecutive sequences from an offset on.
    """
    rooms, places, sequences = OpenRooms(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, last = 0, counts[length]
        while rank < last:
            room = rooms.tightest(length)
            if room is None:
                room = capacity
                first, open_ = sequences, -(-(last - rank) // (capacity // length))
                sequences += open_
            else:
                first, open_ = rooms.take(room)
            each = room // length
            full = min(open_, (last - rank) // each)
            rest = last - rank - full * each if full < open_ else 0
            placed = full * each + rest
            places.append((length, rank, rank + placed, each, first, capacity - room))
            rooms.add(room - each * length, first, full)
            rooms.add(room - rest * length, first + full, 1 if rest else 0)
            rooms.add(room, first + full + bool(rest), open_ - full - bool(rest))
            rank += placed
    return places


def cut_pieces(docs: DataFrame, tokenizer: str, end: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's token ids in pieces of at most ``capacity``; only longer ones are cut.

    Of a cut document the first piece may be shorter.  Null texts are empty:
    their one piece is the ``end`` id.  ``tokens`` holds the ids as
    little-endian unsigned 32-bit numbers, ``ids_crc32`` their CRC-32.
    ``stretch`` is the document's.
    """
    coded = read_tokenizer(tokenizer)

    def cut(batches):
        for whole in batches:
            for batch in by_bytes(whole, ["text"], ENCODED_BYTES):
                ids, starts = encoder(coded).encode(batch.column("text"), end)
                sizes = np.diff(starts)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = sizes - (pieces - 1) * capacity
                start = np.where(piece > 0, head[doc] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, head[doc])
                at = starts[doc] + start
                raw = ids.astype("<u4")
                tokens = [raw[a:b].tobytes() for a, b in zip(at, at + length)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(pa.array(doc)) for c in ("stretch", "doc_id")),
                        pa.array(piece.astype(np.int32)),
                        *(pa.array(x.astype(np.int64)) for x in (start, length)),
                        pa.array([zlib.crc32(t) for t in tokens], pa.int64()),
                        pa.array(tokens, pa.binary()),
                    ],
                    ["stretch", "doc_id", "piece", "start", "length", "ids_crc32", "tokens"],
                )

    docs = docs.select(F.col("stretch").cast("bigint"), F.col("doc_id").cast("bigint"), "text")
    return docs.mapInArrow(
        cut, "stretch bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, tokens binary"
    )


def fit_stretches(totals: DataFrame, capacity: int) -> DataFrame:
    """The places of ``best_fit`` for each stretch, its sequences numbered after those of earlier ones.

    ``totals`` has stretch, length and count.
    """
    names = ["stretch", "_first", "_last", "_each", "_sequence", "_offset", "length"]

    def fit(rows: pa.Table) -> pa.Table:
        places = best_fit(dict(zip(rows["length"].to_pylist(), rows["count"].to_pylist())), capacity)
        length, *rest = zip(*places)
        return pa.table([pa.array(c, pa.int64()) for c in ([rows["stretch"][0].as_py()] * len(places), *rest, length)], names)

    places = totals.groupBy("stretch").applyInArrow(fit, ", ".join(f"{c} bigint" for c in names))
    places = store(places, "packed_places")
    last = F.col("_sequence") + F.ceil((F.col("_last") - F.col("_first")) / F.col("_each"))
    sizes = places.groupBy("stretch").agg(F.max(last).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("stretch")) - F.col("_n")  # one row for each stretch
    places = places.join(sizes.select("stretch", earlier.alias("_earlier")), "stretch")
    return places.withColumn("_sequence", F.col("_sequence") + F.col("_earlier")).drop("_earlier")


def assign(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``stretch`` and a ``length``.

    The pieces must be stored, as they are read twice.  Ranks among pieces of
    one length are counted in many groups at once, so a common length never
    meets in one task.
    """
    alike = ["stretch", "length"]
    salts = default_parts(pieces)
    pieces = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    counts = pieces.groupBy(*alike, "_salt").count()
    before = F.sum("count").over(Window.partitionBy(*alike).orderBy("_salt")) - F.col("count")
    counts = counts.withColumn("_before", before).drop("count")
    places = fit_stretches(pieces.groupBy(*alike).count(), capacity)
    within = Window.partitionBy(*alike, "_salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(counts, [*alike, "_salt"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The places of a stretch grow with the sequence length, not with the corpus.
    at = F.col("_rank") - F.col("_first")
    placed = ranked.join(places, alike).filter((at >= 0) & (F.col("_rank") < F.col("_last")))
    return placed.select(
        *[c for c in pieces.columns if c not in ("_salt", "stretch")],
        (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + at % F.col("_each") * F.col("length")).alias("offset"),
    )


def pack(docs: DataFrame, tokenizer: str, end: int = 2, capacity: int = SEQUENCE_TOKENS, stretch: Column | None = None) -> DataFrame:
    """Documents as pieces with their tokens and their place in a training sequence.

    ``docs`` has ``doc_id`` and ``text``.  Sequences are filled without gaps
    from offset 0 and hold ``capacity`` tokens at most.  With ``stretch``, a
    whole number for each document, sequences follow its order and none holds
    documents of two stretches.
    """
    docs = docs.withColumn("stretch", F.lit(0) if stretch is None else F.coalesce(stretch, F.lit(0)))
    return assign(store(cut_pieces(docs, tokenizer, end, capacity), "packed_pieces"), capacity)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus packed into sequences of 1024 tokens: where each piece lies."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return pack(docs, default_tokenizer()).drop("tokens")
