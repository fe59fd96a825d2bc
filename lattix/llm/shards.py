"""Token shards: one wavelet matrix per file, in ascending document order.

A wavelet matrix keeps a sequence of token ids as one plane of bits for each
binary digit, ordered so that counting ones answers access, counting and
occurrence lookup from the file itself.  A shard file holds, one after
another: a JSON head line, the planes, their running counts of ones, and the
documents' ids and lengths.
"""

from __future__ import annotations

import json
import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.llm.batches import by_bytes
from lattix.llm.files import mapped, new_file
from lattix.llm.ranges import count_below, default_parts, range_bounds
from lattix.llm.tokens import encoder, read_tokenizer
from lattix.llm.tables import new_folder
from lattix.session import table_path

#: Tokens at which a shard file is closed; the document that reaches it stays whole.
SHARD_TOKENS = 1 << 22
#: Bytes of a plane between two stored counts of ones.
BLOCK = 64
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


@dataclass
class WaveletMatrix:
    """Bit-planes (highest digit first) with the zeros of each and running counts of ones."""

    n: int
    zeros: list[int]
    planes: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        width = -(-len(ids) // (8 * BLOCK)) * BLOCK
        planes, zeros = np.zeros((digits, width), np.uint8), []
        row = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for k in range(digits):
            ones = (row & row.dtype.type(1 << (digits - 1 - k))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[k, : len(packed)] = packed
            # Taking by position is several times faster than by mask.
            low = row.take(np.flatnonzero(~ones))
            zeros.append(len(low))
            row = np.concatenate([low, row.take(np.flatnonzero(ones))])
        sums = _ONES[planes].reshape(digits, -1, BLOCK).sum(2, dtype=np.uint32) if width else np.zeros((digits, 0))
        counts = np.zeros((digits, width // BLOCK + 1), np.uint32)
        np.cumsum(sums, axis=1, out=counts[:, 1:])
        return cls(len(ids), zeros, planes, counts)

    def tokens(self) -> np.ndarray:
        """The whole sequence, by undoing the planes' orders from the last to the first."""
        digits = len(self.zeros)
        row = np.zeros(self.n, np.uint16 if digits <= 16 else np.uint32)
        for k in range(digits - 1, -1, -1):
            ones = np.unpackbits(self.planes[k], count=self.n, bitorder="little").view(bool)
            above = np.empty_like(row)
            above[np.flatnonzero(~ones)] = row[: self.zeros[k]]
            above[np.flatnonzero(ones)] = row[self.zeros[k] :] | row.dtype.type(1 << (digits - 1 - k))
            row = above
        return row

    def _rank(self, k: int, at: int) -> int:
        """Ones among the first ``at`` bits of plane ``k``."""
        block, rest = divmod(at, 8 * BLOCK)
        part = self.planes[k, block * BLOCK : block * BLOCK + -(-rest // 8)].copy()
        if rest % 8:
            part[-1] &= (1 << rest % 8) - 1
        return int(self.counts[k, block]) + int(_ONES[part].sum())

    def _select(self, k: int, one: bool, nth: int) -> int:
        """Where plane ``k`` has its ``nth`` (from 0) one or zero."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(k, middle + 1)
            if (ones if one else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for k, zeros in enumerate(self.zeros):
            one = (int(self.planes[k, at >> 3]) >> (at & 7)) & 1
            ones = self._rank(k, at)
            token, at = token << 1 | one, zeros + ones if one else at - ones
        return token

    def count(self, token: int, end: int | None = None, start: int = 0) -> int:
        """Occurrences of a token in ``start:end``."""
        low, high = self._narrow(token, start, self.n if end is None else end)
        return high - low

    def _narrow(self, token: int, low: int, high: int) -> tuple[int, int]:
        for k, zeros in enumerate(self.zeros):
            a, b = self._rank(k, low), self._rank(k, high)
            low, high = (zeros + a, zeros + b) if token >> (len(self.zeros) - 1 - k) & 1 else (low - a, high - b)
        return low, high

    def locate(self, token: int, nth: int) -> int:
        """The position of a token's ``nth`` (from 0) occurrence, -1 if it has fewer."""
        low, high = self._narrow(token, 0, self.n)
        if not 0 <= nth < high - low:
            return -1
        at = low + nth
        for k in range(len(self.zeros) - 1, -1, -1):
            one = bool(token >> (len(self.zeros) - 1 - k) & 1)
            at = self._select(k, one, at - self.zeros[k] if one else at)
        return at


def write_shard(out, ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray, digits: int) -> None:
    matrix = WaveletMatrix.build(ids, digits)
    head = {"tokens": matrix.n, "zeros": matrix.zeros, "width": matrix.planes.shape[1], "documents": len(doc_ids)}
    out.write(json.dumps(head).ljust(1023).encode() + b"\n")
    for part in (matrix.planes, matrix.counts, doc_ids.astype("<i8"), lengths.astype("<i8")):
        out.write(np.ascontiguousarray(part).data)


def open_shard(name: str) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """A shard's wavelet matrix, memory-mapped, its documents' ids and their token counts."""
    raw = mapped(name)
    head = json.loads(raw[:1024].tobytes())
    digits, width, docs, at, parts = len(head["zeros"]), head["width"], head["documents"], 1024, []
    for shape, kind in (((digits, width), "u1"), ((digits, width // BLOCK + 1), "<u4"), (docs, "<i8"), (docs, "<i8")):
        size = int(np.prod(shape)) * np.dtype(kind).itemsize
        parts.append(raw[at : at + size].view(kind).reshape(shape))
        at += size
    return WaveletMatrix(head["tokens"], head["zeros"], parts[0], parts[1]), parts[2], parts[3]


def digits_of(coded: str, end: int) -> int:
    """Binary digits of the largest id that a tokenizer, or the end, can give."""
    read = json.loads(coded)
    return max(end, *read["model"]["vocab"].values(), *(t["id"] for t in read.get("added_tokens") or [])).bit_length()


def write_shards(docs: DataFrame, tokenizer: str, end: int, folder: str, digits: int | None = None) -> DataFrame:
    """Encode whole texts and write them to shard files in ascending doc_id order.

    Returns one row per file: its name, documents, tokens, and the number of
    tokens in all files before it.  ``digits`` is the number of binary digits
    of an id, by default those that the largest one needs.  Null texts are empty and keep their ``end`` id; rows
    with a null doc_id come first, as id -1.  Texts of equal ids are ordered
    by text.
    """
    spark, coded = docs.sparkSession, read_tokenizer(tokenizer)
    needed = digits_of(coded, end)
    digits = digits or needed
    if digits < needed:
        raise ValueError(f"ids of this tokenizer need {needed} binary digits, not {digits}")
    docs = docs.select(F.coalesce("doc_id", F.lit(-1)).cast("bigint").alias("doc_id"), "text")
    bounds = range_bounds(docs, "doc_id", default_parts(docs))
    placed = docs.withColumn("part", count_below("doc_id", bounds)).repartitionById(len(bounds) + 1, "part")

    def write(batches):
        kept = []

        def close():
            ids, names, lengths = (np.concatenate(x) for x in zip(*kept))
            with new_file(folder, ".tokens") as (name, out):
                write_shard(out, ids, names, lengths, digits)
            row = [part, int(names[0]), name, len(names), len(ids)]
            kept.clear()
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["part", "first_id", "file", "documents", "tokens"])

        number = 0
        for whole in batches:
            for batch in by_bytes(whole, ["text"]):
                part = batch.column("part")[0].as_py() * (1 << 32) + number
                ids, starts = encoder(coded).encode(batch.column("text"), end)
                kept.append((ids.astype(np.uint16 if digits <= 16 else np.uint32), batch.column("doc_id").to_numpy(), np.diff(starts)))
                if sum(len(x[0]) for x in kept) >= SHARD_TOKENS:
                    yield close()
                    number += 1
        if kept:
            yield close()

    made = placed.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "part bigint, first_id bigint, file string, documents bigint, tokens bigint"
    )
    # One row per file: few enough for the driver at any size of the corpus.
    files, before, rows = sorted(made.collect()), 0, []
    for _, _, name, documents, tokens in files:
        rows.append((name, documents, tokens, before))
        before += tokens
    return spark.createDataFrame(rows, "file string, documents bigint, tokens bigint, tokens_before bigint")


def read_shards(files: DataFrame) -> DataFrame:
    """Every document of the shard files: its first token's place in the corpus, its
    number of tokens, and the CRC-32 of its ids as 32-bit little-endian numbers."""

    def read(batches):
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("tokens_before").to_pylist()):
                matrix, doc_ids, lengths = open_shard(name)
                ids = matrix.tokens().astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(ends - lengths + before), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = files.repartition(max(1, min(files.count(), 4 * default_parts(files))))
    return files.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def shard_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """The corpus as token shards, read back: where each document's tokens lie."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return read_shards(write_shards(docs, tokenizer, end, new_folder(spark, "token_shards")))
