"""Interpolated modified Kneser-Ney language model over words, counted in Spark.

N-grams are counted highest order first.  Tasks count the n-grams of their own
texts and send the sums, packed, to the task that an n-gram's hash names; words
that are common in a part of the texts go by short numbers there.  That task
adds them up cell by cell, a cell being a small range of hashes, stores each
cell as arrays sorted by hash, and passes on what the next lower order needs:
in how many different n-grams each shorter one ends, and how often each context
goes on, and in how many ways.  The tasks that score texts map these arrays
into memory and look n-grams up by their hashes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.llm.batches import by_bytes
from lattix.llm.files import mapped, named_file
from lattix.llm.ranges import default_parts
from lattix.llm.words import mix, word_hashes
from lattix.llm.tables import new_folder
from lattix.session import table_path

ORDER = 3
#: Tokens that a task counts at once before it sends the sums on.
COUNTED = 2_500_000
#: Words are told apart by 48 bits; the first two numbers stand for a text's begin and end.
_BITS = np.uint64((1 << 48) - 1)
BEGIN, END = np.uint64(0), np.uint64(1)

#: What is summed for each n-gram: occurrences; its count in this order's sense (occurrences
#: in the highest order, else the different words before it); and as a context of the next
#: higher order the sum of the counts that follow, and how many are 1, 2, or more.  The
#: n-grams of the highest order have only their occurrences.
STATS = ["raw", "count", "total", "ones", "twos", "more"]
_ROW = "task int, packet array<binary>"
#: Bytes of text from which the common words are taken.  They only shorten what tasks send: any choice of them gives the same model.
NAMING_BYTES = 64 << 20
#: Bytes of text whose n-grams one task takes, and those that it adds up and stores at a time.
TASK_BYTES, CELL_BYTES = 64 << 20, 8 << 20
#: An n-gram's stats are stored as a byte that names a row of stats; rarer rows stand behind this mark.
_RARE = 255
#: Types of the arrays that a cell's file holds.
_KINDS = ("<i8", "<u4", "<u4", "<u4", "<u4", "<u2", "u1")
#: How many different first 16 bits hashes have.
_BEGINNINGS = 1 << 16


def keys(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each n-gram (words: one column for each place)."""
    out = np.zeros(len(words[0]), np.uint64)
    for column in words:
        out = mix(out * np.uint64(31) + column)
    return out


def tokens(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-gram that ends in each token, a column for each place, and first token numbers.

    A text's tokens are its words and one end.
    """
    words, first = word_hashes(texts)
    words = np.maximum(words & _BITS, np.uint64(2))
    pad = order - 1
    counts = np.diff(first) + 1
    ends = np.cumsum(counts)
    padded = np.full(ends[-1] + pad * len(counts) if len(counts) else 0, BEGIN, np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) + pad * (text + 1)
    plain = np.ones(len(text), bool)
    plain[ends - 1] = False
    padded[at[plain]] = words
    padded[at[~plain]] = END
    return [padded[at - back] for back in range(pad, -1, -1)], np.concatenate([[0], ends])


def squeezed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all lowest bytes first, the highest ones last."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8) if len(numbers) else 1
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return bytes([width]) + len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def restored(raw: bytes) -> np.ndarray:
    """The numbers that ``squeezed`` was given."""
    width, n = raw[0], int.from_bytes(raw[1:9], "little")
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = np.frombuffer(pa.decompress(raw[9:], n * width, "zstd"), np.uint8).reshape(width, n).T
    return out.view("<u8").ravel()


def cell_of(hashed: np.ndarray, cells: int) -> np.ndarray:
    """Cells take equal ranges of the hashes, in ascending order."""
    low = (hashed & np.uint64(0xFFFFFFFF)) * np.uint64(cells) >> np.uint64(32)
    return (hashed >> np.uint64(32)) * np.uint64(cells) + low >> np.uint64(32)


def within_cell(hashed: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """What tells a hash from others of its cell: 16 bits that ascend with it, and the 32 below them."""
    place = hashed * np.uint64(cells)
    return (place >> np.uint64(48)).astype(np.uint16), (place >> np.uint64(16)).astype(np.uint32)


def first_not_below(values: np.ndarray, wanted: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each wanted number the first place from ``begin`` on whose value is not below it, else ``end``.

    The values ascend between the two, which are never the same place.
    """
    below, last = begin - 1, end - 1
    step = 1 << int((end - begin).max(initial=0)).bit_length() >> 1
    while step:
        place = np.minimum(below + step, last)
        below = np.where(values[place] < wanted, place, below)
        step >>= 1
    return below + 1


def runs(ascending: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[len(ascending) > 0], ascending[1:] != ascending[:-1]])[: len(ascending)])


def by_use(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each different value stands, the most frequent first, and each value's number in that order."""
    order = np.argsort(values)
    begins = runs(values[order])
    often = np.diff(begins, append=len(values))
    used = np.argsort(-often, kind="stable")
    rank = np.empty(len(begins), np.uint32)
    rank[used] = np.arange(len(begins), dtype=np.uint32)
    number = np.empty(len(values), np.uint32)
    number[order] = np.repeat(rank, often)
    return order[begins[used]], number


def add_up(words: list[np.ndarray], stats: np.ndarray | None) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Equal n-grams summed: ascending keys, their words, and their stats (a row for each; none: occurrences)."""
    hashed = keys(words)
    order = np.argsort(hashed)
    hashed = hashed[order]
    begins = runs(hashed)
    if stats is None:
        sums = np.diff(begins, append=len(hashed)).astype(np.uint64)[None]
    else:
        sums = np.stack([np.add.reduceat(s[order], begins) if len(begins) else s[:0] for s in stats])
    return hashed[begins], [column[order[begins]] for column in words], sums


class CommonWords:
    """Words that all tasks know by number, the most frequent ones by the lowest."""

    #: A word's first bits name its place in a table; the most frequent word of a place has it.
    _REST = np.uint64(48 - 21)

    def __init__(self, words: np.ndarray):
        place, rank = words >> self._REST, np.arange(len(words))
        table = np.full(1 << 21, -1, np.int32)
        table[place[::-1]] = rank[::-1]
        self.words = words[table[place] == rank]
        table[self.words >> self._REST] = np.arange(len(self.words))
        self._table = table

    def __reduce__(self):
        return CommonWords, (self.words,)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number, -1 for those that are not common."""
        number = self._table[words >> self._REST]
        return np.where(self.words[number] == words, number, -1)


def common_words(texts: DataFrame, size: int) -> CommonWords:
    """The words that occur repeatedly in about ``NAMING_BYTES`` of the texts, which have ``size`` bytes."""

    def count(batches):
        for whole in batches:
            for batch in by_bytes(whole, ["text"]):
                words, often = np.unique(tokens(batch.column("text"), 1)[0][0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(often)], ["word", "n"])

    some = texts.select("text").sample(min(1.0, NAMING_BYTES / max(size, 1)), seed=0)
    counted = some.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = counted.where((F.col("n") > 1) & (F.col("word") > int(END))).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return CommonWords(np.concatenate([[BEGIN, END], found.column("word").to_numpy().astype(np.uint64)]))


def packed(words: list[np.ndarray], stats: np.ndarray | None, tasks: int, common: CommonWords) -> Iterator[pa.RecordBatch]:
    """One row for each task: its words that are not common, then its n-grams as numbers of words, and their stats.

    The first two words make one ascending number, of which only the steps are
    sent.  Equal stats are sent once.
    """
    hashed, words, sums = add_up(words, stats)
    cuts = np.searchsorted(cell_of(hashed, tasks), np.arange(tasks + 1))
    known = [common.numbers(c) for c in words]
    for task, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            numbers = np.concatenate([n[a:b] for n in known]).astype(np.int64)
            other = np.flatnonzero(numbers < 0)
            others, number = np.unique(np.concatenate([c[a:b] for c in words])[other], return_inverse=True)
            numbers[other] = number + len(common.words)
            numbers = numbers.reshape(len(words), b - a).astype(np.uint64)
            lead = numbers[0] if len(words) == 1 else numbers[0] * np.uint64(len(common.words) + len(others)) + numbers[1]
            order = np.argsort(lead)
            at, kind = by_use(keys(list(sums[:, a:b])))
            steps = [np.diff(c, prepend=np.uint64(0)) for c in (others, lead[order])]
            columns = [*steps, *numbers[2:, order], kind[order], sums[:, a:b][:, at].ravel()]
            packet = pa.array([[squeezed(c) for c in columns]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array([task], pa.int32()), packet], ["task", "packet"])


def unpacked(packet: list[bytes], order: int, common: CommonWords) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-grams and stats of one row."""
    others, lead, *rest, kind, sums = map(restored, packet)
    known, lead = np.concatenate([common.words, np.cumsum(others, dtype=np.uint64)]), np.cumsum(lead, dtype=np.uint64)
    numbers = [lead] if order == 1 else [*np.divmod(lead, np.uint64(len(known))), *rest]
    return [known[c] for c in numbers], sums.reshape(-1, int(kind.max()) + 1)[:, kind]


def _write(name: str, cells: int, hashed: np.ndarray, raw: np.ndarray, count: np.ndarray, stats: dict[str, np.ndarray]) -> None:
    """A cell: a JSON head line, the different rows of stats, the n-grams with rare ones, the hashes, and a byte for each.

    The first bits that many hashes share are not repeated: a table tells where the hashes of each
    such beginning stand.  It has all 65,536 beginnings, or if that is shorter, names those that occur.
    """
    rows = np.stack(list(stats.values()), axis=1)
    at, number = by_use(keys(list(rows.T)))
    rare = np.flatnonzero(number >= _RARE)
    high, low = within_cell(hashed, cells)
    begun = np.append(runs(high), len(hashed))
    named = high[begun[:-1]]
    if 3 * len(named) > 2 * _BEGINNINGS:
        begun, named = np.searchsorted(high, np.arange(_BEGINNINGS + 1)), named[:0]
    head = {
        "n": len(hashed),
        "begun": len(begun),
        "named": len(named),
        "stats": list(stats),
        "rows": len(at),
        "rare": len(rare),
        "occurrences": int(raw.sum()),
        "size": int(count.sum()),
        "known": int(np.count_nonzero(raw)),
        "counts_of_counts": [int(np.count_nonzero(count == k)) for k in (1, 2, 3, 4)] + [int(np.count_nonzero(count > 2))],
    }
    parts = [rows[at], rare, number[rare], begun, low, named, np.minimum(number, _RARE)]
    with named_file(name) as out:
        out.write(json.dumps(head).ljust(1023).encode() + b"\n")
        for values, kind in zip(parts, _KINDS):
            out.write(np.ascontiguousarray(values.astype(kind)).data)


def train(docs: DataFrame, folder: str, order: int = ORDER) -> KneserNey:
    """Count the n-grams of the column text of all rows; nulls are empty texts."""
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    tasks = max(default_parts(docs), -(-size // TASK_BYTES))
    each = max(1, -(-size // (tasks * CELL_BYTES)))
    cells = tasks * each
    common = common_words(docs, size)

    def count(batches):
        kept, n = [], 0
        for whole in batches:
            for batch in by_bytes(whole, ["text"]):
                kept.append(tokens(batch.column("text"), order)[0])
                n += len(kept[-1][0])
                if n >= COUNTED:
                    yield from packed([np.concatenate(c) for c in zip(*kept)], None, tasks, common)
                    kept, n = [], 0
        if kept:
            yield from packed([np.concatenate(c) for c in zip(*kept)], None, tasks, common)

    def reduce(level: int):
        def run(batches):
            packets = [packet.as_py() for batch in batches for packet in batch.column("packet")]
            first = TaskContext.get().partitionId() * each
            for cell in range(first, first + each):
                parts = [([np.zeros(0, np.uint64)] * level, np.zeros((1 if level == order else len(STATS), 0), np.uint64))]
                for packet in packets:
                    words, sums = unpacked(packet, level, common)
                    if each > 1:
                        here = cell_of(keys(words), cells) == cell
                        words, sums = [c[here] for c in words], sums[:, here]
                    parts.append((words, sums))
                words, sums = [np.concatenate(c) for c in zip(*(p[0] for p in parts))], np.concatenate([p[1] for p in parts], axis=1)
                del parts
                yield from stored(level, cell, *add_up(words, sums))

        return run

    def stored(level: int, cell: int, hashed: np.ndarray, words: list[np.ndarray], sums: np.ndarray):
        """Writes the n-grams of a cell and yields what the next lower order needs of them."""
        raw, count = sums[0], sums[0 if level == order else 1]
        # Only single words need their occurrences, and the highest order is never a context.
        stats = {"raw": raw} if level == 1 else {}
        stats |= {"count": count} | (dict(zip(STATS[2:], sums[2:])) if level < order else {})
        _write(f"{folder}/{level}-{cell}", cells, hashed, raw, count, stats)
        if level > 1:
            some = count > 0
            count, n = count[some], int(some.sum())
            # First what each n-gram tells of its last words, then of its first ones.
            below = np.zeros((len(STATS), 2 * n), np.uint64)
            below[0, :n], below[1, :n] = raw[some], 1
            below[2:, n:] = count, count == 1, count == 2, count > 2
            after = [np.concatenate([a[some], b[some]]) for a, b in zip(words[1:], words[:-1])]
            yield from packed(after, below, tasks, common)

    counted = docs.select("text").mapInArrow(count, _ROW)
    for level in range(order, 0, -1):
        counted = counted.repartitionById(tasks, "task").mapInArrow(reduce(level), _ROW)
    counted.write.format("noop").mode("overwrite").save()
    return KneserNey(folder, order, cells)


class _Level:
    """All cells of one order, memory-mapped."""

    def __init__(self, folder: str, level: int, cells: int):
        self._cells, self.occurrences, self.size, self.known, of = [], 0, 0, 0, np.zeros(5)
        for cell in range(cells):
            raw = np.asarray(mapped(f"{folder}/{level}-{cell}"))
            head = json.loads(raw[:1024].tobytes())
            n, at, parts = head["n"], 1024, []
            sizes = (head["rows"] * len(head["stats"]), head["rare"], head["rare"], head["begun"], n, head["named"], n)
            for size, kind in zip(sizes, _KINDS):
                parts.append(raw[at : at + size * np.dtype(kind).itemsize].view(kind))
                at += parts[-1].nbytes
            self._cells.append((head["stats"], parts[0].reshape(head["rows"], -1) if n else parts[0], *parts[1:]))
            self.occurrences, self.size, self.known = self.occurrences + head["occurrences"], self.size + head["size"], self.known + head["known"]
            of = of + head["counts_of_counts"]
        n1, n2, n3, n4, self.more = of.tolist()
        y = n1 / (n1 + 2 * n2) if n1 else 0.0
        ratio = [n2 / n1 if n1 else 0.0, n3 / n2 if n2 else 0.0, n4 / n3 if n3 else 0.0]
        #: Discounts of counts 0, 1, 2 and more; small corpora keep them within (0, count).
        self.discounts = np.array([0.0, *(min(max(k - (k + 1) * y * r, 0.1), k - 0.1) for k, r in zip((1, 2, 3), ratio))])
        self.ones, self.twos = n1, n2

    def find(self, hashed: np.ndarray, columns: list[str]) -> list[np.ndarray]:
        """The stats of ascending hashes, 0 for unknown ones."""
        out = [np.zeros(len(hashed), np.int64) for _ in columns]
        cells = len(self._cells)
        high, low = within_cell(hashed, cells)
        cuts = np.searchsorted(cell_of(hashed, cells), np.arange(cells + 1))
        for (stats, rows, rare, rare_rows, begun, lows, named, numbers), a, b in zip(self._cells, cuts, cuts[1:]):
            if b > a and len(lows):
                if len(named):
                    begin, end = (begun[np.searchsorted(named, high[a:b], side)].astype(np.int64) for side in ("left", "right"))
                else:
                    begin, end = (begun[high[a:b].astype(np.int64) + k].astype(np.int64) for k in (0, 1))
                hit = np.flatnonzero(begin < end)
                begin, end = begin[hit], end[hit]
                at = first_not_below(lows, low[a + hit], begin, end)
                same = np.flatnonzero((at < end) & (lows[np.minimum(at, end - 1)] == low[a + hit]))
                hit, at = hit[same], at[same]
                number = numbers[at].astype(np.int64)
                beyond = np.flatnonzero(number == _RARE)
                number[beyond] = rare_rows[np.searchsorted(rare, at[beyond])]
                for column, values in zip(columns, out):
                    values[a + hit] = rows[number, stats.index(column)]
        return out


@lru_cache(maxsize=1)
def _levels(folder: str, order: int, cells: int) -> list[_Level]:
    """The worker's mapped model, kept between tasks; first the single words."""
    return [_Level(folder, level, cells) for level in range(1, order + 1)]


class KneserNey:
    """A counted model in the session's shared folder."""

    def __init__(self, folder: str, order: int, cells: int):
        self.folder, self.order, self.cells = folder, order, cells

    def score_tokens(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """For each token: log10 of its probability, its occurrences in training; first token numbers."""
        levels = _levels(self.folder, self.order, self.cells)
        words, first = tokens(texts, self.order)
        single, size = levels[0], levels[0].size
        chance = context = raw = None
        for k, level in enumerate(levels, 1):
            hashed, back = np.unique(keys(words[self.order - k :]), return_inverse=True)
            if k == 1:
                raw, count = (c[back] for c in level.find(hashed, ["raw", "count"]))
                left = level.discounts[1:] @ [level.ones, level.twos, level.more]
                discounted = count - level.discounts[np.minimum(count, 3)]
                chance = (discounted + left / (single.known + 1)) / max(size, 1) if size else np.ones(len(count))
            else:
                count = level.find(hashed, ["count"])[0][back]
                seen, back = np.unique(keys(words[self.order - k : -1]), return_inverse=True)
                total, ones, twos, more = (c[back] for c in levels[k - 2].find(seen, ["total", "ones", "twos", "more"]))
                left = level.discounts[1] * ones + level.discounts[2] * twos + level.discounts[3] * more
                discounted = count - level.discounts[np.minimum(count, 3)]
                chance = np.where(total > 0, (discounted + left * chance) / np.maximum(total, 1), chance)
        base = np.log10((raw + 1.0) / (single.occurrences + single.known + 1))
        return {"score": np.log10(chance), "base_score": base, "known": raw > 0}, first

    def score(self, docs: DataFrame) -> DataFrame:
        """Replaces the column text by what the model says of it.

        ``n_tokens`` (words and one end), ``n_known`` (those that occur in
        training), ``train_tokens``, ``score`` (log10 of the text's
        probability), ``base_score`` (the same by add-one smoothed single words)
        and ``perplexity``.  Null texts are empty: their one token is the end.
        """
        added = {"n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint", "base_score": "double", "score": "double", "perplexity": "double"}
        kept = [f for f in docs.schema.fields if f.name not in {"text", *added}]
        schema = T.StructType(kept + [T.StructField(c, T.LongType() if t == "bigint" else T.DoubleType()) for c, t in added.items()])

        def run(batches):
            for whole in batches:
                for batch in by_bytes(whole, ["text"]):
                    found, first = self.score_tokens(batch.column("text"))
                    n = np.diff(first)
                    known, base, score = (np.add.reduceat(found[c], first[:-1], dtype=float) for c in ("known", "base_score", "score"))
                    size = int(_levels(self.folder, self.order, self.cells)[0].occurrences)
                    values = [n, known.astype(np.int64), np.full(len(n), size), base, score, 10 ** (-score / n)]
                    yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + list(map(pa.array, values)), schema.names)

        return docs.select(*[docs[f.name] for f in kept], "text").mapInArrow(run, schema)


def held_out():
    """Documents kept aside to measure the model on: one in seven, by their ids."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under a model of those not held out."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    model = train(docs.filter(~held_out()), new_folder(spark, "language_model"))
    return model.score(docs.withColumn("held_out", held_out()))
