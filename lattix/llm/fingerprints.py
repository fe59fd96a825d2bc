"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint keeps the ``k`` smallest of the 48-bit hashes of a text's
distinct shingles (runs of five words).  Fingerprints of parts merge into
that of the whole set of shingles, and two of them estimate resemblance,
containment and the number of distinct shingles without the texts.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lattix.llm.batches import by_bytes, text_array
from lattix.llm.words import ngram_hashes, word_hashes

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_RANGE = 1 << 48


def sketch(hashes: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The ``k`` smallest distinct hashes, ascending."""
    if len(hashes) > 4 * k:
        few = np.unique(np.partition(hashes, 2 * k)[: 2 * k])
        if len(few) >= k:
            return few[:k]
    return np.unique(hashes)[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of both sketches' shingles together."""
    return sketch(np.concatenate([a, b]), k)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles in all of both texts' (exact while they have ``k`` at most).

    Two texts without words are alike (1); one of them and any other are not (0).
    """
    if not len(a) and not len(b):
        return 1.0
    both = np.concatenate([a, b])
    both.sort()
    twice = both[1:] == both[:-1]
    new = np.concatenate([[True], ~twice])
    last = both[new][:k][-1]
    return float(np.count_nonzero(twice & (both[1:] <= last))) / min(k, int(np.count_nonzero(new)))


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles (exact below ``k``)."""
    return float(len(a)) if len(a) < k else (k - 1) * _RANGE / (float(a[k - 1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, common / distinct_shingles(a, k))


def to_text(a: np.ndarray) -> str:
    """A sketch as text: eight characters of base64 for each hash."""
    six = a.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
    return base64.b64encode(six.tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    six = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (0, 2))).copy().view("<u8").ravel()


def sketch_texts(texts: pa.Array, k: int = SKETCH_SIZE, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sketches of whole texts; one of fewer than ``n`` words has one shingle, an empty one none."""
    hashes, first = ngram_hashes(*word_hashes(texts), n)
    hashes >>= np.uint64(16)
    return [sketch(hashes[a:b], k) for a, b in zip(first, first[1:])]


def fingerprint(df: DataFrame, column: str, others: tuple[str, ...] = (), k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprints of one or more text columns, and how much the first resembles the others.

    Each text column ``c`` gives way to ``c_fingerprint``; each of ``others``
    adds ``c_likeness`` (0 to 1), estimated from the fingerprints alone.  All
    other columns pass through.  Nulls count as empty texts, whose fingerprint
    is the empty string.  Equal texts have equal fingerprints, and a text that
    recurs in a batch is read once.
    """
    columns = [column, *others]
    added = [f"{c}_fingerprint" for c in columns], [f"{c}_likeness" for c in others]
    kept = [f for f in df.schema.fields if f.name not in {*columns, *added[0], *added[1]}]
    schema = T.StructType(
        kept
        + [T.StructField(c, T.StringType()) for c in added[0]]
        + [T.StructField(c, T.DoubleType()) for c in added[1]]
    )

    def run(batches):
        for whole in batches:
            for batch in by_bytes(whole, columns):
                texts = pa.concat_arrays([text_array(batch.column(c)) for c in columns]).dictionary_encode()
                sketches = sketch_texts(texts.dictionary, k)
                written = [to_text(s) for s in sketches]
                codes = texts.indices.to_numpy().reshape(len(columns), -1)
                out = [batch.column(f.name) for f in kept]
                out += [pa.array([written[i] for i in row], pa.string()) for row in codes]
                out += [
                    pa.array([resemblance(sketches[i], sketches[j], k) for i, j in zip(codes[0], row)], pa.float64())
                    for row in codes[1:]
                ]
                yield pa.RecordBatch.from_arrays(out, schema.names)

    return df.select(*[f"`{f.name}`" for f in kept], *columns).mapInArrow(run, schema)
