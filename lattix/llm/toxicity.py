"""Toxicity of whole texts: boosted trees over a few dense features.

The features are densities of a learned lexicon of offending words and word
beginnings, how many of them stand near a second-person word, and the rates of
capitals, punctuation and obfuscated spelling.  Lexicon, trees and the
isotonic calibration are learned from a bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.llm.batches import by_bytes
from lattix.llm.tables import store
from lattix.llm.words import span_hashes, text_bytes, word_hashes, word_spans
from lattix.session import table_path

#: Labelled texts that the classifier learns from at most.
SAMPLE_ROWS = 20_000
#: A lexicon entry stands in so many sampled toxic texts at least, and in so much
#: larger a share of them than of the clean ones.
LEAST_TEXTS, LEAST_SHARE, LEAST_ODDS = 3, 0.01, 20.0
#: Bytes of a word's beginning; words between a hit and a second-person word.
STEM_BYTES, NEAR_WORDS = 5, 5
#: Scores from here on are predicted toxic.
THRESHOLD = 0.7
#: Bytes of text worked on at once; the arrays made from them take some twelve times as much.
WORKED_BYTES = 2 << 20

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta vous votre vos tú ti usted ustedes vosotros"
)
FEATURES = ["words", "stems", "hits", "near_you", "capitals", "punctuation", "obfuscated"]

_BYTES = np.arange(256)
_UPPER, _LOWER = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122)
_LETTERS = _UPPER | _LOWER | (_BYTES >= 128)
_PUNCTUATION = np.isin(_BYTES, list(b"!?.,;:"))
_DISGUISE = np.isin(_BYTES, list(b"0123456789@$*#+!"))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' words without punctuation and of their beginnings, and first word numbers."""
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_spans(raw, offsets, ~_LETTERS)
    return span_hashes(raw, starts, ends), span_hashes(raw, starts, np.minimum(ends, starts + STEM_BYTES)) ^ np.uint64(1), first


def _features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text; an empty text has zeros."""
    raw, offsets = text_bytes(texts)
    words, stems, first = _terms(texts)

    def total(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))

    hits, stem_hits = np.isin(words, lexicon), np.isin(stems, lexicon)
    you = np.concatenate([[0], np.cumsum(np.isin(words, word_hashes(pa.array([SECOND_PERSON]))[0]))])
    found = np.flatnonzero(hits | stem_hits)
    text = np.searchsorted(first, found, "right") - 1
    low, high = np.maximum(found - NEAR_WORDS, first[text]), np.minimum(found + NEAR_WORDS + 1, first[text + 1])
    near = np.zeros(len(words), bool)
    near[found] = you[high] > you[low]
    hidden = np.zeros(len(raw), bool)
    hidden[1:-1] = _DISGUISE[raw[1:-1]] & _LETTERS[raw[:-2]] & _LETTERS[raw[2:]]
    n_words, n_bytes = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
    count = total(hits | stem_hits, first)
    return np.column_stack(
        [
            total(hits, first) / n_words,
            total(stem_hits, first) / n_words,
            np.log1p(count),
            total(near, first) / n_words,
            total(_UPPER[raw], offsets) / n_bytes,
            total(_PUNCTUATION[raw], offsets) / n_bytes,
            total(hidden, offsets) / n_words,
        ]
    )


def with_features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """All columns as one named ``row``, and the FEATURES of its text."""
    docs = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    schema = T.StructType(docs.schema.fields + [T.StructField(name, T.DoubleType()) for name in FEATURES])

    def run(batches):
        for whole in batches:
            texts = pa.RecordBatch.from_arrays([whole.column("row").field("text")], ["text"])
            at = 0
            for batch in by_bytes(texts, ["text"], WORKED_BYTES):
                values = _features(batch.column("text"), lexicon)
                columns = [whole.column("row").slice(at, len(batch)), *(pa.array(np.ascontiguousarray(v)) for v in values.T)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                at += len(batch)

    return docs.mapInArrow(run, schema)


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Hashes of the words and beginnings that mark toxic texts (sample: text, toxic)."""

    def terms(batches):
        for whole in batches:
            for batch in by_bytes(whole, ["text"], WORKED_BYTES):
                words, stems, first = _terms(batch.column("text"))
                toxic = batch.column("toxic").to_pylist()
                for a, b, label in zip(first, first[1:], toxic):
                    found = np.unique(np.concatenate([words[a:b], stems[a:b]])).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([label] * len(found), pa.int32())], ["term", "toxic"])

    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = sample.select("text", "toxic").mapInArrow(terms, "term bigint, toxic int").groupBy("term")
    counted = counted.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    odds = (F.col("t") + 0.5) / (toxic + 1) / ((F.col("c") + 0.5) / (clean + 1))
    chosen = counted.filter((F.col("t") >= max(LEAST_TEXTS, LEAST_SHARE * toxic)) & (odds >= LEAST_ODDS))
    # Bounded by the sample: its texts have so many words at most.
    return np.array([r.term for r in chosen.select("term").collect()], np.int64).view(np.uint64)


class ToxicityModel:
    """A learned lexicon, trees over its features, and their calibration."""

    def __init__(self, lexicon: np.ndarray, trees, calibration, share: float):
        self.lexicon, self._trees, self._calibration, self._share = lexicon, trees, calibration, share

    def score(self, docs: DataFrame) -> DataFrame:
        """Adds ``score``, the probability that the column text is toxic, in place of any such column."""
        if self._trees is None:
            return docs.withColumn("score", F.lit(self._share))
        scored = self._calibration.transform(self._raw(with_features(docs, self.lexicon)))
        score = F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0)).alias("score")
        return scored.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "score"], score)

    def _raw(self, features: DataFrame) -> DataFrame:
        made = self._trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(features))
        return made.withColumn("_raw", vector_to_array("probability")[1])

    @classmethod
    def learn(cls, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Learn from documents (doc_id, text) with a label (doc_id, toxic 0 or 1).

        At most SAMPLE_ROWS labelled documents are read, picked by their ids'
        hashes; equal texts count once.  Each half's features come from the
        other half's lexicon, as a text would always hold words learned from
        itself.  If only one class is labelled, every score is its share.
        """
        chosen = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_ROWS)
        # The sample has SAMPLE_ROWS short rows at most.
        sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
        sample = sample.groupBy("text").agg(F.max("toxic").alias("toxic"))
        sample = store(sample.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2))), "toxicity_sample")
        share = sample.agg(F.avg("toxic")).first()[0]
        if share in (None, 0.0, 1.0):
            return cls(np.zeros(0, np.uint64), None, None, float(share or 0.0))
        halves = [
            with_features(sample.filter(F.col("half") == half), learn_lexicon(sample.filter(F.col("half") != half)))
            for half in (0, 1)
        ]
        rows = store(halves[0].union(halves[1]).coalesce(4), "toxicity_features")
        rows = rows.select(F.col("row.toxic").cast("double").alias("toxic"), *FEATURES)
        model = cls(learn_lexicon(sample), None, None, float(share))
        trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=0)
        model._trees = trees.fit(VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows))
        calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_calibrated")
        model._calibration = calibration.fit(model._raw(rows))
        return model


def held_out(doc_id: str = "doc_id"):
    """Documents kept aside to measure the model on: one in three, by their ids."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(sf_dir, "labels")).filter(~held_out())
    scored = ToxicityModel.learn(docs, labels).score(docs)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
