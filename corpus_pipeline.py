"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near-copies stays, the
sources are mixed to their target weights, and what is left is packed into
training sequences that follow the mix.  Each stage's result is a Parquet table that the next one
reads, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.llm.mixing import mix_sources
from lattix.llm.near_copies import near_copies
from lattix.llm.packing import default_tokenizer, pack
from lattix.llm.tables import store
from lattix.llm.toxicity import THRESHOLD, ToxicityModel
from lattix.session import table_path


#: Turns of the mix that are packed together: some 500 sequences, enough to fill them well.
STRETCH = 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted toxic; the classifier learns from all labels."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = ToxicityModel.learn(docs, labels).score(docs)
    return scored.filter(F.col("score") < THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-copies, that with the smallest id, and all that have none."""
    # Ids may repeat or be null, so rows are told apart by numbers of their own.
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    linked = store(near_copies(rows, "_row").filter("n_links > 0").select("_row", "class_id"), "linked_documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = linked.join(rows.select("_row", "doc_id"), "_row").groupBy("class_id").agg(F.min(place).alias("_kept"))
    copies = linked.join(kept.select("_kept._row"), "_row", "left_anti").select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mix, with the ``turn`` at which it reads them."""
    places = mix_sources(docs).groupBy("doc_id").agg(F.min(F.struct("turn", "place")).alias("_at"))
    placed = docs.join(places.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    ordered = placed.repartitionByRange("_at", "doc_id").sortWithinPartitions("_at", "doc_id")
    return ordered.select(*docs.columns, F.col("_at.turn").alias("turn"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece lies; sequences read in order hold to the sources' weights from stretch to stretch."""
    return pack(docs, default_tokenizer(), stretch=F.floor(F.col("turn") / STRETCH)).drop("tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
