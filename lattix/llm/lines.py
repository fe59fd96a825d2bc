"""Lines that many documents repeat: menus, notices, licences.

Each text is cut into lines, every line gets a hash of its normalised form, and
the documents of each hash are counted.  A line that enough documents hold stays
only in the first of them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.llm.tables import store
from lattix.session import table_path

MIN_DOCS, MIN_CHARS = 2, 10
#: A line in more than one of so many places is joined by a broadcast; there can be no more such lines.
HOT_SHARE = 1000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["a", "b"]

#: What document_lines returns, for documents whose ids are unique.
DOCUMENT_LINES_SQL = r"""
WITH cut AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
l AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM cut),
k AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
often AS (SELECT key, min(doc_id) AS first FROM k WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2),
j AS (SELECT k.*, often.first IS NULL OR often.first = k.doc_id AS stays FROM k LEFT JOIN often USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE stays), '')) AS kept_sha256
FROM j GROUP BY doc_id
"""


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Document, place and 128-bit hash of every line that is long enough to count."""
    lines = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    bare = F.expr(r"trim(BOTH ' \t\n\u000B\f\r' FROM line)")
    keys = lines.select("doc_id", "version", "place", F.translate(bare, _UPPER, _LOWER).alias("key"))
    hashes = [F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")]
    return keys.filter(F.length("key") >= min_chars).select("doc_id", "version", "place", *hashes)


def repeated_places(keys: DataFrame, min_docs: int) -> DataFrame:
    """Places of lines that ``min_docs`` documents hold, but for those in the first document.

    Documents are counted in two steps, so no task holds all places of a
    common line.  The few lines that make up a large share of all are joined
    by a broadcast, the others by their hash.
    """
    held = keys.groupBy(*_HASH, "doc_id").agg(F.lit(1).alias("one"))
    often = held.groupBy(*_HASH).agg(F.count("one").alias("docs"), F.min("doc_id").alias("first"))
    often = store(often.filter(F.col("docs") >= min_docs), "repeated_lines")
    hot = F.col("docs") > keys.count() / HOT_SHARE
    common, rare = F.broadcast(often.filter(hot)), often.filter(~hot)
    places = keys.join(common, _HASH).unionByName(keys.join(common, _HASH, "left_anti").join(rare, _HASH))
    return places.filter(~F.col("doc_id").eqNullSafe(F.col("first"))).select("doc_id", "version", "place")


def _without(text: str, places: list[int] | None) -> tuple[str, int, int]:
    lines = text.split("\n")
    gone = set(places or ())
    return "\n".join(line for n, line in enumerate(lines) if n not in gone) if gone else text, len(lines), len(gone)


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Texts without the lines that an earlier document holds.

    Lines are compared without white space at their ends and with A-Z taken as
    a-z; those of fewer than ``min_chars`` characters always stay.  A line that
    at least ``min_docs`` documents hold stays in the one with the smallest
    doc_id, there as often as it occurs.  Returns doc_id, text, n_lines and
    n_dropped for each row; other columns are not read.

    A null text is an empty one, which has one line.  Rows of one doc_id are one
    document; those without an id are one that comes after all others.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Rows that share an id are told apart by their text.
    docs = docs.withColumn("version", F.xxhash64("text"))
    keys = store(line_keys(docs, min_chars), "line_keys")
    places = repeated_places(keys, min_docs).groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg(
        F.collect_list("place").alias("places")
    )
    joined = docs.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")

    def rebuild(batches):
        for batch in batches:
            rows = [_without(t, p) for t, p in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist())]
            columns = list(zip(*rows)) or [()] * 3
            made = [pa.array(c, k) for c, k in zip(columns, [pa.string(), pa.int64(), pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], ["doc_id", "text", "n_lines", "n_dropped"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "places").mapInArrow(
        rebuild, f"doc_id {kind}, text string, n_lines bigint, n_dropped bigint"
    )


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of what stays."""
    kept = drop_repeated_lines(spark.read.parquet(table_path(sf_dir, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
