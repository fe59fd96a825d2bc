"""Jobs that run single steps of an explanation on the frame export.

Each step is the same operator the full run uses, applied to a fixed state:
the fitted root alone (every estimate equals the overall rate r) or a saved
book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.functions.hashing import seeded_uniform
from lattix.operators import mining
from lattix.operators.model import Q, RUN, estimate_by_run, model_table
from lattix.plans.common import frame_cells, frame_fields, one_book, overall, valid_frames
from lattix.schema import FEATURES
from lattix.session import persist
from lattix.sources import tables
from lattix.sources.text import bind_outcome as bind

SAMPLE = 100
SEED = 0


def bind_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key, the six features and the outcome as a double p; invalid outcomes dropped."""
    return bind(tables.frames(spark, sf_dir), "target", "id", FEATURES)


def root_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The starting table: the all-wildcard root with weight 0 and its true rates."""
    cells = frame_cells(spark, sf_dir)
    agg = cells.agg(F.sum("rows").cast("long").alias("support"), F.sum("positives").alias("k"))
    fields = {f.name: f.dataType for f in frame_fields(spark, sf_dir)}
    return agg.select(
        F.lit(0).cast("int").alias("id"),
        *[F.lit(None).cast(fields[f]).alias(f) for f in FEATURES],
        "support",
        (F.col("k") / F.col("support").cast("double")).alias("observation"),
        F.lit(0.0).alias("multiplier"),
        F.lit(0.0).alias("gain"),
        F.col("support").cast("double").alias("kl"),
    )


def _root_state(spark: SparkSession, sf_dir: str):
    cells = frame_cells(spark, sf_dir, persisted=True)
    n, k = overall(cells)
    rate = k / n if n else 0.0
    est = cells.withColumn(RUN, F.lit(0)).withColumn(Q, F.lit(rate))
    return cells, est, rate


def _keyed_rows(spark: SparkSession, sf_dir: str, q) -> DataFrame:
    v = valid_frames(spark, sf_dir).select("id", *FEATURES, "target")
    return v.withColumn(RUN, F.lit(0)).withColumn("p", F.col("target").cast("double")).withColumn(
        "u", seeded_uniform(F.col("id"), SEED)
    ).withColumn(Q, q)


def _root_sample(spark: SparkSession, sf_dir: str, rate: float) -> DataFrame:
    rows = _keyed_rows(spark, sf_dir, F.lit(rate))
    return mining.residual_sample(rows, SAMPLE, runs=1)


def residual_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 100 valid rows the root explains best, with seeded jitter."""
    _, _, rate = _root_state(spark, sf_dir)
    return _root_sample(spark, sf_dir, rate).select("id", *FEATURES, "target", "u", "key")


def lca_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per LCA of (valid row, sample row) pairs: pairs, sum_p, sum_q (q = r)."""
    _, est, rate = _root_state(spark, sf_dir)
    sample = _root_sample(spark, sf_dir, rate)
    return mining.lca_aggregate(est, sample, FEATURES, SAMPLE).select(*FEATURES, "pairs", "sum_p", "sum_q")


def expand_ancestors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every generalisation of each LCA with the LCA's measures."""
    _, est, rate = _root_state(spark, sf_dir)
    sample = _root_sample(spark, sf_dir, rate)
    lcas = mining.lca_aggregate(est, sample, FEATURES, SAMPLE)
    return mining.expand_ancestors(lcas, FEATURES).select(
        *[f"lca_{f}" for f in FEATURES], *FEATURES, "pairs", "sum_p", "sum_q"
    )


def candidate_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """LCA measures summed per ancestor (m times the true totals)."""
    _, est, rate = _root_state(spark, sf_dir)
    sample = _root_sample(spark, sf_dir, rate)
    lcas = mining.lca_aggregate(est, sample, FEATURES, SAMPLE)
    return mining.candidate_totals(mining.expand_ancestors(lcas, FEATURES), FEATURES).select(
        *FEATURES, "pairs", "sum_p", "sum_q"
    )


def _root_candidates(spark: SparkSession, sf_dir: str):
    _, est, rate = _root_state(spark, sf_dir)
    sample = persist(_root_sample(spark, sf_dir, rate))  # read by both sides of the scores
    return mining.candidates_by_lca(est, sample, FEATURES, SAMPLE)


def score_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact support, rate, gain and starting weight of every sampled candidate."""
    return _root_candidates(spark, sf_dir).select(*FEATURES, "support", "observation", "gain", "multiplier")


def select_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best candidate not in the root-only table, as pattern 1."""
    fields = frame_fields(spark, sf_dir)
    root = {0: [{"id": 0, **{f: None for f in FEATURES}, "w": 0.0}]}
    chosen = mining.select_pattern(_root_candidates(spark, sf_dir), model_table(spark, root, fields), FEATURES, 1)
    return chosen.select("id", *FEATURES, "support", "observation", "gain", "multiplier")


def mine_one(spark: SparkSession, sf_dir: str, book_id: int = 5) -> DataFrame:
    """One mining round from a saved book: sample, candidates, exact scores, choice."""
    fields = frame_fields(spark, sf_dir)
    book = one_book(spark, sf_dir, book_id)
    model = {0: next(iter(book.values()))} if book else {0: []}
    cells = estimate_by_run(frame_cells(spark, sf_dir).withColumn(RUN, F.lit(0)), model, fields)
    rows = valid_frames(spark, sf_dir).select("id", *FEATURES, "target").withColumn(RUN, F.lit(0))
    rows = rows.withColumn("p", F.col("target").cast("double")).withColumn("u", seeded_uniform(F.col("id"), SEED))
    sample = mining.residual_sample(estimate_by_run(rows, model, fields), SAMPLE, runs=1)
    candidates = mining.score_candidates(cells, sample, FEATURES, SAMPLE)
    chosen = mining.select_pattern(candidates, model_table(spark, model, fields), FEATURES, 1)
    return chosen.select("id", *FEATURES, "support", "observation", "gain", "multiplier")


def mine_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The next pattern for book 5 under its stored weights."""
    return mine_one(spark, sf_dir, 5)


def append_pattern(spark: SparkSession, sf_dir: str, book_id: int = 5) -> DataFrame:
    """Book 5 with its newly mined pattern appended at its starting weight."""
    book = tables.books(spark, sf_dir).where(F.col("book_id") == book_id).select(
        F.col("pattern_no").alias("id"), *FEATURES, F.col("weight").alias("multiplier")
    )
    mined = mine_one(spark, sf_dir, book_id).select("id", *FEATURES, "multiplier")
    return book.unionByName(mined)




# Reference SQL (DuckDB) for the jobs above.

ROOT_PATTERN_SQL = """
SELECT 0 AS id, CAST(NULL AS INTEGER) AS room, CAST(NULL AS INTEGER) AS mode,
       CAST(NULL AS INTEGER) AS light, CAST(NULL AS INTEGER) AS motion,
       CAST(NULL AS INTEGER) AS door, CAST(NULL AS VARCHAR) AS firmware,
       count(*) AS support, avg(target) AS observation, 0.0 AS multiplier,
       0.0 AS gain, CAST(count(*) AS DOUBLE) AS kl
FROM room_frames WHERE target IN (0, 1)
"""

BIND_OUTCOME_SQL = """
SELECT id, room, mode, light, motion, door, firmware, CAST(target AS DOUBLE) AS p
FROM room_frames WHERE target IN (0, 1)
"""

RESIDUAL_SAMPLE_SQL = """
WITH v AS (SELECT * FROM room_frames WHERE target IN (0, 1)),
r AS (SELECT avg(target) AS r FROM v),
k AS (
  SELECT v.id, room, mode, light, motion, door, firmware, target,
         CAST(('0x' || substr(md5('0:' || CAST(v.id AS VARCHAR)), 1, 8))::BIGINT AS DOUBLE) / 4294967296.0 AS u,
         r.r AS q
  FROM v, r)
SELECT id, room, mode, light, motion, door, firmware, target, u, abs(target - q) / (1 - u) AS key
FROM k ORDER BY key, id LIMIT 100
"""

from lattix.plans import sql_text as _sql

_SAMPLE_PATTERNS = f"""SELECT DISTINCT room, mode, light, motion, door, firmware
FROM ({_sql.cube(_sql.SAMPLE)}) c"""

_SCORED = f"""
WITH r AS (SELECT avg(target) AS r FROM room_frames WHERE target IN (0, 1)),
c AS (SELECT p.room, p.mode, p.light, p.motion, p.door, p.firmware, count(*) AS support,
             avg(v.target) AS observation
      FROM ({_SAMPLE_PATTERNS}) p JOIN ({_sql.VALID}) v ON {_sql.match('p', 'v')}
      GROUP BY p.room, p.mode, p.light, p.motion, p.door, p.firmware)
SELECT c.*, {_sql.loss('support', 'observation', 'r.r')} AS gain,
       {_sql.start_weight('observation', 'r.r')} AS multiplier
FROM c, r"""

SCORE_CANDIDATES_SQL = f"SELECT * FROM ({_SCORED}) s"

SELECT_PATTERN_SQL = f"""
SELECT 1 AS id, room, mode, light, motion, door, firmware, support, observation, gain, multiplier
FROM ({_SCORED}) s WHERE {_sql.constants()} > 0 ORDER BY {_sql.selection_order()} LIMIT 1
"""

LCA_AGGREGATE_SQL = f"""
WITH s AS ({_sql.SAMPLE}), k AS ({_sql.ROOT_SAMPLE})
SELECT {", ".join(f"CASE WHEN k.{f} = s.{f} THEN k.{f} END AS {f}" for f in FEATURES)},
       count(*) AS pairs, CAST(sum(k.target) AS DOUBLE) AS sum_p, sum(k.q) AS sum_q
FROM k, s GROUP BY ALL
"""

CANDIDATE_TOTALS_SQL = f"""
WITH l AS ({LCA_AGGREGATE_SQL}),
g AS (SELECT p.room, p.mode, p.light, p.motion, p.door, p.firmware,
             sum(l.pairs) AS pairs, sum(l.sum_p) AS sum_p, sum(l.sum_q) AS sum_q
      FROM ({_sql.cube("SELECT DISTINCT room, mode, light, motion, door, firmware, 0 AS target FROM (" + LCA_AGGREGATE_SQL + ") x")}) p
      JOIN l ON {" AND ".join(f"(p.{f} IS NULL OR p.{f} = l.{f})" for f in FEATURES)}
      GROUP BY p.room, p.mode, p.light, p.motion, p.door, p.firmware)
SELECT * FROM g
"""

_NULL_BITS = " + ".join(f"CASE WHEN l.{f} IS NULL THEN {1 << j} ELSE 0 END" for j, f in enumerate(FEATURES))

EXPAND_ANCESTORS_SQL = f"""
WITH l AS ({LCA_AGGREGATE_SQL}), m AS (SELECT range AS mask FROM range({1 << len(FEATURES)}))
SELECT {", ".join(f"l.{f} AS lca_{f}" for f in FEATURES)},
       {", ".join(f"CASE WHEN (m.mask & {1 << j}) <> 0 THEN l.{f} END AS {f}" for j, f in enumerate(FEATURES))},
       l.pairs, l.sum_p, l.sum_q
FROM l, m WHERE (m.mask & ({_NULL_BITS})) = 0
"""
