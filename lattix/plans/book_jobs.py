"""Jobs that apply, measure and refit saved explanation tables (books)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.functions.dates import utc_date
from lattix.operators.fit import fit_summary, signature_summary
from lattix.operators.frequent import estimate_by_tables
from lattix.operators.model import MATCHED, Q, RUN, S, estimate_every_run
from lattix.operators.saved import divergence, next_weights, pattern_fit as measure_fit, row_losses
from lattix.plans.common import frame_cells, frame_fields, one_book, saved_tables
from lattix.schema import FEATURES
from lattix.sources import tables

BOOK = "book_id"


def _book_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.books(spark, sf_dir).select(
        F.col(BOOK).alias(RUN), F.col("pattern_no").alias("id"), "entry_id", BOOK, "pattern_no", "weight"
    )


def _estimated(spark: SparkSession, sf_dir: str, rows: DataFrame) -> DataFrame:
    """Frames or their cells under every book."""
    books = tables.books(spark, sf_dir)
    patterns = books.select(F.col(BOOK).alias(RUN), F.col("pattern_no").alias("id"), *FEATURES, F.col("weight").alias("w"))
    return estimate_by_tables(rows, patterns, FEATURES)


def _estimated_cells(spark: SparkSession, sf_dir: str, keys=(), cells: DataFrame | None = None):
    cells = cells if cells is not None else frame_cells(spark, sf_dir, keys)
    return _estimated(spark, sf_dir, cells)


def pattern_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(frame row, book, pattern) for every pattern a delivered row matches."""
    frames = tables.frames(spark, sf_dir).select("id", *FEATURES)
    est = _estimated(spark, sf_dir, frames)
    return est.select("id", F.col(RUN).alias(BOOK), F.explode(F.col(MATCHED)).alias("pattern_no"))


def estimate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivered row's estimate under every book."""
    frames = tables.frames(spark, sf_dir).select("id", *FEATURES)
    est = _estimated(spark, sf_dir, frames)
    return est.select(
        "id",
        F.col(RUN).alias(BOOK),
        F.size(F.col(MATCHED)).cast("int").alias("matched"),
        F.col(S).alias("s"),
        F.col(Q).alias("q"),
    )


def pattern_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored pattern: support, observed and estimated rates, loss."""
    fitted = measure_fit(_estimated_cells(spark, sf_dir), _book_patterns(spark, sf_dir))
    return fitted.select(BOOK, "pattern_no", "n", "p_mean", "q_mean", "loss")


def scaling_step(spark: SparkSession, sf_dir: str, threshold: float = 1.0) -> DataFrame:
    """Per book, the next weight of the pattern with the largest loss above the threshold."""
    fitted = measure_fit(_estimated_cells(spark, sf_dir), _book_patterns(spark, sf_dir))
    step = next_weights(fitted, threshold)
    return step.select(
        F.col(RUN).alias(BOOK), F.col("id").alias("pattern_no"), "loss", "p_mean", "q_mean", "new_weight"
    )


def apply_weight_update(spark: SparkSession, sf_dir: str, threshold: float = 1.0) -> DataFrame:
    """Each book with its one-step update applied; other patterns unchanged."""
    step = scaling_step(spark, sf_dir, threshold).select(
        BOOK, "pattern_no", "new_weight", F.col("p_mean").alias("observation")
    )
    books = tables.books(spark, sf_dir)
    joined = books.join(F.broadcast(step), [BOOK, "pattern_no"], "left")
    return joined.select(
        "entry_id",
        BOOK,
        "pattern_no",
        *FEATURES,
        F.coalesce(F.col("new_weight"), F.col("weight")).alias("weight"),
        "note",
        "observation",
    )


def fit_weights(spark: SparkSession, sf_dir: str, threshold: float = 1.0, max_steps: int = 5000) -> DataFrame:
    """Refit every book by iterative scaling from its stored weights."""
    model = saved_tables(spark, sf_dir)
    est = _estimated_cells(spark, sf_dir)
    fitted = fit_summary(signature_summary(est), model, threshold, max_steps).withColumnRenamed(
        "weight", "fitted_weight"
    )
    pats = _book_patterns(spark, sf_dir)
    out = pats.join(fitted, [RUN, "id"], "left")
    return out.select(
        F.col(BOOK).cast("int").alias(BOOK),
        F.col("pattern_no").cast("int").alias("pattern_no"),
        F.coalesce(F.col("fitted_weight"), F.col("weight")).alias("weight"),
        F.coalesce(F.col("steps"), F.lit(0)).cast("int").alias("steps"),
        F.coalesce(F.col("converged"), F.lit(True)).alias("converged"),
        F.coalesce(F.col("loss"), F.lit(0.0)).alias("loss"),
    )


def total_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per book: valid rows and the summed row loss of its estimates."""
    d = divergence(_estimated_cells(spark, sf_dir))
    return d.select(F.col(RUN).alias(BOOK), "rows", "kl")


def divergence_by_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per book and k: divergence of the table cut to patterns 0..k, stored weights."""
    model = saved_tables(spark, sf_dir)
    prefixes = {}
    index = []
    for book, pats in sorted(model.items()):
        top = max(p["id"] for p in pats)
        for k in range(top + 1):
            prefixes[len(index)] = [p for p in pats if p["id"] <= k]
            index.append((book, k))
    cells = frame_cells(spark, sf_dir)
    est = estimate_every_run(cells, prefixes, frame_fields(spark, sf_dir))
    d = divergence(est)
    keys = spark.createDataFrame(
        [(i, b, k) for i, (b, k) in enumerate(index)],
        T.StructType([T.StructField(RUN, T.IntegerType()), T.StructField(BOOK, T.IntegerType()),
                      T.StructField("k", T.IntegerType())]),
    )
    return d.join(F.broadcast(keys), RUN).select(BOOK, "k", "kl")


def worst_explained_rows(spark: SparkSession, sf_dir: str, n: int = 50) -> DataFrame:
    """Per book, the valid rows with the largest loss (ties by smaller id)."""
    frames = tables.frames(spark, sf_dir).where(F.col("target").isin(0, 1)).select("id", *FEATURES, "target")
    est = row_losses(_estimated(spark, sf_dir, frames))
    w = Window.partitionBy(RUN).orderBy(F.col("loss").desc(), F.col("id").asc())
    ranked = est.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        F.col(RUN).alias(BOOK), F.col("rank").cast("int").alias("rank"), "id", "target",
        F.col(Q).alias("q"), "loss",
    )


def divergence_by_home(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per book and home: rows, positives and the divergence over that home's frames."""
    d = divergence(_estimated_cells(spark, sf_dir, keys=["home_id"]), keys=["home_id"])
    return d.select(
        F.col(RUN).alias(BOOK), "home_id", "rows", "positives", "kl",
        (F.col("kl") / F.col("rows").cast("double")).alias("kl_per_row"),
    )


def signature_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per book, valid rows grouped by the set of its patterns they match."""
    s = signature_summary(_estimated_cells(spark, sf_dir))
    return s.select(F.col(RUN).alias(BOOK), "signature", "rows", "positives")


def pattern_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per book and pair of its patterns: valid rows and positives both match."""
    model = saved_tables(spark, sf_dir)
    s = signature_summary(_estimated_cells(spark, sf_dir))
    pairs = {
        book: sorted({(a["id"], b["id"]) for a in pats for b in pats if a["id"] < b["id"]})
        for book, pats in model.items()
    }
    pair_type = T.ArrayType(T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())]))
    entries = []
    for book, ps in sorted(pairs.items()):
        arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in ps]) if ps else F.array().cast(pair_type)
        entries += [F.lit(book), arr]
    lookup = F.element_at(F.create_map(*entries), F.col(RUN))
    exp = s.select(RUN, "signature", "rows", "positives", F.explode(lookup).alias("pair"))
    both = F.array_contains("signature", F.col("pair.a")) & F.array_contains("signature", F.col("pair.b"))
    return exp.groupBy(
        F.col(RUN).alias(BOOK), F.col("pair.a").alias("pattern_a"), F.col("pair.b").alias("pattern_b")
    ).agg(
        F.sum(F.when(both, F.col("rows")).otherwise(0)).cast("long").alias("rows_both"),
        F.sum(F.when(both, F.col("positives")).otherwise(0)).cast("long").alias("positives_both"),
    )


def pattern_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored pattern: support, rate, lift over the overall rate, share of positives."""
    cells = frame_cells(spark, sf_dir, persisted=True)
    est = _estimated_cells(spark, sf_dir, cells=cells)
    fitted = measure_fit(est, _book_patterns(spark, sf_dir))
    tot = cells.agg(F.sum("rows").alias("n"), F.sum("positives").alias("k")).collect()[0]
    n_all, k_all = int(tot["n"] or 0), int(tot["k"] or 0)
    r = k_all / n_all if n_all else None
    pos = F.coalesce(F.col("positives"), F.lit(0)).cast("long")
    rate = F.when(F.col("n") > 0, pos / F.col("n").cast("double"))
    return fitted.select(
        BOOK, "pattern_no", F.col("n").alias("support"), pos.alias("positives"), rate.alias("rate"),
        (rate / F.lit(r) if r else F.lit(None).cast("double")).alias("lift"),
        (pos / F.lit(float(k_all)) if k_all else F.lit(None).cast("double")).alias("positive_share"),
    )


def pattern_daily_drift(spark: SparkSession, sf_dir: str, book_id: int = 5) -> DataFrame:
    """Per pattern of one book and day of slot_start: support, positives, rate."""
    frames = tables.frames(spark, sf_dir).where(F.col("target").isin(0, 1))
    cells = frames.groupBy(utc_date(F.col("slot_start")).alias("day"), *FEATURES).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("positives")
    )
    est = estimate_every_run(cells, one_book(spark, sf_dir, book_id), frame_fields(spark, sf_dir))
    exp = est.select("day", F.explode(F.col(MATCHED)).alias("pattern_no"), "rows", "positives")
    return exp.groupBy("pattern_no", "day").agg(
        F.sum("rows").cast("long").alias("support"), F.sum("positives").cast("long").alias("positives")
    ).withColumn("rate", F.col("positives") / F.col("support").cast("double"))


# Reference SQL (DuckDB) for the jobs above: every valid row (a row number
# keeps repeated deliveries apart) against every stored pattern.

_MATCH_SQL = " AND ".join(f"(b.{f} IS NULL OR b.{f} = v.{f})" for f in FEATURES)

ROW_ESTIMATES_SQL = f"""
WITH v AS (SELECT row_number() OVER () AS rid, * FROM room_frames WHERE target IN (0, 1)),
s AS (
  SELECT v.rid, b.book_id, any_value(v.target) AS target, any_value(v.home_id) AS home_id,
         sum(b.weight) AS s
  FROM v JOIN pattern_books b ON {_MATCH_SQL}
  GROUP BY v.rid, b.book_id),
q AS (SELECT *, 1.0 / (1.0 + pow(2.0, -s)) AS q FROM s)
SELECT *, CASE WHEN target = q THEN 0.0
               WHEN target = 1 THEN CASE WHEN q = 0 THEN 9.0 ELSE -log2(q) END
               ELSE CASE WHEN q = 1 THEN 9.0 ELSE -log2(1 - q) END END AS loss
FROM q
"""

TOTAL_DIVERGENCE_SQL = f"""
SELECT book_id, count(*) AS rows, sum(loss) AS kl FROM ({ROW_ESTIMATES_SQL}) e GROUP BY book_id
"""

DIVERGENCE_BY_HOME_SQL = f"""
SELECT book_id, home_id, count(*) AS rows, sum(target) AS positives, sum(loss) AS kl,
       sum(loss) / count(*) AS kl_per_row
FROM ({ROW_ESTIMATES_SQL}) e GROUP BY book_id, home_id
"""

PATTERN_FIT_SQL = f"""
WITH e AS ({ROW_ESTIMATES_SQL}),
v AS (SELECT row_number() OVER () AS rid, * FROM room_frames WHERE target IN (0, 1)),
m AS (
  SELECT b.book_id, b.pattern_no, count(v.rid) AS n, avg(v.target) AS p_mean, avg(e.q) AS q_mean
  FROM pattern_books b
  LEFT JOIN v ON {_MATCH_SQL}
  LEFT JOIN e ON e.rid = v.rid AND e.book_id = b.book_id
  GROUP BY b.book_id, b.pattern_no)
SELECT book_id, pattern_no, n, p_mean, q_mean,
  CASE WHEN n = 0 OR p_mean = q_mean THEN 0.0
       WHEN p_mean = 0 THEN CASE WHEN q_mean = 1 THEN n ELSE -n * log2(1 - q_mean) END
       WHEN p_mean = 1 THEN CASE WHEN q_mean = 0 THEN n ELSE -n * log2(q_mean) END
       WHEN q_mean = 0 THEN n * (9 * p_mean + (1 - p_mean) * log2(1 - p_mean))
       WHEN q_mean = 1 THEN n * (p_mean * log2(p_mean) + 9 * (1 - p_mean))
       ELSE n * (p_mean * log2(p_mean / q_mean) + (1 - p_mean) * log2((1 - p_mean) / (1 - q_mean)))
  END AS loss
FROM m
"""

from lattix.plans import sql_text as _sql

ESTIMATE_ROWS_SQL = f"""
SELECT id, book_id, CAST(matched AS INTEGER) AS matched, s, q FROM ({_sql.estimates(_sql.ALL_ROWS)}) e
"""

PATTERN_MATCH_SQL = f"""
SELECT v.id, b.book_id, b.pattern_no FROM ({_sql.ALL_ROWS}) v JOIN pattern_books b ON {_sql.match('b', 'v')}
"""

SIGNATURE_GROUPS_SQL = f"""
WITH m AS (
  SELECT v.rid, b.book_id, list(b.pattern_no ORDER BY b.pattern_no) AS signature, any_value(v.target) AS target
  FROM ({_sql.VALID}) v JOIN pattern_books b ON {_sql.match('b', 'v')} GROUP BY v.rid, b.book_id)
SELECT book_id, signature, count(*) AS rows, sum(target) AS positives FROM m GROUP BY book_id, signature
"""

PATTERN_OVERLAP_SQL = f"""
SELECT a.book_id, a.pattern_no AS pattern_a, b.pattern_no AS pattern_b,
       count(v.rid) AS rows_both, coalesce(sum(v.target), 0) AS positives_both
FROM pattern_books a JOIN pattern_books b ON a.book_id = b.book_id AND a.pattern_no < b.pattern_no
LEFT JOIN ({_sql.VALID}) v ON {_sql.match('a', 'v')} AND {_sql.match('b', 'v')}
GROUP BY a.book_id, a.pattern_no, b.pattern_no
"""

PATTERN_COVERAGE_SQL = f"""
WITH t AS (SELECT avg(target) AS r, sum(target) AS k FROM room_frames WHERE target IN (0, 1)),
m AS (SELECT b.book_id, b.pattern_no, count(v.rid) AS support, coalesce(sum(v.target), 0) AS positives
      FROM pattern_books b LEFT JOIN ({_sql.VALID}) v ON {_sql.match('b', 'v')} GROUP BY b.book_id, b.pattern_no)
SELECT book_id, pattern_no, support, positives,
       CASE WHEN support > 0 THEN positives / support END AS rate,
       CASE WHEN support > 0 AND t.r > 0 THEN (positives / support) / t.r END AS lift,
       CASE WHEN t.k > 0 THEN positives / t.k END AS positive_share
FROM m, t
"""

WORST_EXPLAINED_ROWS_SQL = f"""
WITH e AS (SELECT *, {_sql.row_loss('target', 'q')} AS loss FROM ({_sql.estimates()}) x),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY loss DESC, id) AS rank FROM e)
SELECT book_id, CAST(rank AS INTEGER) AS rank, id, target, q, loss FROM r WHERE rank <= 50
"""

DIVERGENCE_BY_PREFIX_SQL = f"""
WITH ks AS (SELECT DISTINCT book_id, pattern_no AS k FROM pattern_books),
s AS (SELECT ks.book_id, ks.k, v.rid, any_value(v.target) AS target, sum(b.weight) AS s
      FROM ks JOIN pattern_books b ON b.book_id = ks.book_id AND b.pattern_no <= ks.k
      JOIN ({_sql.VALID}) v ON {_sql.match('b', 'v')} GROUP BY ks.book_id, ks.k, v.rid),
q AS (SELECT *, 1.0 / (1.0 + pow(2.0, -s)) AS q FROM s)
SELECT book_id, CAST(k AS INTEGER) AS k, sum({_sql.row_loss('target', 'q')}) AS kl FROM q GROUP BY book_id, k
"""

SCALING_STEP_SQL = f"""
WITH f AS ({PATTERN_FIT_SQL}),
w AS (SELECT f.*, b.weight, row_number() OVER (PARTITION BY f.book_id ORDER BY f.loss DESC, f.pattern_no) AS o
      FROM f JOIN pattern_books b USING (book_id, pattern_no) WHERE f.loss > 1)
SELECT book_id, pattern_no, loss, p_mean, q_mean, weight + {_sql.step('p_mean', 'q_mean')} AS new_weight
FROM w WHERE o = 1
"""

PATTERN_DAILY_DRIFT_SQL = f"""
SELECT b.pattern_no, CAST(timezone('UTC', v.slot_start) AS DATE) AS day, count(*) AS support,
       sum(v.target) AS positives, sum(v.target) / count(*) AS rate
FROM ({_sql.VALID}) v JOIN pattern_books b ON b.book_id = 5 AND {_sql.match('b', 'v')}
GROUP BY b.pattern_no, day
"""

APPLY_WEIGHT_UPDATE_SQL = f"""
WITH s AS ({SCALING_STEP_SQL})
SELECT b.entry_id, b.book_id, b.pattern_no, b.room, b.mode, b.light, b.motion, b.door, b.firmware,
       coalesce(s.new_weight, b.weight) AS weight, b.note, s.p_mean AS observation
FROM pattern_books b LEFT JOIN s USING (book_id, pattern_no)
"""
