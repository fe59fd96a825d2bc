"""Explanation tables as data, and applying them to rows.

An explanation table is short by design (the root plus one pattern per
mining round).  Per run (an independent table such as one saved book or one
home type) it is an array of pattern structs ``(id, <features>, w)`` sorted
by id, and it reaches the rows in one of two ways:

* as a small *model table* (``_run``, ``_pats``, ``_next_id``) built with one
  transfer from the driver and joined on ``_run`` (broadcast; its size is
  runs x patterns), used inside the training loop;
* as a *literal* Column, used to apply fixed saved tables, including every
  saved table to every row (an ``explode`` of the literal array).

Either way, estimating a row is a projection with ``filter``/``aggregate``
over the array: no shuffle and no Python on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "_run"
PATS = "_pats"
S = "_s"
MATCHED = "_matched"
Q = "_q"

# A saved table larger than this is not an explanation table; refuse it
# rather than embed it in every task's plan.
MAX_MODEL_PATTERNS = 200_000

# Largest small side that is broadcast; bigger sides are left to the planner.
BROADCAST_ROWS = 2_000_000

Pattern = dict
Model = dict[int, list[Pattern]]


def qcol(name: str) -> Column:
    """Column by exact name, even with spaces or dots in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def checked_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only when the side's proven row bound is within the limit."""
    return F.broadcast(df) if rows <= limit else df


def pattern_struct_type(feature_fields: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.IntegerType())]
        + [T.StructField(f.name, f.dataType) for f in feature_fields]
        + [T.StructField("w", T.DoubleType())]
    )


def _pattern_literal(p: Pattern, feature_fields: Sequence[T.StructField]) -> Column:
    return F.struct(
        F.lit(int(p["id"])).cast("int").alias("id"),
        *[F.lit(p.get(f.name)).cast(f.dataType).alias(f.name) for f in feature_fields],
        F.lit(float(p["w"])).cast("double").alias("w"),
    )


def pattern_array(pats: Sequence[Pattern], feature_fields: Sequence[T.StructField]) -> Column:
    """Literal array of one table's patterns, sorted by id."""
    ordered = sorted(pats, key=lambda p: p["id"])
    if not ordered:
        return F.array().cast(T.ArrayType(pattern_struct_type(feature_fields)))
    return F.array(*[_pattern_literal(p, feature_fields) for p in ordered])


def model_by_run(model: Model, feature_fields: Sequence[T.StructField]) -> Column:
    """Literal pattern array of the row's own run, looked up by ``_run``."""
    size = sum(len(v) for v in model.values())
    if size > MAX_MODEL_PATTERNS:
        raise ValueError(f"{size} patterns is too large for an explanation model")
    if len(model) == 1:
        ((run, pats),) = model.items()
        return F.when(F.col(RUN) == F.lit(run), pattern_array(pats, feature_fields))
    entries = []
    for run, pats in sorted(model.items()):
        entries += [F.lit(run).cast("int"), pattern_array(pats, feature_fields)]
    return F.element_at(F.create_map(*entries), F.col(RUN))


def every_model(model: Model, feature_fields: Sequence[T.StructField]) -> Column:
    """Literal array of ``(_run, _pats)`` for all runs, to explode per row."""
    size = sum(len(v) for v in model.values())
    if size > MAX_MODEL_PATTERNS:
        raise ValueError(f"{size} patterns is too large for an explanation model")
    return F.array(
        *[
            F.struct(F.lit(run).cast("int").alias(RUN), pattern_array(pats, feature_fields).alias(PATS))
            for run, pats in sorted(model.items())
        ]
    )


def sql_name(name: str) -> str:
    """A column or field name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _match_sql(var: str, features: Sequence[str]) -> str:
    return " AND ".join(
        f"coalesce({var}.{sql_name(f)} = {sql_name(f)}, {var}.{sql_name(f)} IS NULL)" for f in features
    )


def apply_model(df: DataFrame, pats: Column, features: Sequence[str]) -> DataFrame:
    """Add ``_matched`` (ids of matching patterns, ascending), ``_s`` and ``_q``.

    The expressions are written as SQL text so that building the plan costs
    a few calls, however many features and patterns there are.
    """
    staged = df.withColumn("_mp_all", pats)
    matched = f"filter(_mp_all, p -> {_match_sql('p', features)})"
    with_mp = staged.selectExpr("*", f"{matched} AS _mp").drop("_mp_all")
    return with_mp.selectExpr(
        "*",
        f"aggregate(_mp, CAST(0.0 AS DOUBLE), (acc, p) -> acc + p.w) AS {S}",
        f"transform(_mp, p -> p.id) AS {MATCHED}",
    ).selectExpr("*", f"1.0D / (1.0D + power(2.0D, -{S})) AS {Q}").drop("_mp")


def estimate_by_run(df: DataFrame, model: Model, feature_fields: Sequence[T.StructField]) -> DataFrame:
    """Estimate each row (which carries ``_run``) under its own run's table."""
    return apply_model(df, model_by_run(model, feature_fields), [f.name for f in feature_fields])


def model_table(spark, model: Model, feature_fields: Sequence[T.StructField]) -> DataFrame:
    """The model as a small DataFrame: ``_run``, ``_pats`` and ``_next_id``.

    Built with one transfer from the driver; its size is runs x patterns.
    """
    names = [f.name for f in feature_fields]
    pat_type = pattern_struct_type(feature_fields)
    data = []
    for run, pats in sorted(model.items()):
        ordered = sorted(pats, key=lambda p: p["id"])
        data.append((run, [tuple([p["id"], *[p.get(n) for n in names], float(p["w"])]) for p in ordered],
                     max(p["id"] for p in ordered) + 1))
    schema = T.StructType(
        [
            T.StructField(RUN, T.IntegerType()),
            T.StructField(PATS, T.ArrayType(pat_type)),
            T.StructField("_next_id", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(data, schema)


def with_model(df: DataFrame, models: DataFrame, runs: int) -> DataFrame:
    """Attach each row's own table (an equi-join on ``_run``, broadcast by its bound)."""
    return df.join(checked_broadcast(models.select(RUN, PATS), runs), RUN, "inner")


def estimate_joined(df: DataFrame, models: DataFrame, runs: int, features: Sequence[str]) -> DataFrame:
    """Estimate rows carrying ``_run`` under the model table."""
    return apply_model(with_model(df, models, runs), F.col(PATS), features).drop(PATS)


def estimate_every_run(df: DataFrame, model: Model, feature_fields: Sequence[T.StructField]) -> DataFrame:
    """One output row per (row, run): the row estimated under every table."""
    exploded = df.withColumn("_m", F.explode(every_model(model, feature_fields)))
    exploded = exploded.withColumn(RUN, F.col("_m")[RUN])
    out = apply_model(exploded, F.col("_m")[PATS], [f.name for f in feature_fields])
    return out.drop("_m")


def load_books(
    books: DataFrame,
    features: Sequence[str],
    run_col: str = "book_id",
    id_col: str = "pattern_no",
    weight_col: str = "weight",
) -> Model:
    """Collect saved tables (one row per pattern) into a driver-side model.

    Saved explanation tables are small; a size check guards the collect.
    """
    limited = books.select(
        F.col(run_col).cast("int").alias(RUN),
        F.col(id_col).cast("int").alias("id"),
        *[qcol(f) for f in features],
        F.col(weight_col).cast("double").alias("w"),
    ).limit(MAX_MODEL_PATTERNS + 1)
    rows = limited.collect()
    if len(rows) > MAX_MODEL_PATTERNS:
        raise ValueError("saved pattern tables are too large to apply as models")
    model: Model = {}
    for r in rows:
        d = r.asDict()
        run = d.pop(RUN)
        model.setdefault(run, []).append(d)
    return model


def feature_fields_of(df: DataFrame, features: Sequence[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [T.StructField(f, by_name[f].dataType) for f in features]
