"""Patterns with enough support: listing them, reducing them, matching rows to very many.

A pattern only loses rows by more constants, so what falls below the least
support is dropped before more features are expanded.  Patterns that fix the first
feature, which has most values, are listed apart from the others: each value's
rows are few, and the cells without that feature are few.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lattix.operators.mining import expand_to_ancestors
from lattix.operators.model import MATCHED, Q, RUN, S, checked_broadcast, qcol, sql_name
from lattix.session import persist

#: Features expanded in one step.
STEP = 3
#: Up to so many values of the first feature, every task gets the sets of features fixed with each.
FEW_VALUES = 10_000


def same_values(left: str, right: str, features: Sequence[str]) -> Column:
    """Whether two tables' rows agree on all features, NULL with NULL."""
    pairs = [F.col(f"{left}.{sql_name(f)}").eqNullSafe(F.col(f"{right}.{sql_name(f)}")) for f in features]
    return reduce(lambda x, y: x & y, pairs)


def frequent_patterns(cells: DataFrame, features: Sequence[str], least: int, implied: bool = True) -> DataFrame:
    """Every pattern that matches at least ``least`` rows, with ``support`` and ``positives``.

    ``cells`` holds the features, ``rows`` and ``positives``.  The feature with most
    values is best named first.  Without ``implied``, patterns that fix it
    are left out if they lack a constant that all rows of its value share; such
    patterns are never closed.
    """
    first, *others = features
    names = [qcol(f) for f in features]
    table = cells.select(*names, "rows", "positives")
    fixed = _patterns_of_each_value(table, first, others, least, implied)
    # Over the other features, cells of all values of the first one fall together: few, and read several times.
    sums = [F.sum("rows").alias("rows"), F.sum("positives").alias("positives")]
    table = persist(table.groupBy(*map(qcol, others)).agg(*sums))
    for at in range(0, len(others), STEP):
        part, done = others[at : at + STEP], others[: at + STEP]
        table = expand_to_ancestors(table, part, [*[f for f in others if f not in part], "rows", "positives"])
        table = table.groupBy(*map(qcol, others)).agg(*sums)
        if len(done) < len(others):
            often = table.groupBy(*map(qcol, done)).agg(F.sum("rows").alias("n")).where(F.col("n") >= least)
            table = table.alias("t").join(often.alias("o"), same_values("t", "o", done), "left_semi")
    free = table.where(F.col("rows") >= least).withColumn(first, F.lit(None).cast(cells.schema[first].dataType))
    return fixed.unionByName(free).select(*names, F.col("rows").alias("support"), "positives")


def _patterns_of_each_value(table: DataFrame, first: str, others: Sequence[str], least: int, implied: bool) -> DataFrame:
    """The patterns that fix ``first``.

    The cells are dealt once by its value; all counts after that stay in their task.
    A value that is rare among the rows of its group stands in no frequent pattern, so it
    is dropped before the patterns are listed.
    """

    def rows_with(*also: str) -> Column:
        return F.sum("rows").over(Window.partitionBy(qcol(first), *map(qcol, also)))

    dealt = table.where(qcol(first).isNotNull()).repartition(qcol(first))
    counted = dealt.withColumn("_rows", rows_with()).where(F.col("_rows") >= least)
    counted = counted.select("*", *[rows_with(f).alias(f"_rows_{n}") for n, f in enumerate(others)])
    shared = [F.when(qcol(f).isNotNull() & (F.col(f"_rows_{n}") == F.col("_rows")), F.lit(1 << n)).otherwise(0) for n, f in enumerate(others)]
    kept = [F.when(F.col(f"_rows_{n}") >= least, qcol(f)).alias(f) for n, f in enumerate(others)]
    cells = counted.select(qcol(first), *kept, "rows", "positives", reduce(lambda x, y: x + y, shared, F.lit(0)).cast("bigint").alias("_shared"))
    sums = [F.sum("rows").alias("rows"), F.sum("positives").alias("positives")]
    cells = cells.groupBy(qcol(first), *map(qcol, others), "_shared").agg(*sums)
    patterns = expand_to_ancestors(cells, others, [first, "rows", "positives", "_shared"]) if others else cells
    if not implied and others:
        patterns = patterns.where(constant_set(others).bitwiseAND(F.col("_shared")) == F.col("_shared"))
    return patterns.groupBy(qcol(first), *map(qcol, others)).agg(*sums).where(F.col("rows") >= least)


def closed_only(patterns: DataFrame, features: Sequence[str]) -> DataFrame:
    """The patterns to which no constant can be added without losing rows.

    ``patterns`` are all those of some least support, or those of them that ``frequent_patterns``
    lists without the implied ones.  A pattern that matches the same rows
    as one with a constant more has the same support, so that one is among them too.
    """
    number = range(len(features))
    # Each pattern meets those that have one constant more; -1 stands for the pattern itself.
    dropped = F.explode(F.array_compact(F.array(F.lit(-1), *[F.when(qcol(f).isNotNull(), F.lit(n)) for n, f in zip(number, features)])))
    met = patterns.select(*[qcol(f) for f in features], "support", "positives", dropped.alias("_dropped"))
    itself = F.col("_dropped") == -1
    met = met.select(
        *[F.when(F.col("_dropped") != n, qcol(f)).alias(f) for n, f in zip(number, features)],
        F.when(itself, F.col("support")).alias("support"),
        F.when(itself, F.col("positives")).alias("positives"),
        F.when(~itself, F.col("support")).alias("_support"),
    )
    # Only the largest support of a pattern's extensions can reach its own.
    most = met.groupBy(*[qcol(f) for f in features]).agg(*[F.max(c).alias(c) for c in ("support", "positives", "_support")])
    return most.where(F.col("support") > F.coalesce("_support", F.lit(0))).drop("_support")


def constant_set(features: Sequence[str]) -> Column:
    """A number that tells which features a pattern fixes."""
    return reduce(lambda x, y: x + y, [F.when(qcol(f).isNotNull(), F.lit(1 << n)).otherwise(0) for n, f in enumerate(features)]).cast("bigint")


def matching_patterns(rows: DataFrame, patterns: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each row with every pattern that it matches, by equality of values, however many patterns there are.

    A row is looked up once for each set of features that some pattern of
    its value of the first feature fixes: it meets only the patterns whose constants are its own values.  The row
    keeps its columns; the pattern's are in the struct ``pattern``.
    """
    first = qcol(features[0])
    keyed = patterns.select(constant_set(features).alias("_set"), F.struct("*").alias("pattern"))
    sets = patterns.groupBy(first.alias("_first")).agg(F.collect_set(constant_set(features)).alias("_sets"))
    own = constant_set(features)
    # Sets of patterns that leave the first feature open hold for every row.
    open_ = sets.where(F.col("_first").isNull()).select(F.col("_sets").alias("_open"))
    # A feature of few values would deal the rows to few tasks.
    fixed = sets.where(F.col("_first").isNotNull())
    asked = rows.join(checked_broadcast(fixed, fixed.count(), FEW_VALUES), first == F.col("_first"), "left").join(F.broadcast(open_), how="left")
    none = F.array().cast("array<bigint>")
    tried = F.explode(F.filter(F.concat(F.coalesce("_sets", none), F.coalesce("_open", none)), lambda s: s.bitwiseAND(F.col("_own")) == s))
    asked = asked.withColumn("_own", own).withColumn("_set", tried).drop("_own", "_first", "_sets", "_open").alias("r")
    equal = [
        F.when(F.col("r._set").bitwiseAND(F.lit(1 << n)) != 0, F.col(f"r.{sql_name(f)}")).eqNullSafe(F.col(f"p.pattern.{sql_name(f)}"))
        for n, f in enumerate(features)
    ]
    on = reduce(lambda x, y: x & y, equal, F.col("r._set") == F.col("p._set"))
    return asked.join(keyed.alias("p"), on).select("r.*", "p.pattern").drop("_set")


def estimate_by_tables(rows: DataFrame, patterns: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every row under every saved table, however many tables and patterns there are.

    ``patterns`` has ``_run`` (the table), ``id``, the features and ``w``.  Adds
    ``_run``, ``_matched`` (ids of the matching patterns, ascending), ``_s`` (the
    sum of their weights) and ``_q`` (the estimate).  Rows of equal features are
    looked up once.
    """
    names = [qcol(f) for f in features]
    patterns = patterns.select(RUN, "id", *names, "w", F.lit(True).alias("_stored"))
    # A row that matches nothing in a table meets this empty pattern, so it is estimated too.
    nothing = patterns.select(RUN).distinct().select(
        RUN, *[F.lit(None).cast(f.dataType).alias(f.name) for f in patterns.schema.fields[1:-1]], F.lit(False).alias("_stored")
    )
    found = matching_patterns(rows.select(*names).distinct(), patterns.unionByName(nothing), features)
    stored = F.collect_list(F.when(F.col("pattern._stored"), F.struct("pattern.id", "pattern.w")))
    found = found.groupBy(*names, F.col(f"pattern.{RUN}").alias(RUN)).agg(F.array_sort(stored).alias("_all"))
    s = F.aggregate("_all", F.lit(0.0), lambda total, p: total + p["w"])
    found = found.select(*names, RUN, F.col("_all.id").alias(MATCHED), s.alias(S)).withColumn(Q, 1.0 / (1.0 + F.pow(F.lit(2.0), -F.col(S))))
    return rows.alias("r").join(found.alias("e"), same_values("r", "e", features)).select("r.*", *[f"e.{c}" for c in (RUN, MATCHED, S, Q)])
