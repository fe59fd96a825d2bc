"""The best pattern of all, on tables with many features.

A table of ``d`` features has up to ``2^d`` patterns for each row, so they are
not listed but searched for, from few constants to many.  Whatever more
constants a pattern gets, its gain cannot pass

    max(sum of -log2(q) over its positive rows, sum of -log2(1 - q) over the others)

since gain is convex in the counts and so is largest where all outcomes are the
same.  Patterns whose bound lies below the best gain found are not extended.
Nor are those with a constant that all rows of the others have anyway: without it
they match the same rows.  A pattern is counted only if all patterns of one
constant less may be extended.

Each level is one Spark job.  A task turns its cells into one bitmap for each
constant, and a pattern's cells are the intersection of a few of them.  Cells of
equal estimate and counts lie side by side, so counting bits is enough.  The driver holds the patterns that
can still win, and their sums; their number depends on how the outcomes are
spread, not on how many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lattix.functions.measures import np_pattern_loss, np_starting_weight
from lattix.operators.model import Q, qcol

#: Cells that a task turns into bitmaps at a time, and words of the bitmaps intersected at a time.
CELLS, WORDS = 1 << 16, 1 << 18
#: Gains that differ by less are compared as equal.
TOLERANCE = 1e-6
_SUMS = ["n", "positives", "sum_q", "bound_1", "bound_0"]


def _cell_sums(rows, positives, q) -> np.ndarray:
    """What each cell adds to the sums of every pattern that matches it."""
    with np.errstate(divide="ignore", invalid="ignore"):
        one = np.where(positives > 0, positives * -np.log2(q), 0.0)
        zero = np.where(rows > positives, (rows - positives) * -np.log2(1 - q), 0.0)
    return np.column_stack([rows, positives, rows * q, one, zero])


def constant_sums(cells: DataFrame, features: Sequence[str]) -> pd.DataFrame:
    """The sums of every pattern with one constant: feature number, value and sums.

    One row for each value that a feature takes, per feature in value order.
    """
    q, rows, positives = F.col(Q), F.col("rows"), F.col("positives")
    made = cells.select(
        *[qcol(f) for f in features],
        rows.alias("_n"),
        positives.alias("_p"),
        (rows * q).alias("_q"),
        F.when(positives > 0, F.when(q > 0, -positives * F.log2(q)).otherwise(F.lit(float("inf")))).otherwise(0.0).alias("_1"),
        F.when(rows > positives, F.when(q < 1, (positives - rows) * F.log2(1 - q)).otherwise(F.lit(float("inf")))).otherwise(0.0).alias("_0"),
    )
    # One pass groups the cells by each feature on its own; the grouping id tells which one it was.
    sums = made.groupingSets([[qcol(f)] for f in features], *[qcol(f) for f in features])
    table = sums.agg(F.grouping_id().alias("_by"), *[F.sum(c).alias(s) for c, s in zip(("_n", "_p", "_q", "_1", "_0"), _SUMS)]).toArrow()
    by, last = table.column("_by").to_numpy(), len(features) - 1
    found = []
    for number, feature in enumerate(features):
        part = table.filter(pa.array(by == (2 << last) - 1 - (1 << last - number)))
        part = part.filter(part.column(feature).is_valid()).sort_by(feature)
        sums_of = pd.DataFrame({s: part.column(s).to_numpy() for s in _SUMS})
        sums_of.insert(0, "value", pd.Series(part.column(feature).to_pylist(), dtype=object))
        sums_of.insert(0, "feature", number)
        found.append(sums_of)
    return pd.concat(found, ignore_index=True)


def _bitmaps(batch: pa.RecordBatch, features: Sequence[str], constants: list[tuple[int, pa.Array]]) -> tuple:
    """One bitmap of the batch's cells for each constant, where each run of like cells begins, and its sums."""
    rows, positives, q = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("rows", "positives", Q))
    order = np.lexsort((positives, rows, q))
    keys = np.column_stack([q, rows, positives])[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]).any(1)
    run, begins = np.cumsum(new) - 1, np.flatnonzero(new)
    words = -(-np.diff(begins, append=len(keys)) // 64)
    first = np.cumsum(words) - words
    place = np.empty(len(keys), np.int64)
    place[order] = first[run] * 64 + np.arange(len(keys)) - begins[run]
    maps, size = [], int(words.sum()) * 64
    for feature, values in constants:
        code = pc.index_in(batch.column(features[feature]), value_set=values).fill_null(-1).to_numpy(zero_copy_only=False)
        bits = np.zeros((len(values) + 1, size), bool)
        bits[code, place] = True
        maps.append(np.packbits(bits[:-1], axis=1).view(np.uint64))
    return np.concatenate(maps), first, _cell_sums(*keys[begins].T[[1, 2, 0]])


def _matched(maps: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """The bitmap of each pattern; neighbours that differ in their last constant share the rest."""
    if patterns.shape[1] == 1:
        return maps[patterns[:, 0]]
    new = np.ones(len(patterns), bool)
    new[1:] = (patterns[1:, :-1] != patterns[:-1, :-1]).any(1)
    bits = _matched(maps, patterns[new, :-1])[np.cumsum(new) - 1]
    bits &= maps[patterns[:, -1]]
    return bits


def pattern_sums(cells: DataFrame, features: Sequence[str], constants: pd.DataFrame, patterns: np.ndarray) -> np.ndarray:
    """The sums of patterns, each a row of numbers of ``constants``."""
    kinds = {f.name: f.dataType for f in cells.schema.fields}
    schema = pa.schema([(f, to_arrow_type(kinds[f])) for f in features])
    sets = [(int(n), pa.array(part["value"].tolist(), schema.field(int(n)).type)) for n, part in constants.groupby("feature")]
    least = np.int32 if len(constants) > np.iinfo(np.int16).max else np.int16
    patterns = patterns.astype(least)

    def count(batches):
        total = np.zeros((len(patterns), len(_SUMS)))
        for whole in batches:
            for a in range(0, whole.num_rows, CELLS):
                maps, first, sums = _bitmaps(whole.slice(a, CELLS), features, sets)
                step = max(1, WORDS // maps.shape[1])
                for b in range(0, len(patterns), step):
                    bits = _matched(maps, patterns[b : b + step])
                    total[b : b + step] += np.add.reduceat(np.bitwise_count(bits), first, axis=1, dtype=np.int64) @ sums
        some = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, total[some].T)], ["pattern", *_SUMS])

    used = cells.select(*[qcol(f) for f in features], "rows", "positives", Q)
    made = used.mapInArrow(count, "pattern bigint, " + ", ".join(f"{s} double" for s in _SUMS))
    found = made.groupBy("pattern").agg(*[F.sum(s).alias(s) for s in _SUMS]).toArrow()
    out = np.zeros((len(patterns), len(_SUMS)))
    out[found.column("pattern").to_numpy()] = np.column_stack([found.column(s).to_numpy() for s in _SUMS])
    return out


def extended(patterns: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Every pattern of one more constant that two of the given ones make.

    They differ in their last constant alone, which is of different groups.
    """
    patterns = patterns[np.lexsort(patterns.T[::-1])]
    new = np.ones(len(patterns), bool)
    new[1:] = (patterns[1:, :-1] != patterns[:-1, :-1]).any(1)
    ends = np.append(np.flatnonzero(new)[1:], len(patterns))[np.cumsum(new) - 1]
    after = ends - np.arange(len(patterns)) - 1
    left = np.repeat(np.arange(len(patterns)), after)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(after) - after, after)
    apart = group[patterns[left, -1]] != group[patterns[right, -1]]
    return np.column_stack([patterns[left[apart]], patterns[right[apart], -1]])


def fewest_rows(patterns: np.ndarray, smaller: np.ndarray, rows: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The least ``rows`` of the patterns that lack one constant of each pattern; -1 if one is not in ``smaller``.

    ``names`` holds a random 64-bit number for each constant; their sum names a pattern.
    """
    known = names[smaller].sum(1)
    order = np.argsort(known)
    known, rows = known[order], rows[order]
    whole = names[patterns].sum(1)
    least = np.full(len(patterns), np.inf)
    for column in patterns.T:
        part = whole - names[column]
        at = np.minimum(np.searchsorted(known, part), len(known) - 1)
        least = np.minimum(least, np.where(known[at] == part, rows[at], -1))
    return least


def sampled_constants(features: Sequence[str], sample: Sequence[dict]) -> tuple[pd.DataFrame, np.ndarray]:
    """The constants that some sample row has, and for each which rows those are."""
    found = [(n, v) for n, f in enumerate(features) for v in sorted({r[f] for r in sample if r[f] is not None})]
    table = pd.DataFrame({"feature": [n for n, _ in found], "value": pd.Series([v for _, v in found], dtype=object)})
    return table, np.array([[r[features[n]] == v for r in sample] for n, v in found], bool).reshape(len(found), len(sample))


def best_pattern(
    cells: DataFrame,
    features: Sequence[str],
    known: Sequence[dict],
    groups: Sequence[int] | None = None,
    sample: Sequence[dict] | None = None,
    place: Callable[[tuple], Sequence] = list,
) -> dict | None:
    """The pattern with the highest gain that is not among ``known``, of all that match some cell.

    ``cells`` holds the features, rows, positives and the estimate, and is read
    once for each number of constants.  A pattern has one constant at most from features
    of one of the ascending ``groups``, and matches a row of ``sample``, if those are given.  Equal gains go to
    fewer constants, then to the smaller feature values (or what ``place`` makes
    of them), the wildcard first.  Returns the features with support,
    observation, multiplier and gain, or None if every pattern is known.
    """
    hits = None
    if sample is None:
        constants = constant_sums(cells, features)
        sums = constants[_SUMS].to_numpy(float)
    else:
        constants, hits = sampled_constants(features, sample)
        sums = pattern_sums(cells, features, constants, np.arange(len(constants))[:, None]) if len(constants) else np.zeros((0, len(_SUMS)))
    feature, patterns = constants["feature"].to_numpy(int), np.arange(len(constants))[:, None]
    group = feature if groups is None else np.asarray(groups)[feature]
    taken = [tuple(p[f] for f in features) for p in known]

    def order(candidate: tuple):
        gain, values, _ = candidate
        return round(gain, 6), -sum(v is not None for v in values), _Smaller(place(values))

    # The whole table, then the known patterns: what they still gain, a pattern of the same rows gains too.
    own = [(None,) * len(features), *taken]
    added = (F.col("rows"), F.col("positives"), F.col("rows") * F.col(Q))
    kinds = [cells.schema[f].dataType for f in features]
    counted = []
    for values in own:
        held = F.lit(True)
        for f, v, kind in zip(features, values, kinds):
            held = held if v is None else held & (qcol(f) == F.lit(v).cast(kind))
        counted += [F.coalesce(F.sum(F.when(held, c)), F.lit(0)).cast("double") for c in added]
    whole, *others = np.reshape(cells.agg(*[c.alias(f"_{n}") for n, c in enumerate(counted)]).first(), (-1, 3))
    reached = max((_candidate(sums_, values)[0] for sums_, values in zip(others, taken) if sums_[0]), default=0.0)
    best = None if own[0] in taken or not whole[0] else _candidate(whole, own[0])
    names = np.random.default_rng(0).integers(1 << 64, size=len(constants), dtype=np.uint64)
    fewest = np.full(len(patterns), whole[0])
    while len(patterns):
        n, positives, sum_q = sums.T[:3]
        with np.errstate(invalid="ignore"):
            gains = np.where(n > 0, np_pattern_loss(n, positives / n, sum_q / n), -1.0)
        for at in np.argsort(-gains, kind="stable"):
            if gains[at] < (best[0] - TOLERANCE if best else 0):
                break
            values = [None] * len(features)
            for constant in patterns[at]:
                values[feature[constant]] = constants["value"].iat[constant]
            if tuple(values) not in taken:
                made = _candidate(sums[at, :3], tuple(values))
                best = max(best or made, made, key=order)
        open_ = (n > 0) & (sums[:, 3:].max(1) >= (best[0] - TOLERANCE if best else 0))
        if best and best[0] - TOLERANCE > reached:
            open_ &= n < fewest
        smaller, rows = patterns[open_], n[open_]
        patterns = extended(smaller, group)
        if hits is not None and len(patterns):
            shared = hits[patterns[:, 0]]
            for column in patterns.T[1:]:
                shared &= hits[column]
            patterns = patterns[shared.any(1)]
        if len(patterns):
            fewest = fewest_rows(patterns, smaller, rows, names)
            patterns, fewest = patterns[fewest >= 0], fewest[fewest >= 0]
        if len(patterns):
            # Only constants that still occur get a bitmap.
            used, number = np.unique(patterns, return_inverse=True)
            sums = pattern_sums(cells, features, constants.iloc[used], number.reshape(patterns.shape))
    if best is None:
        return None
    gain, values, (n, positives, sum_q) = best
    a, b = positives / n, sum_q / n
    weight = np_starting_weight(a, b)
    return {**dict(zip(features, values)), "support": int(n), "observation": a, "multiplier": weight, "gain": gain}


def _candidate(sums, values: tuple) -> tuple:
    n, positives, sum_q = map(float, sums)
    return float(np_pattern_loss(n, positives / n, sum_q / n)), values, (n, positives, sum_q)


class _Smaller:
    """Orders tuples of values the other way round: smaller ones, and None, come last."""

    def __init__(self, values):
        self.values = [(v is not None, v) for v in values]

    def __lt__(self, other):
        return self.values > other.values

    def __eq__(self, other):
        return self.values == other.values
