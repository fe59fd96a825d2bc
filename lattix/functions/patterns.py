"""Column expressions over patterns.

A pattern holds, per feature, either a constant or NULL, the wildcard.  A
row matches a pattern when every constant equals the row's value; a NULL in
the data therefore matches only the wildcard.  Values compare exactly, with
Spark's binary string semantics (case, white space and Unicode matter).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_matches(pattern_value: Column, row_value: Column) -> Column:
    """True when the pattern value is the wildcard or equals the row value."""
    return F.coalesce(pattern_value == row_value, pattern_value.isNull())


def matches(pattern: Sequence[Column], row: Sequence[Column]) -> Column:
    """AND of :func:`feature_matches` over aligned feature columns."""
    conds = [feature_matches(p, r) for p, r in zip(pattern, row, strict=True)]
    return reduce(lambda x, y: x & y, conds, F.lit(True))


def lowest_common_ancestor(a: Column, b: Column) -> Column:
    """Per feature: the shared value when both are equal and not NULL, else NULL."""
    return F.when(a == b, a)


def constants(cols: Sequence[Column]) -> Column:
    """Number of non-wildcard values of a pattern."""
    return reduce(
        lambda x, y: x + y, [F.when(c.isNotNull(), 1).otherwise(0) for c in cols], F.lit(0)
    ).cast("int")


def selection_order(gain: Column, feature_cols: Sequence[Column]) -> list[Column]:
    """Total order used to choose among candidates.

    Gain rounded to 6 decimals (descending) so that summation order cannot
    flip a tie, then fewer constants, then feature values ascending with the
    wildcard first; strings compare by code point.
    """
    return [
        F.round(gain, 6).desc(),
        constants(feature_cols).asc(),
        *[c.asc_nulls_first() for c in feature_cols],
    ]
