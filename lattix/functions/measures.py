"""Information-theoretic measures of an explanation table, in bits.

Every formula exists twice: as a Spark ``Column`` expression (used inside
distributed plans) and as a NumPy function (used on the small signature
summary when weights are fitted).  Both follow the same case tables, so a
pattern scored by Spark and refitted in NumPy sees the same numbers.

Notation: ``n`` is a pattern's support, ``a`` the mean observed outcome of
the rows it matches and ``b`` the mean estimate over those rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Penalty, in bits, for an impossible estimate (observed outcome has
# estimated probability 0) and the size of a saturated weight step.
SATURATED_BITS = 9.0


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _div(x: Column, y: Column) -> Column:
    # Guarded division: the branch that calls it never sees a zero divisor,
    # but ANSI mode must not fail if an optimizer evaluates it eagerly.
    return F.try_divide(x, y)


def estimate(total_weight: Column) -> Column:
    """q = 1 / (1 + 2^-S): exactly 0 or 1 for extreme S, never NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(2.0), -total_weight))


def pattern_loss(n, a, b) -> Column:
    """Support-weighted KL divergence between observed rate a and estimate b.

    Also serves as a candidate's information gain: the two share one table.
    """
    n, a, b = _lit(n).cast("double"), _lit(a), _lit(b)
    log2 = F.log2
    return (
        F.when(n.isNull() | (n == 0) | a.isNull() | b.isNull(), F.lit(0.0))
        .when(a == b, F.lit(0.0))
        .when(a == 0, F.when(b == 1, n).otherwise(-n * log2(F.lit(1.0) - b)))
        .when(a == 1, F.when(b == 0, n).otherwise(-n * log2(b)))
        .when(b == 0, n * (SATURATED_BITS * a + (F.lit(1.0) - a) * log2(F.lit(1.0) - a)))
        .when(b == 1, n * (a * log2(a) + SATURATED_BITS * (F.lit(1.0) - a)))
        .otherwise(
            n
            * (
                a * log2(_div(a, b))
                + (F.lit(1.0) - a) * log2(_div(F.lit(1.0) - a, F.lit(1.0) - b))
            )
        )
    )


def information_gain(n, a, b) -> Column:
    """Gain of adding a pattern whose rows have rate a and mean estimate b."""
    return pattern_loss(n, a, b)


def starting_weight(a, b) -> Column:
    """Weight a newly chosen pattern starts from (a log ratio, not log-odds)."""
    a, b = _lit(a), _lit(b)
    return (
        F.when(a == b, F.lit(0.0))
        .when(a == 0, F.lit(-SATURATED_BITS))
        .when(b == 1, F.lit(-SATURATED_BITS))
        .when(b == 0, F.lit(SATURATED_BITS))
        .otherwise(F.log2(_div(a, b)))
    )


def scaling_change(a, b) -> Column:
    """Change of a pattern's weight in one iterative-scaling step."""
    a, b = _lit(a), _lit(b)
    return (
        F.when(a == b, F.lit(0.0))
        .when((a == 0) | (b == 1), F.lit(-SATURATED_BITS))
        .when((a == 1) | (b == 0), F.lit(SATURATED_BITS))
        .otherwise(F.log2(_div(a, b)) + F.log2(_div(F.lit(1.0) - b, F.lit(1.0) - a)))
    )


def row_loss(p, q) -> Column:
    """Bits lost on one row with outcome p and estimate q."""
    p, q = _lit(p), _lit(q)
    return (
        F.when(p == q, F.lit(0.0))
        .when(p == 1, F.when(q == 0, F.lit(SATURATED_BITS)).otherwise(-F.log2(q)))
        .when(p == 0, F.when(q == 1, F.lit(SATURATED_BITS)).otherwise(-F.log2(F.lit(1.0) - q)))
        .otherwise(F.lit(SATURATED_BITS))
    )


def cell_loss(rows, positives, q) -> Column:
    """Summed row loss of a cell of ``rows`` rows, ``positives`` of them 1."""
    rows, positives, q = _lit(rows), _lit(positives), _lit(q)
    return positives * row_loss(F.lit(1), q) + (rows - positives) * row_loss(F.lit(0), q)


# --------------------------------------------------------------------------
# NumPy twins, vectorised over arrays of patterns or signature groups.


def np_estimate(s: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp2(-s))


def np_pattern_loss(n: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n = np.asarray(n, dtype=float)
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        la = np.log2(a)
        l1a = np.log2(1 - a)
        lb = np.log2(b)
        l1b = np.log2(1 - b)
        general = n * (a * np.log2(a / b) + (1 - a) * np.log2((1 - a) / (1 - b)))
        out = np.select(
            [
                (n == 0) | np.isnan(a) | np.isnan(b),
                a == b,
                (a == 0) & (b == 1),
                a == 0,
                (a == 1) & (b == 0),
                a == 1,
                b == 0,
                b == 1,
            ],
            [
                0.0,
                0.0,
                n,
                -n * l1b,
                n,
                -n * lb,
                n * (SATURATED_BITS * a + (1 - a) * l1a),
                n * (a * la + SATURATED_BITS * (1 - a)),
            ],
            default=general,
        )
    return out


def np_starting_weight(a: float, b: float) -> float:
    if a == b:
        return 0.0
    if a == 0 or b == 1:
        return -SATURATED_BITS
    if b == 0:
        return SATURATED_BITS
    return float(np.log2(a / b))


def np_scaling_change(a: float, b: float) -> float:
    if a == b:
        return 0.0
    if a == 0 or b == 1:
        return -SATURATED_BITS
    if a == 1 or b == 0:
        return SATURATED_BITS
    return float(np.log2(a / b) + np.log2((1 - b) / (1 - a)))


def np_cell_loss(rows: np.ndarray, positives: np.ndarray, q: np.ndarray) -> np.ndarray:
    rows = np.asarray(rows, dtype=float)
    positives = np.asarray(positives, dtype=float)
    q = np.asarray(q, dtype=float)
    with np.errstate(divide="ignore"):
        l1 = np.where(q == 1, 0.0, np.where(q == 0, SATURATED_BITS, -np.log2(q)))
        l0 = np.where(q == 0, 0.0, np.where(q == 1, SATURATED_BITS, -np.log2(1 - q)))
    return positives * l1 + (rows - positives) * l0
