"""Every case of the loss, step and row-loss tables, in Spark and in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lattix.functions.measures import (
    np_cell_loss,
    np_pattern_loss,
    np_scaling_change,
    pattern_loss,
    row_loss,
    scaling_change,
    starting_weight,
)

# (p, q, pattern loss for n = 10, weight step, row loss)
CASES = [
    (0.5, 0.5, 0.0, 0.0, 0.0),
    (0.0, 1.0, 10.0, -9.0, 9.0),
    (0.0, 0.75, 20.0, -9.0, 2.0),
    (1.0, 0.0, 10.0, 9.0, 9.0),
    (1.0, 0.25, 20.0, 9.0, 2.0),
    (0.5, 0.0, 40.0, 9.0, 9.0),
    (0.5, 1.0, 40.0, -9.0, 9.0),
    (0.5, 0.25, 2.075187, 1.584963, 9.0),
]


def test_spark_formulas(spark):
    df = spark.createDataFrame([(10, p, q) for p, q, *_ in CASES], "n long, p double, q double")
    got = df.select(
        pattern_loss(F.col("n"), F.col("p"), F.col("q")).alias("loss"),
        scaling_change(F.col("p"), F.col("q")).alias("step"),
        row_loss(F.col("p"), F.col("q")).alias("row"),
    ).collect()
    for row, (_, _, loss, step, rl) in zip(got, CASES):
        assert row["loss"] == pytest.approx(loss, abs=1e-6)
        assert row["step"] == pytest.approx(step, abs=1e-6)
        assert row["row"] == pytest.approx(rl, abs=1e-6)


def test_numpy_formulas_agree():
    p = np.array([c[0] for c in CASES])
    q = np.array([c[1] for c in CASES])
    loss = np_pattern_loss(np.full(len(CASES), 10.0), p, q)
    assert loss == pytest.approx([c[2] for c in CASES], abs=1e-6)
    assert [np_scaling_change(a, b) for a, b in zip(p, q)] == pytest.approx([c[3] for c in CASES], abs=1e-6)
    # a 0/1 outcome row is a cell of one row
    for (pp, qq, *_rest, rl) in CASES:
        if pp in (0.0, 1.0):
            assert np_cell_loss([1], [pp], [qq])[0] == pytest.approx(rl, abs=1e-6)


def test_starting_weight_cases(spark):
    rows = [(0.5, 0.5, 0.0), (0.0, 0.3, -9.0), (1.0, 1.0, 0.0), (0.2, 1.0, -9.0), (1.0, 0.0, 9.0), (0.5, 0.25, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, w double")
    got = df.select(starting_weight(F.col("a"), F.col("b")).alias("x"), "w").collect()
    for r in got:
        assert r["x"] == pytest.approx(r["w"])


def test_extreme_weights_never_nan(spark):
    from lattix.functions.measures import estimate

    df = spark.createDataFrame([(1100.0,), (-1100.0,), (53.0,)], "s double")
    q = [r[0] for r in df.select(estimate(F.col("s"))).collect()]
    assert q == [1.0, 0.0, 1.0]
