"""Cells kept from two streams equal those of one pass, however the rows arrive."""

import tempfile

import duckdb
from pyspark.sql import functions as F

from lattix.streaming.labelled_cells import STREAM_LABELLED_CELLS_SQL, add_changes, changes_of_batch, counted_frames, run_labelled_cells
from lattix.sources.versioned import latest


def _expected(folder):
    db = duckdb.connect()
    for name in ("room_frames", "presence_labels"):
        db.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet/*.parquet'")
    return sorted(db.execute(STREAM_LABELLED_CELLS_SQL).fetchall(), key=str)


def test_any_order_split_and_restart(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="lattix-labelled-")
    frames = spark.read.parquet(f"{sf_small}/room_frames.parquet")
    labels = spark.read.parquet(f"{sf_small}/presence_labels.parquet")
    # The first delivery has late frames and early revisions in no order, the second the rest and repeats.
    for part in (0, 1):
        for name, table, key in (("room_frames", frames, "id"), ("presence_labels", labels, "label_id")):
            rows = table.where(f"pmod(hash({key}), 2) = {part} OR pmod({key}, 10) = 0").orderBy(F.hash(key, F.lit(7)))
            rows.repartition(2 + part).write.mode("append").parquet(f"{folder}/{name}.parquet")
        cells = run_labelled_cells(
            spark, f"{folder}/room_frames.parquet", f"{folder}/presence_labels.parquet", f"{folder}/out", max_files=1
        )
        assert sorted(map(tuple, cells.collect()), key=str) == _expected(folder)


def test_a_repeated_batch_changes_nothing(spark):
    table = tempfile.mkdtemp(prefix="lattix-labelled-") + "/cells"
    changes = spark.createDataFrame([("x", 1, 1), ("x", 1, 0), ("y", 1, 1)], "cell string, frames bigint, positives bigint")
    for batch in (0, 0, 1, 1):
        add_changes(spark, table, changes, batch)
    add_changes(spark, table, changes.selectExpr("cell", "-2 * frames AS frames", "-2 * positives AS positives"), 2)
    assert latest(spark, table).where("batch IS NULL").count() == 0
    add_changes(spark, table, changes, 2)
    assert latest(spark, table).where("batch IS NULL").count() == 0


def test_frames_are_counted_without_python(spark):
    """The state of millions of frames is brought up to date by Spark's own aggregation."""
    both = spark.createDataFrame(
        [(1, ("x", 0), None), (1, None, (5, 1, 0)), (1, None, (5, 2, 1)), (2, None, (1, 3, 1)), (3, ("y", 1), None), (3, None, (1, 4, -1))],
        "frame_id bigint, frame struct<cell string, pred int>, revision struct<labeled_at bigint, label_id bigint, occupied int>",
    )
    counted = counted_frames(both)
    assert "Python" not in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counted.collect())) == [(1, "x", 1), (2, None, None), (3, None, None)]


def test_a_batch_takes_back_the_latest_count(spark):
    counts = tempfile.mkdtemp(prefix="lattix-labelled-") + "/counts"
    schema = "frame_id bigint, cell string, positives bigint"
    batches = [[(1, "x", 1), (2, "x", 0)], [(1, "y", 0)], [(1, None, None)], [(1, "x", 1)]]
    expected = [[("x", 1, 0), ("x", 1, 1)], [("x", -1, -1), ("y", 1, 0)], [("y", -1, 0)], [("x", 1, 1)]]
    for n, (rows, changes) in enumerate(zip(batches, expected)):
        for _ in range(2):
            assert sorted(map(tuple, changes_of_batch(spark, counts, spark.createDataFrame(rows, schema), n).collect())) == changes
