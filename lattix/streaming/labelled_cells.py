"""Feature cells of label-derived false negatives, kept current from two streams.

Frames and label revisions arrive in any order.  The stream's state holds each
frame's cell, its prediction and its latest revision.  What a frame counts for is
written down for each batch that touches it, so the next such batch can take
the former count back and add the new one.  Changes are summed by cell and added to
the table together with the number of their batch, so a batch that runs again after
a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.plans.ingest_jobs import ERROR_OUTCOMES_SQL
from lattix.schema import FEATURES, FRAMES, LABELS
from lattix.session import output_dir, stream_source, table_path
from lattix.sources.versioned import latest, write_next
from lattix.streaming.jobs import run_to_end

#: The code of a prediction or label that is not 0 or 1.
_UNKNOWN = -1
_CHANGE = "cell string, frames bigint, positives bigint"
_CELL = T.StructType([FRAMES[f] for f in FEATURES])

STREAM_LABELLED_CELLS_SQL = f"""
SELECT room, mode, light, motion, door, firmware, count(*) AS frames, sum(fn) AS positives
FROM ({ERROR_OUTCOMES_SQL}) o JOIN (SELECT DISTINCT ON (id) * FROM room_frames) f USING (id)
GROUP BY room, mode, light, motion, door, firmware
"""


def _flag(name: str) -> F.Column:
    return F.when(F.col(name).isin(0, 1), F.col(name)).otherwise(_UNKNOWN)


def arrivals(frames: DataFrame, labels: DataFrame) -> DataFrame:
    """Frames and revisions as one stream by frame id: each row has a ``frame`` or a ``revision``."""
    cell = F.to_json(F.struct(*FEATURES), {"ignoreNullFields": "false"})
    came = frames.select(F.col("id").alias("frame_id"), F.struct(cell.alias("cell"), _flag("pred").alias("pred")).alias("frame"))
    revised = labels.select("frame_id", F.struct("labeled_at", "label_id", _flag("occupied").alias("occupied")).alias("revision"))
    return came.unionByName(revised, allowMissingColumns=True)


def counted_frames(both: DataFrame) -> DataFrame:
    """Each frame with the cell it counts in, NULL if in none, and whether as a false negative."""
    state = both.groupBy("frame_id").agg(F.max("frame").alias("frame"), F.max("revision").alias("revision"))
    known = (F.col("frame.pred") != _UNKNOWN) & (F.col("revision.occupied") != _UNKNOWN)
    missed = (F.col("frame.pred") == 0) & (F.col("revision.occupied") == 1)
    return state.select("frame_id", F.when(known, F.col("frame.cell")).alias("cell"), F.when(known, missed.cast("bigint")).alias("positives"))


def changes_of_batch(spark: SparkSession, counts: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """What a batch changes in the cells: the former counts of its frames taken back, and the new ones.

    ``counts`` is the folder that keeps what frames count for, one folder for each batch.
    """
    batch.write.mode("overwrite").parquet(f"{counts}/batch={batch_id}")
    kept = spark.read.schema("frame_id bigint, cell string, positives bigint, batch bigint").parquet(counts)
    now = kept.where(F.col("batch") == batch_id)
    ids = now.select(F.col("frame_id").alias("_id"))
    before = kept.where(F.col("batch") < batch_id).join(ids, F.col("frame_id").eqNullSafe(F.col("_id")), "left_semi")
    before = before.groupBy("frame_id").agg(F.max(F.struct("batch", "cell", "positives")).alias("last"))
    back = before.select("last.cell", F.lit(-1).cast("bigint").alias("frames"), (-F.col("last.positives")).alias("positives"))
    return back.unionByName(now.select("cell", F.lit(1).cast("bigint").alias("frames"), "positives")).where(F.col("cell").isNotNull())


def add_changes(spark: SparkSession, table: str, changes: DataFrame, batch_id: int) -> None:
    """Add a batch's changes to the persisted cells, once.

    One row of the table names the latest batch; it is written with the cells, so
    a batch is either in both or in neither.
    """
    current = latest(spark, table)
    if current is not None:
        if current.agg(F.max("batch")).first()[0] >= batch_id:
            return
        changes = changes.unionByName(current.where(F.col("batch").isNull()).drop("batch"))
    cells = changes.groupBy("cell").agg(F.sum("frames").alias("frames"), F.sum("positives").alias("positives"))
    mark = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch"))
    write_next(cells.where("frames != 0").unionByName(mark, allowMissingColumns=True), table)


def run_labelled_cells(spark: SparkSession, frames: str, labels: str, base: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the stream over all files that have arrived; returns the cells."""

    def stream(path: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        return reader.parquet(stream_source(spark, path))

    def emit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        add_changes(session, f"{base}/cells", changes_of_batch(session, f"{base}/counts", batch, batch_id), batch_id)

    both = arrivals(stream(frames, FRAMES), stream(labels, LABELS))
    run_to_end(counted_frames(both), f"{base}/checkpoint", batch_fn=emit, mode="update")
    table = latest(spark, f"{base}/cells")
    if table is None:
        table = spark.createDataFrame([], f"{_CHANGE}, batch bigint")
    cells = table.where(F.col("batch").isNull()).withColumn("cell", F.from_json("cell", _CELL))
    return cells.select("cell.*", "frames", "positives")


def stream_labelled_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frames and false negatives per feature cell, by the labels that hold once both streams are read."""
    base = output_dir(spark, "labelled_cells", sf_dir)
    return run_labelled_cells(spark, table_path(sf_dir, "room_frames"), table_path(sf_dir, "presence_labels"), base)
