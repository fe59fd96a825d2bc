"""Shared inputs of the jobs: valid frames, their cells, saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.operators.cells import feature_cells, valid_rows
from lattix.operators.model import Model, feature_fields_of, load_books
from lattix.schema import FEATURES
from lattix.session import persist
from lattix.sources import tables


def valid_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frames whose outcome is 0 or 1, every delivered copy kept."""
    return valid_rows(tables.frames(spark, sf_dir))


def frame_cells(spark: SparkSession, sf_dir: str, keys=(), persisted: bool = False) -> DataFrame:
    """Cells of valid frames over the six features (plus ``keys``).

    Persisted (a reliable checkpoint) when the caller reads them more than
    once; otherwise the aggregation stays part of the caller's plan.
    """
    cells = feature_cells(tables.frames(spark, sf_dir), FEATURES, "target", keys)
    return persist(cells) if persisted else cells


def frame_fields(spark: SparkSession, sf_dir: str) -> list[T.StructField]:
    return feature_fields_of(tables.frames(spark, sf_dir), FEATURES)


def overall(cells: DataFrame) -> tuple[int, int]:
    """(rows, positives) over all cells: one small aggregation."""
    r = cells.agg(F.sum("rows").alias("n"), F.sum("positives").alias("k")).collect()[0]
    return int(r["n"] or 0), int(r["k"] or 0)


def saved_tables(spark: SparkSession, sf_dir: str) -> Model:
    """Every saved book as a driver-side model keyed by book_id."""
    return load_books(tables.books(spark, sf_dir), FEATURES)


def one_book(spark: SparkSession, sf_dir: str, book_id: int) -> Model:
    books = tables.books(spark, sf_dir).where(F.col("book_id") == book_id)
    return load_books(books, FEATURES)


def deduplicated_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per frame id; repeated deliveries are identical copies."""
    return tables.frames(spark, sf_dir).dropDuplicates(["id"])
