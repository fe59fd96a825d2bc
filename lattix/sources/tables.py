"""Typed readers for the smart-home tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.schema import SCHEMAS
from lattix.session import table_path


class SchemaMismatch(ValueError):
    """A table's stored column types differ from its declared schema."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet and check every declared column's type; fail on a mismatch.

    Only the declared columns are selected, in declared order, so the scan
    prunes everything else.
    """
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of ``<name>.parquet`` files."""
    return read_declared(spark, table_path(sf_dir, name), SCHEMAS[name])


def frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "room_frames")


def homes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "homes")


def labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "presence_labels")


def books(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "pattern_books")
