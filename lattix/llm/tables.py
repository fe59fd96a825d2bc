"""Intermediate tables, written once to the session's shared folder and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lattix.session import output_dir


def new_folder(spark, job: str) -> str:
    """A folder that no other call, of this or another run, writes to."""
    return f"{output_dir(spark, job).rstrip('/')}/{uuid.uuid4().hex}"


def store(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table: later steps read it, not what it was made from."""
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
