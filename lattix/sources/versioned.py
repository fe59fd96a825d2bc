"""Tables that are replaced by writing a new version beside the old one.

A merge reads the latest version and writes the next, so no job ever
overwrites the files it is reading, and a failed write leaves the previous
version intact.  Versions are folders ``version=<n>`` under the table path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of the table (those with a success marker)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def latest(spark: SparkSession, path: str) -> DataFrame | None:
    vs = versions(spark, path)
    if not vs:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/version={vs[-1]}")


def write_next(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version and return its number."""
    vs = versions(df.sparkSession, path)
    n = (vs[-1] + 1) if vs else 1
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={n}")
    return n
