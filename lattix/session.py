"""Where a job keeps its intermediate and output files.

Lineage is cut by reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir`` (shared storage, so that a lost executor costs only
a recomputation).  Outputs go to ``lattix.output.dir`` when set, else to a
fresh folder under the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "lattix.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; fails clearly when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs cut lineage with reliable "
                "checkpoints and need a shared folder for them"
            )
        # A single-machine session has no shared storage to name; a fresh
        # folder of its own is as reliable as the session itself.
        configured = tempfile.mkdtemp(prefix="lattix-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def persist(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a reliable checkpoint and continue from it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder for a job's written tables.

    A job that merges into its earlier output names its ``source``, the input
    folder, so that what came from other inputs is never merged in.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        of = f"-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}" if source else ""
        return f"{base.rstrip('/')}/{job}{of}"
    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts for ``path``.

    File stream sources list a directory; a table stored as one file is
    named by a glob that matches exactly that file (its last character in
    brackets), so the source lists its parent folder and picks only it.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        stripped = path.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path
