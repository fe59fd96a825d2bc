"""Near-copies of embeddings by a pivot-permutation index.

A vector is described by the reference vectors (pivots) nearest to it.  Each
pivot has a list of the vectors near it; two vectors that share enough pivots
are candidates, and their cosine decides.  A pair that meets in several lists
is taken up in that of its first common pivot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattix.llm.blocks import bounds, cells, roots, whole_cells
from lattix.llm.components import connected_components
from lattix.llm.tables import store
from lattix.session import table_path

THRESHOLD = 0.93
#: Pivots are picked from a sample of so many vectors; none is nearer to another than APART.
SAMPLE, PIVOTS, APART = 4096, 1024, 0.7
#: Pivots that describe a vector, and how many a candidate pair has in common.  Of
#: random pairs just at the threshold, 99.98% have that many.
NEAREST, SHARED = 12, 3
#: Members of a pivot's list that are compared in one cell.
CELL = 1000


def pick_pivots(vectors: DataFrame) -> np.ndarray:
    """Unit vectors from a sample of the column ``vector`` that lie well apart."""
    sample = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    rows = [r.vector for r in sample.collect()]  # SAMPLE rows at most
    if not rows:
        return np.zeros((0, 0))
    found = np.array([r for r in rows if len(r) == len(rows[0])], float)
    found /= np.linalg.norm(found, axis=1)[:, None]
    kept: list[int] = []
    near = found @ found.T > APART
    for k in range(len(found)):
        if len(kept) < PIVOTS and not near[k, kept].any():
            kept.append(k)
    return found[kept]


def described(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """One row for each vector and each of its nearest pivots; ``list`` tells label and pivot."""
    nearest = min(NEAREST, len(pivots))

    def run(batches):
        for batch in batches:
            values = batch.column("vector")
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(values), pivots.shape[1] if len(pivots) else 0))
            if not batch.num_rows:
                continue
            x = batch.column("vector").flatten().to_numpy().astype(float).reshape(batch.num_rows, -1)
            x /= np.linalg.norm(x, axis=1)[:, None]
            order = np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :nearest]
            rows = np.repeat(np.arange(len(x)), nearest)
            lists = np.repeat(batch.column("label").to_numpy(), nearest) * PIVOTS + order.ravel()
            near = pa.array([row.tobytes() for row in order.astype("<u2")], pa.binary())
            unit = pa.array([row.tobytes() for row in x], pa.binary())
            take = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists), batch.column("id").take(take), batch.column("copies").take(take), near.take(take), unit.take(take)],
                ["list", "id", "copies", "pivots", "unit"],
            )

    return vectors.mapInArrow(run, "list bigint, id bigint, copies bigint, pivots binary, unit binary")


def _links(batches):
    """For each member of a cell with links: how many vectors, and the first one that it reaches."""
    for table in whole_cells(batches):
        cuts = bounds(table)
        ids, copies, side, lists = (table.column(c).to_numpy() for c in ("id", "copies", "_side", "list"))
        across = table.column("_i").to_numpy() != table.column("_j").to_numpy()
        pivots = np.frombuffer(b"".join(table.column("pivots").to_pylist()), "<u2").reshape(len(ids), -1)
        unit = table.column("unit")
        out = [(ids[:0], copies[:0], ids[:0])]
        for a, b in zip(cuts, cuts[1:]):
            has = np.zeros((b - a, PIVOTS), np.float32)
            np.put_along_axis(has, pivots[a:b].astype(np.int64), 1, axis=1)
            earlier = has[:, : lists[a] % PIVOTS]
            near = (has @ has.T >= min(SHARED, pivots.shape[1])) & (earlier @ earlier.T == 0)
            np.fill_diagonal(near, False)
            if across[a]:
                near &= side[a:b, None] != side[None, a:b]
            if near.any():
                x = np.frombuffer(b"".join(unit.slice(a, b - a).to_pylist())).reshape(b - a, -1)
                near &= x @ x.T >= THRESHOLD
                some = np.flatnonzero(near.any(1))
                root = roots(b - a, *np.nonzero(np.triu(near)))
                out.append((ids[a:b][some], (near @ copies[a:b])[some], ids[a:b][root[some]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["a", "n_links", "b"])


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Each vector's class of near-copies among those of its label.

    ``vectors`` has vec_id, embedding and label (a whole number).  Two vectors
    of one label are linked if their cosine is 0.93 or more.  Returns vec_id,
    ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id that links reach) and ``kept`` (whether it is that one).
    Vectors of different lengths are not alike; those that are null, zero, or hold
    null or non-finite numbers, or have a null label, are linked with nothing.  Equal
    vectors are compared once.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector"), F.col("label").cast("bigint").alias("label"))
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    fit = F.coalesce(fit & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False))
    distinct = rows.filter(fit).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = store(distinct, "vectors")
    found = distinct.sparkSession.createDataFrame([], "a bigint, n_links bigint, b bigint")
    # Each length has pivots of its own; a table of embeddings has one or a few.
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        own = distinct.filter(F.size("vector") == length)
        links = cells(described(own, pick_pivots(own)), "list", "id", CELL).mapInArrow(_links, found.schema)
        found = found.unionAll(links)
    found = store(found, "vector_links")
    classes = connected_components(found.select("a", "b")).withColumnRenamed("component", "component_id")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("linked"))
    result = distinct.join(counts, "id", "left").join(classes, "id", "left")
    result = result.select(
        "label",
        "vector",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).filter("n_links > 0")
    component = F.coalesce("component_id", "id")
    return rows.join(result, ["label", "vector"], "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's class of near-copies."""
    return near_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
