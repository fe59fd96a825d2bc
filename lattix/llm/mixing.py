"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source is a queue of blocks of equal volume.  A source of weight w is due
its k-th block between the times at which an ideal mix, which reads all
sources at once in their target proportions, begins and ends that block.
Serving the earliest deadline among the released blocks meets every deadline,
so at no point of the mix is a source a whole block ahead or behind.

Times are exact for any weights.  A source that runs out leaves its time to the
others.  The schedule is made on the driver from one row for each source, in
one step for each block; documents then find the turn of their block by a join.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattix.llm.ranges import default_parts
from lattix.llm.tables import store
from lattix.session import table_path

#: Characters in a block.
BLOCK_CHARS = 100_000


def source_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """doc_id, source, and the block of its source that each document begins in.

    Documents of a source are read in an order scattered by their ids.  Sums
    along that order are made of parts, so a large source is spread over all
    tasks.
    """
    parts = default_parts(docs)
    order = F.xxhash64("doc_id")
    docs = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"),
        F.pmod(F.shiftright(order, 20), F.lit(parts)).alias("part"),
        order.alias("order"),
    )
    docs = store(docs, "mixed_lengths")
    sums = docs.groupBy("source", "part").agg(F.sum("chars").alias("all"))
    earlier = F.sum("all").over(Window.partitionBy("source").orderBy("part")) - F.col("all")
    total = F.sum("all").over(Window.partitionBy("source"))
    sums = sums.select("source", "part", earlier.alias("earlier"), total.alias("total"))
    within = Window.partitionBy("source", "part").orderBy("order", "doc_id", "chars")
    before = F.sum("chars").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars")
    placed = docs.withColumn("before", before).join(sums, ["source", "part"])
    place = F.col("before") + F.col("earlier")
    blocks = F.greatest(F.ceil(F.col("total") / block_chars), F.lit(1)).cast("bigint")
    return placed.select(
        "doc_id",
        "source",
        F.least(F.floor(place / block_chars), blocks - 1).cast("bigint").alias("block"),
        place.alias("place"),
        blocks.alias("blocks"),
    )


def target_weights(blocks: dict[str, int], weights: dict[str, float] | None) -> dict[str, float]:
    """The weight of each source, given its number of blocks.

    Sources without a weight in ``weights`` get that of the least one.  With no
    weights, a source counts by the square root of its volume, so that small
    ones are heard more often than their volume alone would have them.
    """
    if weights:
        least = min(weights.values())
        return {source: weights.get(source, least) for source in blocks}
    return {source: math.sqrt(n) for source, n in blocks.items()}


def schedule(blocks: list[int], weights: list[float]) -> list[np.ndarray]:
    """For each source, the turns at which the mix reads its blocks.

    Sources of weight 0 are read after all others, in equal shares.
    """
    turns = [np.zeros(n, np.int64) for n in blocks]
    some = [i for i, w in enumerate(weights) if w > 0]
    none = [i for i, w in enumerate(weights) if not w > 0]
    _serve(some, blocks, [Fraction(w) for w in weights], turns, 0)
    _serve(none, blocks, [Fraction(1)] * len(blocks), turns, sum(blocks[i] for i in some))
    return turns


def _serve(sources: list[int], blocks: list[int], weights: list[Fraction], turns: list[np.ndarray], turn: int) -> None:
    """Fills in the turns of ``sources``, from ``turn`` on."""
    unit = math.lcm(*(weights[i].denominator for i in sources))
    share = {i: int(weights[i] * unit) for i in sources}
    # Sources run out in this order; after each, what they held and the shares still read.
    out = sorted((Fraction(blocks[i], share[i]), i) for i in sources)
    ends, held, left = [end for end, _ in out], [0], [sum(share.values())]
    for _, i in out:
        held.append(held[-1] + blocks[i])
        left.append(left[-1] - share[i])
    phase = dict.fromkeys(sources, 0)

    def window(i: int, block: int) -> tuple[int, int]:
        """Between which turns the ideal mix reads a block."""
        at = []
        for read in (block, block + 1):
            k = phase[i]
            if k < len(ends) and ends[k].numerator * share[i] <= read * ends[k].denominator:
                k = phase[i] = bisect_right(ends, Fraction(read, share[i]), k)
            at.append((held[k] * share[i] + read * left[k], share[i]))
        return at[0][0] // at[0][1], -(-at[1][0] // at[1][1])

    waiting, due = [], []
    for i in sources:
        release, deadline = window(i, 0)
        heappush(waiting, (release, deadline, i, 0))
    for slot in range(held[-1]):
        while waiting and waiting[0][0] <= slot:
            _, deadline, i, block = heappop(waiting)
            heappush(due, (deadline, i, block))
        _, i, block = heappop(due)
        turns[i][block] = turn + slot
        if block + 1 < blocks[i]:
            release, deadline = window(i, block + 1)
            heappush(waiting, (release, deadline, i, block + 1))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every document's place in a mix that holds to the sources' target weights.

    Returns doc_id, source (null: empty), ``block`` (number of the block in its
    source), ``turn`` (when the mix reads that block, from 0, without gaps but
    for blocks inside a longer document) and ``place`` (characters of its
    source before it): reading by (turn, place) is the mix.  A document longer
    than a block belongs to the one that it begins in.  No document is left
    out: when a source runs out the others share its time in proportion.
    """
    blocks = source_blocks(docs, block_chars)
    # One row for each source.
    sources = dict(sorted(blocks.groupBy("source").agg(F.max("blocks")).collect()))
    counts = list(sources.values())
    turns = schedule(counts, list(target_weights(sources, weights).values()))
    table = pa.table(
        {
            "source": pa.array(list(sources), pa.string()).take(pa.array(np.repeat(np.arange(len(counts)), counts), pa.int64())),
            "block": pa.array(np.concatenate([np.zeros(0, np.int64), *map(np.arange, counts)]), pa.int64()),
            "turn": pa.array(np.concatenate([np.zeros(0, np.int64), *turns]), pa.int64()),
        }
    )
    found = blocks.join(docs.sparkSession.createDataFrame(table), ["source", "block"])
    return found.select("doc_id", "source", "block", "turn", "place")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus mixed by source, small sources more often than by volume."""
    return mix_sources(spark.read.parquet(table_path(sf_dir, "documents")))
