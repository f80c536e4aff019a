"""Interleave sources so that every stretch of the corpus keeps to their target weights."""

from __future__ import annotations

from array import array
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.ranks import stored, with_running_total


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Weights that flatten the natural mix: each source's bytes to the given power."""
    size = F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1))
    return docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.pow(size, power).alias("weight"))


def schedule(weights: list[float], blocks: list[int]) -> array:
    """The source of every block of the stream, in order; source i has ``blocks[i]`` blocks.

    Of a source with the share w of all weights, block k is released at slot floor(k / w) and
    due before slot ceil((k + 1) / w). Each slot goes to the released block that is due first,
    which keeps every deadline. Shares are exact fractions, so no rounding adds up.
    """
    exact = [Fraction(w) for w in weights]
    total = sum(exact)
    shares = [(w / total).as_integer_ratio() for w in exact]
    taken, out, slot = [0] * len(shares), array("i"), 0
    waiting = [(0, i) for i, n in enumerate(blocks) if n]
    heapify(waiting)
    ready: list[tuple[int, int]] = []
    while waiting or ready:
        if not ready:  # some sources have run out: on to the next release
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            i = heappop(waiting)[1]
            part, whole = shares[i]
            heappush(ready, (-(-(taken[i] + 1) * whole // part), i))
        i = heappop(ready)[1]
        out.append(i)
        taken[i] += 1
        if taken[i] < blocks[i]:
            part, whole = shares[i]
            heappush(waiting, (taken[i] * whole // part, i))
        slot += 1
    return out


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_bytes: int = 65536) -> DataFrame:
    """Give each document its place in a stream that mixes the sources by ``weights``.

    A source's documents, in an order as good as random, form blocks of ``block_bytes``.
    Blocks are scheduled by release times and deadlines, so at every point of the stream each
    source is less than one block away from its target weight, until the first one runs out;
    the others then keep their weights relative to each other. Every document appears once.
    Returns doc_id, source, n_bytes (text in UTF-8 plus 1), block and position, by which to
    order the stream. A null source counts as ''. Sources without a positive weight are left out.
    ``weights`` (source, weight) defaults to the square root of each source's bytes. The driver
    sees the size of each source and schedules the blocks, one number for each.
    """
    items = stored(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("source"),
            (F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1).cast("long")).alias("n_bytes"),
        )
    )
    sizes = items.groupBy("source").agg(F.sum("n_bytes").alias("size"))
    weighed = sizes.withColumn("weight", F.sqrt("size")) if weights is None else sizes.join(weights, "source")
    sources = sorted((r["source"], r["weight"], r["size"]) for r in weighed.collect() if 0 < (r["weight"] or 0) < inf)
    order = np.array(schedule([w for _, w, _ in sources], [-(-n // block_bytes) for _, _, n in sources]), np.int32)
    places = np.argsort(order, kind="stable")  # by source, and by block inside
    own = order[places]
    blocks = np.arange(len(own)) - np.searchsorted(own, own)
    names = pa.array([name for name, _, _ in sources], pa.string())
    plan = docs.sparkSession.createDataFrame(
        pa.table({"source": names.take(pa.array(own)), "block": pa.array(blocks, pa.int64()), "place": pa.array(places, pa.int64())})
    )
    return (
        with_running_total(items, "source", "doc_id", F.col("n_bytes"), "before")
        .withColumn("block", F.floor(F.col("before") / block_bytes))
        .join(plan, ["source", "block"])
        .select(
            "doc_id", "source", "n_bytes", "block",
            (F.col("place") * block_bytes + F.col("before") % block_bytes).alias("position"),
        )
    )
