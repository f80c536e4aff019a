"""Shards of near equal size that never split a group of equal texts."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.ranks import stored, with_running_total


def best_fit_decreasing(classes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int]]:
    """Pack groups into bins of one capacity, largest first, each into the tightest bin that still holds it.

    ``classes`` lists (size, number of groups of that size). Groups of one size are
    alike, so they are placed together: the result lists (size, first rank, rank after
    the last, bin). The open bins are kept sorted by free space and searched by
    bisection. Every size must be at most ``capacity``.
    """
    free: list[tuple[int, int]] = []
    bins, runs = 0, []
    for size, count in sorted(classes, reverse=True):
        rank = 0
        while rank < count:
            at = bisect_left(free, (size, -1))
            room, chosen = free.pop(at) if at < len(free) else (capacity, bins)
            bins = max(bins, chosen + 1)
            take = min(count - rank, room // size)
            runs.append((size, rank, rank + take, chosen))
            rank += take
            if room > take * size:
                insort(free, (room - take * size, chosen))
    return runs


def tightest_fit(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Best fit with the smallest capacity found that needs at most ``shards`` bins."""
    least = max(-(-sum(s * n for s, n in classes) // shards), max(s for s, _ in classes))
    attempt = lambda more: best_fit_decreasing(classes, least + more)
    fits = lambda runs: max(x[3] for x in runs) < shards
    best, low, step = attempt(0), -1, 1
    if fits(best):
        return best
    while not fits(best := attempt(step)):
        low, step = step, step * 4
    high = step
    while high - low > max(1, least // 10_000):
        middle = (low + high) // 2
        if fits(found := attempt(middle)):
            best, high = found, middle
        else:
            low = middle
    return best


def even_shards(classes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Deal groups into ``shards`` bins as evenly as their sizes allow; lists runs like ``best_fit_decreasing``.

    A group larger than the even share gets a bin of its own, and the others share the
    remaining bins. Where few large groups leave the bins uneven, the fullest one is
    settled and the rest is dealt again, so no bin stays empty while another could give.
    """
    left, placed = dict(classes), []
    for shard in range(shards):
        if not left:
            break
        total, bins, largest = sum(s * n for s, n in left.items()), shards - shard, max(left)
        if largest * bins > total:
            settled = {(largest, 0): 1}
        else:
            settled, load = Counter(), Counter()
            for size, low, high, b in tightest_fit(list(left.items()), bins):
                settled[size, b] += high - low
                load[b] += size * (high - low)
            fullest = max(load, key=load.get)
            if load[fullest] * bins > 1.001 * total:
                settled = {(size, 0): n for (size, b), n in settled.items() if b == fullest}
        for (size, b), n in settled.items():
            placed.append((size, n, shard + b))
            left[size] -= n
        left = {size: n for size, n in left.items() if n}
    runs, rank = [], Counter()
    for size, n, shard in placed:
        runs.append((size, rank[size], rank[size] + n, shard))
        rank[size] += n
    return runs


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into ``shards`` shards of near equal bytes; equal texts stay together.

    A document counts as many bytes as its text has in UTF-8, plus 1; a null text counts
    as empty and belongs with the empty ones. Copies that hold more than an even share of the
    bytes fill a shard alone. Returns doc_id, size, text_crc32, shard and
    slot, the document's place in its shard from 0 on. Only the number of groups per size
    reaches the driver; there are at most sqrt(2 x total bytes) different sizes. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    items = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("copy_group"),
        )
    )
    groups = items.groupBy("copy_group").agg(F.sum("size").alias("group_size"))
    classes = [tuple(r) for r in groups.groupBy("group_size").count().collect()]
    runs = spark.createDataFrame(
        even_shards(classes, shards), "run_size long, low long, high long, shard int"
    )
    ranked = with_running_total(groups, "group_size", "copy_group", F.lit(1), "rank")
    placed = ranked.join(
        runs, (F.col("group_size") == F.col("run_size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    ).select("copy_group", "shard")
    dealt = stored(items.join(placed, "copy_group").drop("copy_group"))
    return with_running_total(dealt, "shard", "doc_id", F.lit(1), "slot")
