"""Groups of near-duplicate documents: similarity sketches, banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import components
from panelkit.llm.ranks import stored
from panelkit.llm.words import mix, small_batches, words_of

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 8
COORDINATES = BANDS * BAND_ROWS
#: Shingles that one verification task holds of each of two blocks.
BLOCK_SHINGLES = 2_000_000

SKETCHES = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"
_ODD = (np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lowered; a shorter text is one shingle."""
    words = words_of(texts, lower=True)
    at, hashes = words.windows(SHINGLE_WORDS)
    bounds = np.searchsorted(at, words.first)
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if low < high:
            yield np.unique(hashes[low:high])
        else:  # the whole sequence, told apart by its length from longer windows
            own = words.hash[words.first[i] : words.first[i + 1]]
            whole = np.full(min(1, len(own)), len(own), np.uint64)
            for h in own:
                whole = mix(whole) ^ h
            yield whole


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Fast similarity sketch: the chance that two sets agree in a coordinate is their similarity.

    In every round each shingle falls into one of the coordinates by a hash of its own, and
    a coordinate keeps the smallest value of the first round that reached it. After as many
    rounds as coordinates, round by round, every shingle goes to the one coordinate that is
    next, so all get filled. Rounds are taken together, as many as will likely do.
    """
    t = COORDINATES
    out = np.full(t, np.iinfo(np.uint64).max, np.uint64)
    done, step = 0, max(1, math.ceil(1.3 * t * math.log(t) / len(shingles)))
    while done < t and (out == np.iinfo(np.uint64).max).any():
        rounds = np.arange(done, min(t, done + step), dtype=np.uint64)
        h = mix(shingles[None, :] ^ mix(rounds + np.uint64(1))[:, None])
        value = (rounds[:, None] << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, (((h >> np.uint64(32)) * np.uint64(t)) >> np.uint64(32)).astype(np.intp).ravel(), value.ravel())
        done += step
    for b in np.flatnonzero(out == np.iinfo(np.uint64).max):
        last = np.array([t + b], np.uint64)
        h = mix(shingles ^ mix(last + np.uint64(1))) & np.uint64(0xFFFFFFFF)
        out[b] = (last[0] << np.uint64(32)) | h.min()
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    rows = mix(values.reshape(BANDS, BAND_ROWS) * _ODD).sum(axis=1, dtype=np.uint64)
    return mix(rows + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        n, a, b, bands = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            n.append(len(s))
            a.append(mix(s).sum(dtype=np.uint64))
            b.append(np.bitwise_xor.reduce(mix(s + np.uint64(0x5851F42D4C957F2D)), initial=np.uint64(0)))
            bands.append(band_keys(sketch(s)).view(np.int64) if len(s) else np.zeros(0, np.int64))
        flat = np.concatenate(bands) if bands else np.zeros(0, np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in bands])]).astype(np.int32)
        signed = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
        yield pa.record_batch(
            [batch.column(0), pa.array(n, pa.int64()), signed(a), signed(b), pa.ListArray.from_arrays(offsets, pa.array(flat))],
            ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
        )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, cluster, blocks) to shingle sets, once for every pair of blocks that the document is in."""
    for batch in small_batches(batches, 1):
        rows: list[list] = [[], [], [], [], []]
        ids, clusters, blocks = (batch.column(i).to_pylist() for i in (0, 2, 3))
        for doc_id, cluster, n, s in zip(ids, clusters, blocks, shingle_sets(batch.column(1))):
            own = int(mix(np.array([doc_id], np.int64).view(np.uint64))[0] % np.uint64(n))
            for other in range(n):
                for column, x in zip(rows, (cluster, min(own, other), max(own, other), doc_id, s.tobytes())):
                    column.append(x)
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        yield pa.record_batch([pa.array(x, k) for x, k in zip(rows, kinds)], ["cluster", "block_a", "block_b", "doc_id", "shingles"])


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what similarity of at least ``percent`` connects, without going through all pairs.

    With shingles ordered from rare to frequent, two sets that are similar enough share one
    of their first few. A search starts at every set that none has reached and looks only
    at unreached sets that share such a shingle. Links are confirmed on the full sets.
    """
    size = np.array([len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    bounds = np.concatenate([[0], np.cumsum(size)])
    tokens = [np.sort(rank[token[a:b]]) for a, b in zip(bounds, bounds[1:])]
    flat = np.concatenate(tokens)
    prefix = [t[: n - (-(-percent * n // 100)) + 1] for t, n in zip(tokens, size)]
    owner = np.repeat(np.arange(len(sets)), [len(p) for p in prefix])
    keys = np.concatenate(prefix)
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    fresh, marked, links = np.ones(len(sets), bool), np.zeros(len(count), bool), []
    for start in range(len(sets)):
        todo = [start] if fresh[start] else []
        fresh[start] = False
        while todo:
            a = todo.pop()
            low, high = np.searchsorted(keys, prefix[a]), np.searchsorted(keys, prefix[a], "right")
            many = high - low > 1
            if not many.any():
                continue
            near = np.unique(np.concatenate([owner[x:y] for x, y in zip(low[many], high[many])]))
            near = near[fresh[near] & (100 * size[near] >= percent * size[a]) & (100 * size[a] >= percent * size[near])]
            if not len(near):
                continue
            marked[tokens[a]] = True
            shared = np.array([np.count_nonzero(marked[flat[bounds[b] : bounds[b + 1]]]) for b in near])
            marked[tokens[a]] = False
            found = near[100 * shared >= percent * (size[a] + size[near] - shared)]
            fresh[found] = False
            links += [(a, b) for b in found.tolist()]
            todo += found.tolist()
    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents linked by a word-shingle similarity of at least ``percent`` in a hundred.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept,
    true for that one document of each group. Documents with equal sets are one class from the
    start. Classes that agree in a band of their sketches form candidate clusters, and links
    are confirmed on full sets inside a cluster; a pair at 0.85 is missed by all bands with a
    chance of 3 in a million. A cluster that is too large for one task is compared block by
    block. Null texts and texts without words are linked with nothing. ``doc_id`` must be an
    integer without nulls; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketched, SKETCHES))
    same_set = ["n_shingles", "print_a", "print_b"]
    classes = sketches.filter("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("leader"))
    leaders = sketches.join(classes.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")

    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).filter("n > 1")
    collisions = banded.join(shared, "band").filter("low < doc_id").select("low", F.col("doc_id").alias("high"))
    clusters = components(collisions).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))

    sized = stored(clusters.join(leaders.select("doc_id", "n_shingles"), "doc_id"))
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = texts.join(sized.join(blocks, "cluster").select("doc_id", "cluster", "blocks"), "doc_id").select(
        "doc_id", "text", "cluster", "blocks"
    )

    def verified(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        pairs = [sorted((ids[a], ids[b])) for a, b in similar_links(sets, percent)]
        return pa.table({"low": pa.array([a for a, _ in pairs], pa.int64()), "high": pa.array([b for _, b in pairs], pa.int64())})

    links = (
        members.mapInArrow(_members, "cluster long, block_a int, block_b int, doc_id long, shingles binary")
        .groupBy("cluster", "block_a", "block_b")
        .applyInArrow(verified, "low long, high long")
    )
    groups = components(links).withColumnsRenamed({"node": "leader", "component": "group_id"})
    return (
        sketches.select("doc_id", *same_set)
        .join(classes, same_set, "left")
        .join(groups, "leader", "left")
        .select("doc_id", "n_shingles", F.coalesce("group_id", "leader", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
