"""Group near-duplicate embeddings: overlapping cluster shards, one pruned flat graph, range-expanding searches."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import components
from panelkit.llm.ranks import stored

#: Clusters that each vector joins at first, vectors a cluster has on average for each of them, and most in a shard.
OVERLAP, CLUSTER_VECTORS, SHARD_VECTORS = 4, 500, 4096
#: Sample from which pivots are chosen, most pivots, and the cosine that no two of them reach.
SAMPLE, PIVOTS, APART = 8192, 2048, 0.7
#: Links that a shard gives a vector, candidates for them, and how much nearer to a chosen one a dropped candidate is.
DEGREE, CANDIDATES, SLACK = 16, 40, 1.2
#: Medoids of a shard, those a search starts from, the width of its beam, and searches done together.
MEDOIDS, ENTRIES, BEAM, BATCH = 32, 4, 8, 256
#: Vectors compared with all others to measure recall, and the recall below which the overlap is doubled.
AUDITED, RECALL = 1000, 0.98
#: Parts that equal vectors are split into.
SALTS = 64

USABLE = """vec_id is not null and embedding is not null and exists(embedding, c -> c <> 0)
    and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"""


def _vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros and all scaled by powers of two to entries of about 1."""
    out = np.zeros((len(column), width))
    lengths = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out[np.arange(width) < lengths.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lengths.flatten().to_numpy()
    return np.ldexp(out, -np.frexp(np.abs(out).max(axis=1, keepdims=True))[1])


def _units(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def choose_pivots(units: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, none near another, so that a group of look-alikes has one pivot at most."""
    free, chosen = np.ones(len(units), bool), []
    while free.any() and len(chosen) < count:
        chosen.append(int(free.argmax()))
        free &= units @ units[chosen[-1]] < APART
    return units[chosen]


def pruned_links(units: np.ndarray) -> np.ndarray:
    """For each vector up to DEGREE links (else -1): its nearest, unless much nearer to one already linked.

    A few vectors from all over the shard are candidates too, so that tight groups stay reachable.
    """
    n = len(units)
    near = min(CANDIDATES, n - 1)
    spread = np.unique(np.linspace(0, n - 1, min(n, CANDIDATES // 4)).astype(np.int64))
    out = np.full((n, DEGREE), -1, np.int64)
    for low in range(0, n, BATCH):
        own = np.arange(low, min(n, low + BATCH))
        alike = units[own] @ units.T
        alike[own - low, own] = -np.inf
        ids = np.hstack([np.argpartition(-alike, near - 1, axis=1)[:, :near], np.tile(spread, (len(own), 1))])
        gap = 2 - 2 * np.take_along_axis(alike, ids, 1)
        order = np.argsort(gap, axis=1, kind="stable")
        ids, gap = np.take_along_axis(ids, order, 1), np.take_along_axis(gap, order, 1)
        among = 2 - 2 * np.matmul(units[ids], units[ids].transpose(0, 2, 1))
        alive, filled = np.isfinite(gap), np.zeros(len(own), np.int64)
        for k in range(ids.shape[1]):
            chosen = np.flatnonzero(alive[:, k] & (filled < DEGREE))
            out[own[chosen], filled[chosen]] = ids[chosen, k]
            filled[chosen] += 1
            alive[chosen] &= SLACK * among[chosen, k] > gap[chosen]
    return out


def medoids(units: np.ndarray) -> np.ndarray:
    """The most central member of each part of a shard, parts being the vectors nearest to evenly picked ones."""
    seeds = np.unique(np.linspace(0, len(units) - 1, min(len(units), MEDOIDS)).astype(np.int64))
    part = (units @ units[seeds].T).argmax(axis=1)
    centres = []
    for k in np.unique(part):
        own = np.flatnonzero(part == k)
        centres.append(own[(units[own] @ units[own].mean(axis=0)).argmax()])
    return np.array(centres)


class Links:
    """A shard's links in both directions, by place."""

    def __init__(self, size: int, source: np.ndarray, target: np.ndarray) -> None:
        pair = np.unique(np.concatenate([source * size + target, target * size + source]))
        self.target = pair % size
        self.start = np.searchsorted(pair, np.arange(size + 1) * size)

    def of(self, row: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All nodes linked with each ``node``, each with the node's ``row``."""
        counts = self.start[node + 1] - self.start[node]
        first = np.repeat(self.start[node] - np.cumsum(counts) + counts, counts)
        return np.repeat(row, counts), self.target[first + np.arange(len(first))]


def in_range(graph: Links, units: np.ndarray, entries: np.ndarray, own: np.ndarray, least: float) -> np.ndarray:
    """Which vectors of the shard each of ``own`` finds at a cosine of ``least`` or more: one row of flags each.

    A greedy search with a narrow beam leads from the nearest medoids towards the vector. From what it
    found in range, and from the vector itself, the search then spreads along all links until
    nothing more is in range.
    """
    m, targets = len(own), units[own]
    rows = np.arange(m)
    seen, near = np.zeros((m, len(units)), bool), np.zeros((m, len(units)), bool)

    def visit(row: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pair = np.unique(row * len(units) + node)
        row, node = pair // len(units), pair % len(units)
        new = ~seen[row, node]
        row, node = row[new], node[new]
        seen[row, node] = True
        alike = np.einsum("ed,ed->e", targets[row], units[node])
        near[row, node] = alike >= least
        return row, node, alike

    start = entries[np.argsort(-(targets @ units[entries].T), axis=1)[:, :ENTRIES]]
    row, node, alike = visit(np.repeat(rows, start.shape[1]), start.ravel())
    beam, score = np.full((m, BEAM), -1), np.full((m, BEAM), -np.inf, np.float32)
    done = np.ones((m, BEAM), bool)
    while len(row):
        # the best BEAM of what the beam held and what is new
        place = np.arange(len(row)) - np.searchsorted(row, row)
        width = place.max() + 1
        fresh, value = np.full((m, width), -1), np.full((m, width), -np.inf, np.float32)
        fresh[row, place], value[row, place] = node, alike
        beam, score, done = np.hstack([beam, fresh]), np.hstack([score, value]), np.hstack([done, fresh < 0])
        best = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
        beam, score, done = (np.take_along_axis(x, best, 1) for x in (beam, score, done))
        while True:
            pick = (~done).argmax(axis=1)  # the beam is sorted, so this is the best one not followed yet
            active = np.flatnonzero(~done[rows, pick])
            done[active, pick[active]] = True
            row, node, alike = visit(*graph.of(active, beam[active, pick[active]]))
            if len(row) or not len(active):
                break
    near[rows, own] = True
    row, node = np.nonzero(near)
    while len(row):
        row, node, alike = visit(*graph.of(row, node))
        row, node = row[alike >= least], node[alike >= least]
    return near


def smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that links lead to."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def near_vector_groups(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors (vec_id, embedding) with a cosine of ``least`` or more and group them.

    Equal vectors are one point with a number of copies. Points join the clusters of their OVERLAP
    nearest pivots. A cluster too large for one task is cut into blocks, and each two blocks make a
    shard, so that a large group of look-alikes loses no link. Every shard links its points; the union
    of the links is one graph, which every point searches within its shards. Each found pair is
    verified in double precision and counted in one of the shards that hold it. Only counts and each
    point's smallest partner leave a shard. AUDITED points are then compared with all others; if less
    than RECALL of their links was found, all is repeated with twice the overlap.

    Returns per row: vec_id; n_links, the other vectors linked directly; component_id, the smallest
    vec_id reachable; kept, whether that is its own; and recall, the measured share of links found.
    Vectors that are null, zero or hold null or non-finite entries, and rows without a vec_id, link with
    nothing. Missing entries at the end of shorter vectors count as 0. Repeated rows are copies. Other
    columns are ignored; an empty table gives no rows.
    """
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")
    rows = vectors.filter(USABLE).select(
        F.col("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), salt.alias("salt"),
        F.xxhash64("embedding").alias("print"), F.xxhash64(F.lit(1), "embedding").alias("proof"),
    )
    parts = rows.groupBy("print", "proof", "salt").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    points = stored(
        parts.groupBy("print", "proof").agg(
            F.min("id").cast("long").alias("id"), F.sum("copies").alias("copies"),
            F.first("embedding").alias("embedding"), F.collect_list("salt").alias("salts"),
        )
    )
    n, width = points.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    overlap = OVERLAP
    while True:
        found = stored(_search(points, n, width, overlap, least)) if n else None
        recall = _recall(points, found, width, least) if n else 1.0
        if recall >= RECALL or 2 * overlap * CLUSTER_VECTORS > n:
            break
        overlap *= 2
    alone = vectors.filter(f"not coalesce({USABLE}, false)").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept")
    )
    if n:
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        pairs = found.filter("root < id").select(F.col("root").alias("low"), F.col("id").alias("high"))
        groups = components(pairs).withColumnRenamed("node", "id")
        known = points.select("id", "print", "proof", "copies", F.explode("salts").alias("salt")).join(links, "id", "left").join(groups, "id", "left")
        linked = rows.select("vec_id", "print", "proof", "salt").join(known, ["print", "proof", "salt"]).select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        alone = linked.withColumn("kept", F.col("vec_id") == F.col("component_id")).unionByName(alone)
    return alone.withColumn("recall", F.lit(float(recall)))


def _search(points: DataFrame, n: int, width: int, overlap: int, least: float) -> DataFrame:
    """(id, links, root) of every point with links in a shard: vectors linked there and counted there, and its smallest partner."""
    sample = points.orderBy("print", "proof").limit(SAMPLE).select("embedding").toArrow().column(0)
    clusters = 1 if n <= SHARD_VECTORS else min(PIVOTS, math.ceil(n / CLUSTER_VECTORS))
    pivots = choose_pivots(_units(_vectors(sample, width)), clusters)
    joined = min(overlap, len(pivots))

    def join(batches):
        for batch in batches:
            alike = _units(_vectors(batch.column(2), width)) @ pivots.T
            own = np.sort(np.argpartition(-alike, joined - 1, axis=1)[:, :joined], axis=1).astype(np.int32)
            yield pa.record_batch([*batch.columns, pa.array(list(own), pa.list_(pa.int32()))], ["id", "copies", "embedding", "clusters"])

    clustered = stored(points.select("id", "copies", "embedding").mapInArrow(join, "id long, copies long, embedding array<double>, clusters array<int>"))
    sizes = clustered.select(F.explode("clusters").alias("cluster")).groupBy("cluster").count().collect()  # a row for each pivot
    blocks = [1] * len(pivots)
    for cluster, size in sizes:
        blocks[cluster] = math.ceil(2 * size / SHARD_VECTORS) if size > SHARD_VECTORS else 1
    in_blocks = clustered.select("*", F.explode("clusters").alias("cluster")).withColumn("blocks", F.get(F.lit(blocks), "cluster"))
    in_blocks = in_blocks.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.expr("explode(if(blocks = 1, array(0), filter(sequence(0, blocks - 1), b -> b <> block)))")
    shard = F.concat_ws(" ", "cluster", F.least("block", "other"), F.greatest("block", "other"))
    # a pair of one block meets in several shards and counts where the block's successor is
    dealt = in_blocks.withColumn("other", other).select(
        shard.alias("shard"), "id", "copies", "embedding", "clusters", "cluster", "block",
        (F.col("other") == (F.col("block") + 1) % F.col("blocks")).alias("home"),
    )

    def sorted_by_id(table: pa.Table) -> pa.Table:
        return table.take(np.argsort(table.column("id").to_numpy(), kind="stable"))

    def link(key: tuple, table: pa.Table) -> pa.Table:
        table = sorted_by_id(table)
        ids = table.column("id").to_numpy()
        links = pruned_links(_units(_vectors(table.column("embedding"), width))) if len(ids) > 1 else np.full((len(ids), 1), -1)
        near = pa.array([ids[x[x >= 0]] for x in links], pa.list_(pa.int64()))
        return pa.table({"shard": table.column("shard"), "id": table.column("id"), "near": near})

    def search(table: pa.Table, lists: pa.Table) -> pa.Table:
        table, lists = sorted_by_id(table), sorted_by_id(lists)
        ids, copies, block, home = (table.column(c).to_numpy() for c in ("id", "copies", "block", "home"))
        own_clusters = np.array(table.column("clusters").to_pylist()).reshape(len(ids), -1)
        here = table.column("cluster")[0].as_py()
        wide = _vectors(table.column("embedding"), width)
        units, norms = _units(wide), np.linalg.norm(wide, axis=1)
        graph = graph_of(ids, lists.column("near").combine_chunks())
        near, entries = np.zeros((len(ids), len(ids)), bool), medoids(units)
        for low in range(0, len(ids), BATCH):
            own = np.arange(low, min(len(ids), low + BATCH))
            near[own] |= in_range(graph, units, entries, own, least - 1e-5)
        near |= near.T
        np.fill_diagonal(near, False)
        links = np.zeros(len(ids), np.int64)
        for low in range(0, len(ids), BATCH):
            a, b = np.nonzero(near[low : low + BATCH])
            a += low
            exact = np.einsum("ed,ed->e", wide[a], wide[b]) / (norms[a] * norms[b]) >= least
            near[a[~exact], b[~exact]] = False
            a, b = a[exact], b[exact]
            shared = (own_clusters[a][:, :, None] == own_clusters[b][:, None, :]).any(axis=2)
            first = np.where(shared, own_clusters[a], len(pivots)).min(axis=1, initial=len(pivots)) == here
            counted = first & ((block[a] != block[b]) | home[a])
            np.add.at(links, a[counted], copies[b[counted]])
        root = smallest_linked(len(ids), *np.nonzero(near))
        some = near.any(axis=1)
        return pa.table({"id": ids[some], "links": links[some], "root": ids[root[some]]})

    def graph_of(ids: np.ndarray, near: pa.ListArray) -> Links:
        """The part of the whole graph that lies inside a shard."""
        lengths, targets = near.value_lengths().to_numpy(zero_copy_only=False), near.flatten().to_numpy()
        source = np.repeat(np.arange(len(lengths)), lengths)
        at = np.minimum(np.searchsorted(ids, targets), len(ids) - 1)
        return Links(len(ids), source[ids[at] == targets], at[ids[at] == targets])

    lists = dealt.groupBy("shard").applyInArrow(link, "shard string, id long, near array<long>")
    union = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"), F.collect_list("shard").alias("shards"))
    spread = union.select("id", "near", F.explode("shards").alias("shard"))
    return dealt.groupBy("shard").cogroup(spread.groupBy("shard")).applyInArrow(search, "id long, links long, root long")


def _recall(points: DataFrame, found: DataFrame, width: int, least: float) -> float:
    """Share of the links of AUDITED points that the search found; they are compared with all points."""
    audited = points.orderBy("proof", "print").limit(AUDITED).select("id", "embedding").toArrow()
    ids, wide = audited.column("id").to_numpy(), _vectors(audited.column("embedding"), width)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)

    def count(batches):
        for batch in batches:
            other = _vectors(batch.column(2), width)
            alike = wide @ (other / np.linalg.norm(other, axis=1, keepdims=True)).T >= least
            alike &= ids[:, None] != batch.column(0).to_numpy()
            yield pa.record_batch([pa.array(ids), pa.array(alike @ batch.column(1).to_numpy())], ["id", "links"])

    true = points.select("id", "copies", "embedding").mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("true"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    got, all_ = true.join(links, "id", "left").agg(F.sum(F.least("true", F.coalesce("links", F.lit(0)))), F.sum("true")).first()
    return got / all_ if all_ else 1.0
