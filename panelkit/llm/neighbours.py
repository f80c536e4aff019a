"""Approximate nearest neighbours: a robust-pruned directed graph per shard, searched by beam."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.ranks import stored

DEGREE, BEAM, SLACK = 32, 96, 1.3
SHARD_VECTORS, QUERY_BLOCK, BATCH = 8000, 2000, 256

INDEX = "shard int, members binary, vectors binary, graph binary"
NEAREST = "query_id long, vec_id long, score double"


def beam_search(graph: np.ndarray, points: np.ndarray, targets: np.ndarray, size: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search for all targets at once among the first ``size`` points: ids and squared distances, nearest first.

    Every round expands each target's nearest point that hasn't been, and keeps the best ``beam``.
    """
    m = len(targets)
    rows = np.arange(m)[:, None]
    entries = np.unique(np.linspace(0, size - 1, min(size, 8)).astype(np.int64))
    ids = np.full((m, beam), -1)
    far = np.full((m, beam), np.inf, np.float32)
    ids[:, : len(entries)] = entries
    far[:, : len(entries)] = 2 - 2 * targets @ points[entries].T
    done = np.zeros((m, beam), bool)
    seen = np.zeros((m, size), bool)
    seen[:, entries] = True
    while True:
        open_ = np.where(done, np.inf, far)
        pick = open_.argmin(axis=1)
        active = np.isfinite(open_[rows[:, 0], pick])
        if not active.any():
            break
        done[rows[:, 0], pick] = True
        near = np.where(active[:, None], graph[ids[rows[:, 0], pick]], -1)
        fresh = (near >= 0) & ~seen[rows, near]
        seen[np.broadcast_to(rows, near.shape)[fresh], near[fresh]] = True
        gap = np.where(fresh, 2 - 2 * np.einsum("md,mrd->mr", targets, points[near]), np.inf).astype(np.float32)
        far, ids, done = np.hstack([far, gap]), np.hstack([ids, near]), np.hstack([done, ~fresh])
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        far, ids, done = far[rows, best], ids[rows, best], done[rows, best]
    order = np.argsort(far, axis=1, kind="stable")
    return np.where(np.isfinite(far), ids, -1)[rows, order], far[rows, order]


def robust_prune(points: np.ndarray, own: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each point, up to DEGREE of its candidates: nearest first, none much nearer to a chosen one than to the point."""
    gap = 2 - 2 * np.einsum("md,mkd->mk", points[own], points[ids])
    gap = np.where((ids < 0) | (ids == own[:, None]), np.inf, gap)
    order = np.argsort(gap, axis=1, kind="stable")
    ids, gap = np.take_along_axis(ids, order, 1), np.take_along_axis(gap, order, 1)
    among = 2 - 2 * np.matmul(points[ids], points[ids].transpose(0, 2, 1))
    alive, out, filled = np.isfinite(gap), np.full((len(own), DEGREE), -1, np.int32), np.zeros(len(own), np.int64)
    for k in range(ids.shape[1]):
        chosen = np.flatnonzero(alive[:, k] & (filled < DEGREE))
        out[chosen, filled[chosen]] = ids[chosen, k]
        filled[chosen] += 1
        alive[chosen] &= SLACK * among[chosen, k] > gap[chosen]
    return out


def build_graph(points: np.ndarray) -> np.ndarray:
    """Directed graph over unit vectors; batches of points are linked by searching the graph so far."""
    n = len(points)
    graph = np.full((n, DEGREE), -1, np.int32)
    first = min(n, BATCH)
    graph[:first] = robust_prune(points, np.arange(first), np.tile(np.arange(first), (first, 1)))
    for low in range(first, n, BATCH):
        new = np.arange(low, min(n, low + BATCH))
        ids, _ = beam_search(graph, points, points[new], low, BEAM)
        near_new = np.argsort(-(points[new] @ points[new].T), axis=1)[:, : DEGREE // 2]
        graph[new] = robust_prune(points, new, np.hstack([ids, new[near_new]]))
        _link_back(graph, points, new)
    return graph


def _link_back(graph: np.ndarray, points: np.ndarray, new: np.ndarray) -> None:
    """Offer each new point to the points it links to; these prune again."""
    source, target = np.repeat(new, DEGREE), graph[new].ravel().astype(np.int64)
    source, target = source[target >= 0], target[target >= 0]
    gap = -np.einsum("ed,ed->e", points[source], points[target])
    order = np.lexsort((gap, target))
    source, target = source[order], target[order]
    own, begins = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(begins, np.diff(np.append(begins, len(target))))
    offered = np.full((len(own), min(DEGREE, place.max(initial=0) + 1)), -1)
    kept = place < offered.shape[1]
    offered[np.searchsorted(own, target[kept]), place[kept]] = source[kept]
    known = graph[own]
    offered = np.where((offered[:, :, None] == known[:, None, :]).any(axis=2), -1, offered)
    for low in range(0, len(own), BATCH):
        part = slice(low, low + BATCH)
        graph[own[part]] = robust_prune(points, own[part], np.hstack([known[part], offered[part]]))


def _units(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` by cosine for every row of ``queries``, both (vec_id, embedding).

    Returns query_id, rank, vec_id and score, the cosine in double precision on the original
    vectors; ties go to the smaller vec_id and a query never finds its own row. Equal vectors
    are one point of the graph that carries its k + 1 smallest ids, all that an answer can
    need. The points are dealt into shards of bounded size, each with a graph of its own, and
    blocks of queries search every shard. Vectors that are null, all zero or hold null or
    non-finite components take no part; all others must have one length. Empty tables give no rows.
    """
    usable = F.expr("""embedding is not null and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    ranked = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = stored(
        vectors.filter(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .withColumn("place", ranked).filter(F.col("place") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list(F.col("vec_id").cast("long"))).alias("ids"))
    )
    asked = stored(queries.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")))
    shards = math.ceil(points.count() / SHARD_VECTORS) or 1
    blocks = math.ceil(asked.count() / QUERY_BLOCK) or 1

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.array(column.to_pylist(), np.float64)

    def build(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("ids").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: ids[i])  # the same graph in every run
        wide = matrix(table.column("embedding"))[order]
        members = np.full((len(ids), k + 1), -1, np.int64)
        held = np.zeros((len(ids), k + 1), bool)
        for row, i in enumerate(order):
            members[row, : len(ids[i])] = ids[i]
            held[row, : len(ids[i])] = True
        return pa.table({
            "shard": pa.array([key[0].as_py()], pa.int32()),
            "members": [np.hstack([members, held]).tobytes()],
            "vectors": [wide.tobytes()],
            "graph": [build_graph(_units(wide)).tobytes()],
        })

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(index) and len(asked):
            graph = np.frombuffer(index.column("graph")[0].as_py(), np.int32).reshape(-1, DEGREE)
            wide = np.frombuffer(index.column("vectors")[0].as_py()).reshape(len(graph), -1)
            both = np.frombuffer(index.column("members")[0].as_py(), np.int64).reshape(len(graph), -1)
            members, held = both[:, : k + 1], both[:, k + 1 :].astype(bool)
            units, norms = _units(wide), np.linalg.norm(wide, axis=1)
            ids, targets = asked.column("vec_id").to_pylist(), matrix(asked.column("embedding"))
            for low in range(0, len(ids), BATCH):
                part = targets[low : low + BATCH]
                near, _ = beam_search(graph, units, _units(part), len(graph), BEAM)
                for own, target, found in zip(ids[low : low + BATCH], part, near[:, : 4 * k]):
                    found = found[found >= 0]
                    score = wide[found] @ target / (norms[found] * np.linalg.norm(target))
                    hits = [(-s, int(i)) for s, f in zip(score.tolist(), found) for i in members[f][held[f]] if i != own]
                    out += [(own, i, -s) for s, i in sorted(hits)[:k]]
        columns = list(zip(*out)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"])

    index = stored(
        points.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(build, INDEX)
    )
    spread = lambda df, name, n: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    in_blocks = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    found = (
        spread(index, "block", blocks)
        .groupBy("shard", "block")
        .cogroup(spread(in_blocks, "shard", shards).groupBy("shard", "block"))
        .applyInArrow(search, NEAREST)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
