"""Whitening, near-duplicate vectors and conversation repair against brute-force versions, odd rows included."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import near_vectors as nv
from panelkit.llm.characteristic import eigenvectors, lifted, polynomial_modulo, positive_roots, primes_beyond
from panelkit.llm.conversation_repair import apply_repairs, find_repairs, repair_report
from panelkit.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, n long, copies long, label string"


def vector_table(spark, rows):
    return spark.createDataFrame([(i, e, 1, 1, "x") for i, e in rows], VECTORS).repartition(3)


ODD_VECTORS = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None] * 8), (904, [0.0] * 8), (905, [float("inf")] + [1.0] * 7)]


# ---- whitening


def test_polynomial_and_its_repeated_roots():
    matrix = np.array(np.diag([7, 7, 3, 0, 0]).tolist(), object)
    turn = np.array([[1, 1, 0, 0, 0], [0, 1, 0, 0, 0], [0, 0, 1, 0, 0], [0, 0, 0, 1, 2], [0, 0, 0, 0, 1]], object)
    back = np.array([[1, -1, 0, 0, 0], [0, 1, 0, 0, 0], [0, 0, 1, 0, 0], [0, 0, 0, 1, -2], [0, 0, 0, 0, 1]], object)
    primes = primes_beyond(10**6)
    polynomial = lifted({p: polynomial_modulo(turn @ matrix @ back, p) for p in primes})
    assert polynomial == [0, 0, -147, 91, -17, 1]  # x^2 (x - 3) (x - 7)^2
    roots = positive_roots(polynomial)
    assert [(round(float(r), 12), n) for r, n in roots] == [(7.0, 2), (3.0, 1)]
    vectors = eigenvectors(matrix, roots, 3).astype(float)
    assert np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-15)
    assert np.allclose(matrix.astype(float) @ vectors, vectors * [7, 7, 3], atol=1e-12)


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.RandomState(3)
    rows = [(i, (draw.standard_normal(8) * range(1, 9)).tolist()) for i in range(200)] + ODD_VECTORS
    rows += rows[:3] + [(950, [1.5, -2.0])]  # repeated rows; a shorter vector, filled up with zeros
    got = {r.vec_id: r for r in whiten(vector_table(spark, rows), components=5).collect()}
    used = [(i, (e + [0.0] * 8)[:8]) for i, e in rows if e is not None and all(c is not None and np.isfinite(c) for c in e)]
    x = np.floor(64 * np.array([e for _, e in used])).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    strengths, axes = np.linalg.eigh(centred.T @ centred / n)
    strengths, axes = strengths[::-1][:5], axes[:, ::-1][:, :5]
    assert set(got) == {i for i, _ in used}
    mine = np.array([got[i].whitened for i, _ in used])
    other = centred @ axes / np.sqrt(strengths)
    assert np.abs(mine - other * np.sign((mine * other).sum(axis=0))).max() < 1e-8
    assert [int(got[i].deviation) for i, _ in used] == ((n * x - total) ** 2).sum(axis=1).tolist()
    one = got[0]
    assert one.n == n and one.identity_error < 1e-12
    assert np.allclose(one.explained, strengths / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_whitening_without_variance_or_rows(spark):
    table = vector_table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1e300, None])])
    assert [(r.vec_id, r.whitened, r.deviation) for r in whiten(table).orderBy("vec_id").collect()] == [(1, [], 0), (2, [], 0)]
    assert whiten(table.limit(0)).collect() == []
    huge = {r.vec_id: r for r in whiten(vector_table(spark, [(1, [1e300, 1.0]), (2, [-1e300, 2.0]), (3, [0.0, 3.0])])).collect()}
    assert len(huge) == 3 and huge[1].deviation is None  # more than 38 digits


# ---- near-duplicate vectors


@pytest.fixture
def small_shards(monkeypatch):
    """Clusters of a few vectors, so that few rows already need pivots, blocks and several shards."""
    monkeypatch.setattr(nv, "SHARD_VECTORS", 60)
    monkeypatch.setattr(nv, "CLUSTER_VECTORS", 15)


def linked_vectors(rows):
    """Brute force: number of links and smallest reachable id of each row."""
    unit = {}
    for place, (i, e) in enumerate(rows):
        if e and any(e) and all(c is not None and np.isfinite(c) for c in e):
            unit[place] = np.array((e + [0.0] * 8)[:8]) / np.linalg.norm(e)
    links = {a: [b for b in unit if b != a and unit[a] @ unit[b] >= 0.9] if a in unit else [] for a in range(len(rows))}
    group = {a: rows[a][0] for a in links}
    for _ in links:
        group = {a: min([group[a], *(group[b] for b in links[a])]) for a in links}
    return sorted((rows[a][0], len(links[a]), group[a], rows[a][0] == group[a]) for a in links)


def test_near_vector_groups(spark, small_shards):
    draw = np.random.RandomState(5)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(150)]
    rows += [(200 + i, (np.eye(8)[0] * 3 + draw.standard_normal(8) * 0.2).tolist()) for i in range(150)]  # a large group of look-alikes
    rows += [(400 + i, rows[7][1]) for i in range(40)] + [(500, [2 * c for c in rows[8][1]]), (501, [5.0])]
    rows += ODD_VECTORS + [rows[3]]
    got = nv.near_vector_groups(vector_table(spark, rows)).collect()
    want = linked_vectors(rows)
    found = sorted(tuple(r)[:4] for r in got)
    assert [r[0] for r in found] == [r[0] for r in want]
    assert all(f[1] <= w[1] for f, w in zip(found, want))  # no link below the limit
    assert sum(f[1] for f in found) >= 0.98 * sum(w[1] for w in want)
    assert sum(f[2:] == w[2:] for f, w in zip(found, want)) >= 0.98 * len(want)


def test_near_vectors_of_empty_and_useless_tables(spark):
    assert nv.near_vector_groups(vector_table(spark, ODD_VECTORS).limit(0)).collect() == []
    got = nv.near_vector_groups(vector_table(spark, [r for r in ODD_VECTORS])).collect()
    assert sorted(tuple(r)[:4] for r in got) == [(i, 0, i, True) for i, _ in ODD_VECTORS]


# ---- conversations

WHITE = " \t\n\x0b\x0c\r"


def cheapest_repair(rows):
    """Brute force: faults and the first of the cheapest repairs, by a search over whole edit texts."""
    text_key = lambda t: hashlib.md5(t.encode()).hexdigest()
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], text_key(r[2])))
    seen, faults = set(), ""
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        faults += "b" if not bare else "d" if (role, text) in seen else "o" if bare[-1] in ".!?" else "t"
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    heap, done = [(0, "", 0, "start", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("start", "assistant"):
            return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits, out
        if (at, last) in done:
            continue
        done.add((at, last))
        turn = "assistant" if last == "user" else "user"
        heapq.heappush(heap, (cost + 2, edits + "I", at, turn, (*out, (turn, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, out))
            if faults[at] in "ot":
                more = cost + (faults[at] == "t")
                heapq.heappush(heap, (more + 2, edits + "R", at + 1, turn, (*out, (turn, text))))
                if role[:1] == turn[0]:
                    heapq.heappush(heap, (more, edits + "K", at + 1, turn, (*out, (role, text))))
                if role[:1] == "s" and last == "start":
                    heapq.heappush(heap, (more, edits + "K", at + 1, "system", (*out, (role, text))))


@pytest.fixture(scope="module")
def messages(spark):
    """Chats made up for this test: random roles and faults, odd values and one long conversation."""
    draw = random.Random(11)
    rows = []
    for conv in range(120):
        for turn in range(draw.choice([1, 2, 3, 5, 8]) if conv else 900):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = draw.choice(["Yes.", "No!", "Why", "Fine, then. ", "", " \n", None, f"Answer {turn}.", f"Cut off {turn}"])
            rows.append((None if conv == 7 else conv, None if draw.random() < 0.05 else turn * draw.choice([1, 1, 1, 2]), role, text, "x"))
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5).cache()


def test_repairs_are_the_cheapest(messages):
    own = defaultdict(list)
    for r in messages.collect():
        own[r.conv_id].append((r.turn, " " if r.role is None else r.role, " " if r.text is None else r.text))
    want = {conv: cheapest_repair(rows) for conv, rows in own.items()}
    got = repair_report(messages).collect()
    assert len(got) == len(want)
    for r in got:
        *report, out = want[r.conv_id]
        lines = "\n".join(f"{role}:{text}" for role, text in out)
        assert tuple(r) == (r.conv_id, *report, hashlib.sha256(lines.encode()).hexdigest())
    repaired = defaultdict(list)
    for r in apply_repairs(messages, find_repairs(messages)).orderBy("place").collect():
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {conv: list(out) for conv, (*_, out) in want.items() if out}


def test_no_conversations(messages):
    assert repair_report(messages.filter(F.lit(False))).collect() == []
