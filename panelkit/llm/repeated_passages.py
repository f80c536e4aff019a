"""Remove passages that stand in the corpus more than once, found through fixed-block anchors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.words import Words, text_bytes, words_of

#: Text that one task works on at a time, and text whose window hashes meet in one bucket.
CHUNK_BYTES, BUCKET_BYTES = 8 << 20, 24 << 20
PROBES = "bucket int, chunk long, probes binary, anchors binary"
FOUND = "chunk long, found binary"


def _bucket_edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range of high halves begins among sorted hashes."""
    edges = -((-np.arange(buckets + 1, dtype=np.int64) << 32) // buckets)
    return np.searchsorted((hashes >> np.uint64(32)).astype(np.int64), edges)


def _twice_at_most(hashes: np.ndarray) -> np.ndarray:
    """Sorted values, each once or, if it is there more often, twice."""
    hashes = np.sort(hashes)
    keep = np.ones(len(hashes), bool)
    keep[2:] = hashes[2:] != hashes[:-2]
    return hashes[keep]


def _repeated(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def _is_in(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def _anchors(words: Words, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling windows of ``block`` words (starts, hashes) and which of them begin a block of their text."""
    at, hashes = words.windows(block)
    begins = np.repeat(words.first[:-1], words.counts)[at]
    return at, hashes, (at - begins) % block == 0


def _blob(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def _texts(table: pa.Table) -> pa.Array:
    column = table.column("text").combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _without(texts: pa.Array, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the white space after them.

    Texts that lose nothing are passed on; the others are cut one by one, so no array over all bytes is needed.
    """
    sums = np.concatenate([[0], np.cumsum(removed)])
    changed = np.diff(sums[words.first]) > 0
    data, offsets = text_bytes(texts)
    cut = []
    for i in np.flatnonzero(changed):
        low, high = words.first[i], words.first[i + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], removed[low:high].view(np.int8), [0]])))
        starts = np.append(words.start[low:high], offsets[i + 1])  # a removed run ends where the next word begins
        bounds = [offsets[i], *starts[edges], offsets[i + 1]]
        cut.append(b"".join(data[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2])).decode())
    return pc.replace_with_mask(texts, pa.array(changed), pa.array(cut, texts.type)).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts anywhere else in the corpus.

    Non-overlapping blocks of half a window are the anchors: any repeated window holds a
    whole block of its own text, which then recurs in the corpus. All rolling windows of
    block length probe the anchors, by 32 bits of their hash within a bucket. Around anchors
    that were found elsewhere, full windows are compared by 64-bit hashes, which extends each
    hit to the whole repeated passage. All texts are judged as given, not after removals.

    Returns the columns of ``docs`` with the cut text, and n_words and n_removed, which
    replace columns of those names. Null texts stay null and have no words. Repeated rows
    are copies of each other like any others. A passage adds at most two entries per chunk
    of text to its bucket, however often it occurs.
    """
    block = (window + 1) // 2
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    chunks, buckets = total // CHUNK_BYTES + 1, total // BUCKET_BYTES + 1
    dealt = docs.drop("n_words", "n_removed").withColumn("__chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    by_chunk = lambda: dealt.groupBy("__chunk")

    def slices(key: int, probes: np.ndarray, anchors: np.ndarray, kind: type) -> pa.Table:
        at, also = _bucket_edges(probes, buckets), _bucket_edges(anchors, buckets)
        filled = [b for b in range(buckets) if at[b] < at[b + 1]]
        return pa.table({
            "bucket": pa.array(filled, pa.int32()),
            "chunk": pa.array([key] * len(filled), pa.int64()),
            "probes": pa.array([probes[at[b] : at[b + 1]].astype(kind).tobytes() for b in filled], pa.binary()),
            "anchors": pa.array([anchors[also[b] : also[b + 1]].tobytes() for b in filled], pa.binary()),
        })

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        _, hashes, aligned = _anchors(words_of(_texts(table)), block)
        return slices(key[0].as_py(), _twice_at_most(hashes), np.unique(hashes[aligned]), np.uint32)

    def recurring_anchors(table: pa.Table) -> pa.Table:
        twice = _repeated(_blob(table.column("probes"), np.uint32))
        return answers(table, lambda x: _is_in(x.astype(np.uint32), twice), "anchors")

    def recurring_windows(table: pa.Table) -> pa.Table:
        twice = _repeated(_blob(table.column("probes"), np.uint64))
        return answers(table, lambda x: _is_in(x, twice), "probes")

    def answers(table: pa.Table, test, column: str) -> pa.Table:
        chunk, found = [], []
        for key, blob in zip(table.column("chunk").to_pylist(), table.column(column)):
            values = np.unique(np.frombuffer(blob.as_py(), np.uint64))
            hits = values[test(values)]
            if len(hits):
                chunk.append(key)
                found.append(hits.tobytes())
        return pa.table({"chunk": pa.array(chunk, pa.int64()), "found": pa.array(found, pa.binary())})

    def extend(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        words = words_of(_texts(table))
        at, hashes, aligned = _anchors(words, block)
        anchored = at[aligned & _is_in(hashes, np.unique(_blob(hits.column("found"), np.uint64)))]
        marks = np.zeros(len(words.start) + 1, np.int64)
        marks[anchored + 1] = 1
        before = np.cumsum(marks)  # anchors that begin before each word
        starts, windows = words.windows(window)
        held = before[starts + window - block + 1] > before[starts]
        return slices(key[0].as_py(), _twice_at_most(windows[held]), np.zeros(0, np.uint64), np.uint64)

    def cut(key: tuple, table: pa.Table, repeats: pa.Table) -> pa.Table:
        texts = _texts(table)
        words = words_of(texts)
        starts, windows = words.windows(window)
        starts = starts[_is_in(windows, np.unique(_blob(repeats.column("found"), np.uint64)))]
        edge = np.zeros(len(words.start) + 1, np.int64)
        edge[starts] += 1
        edge[starts + window] -= 1
        covered = np.cumsum(edge[:-1]) > 0
        sums = np.concatenate([[0], np.cumsum(covered)])
        out = table.drop_columns(["__chunk"])
        out = out.set_column(out.schema.get_field_index("text"), "text", _without(texts, words, covered))
        return out.append_column("n_words", pa.array(words.counts.astype(np.int64))).append_column(
            "n_removed", pa.array(np.diff(sums[words.first]).astype(np.int64))
        )

    schema = T.StructType([*dealt.drop("__chunk").schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    found = by_chunk().applyInArrow(probe, PROBES).groupBy("bucket").applyInArrow(recurring_anchors, FOUND)
    windows = by_chunk().cogroup(found.groupBy("chunk")).applyInArrow(extend, PROBES)
    repeats = windows.groupBy("bucket").applyInArrow(recurring_windows, FOUND)
    return by_chunk().cogroup(repeats.groupBy("chunk")).applyInArrow(cut, schema)
