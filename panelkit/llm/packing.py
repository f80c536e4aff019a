"""Pack tokenized documents into as few fixed-length training sequences as best fit finds."""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.ranks import stored, with_running_total

#: Where the vocabulary splits text before merging bytes: the pattern of its byte-level pre-tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in the pattern's sense, too long for its matcher.
LONG_BLANK = re.compile(r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


@lru_cache(maxsize=2)
def encoder(vocabulary: str):
    """A fast encoder for a byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    With all special tokens allowed, the ids are those of the ``tokenizers`` library: a
    special token in the text is one id. The merge order of such a vocabulary is the order
    of its ids.
    """
    import tiktoken

    with open(vocabulary, encoding="utf-8") as file:
        parsed = json.load(file)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    value = byte_characters()
    ranks = {bytes(value[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_text(encoding, text: str) -> list[int]:
    """Ids of a text. Very long white space is one word of the vocabulary's pattern and is encoded by itself,
    since the pattern can't be matched over it."""
    ids, at = [], 0
    for blank in LONG_BLANK.finditer(text):
        # the last character belongs to the word that follows, if there is one
        end = blank.end() - (blank.end() < len(text))
        ids += encoding.encode(text[at : blank.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[blank.start() : end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int, position: str | None = None) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of ``length``; the first may be shorter.

    Pieces carry the document's number in the column ``position``, if one is named.
    """
    schema = PIECES + (", position long" if position else "")
    names = schema.replace(",", "").split()[::2]
    kinds = (pa.int64(), pa.int32(), *[pa.int64()] * (len(names) - 2))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(vocabulary)
        for batch in batches:
            rows: list[list[int]] = [[] for _ in names]
            for doc_id, text, *place in zip(batch.column(0).to_pylist(), batch.column(1), *(x.to_pylist() for x in batch.columns[2:])):
                ids = np.array([*encode_text(encoding, text.as_py() or ""), end_id], dtype="<u4")
                bounds = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for piece, (low, high) in enumerate(zip(bounds, bounds[1:])):
                    for column, x in zip(rows, (doc_id, piece, low, high - low, zlib.crc32(ids[low:high]), *place)):
                        column.append(x)
            yield pa.record_batch([pa.array(x, k) for x, k in zip(rows, kinds)], names)

    places = [F.col(position).cast("long")] if position else []
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *places).mapInArrow(cut, schema)


def best_fit_runs(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Match pieces with gaps, all pieces of one length in each sweep, longest first.

    ``counts`` has the number of pieces of each length. Each sweep finds the smallest gap
    that holds the length (its successor among the sorted gaps). If there are more pieces
    than such gaps, those of the lower ranks get them and the rest go on to the next larger
    gap. When none is left, as many sequences are opened as the rest fill, and the gaps they
    make are offered to the same length again. The result lists (length,
    first rank, rank after the last, sequence of the first rank, offset): the pieces of a
    run go to consecutive sequences.
    """
    gaps: list[int] = []
    runs_of: dict[int, list[tuple[int, int]]] = {}
    sequences, out = 0, []

    def give(gap: int, first: int, n: int) -> None:
        if gap:
            if gap not in runs_of:
                insort(gaps, gap)
            runs_of.setdefault(gap, []).append((first, n))

    for size in sorted(counts, reverse=True):
        rank, count = 0, counts[size]
        while rank < count:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                gap, first, n = length, sequences, -(-(count - rank) // (length // size))
                sequences += n
            else:
                gap = gaps[at]
                first, n = runs_of[gap].pop()
                if not runs_of[gap]:
                    del runs_of[gap], gaps[at]
            take = min(n, count - rank)
            out.append((size, rank, rank + take, first, length - gap))
            give(gap - size, first, take)
            if take < n:
                give(gap, first + take, n - take)
            rank += take
    return out


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. A null text counts as empty and becomes a piece of one token. What reaches the
    driver is the number of pieces per length, at most ``length`` rows for any corpus; the
    pieces themselves are ranked and placed by joins. ``vocabulary`` must be readable on
    every executor. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, vocabulary, length, end_id))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = docs.sparkSession.createDataFrame(
        best_fit_runs(counts, length), "run_length long, low long, high long, first long, offset long"
    )
    keyed = pieces.withColumn("piece_key", F.struct("doc_id", "piece"))
    return (
        with_running_total(keyed, "length", "piece_key", F.lit(1), "rank")
        .join(
            F.broadcast(runs),  # bounded by the sequence length, not the corpus
            (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
        )
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset",
        )
    )


def pack_stream(
    docs: DataFrame, vocabulary: str, position: str, length: int = 1024, end_id: int = 2, stretch: int = 4 << 20
) -> DataFrame:
    """Pack documents into sequences that follow their order in a stream.

    Documents whose ``position`` lies in the same stretch of the stream are packed together by
    best fit, so every stretch of sequences has the stream's mix. ``sequence_id`` grows in stream
    order: the stretch's number times 2**32, plus the sequence's by its earliest piece. Columns and
    pieces are those of ``pack_documents``.
    """

    def pack(table: pa.Table) -> pa.Table:
        lengths, piece, place = (table.column(c).to_numpy() for c in ("length", "piece", "position"))
        in_stream = np.empty(len(place), np.int64)
        in_stream[np.lexsort((piece, place))] = np.arange(len(place))
        order = np.lexsort((in_stream, lengths))
        sizes, starts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        start_of = dict(zip(sizes.tolist(), starts.tolist()))
        sequence, offset = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
        for size, low, high, first, at in best_fit_runs(dict(zip(sizes.tolist(), counts.tolist())), length):
            own = order[start_of[size] + low : start_of[size] + high]
            sequence[own], offset[own] = np.arange(first, first + high - low), at
        earliest = np.full(sequence.max() + 1, len(place))
        np.minimum.at(earliest, sequence, in_stream)
        number = np.argsort(np.argsort(earliest))
        out = table.drop_columns(["position"])
        return out.append_column("sequence", pa.array(number[sequence])).append_column("offset", pa.array(offset))

    pieces = token_pieces(docs, vocabulary, length, end_id, position).withColumn("stretch", F.expr(f"position div {stretch}"))
    packed = pieces.groupBy("stretch").applyInArrow(pack, f"{PIECES}, stretch long, sequence long, offset long")
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.shiftleft("stretch", 32) + F.col("sequence")).alias("sequence_id"), "offset",
    )
