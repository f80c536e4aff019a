"""Repair the turn structure of conversations at the least cost, by dynamic programming over a grammar.

A conversation is well formed if an optional system message is followed by pairs of a user's and an
assistant's message. Messages are kept (K), given another role (R), deleted (D) or inserted empty (I).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.ranks import stored

WHITE = " \t\n\x0b\x0c\r"
CLOSING = (".", "!", "?")

#: A message's symbol is 4 x its role (0 system, 1 user, 2 assistant, 3 any other) + its fault.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: States between messages: nothing yet, after the system message, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: Empty messages that lead from one state to another.
INSERTS = {s: {s: 0} for s in STATES}
INSERTS[START] |= {USER: 1, ASSISTANT: 2}
INSERTS[SYSTEM] |= {USER: 1, ASSISTANT: 2}
INSERTS[USER] |= {ASSISTANT: 1}
INSERTS[ASSISTANT] |= {USER: 1}

#: A pair of symbols becomes a rule if it stands in the sequences at least so often.
RULE_USES = 8
#: Symbols of different sequences that share one grammar.
GRAMMAR_SYMBOLS = 100_000

Rope = str | tuple  # edits as text, or two ropes one after the other
Matrix = list[dict[int, tuple[int, Rope]]]  # by state before: state after -> cost, edits


def reads_before(a: Rope, b: Rope) -> bool:
    """Whether the text of rope ``a`` sorts before that of ``b``; parts that both share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += x[::-1] if isinstance(x, tuple) else (x,)
            right += y[::-1] if isinstance(y, tuple) else (y,)
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        left += [x[n:]] * (len(x) > n)
        right += [y[n:]] * (len(y) > n)
    return bool(right)


def text_of(rope: Rope) -> str:
    out, stack = [], [rope]
    while stack:
        x = stack.pop()
        if isinstance(x, tuple):
            stack += x[::-1]
        else:
            out.append(x)
    return "".join(out)


def _offer(row: dict[int, tuple[int, Rope]], to: int, cost: int, rope: Rope) -> None:
    best = row.get(to)
    if best is None or cost < best[0] or (cost == best[0] and reads_before(rope, best[1])):
        row[to] = cost, rope


def message_matrix(symbol: int) -> Matrix:
    """Cheapest edits for one message between any two states, insertions before it included."""
    role, fault = divmod(symbol, 4)
    matrix: Matrix = [{} for _ in STATES]
    for before in STATES:
        for at, n in INSERTS[before].items():
            row, edits = matrix[before], "I" * n
            _offer(row, at, INSERT_COST * n + DELETE_COST, edits + "D")
            if fault in (BLANK, DUPLICATE):
                continue
            turn = ASSISTANT if at == USER else USER
            cost = INSERT_COST * n + TRUNCATED_COST * (fault == TRUNCATED)
            _offer(row, turn, cost + REROLE_COST, edits + "R")
            if role == 0 and at == START:
                _offer(row, SYSTEM, cost, edits + "K")
            elif role == turn - 1:
                _offer(row, turn, cost, edits + "K")
    return matrix


def joined(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: cheapest edits for ``a``'s messages and then ``b``'s; ties go to the text that sorts first.

    Edits of equal cost between the same two states never begin one another, since each ends with
    an edit of its last message, so the least whole consists of least parts.
    """
    out: Matrix = [{} for _ in STATES]
    for before in STATES:
        for middle, (cost, rope) in a[before].items():
            for after, (more, rest) in b[middle].items():
                _offer(out[before], after, cost + more, (rope, rest))
    return out


def pair_rules(sequences: list[bytes], least: int = RULE_USES) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """Re-Pair: replace the most frequent pair of neighbours by a new symbol, until none stands there ``least`` times.

    Returns the shortened sequences and the rules; rule ``i`` is the symbol 16 + i.
    """
    text = np.concatenate([np.append(np.frombuffer(s, np.uint8).astype(np.int64), -1) for s in sequences])
    rules: list[tuple[int, int]] = []
    while True:
        pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), (text[:-1] << 32) + text[1:], -1)
        values, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(values) or counts.max() < least:
            break
        pair = values[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        run = np.cumsum(np.append(True, np.diff(at) > 1)) - 1  # overlapping places, as in three equal symbols
        at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
        text[at] = 16 + len(rules)
        text = np.delete(text, at + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    ends = np.flatnonzero(text < 0)
    return [text[low:high].tolist() for low, high in zip(np.append(0, ends[:-1] + 1), ends)], rules


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits for each sequence of message symbols; each rule is evaluated once for all of them."""
    short, rules = pair_rules(sequences)
    matrices = [message_matrix(s) for s in range(16)]
    for left, right in rules:
        matrices.append(joined(matrices[left], matrices[right]))
    out = []
    for symbols in short:
        parts = [matrices[s] for s in symbols]
        while len(parts) > 1:  # neighbours first, so that ropes stay shallow
            parts = [joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ends: dict[int, tuple[int, Rope]] = {}
        for state, (cost, rope) in (parts[0][START] if parts else {START: (0, "")}).items():
            n = 0 if state == START else INSERTS[state][ASSISTANT]
            _offer(ends, 0, cost + INSERT_COST * n, (rope, "I" * n))
        out.append((ends[0][0], text_of(ends[0][1])))
    return out


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, int, bytes]]:
    """Id, number of missing turns and symbols of each conversation in a stream of (conv_id, turn, symbol), sorted."""
    own, first, last, turns, symbols = None, None, None, 0, bytearray()
    for batch in batches:
        for conv, turn, symbol in zip(*(c.to_pylist() for c in batch.columns)):
            if symbols and conv != own:
                yield own, (last - first + 1 - turns if turns else 0), bytes(symbols)
                first, last, turns, symbols = None, None, 0, bytearray()
            own = conv
            symbols.append(symbol)
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
    if symbols:
        yield own, (last - first + 1 - turns if turns else 0), bytes(symbols)


def _illegal(symbols: bytes) -> int:
    roles = np.frombuffer(symbols, np.uint8) // 4
    pairs = roles[:-1] * 4 + roles[1:]
    return int(len(pairs) - np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]).sum())


#: Columns after conv_id of the tables made here.
REPORT = {n: pa.int64() for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string()}
REPAIRED = {"place": pa.int64(), "role": pa.string(), "text": pa.string()}
DIGEST = {"digest": pa.string()}


def _ddl(messages: DataFrame, columns: dict[str, pa.DataType]) -> str:
    kinds = {pa.int64(): "long", pa.string(): "string"}
    own = messages.schema["conv_id"].dataType.simpleString()
    return ", ".join([f"conv_id {own}", *(f"{n} {kinds[t]}" for n, t in columns.items())])


def _batch(rows: list[tuple], conv_id: pa.DataType, columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    kinds = {"conv_id": conv_id} | columns
    values = zip(*rows) if rows else [()] * len(kinds)
    return pa.record_batch([pa.array(v, t) for v, t in zip(values, kinds.values())], list(kinds))


def _in_order(messages: DataFrame, *first: str) -> DataFrame:
    """Each conversation's messages together and by turn, those without a turn first."""
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest")


def _prepared(messages: DataFrame) -> DataFrame:
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text")).withColumn(
        "digest", F.md5("text")
    )


def find_repairs(messages: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair, from rows of (conv_id, turn, role, text).

    Returns conv_id; ``gaps``, the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated``, messages by their first fault: only white space, same role and
    text as an earlier one, no closing mark at the end; ``illegal``, neighbours whose roles may not
    follow each other; ``cost``; and ``audit``, the edits in order, the first in alphabetical order
    among the cheapest. Blank and repeated messages are always deleted.

    A null role or text counts as one blank, a null conv_id as a conversation. Messages of one turn
    are taken by role and a digest of the text. Other columns are ignored; an empty table gives no rows.
    A conversation of any length takes one byte a message of a task's memory, as its audit does.
    """
    ready = _prepared(messages)
    text = F.rtrim(F.col("text"), F.lit(WHITE))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    fault = (
        F.when(F.col("last") == "", BLANK).when(F.col("repeat") > 1, DUPLICATE)
        .when(F.col("last").isin(*CLOSING), SOUND).otherwise(TRUNCATED)
    )
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marked = ready.select("conv_id", "turn", "role", "digest", F.right(text, F.lit(1)).alias("last")).withColumn("repeat", repeat)
    symbols = _in_order(marked.select("conv_id", "turn", "role", "digest", (role * 4 + fault).cast("int").alias("symbol")))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        waiting: list[tuple[object, int, bytes]] = []
        size = 0
        for conversation in _conversations(chain([first], batches)):
            waiting.append(conversation)
            size += len(conversation[2])
            if size >= GRAMMAR_SYMBOLS:
                yield _batch(report(waiting), first.column(0).type, REPORT)
                waiting, size = [], 0
        yield _batch(report(waiting), first.column(0).type, REPORT)

    def report(conversations: list[tuple[object, int, bytes]]) -> list[tuple]:
        different = list({symbols for _, _, symbols in conversations})
        solved = dict(zip(different, cheapest_edits(different))) if different else {}
        rows = []
        for conv, gaps, symbols in conversations:
            faults = np.bincount(np.frombuffer(symbols, np.uint8) % 4, minlength=4).tolist()
            rows.append((conv, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], _illegal(symbols), *solved[symbols]))
        return rows

    return symbols.select("conv_id", "turn", "symbol").mapInArrow(solve, _ddl(messages, REPORT))


def apply_repairs(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place from 0, role and text.

    ``repairs`` holds the audits that ``find_repairs`` returned for the same messages. A
    conversation's messages stand together and in order. Each is edited as it streams by, so a very
    long conversation needs no more memory than its audit.
    """
    ready = _prepared(messages).withColumn("kind", F.lit(1))
    audits = repairs.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("kind"))
    stream = _in_order(ready.unionByName(audits, allowMissingColumns=True), "kind").select("conv_id", "kind", "role", "text")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, audit, at, place, lead = None, "", 0, 0, 0
        rows: list[tuple[object, int, str, str]] = []

        def put(role: str | None, text: str) -> None:
            nonlocal place
            rows.append((own, place, role or ("assistant" if (place - lead) % 2 else "user"), text))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put(None, "")
                at += 1

        for batch in batches:
            for conv, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    insert()
                    own, audit, at, place, lead = conv, text, 0, 0, 0
                    continue
                insert()
                if audit[at] == "K":
                    lead += place == 0 and role[0] == "s"
                    put(role, text)
                elif audit[at] == "R":
                    put(None, text)
                at += 1
            yield _batch(rows, batch.column(0).type, REPAIRED)
            rows.clear()
        insert()
        if rows:
            yield _batch(rows, batch.column(0).type, REPAIRED)

    return stream.mapInArrow(edit, _ddl(messages, REPAIRED))


def transcript_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as lines of ``role:text``: conv_id and digest, in lowercase hex.

    ``messages`` are those of ``apply_repairs``, with each conversation together and in order.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, running = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    done += [(own, running.hexdigest())] if running else []
                    own, running = conv, hashlib.sha256()
                running.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield _batch(done, batch.column(0).type, DIGEST)
        if running:
            yield _batch([(own, running.hexdigest())], batch.column(0).type, DIGEST)

    return messages.select("conv_id", "place", "role", "text").mapInArrow(digest, _ddl(messages, DIGEST))


def repair_report(messages: DataFrame) -> DataFrame:
    """``find_repairs`` with ``repaired_sha256``, the digest of each repaired conversation."""
    repairs = stored(find_repairs(messages))
    digests = transcript_digests(apply_repairs(messages, repairs)).withColumnRenamed("conv_id", "own")
    empty = hashlib.sha256().hexdigest()
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("own")), "left").select(
        *repairs.columns, F.coalesce("digest", F.lit(empty)).alias("repaired_sha256")
    )
