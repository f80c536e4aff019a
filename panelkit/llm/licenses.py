"""Find licence notices: base phrases, and an exact set-similarity join with notice templates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import small_batches, word_bytes, words_of

#: Words are runs of digits, a-z (after lowering A-Z) and all characters beyond ASCII.
LETTERS = word_bytes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences by which works are usually put under a licence, and the labels of the licences.
NOTICES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or any later version": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache-2",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
#: Text blocks have twice so many words and overlap by half, so a notice up to this long lies in one whole.
#: A longer notice is looked for in blocks of twice its own length.
BLOCK_WORDS = 64

FOUND = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, notices array<struct<label: string, first_word: long, containment: double>>"
)


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), LETTERS, lower=True).hash


def token_counts(docs: DataFrame, tokens: np.ndarray) -> dict[int, int]:
    """How often each of the given word hashes occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(tokens), np.int64)
        for batch in small_batches(batches, 0):
            h = words_of(batch.column(0), LETTERS, lower=True).hash
            at = np.minimum(np.searchsorted(tokens, h), len(tokens) - 1)
            total += np.bincount(at[tokens[at] == h], minlength=len(tokens))
        yield pa.record_batch([pa.array(range(len(tokens)), pa.int32()), pa.array(total)], ["token", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "token int, n long")
    return {r["token"]: r["n"] for r in counted.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def find_licenses(docs: DataFrame, threshold: float = 0.9, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Label every document with the licences it names or grants.

    Base labels come from phrases whose words stand consecutively: ``n_base`` places, of which
    ``first_word`` and ``last_word`` are the smallest and largest start. Further labels come from
    text blocks that hold at least ``threshold`` of a notice's distinct words. Notice words are
    ordered by their frequency in the whole corpus, and only blocks with one of the first few,
    rare ones are compared: a block without any of them can't reach the threshold, nor can one
    with too few words after the first match, in that order, in the block or the notice. Of notices
    so alike that the words of one almost make the other, such as GPL and LGPL, a block counts for the
    one whose own words it holds. ``score`` is the largest share of a notice found, 1 where a base
    phrase stands. ``notices`` lists the matches.
    Null texts have no words and no labels. An empty table gives no rows.
    """
    sets = [np.unique(_hashes(t)) for t in notices]
    steps = [max(BLOCK_WORDS, len(_hashes(t))) for t in notices]
    tokens = np.unique(np.concatenate(sets))
    often = token_counts(docs, tokens)
    need = [int(np.ceil(threshold * len(s) - 1e-9)) for s in sets]
    order = [sorted(np.searchsorted(tokens, s).tolist(), key=lambda t: (often.get(t, 0), t)) for s in sets]
    starters: dict[int, list[tuple[int, int]]] = {}
    for i, own in enumerate(order):
        for place, token in enumerate(own[: len(own) - need[i] + 1]):
            starters.setdefault(token, []).append((i, place))
    rare = np.array(sorted(starters), np.int64)
    names, members = list(notices.values()), [frozenset(x) for x in order]
    rank = {t: k for k, t in enumerate(sorted(range(len(tokens)), key=lambda t: (often.get(t, 0), t)))}
    phrases = [(_hashes(p), label) for p, label in PHRASES.items()]

    def beaten(i: int, found: dict[int, int], held: set[int]) -> bool:
        """Whether the block rather holds another notice of words that are almost those of notice ``i``."""

        def own_share(a: int, b: int) -> float:
            own = members[a] - members[b]
            return len(own & held) / len(own) if own else 1.0

        return any(
            names[j] != names[i]
            and len(members[i] & members[j]) >= min(need[i], need[j])
            and (own_share(j, i), found[j]) > (own_share(i, j), found[i])
            for j in found
        )

    def matches(token: np.ndarray, low: int, high: int, triggers: np.ndarray) -> dict[tuple[str, int], float]:
        """Notices in the blocks of the document with words low:high that hold a rare notice word."""
        found: dict[tuple[str, int], float] = {}
        blocks = {(step, b) for step in set(steps) for t in triggers for b in ((t - low) // step, (t - low) // step - 1) if b >= 0}
        for step, b in sorted(blocks):
            first = low + b * step
            block = token[first : min(high, first + 2 * step)]
            held = set(block[block >= 0].tolist())
            met: dict[int, int] = {}  # candidates and the words that can still match from their first common one on
            for k, t in enumerate(sorted(held, key=rank.__getitem__)):
                for i, place in starters.get(t, ()):
                    if steps[i] == step:
                        met.setdefault(i, min(len(order[i]) - place, len(held) - k))
            shares = {i: len(members[i] & held) for i, most in met.items() if most >= need[i]}
            shares = {i: share for i, share in shares.items() if share >= need[i]}
            for i, share in shares.items():
                if not beaten(i, shares, held):
                    start = first + int(np.flatnonzero(np.isin(block, order[i]))[0]) - low
                    key = (names[i], start)
                    found[key] = max(found.get(key, 0.0), share / len(order[i]))
        return found

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            words = words_of(batch.column(1), LETTERS, lower=True)
            at = np.minimum(np.searchsorted(tokens, words.hash), len(tokens) - 1)
            token = np.where(tokens[at] == words.hash, at, -1)
            triggers = np.flatnonzero(np.isin(token, rare))
            cuts = np.searchsorted(triggers, words.first)
            base: dict[int, list[tuple[int, str]]] = {}
            for phrase, name in phrases:
                starts = np.flatnonzero(words.hash[: max(0, len(words.hash) - len(phrase) + 1)] == phrase[0])
                for k in range(1, len(phrase)):
                    starts = starts[words.hash[starts + k] == phrase[k]]
                owner = np.searchsorted(words.first, starts, "right") - 1
                inside = starts + len(phrase) <= words.first[owner + 1]
                for s, o in zip(starts[inside].tolist(), owner[inside].tolist()):
                    base.setdefault(o, []).append((s - int(words.first[o]), name))
            rows = []
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                low, high = int(words.first[i]), int(words.first[i + 1])
                places = base.get(i, [])
                own = matches(token, low, high, triggers[cuts[i] : cuts[i + 1]]) if cuts[i] < cuts[i + 1] else {}
                base_labels = {name for _, name in places}
                starts = [s for s, _ in places]
                rows.append({
                    "doc_id": doc_id, "n_words": high - low, "n_base": len(places),
                    "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted(base_labels)),
                    "labels": ",".join(sorted(base_labels | {name for name, _ in own})),
                    "score": 1.0 if places else max(own.values(), default=0.0),
                    "notices": [{"label": n, "first_word": s, "containment": c} for (n, s), c in sorted(own.items())],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    notice = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("containment", pa.float64())])
    text, number = pa.string(), pa.int64()
    arrow_schema = pa.schema([
        ("doc_id", number), ("n_words", number), ("n_base", number), ("first_word", number), ("last_word", number),
        ("base_labels", text), ("labels", text), ("score", pa.float64()), ("notices", pa.list_(notice)),
    ])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(label, FOUND)
