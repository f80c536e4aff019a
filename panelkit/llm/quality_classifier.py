"""Quality classifier by co-training: the text and the metadata of documents teach each other."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import Words, mix, openings, small_batches, text_bytes, word_bytes, words_of

TEXT_FEATURES, META_FEATURES = 1 << 16, 1 << 12
#: The first text features: three shares in 20 steps each, then the number of cues, from 0 to 4 or more.
SHAPE_FEATURES, CUE_STEPS = 60, 5
_SYMBOLS = word_bytes(bytes(c for c in range(128) if chr(c) not in "#*$%&|<>!"))
_CAPITALS = word_bytes(bytes(c for c in range(256) if not 65 <= c <= 90))


@dataclass
class Examples:
    """Sparse rows: row i has the features ids[bounds[i]:bounds[i + 1]] with the values beside them."""

    ids: np.ndarray
    bounds: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.ids] * self.values)])
        return np.diff(sums[self.bounds]) + bias

    def take(self, rows: np.ndarray) -> Examples:
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - self.bounds[rows], sizes)
        return Examples(self.ids[at], bounds, self.values[at])


def _text_values(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shape and cues count whole however long the text is; its words share one unit of length."""
    values = np.repeat(1 / np.sqrt(np.maximum(np.diff(bounds), 1)), np.diff(bounds))
    values[ids < SHAPE_FEATURES + CUE_STEPS] = 1.0
    return values.astype(np.float32)


def _cue_counts(words: Words, cues: np.ndarray) -> np.ndarray:
    """How many different cues each text holds."""
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    hits = []
    for opening in openings(words):
        at = np.flatnonzero(np.isin(opening, cues))
        hits.append(np.stack([row[at].astype(np.uint64), opening[at]]))
    return np.bincount(np.unique(np.concatenate(hits, axis=1), axis=1)[0].astype(np.int64), minlength=len(words.counts))


def text_examples(texts: pa.Array, cues: np.ndarray) -> Examples:
    """Hashed distinct words of each text, its number of cues, and its shares of symbols, capitals and distinct words in steps."""
    data, offsets = text_bytes(texts)
    words = words_of(texts, lower=True)
    share = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets]) / np.maximum(np.diff(offsets), 1)
    own_words = [np.unique(words.hash[a:b]) for a, b in zip(words.first, words.first[1:])]
    counts = np.array([len(x) for x in own_words], np.int64)
    distinct = counts / np.maximum(words.counts, 1)
    steps = [20 * k + np.minimum(20 * x, 19).astype(np.int64) for k, x in enumerate((share(_SYMBOLS) * 2, share(_CAPITALS), distinct))]
    steps.append(cue_feature(_cue_counts(words, cues)))
    bounds = np.concatenate([[0], np.cumsum(counts + len(steps))])
    ids = np.empty(bounds[-1], np.int64)
    own = np.ones(len(ids), bool)
    for k, step in enumerate(steps):
        at = bounds[1:] - len(steps) + k  # the cues come last
        ids[at], own[at] = step, False
    hashes = np.concatenate([np.zeros(0, np.uint64), *own_words])
    first = SHAPE_FEATURES + CUE_STEPS
    ids[own] = first + (hashes % np.uint64(TEXT_FEATURES - first)).astype(np.int64)
    return Examples(ids, bounds, _text_values(ids, bounds))


def cue_feature(counts: np.ndarray) -> np.ndarray:
    return SHAPE_FEATURES + np.minimum(counts, CUE_STEPS - 1)


def find_cues(found: list[np.ndarray], target: np.ndarray, support: int = 6, purity: float = 0.9) -> np.ndarray:
    """Word openings that mark bad documents, so that one insult tells in a text of any length and in any inflection.

    ``found`` holds the distinct openings of each text. A cue occurs in ``support`` bad texts or
    more, which are at least ``purity`` of all texts that have it. Near copies would make cues of
    all their words, so one text counts of those that share their smallest hash among the rarer
    openings, and none that has half of its openings in common with the one text that had them last.
    """
    names, texts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    places = [np.searchsorted(names, x).astype(np.int32) for x in found]
    last = np.full(len(names), -1, np.int32)
    sketch, copied = np.zeros(len(found), np.uint64), np.zeros(len(found), bool)
    for i, (own, place) in enumerate(zip(found, places)):  # text by text, so that no step holds all openings again
        rare = own[texts[place] <= max(2, len(found) // 50)]
        sketch[i] = mix(rare).min() if len(rare) else mix(own).sum(dtype=np.uint64)
        before = last[place]
        shared = np.unique(before[before >= 0], return_counts=True)[1]
        copied[i] = 2 * shared.max(initial=0) >= len(own)
        last[place] = i
    first = np.unique(sketch, return_index=True)[1]
    having, bad = np.zeros(len(names), np.int32), np.zeros(len(names), np.int32)
    for i in first[~copied[first]]:
        having[places[i]] += 1
        bad[places[i]] += target[i] == 0
    return names[(bad >= support) & (bad >= purity * having)]


def metadata_features() -> F.Column:
    """Source, language, size and number of lines of a document, alone and in pairs, as feature ids."""
    text = F.coalesce("text", F.lit(""))
    size = F.floor(F.log2(F.length(text) + 1))
    lines = F.floor(F.log2(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + F.lit(1)) * 2)
    facts = {"source": F.col("source"), "lang": F.col("lang"), "size": size, "lines": lines}
    named = {k: F.concat(F.lit(f"{k}="), F.coalesce(v.cast("string"), F.lit("?"))) for k, v in facts.items()}
    pairs = [F.concat(named["size"], named["lines"]), F.concat(named["lang"], named["size"])]
    return F.transform(F.array(*named.values(), *pairs), lambda x: F.pmod(F.xxhash64(x), F.lit(META_FEATURES)).cast("int"))


def _metadata_examples(column: pa.Array) -> Examples:
    lists = column.to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    return Examples(np.array([i for x in lists for i in x], np.int64), bounds, np.full(bounds[-1], 0.5))


def _arrays(column: pa.ChunkedArray, kind: type, order: np.ndarray) -> list[np.ndarray]:
    """The values of a binary column in the given order, as arrays over its own memory."""
    found = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return [found[i] for i in order]


def fit_logistic(examples: Examples, target: np.ndarray, size: int, steps: int = 80, penalty: float = 1e-6) -> tuple[np.ndarray, float]:
    """Logistic regression with both classes weighted alike, by gradient steps of adaptive size.

    The steps of features that few rows have start small, so that the many rare words don't learn the rows by heart.
    """
    balance = np.where(target > 0, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    sizes = np.diff(examples.bounds)
    weights, bias, speed = np.zeros(size), 0.0, np.full(size + 1, 1e-4)
    for _ in range(steps):
        error = (target - 1 / (1 + np.exp(-np.clip(examples.scores(weights, bias), -30, 30)))) * balance
        slope = np.bincount(examples.ids, np.repeat(error, sizes) * examples.values, size) - penalty * weights
        speed[:-1] += slope**2
        speed[-1] += error.sum() ** 2
        weights += 2.0 * slope / np.sqrt(speed[:-1])
        bias += 2.0 * error.sum() / np.sqrt(speed[-1])
    return weights, bias


def calibrate(scores: np.ndarray, target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of the columns of ``scores``, and a constant, that turn them into log odds."""
    spread = scores.std(axis=0) + 1e-9
    x = np.column_stack([scores / spread, np.ones(len(scores))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (target - p) / len(x) - 1e-3 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-3 * np.eye(len(w)), slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w / np.append(spread, 1)


View = tuple[np.ndarray, float]  # weights and a constant
#: From both views' models, and the scores from which each is sure of bad and good documents, to what each view is taught.
Lessons = Callable[[list[View], list[list[float]]], list[tuple[np.ndarray, np.ndarray, int, int]]]


@dataclass
class QualityModel:
    text: View
    metadata: View
    combine: np.ndarray

    def score(self, text: Examples, metadata: Examples) -> np.ndarray:
        """Chance that each document is good."""
        views = np.column_stack([text.scores(*self.text), metadata.scores(*self.metadata), np.ones(len(text.bounds) - 1)])
        return 1 / (1 + np.exp(-np.clip(views @ self.combine, -30, 30)))


def sure_from(scores: np.ndarray, target: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the rows have target 1; infinite if there is none."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(target[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right[19:] >= precision)
    return scores[order][enough[-1] + 19] if len(enough) else np.inf


def held_and_taught(target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every fourth labelled row is held back; the others teach."""
    labelled = np.flatnonzero(target >= 0)
    return labelled[::4], np.setdiff1d(labelled, labelled[::4])


def taught_weights(good: np.ndarray, bad: np.ndarray, n_good: int, n_bad: int) -> np.ndarray:
    """Log odds of each feature from the documents that have it among those another view calls good and bad."""
    least = 5 / max(1, min(n_good, n_bad))  # a feature that few documents have says little
    return np.log((good / max(1, n_good) + least) / (bad / max(1, n_bad) + least))


def co_train(text: Examples, metadata: Examples, target: np.ndarray, lessons: Lessons, rounds: int = 2, precision: float = 0.98) -> QualityModel:
    """Fit both views on labelled rows (target 0 or 1) and let them teach each other on all documents.

    In every round each view labels the documents that it is sure of: its scores reach the wanted
    ``precision`` on held-back rows, a quarter of the labelled ones. ``lessons`` counts the features
    of those documents for the other view, which weighs them against what the labelled rows taught it.
    The held-back rows also calibrate the views and their sum in the end.
    """
    held, taught = held_and_taught(target)
    views, sizes = (text, metadata), (TEXT_FEATURES, META_FEATURES)
    first = models = [fit_logistic(v.take(taught), target[taught], n) for v, n in zip(views, sizes)]
    tried = [v.take(held) for v in views]
    for _ in range(rounds):
        scores = [v.scores(*m) for v, m in zip(tried, models)]
        sure = [[sure_from(s if label else -s, (target[held] == label).astype(float), precision) for label in (0, 1)] for s in scores]
        models = []
        for view, (weights, bias), (bad, good, n_bad, n_good) in zip(tried, first, lessons(models or first, sure)):
            learnt = taught_weights(good, bad, n_good, n_bad) if n_good and n_bad else np.zeros(len(good))
            both = np.column_stack([view.scores(weights, bias), view.scores(learnt, 0.0)])
            own, other, constant = calibrate(both, target[held])
            models.append((own * weights + other * learnt, own * bias + constant))
    return QualityModel(*models, calibrate(np.column_stack([v.scores(*m) for v, m in zip(tried, models)]), target[held]))


def count_lessons(docs: DataFrame, cues: np.ndarray, models: list[View], sure: list[list[float]]) -> list[tuple[np.ndarray, np.ndarray, int, int]]:
    """For each view: how many documents that the other view is sure are bad, and good, have each feature, and their numbers.

    All documents are scored and counted where they lie; only sums per feature leave a task.
    """
    sizes = (TEXT_FEATURES, META_FEATURES)
    starts = np.cumsum([0, *(size + 1 for size in sizes for _ in range(2))])  # a view's bad and good counts, each with a total

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(starts[-1], np.int64)
        for batch in small_batches(batches, 0):
            views = text_examples(batch.column(0), cues), _metadata_examples(batch.column(1))
            for pupil, teacher in ((0, 1), (1, 0)):
                score = views[teacher].scores(*models[teacher])
                for label in (0, 1):
                    rows = np.flatnonzero((score if label else -score) >= sure[teacher][label])
                    start, end = starts[2 * pupil + label], starts[2 * pupil + label + 1] - 1
                    total[start:end] += np.bincount(views[pupil].take(rows).ids, minlength=end - start)
                    total[end] += len(rows)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["cell", "n"])

    cells = _described(docs).select("text", "metadata").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(starts[-1], np.int64)
    total[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    parts = np.split(total, starts[1:-1])
    return [(bad[:-1], good[:-1], int(bad[-1]), int(good[-1])) for bad, good in (parts[:2], parts[2:])]


def _described(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), metadata_features().alias("metadata"))


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int) -> Callable[[pa.Array, pa.Array], np.ndarray] | None:
    """A function from texts and their metadata features to the chances that they are good.

    It is fitted to at most ``labelled`` labelled documents, those with the smallest hash of their id,
    which the driver holds as word hashes, and to all documents by what its two views teach each other.
    Of labelled rows that repeat an id, one is used. None if the labels lack a class.
    """
    target = F.when(F.col("quality").isNotNull(), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).cast("int"))
    known = labels.select("doc_id", target.alias("target")).filter("target is not null").groupBy("doc_id").agg(F.min("target").alias("target"))
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(labelled)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found = text_examples(batch.column(1), np.zeros(0, np.uint64))
            ids = [found.ids[a:b].astype(np.int32).tobytes() for a, b in zip(found.bounds, found.bounds[1:])]
            words = words_of(batch.column(1), lower=True)
            starts = openings(words)
            own = [np.unique(np.concatenate([x[a:b] for x in starts])).tobytes() for a, b in zip(words.first, words.first[1:])]
            yield pa.record_batch(
                [batch.column(0), batch.column(3), batch.column(2), pa.array(ids, pa.binary()), pa.array(own, pa.binary())],
                ["doc_id", "target", "metadata", "words", "openings"],
            )

    sample = (
        _described(docs).join(F.broadcast(chosen), "doc_id")  # bounded by the parameter
        .select("doc_id", "text", "metadata", "target")
        .dropDuplicates(["doc_id"])
        .mapInArrow(read, "doc_id long, target int, metadata array<int>, words binary, openings binary")
        .toArrow()
    )
    order = np.argsort(sample.column("doc_id").to_numpy(), kind="stable")
    targets = sample.column("target").to_numpy()[order]
    if not {0, 1} <= set(targets.tolist()):
        return None
    metadata = _metadata_examples(sample.column("metadata").take(pa.array(order)))
    rows, starts = _arrays(sample.column("words"), np.int32, order), _arrays(sample.column("openings"), np.uint64, order)
    del sample
    taught = held_and_taught(targets)[1]
    cues = find_cues([starts[i] for i in taught], targets[taught])
    counts = np.array([np.isin(x, cues).sum() for x in starts])
    del starts  # most of the sample's bytes
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in rows])])
    ids = np.concatenate(rows)
    ids[bounds[1:] - 1] = cue_feature(counts)
    model = co_train(Examples(ids, bounds, _text_values(ids, bounds)), metadata, targets, partial(count_lessons, docs, cues))

    return lambda texts, features: model.score(text_examples(texts, cues), _metadata_examples(features))


def classify_quality(docs: DataFrame, labels: DataFrame, labelled: int = 8000, least: float = 0.5) -> DataFrame:
    """Score every document and keep those that are good with a chance of ``least`` or more.

    Good means labelled quality 1 and not toxic. Cues, the openings of words that only bad labelled
    documents have, count whole in texts of any length. The model learns from a bounded number of
    labelled documents and from all others (see ``co_train``), and scores whole texts. Returns doc_id, score
    and kept. Null texts count as empty. Rows without a quality label aren't used, and a missing
    toxic label counts as not toxic. If the labels lack a class, every score is null and every
    document is kept.
    """
    chances = fit_quality(docs, labels, labelled)
    if chances is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            chance = chances(batch.column(1), batch.column(2))
            yield pa.record_batch([batch.column(0), pa.array(chance), pa.array(chance >= least)], ["doc_id", "score", "kept"])

    return _described(docs).mapInArrow(score, "doc_id long, score double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame, labelled: int = 8000, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``classify_quality`` keeps, each judged by itself, whatever its doc_id."""
    chances = fit_quality(docs, labels, labelled)
    if chances is None:
        return docs
    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, names.index("text")):
            good = chances(batch.column(names.index("text")), batch.column(len(names))) >= least
            yield batch.select(names).filter(pa.array(good))

    return docs.withColumn("__metadata", metadata_features()).mapInArrow(keep, docs.schema)
