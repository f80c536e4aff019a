"""Corpus operators against brute-force versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import bisect
import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm.licenses import NOTICES, find_licenses
from panelkit.llm.mixing import mix_sources, schedule
from panelkit.llm.near_duplicates import near_duplicate_groups
from panelkit.llm.neighbours import nearest_neighbours
from panelkit.llm.packing import best_fit_runs, encode_text, encoder, pack_documents
from panelkit.llm.page_text import blocks_of, extract_text, train_tagger
from panelkit.llm.labelled_pages import MARK, labelled_page
from panelkit.llm.quality_classifier import classify_quality, find_cues
from panelkit.llm.quality_rules import apply_rules
from panelkit.llm.repeated_passages import _without, remove_repeated_passages
from panelkit.llm.sharding import best_fit_decreasing, even_shards, shard_documents
from panelkit.llm.words import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, chunk string, rank string, label string"
LENGTH = 1024


def invented_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, repeated lines, odd white space, empty and null."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "and", "É", "日本", "#*$", "a|b"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" "] * 9 + ["\n", "\t ", "\r\n"]) for _ in range(n))
    base, passage = text(300), text(60)
    near = base.split(" ")
    near[5] = "changed"
    out = [None, "", " \n\t", "one", "one", "One", "two words", base, base, " ".join(near), text(20000)]
    out += [text(80) + passage + text(30), passage, text(50) + " " + passage]
    out += ["same line here\n" * 40, "a b c " * 100, "<|endoftext|> don't stop   now ", "x" * 5000]
    out += [text(draw.randint(1, 200)) for _ in range(60)]
    return out + [f"{text(30)} Released under the MIT  License. {text(20)}", "Licensed under CC BY-NC 4.0.", "gnu general public", "license"]


TEXTS = invented_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", 1, "c", "r", "l") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def test_rule_measures(docs):
    for i, r in by_id(apply_rules(docs)).items():
        text = TEXTS[i] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.kept and r.base_failed)


def test_repeated_passages_are_cut_and_nothing_else(docs):
    words = {i: WORD.findall(t or "") for i, t in enumerate(TEXTS)}
    starts = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    rows = by_id(remove_repeated_passages(docs))
    assert any(r.n_removed for r in rows.values())
    for i, w in words.items():
        covered = {j for k in range(len(w) - 34) if starts[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        r = rows[i]
        assert (r.n_words, r.n_removed, r.chunk, r.label) == (len(w), len(covered), "c", "l")
        assert WORD.findall(r.text or "") == [x for k, x in enumerate(w) if k not in covered]
        assert covered or r.text == TEXTS[i]


def test_near_duplicate_groups(docs):
    def shingles(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group):
            break
    for i, r in by_id(near_duplicate_groups(docs, percent=85)).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), group[i], group[i] == i)


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for r in pack_documents(docs, path).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == LENGTH for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= LENGTH


def test_shards_are_even_and_keep_copies_together(docs):
    rows = by_id(shard_documents(docs, shards=3))
    shard_of: dict[str, int] = {}
    for i, r in rows.items():
        data = (TEXTS[i] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert shard_of.setdefault(TEXTS[i] or "", r.shard) == r.shard
    for shard in set(shard_of.values()):
        slots = sorted(r.slot for r in rows.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_best_fit_takes_the_tightest_bin():
    runs = best_fit_decreasing([(6, 1), (5, 1), (4, 1), (3, 2)], 10)
    assert {(size, b) for size, _, _, b in runs} == {(6, 0), (5, 1), (4, 0), (3, 1), (3, 2)}


def test_a_large_group_leaves_the_other_shards_even():
    def loads(classes, shards):
        out, dealt = [0] * shards, Counter()
        for size, low, high, shard in even_shards(classes, shards):
            assert low == dealt[size]
            dealt[size] = high
            out[shard] += size * (high - low)
        assert dealt == dict(classes)
        return sorted(out)

    *others, large = loads([(50_000, 1), (100, 500), (70, 700), (1, 1000)], 8)
    assert large == 50_000 and others[-1] <= 1.01 * others[0]
    assert loads([(3, 4)], 3) == [3, 3, 6]
    assert loads([(9, 1), (5, 2)], 4) == [0, 5, 5, 9]
    assert loads([], 2) == [0, 0]


def test_mix_stays_within_a_block_of_the_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 4 else "small") for i in range(4000)]
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0)], "source string, weight double")
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, block_bytes=1000)
    order = [r.source for r in mixed.orderBy("position").collect()]
    assert len(order) == 4000
    small = 0
    for n, source in enumerate(order[:1400], 1):  # until the small source runs out
        small += source == "small"
        assert abs(small - n * 2 / 3) <= 11  # one block of ten documents, and the one being filled


def test_mix_keeps_to_uneven_weights_in_long_streams():
    weights = np.array([0.61803, 0.2, 0.1234567, 0.0583, 0.0002133])
    n, shares = 300_000, weights / weights.sum()
    order = np.array(schedule(weights.tolist(), [n] * 5)[:n])
    for i, share in enumerate(shares):
        assert np.abs(np.cumsum(order == i) - share * np.arange(1, n + 1)).max() < 1 + 1e-6
    assert Counter(schedule([1.0, 3.0, 2.0], [5, 0, 70])) == {0: 5, 2: 70}


def test_mix_holds_odd_rows_once(docs):
    by_id(mix_sources(docs))


def test_license_phrases_and_notices(docs):
    rows = by_id(find_licenses(docs))
    labelled = {TEXTS[i][-30:]: (r.n_base, r.base_labels) for i, r in rows.items() if r.labels}
    assert sorted(labelled.values()) == [(1, "cc-by"), (1, "mit")]
    notice = next(r for i, r in rows.items() if TEXTS[i] == "Licensed under CC BY-NC 4.0.")
    assert (notice.first_word, notice.labels, notice.score) == (2, "cc-by,cc-by-nc", 1.0)


def test_long_license_notices_are_found_anywhere(spark):
    """A made-up notice of 300 words at several places of a text."""
    notice = " ".join(f"term{i}" for i in range(300))
    rows = [(n, "other " * n + notice + " other" * 500) for n in (0, 63, 150, 299, 450)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices={notice: "long", "a short notice": "short"})
    assert {(r.labels, r.score) for r in found.collect()} == {("long", 1.0)}


def test_neighbours_find_what_brute_force_finds(spark):
    draw = np.random.RandomState(3)
    vectors = draw.randn(3000, 16).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    wide = vectors.astype(float)
    units = wide / np.linalg.norm(wide, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(units @ units[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -score))[:5]) & set(found[q]))
    assert len(found) == 60 and hits >= 0.9 * 300
    assert found[100] == [101, 102, 103, 104, 105]


def test_page_text(spark):
    tagger = train_tagger()
    read = [blocks_of(labelled_page(i)) for i in range(5000, 5100)]  # pages not trained on
    wrong = sum((MARK in t) != x for page in read for (t, _), x in zip(page, tagger.decode(page)))
    assert wrong <= 0.02 * sum(map(len, read))
    page = (
        "<html><head><title>No</title></head><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p>First   line.<br>More \n text here, and some more of it.</p><script>var p='</p>'</script><p>Second one is here too.</article>"
        "<footer>&copy; somebody</footer>"
    )
    rows = extract_text(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "", "")], "page_id long, url string, html string"))
    text = {r.page_id: r.text for r in rows.collect()}
    assert text == {1: "A & B\nFirst line. More text here, and some more of it.\nSecond one is here too.", 2: "", 3: ""}


def test_unclosed_elements_hide_no_text():
    article = "<p>First line of it.</p><p>Second line.</p>"
    texts = lambda page: [text for text, _ in blocks_of(page)]
    assert texts(f"<html><head><title>No</title><meta charset=utf-8><body>{article}") == ["First line of it.", "Second line."]
    for name in ("select", "noscript", "svg", "template"):
        assert texts(f"<body><{name}>{article}<{name}>hidden</{name}>") == ["First line of it.", "Second line."]
        assert texts(f"<body><{name}>hidden</{name}>{article}<{name}>") == ["First line of it.", "Second line."]


def test_quality_classifier_on_held_out_documents(spark):
    """Invented junk and prose; half of the labels are held back."""
    draw = random.Random(5)
    prose = lambda: " ".join(draw.choice(["the", "river", "stone", "walks", "over", "green", "and"]) for _ in range(60)) + "."
    junk = lambda: " ".join(draw.choice(["WIN!!", "$$$", "click###", "now***"]) for _ in range(60))
    rows = [(i, prose() if i % 3 else junk(), "en", f"s{i % 4}", 0) for i in range(600)] + [(600, None, None, None, None), (601, "", "", "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in classify_quality(table, labels).collect()}
    assert len(kept) == 602 and sum(kept[i] == (i % 3 > 0) for i in range(300, 600)) >= 295
    unlabelled = classify_quality(table, labels.filter("quality = 1")).collect()
    assert all(r.kept and r.score is None for r in unlabelled)


def test_quality_classifier_knows_insults_in_new_inflections(spark):
    """Made-up prose; the bad third holds two made-up insults somewhere, whose endings and number of words vary."""
    draw = random.Random(11)
    syllable = ["ra", "to", "mi", "len", "dor", "sa", "ki", "vu"]
    word = lambda: "".join(draw.choice(syllable) for _ in range(draw.randint(1, 4)))

    def text(i: int) -> str:
        words = [word() for _ in range(draw.choice([40, 300, 2000]))]
        for _ in range(0 if i % 3 else 2):
            words[draw.randrange(len(words))] = draw.choice(["grobn", "skwelf"]) + word()
        return " ".join(words)

    table = spark.createDataFrame([(i, text(i), "en", "s", 0) for i in range(600)], SCHEMA.split(", chunk")[0])
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in classify_quality(table, labels).collect()}
    assert sum(kept[i] == (i % 3 > 0) for i in range(300, 600)) >= 290


def test_near_copies_make_no_cues():
    """Fifty copies of one bad text, each with a word of its own, count as one text."""
    copies = [np.unique(np.array([*range(1000, 1100), 5000 + i], np.uint64)) for i in range(50)]
    others = [np.array([7, 100 * i, 100 * i + 1], np.uint64) for i in range(100, 130)]
    target = np.array([0] * 50 + [0] * 10 + [1] * 20)
    assert not len(find_cues(copies + others, target))
    assert find_cues(copies + others, np.array([0] * 80)).tolist() == [7]
    assert not len(find_cues([], np.zeros(0)))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        apply_rules(empty), mix_sources(empty), remove_repeated_passages(empty), near_duplicate_groups(empty), find_licenses(empty),
        shard_documents(empty), pack_documents(empty, path), nearest_neighbours(vectors, vectors),
        classify_quality(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_digest_of_kept_words(spark, tmp_path, docs):
    from panelkit.llm.queries import repeated_passages

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in repeated_passages(spark, str(tmp_path)).collect():
        if not r.n_removed:
            assert r.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(TEXTS[r.doc_id] or "")).encode()).hexdigest()


def test_pipeline_keeps_repeated_rows_once_and_follows_the_mix(spark, tmp_path):
    """Made-up texts of two sources; some rows repeat, some have no doc_id."""
    import corpus_pipeline

    draw = random.Random(2)
    text = lambda: " ".join(f"w{draw.randrange(10**6)}" for _ in range(300))
    rows = [(i, text(), "en", "big" if i % 5 else "small", 1) for i in range(1500)]
    rows += [rows[7]] * 3 + [(None, text(), "en", "big", 1) for _ in range(4)]
    spark.createDataFrame(rows, SCHEMA.split(", chunk")[0]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = Counter(r.doc_id for r in pieces if r.start == 0)
    assert whole == Counter([*range(1500), *[None] * 4])
    assert sum(r.length for r in pieces if r.doc_id == 7) > 300
    sequences = {r.sequence_id for r in pieces}
    assert sequences == set(range(len(sequences)))
    filled = Counter(r.sequence_id for r in pieces for _ in range(r.length))
    assert max(filled.values()) <= LENGTH
    # the small source has a third of the weight and a fifth of the documents, so it runs out early
    small = [r.sequence_id for r in pieces if r.doc_id is not None and r.doc_id % 5 == 0]
    assert np.mean(small) < 0.42 * len(sequences)


PARAGRAPH = "<p>A sentence of the made-up story, long enough to count as prose. Then it goes on for a while.</p>"


@pytest.mark.parametrize(
    "opening, closing",
    [
        ('<article class="has-sidebar">', "</article>"), ('<body class="no-ad"><div>', "</div>"), ("<section>", "</section>"),
        ("<article><img alt='it's'>", "</article>"), ('<article><div title="5" disk">', "</div></article>"),
        ('<div class="gdpr-bar"><p>We use cookies here.</p></div><article>', '</article><div id="disqus-thread"><p>I liked this.</p></div>'),
        ('<div class="layout sidebar"><main>', "</main><aside><p>Read this next, it is good.</p></aside></div>"),
        ("<article>", "</article><script>var unclosed = 1 > 0;"), ("<article>", "</article><a href="),
    ],
)
def test_pages_written_by_hand(opening, closing):
    blocks = blocks_of(opening + 6 * PARAGRAPH + closing)
    kept = [text for (text, _), main in zip(blocks, train_tagger().decode(blocks)) if main]
    assert kept == 6 * [PARAGRAPH[3:-4]]


def test_unclosed_tags_take_linear_time():
    start = time.perf_counter()
    for part in ("<a ", '<a ="', "<svg>", "<a <b>"):
        blocks_of(part * 50000)
    assert time.perf_counter() - start < 10


def test_every_notice_gets_its_own_labels(spark):
    phrase_labels = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    rows = list(NOTICES.items()) + [("GNU General", None)]
    table = spark.createDataFrame([(i, f"Some words. {text}. More.") for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    for r in find_licenses(table).collect():
        text, label = rows[r.doc_id]
        plain = " ".join(re.findall("[a-z0-9]+", text.lower()))
        own = {name for name, phrase in phrase_labels.items() if phrase in plain} | ({label} - {None})
        assert r.labels == ",".join(sorted(own)), text
    assert find_licenses(spark.createDataFrame([(1, "GNU General")], "doc_id long, text string")).first().labels == ""


def test_licence_places_match_brute_force(docs):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for i, r in by_id(find_licenses(docs)).items():
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[i] or ""))
        places = sorted((k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        starts = [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))


def test_packing_takes_as_many_sequences_as_plain_best_fit():
    for seed in range(6):
        draw = random.Random(seed)
        lengths = [min(LENGTH, 1 + int(draw.lognormvariate(3 + seed / 2, 1))) for _ in range(1500)] + [100] * 50
        gaps: list[int] = []
        opened = 0
        for size in sorted(lengths, reverse=True):
            at = bisect.bisect_left(gaps, size)
            opened += at == len(gaps)
            gap = LENGTH if at == len(gaps) else gaps.pop(at)
            bisect.insort(gaps, gap - size) if gap > size else None
        runs = best_fit_runs(dict(Counter(lengths)), LENGTH)
        assert max(first + high - low for _, low, high, first, _ in runs) <= opened * 1.002 + 1


def test_long_white_space_is_encoded():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 5000, "x" + " \t" * 900 + "<|endoftext|> y", "\u3000" * 1200 + "\nq"):
        assert encode_text(encoder(path), text) == exact.encode(text, add_special_tokens=False).ids


def test_cutting_passages_takes_little_memory():
    texts = pa.array([" ".join(f"word{k % 9973}" for k in range(i, i + 120_000)) for i in range(8)])
    words = words_of(texts)
    removed = np.arange(len(words.start)) % 100 < 40
    tracemalloc.start()
    cut = _without(texts, words, removed)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * texts.nbytes
    assert cut[3].as_py().split() == [w for w, gone in zip(texts[3].as_py().split(), removed[words.first[3] :]) if not gone]
