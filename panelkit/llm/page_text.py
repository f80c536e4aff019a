"""Main text of web pages: a linear-chain conditional random field over the blocks of a page."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.labelled_pages import MARK, labelled_page

#: Comments, elements without readable text, tags and declarations. Only elements whose content is raw
#: text run to the end of the page if they are not closed; an unclosed one of the others hides nothing.
#: In a tag a quote opens a value only after an equals sign.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|svg|select)\b(?:(?!<\2\b).)*?</\2\s*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Names such as has-sidebar or no-ads tell what else a page has, not what the element is.
STATE = re.compile(r"(?:has|no|not|non|with|without|is|hide|hidden|show)[-_]", re.IGNORECASE)
UNFINISHED = re.compile(r"<[a-z/!?]", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements around a block that count; browsers nest no deeper either.
DEPTH = 512

Block = tuple[str, tuple[str, ...]]


@lru_cache(maxsize=4096)
def _names(attributes: str) -> tuple[str, ...]:
    values = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).split()
    found = " ".join(v for v in values if not STATE.match(v))
    return tuple("." + w.lower() for w in re.findall(r"[A-Z]?[a-z]+", found))


@lru_cache(maxsize=65536)
def _ancestry(stack: tuple) -> tuple[str, ...]:
    """Features of the elements around a block: all tags and names, and the innermost ones.

    Names of the elements around an article or main element describe the page's layout and don't count.
    """
    inside = max((i for i, (tag, _) in enumerate(stack) if tag in ("article", "main", "body", "html")), default=0)
    around = {tag for tag, _ in stack} | {x for tag, names in stack[inside:] if tag not in ("body", "html") for x in names}
    inner = [tag for tag, _ in stack if tag not in INLINE][-1:]
    return (*sorted(around), *(f"in {x}" for x in inner))


def _features(text: str, linked: int, stack: tuple) -> tuple[str, ...]:
    shape = (f"size {min(10, len(text).bit_length())}", f"links {4 * min(linked, len(text)) // len(text)}", f"end {text[-1] in '.!?:;'}")
    return (*_ancestry(stack), *shape, "copyright" if "©" in text else "plain")


def blocks_of(page: str) -> list[Block]:
    """Text blocks of a page in order, each with its features. Only block-level tags part blocks."""
    unfinished = UNFINISHED.search(page, page.rfind(">") + 1)
    page = page[: unfinished.start()] if unfinished else page  # a tag that never ends hides the rest
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    open_: Counter[str] = Counter()  # tags on the stack
    parts: list[str] = []
    at = linked = 0
    around: tuple = ()

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, _features(text, linked, around)))
        parts.clear()
        linked = 0

    for found in MARKUP.finditer(page):
        if found.start() > at:
            piece = page[at : found.start()]
            if not parts:
                around = tuple(stack[-DEPTH:])
            parts.append(piece)
            linked += len(piece) if open_["a"] else 0
        at = found.end()
        tag = found[4]
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            close()
        elif tag == "br":
            parts.append(" ")
        if tag in VOID:
            continue
        if not found[3]:
            if tag == "p" or tag == "li":  # these end where the next one begins
                while stack and (stack[-1][0] == tag or stack[-1][0] in INLINE):
                    open_[stack.pop()[0]] -= 1
            stack.append((tag, _names(found[5]) if found[5] else ()))
            open_[tag] += 1
        else:
            last = None
            while open_[tag] and last != tag:
                last = stack.pop()[0]
                open_[last] -= 1
    if at < len(page):
        around = around if parts else tuple(stack[-DEPTH:])
        parts.append(page[at:])
    close()
    return out


class BlockTagger:
    """Two labels, 0 other and 1 article, with weights per feature and per pair of neighbouring labels."""

    def __init__(self, index: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.index, self.moves = index, moves.tolist()
        self.gain = (weights[:, 1] - weights[:, 0]).tolist()

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks, by Viterbi's algorithm."""
        if not blocks:
            return []
        (stay, enter), (leave, remain) = self.moves
        other, article, back = 0.0, 0.0, []
        for k, (_, features) in enumerate(blocks):
            gain = sum(self.gain[self.index[f]] for f in features if f in self.index)
            if k:
                from_article = (article + leave > other + stay, article + remain > other + enter)
                back.append(from_article)
                other, article = max(other + stay, article + leave), max(other + enter, article + remain)
            article += gain
        label, labels = article > other, []
        for step in reversed(back):
            labels.append(label)
            label = step[label]
        return [label, *labels][:1] + labels[::-1]


@lru_cache(maxsize=2)
def train_tagger(pages: int = 400, steps: int = 100, penalty: float = 1e-3) -> BlockTagger:
    """Fit the field to labelled pages by the gradient of their likelihood (forward-backward)."""
    read = [blocks_of(labelled_page(i)) for i in range(pages)]
    clean = [[(f, MARK in text) for text, f in page] for page in read if page]
    index: dict[str, int] = {}
    for page in clean:
        for features, _ in page:
            for f in features:
                index.setdefault(f, len(index))
    n, longest = len(clean), max(map(len, clean))
    where, which = [], []
    gold, mask = np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    for i, page in enumerate(clean):
        for k, (features, label) in enumerate(page):
            gold[i, k], mask[i, k] = label, True
            where += [i * longest + k] * len(features)
            which += [index[f] for f in features]
    where, which = np.array(where), np.array(which)
    weights, moves = np.zeros((len(index), 2)), np.zeros((2, 2))
    truth = np.eye(2)[gold] * mask[..., None]
    pairs = mask[:, 1:]
    true_moves = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        score = np.stack([np.bincount(where, weights[which, c], n * longest) for c in (0, 1)], 1).reshape(n, longest, 2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(mask[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None]) * mask[..., None]
        both = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        error = (truth - chance).reshape(-1, 2)
        slopes = [
            np.stack([np.bincount(which, error[where, c], len(index)) for c in (0, 1)], 1) / n - penalty * weights,
            (true_moves - (both * pairs[..., None, None]).sum(axis=(0, 1))) / n,
        ]
        for value, slope, size in zip((weights, moves), slopes, speed):
            size += slope**2
            value += 0.5 * slope / (np.sqrt(size) + 1e-8)
    return BlockTagger(index, weights, moves)


def extract_text(pages: DataFrame) -> DataFrame:
    """Article text of every page: page_id, url, text and n_chars (code points).

    Each page is cut into text blocks, and the field decides which belong to the article by
    the elements around them, their names, length, links and neighbours. Character references
    are decoded, white space inside a block becomes one space, and blocks are joined by line
    breaks. It is trained on labelled pages made in this library. Null and empty pages, and
    pages without an article, give an empty text. Repeated rows stay.
    """
    tagger = train_tagger()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(2):
                blocks = blocks_of(page.as_py() or "")
                texts.append("\n".join(text for (text, _), main in zip(blocks, tagger.decode(blocks)) if main))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
