"""Labelled training pages: common page layouts filled with made-up text.

Text of the article carries ``MARK``, so a parser that reads a page can tell its label.
All words and sentences here are invented for training.
"""

from __future__ import annotations

import random

MARK = "\ue000"
SYLLABLES = "ba ko ri mun tel sa vor lin der que on ti al mer".split()

#: Elements that hold an article, opening and closing tag.
CONTAINERS = [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
    ('<div class="content">', "</div>"), ('<div id="article-body">', "</div>"), ('<div class="post entry">', "</div>"),
    ('<section class="story">', "</section>"), ('<div itemprop="articleBody">', "</div>"), ("<div>", "</div>"),
    ("<section>", "</section>"), ("<div><section>", "</section></div>"),
]
#: Parts of an article; T is a title, S a sentence, P a paragraph.
ARTICLE = ["<p>P</p>"] * 8 + [
    "<p>S</p>", "<p><b>S<br>", "<h2>T</h2><p>P</p>", "<h3>T</h3>", "<ul><li>S</li><li>S</li></ul>", "<ol><li>T</li></ol>",
    "<blockquote>P</blockquote>", "<p>P <a href='#'>T</a> S</p>", "<figure><figcaption>S</figcaption></figure>", "<pre>S</pre>",
    "<table><tr><td>T</td><td>T</td></tr></table>", "<div>P</div>", "P",
]
#: Parts that are no article text. Those of the first list also interrupt articles.
INSERTS = [
    '<div class="C">P</div>', '<div class="C"><p>S</p></div>', '<aside>P</aside>', '<aside><h3>T</h3><p>S</p></aside>',
    '<section id="C"><p>P</p><p>S</p></section>', '<form><label>T</label><input><p>S</p></form>', '<nav><a href="#">T</a></nav>',
    '<div class="C"><ul><li><a href="#">T</a></li><li><a href="#">T</a></li></ul></div>', '<div id="C">S</div>',
]
FRAMES = [
    '<nav><ul><li><a href="#">T</a></li><li><a href="#">T</a></li><li><a href="#">T</a></li></ul></nav>',
    "<header>S</header>", '<header><a href="#">T</a><p>T</p></header>', '<div class="header">T</div>',
    '<ul class="menu"><li><a href="#">T</a></li><li><a href="#">T</a></li></ul>',
]
ENDS = [
    "<footer>&copy; T &middot; S</footer>", "<footer><p>P</p></footer>", '<div class="footer"><a href="#">T</a> &copy; T</div>',
    '<section class="comments"><h3>T</h3><div class="comment"><p>P</p></div><div class="comment"><p>S</p></div></section>',
    '<div id="comments"><ul><li><p>P</p></li><li><p>S</p></li></ul></div>',
]
CLASSES = (
    "ad ads advert advertisement sponsored promo banner sidebar widget related share social cookie consent notice alert "
    "newsletter subscribe signup popup comment comments reply discussion breadcrumb menu toolbar disclaimer "
    "gdpr privacy disqus thread respond feedback modal overlay"
).split()


def labelled_page(seed: int) -> str:
    """One page; its article text is marked."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(SYLLABLES, k=draw.randint(1, 4)))
    words = lambda low, high: " ".join(word() for _ in range(draw.randint(low, high))).capitalize()
    text = {
        "T": lambda: words(1, 8),
        "S": lambda: words(4, 18) + ".",
        "P": lambda: " ".join(words(4, 20) + "." for _ in range(draw.randint(1, 7))),
        "C": lambda: draw.choice(CLASSES),
    }

    def fill(part: str, mark: str) -> str:
        out = []
        for i, c in enumerate(part):
            alone = c in text and not (part[i - 1 : i] + part[i + 1 : i + 2]).isalpha()
            out.append((mark if c != "C" else "") + text[c]() if alone else c)
        return "".join(out)

    pick = lambda parts, low, high: [fill(p, "") for p in draw.choices(parts, k=draw.randint(low, high))]
    opening, closing = draw.choice(CONTAINERS)
    body = [fill(draw.choice(["<h1>T</h1>", "<h1>S</h1>", "<h1>T</h1><p><b>S<br>"]), MARK)]
    for part in draw.choices(ARTICLE, k=draw.randint(1, 25)):
        body.append(fill(part, MARK))
        if draw.random() < 0.06:
            body += pick(INSERTS, 1, 1)
    inside = pick(ENDS[3:], 0, 1) if draw.random() < 0.3 else []
    page = [*pick(FRAMES, 0, 3), *pick(INSERTS, 0, 2), opening, *body, *inside, closing, *pick(INSERTS, 0, 2), *pick(ENDS, 0, 2)]
    return "<html><body>" + "".join(page) + "</body></html>"
