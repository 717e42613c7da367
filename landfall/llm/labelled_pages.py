"""Labelled pages to learn from: common layouts filled with made-up text.

In a layout, ``{+}`` stands for a paragraph of main text, ``{h}`` for a heading
of it, ``{-}`` for a paragraph that is not, ``{s}`` for a short text that is not
and ``{l}`` for a list of links that is not.
"""

from __future__ import annotations

import random
import re

HEADS = [
    "<header class='site-header'><h1>{s}</h1><p>{s}</p></header><nav><ul>{l}</ul></nav>",
    "<div id='header'><a href='/'>{s}</a></div><div class='menu'>{l}</div>",
    "<nav class='main-nav'><ul>{l}</ul></nav><div class='ad'>{-}</div>",
    "<div class='cookie-notice'>{-}<button>{s}</button></div><div role='navigation'>{l}</div>",
    "<nav><ul>{l}</ul></nav><div class='banner'>{s}</div><div class='notice alert'>{-}</div>",
    "",
]
BODIES = [
    "<article><h1>{h}</h1><p>{+}</p><p>{+}</p><h2>{h}</h2><p>{+}</p></article>",
    "<article><h1>{h}</h1><p><b>{+}<br><p>{+}</p><p>{h}</p><p><b>{h}<br><p>{+}</p></article>",
    "<main><h1>{h}</h1><div class='content'><p>{+}</p><ul><li>{h}</li><li>{h}</li></ul><p>{+}</p></div></main>",
    "<div class='post'><h2>{h}</h2><div class='entry-content'><p>{+}</p><blockquote>{+}</blockquote><p>{h}</p></div></div>",
    "<div id='content'><h1>{h}</h1><p>{+}</p><div class='ad'>{-}</div><p>{+}</p><aside class='related'>{l}</aside><p>{+}</p></div>",
    "<article><header><h1>{h}</h1></header><p>{+}</p><div class='share social'>{l}</div><p>{+}</p><form class='newsletter'><p>{-}</p><button>{s}</button></form></article>",
    "<article><h1>{h}</h1><p>{+}</p><table><tr><td>{h}</td><td>{h}</td></tr></table><p>{+}</p><div class='promo sponsored'><p>{-}</p></div></article>",
    "<section class='article-body'><h1>{h}</h1><p>{+}</p><p>{+}</p><pre>{+}</pre></section>",
    "<article><h1>{h}</h1><p>{+}</p><section id='comments' class='comments'><h3>{s}</h3><div class='comment'><p>{-}</p></div><div class='comment'><p>{-}</p></div></section></article>",
    "<div class='text'><p>{+}</p><p>{+}</p></div>",
]
TAILS = [
    "<aside class='sidebar'><h3>{s}</h3><ul>{l}</ul><p>{-}</p></aside><footer>{s}</footer>",
    "<div id='comments'><h3>{s}</h3><ol><li class='comment'><p>{-}</p></li><li class='comment'><p>{-}</p></li></ol></div><footer><p>{-}</p></footer>",
    "<div class='sidebar widget'><p>{-}</p></div><div id='footer'><p>{s}</p>{l}</div>",
    "<form action='/search'><p>{s}</p><label>{s}</label></form><footer>&copy; {-}</footer>",
    "<div class='related-posts'><h3>{s}</h3><ul>{l}</ul></div><div class='ads advert'><p>{-}</p></div>",
    "<footer>{-}</footer>",
    "",
]
SYLLABLES = "ka lo mi ren tas vo dun shi per ol".split()
PAGES = 240


def labelled_pages(seed: int = 11) -> list[tuple[str, list[bool]]]:
    """``(html, labels)``: for each run of text of a page, in order, whether it is main text."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    made = []
    for _ in range(PAGES):
        labels: list[bool] = []

        def fill(slot: re.Match) -> str:
            kind = slot[1]
            if kind == "l":
                n = rng.randint(2, 7)
                labels.extend([False] * n)
                return "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(n))
            labels.append(kind in "+h")
            return words(*{"+": (3, 150), "h": (1, 12), "-": (3, 40), "s": (1, 5)}[kind])

        layout = rng.choice(HEADS) + rng.choice(BODIES) + rng.choice(TAILS)
        if rng.random() < 0.3:  # pages often name their parts by tag only
            layout = re.sub(r" (class|id|role)='[^']*'", lambda m: m[0] if "div" in layout[max(0, m.start() - 4):m.start()] else "", layout)
        made.append((f"<html><head><title>x</title></head><body>{re.sub(r'{(.)}', fill, layout)}</body></html>", labels))
    return made
