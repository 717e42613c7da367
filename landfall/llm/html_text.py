"""The main text of web pages, by a graphical model over the page's tree.

Each block of a page is main text or not. How likely either is follows from
the block itself (its tag, the words in its class and id, how long its text is
and how much of that is links) and from its parent, as children mostly share
their parent's label. Sum-product messages sent up and down the tree give each
block's exact marginal. All weights are learned from labelled pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.llm.labelled_pages import labelled_pages

NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
QUOTED = re.compile(r"""(?:[^"'>]|"[^"]*"|'[^']*')*+>""")  # up to the end of a tag; a quoted value may hold ">"
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_PARTS = re.compile(r"[a-z]+|(?<=[a-z])[A-Z][a-z]*", re.I)
UNSHOWN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea", "select"}
RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}  # no tags inside
PAIRED = {"svg", "select", "template", "object"}  # hide what is inside, if they are closed
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# An opening tag that ends an open one of these, unless one of the last set lies between.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4",
            "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
HOLDS = {"ul", "ol", "dl", "table", "article", "aside", "body", "div", "section", "nav", "footer", "header", "main", "form", "blockquote"}
DEEPEST = 512  # blocks inside each other; deeper ones count as children of the last
STEPS, RATE, DECAY = 400, 0.05, 0.1


def find_tags(html: str) -> list[tuple[int, int, str, str, str]]:
    """``start, end, slash, name, attributes`` of every tag, comments and the like with an empty name.

    An element without tags inside ends with its closing tag, or with the page.
    The page is read once: where a quoted value never ends, quotes no longer
    count from there on, and behind the last ">" there are no tags.
    """
    found, at, last, quotes = [], 0, html.rfind(">"), True
    ends: dict[str, re.Pattern] = {}
    while (start := html.find("<", at)) >= 0:
        at = start + 1
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            found.append((start, at, "", "", ""))
        elif start > last:
            break
        elif html[at:at + 1] in ("!", "?"):
            at = html.index(">", at) + 1
            found.append((start, at, "", "", ""))
        elif name := NAME.match(html, start):
            whole = QUOTED.match(html, name.end()) if quotes else None
            quotes = whole is not None
            at = whole.end() if whole else html.index(">", name.end()) + 1
            tag, inside = name[2].lower(), html[name.end():at - 1]
            if tag in RAW and not name[1]:
                end = ends.setdefault(tag, re.compile(rf"</{tag}\s*+>", re.I)).search(html, at)
                at = end.end() if end else len(html)
            found.append((start, at, name[1], tag, inside))
    return found


def hidden_ends(tags: list[tuple[int, int, str, str, str]]) -> dict[int, int]:
    """Where each closed element that hides what is inside ends, by its start."""
    ends, open_ = {}, defaultdict(list)
    for start, end, slash, tag, inside in tags:
        if tag in PAIRED:
            if not slash and not (tag == "svg" and inside.endswith("/")):
                open_[tag].append(start)
            elif slash and open_[tag]:
                ends[open_[tag].pop()] = end
    return ends


class Page:
    """The blocks of a page, parents first, and its runs of text as ``(block, text, characters in links)``."""

    def __init__(self, html: str | None):
        self.parents, self.tags, self.names = [-1], ["html"], [[]]
        self.runs: list[tuple[int, str, int]] = []
        html = html or ""
        depths = [0]
        open_: list[tuple[str, int]] = [("html", 0)]  # element and its block
        places: dict[str, list[int]] = defaultdict(list)  # of each open element, outermost first
        holders: list[int] = []
        text: list[str] = []
        linked = at = 0

        def end_run() -> None:
            nonlocal linked
            if run := " ".join("".join(text).split()):
                self.runs.append((open_[-1][1], run, linked))
            text.clear()
            linked = 0

        def enter(tag: str, block: int) -> None:
            places[tag].append(len(open_))
            if tag in HOLDS:
                holders.append(len(open_))
            open_.append((tag, block))

        def close(to: int) -> None:
            while len(open_) > to:
                tag = open_[-1][0]
                if tag not in INLINE:
                    end_run()
                open_.pop()
                places[tag].pop()
                if tag in HOLDS:
                    holders.pop()

        def add_text(part: str) -> None:
            nonlocal linked
            text.append(part)
            linked += len(part) if places["a"] else 0

        tags = find_tags(html)
        ends = hidden_ends(tags)
        for start, end, slash, tag, inside in tags:
            if start < at:  # inside a hidden element
                continue
            if start > at:
                add_text(unescape(html[at:start]))
            at = end
            if tag == "br" or (tag in VOID and tag not in ("img", "wbr")):
                text.append(" ")
            elif not tag or tag in VOID:
                continue
            elif slash:
                if places[tag]:
                    close(places[tag][-1])
            elif tag in UNSHOWN:
                at = ends.get(start, at)
            elif tag in INLINE:
                enter(tag, open_[-1][1])
            elif tag not in ("html", "body"):
                ended = max((places[t][-1] for t in ENDS.get(tag, {"p"} if tag in CLOSES_P else ()) if places[t]), default=0)
                if ended > (holders[-1] if holders else 0):
                    close(ended)
                end_run()
                parent = open_[-1][1]
                if depths[parent] == DEEPEST:
                    parent = self.parents[parent]
                self.parents.append(parent)
                depths.append(depths[parent] + 1)
                self.tags.append(tag)
                self.names.append([n.lower() for value in NAMES.findall(inside) for n in NAME_PARTS.findall(value)])
                enter(tag, len(self.parents) - 1)
        add_text(unescape(html[at:]))
        close(1)
        end_run()


class Forest:
    """The blocks of many pages as arrays, for all messages of a depth at once."""

    def __init__(self, pages: list[Page]):
        first = np.cumsum([0, *(len(p.parents) for p in pages)])
        # Blocks at the top stand for themselves: the page around them is neither.
        self.parents = np.array([parent + at if parent > 0 else -1 for p, at in zip(pages, first.tolist()) for parent in p.parents], np.int64)
        depth = np.zeros(len(self.parents), np.int64)
        for node, parent in enumerate(self.parents.tolist()):
            depth[node] = depth[parent] + 1 if parent >= 0 else 0
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]
        rows, features = [], []
        for page, at in zip(pages, first.tolist()):
            size, linked = np.zeros(len(page.parents), np.int64), np.zeros(len(page.parents), np.int64)
            for block, run, links in page.runs:
                size[block] += len(run)
                linked[block] += links
            for node, (tag, names) in enumerate(zip(page.tags, page.names)):
                own = [f"tag {tag}", f"size {int(size[node]).bit_length() // 2}", *(f"name {n}" for n in names)]
                if size[node]:
                    own.append(f"links {min(3, 4 * int(linked[node]) // int(size[node]))}")
                rows += [at + node] * len(own)
                features += own
        self.rows, self.features = np.array(rows, np.int64), features

    def marginals(self, own: np.ndarray, same: float) -> tuple[np.ndarray, np.ndarray]:
        """The probability of main text per block, and that of sharing the parent's label.

        ``own`` are the log odds of a block by itself, ``same`` those of agreeing with the parent.
        """
        up, belief = np.zeros((len(own), 2)), np.stack([np.zeros_like(own), own], axis=1)
        spread = lambda b: np.stack([np.logaddexp(b[:, 0] + same, b[:, 1]), np.logaddexp(b[:, 0], b[:, 1] + same)], axis=1)
        for level in self.levels[::-1]:
            up[level] = spread(belief[level])
            np.add.at(belief, self.parents[level], up[level])
        agree = np.ones(len(own))
        for level in self.levels:
            rest, below = belief[self.parents[level]] - up[level], belief[level].copy()
            joint = [rest[:, a] + below[:, b] + same * (a == b) for a in (0, 1) for b in (0, 1)]
            agree[level] = np.exp(np.logaddexp(joint[0], joint[3]) - np.logaddexp.reduce(joint))
            belief[level] += spread(rest)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), agree


class MainText:
    """Fit on ``(html, labels)``, where a page's labels tell for each of its runs of text whether it is main text."""

    def __init__(self, examples: list[tuple[str, list[bool]]]):
        pages = [Page(html) for html, _ in examples]
        forest = Forest(pages)
        self.known = {name: k for k, name in enumerate(sorted(set(forest.features)))}
        at = np.array([self.known[f] for f in forest.features])
        truth, first = np.zeros(len(forest.parents)), 0
        for page, (_, labels) in zip(pages, examples):
            for (block, _, _), label in zip(page.runs, labels, strict=True):
                truth[first + block] = max(label, truth[first + block])
            first += len(page.parents)
        for node in range(len(truth) - 1, 0, -1):  # a block around main text is main text
            if (parent := forest.parents[node]) >= 0:
                truth[parent] = max(truth[node], truth[parent])
        child = forest.parents >= 0
        agreed = (truth[child] == truth[forest.parents[child]]).mean()
        self.weights, self.same = np.zeros(len(self.known)), 0.0
        first, second = np.zeros(len(self.known) + 1), np.zeros(len(self.known) + 1)
        for step in range(1, STEPS + 1):
            likely, agree = forest.marginals(np.bincount(forest.rows, self.weights[at], len(truth)), self.same)
            slope = np.append(np.bincount(at, (truth - likely)[forest.rows], len(self.known)) - DECAY * self.weights,
                              (agreed - agree[child].mean()) * child.sum())
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            move = RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
            self.weights, self.same = self.weights + move[:-1], self.same + move[-1]

    def extract(self, htmls: list[str | None]) -> list[str]:
        """The main text of each page; empty where there is none."""
        pages = [Page(html) for html in htmls]
        if not pages:
            return []
        forest = Forest(pages)
        weight = np.array([self.weights[k] if (k := self.known.get(f)) is not None else 0.0 for f in forest.features])
        likely, _ = forest.marginals(np.bincount(forest.rows, weight, len(forest.parents)), self.same)
        texts, first = [], 0
        for page in pages:
            texts.append(" ".join(run for block, run, _ in page.runs if likely[first + block] >= 0.5))
            first += len(page.parents)
        return texts

    def column(self, html: Column | str) -> Column:
        """The main text as a column expression; null pages have an empty one."""
        def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([text for at in range(0, len(batch), 200) for text in self.extract(batch.iloc[at:at + 200].tolist())], dtype=object)

        return F.pandas_udf(extracted, "string")(html)


def fit_main_text() -> MainText:
    """The extractor fitted on the labelled pages of this package."""
    return MainText(labelled_pages())
