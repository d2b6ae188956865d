"""Main text of web pages by a tree-structured graphical model.

Each element of a page is content or not.  What can be seen of an element (its
tag, the words of its class and id, how much text and how many links it holds)
speaks for one of the two, and so does the state of its parent.  Messages passed
up and down the tree (sum-product) give each element's exact probability; text
whose element is more likely content than not belongs to the article.  Both kinds
of potentials are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements whose text a page never shows as such.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
#: Elements that end an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
            "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
#: Elements whose amount of text and links says something; a paragraph may have any length.
CONTAINERS = {"div", "section", "ul", "ol", "table", "td"}
LISTS = {"ul", "ol", "dl", "table"}
_SPLIT = re.compile(r"[^a-z]+")


class Page(HTMLParser):
    """The elements of a page, parents before children, and its texts in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.marked = ["#page"], [-1], [""], [None]
        self.pieces: list[tuple[int, str]] = []  # element and text, a line break being a space
        self.open = [0]
        self.feed(html)
        self.close()

    def _end(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag in CLOSES_P:
            self._end({"p"}, CLOSES_P - {"p"} | {"td", "th", "li", "dd"})
        elif tag in SIBLINGS:
            self._end(SIBLINGS[tag], LISTS)
        known = dict(attrs)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(f"{known.get('class') or ''} {known.get('id') or ''} {known.get('role') or ''}".lower())
        self.marked.append(known.get("data-content"))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>``, whatever it holds, as browsers do."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set() if tag not in INLINE else CLOSES_P)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))

    def features(self) -> list[list[str]]:
        """What speaks for or against each element being content."""
        n = len(self.tags)
        chars, linked = np.zeros(n), np.zeros(n)
        inside = [False] * n
        for i in range(1, n):
            inside[i] = self.tags[i] == "a" or inside[self.parents[i]]
        for i, text in self.pieces:
            size = len(text.strip())
            chars[i] += size
            linked[i] += size * inside[i]
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            linked[self.parents[i]] += linked[i]
        out = []
        for i in range(n):
            found = [f"name {w}" for w in set(_SPLIT.split(self.names[i])) if w]
            if self.tags[i] not in INLINE:
                # A tag says less about an element with names.
                found.append(f"{'named' if found else 'tag'} {self.tags[i]}")
            if self.tags[i] in CONTAINERS:
                found.append(f"links {int(4 * linked[i] / max(chars[i], 1))}")
                found.append(f"size {min(4, int(math.log(chars[i] + 1, 5)))}")
            out.append(found)
        return out


class ContentModel:
    """Log potentials of elements and of parent-child pairs."""

    def __init__(self, pages: Iterable[str]):
        """Count on pages whose elements carry ``data-content`` 1 or 0 where it differs from the parent's."""
        counts, pairs, states = Counter(), np.ones((2, 2)), np.ones(2)
        for html in pages:
            page = Page(html)
            label = [int(page.marked[1:2] == ["1"])] * len(page.tags)
            for i, found in enumerate(page.features()):
                if i:
                    label[i] = int(page.marked[i]) if page.marked[i] is not None else label[page.parents[i]]
                    pairs[label[page.parents[i]], label[i]] += 1
                states[label[i]] += 1
                counts.update((f, label[i]) for f in found)
        self.speaks = {f: math.log((counts[f, 1] + 0.3) / (states[1] + 0.6)) - math.log((counts[f, 0] + 0.3) / (states[0] + 0.6))
                       for f, _ in counts}
        for known, other in (("named ", "tag "), ("tag ", "named ")):  # tags learnt with or without names only
            self.speaks = {f.replace(known, other, 1): x for f, x in self.speaks.items() if f.startswith(known)} | self.speaks
        self.pair = pairs / pairs.sum(1, keepdims=True)

    def marginals(self, page: Page, features: list[list[str]]) -> np.ndarray:
        """Each element's probability of being content."""
        n = len(page.tags)
        odds = np.array([sum(self.speaks.get(f, 0.0) for f in found) for found in features])
        own = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        up = np.stack([1 - own, own], 1).tolist()
        (p00, p01), (p10, p11) = self.pair.tolist()
        message = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            a, b = up[i]
            m0, m1 = p00 * a + p01 * b, p10 * a + p11 * b
            total = m0 + m1
            message[i] = m0, m1 = m0 / total, m1 / total
            parent = up[page.parents[i]]
            parent[0] *= m0
            parent[1] *= m1
            total = parent[0] + parent[1]
            parent[0] /= total
            parent[1] /= total
        belief = [up[0]] + [None] * (n - 1)
        for i in range(1, n):
            q0, q1 = belief[page.parents[i]]
            q0, q1 = q0 / max(message[i][0], 1e-300), q1 / max(message[i][1], 1e-300)
            b0, b1 = up[i][0] * (q0 * p00 + q1 * p10), up[i][1] * (q0 * p01 + q1 * p11)
            belief[i] = [b0 / (b0 + b1), b1 / (b0 + b1)]
        return np.array([b[1] for b in belief])

    def extract(self, html: str | None) -> str:
        """The article's blocks, one a line, white space inside a block being one space."""
        if not html:
            return ""
        page = Page(html)
        features = page.features()
        content = self.marginals(page, features) > 0.5
        hidden, block = [False] * len(page.tags), [0] * len(page.tags)
        for i in range(1, len(page.tags)):
            hidden[i] = page.tags[i] in HIDDEN or hidden[page.parents[i]]
            block[i] = block[page.parents[i]] if page.tags[i] in INLINE else i
            if page.tags[i] in INLINE:  # as the text around it, unless its names speak against it
                content[i] = content[page.parents[i]] and sum(self.speaks.get(f, 0.0) for f in features[i]) > -1
        blocks: list[list[str]] = []
        last = -1
        for i, text in page.pieces:
            if block[i] != last:
                blocks.append([])
                last = block[i]
            if content[i] and not hidden[i]:
                blocks[-1].append(text)
        joined = (" ".join("".join(b).split()) for b in blocks)
        return "\n".join(x for x in joined if x)


def extract_main_text(pages: DataFrame, labelled: Iterable[str]) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars``.

    ``labelled`` are pages to learn from, see ``ContentModel``.
    """
    model = ContentModel(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.extract(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
