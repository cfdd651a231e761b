"""Extract the main text of web pages with a tree-structured graphical model.

Every block element and every run of text is a node that is part of the article or not. Its
tag, names and text speak for one or the other, and so does its parent's state. Sum-product
messages, first from the leaves up, then from the root down, give each node's probability.
The weights are learned from labelled pages by the gradient of their exact likelihood.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.page_layouts import MARK, labelled_pages

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of a page.
HIDDEN = "script|style|template|noscript|textarea|title|svg|iframe|select"
#: What an opening tag ends, if it is open in the same container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "dl", "table", "body"}

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_PART = re.compile(r"[a-z]+")


class Page:
    """The nodes of a page in document order; parents come before their children."""

    def __init__(self, source: str):
        self.parent, self.kind, self.text = [-1], [("body", "")], [""]
        stack, run, linked, link = [0], [], 0, 0

        def close() -> None:
            nonlocal linked
            text = " ".join("".join(run).split())
            if text:
                share = min(3, 4 * linked // max(1, sum(map(len, run))))
                end = text[-1] in ".!?:\"')"
                self.parent.append(stack[-1])
                self.kind.append(("", f"{min(9, len(text).bit_length())} {share} {end}"))
                self.text.append(text)
            run.clear()
            linked = 0

        at = 0
        for tag in _TAG.finditer(source):
            if tag.start() > at:
                run.append(html.unescape(source[at : tag.start()]))
                linked += len(run[-1]) if link else 0
            at = tag.end()
            name = tag[3]
            if not name:
                continue
            name = name.lower()
            if name in INLINE or name in VOID:
                if name == "a":
                    link = 0 if tag[2] else 1
                elif name == "br":
                    run.append(" ")
                elif name == "hr":
                    close()
                continue
            close()
            if name in ("html", "head", "body"):
                continue
            if tag[2]:
                for i in range(len(stack) - 1, 0, -1):
                    if self.kind[stack[i]][0] == name:
                        del stack[i:]
                        break
                continue
            if self.kind[stack[-1]][0] == "p":
                stack.pop()
            for i in range(len(stack) - 1, 0, -1):
                open_name = self.kind[stack[i]][0]
                if open_name in ENDS.get(name, ()):
                    del stack[i:]
                    break
                if open_name in CONTAINERS:
                    break
            self.parent.append(stack[-1])
            self.kind.append((name, tag[4]))
            self.text.append("")
            stack.append(len(self.parent) - 1)
        run.append(html.unescape(source[at:]))
        close()


def features(kind: tuple[str, str]) -> list[str]:
    """What speaks for a node's state: words of its names, or length, links and end of a text."""
    name, rest = kind
    if not name:
        size, share, end = rest.split()
        return ["text", f"size {size}", f"links {share}", f"end {end}"]
    words = {word for names in _NAMES.findall(rest) for word in _PART.findall(names.lower())}
    return ["element", f"tag {name}", *(f"name {word.rstrip('s')}" for word in sorted(words))]


class PageModel:
    """Weights of features for "article", and of equal states of parent and child."""

    def __init__(self) -> None:
        self.weight: dict[str, float] = {}
        self.bond = {"text": [1.0, 1.0], "element": [1.0, 1.0]}  # both outside, both inside
        self._known: dict[tuple[str, str], float] = {}

    def own(self, kind: tuple[str, str]) -> float:
        found = self._known.get(kind)
        if found is None:
            if len(self._known) > 100_000:
                self._known.clear()
            found = self._known[kind] = sum(self.weight.get(f, 0.0) for f in features(kind))
        return found

    def beliefs(self, page: Page) -> tuple[list[float], list[float], list[float]]:
        """Log odds of "article" for each node; and, for learning, what each node knows
        without its parent, and its parent without it."""
        n = len(page.parent)
        up, sent, down = [self.own(kind) for kind in page.kind], [0.0] * n, [0.0] * n
        bonds = [self.bond["element" if kind[0] else "text"] for kind in page.kind]
        for i in range(n - 1, 0, -1):
            sent[i] = self._pass(up[i], bonds[i])
            up[page.parent[i]] += sent[i]
        full = up[:]
        for i in range(1, n):
            down[i] = full[page.parent[i]] - sent[i]
            full[i] = up[i] + self._pass(down[i], bonds[i])
        return full, up, down

    @staticmethod
    def _pass(odds: float, bond: list[float]) -> float:
        """A message across an edge, in log odds."""
        odds = max(-30.0, min(30.0, odds))
        e = math.exp(odds)
        return math.log((1 + e * math.exp(bond[1])) / (math.exp(bond[0]) + e))

    def fit(self, sources: list[str], passes: int = 25, rate: float = 0.3) -> PageModel:
        """Learn from pages whose article texts begin with MARK."""
        pages = []
        for source in sources:
            page = Page(source)
            size = [0.0] * len(page.parent)
            for i in range(len(size) - 1, -1, -1):
                if page.text[i]:
                    size[i] = len(page.text[i]) * (1 if page.text[i][0] == MARK else -1)
                if i:
                    size[page.parent[i]] += size[i]
            pages.append((page, [float(s > 0) for s in size], [features(k) for k in page.kind]))
        squares: dict[str, float] = {}
        for _ in range(passes):
            for page, truth, names in pages:
                self._known.clear()
                full, up, down = self.beliefs(page)
                slopes: dict[str, float] = {}
                for i, odds in enumerate(full):
                    error = truth[i] - 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
                    for f in names[i]:
                        slopes[f] = slopes.get(f, 0.0) + error
                    if i:
                        kind = "element" if page.kind[i][0] else "text"
                        low, high = self.bond[kind]
                        a, b = (max(-30.0, min(30.0, v)) for v in (up[i], down[i]))
                        cells = [math.exp(low), math.exp(a), math.exp(b), math.exp(a + b + high)]
                        same = [(1 - truth[i]) * (1 - truth[page.parent[i]]), truth[i] * truth[page.parent[i]]]
                        for side, cell in ((0, 0), (1, 3)):
                            key = f"{kind} {side}"
                            slopes[key] = slopes.get(key, 0.0) + same[side] - cells[cell] / sum(cells)
                for f, slope in slopes.items():
                    squares[f] = squares.get(f, 1e-2) + slope * slope
                    step = rate * slope / math.sqrt(squares[f])
                    if f[-2:] in (" 0", " 1") and f[:-2] in self.bond:
                        self.bond[f[:-2]][int(f[-1])] += step
                    else:
                        self.weight[f] = self.weight.get(f, 0.0) * (1 - 1e-4) + step
        self._known.clear()
        return self

    def article(self, source: str) -> str:
        """The texts that are more likely part of the article than not."""
        page = Page(source)
        full, _, _ = self.beliefs(page)
        return "\n\n".join(text for text, odds in zip(page.text, full) if text and odds > 0)


def extract_articles(pages: DataFrame, html_col: str = "html", model: PageModel | None = None) -> DataFrame:
    """Replace the page source by ``text``, the article, and ``n_chars``, its code points.

    Blocks are joined by an empty line; white space within a block becomes one space. Null
    and empty sources give an empty text, like pages without an article. Other columns stay,
    but those named ``text`` and ``n_chars`` are replaced. Without a model, one is learned
    from labelled layouts.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or PageModel().fit(labelled_pages()))
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                texts = [shared.value.article(source or "") for source in batch.column(len(kept)).to_pylist()]
                sizes = pa.array(map(len, texts), pa.int64())
                yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string()), sizes], [*kept, "text", "n_chars"])

    rows = pages.select(*kept, F.col(html_col).cast("string").alias("text"))
    schema = rows.withColumn("n_chars", F.lit(0).cast("long")).schema
    return rows.mapInArrow(extract, schema)
