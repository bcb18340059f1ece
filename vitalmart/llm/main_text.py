"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is cut into blocks at block-level tags.  A block is described by its words and link density, those of
its neighbours, and where it stands (inside the article, inside a part such as a menu or footer).  A
decision tree trained on the labelled table below decides which blocks are main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalmart.llm.texts import map_batches

FEATURES = ("article", "aside", "words", "links", "words_before", "links_before", "words_after", "links_after")

# Labelled blocks: the features in the order above, then 1 for main text.
LABELLED = [
    (1, 0, 1, 0.0, 40, 0.0, 60, 0.0, 1), (1, 0, 6, 0.0, 0, 0.0, 80, 0.0, 1), (1, 0, 120, 0.0, 5, 0.0, 30, 0.1, 1),
    (1, 0, 35, 0.1, 60, 0.0, 2, 1.0, 1), (1, 0, 2, 0.0, 3, 0.0, 2, 0.0, 1), (1, 0, 4, 1.0, 50, 0.0, 40, 0.0, 1),
    (1, 0, 9, 0.0, 1, 1.0, 0, 0.0, 1), (1, 0, 300, 0.0, 12, 0.0, 9, 0.0, 1), (1, 0, 15, 0.4, 20, 0.0, 25, 0.0, 1),
    (1, 1, 12, 0.0, 50, 0.0, 70, 0.0, 0), (1, 1, 3, 1.0, 60, 0.0, 2, 1.0, 0), (1, 1, 45, 0.0, 30, 0.0, 20, 0.0, 0),
    (1, 1, 80, 0.0, 4, 0.5, 6, 0.0, 0), (1, 1, 1, 0.0, 90, 0.0, 40, 0.0, 0), (0, 1, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (0, 1, 2, 1.0, 1, 1.0, 2, 1.0, 0), (0, 1, 14, 0.0, 1, 1.0, 9, 0.0, 0), (0, 1, 60, 0.0, 2, 1.0, 100, 0.0, 0),
    (0, 1, 11, 0.1, 70, 0.0, 0, 0.0, 0), (0, 1, 25, 0.0, 30, 0.0, 0, 0.0, 0), (0, 0, 2, 1.0, 3, 1.0, 1, 1.0, 0),
    (0, 0, 1, 1.0, 0, 0.0, 2, 1.0, 0), (0, 0, 12, 0.9, 2, 1.0, 30, 0.0, 0), (0, 0, 3, 0.0, 2, 1.0, 1, 1.0, 0),
    (0, 0, 4, 0.0, 0, 0.0, 3, 1.0, 0), (0, 0, 5, 0.0, 4, 0.5, 0, 0.0, 0), (0, 0, 30, 0.8, 5, 1.0, 6, 1.0, 0),
    (0, 0, 40, 0.0, 6, 0.0, 55, 0.0, 1), (0, 0, 90, 0.1, 30, 0.0, 3, 0.0, 1), (0, 0, 25, 0.0, 3, 1.0, 60, 0.0, 1),
    (0, 0, 6, 0.0, 2, 1.0, 80, 0.0, 1), (0, 0, 3, 0.0, 60, 0.0, 45, 0.0, 1), (0, 0, 200, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 18, 0.0, 40, 0.0, 20, 0.0, 1), (0, 0, 28, 0.2, 35, 0.1, 2, 1.0, 1), (0, 0, 22, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 1, 150, 0.0, 6, 0.0, 130, 0.0, 1), (0, 1, 220, 0.05, 140, 0.0, 3, 1.0, 1), (0, 1, 130, 0.0, 2, 1.0, 0, 0.0, 1),
    (0, 1, 180, 0.0, 90, 0.1, 60, 0.0, 1), (0, 1, 160, 0.8, 3, 1.0, 4, 1.0, 0),
]

_MARK = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|button|svg|iframe|object|canvas|audio|video)\b[^>]*>.*?(?:</\1\b[^>]*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_HOLDS = frozenset("article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav ol "
                   "section table td th tr ul".split())
_ASIDE = frozenset("nav aside footer form menu dialog fieldset".split())
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Words in a class, id or role that mark parts beside the main text.
_ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    consent contentinfo cookie cookies disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter
    notice notices pagination popup promo promotion related replies reply respond search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())


def blocks(page: str) -> list[tuple[str, float, int, int]]:
    """The text blocks of a page in order: text, share of its words in links, in the article, in an aside part."""
    out: list[tuple[str, float, int, int]] = []
    open_parts: list[tuple[str, int, int]] = [("", 0, 0)]
    parts: list[tuple[str, bool]] = []
    link = False

    def close() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
        if text:
            linked = sum(len(html.unescape(t).split()) for t, inside in parts if inside)
            out.append((text, min(1.0, linked / len(text.split())), *open_parts[-1][1:]))
        parts.clear()

    at = 0
    for m in _MARK.finditer(page):
        if m.start() > at:
            parts.append((page[at:m.start()], link))
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            link = not m[2]
        elif name == "br":
            parts.append((" ", link))
        if not name or name in _INLINE:
            continue
        close()
        link = False
        if name not in _HOLDS:
            continue
        if m[2]:
            for k in range(len(open_parts) - 1, 0, -1):
                if open_parts[k][0] == name:
                    del open_parts[k:]
                    break
        else:
            _, article, aside = open_parts[-1]
            words = {w for x in _NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", x.lower())}
            # an article or main element starts anew inside a wrapper; an article within an article is a comment
            aside = int((aside and (article or name not in ("article", "main"))) or name in _ASIDE or (name != "body" and bool(words & _ASIDE_WORDS))
                        or (not article and (name == "header" or "header" in words)))
            open_parts.append((name, int(article or name in ("article", "main")), aside))
    if at < len(page):
        parts.append((page[at:], link))
    close()
    return out


def train_tree(rows: list[tuple], depth: int = 6) -> Callable[[tuple], bool]:
    """A decision tree that splits on the lowest Gini impurity; the last value of a row is its class."""
    table = np.array(rows, float)

    def grow(part: np.ndarray, left: int) -> tuple:
        share = part[:, -1].mean()
        best = None
        for f in range(part.shape[1] - 1) if left and 0 < share < 1 else ():
            values = np.unique(part[:, f])
            for cut in (values[1:] + values[:-1]) / 2:
                low = part[:, f] < cut
                p, q = part[low, -1].mean(), part[~low, -1].mean()
                cost = low.sum() * p * (1 - p) + (~low).sum() * q * (1 - q)
                if best is None or cost < best[0] - 1e-9:
                    best = cost, f, cut, low
        if best is None:
            return (share >= 0.5,)
        _, f, cut, low = best
        return f, cut, grow(part[low], left - 1), grow(part[~low], left - 1)

    root = grow(table, depth)

    def decide(row: tuple) -> bool:
        node = root
        while len(node) > 1:
            node = node[2] if row[node[0]] < node[1] else node[3]
        return bool(node[0])

    return decide


def main_text(page: str | None, is_main: Callable[[tuple], bool]) -> str:
    found = blocks(page or "")
    sizes = [(0, 0.0), *((len(b[0].split()), b[1]) for b in found), (0, 0.0)]
    keep = [b[0] for i, b in enumerate(found) if is_main((b[2], b[3], *sizes[i + 1], *sizes[i], *sizes[i + 2]))]
    return "\n".join(keep)


def extract(pages: DataFrame, labelled: list[tuple] = LABELLED) -> DataFrame:
    """Main text of each page and its length in code points.

    One row for each input row.  A null or empty page, and one without main text, gives an empty text.
    """
    is_main = train_tree(labelled)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(x.as_py(), is_main) for x in batch.column("html")]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return map_batches(pages.select("page_id", "url", "html"), work, "page_id long, url string, text string, n_chars long")
