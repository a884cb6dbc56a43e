"""Main-text extraction from web pages by tag-path ratios.

Text nodes are grouped by the path of block elements from the root to them.
Article paths hold long, punctuated text; menus, notices and adverts hold short
fragments. A class or id can hint at those, but inside the article only the
ratios decide. For each path the text length and the punctuation per node are
summed, smoothed over neighbouring paths in page order, fused into one ratio
and compared with the best path of the page. An ``article`` or ``main`` element
around the best path belongs to the article as a whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm import texts

#: Elements whose content is never article text.
SKIPPED = frozenset("head script style noscript template svg nav header footer aside form button select textarea iframe object canvas dialog menu".split())
#: Words of a class, id or role that mark a container of reader comments.
COMMENTS = frozenset("comment comments disqus replies".split())
#: Words that hint at a container of something other than the article.
MARKED = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent notice notices alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended share sharing social "
    "discussion subscribe subscription newsletter signup login search pagination complementary contentinfo".split()
)
#: Elements whose labels say nothing about their content.
ARTICLES = frozenset("html body main article".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption "
    "figure figcaption address details summary hr fieldset center".split()
) | SKIPPED
#: Elements that a following block of the listed kinds ends without an end tag.
IMPLIED = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements that hold running text themselves; what they share is the path of their container.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dd dt".split())
EMPTY = frozenset("hr br img input meta link area base col embed source track wbr".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|iframe|noscript)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^'\">]++|\"[^\"]*\"|'[^']*'){0,1000}+)>|<[/!?a-z][^>]*>",
    re.I | re.S,
)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_STOPS = re.compile(r"[.,;:!?¡¿…。，、！？]")

#: A path belongs to the article from this part of the best path's ratio on.
THRESHOLD = 0.1


class Path(NamedTuple):
    """A step below another path. Equal paths share one entry, and parents come before children."""

    parent: int
    element: str
    depth: int
    marked: bool


def text_blocks(page: str) -> tuple[list[Path], list[tuple[int, str]]]:
    """The page's paths of block elements, and its visible blocks in order: (path, text)."""
    paths = [Path(0, "", 0, False)]
    known: dict[tuple[int, str, bool], int] = {}
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # element, path, whether it is left out, whether it lies in an article
    n_open: Counter[str] = Counter()
    out: list[tuple[int, str]] = []
    held: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((stack[-1][1], text))

    def leave() -> str:
        name = stack.pop()[0]
        n_open[name] -= 1
        return name

    for token in _TOKEN.finditer(page, 0, page.rfind(">") + 1):
        if not stack[-1][2]:
            held.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name in ("br", "img"):
            held.append(" ")
        if name not in BLOCKS:
            continue
        close_block()
        if token["end"]:
            while n_open[name] and leave() != name:
                pass
        elif name not in EMPTY:
            while name in IMPLIED.get(stack[-1][0], ()):
                leave()
            _, parent, hidden, inside = stack[-1]
            labels = [x for found in _LABEL.findall(token["rest"]) for x in "".join(found).lower().split()]
            words = set() if name in TEXTS or name in ARTICLES else {w for label in labels for w in re.split(r"[-_]", label)}
            hidden |= bool(words & COMMENTS) or (name in SKIPPED and not (name == "header" and inside))
            key = parent, ".".join([name, *labels[:1]]), bool(words & MARKED)
            if key not in known:
                known[key] = len(paths)
                paths.append(Path(parent, name, paths[parent].depth + 1, paths[parent].marked or key[2]))
            stack.append((name, known[key], hidden, inside or name in ("main", "article")))
            n_open[name] += 1
    if not stack[-1][2]:
        held.append(page[at:])
    close_block()
    return paths, out


def main_text(page: str | None) -> str:
    """The article's blocks joined by blank lines; empty when the page is NULL or has none."""
    paths, blocks = text_blocks(page or "")
    if not blocks:
        return ""
    length: dict[int, float] = defaultdict(float)
    stops: dict[int, float] = defaultdict(float)
    nodes: dict[int, int] = defaultdict(int)
    containers = [paths[p].parent if paths[p].element in TEXTS else p for p, _ in blocks]
    for container, (_, text) in zip(containers, blocks, strict=True):
        length[container] += len(text)
        stops[container] += len(_STOPS.findall(text))
        nodes[container] += 1
    per_node = {c: length[c] / nodes[c] * (1 + stops[c] / nodes[c]) for c in nodes}
    order = [c for c in nodes if not paths[c].marked] or list(nodes)
    ratio = [per_node[c] * nodes[c] ** 0.5 for c in order]
    smooth = {c: 0.8 * r + 0.1 * (ratio[max(i - 1, 0)] + ratio[min(i + 1, len(ratio) - 1)]) for i, (c, r) in enumerate(zip(order, ratio, strict=True))}
    best = max(order, key=lambda c: smooth[c])
    # Much text tells which path is the best one, but a short path beside it may hold a single good paragraph.
    good = {c for c in nodes if per_node[c] >= 2 * THRESHOLD * per_node[best]}
    chosen = {c for c, r in zip(order, ratio, strict=True) if r >= 2 * THRESHOLD * smooth[best] or c in good}

    above = [best]  # from the best path up to the page
    while above[-1]:
        above.append(paths[above[-1]].parent)
    outermost = lambda *kinds: next((p for p in reversed(above) if paths[p].element in kinds), None)
    whole = outermost("article") or outermost("main") or (best if outermost("section", "div") else None)
    if whole:
        inside = {whole}
        for p in range(whole + 1, len(paths)):
            if paths[p].parent in inside:
                inside.add(p)
        chosen |= {c for c in nodes if c in inside and (not paths[c].marked or paths[whole].marked or c in good)}
        # Title and lead can stand beside that element: directly in the main element, or in the section around the body.
        outer = outermost("article", "main")
        depth = paths[outer].depth if outer else paths[whole].depth - 1
        chosen |= {c for c in above if c in nodes and paths[c].depth >= max(1, depth) and paths[c].element in ("article", "main", "section", "div")}
    return "\n\n".join(text for container, (_, text) in zip(containers, blocks, strict=True) if container in chosen)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) with the main text of every row's whole ``html``.

    White space inside a block becomes one space, character references are
    decoded. A NULL or empty page gives an empty text; NULL ids and urls are
    carried through; repeated rows give repeated results. Other columns are ignored.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.select("page_id", "url").schema}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.parts(batches, "html"):
            found = [main_text(x) for x in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", F.col("html")).mapInArrow(read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
