"""Main text of web pages through inferred page wrappers.

Pages of one host come from few templates. Each page is read as a stream of
text blocks, and the streams of a host are aligned one after another into a
wrapper, a regular expression without alternatives: where two streams disagree
on structure, the odd blocks become optional or a repeated group; where they
disagree on words, the place becomes a text slot. Text that stays the same is
template. The article is the part of a page that holds most of the text in slots;
inside it nothing is dropped for being the same elsewhere.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body br button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
_EMPTY = frozenset(("br", "hr"))
_ITEMS = frozenset("p li dt dd tr td th option".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can hold a whole article.
_CONTAINERS = frozenset("html body main article section div center form fieldset dialog details table tbody tr td".split())
# Elements and class, id or role words of text that is not part of an article.
FURNITURE = frozenset("head title nav footer aside form button menu dialog fieldset".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice notices overlay pagination pager popup promo promoted recommended related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)


@dataclass(eq=False)
class Element:
    """An open element: its step in a path, whether its name or its words say
    furniture, and how much text it holds."""

    name: str
    step: str
    odd: bool
    worded: bool
    size: int = 0


@dataclass(frozen=True)
class Block:
    """A stretch of text, where it stands, and the share of it that is links."""

    path: str
    text: str
    linked: float
    furniture: bool
    within: tuple[Element, ...]


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; markup may be unclosed or cut off."""
    found: list[tuple[str, float, tuple[Element, ...]]] = []
    stack: list[Element] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, min(1.0, linked / len(text)), tuple(stack)))
            for element in stack:
                element.size += len(text)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        if name not in BLOCKS:
            continue
        flush()
        if name in _EMPTY:
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and stack[-1].name == "p" or name in _ITEMS and stack and stack[-1].name == name:
            stack.pop()  # a paragraph ends where the next block starts
        marks = " ".join(x for m in _MARK.finditer(token[4] or "") for x in m.groups() if x).lower()
        inside = any(x.name == "article" for x in stack)
        worded = not FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z]+", marks))
        stack.append(Element(name, f"{name}.{marks}" if marks else name, name in FURNITURE or name == "header" and not inside, worded))
    if at < len(page):
        add(page[at:])
    flush()
    around = _around_article(found)
    return [Block(">".join(x.step for x in within), text, linked, _is_furniture(within, around), within) for text, linked, within in found]


def _around_article(found: list[tuple[str, float, tuple[Element, ...]]]) -> set[int]:
    """The elements that hold the article, which are no furniture whatever they
    are called: those around the longest article element, else those with the
    main heading and nearly all text."""
    best, around = (False, False, 0), ()
    for _, _, within in found:
        for depth, element in enumerate(within):
            if element.name in ("article", "main"):
                rank = (not element.worded, element.name == "main", element.size)
                if rank > best:
                    best, around = rank, within[: depth + 1]
    if around:
        return set(map(id, around))
    total = sum(len(text) for text, _, within in found if not any(x.name in ("head", "title") for x in within))
    heading = next((set(map(id, within)) for _, _, within in found if any(x.name == "h1" for x in within)), None)
    elements = {id(x): x for _, _, within in found for x in within if x.name in _CONTAINERS}
    return {key for key, x in elements.items() if x.size >= 0.7 * total and (heading is None or key in heading)}


def _is_furniture(within: tuple[Element, ...], around: set[int]) -> bool:
    inside = False
    for x in within:
        if id(x) in around:
            inside = inside or x.name in ("article", "main")
        elif x.name not in ("html", "body", "article", "main") and (x.odd or x.worded and not (inside and (x.name == "section" or x.name in _HEADINGS))):
            return True
    return False


# A wrapper is a list of [path, text or None for a slot, optional, repeated].


def page_pattern(blocks: list[Block]) -> list[list]:
    """A page as a wrapper of its own, with repeats of up to four blocks folded."""
    pattern: list[list] = []
    for block in blocks:
        pattern.append([block.path, block.text, False, False])
        for width in range(1, 5):
            last, earlier = pattern[-width:], pattern[-2 * width : -width]
            if len(earlier) == width and [x[0] for x in last] == [x[0] for x in earlier]:
                for a, b in zip(earlier, last, strict=True):
                    a[1], a[3] = a[1] if a[1] == b[1] else None, True
                del pattern[-width:]
                break
    return pattern


def align(first: list[list], second: list[list]) -> list[list]:
    """One wrapper for the pages of both."""
    n, m = len(first), len(second)
    start = 0
    while start < min(n, m) and first[start][0] == second[start][0]:
        start += 1
    longest = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, start - 1, -1):
        for j in range(m - 1, start - 1, -1):
            longest[i][j] = longest[i + 1][j + 1] + 1 if first[i][0] == second[j][0] else max(longest[i + 1][j], longest[i][j + 1])
    merged, i, j = [], 0, 0
    while i < n or j < m:
        if i < n and j < m and first[i][0] == second[j][0]:
            a, b = first[i], second[j]
            merged.append([a[0], a[1] if a[1] == b[1] else None, a[2] or b[2], a[3] or b[3]])
            i, j = i + 1, j + 1
        elif j == m or i < n and longest[i + 1][j] >= longest[i][j + 1]:
            merged.append([first[i][0], first[i][1], True, first[i][3]])
            i += 1
        else:
            merged.append([second[j][0], second[j][1], True, second[j][3]])
            j += 1
    return merged


def template_texts(wrapper: list[list], pages: int) -> set[tuple[str, str]]:
    """Texts that are the same on every page; a single page shows none."""
    return {(path, text) for path, text, optional, _ in wrapper if text is not None and not optional} if pages > 1 else set()


def main_text(blocks: list[Block], template: set[tuple[str, str]]) -> str:
    """All text of the part of the page that holds most of the running text in
    slots, without the furniture inside. Text in an article or main element
    counts more, and template text less, but neither decides alone."""
    kept = [b for b in blocks if not b.furniture]
    weights = {id(b): _weight(b, template) for b in kept}

    def weight(some: list[Block]) -> float:
        return sum(weights[id(b)] for b in some)

    marked = False
    for name in ("main", "article"):
        inside = [b for b in kept if any(x.name == name for x in b.within)]
        if inside and 2 * weight(inside) >= weight(kept):
            kept, marked = inside, True
    if marked:
        return " ".join(b.text for b in kept)
    depth = 0
    while kept:
        parts: dict[int, list[Block]] = {}
        for b in kept:
            if len(b.within) > depth and b.within[depth].name in _CONTAINERS:
                parts.setdefault(id(b.within[depth]), []).append(b)
        largest = max(parts.values(), key=weight, default=[])
        # A heading beside the largest part belongs to it, except a site's name on top of every page.
        beside = [b for b in kept if len(b.within) == depth + 1 and b.within[depth].name in _HEADINGS]
        if any(depth > 2 or (b.path, b.text) not in template for b in beside) or 2 * weight(largest) <= weight(kept):
            break
        kept, depth = largest, depth + 1
    return " ".join(b.text for b in kept if b.linked < 0.5)


def _weight(block: Block, template: set[tuple[str, str]]) -> float:
    marked = any(x.name in ("article", "main") for x in block.within)
    return len(block.text) * (1.01 - block.linked) * (0.25 if (block.path, block.text) in template else 1) * (4 if marked else 1)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """`host`, `wrapper` and `n_pages` over all pages (`host`, `body`). Each task
    aligns the pages it reads; the few partial wrappers of a host are aligned
    in the end, so a host with most of the pages is no burden to one task."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list[list], int]] = {}
        for batch in batches:
            for host, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                pattern = page_pattern(page_blocks(body or ""))
                if pattern:
                    wrapper, n = known.get(host, (pattern, 0))
                    known[host] = (align(wrapper, pattern) if n else pattern, n + 1)
        rows = [(host, json.dumps(wrapper), n) for host, (wrapper, n) in known.items()]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["host", "wrapper", "n_pages"]).astype({"host": str, "wrapper": str, "n_pages": "int64"}))

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[list] = []
        for i, text in enumerate(sorted(parts["wrapper"])):
            wrapper = align(wrapper, json.loads(text)) if i else json.loads(text)
        return pd.DataFrame({"host": [parts["host"].iloc[0]], "wrapper": [json.dumps(wrapper)], "n_pages": [int(parts["n_pages"].sum())]})

    columns = "host string, wrapper string, n_pages long"
    return pages.select("host", "body").mapInArrow(partial, columns).groupBy("host").applyInPandas(combine, columns)


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`page_id`, `url` and the main `text` of every page, from its whole html.

    Blocks stand in page order with one space between them; white space inside
    a block is one space; character references are decoded. A null, empty or
    text-free page gives an empty text. Pages without a url share one wrapper.
    One row per input row; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^\w+://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("body"), host.alias("host"))
    wrappers = infer_wrappers(rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str | None, int | None], set] = {}
        for batch in batches:
            texts = []
            for body, wrapper, n in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                if (wrapper, n) not in known:
                    if len(known) > 10_000:
                        known = {}
                    known[wrapper, n] = template_texts(json.loads(wrapper), n) if wrapper else set()
                texts.append(main_text(page_blocks(body or ""), known[wrapper, n]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    both = rows.join(wrappers, "host", "left").select("page_id", "url", "body", "wrapper", "n_pages")
    return both.mapInArrow(extract, "page_id long, url string, text string")
