"""Extract the main text of web pages with wrappers inferred per host and layout.

A page is read as a stream of text blocks, each named by the tags around it.
Runs of blocks fold into repeated groups, which gives a union-free regular
expression of the page.  The expressions of a host's pages are aligned one after
another, separately for each layout: blocks that some pages lack become optional, differing counts become
repeated groups, and differing texts become slots.  The wrapper so formed tells
the parts that carry a host's own text from those that all of its pages share.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import map_keyed, saved
from strata.llm.url_trust import host_and_path
from strata.operators.joins import lookup_join

# A tag ends at the first ">" outside a quoted value; quotes count only after "=", as in browsers.
_TAG_REST = r"""(?>[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+(?:>|\Z)"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({_TAG_REST})|<[/!?][^>]*+(?:>|\Z)|([^<]++|<)",
    re.I | re.S,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "title tr ul".split()
)
#: Blocks that a later one of the same line ends without an end tag.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Blocks that never hold main text, and words that mark others as such.
ASIDE_TAGS = frozenset("aside dialog footer form head menu nav title".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination popup promo promoted promotion related search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget widgets".split()
)
_WORDS = "|".join(sorted(ASIDE_WORDS))
#: Whole names of classes and ids that mark an aside: such a word, or one with what it belongs to or consists of.
_ASIDE_NAME = re.compile(
    rf"(?:(?:site|page|main|post|entry|top|primary|secondary|mobile|footer|header)[-_]+)?(?:{_WORDS})"
    r"(?:[-_]+(?:area|banner|bar|box|buttons|form|items|links|list|menu|notice|posts|section|widget))?"
)
_OTHER_ARTICLES = re.compile(r"[.](?:comments?|related|promo|promoted)(?:[-_]+[a-z]+)?(?=[./]|$)")
_MAIN = re.compile(r"(?:^|/)(?:article|main)(?=[./]|$)|(?:^|[./])main(?:-?content)?(?=[./]|$)")
# Blocks that only arrange others, and those that belong to the text around them.
_CONTAINERS = frozenset("html body div section center table tbody tr td".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Pages on which a text must stand before it counts as the host's own furniture.
_SHARED_BY = 4
_HOSTS_AT_ONCE = 5_000
# Blocks in a row that a repeated group may consist of.
_LONGEST_GROUP = 6
# Elements below so many others count as part of the one above.
_DEEPEST = 256


def page_blocks(page: str | None) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with its place: the open blocks and their marks.

    Character references are decoded and white space becomes single spaces.
    Markup that is never closed, or closed twice, is tolerated.
    """
    found: list[tuple[str, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, str]] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(("/".join([label for _, label in stack]), text))
        parts.clear()

    for match in _TOKEN.finditer(page or ""):
        text = match[5]
        if text is not None:
            parts.append(text)
            continue
        tag = (match[3] or "").lower()
        if tag not in BLOCKS:
            if tag in ("br", "img", "input", "button"):
                parts.append(" ")
            continue
        close_block()
        if match[2]:
            if any(tag == open_tag for open_tag, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        ends = _CLOSES.get(tag, ())
        if stack and stack[-1][0] in ends:
            while stack and stack[-1][0] in ends:
                stack.pop()
        if tag != "hr" and len(stack) < _DEEPEST:
            marks = " ".join(a or b or c for a, b, c in _MARKS.findall(match[4] or "")).lower().split()
            names = [re.sub(r"[^a-z_-]+", "", mark).strip("-_") for mark in marks]  # numbers differ from page to page
            stack.append((tag, ".".join([tag, *filter(None, names)])))
    close_block()
    return _free_article(found)


def _marked(label: str) -> bool:
    """Whether an element's class, id or role says that it is an aside."""
    tag, *marks = label.split(".")
    return tag not in ("html", "body", "main") and any(_ASIDE_NAME.fullmatch(m) for m in marks)


def _free_article(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The blocks; elements that are or hold the article or main element lose what marks them as asides."""
    freed = set()
    for wanted in ("article", "main"):
        for place in dict.fromkeys([place for place, _ in blocks if wanted in place]):
            labels = place.split("/")
            tags = [label.split(".")[0] for label in labels]
            if wanted not in tags:
                continue
            around = labels[: tags.index(wanted) + 1]
            if not (ASIDE_TAGS - {"form"}).isdisjoint(tags[: len(around)]):
                continue
            if wanted == "article" and _OTHER_ARTICLES.search("/".join(around)):  # a comment or a teaser
                continue
            freed |= {"/".join(around[: i + 1]) for i, label in enumerate(around) if tags[i] == "form" or _marked(label)}
            break
    if not freed:
        return blocks

    def plain(place: str) -> str:
        labels = place.split("/")
        whole = ["/".join(labels[: i + 1]) for i in range(len(labels))]
        return "/".join([label.split(".")[0].replace("form", "div") if w in freed else label for w, label in zip(whole, labels)])

    return [(plain(place), text) for place, text in blocks]


@lru_cache(maxsize=50_000)
def is_aside(place: str) -> bool:
    """True for a place inside navigation, adverts, forms, comments and the like."""
    inside = False
    for label in place.split("/"):
        tag = label.split(".")[0]
        if tag in ASIDE_TAGS or tag == "header" and not inside or _marked(label):
            return True
        inside = inside or tag in ("article", "main")
    return False


def page_layout(blocks: list[tuple[str, str]]) -> int:
    """A number for the kind of page: one with an article or main element, else by the container of most of its text."""
    own = [(place, len(text)) for place, text in blocks if not is_aside(place)]
    if any(_MAIN.search(place) for place, _ in own):
        return 0
    root = ""
    while True:
        below: dict[str, int] = {}
        for place, size in own:
            step, inner, _ = place[len(root) :].partition("/")
            if place.startswith(root) and (inner or step.split(".")[0] in _CONTAINERS):
                below[f"{root}{step}/"] = below.get(f"{root}{step}/", 0) + size
        if not below:
            return xxhash.xxh3_64_intdigest(root) >> 1 | 1
        best = max(below, key=lambda k: (below[k], k))
        if best[len(root) :].rstrip("/").split(".")[0] not in _CONTAINERS:
            return xxhash.xxh3_64_intdigest(root) >> 1 | 1
        root = best


# An item of a wrapper: place, optional, repeated, hash of its text or None for a slot, characters, pages.
Item = tuple[str, bool, bool, int | None, int, int]


def _add(items: list[Item], item: Item) -> None:
    """Append an item; if the last few places only repeat those before them, both runs become one repeated group."""
    items.append(item)
    length = 1
    while length <= min(_LONGEST_GROUP, len(items) // 2):
        before, last = items[-2 * length : -length], items[-length:]
        if [i[0] for i in before] != [i[0] for i in last]:
            length += 1
            continue
        items[-2 * length :] = [
            (a[0], a[1] and b[1], True, None, a[4] + b[4], max(a[5], b[5])) for a, b in zip(before, last)
        ]
        length = 1


def page_expression(blocks: list[tuple[str, str]]) -> list[Item]:
    """The expression of one page; sequences of places that come again fold into a repeated group."""
    items: list[Item] = []
    for place, text in blocks:
        _add(items, (place, False, False, xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")), len(text), 1))
    return items


def align(first: list[Item], second: list[Item]) -> list[Item]:
    """The wrapper that matches whatever either of two wrappers matches.

    Items of the same place are aligned by their longest common subsequence.  What
    only one side has becomes optional, or widens a neighbour of the same place
    into a repeated group.
    """
    out: list[Item] = []

    def both(a: Item, b: Item) -> None:
        text = a[3] if a[3] == b[3] else None
        _add(out, (a[0], a[1] or b[1], a[2] or b[2], text, a[4] + b[4], a[5] + b[5]))

    # Pages of a layout mostly begin and end alike, so only what lies between needs the table.
    start, n, m = 0, len(first), len(second)
    while start < min(n, m) and first[start][0] == second[start][0]:
        start += 1
    while min(n, m) > start and first[n - 1][0] == second[m - 1][0]:
        n, m = n - 1, m - 1
    for a, b in zip(first[:start], second[:start]):
        both(a, b)
    x, y = first[start:n], second[start:m]
    longest = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            same = x[i][0] == y[j][0]
            longest[i][j] = longest[i + 1][j + 1] + 1 if same else max(longest[i + 1][j], longest[i][j + 1])
    i = j = 0
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and x[i][0] == y[j][0]:
            both(x[i], y[j])
            i, j = i + 1, j + 1
        elif j == len(y) or i < len(x) and longest[i + 1][j] >= longest[i][j + 1]:
            _add(out, (x[i][0], True, *x[i][2:]))
            i += 1
        else:
            _add(out, (y[j][0], True, *y[j][2:]))
            j += 1
    for a, b in zip(first[n:], second[m:]):
        both(a, b)
    return out


def main_places(wrapper: list[Item]) -> list[str]:
    """The places of a layout's wrapper that hold main text.

    Within an article or main element everything counts but asides.  Without one,
    the blocks below the element that holds most of the varying text count, but for
    single blocks with the same text on many pages.
    """
    own = [item for item in wrapper if not is_aside(item[0])]
    within = [item for item in own if _MAIN.search(item[0])]
    if within:
        return sorted({item[0] for item in within})
    varying = [item for item in own if item[3] is None or item[5] < _SHARED_BY]
    if not varying:
        return sorted({item[0] for item in own})
    total, root = sum(item[4] for item in varying), ""
    while True:  # go down while one element holds nearly all of the text
        below: dict[str, int] = {}
        if any(i[0].startswith(root) and i[0][len(root) :].split(".")[0] in _PROSE and "/" not in i[0][len(root) :] for i in varying):
            break  # text of its own would be lost
        for place, *_, size, _pages in varying:
            if place.startswith(root) and place != root.rstrip("/"):
                step = place[len(root) :].split("/")
                if len(step) > 1:
                    below[root + step[0] + "/"] = below.get(root + step[0] + "/", 0) + size
        best = max(below, key=lambda k: (below[k], k), default=None)
        if best is None or below[best] < 0.7 * total:
            break
        root = best
    return sorted({item[0] for item in varying if item[0].startswith(root)})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``_host``, ``_layout`` and ``_places`` (of main text) from ``_host`` and ``_html`` of all pages.

    Every task aligns its own pages first and passes on one wrapper per host and layout; these
    are aligned in two steps, so no task reads the pages of a host together.
    Equal pages count once in a row.
    """
    schema = "_host string, _layout long, _part int, _wrapper string"

    def of_pages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[tuple[str, int], list[Item]] = {}
        part = TaskContext.get().partitionId()

        def written() -> pd.DataFrame:
            rows = [(*kind, part % 64, json.dumps(wrapper)) for kind, wrapper in wrappers.items()]
            wrappers.clear()
            return pd.DataFrame(rows, columns=["_host", "_layout", "_part", "_wrapper"])

        for rows in frames:
            for host, page in zip(rows["_host"], rows["_html"]):
                blocks = page_blocks(page)
                expression, kind = page_expression(blocks), (host, page_layout(blocks))
                known = wrappers.get(kind)
                wrappers[kind] = expression if known is None else align(known, expression)
            if len(wrappers) > _HOSTS_AT_ONCE:
                yield written()
        yield written()

    def aligned(rows: pd.DataFrame) -> list[Item]:
        wrapper: list[Item] | None = None
        for text in sorted(rows["_wrapper"]):
            other = [tuple(item) for item in json.loads(text)]
            wrapper = other if wrapper is None else align(wrapper, other)
        return wrapper or []

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"_host": rows["_host"].iloc[:1], "_layout": rows["_layout"].iloc[:1], "_part": 0, "_wrapper": json.dumps(aligned(rows))})

    def finished(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"_host": rows["_host"].iloc[:1], "_layout": rows["_layout"].iloc[:1], "_places": [main_places(aligned(rows))]})

    parts = pages.mapInPandas(of_pages, schema).groupBy("_host", "_layout", "_part").applyInPandas(merged, schema)
    return parts.groupBy("_host", "_layout").applyInPandas(finished, "_host string, _layout long, _places array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    The text is the page's article without menus, headers, footers, sidebars,
    notices, adverts, forms, comments and markup: its blocks in page order with an
    empty line between them.  A missing page has an empty text; pages without a host
    count as one host.
    """
    host, _ = host_and_path(F.col("url").cast("string"))
    source = pages.select("page_id", "url", host.alias("_host"), F.col("html").cast("string").alias("_html"))
    wrappers = saved(infer_wrappers(source.select("_host", "_html"))).withColumnsRenamed({"_host": "_of", "_layout": "_kind"})

    @F.pandas_udf("long")
    def layouts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_layout(page_blocks(page)) for page in batch], dtype="int64")

    def extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            texts = []
            for page, places in zip(rows["_html"], rows["_places"]):
                wanted = frozenset(places if places is not None else ())
                texts.append("\n\n".join([text for place, text in page_blocks(page) if place in wanted]))
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    laid_out = source.withColumn("_layout", layouts("_html"))
    joined = lookup_join(laid_out, wrappers, [F.col("_host"), F.col("_layout")], [F.col("_of"), F.col("_kind")])
    return map_keyed(
        joined.select("page_id", "url", "_html", "_places"), "page_id", extracted, "url string, text string, n_chars long"
    )
