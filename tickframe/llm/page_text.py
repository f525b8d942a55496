"""Main text of web pages by comparing neighbouring pages of a site.

Pages of a host are ordered by URL path and each is compared with the nearest one
that is not a copy of it.  Their text lines are aligned by longest common
subsequence; what both pages share comes from the site's template and is deleted.
Lines inside an article may be quoted elsewhere, so only short ones are deleted, and
only if most articles nearby share them, as they do share bars and notes.  Lines
inside menus, forms, adverts or comments are never text, even if unique.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickframe.llm.staging import map_texts

# Pages compared in one run of neighbours, and the most runs there are.
SLICE_PAGES = 2_000
MOST_SLICES = 20_000

# Different pages looked at on either side of a page, and the pages that may wait
# for those after them when there are enough before.
VIEW = 4
MOST_WAITING = 200

# Copies of a page differ in so many words, or in one for so many letters of text.
COPY_WORDS = 5
COPY_LETTERS = 300

# Articles that have to share a line before it counts as part of the template.
ARTICLE_WITNESSES = 3

# Share bars and notes are short; a shared line of an article with more words is a quoted
# passage and stays.
MOST_TEMPLATE_WORDS = 12

# Alignments of more lines than this are split in two, which bounds their memory.
ALIGN_ROWS = 2_048

_TAG = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s"']+)))?""")
_WORD = re.compile(r"[a-z0-9]+")

# Elements whose content is not markup.
_RAW = frozenset({"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"})
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not end a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold an article's text.
_APART = frozenset(
    "nav footer aside dialog menu button select datalist object svg math canvas audio video template noscript "
    "head fieldset".split()
)
_APART_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Words for parts of a page that are set apart from the article.
_APART_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo related "
    "replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that may stand beside them in a class or id without changing what it names.
_NEUTRAL_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container form global group icons inner item items links "
    "list main outer page panel post posts primary secondary section signup site slot text thread top unit wrap wrapper".split()
)

APART, PLAIN, MAIN, ARTICLE = range(4)
# Inside an element that only its name sets apart, and inside an article there.
NAMED, NAMED_ARTICLE = -1, -2


def _sets_apart(name: str) -> bool:
    """Whether a whole class or id names a part set apart: ``site-footer`` does,
    ``has-sidebar`` and ``content-sidebar-wrap`` do not."""
    if name not in _judged_names:
        if len(_judged_names) > 1 << 14:
            _judged_names.clear()
        words = {word for word in _WORD.findall(name) if not word.isdigit()}
        _judged_names[name] = not words.isdisjoint(_APART_NAMES) and words <= _APART_NAMES | _NEUTRAL_NAMES
    return _judged_names[name]


_judged_names: dict[str, bool] = {}


def _kind(name: str, attributes: str, outer: int) -> int:
    """Where the text of an element belongs, given where its parent's does."""
    in_article = outer in (ARTICLE, NAMED_ARTICLE)
    if outer == APART or name in _APART or (name == "header" and not in_article):
        return APART
    named = name == "form"
    if attributes.strip():
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
        role = found.get("role", "").lower()
        if name not in ("html", "body"):
            if "hidden" in found:
                return APART
            names = f"{found.get('class', '')} {found.get('id', '')}".lower().split()
            named = named or role in _APART_ROLES or any(map(_sets_apart, names))
        if role in ("main", "article"):
            name = role
    if in_article:
        return APART if named and name != "main" else outer
    if name == "main":
        return MAIN
    if name == "article":
        return NAMED_ARTICLE if named or outer == NAMED else ARTICLE
    return NAMED if named else outer


def text_lines(html: str | None) -> list[tuple[str, int]]:
    """Blocks of text of a page in order, each with the kind of its element.

    Character references are decoded and white space inside a block becomes one
    space; scripts, styles, comments and tags are gone.  An article inside an
    element that only its name sets apart is a comment or a teaser if the page has
    an article or main part elsewhere, and the page's article if not."""
    lines: list[tuple[str, int]] = []
    text: list[str] = []
    stack: list[tuple[str, int]] = []  # open elements and what their text is
    kind, at, html = PLAIN, 0, html or ""

    def close_block() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            lines.append((block, kind))

    while tag := _TAG.search(html, at):
        text.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close_block()
        if tag[1]:
            if any(name == opened for opened, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in _RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        elif name not in _VOID and not (name in _INLINE and not tag[3].strip()):
            if name not in _INLINE and stack and stack[-1][0] == "p":
                stack.pop()  # a block element ends an open paragraph
                kind = stack[-1][1] if stack else PLAIN
            inside = _kind(name, tag[3], kind)
            if name in _INLINE and inside != kind:
                close_block()
            stack.append((name, inside))
        now = stack[-1][1] if stack else PLAIN
        if now != kind:
            close_block()
            kind = now
    text.append(html[at:])
    close_block()
    named_article = APART if any(kind >= MAIN for _, kind in lines) else ARTICLE
    known = {NAMED: APART, NAMED_ARTICLE: named_article}
    return [(line, known.get(kind, kind)) for line, kind in lines]


def _lengths(a: list, b: list) -> tuple[list[int], int]:
    """Bit-parallel alignment: after each line of ``a``, the places of ``b`` at
    which the common subsequence grows are 0."""
    places: dict = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, []
    for line in a:
        match = row & places.get(line, 0)
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    return rows, full


def shared_lines(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    low, found = 0, set()
    while low < min(len(a), len(b)) and a[low] == b[low]:
        found.add(low)
        low += 1
    high = 0
    while high < min(len(a), len(b)) - low and a[-1 - high] == b[-1 - high]:
        found.add(len(a) - 1 - high)
        high += 1
    in_b, in_a = set(b[low : len(b) - high]), set(a[low : len(a) - high])
    left = [i for i in range(low, len(a) - high) if a[i] in in_b]
    right = [line for line in b[low : len(b) - high] if line in in_a]
    if left and right:
        found.update(left[i] for i in _align([a[i] for i in left], right))
    return found


def _align(a: list, b: list) -> list[int]:
    if not a or not b:
        return []
    if len(a) > ALIGN_ROWS:  # split where both halves together share most
        middle = len(a) // 2
        head = format(_lengths(a[:middle], b)[0][-1], f"0{len(b)}b")[::-1]
        tail = format(_lengths(a[middle:][::-1], b[::-1])[0][-1], f"0{len(b)}b")[::-1]
        best, cut, before, after = -1, 0, 0, tail.count("0")
        for j in range(len(b) + 1):
            if before + after > best:
                best, cut = before + after, j
            if j < len(b):
                before += head[j] == "0"
                after -= tail[len(b) - 1 - j] == "0"
        return _align(a[:middle], b[:cut]) + [middle + i for i in _align(a[middle:], b[cut:])]
    rows, full = _lengths(a, b)
    found, j = [], len(b)
    for i in range(len(a) - 1, -1, -1):
        above = rows[i - 1] if i else full
        # The last growth before j, in this row and in the one above.
        mask = (1 << j) - 1
        here, there = (~rows[i] & mask), (~above & mask)
        if here.bit_count() > there.bit_count():
            j = here.bit_length() - 1
            while b[j] != a[i]:
                j -= 1
            found.append(i)
    return found[::-1]


class Page:
    """Text lines of a page, and those not set apart for a quick comparison."""

    def __init__(self, lines: list[tuple[str, int]]) -> None:
        self.lines = lines
        self.open = {line for line, kind in lines if kind != APART}
        self.size = sum(map(len, self.open))


def is_copy(a: Page, b: Page) -> bool:
    """Whether two pages have the same text but for a few words, such as a date,
    or but for lines that one of them lacks, as in a version for printing."""
    if a.lines == b.lines:
        return True
    if 2 * sum(map(len, a.open & b.open)) < max(a.size, b.size):
        return False
    own_a, own_b = (Counter(" ".join(own).split()) for own in (a.open - b.open, b.open - a.open))
    own = min((own_a - own_b).total(), (own_b - own_a).total())
    return own <= max(COPY_WORDS, min(a.size, b.size) // COPY_LETTERS)


def main_text(page: Page, others: list[Page]) -> str:
    """Text of a page without what it shares with other pages of its host, which
    come nearest first and are no copies of it.

    If the page marks an article, that is its text; otherwise its main part, or
    all lines that are not set apart.  A single page may quote an article, so its
    lines go only if they are short and the articles of several different pages share
    them, and most of those in view."""
    best = max((kind for _, kind in page.lines), default=APART)
    if best == APART:
        return ""
    shared: set[int] = set()
    if best == ARTICLE:
        places = [i for i, (_, kind) in enumerate(page.lines) if kind == ARTICLE]
        lines = [page.lines[i][0] for i in places]
        articles = [a for other in others if (a := [line for line, kind in other.lines if kind == ARTICLE])]
        votes = Counter(i for article in articles for i in shared_lines(lines, article))
        shared = {
            places[i] for i, n in votes.items()
            if n >= ARTICLE_WITNESSES and 2 * n > len(articles) and len(lines[i].split()) <= MOST_TEMPLATE_WORDS
        }
    else:
        lines = [line for line, _ in page.lines]
        found = (shared_lines(lines, [line for line, _ in other.lines]) for other in others)
        shared = next(filter(None, found), shared)
    return " ".join(line for i, (line, kind) in enumerate(page.lines) if kind == best and i not in shared)


def with_neighbours(pages: Iterator[tuple[str, dict, Page]]) -> Iterator[tuple[dict, Page, list[Page]]]:
    """Each row with its page and the nearest different pages of its host.

    Pages come as host, row and page in URL order.  Of each group of copies the
    first one stands for all, so a run of copies is compared with the pages
    before and after it."""
    host, made = None, 0
    different: deque[tuple[int, Page]] = deque(maxlen=2 * VIEW + 1)
    waiting: deque[tuple[int, dict, Page]] = deque()

    def first() -> tuple[dict, Page, list[Page]]:
        at, row, page = waiting.popleft()
        near = sorted(different, key=lambda x: (abs(x[0] - at), -x[0]))
        return row, page, [other for _, other in near if other is not page and not is_copy(page, other)]

    for now, row, page in pages:
        if now != host:
            while waiting:
                yield first()
            different.clear()
            host = now
        same = next((other for _, other in different if other.lines == page.lines), None)
        page = same or page
        if page.open and not same and not any(is_copy(page, other) for _, other in different):
            made += 1
            different.append((made, page))
        waiting.append((made, row, page))
        while waiting and (made - waiting[0][0] >= VIEW or (len(waiting) > MOST_WAITING and len(different) > VIEW)):
            yield first()
    while waiting:
        yield first()


def url_key(url: Column) -> Column:
    """Host and path of a URL in an order that puts neighbours side by side."""
    place = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$|/+(?=$|[?#])", "")
    host = F.lower(F.regexp_extract(place, r"^[^/]*", 0))
    return F.concat(host, F.lit("\u0001"), F.regexp_replace(F.regexp_extract(place, r"/.*$", 0), r"\.[a-z]{3,5}$", ""))


def split_points(keys: DataFrame, slice_pages: int) -> tuple[list[str], list[str]]:
    """Keys that cut the URL order into slices of about equal size, and keys
    spread over each slice, four for each.

    They are read off the pages with the smallest key hashes, a fixed sample
    that has 16 pages for each slice."""
    slices = min(MOST_SLICES, keys.count() // slice_pages + 1)
    if slices == 1:
        return [], []
    sample = keys.distinct().orderBy(F.xxhash64("key"), "key").limit(16 * slices)
    found = sorted(row["key"] for row in sample.collect())
    return found[16::16], found[::4]


def page_texts(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    slice_pages: int = SLICE_PAGES,
) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    The URL order is cut into slices that are worked on in parallel, so a host
    with a large share of all pages takes many tasks; a few pages of each slice
    are also sent to the slices beside it, where they are neighbours.  Null and empty
    pages have an empty text; pages without a URL are neighbours of one another;
    repeated rows each return a row.
    """
    chosen = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
        F.col(html_column).cast("string").alias("html"), url_key(F.col(url_column)).alias("key"),
    )
    points, spread = split_points(chosen.select("key"), slice_pages)
    line = pa.list_(pa.struct([("text", pa.string()), ("kind", pa.int8())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(3).to_pylist()
            lines = [[{"text": t, "kind": k} for t, k in text_lines(html.as_py())] for html in batch.column(2)]
            places = [bisect_right(points, key) for key in keys]
            known = [bisect_left(spread, key) for key in keys]
            sampled = [i for i, at in enumerate(known) if at < len(spread) and spread[at] == keys[i]]
            guests = [(i, at) for i in sampled for at in (places[i] - 1, places[i] + 1) if 0 <= at <= len(points)]
            full = pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int32()), *[batch.column(c) for c in (3, 0, 1)], pa.array(lines, line), pa.array([False] * len(keys))],
                names=["slice", "key", "page_id", "url", "lines", "guest"],
            )
            yield full
            if guests:
                sent = full.take(pa.array([i for i, _ in guests]))
                beside = pa.array([at for _, at in guests], pa.int32())
                columns = [beside, *sent.columns[1:5], pa.array([True] * len(guests))]
                yield pa.RecordBatch.from_arrays(columns, names=full.schema.names)

    kinds = dict(chosen.dtypes)
    ids = f"page_id {kinds['page_id']}, url string"
    id_type = to_arrow_type(chosen.schema["page_id"].dataType)
    parsed = map_texts(
        chosen, parse, f"slice int, key string, {ids}, lines array<struct<text:string,kind:tinyint>>, guest boolean"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pages() -> Iterator[tuple[str, dict, Page]]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                    page = Page([(x["text"], x["kind"]) for x in row.pop("lines")])
                    yield f"{row['slice']} {row['key'].split('\u0001')[0]}", row, page

        def rows() -> Iterator[tuple]:
            for row, page, others in with_neighbours(pages()):
                if not row["guest"]:
                    yield row["page_id"], row["url"], main_text(page, others)

        def packed(part: list[tuple]) -> pa.RecordBatch:
            ids, urls, texts = zip(*part, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(urls, pa.string()), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

        part, size = [], 0
        for row in rows():
            part.append(row)
            size += len(row[2])
            if size > 1 << 24 or len(part) == 10_000:
                yield packed(part)
                part, size = [], 0
        if part:
            yield packed(part)

    ordered = parsed.repartition("slice").sortWithinPartitions("slice", "key", "guest", "page_id")
    return map_texts(ordered, compare, f"{ids}, text string").withColumn("n_chars", F.length("text").cast("long"))
