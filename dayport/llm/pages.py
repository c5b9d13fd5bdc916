"""Main text of web pages by differencing each page with its nearest neighbours.

Pages are sorted by host and URL path, so a page stands beside the ones whose
addresses are most like its own, which mostly share its template.  Each page
becomes a list of text lines, one for each block of its markup; the longest
common subsequence with a neighbour's lines is what the template put there, and
those lines are deleted.  Copies of a page are passed over for the next page that
differs.

Markup says more where it is there: lines in menus, headers, footers, sidebars,
notices, adverts, forms and reader comments go in any case, and where a page
marks its article, the article's own lines stay (two articles may quote the
same passage) and lines outside it go.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayport.llm.columns import text_or_empty
from dayport.session import ship_package

#: Elements whose content is no text of the page.
RAW = "script style noscript template iframe svg canvas object textarea select title audio video".split()
#: Elements that start a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, roles and words in class or id that mark what isn't the article.
ASIDE = frozenset("nav aside footer form dialog menu button head".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer disqus footer gdpr login menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promoted promotion recommended related "
    "replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toc toolbar widget".split()
)
#: Marks that an article may bear for its own headline.
HEADS = frozenset("header masthead topbar".split())

# What a tag holds after its name.  It ends at the next tag, so that broken markup is
# read once only.
_MORE = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(RAW)})\b{_MORE}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*+)(?P<more>{_MORE})>"
    r"|<[!?/][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\bhidden\b""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")
_TEXT, _ARTICLE = 0, 1
#: Most rows that are handed on together.
_ROWS = 1_000


def _role(name: str, more: str, in_article: bool) -> int | None:
    """Whether an element holds text or an article; None: what it holds goes."""
    if name in ASIDE or name == "header" and not in_article:
        return None
    role = _ARTICLE if name in ("article", "main") else _TEXT
    if more and not more.isspace():
        for key, *values in _ATTRIBUTE.findall(more):
            key, value = key.lower(), "".join(values).lower()
            if not key or key == "aria-hidden" and value == "true":
                return None
            if key == "role":
                if value in ROLES:
                    return None
                role = _ARTICLE if value in ("main", "article") else role
            elif key == "itemprop" and value == "articlebody":
                role = _ARTICLE
            elif key in ("class", "id") and name not in ("html", "body", "article", "main"):
                parts = set(_PART.findall(value))
                if parts & MARKS or parts & HEADS and not in_article:
                    return None
    return role


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The text lines of a page that its markup doesn't rule out, and whether each is in an article."""
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # name, keeps its text, is in an article
    opened: Counter = Counter()  # names on the stack
    keeps, article, at = True, False, 0

    def close() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                lines.append((text, article))
            parts.clear()

    def pop(index: int) -> tuple[bool, bool]:
        opened.subtract(name for name, *_ in stack[index:])
        del stack[index:]
        return stack[-1][1:] if stack else (True, False)

    for token in _TOKEN.finditer(html):
        if keeps and token.start() > at:
            parts.append(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name in BLOCKS:
            close()
        if token["end"]:
            if not opened[name]:
                continue
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    keeps, article = pop(i)
                    break
        elif name not in VOID:
            if name in BLOCKS and stack and stack[-1][0] == "p" or name == "li" and stack and stack[-1][0] == "li":
                keeps, article = pop(len(stack) - 1)
            role = _role(name, token["more"], article)
            if name in BLOCKS or role is None:
                keeps, article = keeps and role is not None, article or role == _ARTICLE
                stack.append((name, keeps, article))
                opened[name] += 1
    if keeps and at < len(html):
        parts.append(html[at:])
    close()
    return lines


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Places in ``page`` of the longest common subsequence with ``other``.

    The n-th copy of a line can only match the n-th copy on the other page.
    """

    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter = Counter()
        out = []
        for line in lines:
            seen[line] += 1
            out.append((line, seen[line]))
        return out

    place = {line: i for i, line in enumerate(numbered(other))}
    tails: list[int] = []
    ends: list[int] = []
    before: dict[int, int] = {}
    found = {i: place[line] for i, line in enumerate(numbered(page)) if line in place}
    for i, j in found.items():
        k = bisect_left(tails, j)
        before[i] = ends[k - 1] if k else -1
        tails[k:], ends[k:] = ([j], [i]) if k == len(tails) else ([j, *tails[k + 1 :]], [i, *ends[k + 1 :]])
    common, i = set(), ends[-1] if ends else -1
    while i >= 0:
        common.add(i)
        i = before[i]
    return common


def main_text(page: list[tuple[str, bool]], neighbours: list[list[str]]) -> str:
    """A page's lines without those its neighbours share, joined by line feeds."""
    if any(article for _, article in page):
        return "\n".join(line for line, article in page if article)
    lines = [line for line, _ in page]
    template = set().union(*(shared_lines(lines, other) for other in neighbours))
    return "\n".join(line for i, line in enumerate(lines) if i not in template)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pages to their main text.

    Copies (pages with the same lines throughout) show no template, so they wait
    together for the next page that differs.
    """
    before: tuple = (None, [])
    host, lines, copies = None, [], []  # the copies at hand: rows and pages

    def texts(after: tuple) -> list[tuple]:
        neighbours = [other[1] for other in (before, after) if other[0] == host and other[1]]
        known: dict[int, str] = {}
        for _, page in copies:
            if id(page) not in known:
                known[id(page)] = main_text(page, neighbours)
        return [(row, known[id(page)]) for row, page in copies]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r for r, _ in rows], kind), pa.array([t for _, t in rows], pa.string())], ["row", "text"])

    for batch in batches:
        kind, done = batch.schema.field(0).type, []
        for row, new_host, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
            page = page_lines(html)
            new = [line for line, _ in page]
            if not new:
                done.append((row, ""))
            elif new_host == host and new == lines:
                copies.append((row, copies[-1][1] if page == copies[-1][1] else page))
            else:
                done += texts((new_host, new))
                before = (host, lines)
                host, lines, copies = new_host, new, [(row, page)]
        for start in range(0, len(done), _ROWS):
            yield batch_of(done[start : start + _ROWS])
    done = texts((None, []))
    for start in range(0, len(done), _ROWS):
        yield batch_of(done[start : start + _ROWS])


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Replace the HTML of each page by ``text``, the main text of the page.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by line feeds in page order.  Null and empty
    pages give the empty text; pages without a URL form a host of their own.
    Other columns are kept; one named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html_col, "text")]
    address = F.coalesce(F.regexp_replace(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), F.lit(""))
    dealt = pages.select(
        F.struct(*others).alias("row"),
        F.lower(F.regexp_extract(address, r"^[^/?#]*", 0)).alias("host"),
        text_or_empty(html_col).alias("html"),
        F.substring(F.regexp_replace(address, r"[?#].*$", ""), 1, 200).alias("path"),
    )
    # Ranges of addresses, not whole hosts: a host with many pages spans several
    # tasks, and only a range's first and last page lack a neighbour.
    dealt = dealt.repartitionByRange("host", "path").sortWithinPartitions("host", "path", "row")
    schema = dealt.select("row").schema.add("text", "string")
    return dealt.select("row", "host", "html").mapInArrow(_extract, schema).select("row.*", "text")
