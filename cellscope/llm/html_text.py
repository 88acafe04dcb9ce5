"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element gives one line.  Text that
belongs to menus, headers, footers, sidebars, notices, adverts, forms and
comments has no length, nor has text outside an article where the page
marks one.  The lengths are summed over a sliding window of lines; the text
starts where the sum surges, ends where it dives, and lies between.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.text import record_batch, strings, type_of

WINDOW_LINES = 3
SURGE = 60  # characters in a window where text begins, on pages that mark no article

# Every alternative ends at the end of the page at the latest, and none gives back what it took, so a page is
# scanned once however broken it is.  A quote that is never closed is an ordinary character.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
                   r"|<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

# Elements whose content is no markup, and is never shown as text.
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object", "canvas")
RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW}
NO_TEXT = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "label"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end where one of these starts, or where their parent ends.
BLOCKS = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
          "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}, "option": {"option"}}
# Class names, ids and roles that mark text which is not the page's own.  Only whole names count: a
# wrapper called with-sidebar or has-comments holds the page's text.
NOT_MAIN = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
            "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "nav",
            "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related",
            "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
            "complementary", "contentinfo", "dialog",
            "ad-banner", "ad-container", "ad-slot", "breadcrumb-trail", "comment-form", "comment-list", "comments-area",
            "comments-section", "cookie-banner", "cookie-consent", "cookie-notice", "left-sidebar", "main-menu", "main-nav",
            "nav-menu", "newsletter-signup", "page-footer", "related-articles", "related-posts", "right-sidebar",
            "search-form", "share-buttons", "sidebar-left", "sidebar-right", "site-footer", "site-header", "site-nav",
            "social-links", "social-share"}


def _is_boilerplate(attributes: str) -> bool:
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if not NOT_MAIN.isdisjoint(value.split()):
            return True
    return False


def _elements_around(page: str, place: int) -> set[int]:
    """Where the elements start that are open at the tag at ``place``, and that tag's own place."""
    open_: list[tuple[str, int]] = []
    count: dict[str, int] = {}
    at = 0
    while (m := TOKEN.search(page, at)) and m.start() < place:
        at = m.end()
        if not m[2]:
            continue
        name, closing = m[2].lower(), bool(m[1])
        if closing:
            while count.get(name):
                last, _ = open_.pop()
                count[last] -= 1
                if last == name:
                    break
        elif name in RAW_END:
            if not m[3].endswith("/"):
                end = RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
        elif name not in VOID:
            open_.append((name, m.start()))
            count[name] = count.get(name, 0) + 1
    return {start for _, start in open_} | {place}


def lines_of(page: str, shown: Set[int] = frozenset()) -> tuple[list[tuple[str, int, bool]], bool, int | None]:
    """Lines (text, characters in links, in an article) without boilerplate; whether the page marks an article.

    Elements that start at a place in ``shown`` are never boilerplate.  The
    third value is where the page's main element or article starts if it was
    left out with the boilerplate: articles in comments or sidebars do not
    count beside another one.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = in_link = in_main = 0
    found: set[str] = set()
    hidden: dict[str, int] = {}  # first main element and articles inside boilerplate

    def hide(name: str, place: int) -> None:
        hidden.setdefault("inner article" if name == "article" and in_main else name, place)

    skipped = ""  # the boilerplate element that is open
    around: Counter[str] = Counter()  # open elements outside it
    within: Counter[str] = Counter()  # open elements inside it, itself included
    at = 0

    def text(end: int) -> None:
        nonlocal linked
        if not skipped and end > at:
            parts.append(page[at:end])
            linked += (end - at) * bool(in_link)

    def end_line() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if line:
            lines.append((line, linked, in_main > 0))
        parts.clear()
        linked = 0

    while m := TOKEN.search(page, at):
        text(m.start())
        at = m.end()
        if not m[2]:
            continue
        name, closing = m[2].lower(), bool(m[1])
        if name in RAW_END and not closing:
            if not m[3].endswith("/"):
                end = RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        if skipped:
            if closing:
                ended = not within[name] and around[name] > 0 and name not in INLINE
                if within[name]:
                    within[name] -= 1
                    skipped = skipped if within[skipped] else ""
            else:
                ended = name in ENDED_BY.get(skipped, ()) and within.total() == 1
                if not ended and name in MAIN:
                    hide(name, m.start())
                if not ended and name not in VOID and (name == skipped or name not in ENDED_BY):
                    within[name] += 1
            if not ended:
                continue
            skipped = ""
        if name not in INLINE:
            end_line()
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closing
        if not closing and name not in VOID and name != "body" and name != "html" and m.start() not in shown:
            inner = name in NO_TEXT and not (name == "header" and in_main)
            if inner or m[3] and _is_boilerplate(m[3]):
                if name in INLINE:
                    parts.append(" ")
                skipped, within = name, Counter([name])
                if name in MAIN:
                    hide(name, m.start())
                continue
        if closing:
            around[name] -= around[name] > 0
        elif name not in VOID:
            around[name] += 1
        if name in MAIN:
            in_main = max(0, in_main + (-1 if closing else 1))
            found.add(name)
    text(len(page))
    end_line()
    missed = None if "main" in found else hidden.get("main")
    if missed is None and "article" not in found and sum(len(line) for line, _, inside in lines if inside) < SURGE:
        missed = hidden.get("inner article" if "main" in found else "article")
    return lines, bool(found), missed


def text_between(lengths: list[int], surge: int, window: int = WINDOW_LINES) -> list[bool]:
    """Which lines lie in a window whose lengths sum to at least ``surge``, between its surge and its dive."""
    keep = [False] * len(lengths)
    total = 0
    for i, n in enumerate(lengths):
        total += n - (lengths[i - window] if i >= window else 0)
        if total >= surge or i < window - 1 and i == len(lengths) - 1:
            for j in range(max(0, i - window + 1), i + 1):
                keep[j] = True
    return keep


def main_text(page: str) -> str:
    """The page's own text, one line a block; empty if there is none."""
    lines, marked, missed = lines_of(page)
    if missed is not None:
        lines, marked, _ = lines_of(page, _elements_around(page, missed))
    if marked:
        lengths = [len(text) * inside for text, _, inside in lines]
        keep = text_between(lengths, 1)
        return "\n".join(text for (text, _, _), n, k in zip(lines, lengths, keep) if k and n)
    lengths = [max(0, len(text) - linked) for text, linked, _ in lines]
    largest = max((sum(lengths[i:i + WINDOW_LINES]) for i in range(len(lengths))), default=0)
    keep = text_between(lengths, max(1, min(SURGE, largest)))
    # Lines that are nothing but links belong to the text if it goes on after them, else to a menu beside it.
    out: list[str] = []
    links: list[str] = []
    for (text, _, _), n, k in zip(lines, lengths, keep):
        if k and n:
            out += [*links, text] if out else [text]
        links = [*links, text] if k and not n else []
    return "\n".join(out)


def extract(df: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``df`` with its html replaced by ``text`` and ``n_chars``, the code points of it; other columns stay.

    Null, empty and broken pages give what text they have, or an empty one.
    Time grows with the length of a page, whatever it holds.
    """
    rest = [c for c in df.columns if c not in (html_col, "text", "n_chars")]
    pages = df.select(*rest, html_col)
    fields = ", ".join(f"`{c}` {type_of(df, c)}" for c in rest)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(p) for p in strings(batch.column(len(rest)))]
            yield record_batch(dict(zip(rest, batch.columns)) | {"text": pa.array(text, pa.string())})

    return pages.mapInArrow(run, f"{fields}, text string").withColumn("n_chars", F.length("text").cast("bigint"))
