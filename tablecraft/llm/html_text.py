"""The visible text of web pages, laid out as a browser would show it.

A page is read tag by tag into a tree of open elements. End tags that HTML lets authors omit are implied, and
elements that a browser doesn't show are left out with all they hold. An element is laid out when it closes: runs of
text lose their surplus white space, blocks start on a line of their own, list items get their marker and table
cells line up in columns. All visible text is kept, menus and footers too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import load

#: As in browsers, a quote opens a string only where a value starts; anywhere else in a tag it is like a letter.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+"""
    r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>))|(?!\s*+=)))*+)>|<[!?/][^>]*>""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+)))?""")
_REMOVED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("head template noscript iframe object audio video canvas datalist".split())
#: Elements whose content is not markup, with whether it is shown.
_RAW = {"script": False, "style": False, "title": False, "textarea": True}
#: Blocks by the line ends that part them from their surroundings.
_BLOCKS = dict.fromkeys("html body address article aside dd details dialog div dt fieldset figcaption footer form "
                        "header hgroup li main nav search section summary tr option optgroup legend caption".split(), 1)
_BLOCKS |= dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol menu dl table blockquote pre figure hr".split(), 2)
_IN_TABLE = frozenset("td th tr thead tbody tfoot caption colgroup".split())
#: For a start tag: the open elements that it ends, and those beyond which it ends nothing.
_LISTS = frozenset(["ul", "ol", "menu", "table"])
_ENDS = {
    "li": (frozenset(["li"]), _LISTS),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl", "table"])),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
    "td": (frozenset(["td", "th", "caption", "colgroup"]), frozenset(["tr", "table"])),
    "tr": (frozenset(["tr", "caption", "colgroup"]), frozenset(["table"])),
    "tbody": (frozenset(["tbody", "thead", "tfoot", "caption", "colgroup", "tr"]), frozenset(["table"])),
    "body": (frozenset(["head"]), frozenset()),
}
_ENDS |= {"th": _ENDS["td"], "thead": _ENDS["tbody"], "tfoot": _ENDS["tbody"]}
_ENDS |= {tag: (frozenset(["p"]), frozenset(["table", "td", "th", "button"])) for tag in _BLOCKS
          if tag not in _ENDS and tag not in _IN_TABLE and tag != "html"}
#: As in browsers, elements nested deeper than this are not opened; their text belongs to the last that is.
_DEPTH = 512
#: Cells up to this width widen their column.
_CELL = 60


class _Element:
    """An open element. ``parts`` holds what it has shown so far: (text, line ends around it), 0 for running text.

    What is in a ``removed`` element never shows; in one that isn't ``shown``, elements can still be made visible.
    ``number`` is that of a list item, or of the last item of a list.
    """

    __slots__ = ("tag", "shown", "removed", "parts", "rows", "number")

    def __init__(self, tag: str, shown: bool, removed: bool = False, number: int | None = None):
        self.tag, self.shown, self.removed, self.number = tag, shown, removed, number
        self.parts, self.rows = [], []


def _opened(tag: str, attributes: str, around: _Element) -> _Element:
    """An element inside another one, with what its attributes say."""
    removed, shown, number = around.removed or tag in _HIDDEN, around.shown, None
    low = attributes.lower()
    if "hidden" in low or "style" in low or "start" in low:
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
        style = found.get("style", "")
        removed = removed or "hidden" in found or bool(_REMOVED.search(style))
        if visibility := _VISIBILITY.search(style):
            shown = visibility[1].lower() not in ("hidden", "collapse")
        if tag == "ol" and re.fullmatch(r"\s*-?[0-9]{1,9}\s*", found.get("start", "")):
            number = int(found["start"]) - 1
    if tag == "li" and around.tag == "ol":
        number = around.number = (around.number or 0) + 1
    return _Element(tag, shown and not removed, removed, number)


def _layout(parts: list[tuple[str, int]], keep_space: bool = False) -> str:
    """Join running text and blocks; blocks are parted by the larger of their and their neighbour's line ends."""
    out: list[str] = []
    run: list[str] = []
    gap = 0

    def flush() -> None:
        nonlocal gap
        text = "".join(run)
        if not keep_space:
            text = "\n".join(line.strip(" ") for line in text.split("\n")).strip("\n")
        if text.strip():
            out.append("\n" * max(gap, 1) if out else "")
            out.append(text)
            gap = 0
        run.clear()

    for text, ends in parts:
        if not ends:
            if not keep_space and run and run[-1].endswith(" "):
                text = text.lstrip(" ")
            run.append(text)
            continue
        flush()
        gap = max(gap, ends)
        if text.strip():
            out.append("\n" * gap if out else "")
            out.append(text)
            gap = ends
    flush()
    return "".join(out)


def _cell(parts: list[tuple[str, int]]) -> str:
    """The text of a table cell: on one line, unless it holds blocks, as cells do that only place parts of a page."""
    text = _layout(parts)
    return text if any(ends for _, ends in parts) else _SPACE.sub(" ", text)


def _table(rows: list[list[str]]) -> str:
    """Rows with aligned cells; cells of several lines follow each other."""
    widths = Counter()
    for row in rows:
        for i, cell in enumerate(row):
            if len(cell) <= _CELL:
                widths[i] = max(widths[i], len(cell))
    return "\n".join("\n".join(filter(None, row)) if any("\n" in cell for cell in row) else
                     "  ".join(c.ljust(widths[i]) for i, c in enumerate(row)).rstrip() for row in rows if any(row))


def _close(stack: list[_Element], open_tags: Counter) -> None:
    """Lay out the innermost element and hand its text to the one around it."""
    element = stack.pop()
    open_tags[element.tag] -= 1
    if element.removed:
        return
    tag, around = element.tag, stack[-1]
    if tag in ("td", "th") and (open_tags["tr"] > 0 or open_tags["table"] > 0):
        row = next(e for e in reversed(stack) if e.tag in ("tr", "table"))
        row.rows.append([_cell(element.parts)])
    elif tag == "tr" and open_tags["table"]:
        table = next(e for e in reversed(stack) if e.tag == "table")
        table.rows.append([cell for cells in element.rows for cell in cells])
        around.parts.extend(element.parts)
    elif tag in _BLOCKS:
        text = _layout(element.parts, tag == "pre")
        if element.rows:
            # The cells of a row without a table still lie in one row.
            rows = [[cell for cells in element.rows for cell in cells]] if tag == "tr" else element.rows
            text = "\n".join(filter(None, [text, _table(rows)]))
        if tag == "li" and text:
            mark = "- " if element.number is None else f"{element.number}. "
            text = mark + text.replace("\n", "\n" + " " * len(mark))
        around.parts.append((text, 1 if tag in _LISTS and around.tag == "li" else _BLOCKS[tag]))
    else:
        around.parts.extend(element.parts)


def visible_text(page: str | None) -> str:
    """The visible text of an HTML page; a null page has none. Broken markup is read as far as it goes."""
    page = page or ""
    stack, open_tags, at = [_Element("html", True)], Counter(), 0

    def add(text: str) -> None:
        if text and stack[-1].shown:
            text = html.unescape(text).replace("\xa0", " ") if "&" in text else text
            stack[-1].parts.append((text if open_tags["pre"] > 0 else _SPACE.sub(" ", text), 0))

    while found := _TAG.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, attributes = found[2].lower(), found[3]
        if found[1]:
            if open_tags[tag] > 0:
                barrier = "table" if tag not in _IN_TABLE and tag != "table" and open_tags["table"] > 0 else None
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in (tag, barrier))
                if stack[depth].tag == tag:
                    while len(stack) > depth:
                        _close(stack, open_tags)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            if _RAW[tag]:
                add(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
            continue
        ended, barriers = _ENDS.get(tag, (frozenset(), frozenset()))
        if any(open_tags[t] > 0 for t in ended):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in barriers:
                    break
                if stack[i].tag in ended:
                    while len(stack) > i:
                        _close(stack, open_tags)
        if tag in _VOID:
            if tag == "br" and stack[-1].shown:
                stack[-1].parts.append(("\n", 0))
            elif tag == "hr" and stack[-1].shown:
                stack[-1].parts.append(("", 2))
        elif len(stack) < _DEPTH:
            stack.append(_opened(tag, attributes, stack[-1]))
            open_tags[tag] += 1
    add(page[at:])
    while len(stack) > 1:
        _close(stack, open_tags)
    return _layout(stack[0].parts + ([(_table(stack[0].rows), 1)] if stack[0].rows else []))


def render(page: Column) -> Column:
    """The visible text of a column of HTML pages."""
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(visible_text)

    return F.pandas_udf(of_batches, "string")(page)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and visible ``text`` of each row of ``pages``. A null page has an empty text."""
    return pages.select("page_id", "url", render(F.coalesce("html", F.lit(""))).alias("text"))


def run_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(load(spark, data_dir, "pages"))
