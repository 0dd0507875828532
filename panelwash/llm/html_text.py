"""The visible text of web pages, laid out as a reader sees it.

A tree builder reads the tags, adds the end tags that HTML lets authors leave
out, and drops what no browser shows. A renderer then walks the tree: white
space collapses, blocks start on new lines, paragraphs are set apart by a blank
line, list items get a marker and indentation, and the cells of a table line
up in columns.

Defined results: a NULL page gives NULL, an empty page or one without visible
text gives an empty text; unclosed and unmatched tags never lose text; cells are
padded up to ``WIDEST_COLUMN`` characters, so that one long cell doesn't blow up
every row. Every row of the table counts as a page, also one that is repeated, and
an empty table gives an empty one. The time that a page takes grows with its length,
however deep its elements nest.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.sources.tables import read_table

WIDEST_COLUMN = 40

# Elements without content, and those whose content is not markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements that are never shown.
UNSEEN = frozenset("head title script style template noscript iframe noembed noframes object datalist".split())
# Drawings and formulas: a tag may close itself there, and these parts are never shown.
FOREIGN = ("svg", "math")
UNSEEN_FOREIGN = frozenset("desc defs metadata symbol annotation annotation-xml".split())
# Elements that start on a new line, and of these the ones with a blank line around them.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCK = APART | frozenset(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup hr"
    " html legend li main menu nav option search section summary caption".split())
# Labels of a drawing stand apart, too.
OWN_LINE = BLOCK | {"text"}

# What a start tag closes when it is open, and the elements that shield it from that.
LIST, TABLE = frozenset({"ul", "ol", "menu"}), frozenset({"table"})
CLOSES: dict[str, tuple[frozenset[str], frozenset[str]]] = {
    **{tag: (frozenset({"p"}), TABLE | {"button", "td", "th"}) for tag in BLOCK - {"option", "caption", "body", "html"}},
    "li": (frozenset({"li", "p"}), LIST | TABLE),
    "dt": (frozenset({"dt", "dd", "p"}), frozenset({"dl"}) | TABLE),
    "dd": (frozenset({"dt", "dd", "p"}), frozenset({"dl"}) | TABLE),
    "option": (frozenset({"option"}), frozenset({"select"})),
    "tr": (frozenset({"tr", "td", "th", "p", "caption"}), TABLE),
    "td": (frozenset({"td", "th", "p"}), TABLE | {"tr"}),
    "th": (frozenset({"td", "th", "p"}), TABLE | {"tr"}),
    **{tag: (frozenset({"tr", "td", "th", "thead", "tbody", "tfoot", "caption", "p"}), TABLE)
       for tag in ("thead", "tbody", "tfoot")},
}

# End tags that close table cells on their way, and what holds back all others.
WHOLE_TABLE = frozenset("table tr tbody thead tfoot body html".split())
CELL_WALLS = ("td", "th", "table")

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")


# Elements that may stand in a head; any other start tag ends it.
HEAD = frozenset("base link meta noscript script style template title".split())


def display_of(attributes: str, veiled: bool) -> tuple[bool, bool]:
    """Whether the attributes of a start tag remove the element with all it holds, and whether
    its own texts are invisible: that passes on from the parent, but an element can undo it."""
    lower = attributes.lower()
    if "hidden" not in lower and "none" not in lower and "visib" not in lower:
        return False, veiled
    removed = False
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden":
            removed |= value.strip("\"'").lower() != "until-found"
        elif name.lower() == "style":
            removed |= bool(NO_DISPLAY.search(value))
            if found := VISIBILITY.findall(value):
                veiled = found[-1].lower() in ("hidden", "collapse")
    return removed, veiled


class Node:
    """An element with its children, which are nodes and texts."""

    __slots__ = ("tag", "children", "veiled")

    def __init__(self, tag: str, veiled: bool = False):
        self.tag = tag
        self.children: list[Node | str] = []
        self.veiled = veiled

    def add_text(self, text: str) -> None:
        if text and not self.veiled:
            self.children.append(unescape(text) if "&" in text else text)


class OpenElements:
    """The elements that are open, with the depths of each tag, so that none has to be searched for."""

    def __init__(self, root: Node):
        self.stack = [root]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)

    def open(self, node: Node) -> None:
        self.depths[node.tag].append(len(self.stack))
        self.stack.append(node)

    def close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            self.depths[self.stack.pop().tag].pop()

    def deepest(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element with one of these tags, or 0."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)

    def end(self, tag: str) -> None:
        """Close the innermost ``tag``. The end of an inner element doesn't reach out of a table cell."""
        depth = self.deepest((tag,))
        if depth and (tag in WHOLE_TABLE or depth >= self.deepest(CELL_WALLS)):
            self.close_from(depth)

    def make_room(self, tag: str) -> None:
        """Close what the start of ``tag`` implies to have ended."""
        if tag in CLOSES:
            closed, shields = CLOSES[tag]
            shield = self.deepest(shields)
            outermost = [depths[at] for depths in map(self.depths.__getitem__, closed) if (at := bisect(depths, shield)) < len(depths)]
            if outermost:
                self.close_from(min(outermost))


def build_tree(html: str) -> Node:
    """The elements of a page that are displayed; others stay out with all they hold."""
    root = Node("")
    elements = OpenElements(root)
    at, size = 0, len(html)
    while at < size:
        found = TOKEN.search(html, at)
        elements.stack[-1].add_text(html[at:found.start()] if found else html[at:])
        if not found:
            break
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if found["close"]:
            elements.end(tag)
            continue
        if tag not in HEAD and tag != "head" and elements.stack[-1].tag == "head":
            elements.close_from(len(elements.stack) - 1)
        elements.make_room(tag)
        parent, attributes = elements.stack[-1], found["attributes"]
        foreign = elements.deepest(FOREIGN) > 0
        removed, veiled = display_of(attributes, parent.veiled) if attributes else (False, parent.veiled)
        node = Node(tag, veiled)
        if not removed and tag not in UNSEEN and not (foreign and tag in UNSEEN_FOREIGN):
            parent.children.append(node)
        if tag in VOID or foreign and attributes.endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            if tag in ("textarea", "xmp"):
                node.add_text(html[at:end.start()] if end else html[at:])
            at = end.end() if end else size
        else:
            elements.open(node)
    return root


class Lines:
    """Text under construction: collapsed white space, line breaks and blank lines."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.started = False

    def write(self, text: str, indent: str) -> None:
        if self.breaks and self.started:
            self.parts.append("\n" * self.breaks)
        if self.breaks or not self.started:
            self.parts.append(indent)
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space, self.started = 0, False, True

    def inline(self, text: str, indent: str) -> None:
        words = SPACE.sub(" ", text)
        bare = words.strip(" ")
        if words[:1] == " ":
            self.space = True
        if bare:
            self.write(bare, indent)
            self.space = words[-1] == " "

    def new_line(self, count: int = 1) -> None:
        self.breaks = max(self.breaks, count)
        self.space = False

    def text(self) -> str:
        return "".join(self.parts)


def row_lines(cells: list[list[str]], widths: list[int]) -> Iterator[str]:
    """The lines of a table row whose cells may have several lines each."""
    for line in zip_longest(*cells, fillvalue=""):
        yield " | ".join(part.ljust(width) for part, width in zip(line, widths)).rstrip()


def render(root: Node) -> str:
    """The text of a tree. Walks with a stack of its own, so depth is no limit."""
    lines = Lines()
    # Enclosing lists as [next number or None], the rows of open tables, and what surrounds open cells.
    lists: list[list] = []
    tables: list[list[list[list[str]]]] = []
    outside: list[tuple[Lines, list[list], str]] = []
    marker, pre = "", 0
    todo: list[tuple[Node | str, bool]] = [(root, False)]
    while todo:
        node, ends = todo.pop()
        indent = "  " * max(0, len(lists) - 1)
        if isinstance(node, str):
            if marker and node.strip():
                indent, marker = indent + marker, ""
            elif lists:
                indent += "  "
            if pre:
                for i, line in enumerate(node.split("\n")):
                    if i:
                        lines.new_line(lines.breaks + 1)
                    if line:
                        lines.write(line, indent)
            else:
                lines.inline(node, indent)
            continue
        tag = node.tag
        if not ends:
            if tag == "br":
                lines.new_line(lines.breaks + 1 if lines.started else 0)
                continue
            if tag in OWN_LINE:
                lines.new_line(2 if tag in APART and not (lists and tag in ("ul", "ol", "p")) else 1)
            if tag in ("ul", "ol", "menu"):
                lists.append([1 if tag == "ol" else None])
            elif tag == "li":
                number = lists[-1][0] if lists else None
                marker = "- " if number is None else f"{number}. "
                if number is not None:
                    lists[-1][0] += 1
            elif tag == "pre":
                pre += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                outside.append((lines, lists, marker))
                lines, lists, marker = Lines(), [], ""
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node.children))
            continue
        if tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag == "li":
            marker = ""
        elif tag == "pre":
            pre -= 1
        elif tag in ("td", "th") and tables:
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append([line.rstrip() for line in lines.text().split("\n") if line.strip()])
            lines, lists, marker = outside.pop()
        elif tag == "table":
            rows = tables.pop()
            columns = zip_longest(*rows, fillvalue=[])
            widths = [min(WIDEST_COLUMN, max((len(line) for cell in column for line in cell), default=0)) for column in columns]
            for row in rows:
                for text in row_lines(row, widths) if any(row) else ():
                    lines.new_line()
                    lines.write(text, indent + (marker or "  " * bool(lists)))
                    marker = ""
        if tag in OWN_LINE:
            lines.new_line(2 if tag in APART and not (lists and tag in ("ul", "ol", "p")) else 1)
    return lines.text()


def visible_text(html: str | None) -> str | None:
    """The text that a page shows."""
    return None if html is None else render(build_tree(html))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [visible_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The visible ``text`` of every page. Only id and HTML are read."""
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(_extract, "id bigint, text string").withColumnRenamed("id", id_col)


def run_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, source_dir, "pages"))
