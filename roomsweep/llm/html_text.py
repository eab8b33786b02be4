"""HTML to text by layout: build the element tree, then write what a browser would show, block by block."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose content a browser does not show.
HIDDEN = frozenset("head title script style template noscript object iframe canvas audio video datalist meta link".split())
#: Elements of drawings and formulas whose content a browser does not show where it stands.
NOT_DRAWN = frozenset("defs desc metadata title symbol clippath mask marker pattern filter annotation annotation-xml mphantom".split())
#: Elements of drawings and formulas that hold HTML again.
ISLANDS = frozenset("foreignobject desc title annotation-xml mi mn mo ms mtext".split())
#: Elements whose end also ends what HTML in a drawing or formula left open.
ENDS_ISLAND = frozenset("svg math table caption thead tbody tfoot tr td th".split())
#: Start tags that end a drawing or formula that was left open.
ENDS_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
                         "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
#: Elements that stand apart from the text around them without a line of their own.
APART = frozenset("text mtd mfrac".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title iframe noscript xmp".split())
#: Start tags that leave an open head open; all others, and text, begin the body.
IN_HEAD = frozenset("base link meta title style script noscript noframes template".split())
#: Blocks, by the number of empty lines that set them apart.
BLOCKS = dict.fromkeys("html body div section article aside header footer nav main address form fieldset details "
                       "summary figcaption li dt dd caption center legend option".split(), 0)
BLOCKS |= dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl menu pre blockquote figure table hr".split(), 1)
LISTS, CELLS, PARTS = frozenset(("ul", "ol", "menu")), frozenset(("td", "th")), frozenset(("thead", "tbody", "tfoot"))
#: A start tag of the key ends open elements of the first set, looking no further than one of the second.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"tr", "table"}), "th": (CELLS, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
    **{part: (PARTS | {"caption"}, {"table"}) for part in PARTS},
}
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(BLOCKS) - {"html", "body", "caption", "option", "legend"}
#: Cells of more characters do not widen their column.
WIDEST = 80

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
NO_BOX = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
#: References to a character by number, with needless zeros and the digits that count.
NUMBERED = re.compile(r"&#([xX]?)0*([0-9a-fA-F]+)")
SPACE = re.compile(r"[ \t\n\r\f]+")


def unescaped(value: str) -> str:
    """``value`` with its character references resolved; numbers beyond all characters give the replacement character."""
    if "&#" in value:
        value = NUMBERED.sub(lambda m: f"&#{m[1]}{m[2]}" if len(m[2]) < 9 else "\ufffd", value)
    return html.unescape(value)


class Element:
    """``around`` and ``inside`` say what the element stands in and holds: "svg", "text" of a drawing, "math", or "" for HTML."""

    __slots__ = ("around", "attributes", "children", "inside", "tag")

    def __init__(self, tag: str, attributes: str = "", around: str = ""):
        self.tag, self.children, self.around = tag, [], around
        if tag == "svg" or tag == "math" and not around or tag == "text" and around == "svg":
            self.inside = tag
        else:
            self.inside = "" if tag in ISLANDS else around
        self.attributes = {name.lower(): unescaped(value.strip("\"'")) for name, value in ATTRIBUTE.findall(attributes)} if attributes.strip(" /\n") else {}

    def shown(self) -> bool:
        a = self.attributes
        if (self.around or self.inside) and a.get("display") == "none" or self.tag == "dialog" and "open" not in a:
            return False
        return not (self.tag in HIDDEN or self.around and self.tag in NOT_DRAWN or a and ("hidden" in a or NO_BOX.search(a.get("style", ""))))

    def visible(self, inherited: bool) -> bool:
        """Whether text directly in the element can be seen; elements inside a hidden one can be visible again."""
        if not self.attributes:
            return inherited
        said = VISIBILITY.search(self.attributes.get("style", ""))
        said = said[1] if said else self.attributes.get("visibility") if self.around or self.inside else None
        return inherited if said is None else said.lower() == "visible"


class OpenElements(list):
    """The elements that are open, outermost first, and where those of each tag stand."""

    def __init__(self, root: Element):
        super().__init__([root])
        self.places: dict[str, list[int]] = {}

    @staticmethod
    def names(element: Element) -> tuple[str, ...]:
        return (element.tag, "an island") if element.around and not element.inside else (element.tag,)

    def append(self, element: Element) -> None:
        for name in self.names(element):
            self.places.setdefault(name, []).append(len(self))
        super().append(element)

    def pop(self) -> None:
        for name in self.names(super().pop()):
            self.places[name].pop()

    def innermost(self, tags) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)


def build_tree(page: str) -> Element:
    """The elements of ``page``, with the end tags put in that HTML lets authors leave out."""
    root = Element("")
    open_elements, at = OpenElements(root), 0

    def close(tags, bounds) -> None:
        """End the innermost element of ``tags``, unless one of ``bounds`` or HTML in a drawing is open within it."""
        found = open_elements.innermost(tags)
        if found and found >= open_elements.innermost(bounds) and (
                not tags.isdisjoint(ENDS_ISLAND) or found >= open_elements.innermost(["an island"])):
            while len(open_elements) > found:
                open_elements.pop()

    def add_text(value: str) -> None:
        value = unescaped(value)
        if open_elements[-1].tag == "head" and value.strip(" \t\n\r\f"):
            open_elements.pop()
        if open_elements[-1].inside != "svg":  # drawings show text in their text elements only
            open_elements[-1].children.append(value)

    while match := TOKEN.search(page, at):
        if match.start() > at:
            add_text(page[at:match.start()])
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            if open_elements[-1].inside and match[0].startswith("<![CDATA["):
                end = page.find("]]>", match.start())
                at = end + 3 if end >= 0 else len(page)
                open_elements[-1].children += [page[match.start() + 9:end if end >= 0 else at]] * (open_elements[-1].inside != "svg")
            continue
        if match[1]:
            if tag == "br":
                open_elements[-1].children.append(Element("br"))
            else:
                close({tag}, CELLS | {"table"} if tag not in CELLS | PARTS | {"tr", "table"} else {"table"} - {tag})
            continue
        if tag in ENDS_DRAWING:
            while open_elements[-1].inside:
                open_elements.pop()
        if around := open_elements[-1].inside:
            element = Element(tag, match[3], around)
            open_elements[-1].children.append(element)
            if not match[3].endswith("/"):
                open_elements.append(element)
            continue
        if open_elements[-1].tag == "head" and tag not in IN_HEAD:
            open_elements.pop()
        if tag in ENDS_PARAGRAPH:
            close({"p"}, CELLS | {"table", "caption", "button"})
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        element = Element(tag, match[3])
        open_elements[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            element.children.append(unescaped(page[at:end.start() if end else len(page)]))
            at = end.end() if end else len(page)
        elif tag not in VOID and not (element.inside and match[3].endswith("/")):
            open_elements.append(element)
    if at < len(page):
        add_text(page[at:])
    return root


class Flow:
    """Lines of text in the making; ``indent`` and ``marker`` belong to the list item that is open."""

    def __init__(self):
        self.lines, self.line, self.gap, self.indent, self.marker = [], "", 0, 0, ""

    def text(self, value: str, preformatted: bool) -> None:
        if preformatted:
            first, *rest = value.replace("\r\n", "\n").split("\n")
            self.line += first
            for part in rest:
                self.end_line(empty=True)
                self.line = part
            return
        value = SPACE.sub(" ", value)
        self.line += value[1:] if value.startswith(" ") and (not self.line or self.line.endswith(" ")) else value

    def end_line(self, empty: bool = False) -> None:
        line, self.line = self.line.rstrip(), ""
        if line or empty:
            if self.lines:
                self.lines += [""] * self.gap
            self.gap = 0
            start = " " * max(0, self.indent - len(self.marker)) + self.marker
            self.lines.append((start + line).rstrip())
            self.marker = ""

    def block(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)


def aligned(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    """Rows of cells (lines, columns spanned) as lines with the columns below each other."""
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for lines, span in row:
            if span == 1:
                widths[column] = max([widths.get(column, 0), *(len(x) for x in lines if len(x) <= WIDEST)])
            column += span
    out = []
    for row in rows:
        for k in range(max((len(lines) for lines, _ in row), default=0)):
            column, parts = 0, []
            for lines, span in row:
                width = sum(widths.get(c, 0) for c in range(column, column + span)) + 2 * (span - 1)
                parts.append((lines[k] if k < len(lines) else "").ljust(width))
                column += span
            out.append("  ".join(parts).rstrip())
    return out


def visible_text(page: str | None) -> str:
    """All text that ``page`` shows, in order, laid out in lines.

    Blocks start on lines of their own, with an empty line around paragraphs, headings, lists and tables;
    list items have a dash or their number and are indented by depth; table cells stand in columns.
    Null and empty pages give an empty text.
    """
    flows, tables, lists, preformatted = [Flow()], [], [], 0
    can_return = "visible" in (page or "").lower()  # else nothing within a hidden element is seen
    todo: list[tuple[bool, Element | str, bool]] = [(True, build_tree(page or ""), True)]
    while todo:
        opening, node, seen = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if seen:
                flow.text(node, preformatted > 0)
            continue
        tag = node.tag
        if opening:
            seen = node.visible(seen)
            if not node.shown() or tag == "input" or not seen and not can_return:
                continue
            todo.append((False, node, seen))
            children = node.children
            if tag == "details" and "open" not in node.attributes:
                children = [child for child in children if isinstance(child, Element) and child.tag == "summary"][:1]
            if node.around and tag == "switch":  # alternatives, of which the first is shown
                children = [child for child in children if isinstance(child, Element)][:1]
            elif tag == "mfrac":
                children = [part for child in children for part in (child, " ")]
            todo += [(True, child, seen) for child in reversed(children)]
        if node.around:
            if tag in APART or tag == "tspan" and "x" in node.attributes:
                flow.text(" ", False)
            continue
        if tag == "br" and opening:
            flow.end_line(empty=seen)
        elif tag in CELLS and tables:
            if opening:
                flows.append(Flow())
            else:
                flow.end_line()
                span = node.attributes.get("colspan", "1")
                flows.pop()
                tables[-1] = tables[-1] or [[]]
                tables[-1][-1].append((flow.lines, min(max(int(span), 1), 1000) if span.isascii() and span.isdigit() and len(span) < 5 else 1))
        elif tag == "tr" and tables:
            if opening:
                tables[-1].append([])
        elif tag in BLOCKS:
            flow.block(BLOCKS[tag] if not (tag in LISTS and lists) else 0)
            if tag == "table" and opening:
                tables.append([])
            elif tag == "table":
                for line in aligned(tables.pop()):
                    flow.line = line
                    flow.end_line(empty=True)
                flow.block(1)
            elif tag in LISTS:
                if opening:
                    start = node.attributes.get("start", "1")
                    lists.append(int(start) if tag == "ol" and start.isascii() and start.isdigit() and len(start) < 10 else 1 if tag == "ol" else None)
                    flow.indent += 2 + (tag == "ol")
                else:
                    lists.pop()
                    flow.indent -= 2 + (tag == "ol")
            elif tag == "li":
                flow.marker = ("- " if not lists or lists[-1] is None else f"{lists[-1]}. ") if opening else ""
                if opening and lists and lists[-1] is not None:
                    lists[-1] += 1
            elif tag == "pre":
                preformatted += 1 if opening else -1
    flows[0].end_line()
    return "\n".join(flows[0].lines).strip("\n")


def extract_text(pages: DataFrame, page_id: str = "page_id", markup: str = "html") -> DataFrame:
    """``page_id, text`` for each row: the text that the page shows, as ``visible_text`` lays it out.

    Null and empty pages have an empty text; markup that breaks off counts up to its end. Repeated rows are
    each rendered; other columns are ignored.
    """
    schema = T.StructType([T.StructField("page_id", pages.schema[page_id].dataType), T.StructField("text", T.StringType())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page_id", "text"])

    return pages.select(F.col(page_id).alias("page_id"), F.col(markup).cast("string").alias("html")).mapInArrow(render, schema)
