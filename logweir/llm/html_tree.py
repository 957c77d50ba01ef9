"""A lenient HTML tree builder that infers omitted optional tags.

It follows the parts of the HTML standard that affect text placement and produces a tree for any input.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Limit nesting depth, as browsers do. Deeper elements become siblings, so their text is preserved.
MAX_DEPTH = 128

# Categories of elements, from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
        "hgroup hr li listing main nav p pre search section summary table xmp".split()
    )
)
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_CONTAINERS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = ROW_GROUPS | CELLS | {"caption", "tr"}
_SCOPES = CELLS | {"caption", "object", "table", "template"}
_STRUCTURE = BLOCKS | _SCOPES | _TABLE_PARTS
_ITEM_SCOPES = _STRUCTURE - {"address", "div", "p"}

# These tags do not affect the text: head-only elements are invisible wherever they appear.
_IGNORED = frozenset({"body", "col", "colgroup", "head", "html"})

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "optgroup": {"optgroup", "option"},
    "option": {"option"},
    "rp": {"rp", "rt"},
    "rt": {"rp", "rt"},
}

_MARKUP = re.compile(
    r"""<(?: (?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT
}


@dataclass
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def elements(self, tags: Collection[str]) -> Iterator["Element"]:
        """Iterate over the direct child elements whose name is in ``tags``."""
        return (
            child
            for child in self.children
            if isinstance(child, Element) and child.name in tags
        )


class Page(NamedTuple):
    """A parsed page: an unnamed ``root`` element and all ``style`` elements outside templates."""

    root: Element
    style_sheets: list[Element]


def parse(html: str) -> Page:
    """Parse an HTML document or fragment into an element tree."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(unescape(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["name"] or "").lower()
        if not tag or tag in _IGNORED:
            continue
        if markup["closing"]:
            builder.end(tag)
            continue
        builder.start(
            tag,
            _parse_attributes(markup["attributes"]),
            markup["attributes"].endswith("/"),
        )
        if tag in _RAW_TEXT and builder.current.name == tag:
            end_match = _RAW_TEXT_END[tag].search(html, position)
            raw_text = html[position : end_match.start() if end_match else len(html)]
            builder.text(
                unescape(raw_text) if tag in ("textarea", "title") else raw_text
            )
            position += len(raw_text)
    builder.text(unescape(html[position:]))
    return Page(builder.root, builder.style_sheets)


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate name."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    def __init__(self):
        self.root = Element("")
        self.style_sheets: list[Element] = []
        self._open = [self.root]

    @property
    def current(self) -> Element:
        return self._open[-1]

    def text(self, text: str) -> None:
        if text and not (self.current.name in _TABLE_CONTAINERS and text.isspace()):
            self._insert(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in _TABLE_PARTS and not self._make_room_in_table(tag):
            return
        while tag in _IMPLIED_END_TAGS and self._close(
            _IMPLIED_END_TAGS[tag], _ITEM_SCOPES if tag in BLOCKS else _STRUCTURE
        ):
            pass
        if tag in BLOCKS:
            self._close({"p"}, _SCOPES)
        if tag in HEADINGS and self.current.name in HEADINGS:
            self._open.pop()
        if tag == "table" and self.current.name in _TABLE_CONTAINERS:
            self._close({"table"}, ())
        if tag not in _TABLE_PARTS:
            del self._open[MAX_DEPTH:]
        element = Element(tag, attributes)
        if tag == "style" and not self._find({"template"}, ()):
            self.style_sheets.append(element)
        self._insert(element)
        self._open.append(element)
        if tag in _VOID or (self_closing and self._find({"math", "svg"}, ())):
            self._open.pop()

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", {})
        elif tag == "p":
            if not self._close({"p"}, _SCOPES):
                self._insert(Element("p"))
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, {"table", "template"})
        elif tag in _STRUCTURE or tag == "button":
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPES | LISTS if tag == "li" else _SCOPES,
            )
        elif not self._close({tag}, _STRUCTURE) and (
            depth := self._find({tag}, _SCOPES)
        ):
            # Misnested tags: the element still contains an open block. Keep the block open, but close the element
            # so that content after the block is not added to it.
            del self._open[depth]

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none in scope.

        The search runs outward and stops at the first element in ``boundary_tags``.
        """
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].name in tags:
                return depth
            if self._open[depth].name in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            del self._open[depth:]
        return depth > 0

    def _make_room_in_table(self, tag: str) -> bool:
        """Close and open elements until the current one is a valid parent for ``tag``. Return False outside a table."""
        parent_tags = (
            {"table"} if tag not in CELLS and tag != "tr" else _TABLE_CONTAINERS - {tag}
        )
        if not (depth := self._find(parent_tags, {"template"})):
            return False
        del self._open[depth + 1 :]
        if tag in CELLS and self.current.name != "tr":
            self.start("tr", {})
        return True

    def _insert(self, node: Element | str) -> None:
        """Append a node to the current element.

        Table content outside any cell is attached to the table itself and rendered before it, emulating the HTML
        standard's foster parenting.
        """
        is_misplaced = self.current.name in _TABLE_CONTAINERS and (
            isinstance(node, str) or node.name not in _TABLE_PARTS
        )
        (
            self._open[self._find({"table"}, ())] if is_misplaced else self.current
        ).children.append(node)
