"""Parse possibly malformed HTML into a document tree, inferring omitted start and end tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"tbody", "tfoot", "thead"})
# Block-level elements, which implicitly close an open paragraph.
BLOCKS = (HEADINGS | LISTS).union("""
    address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li listing main nav p plaintext pre search section summary
    table xmp
    """.split())

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
# Scope boundaries: a tag inside one of these cannot close an element outside it.
_SCOPES = CELLS | {"caption", "object", "table", "template"}
_TABLE_SCOPES = frozenset({"table", "template"})
_PARAGRAPH_SCOPES = _SCOPES | {"button"}
# Inline elements whose end tag closes all open descendants, like a block-level end tag.
_CONTAINER_TAGS = frozenset("applet button marquee math select svg".split())
# Self-closing syntax (``/>``) only takes effect in these elements.
_FOREIGN_TAGS = frozenset({"math", "svg"})
# Maximum number of descendants that stay open after a misnested end tag, as in browsers.
# If there are more, they are all closed with their ancestor.
_MAX_ADOPTED_ELEMENTS = 8

# Start tag -> (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPES | BLOCKS),
    "button": ({"button"}, _SCOPES),
    "li": ({"li"}, _SCOPES | LISTS),
    "option": ({"option"}, _SCOPES),
    "optgroup": ({"optgroup", "option"}, _SCOPES),
    "table": ({"table"}, _SCOPES - {"table"}),
    "tr": (CELLS | {"caption", "tr"}, _TABLE_SCOPES),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPES)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _TABLE_SCOPES)),
}

# Elements whose content is read as text up to their end tag. Character references are decoded
# only in ``textarea`` and ``title``.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style xmp".split()
)
_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS | {"textarea", "title"}
}

# Matches a tag, comment or declaration. Unterminated markup consumes the rest of the input.
_MARKUP_PATTERN = re.compile(
    r"""
    < (?P<closing> /? ) (?P<tag> [A-Za-z][^\s/>]*+ )
      (?P<attributes> (?: [^>=]++ | = \s*+ (?: "[^"]*+"? | '[^']*+'? | [^\s>]*+ ) )*+ ) >?
    | <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < [!?/] [^>]*+ >?
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(\A|[\s"'])/\Z""")
# A decimal character reference with too many digits for Python to convert.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list["Element | str"]


def build_tree(html: str) -> Element:
    """Parse any string into an element tree. Unclosed elements end at the end of the input."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(_unescape_entities(html[position : markup.start()]))
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if markup["closing"]:
            builder.end_element(tag)
        elif tag:
            builder.start_element(tag, _parse_attributes(markup["attributes"]))
            is_self_closing = tag not in _VOID_TAGS and _SELF_CLOSING_PATTERN.search(
                markup["attributes"][-2:]
            )
            if is_self_closing and builder.is_in_foreign_content():
                builder.end_element(tag)
            elif tag in _TEXT_END_PATTERNS:
                text = html[
                    position : _TEXT_END_PATTERNS[tag].search(html, position).start()
                ]
                builder.add_text(
                    text if tag in _RAW_TEXT_TAGS else _unescape_entities(text)
                )
                position += len(text)
    builder.add_text(_unescape_entities(html[position:]))
    return builder.root


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(text))
    return {
        name.lower(): _unescape_entities("".join(value)) for name, *value in matches
    }


def _unescape_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self):
        self.root = Element("", {}, [])
        self._open = [self.root]
        # Stack positions of the open elements by tag, so lookups stay fast with deep nesting.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("colgroup", "head") or (
            tag in _TABLE_PARTS and not self._depths["table"]
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCKS:
            self._close({"p"}, _PARAGRAPH_SCOPES)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close(HEADINGS, ())
        if tag in _TABLE_PARTS:
            self._close_from(self._innermost(ROW_GROUPS | _TABLE_SCOPES | {"tr"}) + 1)
            if tag in CELLS and self._open[-1].tag != "tr":
                self._add("tr", {})
        self._add(tag, attributes)

    def end_element(self, tag: str) -> None:
        if tag == "br":
            self._add(tag, {})
        elif tag == "p":
            if not self._close({tag}, _PARAGRAPH_SCOPES):
                self._open[-1].children.append(Element(tag, {}, []))
        elif tag in _TABLE_PARTS or tag in _SCOPES:
            self._close({tag}, () if tag == "template" else _TABLE_SCOPES - {tag})
        elif tag in BLOCKS or tag in _CONTAINER_TAGS:
            scopes = _SCOPES | LISTS if tag == "li" else _SCOPES
            self._close(HEADINGS if tag in HEADINGS else {tag}, scopes)
        elif tag not in ("body", "html"):
            depth = self._innermost({tag})
            if depth > self._block_depths[-1]:
                self._close_from(depth)
            elif depth > self._innermost(_SCOPES):
                self._end_around_open_blocks(depth)

    def is_in_foreign_content(self) -> bool:
        return self._innermost(_FOREIGN_TAGS) > self._block_depths[-1]

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def _add(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes, [])
        self._open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self._keep_open(element)

    def _keep_open(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        if element.tag in BLOCKS or element.tag in _SCOPES:
            self._block_depths.append(len(self._open))
        self._open.append(element)

    def _end_around_open_blocks(self, depth: int) -> None:
        """Close a misnested element: ``<b><p>x</b>y`` becomes ``<b></b><p><b>x</b>y``."""
        misnested, *descendants = self._open[depth:]
        self._close_from(depth)
        wrapper = misnested
        for element in descendants if len(descendants) <= _MAX_ADOPTED_ELEMENTS else ():
            self._open[-1].children.append(wrapper.children.pop())
            wrapper = misnested._replace(children=element.children[:])
            element.children[:] = [wrapper]
            self._keep_open(element)

    def _close(self, tags: Iterable[str], scopes: Iterable[str]) -> bool:
        """Close the innermost of ``tags`` and its descendants. Return False if none is in scope."""
        depth = self._innermost(tags)
        in_scope = depth > 0 and depth > self._innermost(scopes)
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )
