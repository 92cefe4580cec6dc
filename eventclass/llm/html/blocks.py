"""Parse possibly malformed HTML into text blocks with their positions in the element tree."""

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags, grouped by their effect on text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q"
    " rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the directly enclosing open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words in classes, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright dialog footer masthead menu menubar modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
# Prefixes of classes that describe an element's state or topic rather than its purpose.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element.

    ``is_furniture`` is true if its own markup indicates boilerplate. ``characters`` is the length of its text,
    including that of its descendants.
    """

    tag: str
    parent: "Element | None"
    depth: int
    is_furniture: bool = False
    characters: int = 0


class Block(NamedTuple):
    """Text between two block-level tags, with its link density (the fraction of the text inside links)."""

    text: str
    element: Element
    link_share: float


def parse_page(page: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and its block-level elements, both in document order."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, name, attributes = match.groups("")
        tag = name.lower()
        if tag == "br":
            parser.add_text(" ")
        elif closing_slash:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.characters += element.characters
    return parser.blocks, parser.elements


@functools.lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str) -> bool:
    candidates = (
        name for name in names.split() if not name.startswith(_MODIFIER_PREFIXES)
    )
    return any(
        part.lower() in _BOILERPLATE_WORDS
        for name in candidates
        for part in _NAME_PART.findall(name)
    )


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return (effective tag, is hidden, is boilerplate). An ``article`` or ``main`` role overrides the tag."""
    if not attributes:
        return tag, tag in _HIDDEN_TAGS, tag in _BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = values.get("role", "")
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in values
        or bool(_INVISIBLE_STYLE.search(values.get("style", "")))
    )
    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{values.get('class', '')} {'' if tag in HEADING_TAGS else values.get('id', '')} {role}"
    is_root = tag in ("html", "body")
    is_boilerplate = tag in _BOILERPLATE_TAGS or _has_boilerplate_name(names)
    return (
        role if role in ("article", "main") else tag,
        is_hidden and not is_root,
        is_boilerplate and not is_root,
    )


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_unseen: bool
    is_link: bool


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("", None, 0)]
        self._stack = [_OpenElement("", self.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0

    def add_text(self, raw_text: str) -> None:
        if not self._stack[-1].is_unseen:
            # Truncate numeric references: int() rejects thousands of digits, and eight already exceed Unicode's range.
            text = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._texts.append(text)
            self._linked += len(text.strip()) if self._stack[-1].is_link else 0

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                element = self._stack[-1].element
                element.characters += len(text)
                self.blocks.append(
                    Block(text, element, min(1.0, self._linked / len(text)))
                )
            self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag not in _INLINE_TAGS
        if (
            is_block
            and self._stack[-1].element.tag == "p"
            and not self._open_tags["svg"] + self._open_tags["select"]
        ):
            self.close("p")
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            open_tag := self._stack[-1].element.tag if is_block else tag
        ) in tags_to_close and self._open_tags[open_tag]:
            self.close(open_tag)
        parent = self._stack[-1]
        effective_tag, is_hidden, is_boilerplate = _classify_element(tag, attributes)
        if is_block and not parent.is_unseen:
            self.end_block()
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        element = parent.element
        if is_block:
            element = Element(effective_tag, element, element.depth + 1, is_boilerplate)
            self.elements.append(element)
        elif is_boilerplate and not self._open_tags["code"] + self._open_tags["pre"]:
            # Hide inline boilerplate, as it has no block to label. In code, such classes are just syntax highlighting.
            is_hidden = True
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(
            _OpenElement(tag, element, parent.is_unseen or is_hidden, is_link)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Unmatched end tags are ignored."""
        while self._open_tags[tag]:
            current = self._stack[-1]
            if current.tag not in _INLINE_TAGS and not current.is_unseen:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if current.tag == tag:
                break
