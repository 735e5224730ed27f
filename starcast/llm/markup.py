"""Tokenise an HTML page into block elements and text blocks for template inference.

Tokens are identified by their DOM path, so sidebar paragraphs and article paragraphs produce
different tokens. Malformed HTML is handled as browsers handle it, in a single linear pass.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction; all others are treated as inline.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption caption address "
    "table thead tbody tfoot tr th summary hgroup".split()
)
_SECTION_TAGS = frozenset(
    "div section article main td center details fieldset header".split()
)
_BOILERPLATE_TAGS = frozenset("nav footer aside form dialog menu button select".split())
_BLOCK_TAGS = PROSE_TAGS | _SECTION_TAGS | _BOILERPLATE_TAGS
_INVISIBLE_TAGS = "script style title noscript template textarea iframe svg".split()

# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar aside "
    "complementary widget related share sharing social newsletter subscribe signup login cookie "
    "cookies consent notice popup modal dialog comment comments reply replies".split()
)

# Up to this many unnamed div/td siblings are treated as layout columns and identified by position.
_MAX_COLUMNS = 6

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _INVISIBLE_TAGS
}
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+\b")
# Modifier classes such as `has-sidebar` or `tag-cookies` do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block element. Its `name` is its class or id, and `token` is a hash of its DOM path."""

    parent: "Element | None"
    tag: str
    name: str = ""
    is_declared_chrome: bool = False
    token: int = 0


@dataclass(eq=False)
class Block:
    """The text between two block tags. Its `token` is a hash of its DOM path and text."""

    element: Element
    text: str
    link_chars: int
    follows: int
    token: int = 0


class Page:
    """A parsed page, with `elements` (parents first) and text `blocks` in document order.

    `Block.follows` is the number of elements opened before the block. A single `<br>` becomes a
    space, and two in a row end the block.
    """

    def __init__(self, markup: str):
        self.elements = [Element(None, "body")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

        position = 0
        while match := _TAG.search(markup, position):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            is_end_tag = match[1]
            tag = (match[2] or "").lower()
            attributes = match[3]
            if (
                tag in _CLOSING_TAG_PATTERNS
                and not is_end_tag
                and not attributes.endswith("/")
            ):
                position = _CLOSING_TAG_PATTERNS[tag].search(markup, position).end()
            elif tag:
                self._add_tag(tag, attributes, bool(is_end_tag))
        self._add_text(markup[position:])
        self._end_block()
        self._assign_tokens()

    def _add_text(self, text: str) -> None:
        self._pieces.append(text := html.unescape(text))
        self._link_chars += len(text.strip()) if self._in_link else 0
        self._after_break = self._after_break and text.isspace()

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if not is_end_tag:
                self._start(tag, attributes)
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close()
        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        in_article = self._open_tags["article"] > 0
        # Treat a nested article as a comment on the enclosing article.
        is_boilerplate |= tag in _BOILERPLATE_TAGS or tag == "article" and in_article
        is_boilerplate |= (
            "header" in (tag, name) and not in_article and not self._open_tags["main"]
        )
        self.elements.append(Element(self._open[-1], tag, name, is_boilerplate))
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(self._open[-1], text, link_chars, len(self.elements))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _assign_tokens(self) -> None:
        unnamed = [
            element
            for element in self.elements
            if element.tag in ("div", "td") and not element.name
        ]
        column_counts = Counter(element.parent for element in unnamed)
        seen_counts = Counter()
        column_positions = {}
        for element in unnamed:
            seen_counts[element.parent] += 1
            if column_counts[element.parent] <= _MAX_COLUMNS:
                column_positions[element] = (
                    seen_counts[element.parent],
                    column_counts[element.parent],
                )
        for element in self.elements[1:]:
            path_segment = (
                f"<{element.tag} {column_positions.get(element, element.name)}"
            )
            element.token = _hash_path_token(element.parent.token, path_segment)
        for block in self.blocks:
            block.token = _hash_path_token(block.element.token, f">{block.text}")


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name without numeric suffixes, and whether it is hidden or boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes, id_, role = (values.get(key, "") for key in ("class", "id", "role"))
    words = map(
        str.lower,
        _NAME_WORD.findall(_MODIFIER_CLASS.sub("", f"{classes} {id_} {role}")),
    )
    is_hidden = (
        "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    name = _NUMERIC_SUFFIX.sub("", classes.strip() or id_)
    return name, is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words)


def _hash_path_token(parent_token: int, path_segment: str) -> int:
    return (
        xxh3_64_intdigest(path_segment.encode(errors="replace"), seed=parent_token) >> 1
    )
