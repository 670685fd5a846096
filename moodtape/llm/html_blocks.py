"""Parse HTML into text blocks, each linked to its ancestors and their subtree hashes. Tolerates malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

MIN_PROSE_CHARS = 200

# Standard HTML elements, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Keywords in an element's class, id or role that commonly indicate boilerplate.
_BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z0-9])(?:ads?|advert[a-z]*|banner|bread-?crumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|footer|mast-?head|menu|modal|nav|navbar|navigation|news-?letter|notice|pagination|pop-?up|promo|related|share"
    r"|side-?bar|social|sponsor[a-z]*|subscribe)(?![a-z0-9])"
)
_HEADER_NAME = re.compile(r"(?<![a-z0-9])header(?![a-z0-9])")
_ARTICLE_NAME = re.compile(
    r"(?<![a-z0-9])(?:article|entry|post|story)[-_](?:body|content|text)(?![a-z0-9])"
)
# Class names such as "has-sidebar" and "comments-open" describe a layout, a topic or a state, not the element itself.
_MODIFIER_NAME = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]\S*|\S*[a-z0-9][-_](?:closed|disabled|enabled|open)(?!\S))"
)
# Names such as "sidebar-right" are ambiguous: they can mark a sidebar or the layout that contains one.
_LAYOUT_NAME = re.compile(r"(?<=[-_])sidebar|sidebar(?=[-_])")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")

# Matches comments, elements whose content is never page text, tags and declarations. Any of them may be truncated.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Python refuses to parse integers with thousands of digits, and no valid code point is that large.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True, eq=False)
class Element:
    """An element that can contain text blocks. ``subtree`` is a hash of its tag, text and descendants.

    ``furniture`` flags boilerplate. ``prose`` is true if the element is or contains a paragraph, a heading,
    or a block of at least ``MIN_PROSE_CHARS``. ``chars`` is its text length excluding definite boilerplate,
    and ``holds_article`` is true if that text includes an article or a headline.
    """

    tag: str
    parent: "Element | None"
    furniture: bool = False
    in_main: bool = False
    in_article: bool = False
    prose: bool = False
    holds_article: bool = False
    chars: int = 0
    subtree: int = 0
    parts: list[str] = field(default_factory=list)


class ParsedPage:
    """A page's (text, element) ``blocks`` in document order, and its non-empty ``elements``, parents first."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, Element]] = []
        self.elements: list[Element] = []
        self._current: Element | None = Element("html", None)
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._doubtful: set[Element] = set()

        html = _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
        end = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > end:
                self._pending.append(unescape(html[end : markup.start()]))
            end = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._pending.append(unescape(html[end:]))
        while self._current:
            self._close()
        self.elements.reverse()
        if self._doubtful:
            self._settle_doubtful()

    def _settle_doubtful(self) -> None:
        """Mark forms and sidebar layouts as boilerplate unless they wrap an article and most of the page's text."""
        for element in self.elements[1:]:
            wraps_content = (
                element.holds_article and 2 * element.chars > self.elements[0].chars
            )
            if (element in self._doubtful and not wraps_content) or (
                element.parent.furniture and element.tag != "main"
            ):
                element.furniture = True

    def _start_tag(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag == "html"
            or (tag not in _BLOCK_TAGS and attributes.endswith("/"))
        ):
            self._pending.append(" " * (tag in ("br", "hr")))
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        has_boilerplate_name = bool(
            names and tag not in ("body", "main") and _BOILERPLATE_NAMES.search(names)
        )
        is_definite_match = has_boilerplate_name and bool(
            _BOILERPLATE_NAMES.search(_LAYOUT_NAME.sub("", names))
        )
        is_boilerplate = is_hidden or is_definite_match or tag in _BOILERPLATE_TAGS
        is_ambiguous = not is_boilerplate and (has_boilerplate_name or tag == "form")
        if (
            not (is_boilerplate or is_ambiguous)
            and tag not in _BLOCK_TAGS
            and not self._open_tags[tag]
        ):
            return

        if tag in _BLOCK_TAGS:
            while self._current.tag in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
                self._close()
        self._end_block()
        parent = self._current
        in_main = parent.in_main or tag == "main" or "role:main" in names
        in_article = (
            parent.in_article or tag == "article" or "itemprop:articlebody" in names
        )
        # A header inside an article contains its headline; any other header is a site header.
        is_site_header = not (in_main or in_article or tag == "body") and bool(
            tag == "header" or _HEADER_NAME.search(names)
        )
        in_boilerplate = parent.furniture and tag != "main"
        self._current = Element(
            tag,
            parent,
            in_boilerplate or is_boilerplate or is_site_header,
            in_main,
            in_article,
        )
        self._current.holds_article = tag in ("article", "h1", "main") or bool(
            names and _ARTICLE_NAME.search(names)
        )
        self._open_tags[tag] += 1
        if is_ambiguous:
            self._doubtful.add(self._current)

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag in _BLOCK_TAGS or tag == "br":
            self._pending.append(" ")

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((text, self._current))
                self._current.parts.append(text)
                self._current.chars += len(text)
                self._current.prose |= (
                    len(text) >= MIN_PROSE_CHARS or self._current.tag in _PROSE_TAGS
                )
            self._pending.clear()

    def _close(self) -> Element:
        self._end_block()
        element, self._current = self._current, self._current.parent
        self._open_tags[element.tag] -= 1
        if element.parts:
            element.subtree = (
                xxh64_intdigest("\n".join([element.tag, *element.parts]).encode())
                - 2**63
            )
            self.elements.append(element)
            if element.parent:
                element.parent.parts.append(f"\t{element.subtree}")
                element.parent.prose |= element.prose
                if not element.furniture:
                    element.parent.chars += element.chars
                    element.parent.holds_article |= element.holds_article
        return element


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's lowercased class, id, role and itemprop names, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        _CAMEL_CASE_BOUNDARY.sub("-", values[key])
        for key in ("class", "id")
        if key in values
    ]
    names += [f"{key}:{values[key]}" for key in ("role", "itemprop") if key in values]
    is_hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    return _MODIFIER_NAME.sub("", " ".join(names).lower()), is_hidden
