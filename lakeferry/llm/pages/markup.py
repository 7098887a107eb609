"""Tokenize HTML, including malformed markup, into a flat sequence of tags and text runs."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Token zones: inside or outside the marked-up article. Pages without article markup use CORE for
# the element whose own paragraphs contain the most words, and FRINGE for everything else.
INSIDE, OUTSIDE, CORE, FRINGE = "inside", "outside", "core", "fringe"

# Names of non-tag tokens: plain text, link text, title text and collapsed boilerplate (e.g. menus).
WORDS, LINKED_WORDS, TITLE_WORDS, FURNITURE = (
    "#words",
    "#linked",
    "#title",
    "#furniture",
)

# Tags grouped by their role in the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hr html li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = frozenset(["", "body", "center", "div", "form", "td"])
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)

# Keywords in a class, id or role that indicate boilerplate, and names that indicate the article.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)"
    r"(?:ads?|adsbygoogle|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|dialog|disqus|footer|gdpr|header|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo[a-z]*|recommended"
    r"|related|replies|reply|search|share|sharing|sidebar|signup|social|sponsor[a-z]*|subscribe"
    r"|toolbar|widget)(?![a-z])"
)
_ARTICLE_NAME = re.compile(
    r"(?<!\S)(?:article|main|(?:article|entry|main|post|story)[-_]*(?:body|content|text))(?!\S)"
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |[!?][^>]*+>?
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))""",
    re.IGNORECASE,
)
_HIDDEN = re.compile(
    r"""\shidden\s*(?:=|/?$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Token(NamedTuple):
    """A tag or text run. `text` is None at a block boundary."""

    name: str
    zone: str
    text: str | None
    n_words: int


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    is_furniture: bool = False
    is_article: bool = False
    is_link: bool = False
    is_title: bool = False
    has_breaks: bool = False
    n_words: int = 0
    holds_title: bool = False
    holds_article: bool = False


def read_page(page: str, heed_marks: bool = True) -> list[Token]:
    """Tokenize a page, dropping scripts and comments and collapsing each run of boilerplate."""
    events, elements = _parse(page)
    _classify_elements(elements)
    if heed_marks and any(
        e.is_article and e.n_words and not e.is_furniture for e in elements
    ):
        zones = {
            element: INSIDE if element.is_article else OUTSIDE for element in elements
        }
    else:
        zones = _assign_zones(events, elements)
    tokens: list[Token] = []
    for name, element, text, n_words in events:
        if not element.is_furniture:
            name = _word_token_name(element) if name == WORDS else name
            tokens.append(Token(name, zones[element], text, n_words))
        elif not tokens or tokens[-1].name != FURNITURE:
            tokens.append(
                Token(FURNITURE, zones[element], None if name in BLOCKS else "", 0)
            )
    return tokens


def _word_token_name(element: _Element) -> str:
    if element.is_title:
        return TITLE_WORDS
    return LINKED_WORDS if element.is_link else WORDS


def _assign_zones(events: list[tuple], elements: list[_Element]) -> dict[_Element, str]:
    """Pick the CORE container by paragraph word count, doubled if it contains the title."""
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        is_child_block = element.name in BLOCKS and element.parent.name in _CONTAINERS
        containers[element] = (
            element.parent if is_child_block else containers[element.parent]
        )
    scores = Counter()
    for _, element, _, n_words in events:
        if not (element.is_furniture or element.is_link):
            container = element if element.has_breaks else containers[element]
            scores[container] += n_words * (1 + container.holds_title)
    core = max(scores, key=scores.get, default=None)
    zones = {}
    for element in elements:
        zones[element] = CORE if element is core else zones.get(element.parent, FRINGE)
    return zones


def _parse(page: str) -> tuple[list[tuple], list[_Element]]:
    """Return tag and text events with their owning elements, and all elements in preorder."""
    current = _Element("", None)
    events, elements, open_counts, position = [], [current], Counter(), 0

    def add_text(raw: str) -> None:
        text = _decode(raw)
        n_words = len(text.split())
        current.n_words += n_words
        events.append((WORDS, current, text, n_words))

    def close_element(name: str) -> _Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for match in _MARKUP.finditer(page):
        if match.start() > position:
            add_text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            element = close_element(name) if open_counts[name] else current
        else:
            if name in BLOCKS and open_counts["p"]:
                close_element("p")
            if (
                name in _CLOSED_BY_SIBLING
                and current.name == name
                or name == "a"
                and open_counts["a"]
            ):
                close_element(name)
            element = current
            if name not in _VOID_TAGS and not (
                attributes.endswith("/") and name != "a"
            ):
                element = current = _open_element(name, attributes, current)
                elements.append(element)
                open_counts[name] += 1
        if name == "br" and _ends_in_line_break(events):
            # Consecutive <br> tags separate paragraphs that have no enclosing tags.
            current.has_breaks |= current.name in _CONTAINERS
            events.append((name, element, None, 0))
        else:
            events.append(
                (name, element, None if name in BLOCKS else " " * (name == "br"), 0)
            )
    if position < len(page):
        add_text(page[position:])
    return events, elements


def _ends_in_line_break(events: list[tuple]) -> bool:
    visible = (
        name for name, _, _, n_words in events[:-3:-1] if name != WORDS or n_words
    )
    return next(visible, None) == "br"


def _decode(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's int conversion limit.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", text))


def _open_element(name: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        name, parent, name in _BOILERPLATE_TAGS, name in ("article", "main")
    )
    element.is_link = name == "a" or parent.is_link
    element.holds_title = name == "h1"
    element.is_title = element.holds_title or parent.is_title and name not in BLOCKS
    if name not in ("html", "body") and attributes:
        names = " ".join(
            "".join(value) for value in _NAMING_ATTRIBUTE.findall(attributes)
        )
        names = _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
        element.is_furniture |= bool(
            _BOILERPLATE_NAME.search(names) or _HIDDEN.search(attributes)
        )
        element.is_article |= bool(_ARTICLE_NAME.search(names))
    return element


def _classify_elements(elements: list[_Element]) -> None:
    """Clear boilerplate false positives; propagate boilerplate and article flags to descendants."""
    for element in reversed(elements[1:]):
        parent = element.parent
        element.holds_article |= element.is_article
        parent.n_words += element.n_words
        parent.holds_title |= element.holds_title
        parent.holds_article |= element.holds_article
    page_words = elements[0].n_words
    for element in elements[1:]:
        parent = element.parent
        if element.is_furniture and element.holds_title:
            # Keep the article's own header, and any form or layout that wraps the whole page.
            is_wrapper = element.holds_article or 2 * element.n_words > page_words
            is_wrapper &= element.name != "header"
            element.is_furniture = not (parent.is_article or is_wrapper)
        element.is_furniture |= parent.is_furniture
        element.is_article = (
            parent.is_article or element.is_article and not element.is_furniture
        )
