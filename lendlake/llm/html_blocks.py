"""Parse HTML into plain-text blocks, each linked to its enclosing element.

Pages are rarely well formed, so tags are matched leniently, as in a browser: an end tag closes
any unclosed descendants of its element, and an unmatched end tag is ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from operator import attrgetter

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that structure running text, as opposed to containers that lay out the page.
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr figure figcaption "
    "details summary hgroup".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div center header footer nav aside form fieldset td th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script style title textarea noscript iframe xmp noembed noframes".split()
)
_NON_CONTENT_TAGS = frozenset(
    "nav aside footer menu dialog button select datalist label svg canvas object video audio template".split()
)
_NAME_FILTER_EXEMPT_TAGS = HEADING_TAGS | {"html", "body", "main"}
_BLOCK_BOUNDARY_TAGS = _FLOW_TAGS | _CONTAINER_TAGS | {"br", "hr", "menu", "dialog"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer "
    "contentinfo sidebar aside complementary widget related recommended trending share sharing social "
    "cookie cookies consent gdpr notice alert alertdialog dialog modal popup newsletter subscribe signup login "
    "search comment comments reply replies respond disqus copyright disclaimer logo sidenav subnav".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_WORDS | {"blog", "content", "main"}

# Words that only describe position or layout, as in "comment-list". Any other word changes the meaning of a
# name, so "related-work" and "has-sidebar" are not boilerplate.
_NEUTRAL_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box btn button buttons card column container form global header icons inline "
    "inner item items left link links list main mobile news page panel posts primary reader right secondary section "
    "site slot sticky stories text thread top unit user wrap wrapper".split()
)

# Per-character weights for text in suspected boilerplate and in forms (some sites wrap the whole page in a form).
SUSPECTED_BOILERPLATE_WEIGHT = 1 / 16
FORM_WEIGHT = 1 / 4

# Headings that identify an otherwise unmarked container as user comments or links to other pages.
_BOILERPLATE_HEADING = re.compile(
    r"\W*\d*\W*(?:(?:reader )?comments?|responses|leave a (?:reply|comment)|kommentare|commentaires|comentarios"
    r"|related (?:articles|posts|stories)|advertisement)\W*\d*\W*",
    re.IGNORECASE,
)
_MAX_BOILERPLATE_HEADING_CHARS = 40

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
      |(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the state it inherits from its ancestors.

    ``container`` is the nearest layout element, ``article`` the nearest marked as main content, and
    ``suspect`` the nearest that looks like boilerplate; each may be the element itself. Each suspect ancestor
    lowers ``trust``. ``heads_article`` marks an article header, which is suspect except for its headings.
    """

    tag: str
    parent: Element | None = field(default=None, repr=False)
    names: str = ""
    depth: int = 0
    container: Element | None = field(default=None, repr=False)
    article: Element | None = field(default=None, repr=False)
    suspect: Element | None = field(default=None, repr=False)
    trust: float = 1.0
    heads_article: bool = False
    hidden: bool = False
    in_link: bool = False
    in_code: bool = False
    heading: str = ""
    chars: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block boundaries; ``holder`` is the element containing its highest-trust fragment.

    ``plain_chars`` counts the characters outside links, and is 0 if they are only separators between links.
    """

    text: str
    plain_chars: int
    element: Element
    holder: Element


def extract_text_blocks(page: str) -> list[Block]:
    """Return the text blocks of ``page`` in order, with character references decoded and whitespace collapsed.

    Drops scripts, styles, controls, hidden elements, and elements whose tag denotes a menu, sidebar or
    footer. Nothing is dropped based on its class or id.
    """
    parser = _BlockParser()
    for tag, is_end_tag, content in _tokens(page):
        if not tag:
            parser.add_text(content)
        elif is_end_tag:
            parser.close(tag)
        else:
            parser.open(tag, content)
    return parser.finish()


def _tokens(page: str) -> Iterator[tuple[str, bool, str]]:
    """Yield ``(name, is_end_tag, attributes)`` for tags and ``("", False, text)`` for the text between them."""
    position = 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            yield "", False, page[position : markup.start()]
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if (
            tag in _RAW_TEXT_ENDS
            and not markup["closing"]
            and not markup["attributes"].endswith("/")
        ):
            position = _RAW_TEXT_ENDS[tag].search(page, position).end()
        elif tag and tag not in _RAW_TEXT_ENDS:
            yield tag, bool(markup["closing"]), markup["attributes"]
    yield "", False, page[position:]


class _BlockParser:
    def __init__(self) -> None:
        self.root = self.current = Element("")
        self.root.container = self.root
        self.open_tags: Counter[str] = Counter()
        self.open_blocks = [self.root]
        self.lines: list[tuple[Element, list[tuple[str, Element]]]] = []
        self.pieces: list[tuple[str, Element]] = []

    def add_text(self, text: str) -> None:
        if self.current.heading and self._opens_boilerplate(text):
            element = self.current
            while element is not self.current.container.parent:
                element.suspect, element.trust = (
                    self.current.container,
                    element.trust * SUSPECTED_BOILERPLATE_WEIGHT,
                )
                element = element.parent
        if not self.current.hidden and (self.pieces or text.strip()):
            self.pieces.append(
                (html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)), self.current)
            )
            self.current.chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_BOUNDARY_TAGS:
            self._end_line()
            implied_ends = _IMPLIED_END_TAGS.get(tag, ())
            while tag != "br" and (
                (inner_tag := self.open_blocks[-1].tag) == "p"
                or inner_tag in implied_ends
            ):
                self.close(inner_tag)
        elif tag == "a" and self.current.tag == "a":
            self.close(tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_BOUNDARY_TAGS and tag != "a"
        ):
            return
        self.current = _make_child_element(self.current, tag, attributes)
        self.open_tags[tag] += 1
        if tag in _BLOCK_BOUNDARY_TAGS:
            self.open_blocks.append(self.current)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_BOUNDARY_TAGS:
            self._end_line()
        if self.open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def finish(self) -> list[Block]:
        self._end_line()
        while self.current is not self.root:
            self._pop()
        blocks = []
        for element, fragments in self.lines:
            if text := " ".join("".join(text for text, _ in fragments).split()):
                most_trusted = max(
                    (parent for fragment, parent in fragments if fragment.strip()),
                    key=attrgetter("trust"),
                )
                blocks.append(
                    Block(
                        text, _count_plain_chars(text, fragments), element, most_trusted
                    )
                )
        return blocks

    def _opens_boilerplate(self, heading: str) -> bool:
        container = self.current.container
        is_first = not (container.chars or self.pieces)
        starts_section = (
            container.tag in ("div", "section")
            and is_first
            and self.current.heading != "h1"
        )
        return (
            starts_section
            and len(heading) <= _MAX_BOILERPLATE_HEADING_CHARS
            and bool(_BOILERPLATE_HEADING.fullmatch(heading))
        )

    def _end_line(self) -> None:
        if self.pieces:
            self.lines.append((self.open_blocks[-1], self.pieces))
            self.pieces = []

    def _pop(self) -> Element:
        closed, self.current = self.current, self.current.parent
        if closed is self.open_blocks[-1]:
            self._end_line()
            self.open_blocks.pop()
        self.open_tags[closed.tag] -= 1
        self.current.chars += closed.chars
        return closed


def _count_plain_chars(text: str, fragments: list[tuple[str, Element]]) -> int:
    if not any(parent.in_link for _, parent in fragments):
        return len(text)
    non_link_text = " ".join(
        "".join(
            fragment for fragment, parent in fragments if not parent.in_link
        ).split()
    )
    return len(non_link_text) if any(map(str.isalnum, non_link_text)) else 0


def _make_child_element(parent: Element, tag: str, attribute_text: str) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    child = Element(
        tag,
        parent,
        names=attributes.get("class", ""),
        depth=parent.depth + (tag in _CONTAINER_TAGS),
        hidden=parent.hidden or tag in _NON_CONTENT_TAGS or _is_hidden(attributes),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_code=parent.in_code or tag in ("pre", "code"),
        heading=tag if tag in HEADING_TAGS else parent.heading,
    )
    is_article = (
        is_main
        or tag == "article"
        or (attributes.get("itemprop") == "articleBody" and not parent.article)
    )
    # Skip code and headings: syntax highlighters emit "comment" spans, and heading ids are generated from their text.
    words = (
        frozenset()
        if tag in _NAME_FILTER_EXEMPT_TAGS or child.in_code
        else _boilerplate_words(names)
    )
    child.heads_article = (tag == "header" or "header" in words) and bool(
        parent.article or words & _ARTICLE_WORDS
    )
    child.container = child if tag in _CONTAINER_TAGS else parent.container
    child.article = child if is_article else parent.article
    if words or tag in ("header", "form"):
        child.suspect, child.trust = child, parent.trust * (
            SUSPECTED_BOILERPLATE_WEIGHT if words or tag == "header" else FORM_WEIGHT
        )
    elif not is_main:
        ancestor = (
            parent.suspect.parent
            if tag in HEADING_TAGS and parent.suspect and parent.suspect.heads_article
            else parent
        )
        child.suspect, child.trust = ancestor.suspect, ancestor.trust
    return child


@lru_cache(maxsize=4096)
def _boilerplate_words(names: str) -> frozenset[str]:
    """Return the words of all unambiguous boilerplate names, or an empty set if any name indicates content."""
    matched_words = set()
    for name in names.split():
        words = {
            word.lower() for word in _NAME_WORD.findall(name.removesuffix("-content"))
        }
        if words and words <= _CONTENT_NAMES:
            return frozenset()
        is_unambiguous = all(
            len(word) <= 2 for word in words - _BOILERPLATE_WORDS - _NEUTRAL_WORDS
        )
        if is_unambiguous and (words & _BOILERPLATE_WORDS or "header" in words):
            matched_words |= words
    return frozenset(matched_words)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )
