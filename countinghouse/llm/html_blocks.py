"""Parse an HTML page into text blocks and nested containers, and score each container as main-content candidate."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags, grouped by how the parser handles them.
CONTAINER_TAGS = frozenset("article div form main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | BOILERPLATE_TAGS
BLOCK_TAGS |= {
    *"address blockquote caption center dd details dl dt fieldset figcaption figure hgroup hr li".split()
}
BLOCK_TAGS |= {*"ol p pre summary table th tr ul".split()}
NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
UNSTACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"tr"}

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())

MAX_PATH_DEPTH = 4
TAG_BONUS = {"article": 3.0, "main": 2.0}
HINT_BONUS = 1.5
# Fraction of a container's text score propagated to its parent, so the innermost container of the article ranks first.
SCORE_PROPAGATION_WEIGHTS = {"section": 0.9} | dict.fromkeys(
    CONTAINER_TAGS - {"section"}, 0.7
)

_TOKEN = re.compile(
    r"([^<]+|<(?![a-z/!?]))"
    r"|<!--.*?(?:-->|\Z)|<(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\2\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|<[^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" or "tag-social" describe a state or a topic, not the element.
_MODIFIER = re.compile(r"\b(?:category|has|is|no|tag|with)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `path` holds the tags and classes of its nearest containers, with digits removed from classes."""

    tag: str
    parent: "Element | None"
    path: tuple[str, ...]
    bonus: float = 1.0
    is_furniture: bool = False
    is_header: bool = False
    is_unreadable: bool = False
    in_link: bool = False
    in_article: bool = False
    holds_title: bool = False
    holds_main: bool = False
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    prose: float = 0.0

    def score(self) -> float:
        return self.prose * self.bonus * (HINT_BONUS if self.holds_title else 1)


class Page:
    """A parsed page that exposes its non-boilerplate `containers` and their text. Malformed HTML never raises."""

    def __init__(self, html: str):
        self._current = Element("body", None, ("body",))
        self._elements = [self._current]
        self._open = Counter()
        self._blocks: list[tuple[Element, str]] = []
        self._pending: list[str] = []
        for text, _, closing, tag, attributes in _TOKEN.findall(
            html.removeprefix("\ufeff")
        ):
            if text:
                self._add_text(text)
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()
        self._add_up()
        is_content = self._within(self._elements[0])
        self.containers = [
            elem
            for elem in is_content
            if is_content[elem] and (elem.tag in CONTAINER_TAGS or not elem.parent)
        ]

    def text_of(self, container: Element) -> str:
        """Return the text blocks inside a container, one per line."""
        is_content = self._within(container)
        return "\n".join(
            text for element, text in self._blocks if is_content.get(element)
        )

    def _within(self, container: Element) -> dict[Element, bool]:
        """Flag which elements of a container are article content. In the article's own header, only headings count."""
        is_content = {container: True}
        for element in self._elements:
            if element.parent in is_content and not element.is_furniture:
                is_content[element] = (
                    is_content[element.parent] or element.tag in HEADING_TAGS
                )
            elif (
                element.parent in is_content
                and element.is_header
                and element.in_article
            ):
                is_content[element] = element.tag in HEADING_TAGS
        return is_content

    def _add_text(self, text: str) -> None:
        if not self._current.is_unreadable:
            self._pending.append(
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._current.in_link:
                self._current.link_characters += len(text.strip())
                self._current.prose -= len(text.strip())

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self._blocks.append((self._current, text))
            self._current.characters += len(text)
            self._current.prose += len(text)
        self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
            while tag in IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self._end(self._current.tag)
        elif tag == "br":
            self._add_text(" ")
        if tag not in UNSTACKED_TAGS and not (
            tag in NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._current = _build_element(tag, attributes.lower(), self._current)
            self._elements.append(self._current)
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._current.tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and not self._current.is_unreadable:
                    return
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _add_up(self) -> None:
        """Aggregate counts bottom-up, marking link lists as boilerplate and unmarking wrappers of the whole article."""
        total_non_link_chars = sum(
            element.characters - element.link_characters for element in self._elements
        )
        for element in reversed(self._elements[1:]):
            is_likely_article = (
                element.tag == "article"
                or element.characters - element.link_characters
                > total_non_link_chars / 2
            )
            if element.holds_main or (
                element.holds_title and is_likely_article and not element.is_header
            ):
                element.is_furniture = False
            elif (
                element.links > 2
                and element.link_characters > 0.8 * element.characters
                and element.tag in BLOCK_TAGS
            ):
                element.is_furniture |= element.tag != "p" and not element.holds_title
            parent = element.parent
            if not element.is_furniture:
                parent.characters += element.characters
                parent.link_characters += element.link_characters
                parent.links += element.links
                parent.prose += element.prose * SCORE_PROPAGATION_WEIGHTS.get(
                    element.tag, 1
                )
                parent.holds_main |= element.holds_main
            parent.holds_title |= element.holds_title and (
                element.in_article or not element.is_furniture
            )


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    keywords, classes, is_hidden = set(), [], False
    if attributes:
        values = {
            name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)
        }
        is_hidden = "hidden" in values or bool(
            _HIDDEN_STYLE.search(values.get("style", ""))
        )
        if names := " ".join(
            values[name] for name in ("class", "id", "role") if name in values
        ):
            keywords = set(re.findall("[a-z]+", _MODIFIER.sub("", names)))
            classes = sorted(
                set(
                    re.sub(
                        "[0-9]+", "", _MODIFIER.sub("", values.get("class") or names)
                    ).split()
                )
            )
    is_boilerplate = tag in BOILERPLATE_TAGS or not keywords.isdisjoint(
        BOILERPLATE_KEYWORDS
    )
    has_article_hint = not keywords.isdisjoint(ARTICLE_KEYWORDS)
    return Element(
        tag,
        parent,
        path=(
            (*parent.path, ".".join([tag, *classes]))[-MAX_PATH_DEPTH:]
            if tag in CONTAINER_TAGS
            else parent.path
        ),
        bonus=TAG_BONUS.get(tag, HINT_BONUS if has_article_hint else 1.0),
        is_furniture=is_boilerplate and tag in BLOCK_TAGS,
        is_header=tag == "header" or "header" in keywords,
        is_unreadable=parent.is_unreadable
        or is_hidden
        or tag in NON_TEXT_TAGS
        or (is_boilerplate and tag not in BLOCK_TAGS),
        in_link=parent.in_link or tag == "a",
        in_article=parent.in_article
        or tag in TAG_BONUS
        or (has_article_hint and not is_boilerplate),
        holds_title=tag == "h1",
        holds_main=tag == "main",
        links=tag == "a",
    )
