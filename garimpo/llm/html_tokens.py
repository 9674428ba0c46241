"""Tokenize HTML into a flat sequence of tag and text tokens annotated with structural context.

The parser tolerates malformed markup: elements need not be closed, and unmatched end tags are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Hashable
from html import unescape
from typing import NamedTuple


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements by category: block (ends a text block), inline (occurs within one), box (groups
# blocks) and void (has no content).
BLOCK_TAGS = _parse_name_set("""
    address article aside blockquote body caption center dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section summary
    table tbody td tfoot th thead tr ul""")
_INLINE_TAGS = _parse_name_set(
    """
    a abbr b br cite code del em font i img ins kbd mark q s small span strong sub sup time u"""
)
_BOX_TAGS = _parse_name_set("article body center div form main section td")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)

# Elements that render no body text, and elements that hold boilerplate around an article.
_NON_TEXT_TAGS = _parse_name_set(
    "audio button canvas datalist iframe noscript object select svg template video"
)
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = _parse_name_set("""
    ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice overlay pagination popup promo rail recommended related replies
    reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    trending widget""")
# Keywords that mark a header as part of the article, as in "entry-header".
_ARTICLE_WORDS = _parse_name_set("article entry post story")

# Start tags mapped to the open elements they implicitly close.
_IMPLIED_END_TAGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "a": ("a",)}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like "has-sidebar" or "tag-social" do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
# Character references too long for any code point, which can exceed Python's int conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


# Minimum word count for prose. The first prose run after the headline adds a bonus to its box.
PROSE_WORDS = 10
_LEAD_BONUS = 50

BOILERPLATE_TAG = "furniture"


class Token(NamedTuple):
    """A tag, or a run of text in the block element ``name``.

    ``container`` identifies the enclosing article or main element, or is 0 if there is none.
    ``box`` identifies the innermost element that groups blocks; siblings with the same class share
    one key.
    """

    name: str
    container: int
    box: Hashable
    text: str | None = None
    n_words: int = 0
    in_link: bool = False


class Page(NamedTuple):
    """A tokenized page, with two signals for locating its article.

    ``article`` is the id of the article container declared in the markup, or 0. ``core`` holds the
    keys of the boxes that directly contain the headline and the most body text.
    """

    tokens: list[Token]
    article: int
    core: set[Hashable]


class _Element(NamedTuple):
    name: str
    block: str
    container: int = 0
    box: int = 0
    in_link: bool = False
    unseen: bool = False
    frame: int = 0


def tokenize_page(html: str | None) -> Page:
    """Tokenize a page, collapsing each boilerplate element (menu, ad, form) to one text-free tag.

    An element that looks like boilerplate but contains the article and most of the words is treated
    as a layout wrapper and kept.
    """
    parser = _PageParser(html or "", frozenset())
    if wrapper_ids := parser.wrappers():
        parser = _PageParser(html, wrapper_ids)
    return Page(parser.tokens, parser.article(), parser.boxes.core())


class _BoxScorer:
    """Scores boxes by their direct word count, separately before and after the headline."""

    def __init__(self) -> None:
        self._outer = {0: 0}
        self._family = {0: 0}
        self._words = Counter()
        self._headline: Hashable | None = None
        self._awaits_lead = False

    def open(self, box: int, parent_box: int, name: str, attributes: str) -> None:
        classes = dict(_ATTRIBUTE_PATTERN.findall(attributes)).get("class")
        self._outer[box] = parent_box
        self._family[box] = (
            (parent_box, name, classes) if classes or name == "section" else box
        )

    def key(self, box: int) -> Hashable:
        return self._family[box], self._headline is not None

    def add_headline(self, box: int) -> None:
        if self._headline is None:
            self._headline, self._awaits_lead = (self._family[box], True), True

    def add_text(self, element: _Element, n_words: int) -> Hashable:
        """Count a run of text, and return the key of the box that it belongs to."""
        box = element.box
        follows_headline = self._headline is not None
        has_content = (
            self._words[box, follows_headline] or self.key(box) == self._headline
        )
        if element.block == "div" and not has_content:
            # Treat a text-only div as a paragraph of its parent box.
            box = self._outer[box]
        if not element.in_link and element.block != "h1":
            if self._awaits_lead and n_words >= PROSE_WORDS:
                n_words, self._awaits_lead = n_words + _LEAD_BONUS, False
            self._words[box, follows_headline] += n_words
        return self.key(box)

    def core(self) -> set[Hashable]:
        box, follows_headline = max(
            self._words, key=self._words.get, default=(0, False)
        )
        return {self._headline, (self._family[box], follows_headline)}


class _PageParser:
    """Single-pass HTML parser. An element's id is the offset just after its start tag."""

    def __init__(self, html: str, exempt_ids: frozenset[int]):
        self._exempt = exempt_ids
        self.tokens = []
        self.boxes = _BoxScorer()
        self._open = [_Element("", "body")]
        self._depths = Counter()
        self._frame_words = Counter()
        self._container_words = Counter()
        self._articles, self._headlined = set(), set()
        self._around: dict[tuple[int, str], frozenset[int]] = {}
        self._frames: list[tuple[int, int]] = []

        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            _, is_end_tag, name, attributes = match.groups()
            if is_end_tag:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes, position)
        self._text(html[position:])

    def wrappers(self) -> frozenset[int]:
        """Return ids of apparent boilerplate elements that wrap the article and most words."""
        if not self.article():
            n_words = self._frame_words.total()
            for (boilerplate_id, landmark), ancestor_ids in self._around.items():
                is_comment = landmark == "article" and self._headlined
                if 2 * self._frame_words[boilerplate_id] > n_words and not is_comment:
                    return ancestor_ids
        return frozenset()

    def article(self) -> int:
        """Return the best container id, ranking article over main, then by headline and size.

        Containers with neither the page's headline nor most of its words are excluded as teasers or
        comments.
        """
        majority_threshold = self._container_words.total() / 2
        candidates = [
            (
                container in self._articles,
                container in self._headlined,
                n_words,
                container,
            )
            for container, n_words in self._container_words.items()
            if container and n_words
            if container in self._headlined
            or not self._headlined
            or n_words > majority_threshold
        ]
        return max(candidates)[-1] if candidates else 0

    def _text(self, raw: str) -> None:
        element = self._open[-1]
        if raw and not element.unseen:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            # Estimate one word per eight characters for languages written without spaces.
            n_words = max(len(words := text.split()), sum(map(len, words)) // 8)
            self._frame_words[element.frame] += n_words
            if not element.frame:
                self._container_words[element.container] += n_words
                context = (
                    element.block,
                    element.container,
                    self.boxes.add_text(element, n_words),
                )
                self.tokens.append(Token(*context, text, n_words, element.in_link))

    def _start(self, name: str, attributes: str, element_id: int) -> None:
        if (
            name in BLOCK_TAGS
            and self._open[-1].block == "p"
            and not self._open[-1].unseen
        ):
            self._close("p")
        while self._open[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self._close(self._open[-1].name)
        _, block, container, box, in_link, skip_text, boilerplate_id = parent = (
            self._open[-1]
        )

        hints, hidden = (
            _parse_attribute_hints(attributes) if attributes else (frozenset(), False)
        )
        skip_text = (
            skip_text
            or name in _NON_TEXT_TAGS
            or (hidden and name not in ("html", "body"))
        )
        if self._is_frame(name, hints, container) and element_id not in self._exempt:
            boilerplate_id = boilerplate_id or element_id
            self._frames.append((len(self._open), element_id))
        elif container not in self._articles and (
            name == "article" or "articlebody" in hints
        ):
            self._articles.add(container := element_id)
        elif not container and (name == "main" or "rolemain" in hints):
            container = element_id
        if name == "h1" and not boilerplate_id:
            self._headlined.add(container)
            self.boxes.add_headline(box)
        elif (
            name in ("h1", "main", "article")
            and boilerplate_id
            and (boilerplate_id, name) not in self._around
        ):
            self._around[boilerplate_id, name] = frozenset(
                ancestor_id for _, ancestor_id in self._frames
            )

        if not (parent.frame or parent.unseen) and (
            name in BLOCK_TAGS or not skip_text
        ):
            self._tag(_normalize_tag_name(name, bool(boilerplate_id)))
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            block = name if name in BLOCK_TAGS else block
            in_link = in_link or name == "a"
            if name in _BOX_TAGS:
                self.boxes.open(element_id, box, name, attributes)
                box = element_id
            self._open.append(
                _Element(
                    name, block, container, box, in_link, skip_text, boilerplate_id
                )
            )
            self._depths[name] += 1
        elif self._frames and self._frames[-1][1] == element_id:
            self._frames.pop()

    def _is_frame(self, name: str, hints: frozenset[str], container: int) -> bool:
        if name in ("html", "body", "main"):
            return False
        boilerplate_hints = hints & _BOILERPLATE_WORDS | {name} & _BOILERPLATE_TAGS
        # Keep an article's own header, which has its headline. Treat nested articles as comments.
        if container or hints & _ARTICLE_WORDS:
            boilerplate_hints -= {"header"}
        return bool(boilerplate_hints) or (
            name == "article" and container in self._articles
        )

    def _end(self, name: str) -> None:
        if self._depths[name]:
            element = self._close(name)
            if not (element.frame or element.unseen):
                self._tag(_normalize_tag_name(name, False))

    def _tag(self, name: str) -> None:
        parent = self._open[-1]
        self.tokens.append(Token(name, parent.container, self.boxes.key(parent.box)))

    def _close(self, name: str) -> _Element:
        while True:
            element = self._open.pop()
            self._depths[element.name] -= 1
            if self._frames and self._frames[-1][0] == len(self._open):
                self._frames.pop()
            if element.name == name:
                return element


def _normalize_tag_name(name: str, is_boilerplate: bool) -> str:
    if name in BLOCK_TAGS:
        return BOILERPLATE_TAG if is_boilerplate else name
    return name if name in _INLINE_TAGS else "other"


def _parse_attribute_hints(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the lowercase keywords in an element's attributes, and whether it is hidden."""
    words, hidden = [], False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            words += _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", value))
        if name == "role":
            words.append(f"role{value}")
        elif name == "itemprop":
            words.append(value)
        elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
            hidden = True
        elif name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            hidden = True
    return frozenset(map(str.lower, words)), hidden
