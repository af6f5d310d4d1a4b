"""Parse a web page into a tree of block elements and score its containers. Tolerates unclosed and stray tags."""

import re
from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

# Matches comments, non-text elements, tags and declarations. Any of them may be truncated at the end of the input.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")
# Python rejects integer strings with thousands of digits, and no valid code point needs that many.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")

# Elements that can contain an article, and the other elements that end a text block.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup "
    "li menu nav ol p pre summary table th tr ul".split(),
)
_BREAK_TAGS = frozenset(("br", "hr"))
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle aside crumbs discussion disqus foot gdpr modal nav overlay pager promo related replies "
    "reply share sharing side signup social toolbar topbar topnav".split()
)
# These are specific enough to match as substrings of a longer name.
_BOILERPLATE_STEMS = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|footer|(?<!sub)header|masthead|menu|navbar|"
    "navigation|newsletter|notice|pagination|popup|sidebar|sponsor|subscribe(?!r)"
)
# Classes with these prefixes (e.g. "has-sidebar") describe the page or its topic, not the element.
_STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

# Weight multiplier applied for each container between the text and the container being scored.
DECAY = 0.5
# Score multiplier for a container that is marked as the article or contains the headline.
LANDMARK_BONUS = 3
# Minimum link count and link density for an element to be classified as a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8
# Maximum fraction of extra text allowed when expanding a container to include the headline.
EXPANSION_RATIO = 0.25


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `path` is a hash of the container tags and classes from the root, ignoring digits in classes."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    path: int = 0
    clutter: bool = False
    chars: int = 0
    links: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    paragraphs: int = 0
    earlier_paragraphs: int = 0
    score: float = 0
    has_landmark: bool = False
    headline_depth: int | None = None


class Page:
    """A parsed page, with `elements` in document order and `blocks` as (element, text) pairs."""

    def __init__(self, html: str):
        self.elements, self.blocks = [Element("body")], []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._in_link, self._muted = False, []
        parts = _MARKUP.split(
            _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
        )
        self._pieces.append(unescape(parts[0]))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text and not self._muted:
                self._pieces.append(unescape(text))
                self._current.link_chars += (
                    len(self._pieces[-1].strip()) if self._in_link else 0
                )
        self._end_block()
        self._mark_clutter()
        self.containers = self._score()

    def best_container(self) -> Element:
        """Return the container most likely to hold the article, based on this page alone.

        The top-scoring container may cover only part of the article, so expand to an ancestor that is an `article`,
        has its own paragraphs both before and after it, or adds the headline with little extra text.
        """
        best = node = max(self.containers, key=_rank)
        while node.tag != "article" and (parent := node.parent) is not None:
            between_paragraphs = 0 < node.earlier_paragraphs < parent.paragraphs
            adds_headline = (
                best.headline_depth is None and parent.headline_depth is not None
            )
            within_limit = (
                parent.prose_chars <= (1 + EXPANSION_RATIO) * best.prose_chars
            )
            if _is_container(parent) and (
                between_paragraphs and parent.parent or adds_headline and within_limit
            ):
                best = parent
            node = parent
        return node if node.tag == "article" else best

    def container_at(self, path: int) -> Element | None:
        """Return the top-ranked container with the given path, or None if there is no match."""
        return max(
            (element for element in self.containers if element.path == path),
            key=_rank,
            default=None,
        )

    def text_of(self, container: Element) -> str:
        """Return the non-boilerplate text of a container and any matching siblings that continue the article."""
        sibling_key = (container.parent, container.tag, container.classes)
        included = {container}
        merge_siblings = container.tag == "section" or (
            container.tag == "div" and container.classes
        )
        for element in self.elements:
            if element.parent in included or (
                merge_siblings
                and (element.parent, element.tag, element.classes) == sibling_key
            ):
                included.add(element)
        return "\n".join(
            text
            for element, text in self.blocks
            if element in included and not element.clutter
        )

    def _start_tag(self, tag: str, attributes: str) -> None:
        classes, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        is_boilerplate = (is_boilerplate or tag in _BOILERPLATE_TAGS) and tag not in (
            "h1",
            "main",
        )
        if tag in _BLOCK_TAGS or "-" in tag:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._current = Element(tag, self._current, classes, clutter=is_boilerplate)
            self.elements.append(self._current)
            self._open[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif self._muted and tag == self._muted[-1][0]:
            self._muted.append((tag, self._current))
        elif (
            is_boilerplate
            and (tag in _BOILERPLATE_TAGS or tag in ("a", "ins", "small", "span"))
            and not self._open["pre"]
        ):
            self._muted.append((tag, self._current))
        elif tag == "a" and "href" in attributes.lower():
            self._in_link = True
            self._current.links += 1

    def _end_tag(self, tag: str) -> None:
        if self._open[tag]:
            self._end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()
        elif self._muted and tag == self._muted[-1][0]:
            self._muted.pop()
        elif tag == "a":
            self._in_link = False

    def _close(self) -> str:
        """Close the current element and any unclosed inline elements inside it, and return its tag."""
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        self._in_link &= not closed.links
        while self._muted and self._muted[-1][1] is closed:
            self._muted.pop()
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((self._current, text))
            self._current.chars += len(text)
        self._pieces.clear()

    def _mark_clutter(self) -> None:
        """Finalise the boilerplate flags once all element sizes are known."""
        for element in self.elements:
            element.score = max(element.chars - element.link_chars, 0)
        root, *descendants = self.elements
        for element in reversed(descendants):
            parent = element.parent
            is_link_dense = (
                element.links >= MENU_LINKS
                and element.link_chars >= MENU_SHARE * element.chars
            )
            if is_link_dense and element.tag != "p" and not element.has_landmark:
                element.clutter = True
            elif not element.clutter:
                parent.links += element.links
                parent.link_chars += element.link_chars
            parent.chars += element.chars
            parent.has_landmark |= element.has_landmark or element.tag in ("h1", "main")
        for element in descendants:
            # A form or a layout class may wrap the whole page, and an article may have its own header.
            wraps_page = (
                element.tag in _CONTAINER_TAGS
                and element.has_landmark
                and 2 * element.chars > root.chars
            )
            inherits_boilerplate = element.parent.clutter and not _is_article_headline(
                element
            )
            element.clutter = inherits_boilerplate or (
                element.clutter and not wraps_page
            )

    def _score(self) -> list[Element]:
        """Compute scores and paths for non-boilerplate elements, and return those that are containers."""
        content_elements = [element for element in self.elements if not element.clutter]
        for element in content_elements:
            element.prose_chars = 0 if element.tag in _HEADING_TAGS else element.score
            element.headline_depth = 0 if element.tag == "h1" else None
        for element in content_elements[1:]:
            element.path, element.earlier_paragraphs = (
                _hash_container_path(element),
                element.parent.paragraphs,
            )
            element.parent.paragraphs += element.tag == "p" and element.score > 0
        for element in reversed(content_elements[1:]):
            parent = element.parent
            is_container = _is_container(element)
            parent.score += element.score * (DECAY if is_container else 1)
            parent.prose_chars += element.prose_chars
            if element.headline_depth is not None:
                parent.headline_depth = element.headline_depth + is_container
        return list(filter(_is_container, content_elements))


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's classes and whether its attributes mark it as hidden or boilerplate."""
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    classes = " ".join(
        name
        for name in attrs.get("class", "").split()
        if not name.startswith(_STATE_PREFIXES)
    )
    # A long id is usually a heading slug and says nothing about the element's purpose.
    id_words = _NAME_WORD.findall(attrs.get("id", ""))
    names = " ".join(
        _NAME_WORD.findall(classes) + (id_words if len(id_words) <= 3 else [])
    ).lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    has_boilerplate_name = _BOILERPLATE_STEMS.search(
        names
    ) or not _BOILERPLATE_WORDS.isdisjoint(names.split())
    return classes, bool(
        is_hidden or has_boilerplate_name or attrs.get("role") in _BOILERPLATE_ROLES
    )


def _is_container(element: Element) -> bool:
    return (
        element.parent is None or element.tag in _CONTAINER_TAGS or "-" in element.tag
    )


def _is_article_headline(element: Element) -> bool:
    grandparent = element.parent.parent
    return (
        element.tag == "h1"
        and grandparent is not None
        and grandparent.tag in ("article", "main")
        and not grandparent.clutter
    )


def _hash_container_path(element: Element) -> int:
    """Hash the container path from the root to an element, so paths have a fixed size at any nesting depth."""
    if not _is_container(element):
        return element.parent.path
    selector = ".".join(
        [element.tag, *sorted(set(_DIGITS.sub("", element.classes).split()))]
    )
    return int.from_bytes(
        blake2b(f"{element.parent.path}>{selector}".encode(), digest_size=8).digest(),
        signed=True,
    )


def _rank(element: Element) -> float:
    is_landmark = element.tag in ("article", "main") or (
        element.headline_depth == 0 and element.parent is not None
    )
    return element.score * (LANDMARK_BONUS if is_landmark else 1)
