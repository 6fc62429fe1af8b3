"""Parse an HTML page into visible text blocks, each with text statistics and a placement inferred from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their effect on text, following the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_PROSE_TAGS = frozenset(
    [*_HEADING_LEVELS, *"blockquote dd dl dt figcaption figure li ol p pre ul".split()]
)

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_IN_CONTENT, _IN_ARTICLE = 1, 2

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Block placement inferred from the markup: in boilerplate, outside the main content, unknown, in the container
# with the most body text, or in an `article` element.
FURNITURE, APART, UNKNOWN, CORE, ARTICLE = range(-2, 3)


class Block(NamedTuple):
    """A run of text that a browser would start on a new line. `link_density` is the fraction of it inside links."""

    text: str
    words: int
    link_density: float
    heading_level: int
    placement: int


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    path: int = 0
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    header: bool = False
    content: int = 0
    words: int = 0
    has_title: bool = False
    in_core: bool = False


class _BlockParser(HTMLParser):
    """Collects a page's elements and text blocks, recording each block's enclosing element and link density."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = _Element("")
        root.block = root.container = root
        self.elements, self.texts = [root], []
        self._open = [root]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if (
            tag in _BLOCK_TAGS
            and not self._open[-1].unseen
            or tag == "p" == self._open[-1].tag
        ):
            self.handle_endtag("p")
        while self._open[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1].block.tag)
        if tag == "a":
            self.handle_endtag(tag)
        self._open.append(
            self._element(
                tag, {name: value or "" for name, value in attrs}, self._open[-1]
            )
        )
        self._open_tags[tag] += 1
        self.elements.append(self._open[-1])

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._linked += sum(map(len, data.split())) if self._open[-1].linked else 0

    def parse_marked_section(self, i, report=1):
        """Treat `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i)

    def close(self):
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while len(self._open) > 1:
            self.handle_endtag(self._open[-1].tag)
        self.end_block()

    def end_block(self):
        if self._parts and not self._open[-1].unseen:
            if words := "".join(self._parts).split():
                self.texts.append(
                    (self._open[-1].block, words, self._linked / sum(map(len, words)))
                )
            self._parts, self._linked = [], 0

    @staticmethod
    def _element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        element = _Element(tag, parent, parent.block, parent.container, parent.path)
        element.unseen = parent.unseen or is_hidden or tag in _SKIPPED_TAGS
        element.linked = parent.linked or tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS:
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            keywords = {
                word.lower() for word in _NAME_WORD_PATTERN.findall(attribute_text)
            }
            element.block, element.path = element, hash(
                (parent.path, tag, attributes.get("class"))
            )
            element.container = parent.container if tag in _PROSE_TAGS else element
            element.furniture = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
                _BOILERPLATE_WORDS
            )
            element.header = tag == "header" or not keywords.isdisjoint(
                ("head", "header")
            )
            if tag in ("article", "main") or not keywords.isdisjoint(_CONTENT_WORDS):
                element.content = _IN_ARTICLE if tag == "article" else _IN_CONTENT
        return element


def _propagate_flags(elements: list[_Element]) -> None:
    """Aggregate word counts and title flags up the tree, then propagate content, header and boilerplate flags down.

    An element containing the title and most of the words is a page wrapper, so its own header and boilerplate flags
    are ignored.
    """
    root = elements[0]
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.has_title |= element.has_title or element.tag in ("h1", "main")
    for element in elements[1:]:
        parent = element.parent
        is_wrapper = element.has_title and 2 * element.words > root.words
        element.content = max(element.content, parent.content)
        element.header = parent.header or element.header and not is_wrapper
        is_site_header = element.header and not element.content
        element.furniture = (
            parent.furniture or is_site_header or (element.furniture and not is_wrapper)
        )


def _mark_main_container(
    elements: list[_Element], direct_word_counts: dict[_Element, int]
) -> _Element:
    """Mark and return the container with the most body text, giving triple weight to containers with the title.

    Containers with the same tag and class path are also marked if they are sections or score at least a third as
    much. Sibling elements that have text and share a path are treated as paragraphs.
    """
    sibling_counts = Counter(
        (element.parent, element.path) for element in direct_word_counts
    )
    scores = Counter()
    for element, word_count in direct_word_counts.items():
        is_paragraph = (
            sibling_counts[element.parent, element.path] > 1 and element.tag != "td"
        )
        container = (element.parent if is_paragraph else element).container
        scores[container] += 3 * word_count if container.has_title else word_count
    main_container = max(scores, key=scores.get, default=elements[0])
    for element in elements[1:]:
        is_similar = element.path == main_container.path and (
            element.tag == "section" or 3 * scores[element] >= scores[main_container]
        )
        element.in_core = element.parent.in_core or is_similar
    return main_container


def extract_text_blocks(html: str | None) -> list[Block]:
    """Extract text blocks in document order, decoding character references and collapsing whitespace.

    Block elements and line breaks end a block. Scripts, styles, comments, controls and hidden elements are skipped.
    """
    parser = _BlockParser()
    parser.feed((html or "").removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    for element, words, link_density in parser.texts:
        element.words += round(len(words) * (1 - link_density))
    direct_word_counts = {element: element.words for element, _, _ in parser.texts}
    _propagate_flags(parser.elements)

    content_level = max(
        (element.content for element in direct_word_counts if not element.furniture),
        default=0,
    )
    content_word_counts = {
        candidate: count
        for candidate, count in direct_word_counts.items()
        if not candidate.furniture and candidate.content == content_level
    }
    main_container = _mark_main_container(parser.elements, content_word_counts)
    has_distinct_main = main_container.parent is not None and (
        content_level or not all(element.in_core for element in direct_word_counts)
    )

    def classify_placement(element: _Element) -> int:
        if element.furniture or element.header and element.tag not in _HEADING_LEVELS:
            return FURNITURE
        if element not in content_word_counts:
            return UNKNOWN if element.tag == "h1" and element.content else APART
        if content_level == _IN_ARTICLE:
            return ARTICLE
        if has_distinct_main and element.in_core:
            return CORE
        return (
            APART
            if has_distinct_main and not content_level and element.tag != "h1"
            else UNKNOWN
        )

    return [
        Block(
            " ".join(words),
            len(words),
            link_density,
            _HEADING_LEVELS.get(element.tag, 0),
            classify_placement(element),
        )
        for element, words, link_density in parser.texts
    ]
