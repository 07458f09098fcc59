"""Parse a web page into text blocks and compute numeric features for each block.

The core features are the word count and link density of a block and of its two neighbours (Kohlschütter et al.,
2010). These cannot distinguish a one-line paragraph from a one-line advert, so structural features are added.
The single-pass parser is as lenient as a browser: it tolerates unclosed, unmatched and truncated tags.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate
from operator import attrgetter

FEATURES = {
    "words": "words in the block; in a script without spaces, one for every ten characters",
    "link_density": "share of its characters that lie in links",
    "previous_words": "words in the block before",
    "previous_link_density": "link density of the block before",
    "next_words": "words in the block after",
    "next_link_density": "link density of the block after",
    "role": "4 in a title, 3 in a heading, 2 in a paragraph, 1 in a list item or cell, else 0",
    "furniture": "2 inside what a tag or a name marks as a menu, advert, comment or the like, 1 in a header, else 0",
    "mark": "2 inside an element marked as an article, 1 inside one marked as the main content, else 0",
    "mark_gap": "how far the mark falls short of the highest on the page",
    "with_title": "1 inside the smallest container with the title and some text, -1 outside it, 0 without a title",
    "side": "0 inside the richest container, by its own text and its tie to the title; -1 before it, 1 after it",
    "before_title": "1 if the block comes before the title",
    "container_share": "the text of the block's own container, as a share of the richest one's",
    "role_share": "the share of that container's text that is in blocks with this block's role",
    "container_links": "the link density of the blocks in the block's own container",
    "sibling": "1 if the block's own container is of the same kind as the richest one, and lies beside it",
    "depth_gap": "how many containers deeper than the richest one the block's own container lies",
}

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header main menu nav section td".split()
)
_TAG_ROLES = (
    dict.fromkeys("caption dd dt figcaption li td th".split(), 1)
    | dict.fromkeys("blockquote p pre".split(), 2)
    | dict.fromkeys("h2 h3 h4 h5 h6".split(), 3)
    | {"h1": 4}
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _TAG_ROLES.keys()
    | set("address br dl figure hgroup hr legend ol summary table tr ul".split())
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"br"},
}
_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_HEADER, _FURNITURE = 1, 2
# Not always boilerplate: a header may contain the title, and a form may wrap the whole page.
_POSSIBLE_BOILERPLATE_TAGS = {"header": _HEADER, "form": _FURNITURE}

# Keywords commonly found in class, id and role attributes.
_BOILERPLATE_NAMES = set(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply responses search share sharing side sidebar signup social
    sponsor sponsored subscribe tags toolbar topbar widget widgets""".split()
)
_CONTENT_HINTS = {
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
    "content": 1,
    "main": 1,
}

_MIN_ARTICLE_WORDS = 20

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "tag-social" do not describe the element itself.
_QUALIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class _Element:
    tag: str = ""
    parent: "_Element | None" = None
    named_furniture: int = 0
    mark: int = 0
    unseen: bool = False
    in_link: bool = False
    role: int = 0
    nesting: int = 0
    # The element contains the blocks in the slice ``first_block:end_block``.
    first_block: int = 0
    end_block: int = 0
    furniture: int = 0
    container: "_Element | None" = None
    depth: int = 0

    def holds(self, block_index: int) -> bool:
        return self.first_block <= block_index < self.end_block


@dataclass
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def is_title(self) -> bool:
        return self.element.role == _TAG_ROLES["h1"]


@dataclass
class _Page:
    """A page's elements and text blocks, built incrementally during parsing."""

    elements: list[_Element] = field(default_factory=lambda: [_Element()])
    blocks: list[_Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._open, self._open_blocks, self._open_tags = (
            self.elements[:],
            self.elements[:],
            Counter(),
        )
        self._pieces: list[tuple[str, _Element]] = []

    def read(self, page_html: str) -> "_Page":
        position = 0
        for markup in _MARKUP.finditer(page_html):
            self._add_text(page_html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(page_html[position:])
        self._end_block()
        for element in self._open:
            element.end_block = len(self.blocks)
        return self

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            decoded = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append((decoded, self._open[-1]))

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (words := "".join([text for text, _ in fragments]).split()):
            sizes = [
                (size, element)
                for text, element in fragments
                if (size := len(text.strip()))
            ]
            link_density = sum(
                [size for size, element in sizes if element.in_link]
            ) / sum([size for size, _ in sizes])
            outermost = min(
                [element for _, element in sizes], key=attrgetter("nesting")
            )
            text = " ".join(words)
            self.blocks.append(
                _Block(text, max(len(words), len(text) // 10), link_density, outermost)
            )

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # Closing an inline tag (a link or formatting) does not close block elements opened inside it.
        is_inline = tag not in _BLOCK_TAGS and tag not in _IGNORED_TAGS
        while self._open_tags[tag] and not (
            is_inline and self._open[-1] is self._open_blocks[-1]
        ):
            element = self._open.pop()
            element.end_block = len(self.blocks)
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._open_blocks.pop()
            if element.tag == tag:
                break

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _CLOSED_BY.get(self._open_blocks[-1].tag, ()):
                self._close(self._open_blocks[-1].tag)
        elif tag == "a":
            self._close(tag)
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and attribute_text.endswith("/")):
            return

        parent = self._open[-1]
        element = _Element(
            tag,
            parent,
            _POSSIBLE_BOILERPLATE_TAGS.get(tag, 0),
            _CONTENT_HINTS.get(tag, 0),
        )
        element.nesting, element.first_block = len(self._open), len(self.blocks)
        element.unseen, element.in_link = (
            parent.unseen or tag in _IGNORED_TAGS,
            parent.in_link,
        )
        element.role = _TAG_ROLES.get(tag, 0) if tag in _BLOCK_TAGS else parent.role
        if attribute_text and tag not in ("body", "html"):
            _apply_attributes(
                element,
                {
                    name.lower(): value
                    for name, value in _ATTRIBUTE.findall(attribute_text)
                },
            )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)


def _apply_attributes(element: _Element, attributes: dict[str, str]) -> None:
    element.in_link |= element.tag == "a" and "href" in attributes
    element.unseen |= "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    if labels := " ".join(
        [
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        ]
    ):
        tokens = {
            word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", labels))
        }
        # Skip headings, whose class or id is often derived from their text.
        if element.role < _TAG_ROLES["h2"]:
            boilerplate_level = (
                _FURNITURE
                if tokens & _BOILERPLATE_NAMES
                else _HEADER * ("header" in tokens)
            )
            element.named_furniture = max(element.named_furniture, boilerplate_level)
        if element.tag in _CONTAINER_TAGS:
            element.mark = max(
                [element.mark, *(_CONTENT_HINTS.get(token, 0) for token in tokens)]
            )


def _annotate_elements(page: _Page) -> None:
    """Propagate boilerplate and content hints to children, and set each element's nearest multi-block container."""
    cumulative_words = [0, *accumulate(block.words for block in page.blocks)]
    cumulative_titles = [
        0,
        *accumulate(block.is_title and block.link_density < 1 for block in page.blocks),
    ]

    def is_article_wrapper(element: _Element) -> bool:
        """Check whether an element wraps the article, regardless of its name. Some sites wrap the page in a form."""
        start = element.first_block
        end = element.end_block
        n_words = cumulative_words[end] - cumulative_words[start]
        if (
            cumulative_titles[end] > cumulative_titles[start]
            and element.tag != "header"
        ):
            return element.tag in _CONTENT_HINTS or (
                2 * n_words > cumulative_words[-1] and n_words >= _MIN_ARTICLE_WORDS
            )
        return (
            element.tag == "form"
            and n_words == cumulative_words[-1] >= _MIN_ARTICLE_WORDS
        )

    root, *descendants = page.elements
    root.container = root
    for element in descendants:
        parent = element.parent
        own_level = (
            element.named_furniture
            if element.named_furniture and not is_article_wrapper(element)
            else 0
        )
        element.furniture = max(
            parent.furniture, own_level, _FURNITURE * (element.tag in _BOILERPLATE_TAGS)
        )
        element.mark = (
            parent.mark if element.furniture else max(element.mark, parent.mark)
        )
        is_container = (
            element.tag in _CONTAINER_TAGS
            and element.end_block - element.first_block > 1
        )
        element.container = element if is_container else parent.container
        element.depth = parent.depth + is_container


def _find_title(
    blocks: list[_Block], content_scores: list[float]
) -> tuple[int, _Element | None]:
    """Return the title's block index and its smallest enclosing container with a substantial share of the text.

    A container nested in an element marked as an article is expanded to the whole article.
    """
    candidates = [
        index
        for index, block in enumerate(blocks)
        if block.is_title
        and block.element.furniture < _FURNITURE
        and (content_scores[index] or block.element.mark)
    ]
    if 2 * sum(
        score for block, score in zip(blocks, content_scores) if block.element.mark
    ) > sum(content_scores):
        # A short title that is neither inside nor directly before the marked content is taken to be the site name.
        candidates = [
            index
            for index in candidates
            if blocks[index].words > 3
            or any(block.element.mark for block in blocks[index : index + 2])
        ]
    if not candidates:
        return 0, None
    title_index = max(
        reversed(candidates),
        key=lambda index: (blocks[index].element.mark, blocks[index].words),
    )
    cumsum = [0, *accumulate(content_scores)]
    container = blocks[title_index].element.container
    min_score = max(_MIN_ARTICLE_WORDS, cumsum[-1] / 8)
    while container.parent and (
        cumsum[container.end_block] - cumsum[title_index + 1] < min_score
        or container.parent.mark == _CONTENT_HINTS["article"]
    ):
        container = container.parent.container
    return title_index, container


def extract_block_features(page_html: str) -> list[tuple[str, tuple[float, ...]]]:
    """Return the text and ``FEATURES`` values of each block, in document order."""
    page = _Page().read(page_html.removeprefix("\ufeff"))
    _annotate_elements(page)
    blocks = page.blocks
    content_scores = [
        0 if block.element.furniture else block.words * (1 - block.link_density)
        for block in blocks
    ]
    container_scores = Counter()
    role_scores = Counter()
    word_counts = Counter()
    for block, score in zip(blocks, content_scores):
        container_scores[block.element.container] += score
        role_scores[block.element.container, block.element.role] += score
        word_counts[block.element.container] += (
            0 if block.element.furniture else block.words
        )
    title_index, title_container = _find_title(blocks, content_scores)

    def get_title_affinity(index: int) -> int:
        return (
            0 if title_container is None else 1 if title_container.holds(index) else -1
        )

    # An element marked as an article but outside the title's container is a teaser or a comment.
    hints = (
        block.element.mark
        for i, block in enumerate(blocks)
        if content_scores[i] and get_title_affinity(i) >= 0
    )
    max_hint = max(hints, default=0)
    candidates = (
        block.element.container for block in blocks if block.element.mark >= max_hint
    )
    main_container = max(
        candidates,
        key=lambda c: container_scores[c] * 2 ** get_title_affinity(c.first_block),
        default=None,
    )

    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]

    def compute_features(index: int, element: _Element) -> tuple[float, ...]:
        container = element.container
        return (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            element.role,
            element.furniture,
            element.mark,
            max_hint - element.mark,
            get_title_affinity(index),
            (index >= main_container.end_block) - (index < main_container.first_block),
            index < title_index,
            container_scores[container] / max(container_scores[main_container], 1),
            role_scores[container, element.role] / max(container_scores[container], 1),
            (word_counts[container] - container_scores[container])
            / max(word_counts[container], 1),
            container.parent is main_container.parent
            and container.tag == main_container.tag,
            element.depth - main_container.depth,
        )

    return [
        (block.text, compute_features(index, block.element))
        for index, block in enumerate(blocks)
    ]
