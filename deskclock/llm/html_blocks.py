"""Parse HTML into text blocks and extract features from each block and its neighbours."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np

# HTML tags, grouped by how they affect the text they contain.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li
    main menu nav noscript object ol option p pre section select summary svg table tbody td template
    tfoot th thead tr ul video audio canvas""".split()
)
QUOTE_TAGS = frozenset("blockquote pre".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol li dl dt dd".split())
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th caption".split())
NON_CONTENT_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header label menu nav".split()
)

# Open elements that each start tag implicitly closes. Any block-level start tag also closes a <p>.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "tr": ["tr", "td", "th"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion foot footer gdpr head header legal masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond
    responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
MAIN_CONTENT_KEYWORDS = frozenset("content main".split())

FEATURES = """words link_density words_before link_density_before words_after link_density_after
    is_like_the_longest is_heading is_headline is_listed declared in_densest""".split()

_PASSAGE_TAGS = {"p"} | QUOTE_TAGS | HEADING_TAGS | LIST_TAGS
_ATTRIBUTES_PATTERN = (
    r"""(?:[^>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=\s*+"[^"]*+"(?=[\s/>])|=)*+"""
)
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    | (?P<raw>script|style|title|textarea|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}
      (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S+)"""
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(r"(?i)\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_PATTERN = re.compile(
    r"""(?i)display\s*:\s*none|^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden\b"""
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with hidden (``unseen``) and boilerplate (``furniture``) flags."""

    tag: str
    parent: "Element | None"
    first_block: int
    end_block: int = 0
    attributes: str = ""
    unseen: bool = False
    furniture: bool = False
    article_level: int = 0
    """2 inside an element marked as an article, 1 inside the main content area, otherwise 0."""

    @property
    def make(self) -> tuple | None:
        """Signature for matching sibling sections, or None if too generic, like a bare ``div``."""
        is_distinctive = self.attributes or self.tag == "section"
        return (self.parent, self.tag, self.attributes) if is_distinctive else None


@dataclass(slots=True)
class Block:
    """The text between two block-level tags or line breaks, with its link density."""

    text: str
    words: int
    link_density: float
    element: Element


@dataclass
class Page:
    """A page's blocks and elements, both in document order."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("", None, 0)])


def flatten(html: str) -> Page:
    """Parse any string into blocks of visible text, in linear time.

    An unclosed element is closed with its parent, and an unmatched closing tag only ends a block.
    """
    parser, position = _PageParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.text(html[position : markup.start()])
        position = markup.end()
        if tag := markup["tag"]:
            parser.tag(tag.lower(), bool(markup["closing"]), markup["attributes"])
    parser.text(html[position:])
    return parser.finish()


def extract_block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row of :data:`FEATURES` per block.

    ``declared`` is 2 inside a marked article, 1 in the main area of a page with no marked article,
    0 on a page that marks neither, and -1 in boilerplate or outside the marked content.
    ``in_densest`` is 2 for non-boilerplate blocks in the container with the most unlinked words,
    or 1 if that container is the whole page. ``is_like_the_longest`` flags quotes and blocks with
    the same tag as the longest content block.
    """
    boilerplate = _find_boilerplate_elements(page)
    content_blocks = [
        block for block in page.blocks if block.element not in boilerplate
    ]
    trusted_level = _get_trusted_article_level(content_blocks)
    content_blocks = [
        block
        for block in content_blocks
        if block.element.article_level >= trusted_level
    ]
    densest_indices = _find_densest_blocks(page, content_blocks)
    density_level = 2 if len(densest_indices) < len(page.blocks) else 1
    _, longest_tag = max(
        ((block.words, block.element.tag) for block in content_blocks), default=(0, "p")
    )
    padded_stats = [
        (0, 0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0),
    ]
    rows = [
        (
            *padded_stats[index + 1],
            *padded_stats[index],
            *padded_stats[index + 2],
            element.tag == longest_tag or element.tag in QUOTE_TAGS,
            element.tag in HEADING_TAGS,
            element.tag == "h1",
            element.tag in LIST_TAGS or element.tag in TABLE_TAGS,
            (
                -1
                if element in boilerplate or element.article_level < trusted_level
                else trusted_level
            ),
            density_level * (index in densest_indices and element not in boilerplate),
        )
        for index, element in enumerate(block.element for block in page.blocks)
    ]
    return np.array(rows, np.float32).reshape(-1, len(FEATURES))


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    Article headlines are exempt, as are wrappers that contain a headline and most of the words.
    """
    cumulative_words, cumulative_headlines = [0], [0]
    for block in page.blocks:
        cumulative_words.append(cumulative_words[-1] + block.words)
        cumulative_headlines.append(
            cumulative_headlines[-1] + (block.element.tag == "h1")
        )
    boilerplate = set()
    for element in page.elements:
        if (
            element.tag == "main"
            or element.tag == "h1"
            and _is_article_headline(element, boilerplate)
        ):
            continue
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif element.furniture:
            start = element.first_block
            end = element.end_block
            has_most_words = (
                2 * (cumulative_words[end] - cumulative_words[start])
                > cumulative_words[-1]
            )
            wraps_article = (
                has_most_words
                and cumulative_headlines[end] > cumulative_headlines[start]
            )
            if not wraps_article or element.tag in BOILERPLATE_TAGS - {"form"}:
                boilerplate.add(element)
    return boilerplate


def _is_article_headline(heading: Element, boilerplate: set[Element]) -> bool:
    return heading.article_level > 0 and heading.parent.parent not in boilerplate


def _get_trusted_article_level(content_blocks: list[Block]) -> int:
    """Return the highest article level, skipping any that misses the headline and most words."""

    def count_headlines_and_words(level: int) -> tuple[int, int]:
        blocks = [
            block for block in content_blocks if block.element.article_level >= level
        ]
        return sum(b.element.tag == "h1" for b in blocks), sum(b.words for b in blocks)

    total_headlines, total_words = count_headlines_and_words(0)
    for level in (2, 1):
        headline_count, word_count = count_headlines_and_words(level)
        if word_count and (
            headline_count or not total_headlines or 2 * word_count > total_words
        ):
            return level
    return 0


def _find_densest_blocks(page: Page, content_blocks: list[Block]) -> set[int]:
    """Return the block indices of the top-scoring container and siblings with the same signature.

    A container's score is its unlinked word count, with passages one level down at half weight.
    The score is tripled if the container has a headline.
    """
    container_of, scores = {}, Counter()
    for element in page.elements:
        block_count = element.end_block - element.first_block
        is_text_only = (
            block_count == 1 and page.blocks[element.first_block].element is element
        )
        is_passage = (
            element.tag in _PASSAGE_TAGS or is_text_only and element.tag == "div"
        )
        container_of[element] = container_of[element.parent] if is_passage else element
    for block in content_blocks:
        container = container_of[block.element]
        unlinked_words = block.words * (1 - block.link_density)
        scores[container] += unlinked_words
        scores[container.parent or container] += unlinked_words / 2
    headline_containers = {
        container_of[block.element]
        for block in content_blocks
        if block.element.tag == "h1"
    }
    best = max(
        scores,
        key=lambda e: scores[e] * (3 if e in headline_containers else 1),
        default=None,
    )
    selected = (e for e in scores if e is best or e.make and e.make == best.make)
    return {
        index
        for element in selected
        for index in range(element.first_block, element.end_block)
    }


class _PageParser:
    def __init__(self):
        self._page = Page()
        self._open = self._page.elements[0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked_chars = 0

    def text(self, fragment: str) -> None:
        if fragment and not self._open.unseen:
            if "&" in fragment:
                fragment = unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", fragment))
            self._pieces.append(fragment)
            if self._in_link:
                self._linked_chars += sum(map(len, fragment.split()))

    def tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        elif tag == "br":
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._end_block()
            if is_closing:
                self._close(tag)
            elif tag != "hr" and not (
                tag in NON_CONTENT_TAGS and attributes.endswith("/")
            ):
                while self._open.tag == "p" or self._open.tag in IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    self._close(self._open.tag)
                self._start(tag, attributes)

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._pop()
        return self._page

    def _start(self, tag: str, attributes: str) -> None:
        parent, name_tokens = self._open, frozenset()
        if attributes and tag not in ("html", "body", "main"):
            names = _MODIFIER_CLASS_PATTERN.sub(
                "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
            )
            name_tokens = frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(names)))
        is_container = tag in ("div", "section", "td")
        is_article = (
            tag == "article"
            or is_container
            and not name_tokens.isdisjoint(ARTICLE_KEYWORDS)
        )
        is_main = (
            tag == "main"
            or is_container
            and not name_tokens.isdisjoint(MAIN_CONTENT_KEYWORDS)
        )
        self._open = Element(
            tag,
            parent,
            first_block=len(self._page.blocks),
            attributes=attributes,
            unseen=parent.unseen
            or tag in NON_CONTENT_TAGS
            or bool(_HIDDEN_PATTERN.search(attributes)),
            furniture=tag in BOILERPLATE_TAGS
            or not name_tokens.isdisjoint(BOILERPLATE_KEYWORDS),
            article_level=max(parent.article_level, 2 * is_article, is_main),
        )
        self._open_tags[tag] += 1
        self._page.elements.append(self._open)

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._in_link = False
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element, self._open = self._open, self._open.parent
        element.end_block = len(self._page.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self._page.blocks.append(Block(text, len(words), link_density, self._open))
        self._pieces, self._linked_chars = [], 0
