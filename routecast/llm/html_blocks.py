"""Parse an HTML page into a flat list of text blocks and compute their classification features."""

import html
import itertools
import re
from collections import Counter
from dataclasses import dataclass, field

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "sibling_share",
    "is_heading",
    "in_furniture",
    "in_header",
    "in_article",
    "outside_article",
)

# HTML tags, grouped by how they affect block splitting and classification.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = "iframe noscript script select style svg template textarea title"
_BOILERPLATE_TAGS = set("aside button dialog footer form label menu nav".split())
_SIBLING_CLOSED_TAGS = set("a dd dt li option p td th tr".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Tokens in a class, id or role attribute that indicate boilerplate, a header or an article.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
_HEADER_NAMES = {"header", "masthead", "topbar"}
_ARTICLE_NAMES = {"article", "entry", "main", "post", "story"}

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(?P<hidden>{"|".join(_NON_TEXT_TAGS.split())})(?=[\s>])[^<>]*+(?<!/)>.*?(?:</(?P=hidden)\s*>|\Z)
        |(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)
            (?P<attributes>(?:=\s*"[^"<]*+"|=\s*'[^'<]*+'|[^>])*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*+|'[^']*+|\S*+)""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\w+|[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*+")


@dataclass(slots=True)
class _Element:
    """An open HTML element and the state it inherits from its ancestors.

    ``article_mark`` is 2 inside an article tag, 1 if only a name token suggests an article, and 0
    otherwise. ``furniture`` is the nearest boilerplate element, either this one or an ancestor.
    """

    tag: str
    in_link: bool = False
    in_heading: bool = False
    in_header: bool = False
    article_mark: int = 0
    furniture: "_Element | None" = None
    is_page_wrapper: bool = False
    container: "_Element | None" = None
    n_words: float = 0


@dataclass(slots=True)
class _Block:
    element: _Element
    parts: list[str] = field(default_factory=list)
    n_linked_words: int = 0


def extract_blocks(page_html: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the text and the ``FEATURES`` of each block, in document order.

    A block is the text between two non-inline tags. Unclosed tags are allowed, and unmatched end
    tags are ignored.
    """
    texts = []
    elements = []
    shallow_features = [(0, 0.0)]
    for block in _split_into_blocks(page_html):
        if words := "".join(map(_unescape_html, block.parts)).split():
            texts.append(" ".join(words))
            elements.append(block.element)
            shallow_features.append(
                (len(words), min(block.n_linked_words / len(words), 1.0))
            )
    shallow_features.append((0, 0.0))

    in_boilerplate = [
        bool(e.furniture and not e.furniture.is_page_wrapper) for e in elements
    ]
    annotated_blocks = zip(
        elements, shallow_features[1:-1], in_boilerplate, strict=True
    )
    content_blocks = [
        (element, block)
        for element, block, is_boilerplate in annotated_blocks
        if not is_boilerplate
    ]
    for element, (n_words, link_density) in content_blocks:
        element.container.n_words += n_words * (1 - link_density)
    max_words = max(
        (element.container.n_words for element, _ in content_blocks), default=0
    )

    # Locate the article by the highest article_mark on a title or in a text-heavy container.
    candidates = (
        e
        for e, _ in content_blocks
        if e.tag == "h1" or 5 * e.container.n_words >= max_words
    )
    max_article_mark = max((element.article_mark for element in candidates), default=0)
    return texts, [
        (
            *shallow_features[i + 1],
            *shallow_features[i],
            *shallow_features[i + 2],
            0.0 if in_boilerplate[i] else element.container.n_words / max(max_words, 1),
            element.in_heading,
            in_boilerplate[i],
            element.in_header,
            element.article_mark >= max_article_mark > 0,
            element.article_mark < max_article_mark,
        )
        for i, element in enumerate(elements)
    ]


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Overlong numeric references are truncated first, because Python refuses to parse huge integers
    and they are not valid code points anyway.
    """
    return (
        html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _split_into_blocks(page_html: str) -> list[_Block]:
    root = _Element("")
    root.container = root
    stack = [root]
    open_counts = Counter()
    blocks = []
    block = None

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    tokens = _MARKUP_PATTERN.split(page_html) + [None] * _MARKUP_PATTERN.groups
    for text, _, is_end_tag, tag, attributes in itertools.batched(
        tokens, _MARKUP_PATTERN.groups + 1
    ):
        if text and (block or not text.isspace()):
            if not block or block.element.furniture is not stack[-1].furniture:
                blocks.append(block := _Block(stack[-1]))
            block.parts.append(text)
            block.n_linked_words += len(text.split()) * stack[-1].in_link
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br" and block:
            block.parts.append(" ")
        elif tag not in _INLINE_TAGS:
            block = None
            close_tag("p")
        if is_end_tag or (tag in _SIBLING_CLOSED_TAGS and stack[-1].tag == tag):
            close_tag(tag)
        if (
            not is_end_tag
            and tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
        ):
            stack.append(_open(tag, attributes, stack[-1]))
            open_counts[tag] += 1
    return blocks


def _open(tag: str, attributes: str, parent: _Element) -> _Element:
    names = {tag}
    if attributes and tag not in ("html", "body"):
        names.update(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(
                    " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
                ),
            )
        )
    is_header = not names.isdisjoint(_HEADER_NAMES)
    own_article_mark = (tag == "article") + (
        not is_header and not names.isdisjoint(_ARTICLE_NAMES)
    )
    element = _Element(
        tag,
        in_link=parent.in_link or tag == "a",
        in_heading=parent.in_heading or tag in _HEADING_TAGS,
        in_header=parent.in_header or is_header,
        article_mark=max(parent.article_mark, own_article_mark),
        furniture=parent.furniture,
    )
    if (
        tag in _BOILERPLATE_TAGS
        or names & _BOILERPLATE_NAMES
        or (is_header and not element.article_mark)
    ):
        element.furniture = element
    element.container = (
        element if tag in ("div", "td", "article", "main") else parent.container
    )
    if tag == "h1" and (ancestor := parent.furniture):
        # An element that wraps the article and its title is not boilerplate, regardless of its name.
        is_article = ancestor.tag in ("article", "main")
        ancestor.is_page_wrapper |= (
            is_article or parent.article_mark > ancestor.article_mark
        )
    return element
