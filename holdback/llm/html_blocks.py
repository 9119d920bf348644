"""Parse an HTML page into a flat list of text blocks in one pass, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
      | <[!?/][^>]*+>?
      | (?P<text>.[^<]*+)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers like "has-sidebar" and "comments-open" describe nearby or nested content, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:has|with|no|tag|category)[-_]\S+|[a-z]++[-_](?:open|closed|enabled|free)\b)"
)
_HIDDEN_PATTERN = re.compile(
    r"\shidden(?:[\s=/]|$)(?![^=]*[\"'])|display\s*:\s*none", re.IGNORECASE
)

# HTML tags grouped by layout behaviour.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr legend li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _CONTAINER_TAGS
# Some end tags are optional. Any block tag closes an open <p>; these also close the listed tags.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())

# Tag and class name keywords that identify content outside the article, likely boilerplate (which
# sometimes wraps the whole page), and the article itself.
_ASIDE_KEYWORDS = set(
    "aside comment comments complementary contentinfo dialog discussion disqus footer nav "
    "navigation related replies reply respond".split()
)
_AD_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "address alert banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer foot "
    "form gdpr header legal login masthead menu modal navbar newsletter notice pagination popup "
    "recommended search share side sidebar signup social subscribe topbar widget".split()
)
_ARTICLE_KEYWORDS = set("article content entry main post story".split())

ASIDE, FRAME, UNMARKED, NAMED_CONTENT, MAIN, ARTICLE = range(-2, 4)
_LINK_DENSITY_THRESHOLD = 0.6


class Block(NamedTuple):
    """A text block, with its ``zone`` (page region) inferred from the enclosing markup.

    ``bulk`` is the number of non-link words in the block's run: consecutive blocks of the same zone
    in one ``container``, with no link list between them. An article element is a single run.
    Sibling sections count as one container, as do siblings with the same tag and class.
    """

    text: str
    words: int
    link_density: float
    tag: str
    zone: int
    container: int
    bulk: float = 0.0


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    position: int = 0
    zone: int = UNMARKED
    title_zone: int = UNMARKED
    containers: tuple[int, int] = (0, 0)
    in_link: bool = False
    unseen: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    blocks_with_runs = []
    run_word_counts = Counter()
    open_runs = {}
    for element, fragments in _iter_text_fragments(html):
        if not (words := "".join(fragment for fragment, _ in fragments).split()):
            continue
        link_words = "".join(
            fragment for fragment, in_link in fragments if in_link
        ).split()
        link_density = sum(map(len, link_words)) / sum(map(len, words))
        zone = element.zone
        # Treat a div or td that directly contains text as a paragraph of its parent container.
        container = element.containers[element.block_tag not in ("div", "td")]
        run_key = container, zone != ARTICLE and link_density > _LINK_DENSITY_THRESHOLD
        if zone not in open_runs or open_runs[zone][0] != run_key:
            open_runs[zone] = run_key, len(blocks_with_runs)
        run_word_counts[open_runs[zone]] += len(words) * (1 - link_density)
        block = Block(
            " ".join(words),
            len(words),
            link_density,
            element.block_tag,
            zone,
            container,
        )
        blocks_with_runs.append((block, open_runs[zone]))
    return [
        block._replace(bulk=run_word_counts[run]) for block, run in blocks_with_runs
    ]


def _iter_text_fragments(
    html: str,
) -> Iterator[tuple[_Element, list[tuple[str, bool]]]]:
    """Yield the current element and its ``(text, in_link)`` fragments at each block boundary."""
    stack = [_Element()]
    open_tags = Counter()
    container_ids = {}
    fragments = []
    for token in _MARKUP_PATTERN.finditer(html):
        current = stack[-1]
        tag = (token["tag"] or "").lower()
        if token["text"] or tag == "br":
            if not current.unseen:
                fragments.append(
                    (_unescape_html(token["text"] or " "), current.in_link)
                )
            continue
        is_boundary = tag in _BLOCK_TAGS
        if token["end"]:
            target_depth = open_tags[tag] - 1
            while open_tags[tag] > target_depth >= 0:
                is_boundary |= stack[-1].tag in _BLOCK_TAGS
                open_tags[stack.pop().tag] -= 1
        elif is_boundary:
            while stack[-1].block_tag in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
                open_tags[stack.pop().tag] -= 1
        is_self_closing = (
            tag in _VOID_TAGS
            or not is_boundary
            and tag != "a"
            and token[0].endswith("/>")
        )
        if tag and not token["end"] and not is_self_closing:
            stack.append(
                _open_element(
                    tag, token["attributes"], stack[-1], token.end(), container_ids
                )
            )
            open_tags[tag] += 1
        if is_boundary and fragments:
            yield current, fragments
            fragments = []
    yield stack[-1], fragments


def _open_element(
    tag: str,
    attributes: str,
    parent: _Element,
    position: int,
    container_ids: dict[tuple, int],
) -> _Element:
    """Build the element for a start tag, recording new sibling groups in ``container_ids``.

    ``container_ids`` maps (parent position, tag, names) to the first such container's position.
    """
    is_block = tag in _BLOCK_TAGS
    names = (
        _extract_attribute_names(tag, attributes)
        if is_block or tag in ("span", "ins")
        else ""
    )
    keywords = {tag, *(word.lower() for word in _NAME_TOKEN_PATTERN.findall(names))}
    zone = parent.zone
    title_zone = parent.title_zone
    containers = parent.containers
    if is_block:
        # An article's header is excluded from its text, except for the title inside it.
        title_zone = _classify_zone(
            tag,
            keywords - {"header"} if title_zone > UNMARKED else keywords,
            title_zone,
        )
        zone = title_zone if tag == "h1" else _classify_zone(tag, keywords, zone)
    if tag == "article":
        containers = position, position
    elif tag in _CONTAINER_TAGS and title_zone != ARTICLE:
        sibling_key = parent.position, tag, names
        container_id = (
            container_ids.setdefault(sibling_key, position)
            if names or tag == "section"
            else position
        )
        containers = containers[1], container_id
    is_hidden = tag in _NON_TEXT_TAGS or bool(
        attributes and _HIDDEN_PATTERN.search(attributes)
    )
    return _Element(
        tag=tag,
        block_tag=tag if is_block else parent.block_tag,
        position=position,
        zone=zone,
        title_zone=title_zone,
        containers=containers,
        in_link=parent.in_link or tag == "a" and "href" in attributes.lower(),
        unseen=parent.unseen
        or is_hidden
        or not (is_block or keywords.isdisjoint(_AD_KEYWORDS)),
    )


def _extract_attribute_names(tag: str, attributes: str) -> str:
    if not attributes or tag in ("html", "body"):
        return ""
    return _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )


def _classify_zone(tag: str, keywords: set[str], parent_zone: int) -> int:
    if parent_zone == ASIDE or keywords & _ASIDE_KEYWORDS:
        return ASIDE
    if tag in ("main", "article"):
        return max(parent_zone, MAIN if tag == "main" else ARTICLE)
    if parent_zone == FRAME or keywords & _BOILERPLATE_KEYWORDS:
        return FRAME
    return (
        max(parent_zone, NAMED_CONTENT) if keywords & _ARTICLE_KEYWORDS else parent_zone
    )


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects very long integer strings, and no valid code point needs that many digits.
    return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
