"""Parse HTML into blocks of visible text, each annotated with metadata from its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tag categories: void (no content), inline, boilerplate (around the main text) and container.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_CONTAINER_TAGS = frozenset("article div main td".split())
# For elements with optional end tags, maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe topbar widget".split()
)
_MAX_PATH_LENGTH = 400
ARTICLE_PATH = "/article/"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python rejects integer strings with thousands of digits, and no valid code point is that long.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" or "tag-social" describe the page, not the element they are set on.
_NAME = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*|[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A block of text. `place` is the DOM path of its containers, such as "/div.page/article/div.body/"."""

    text: str
    tag: str
    place: str
    is_links: bool
    is_furniture: bool


class _Element(NamedTuple):
    """An open element. `furniture` is the ID of the innermost enclosing boilerplate element, or 0 if there is none."""

    tag: str
    block_tag: str
    place: str
    furniture: int


def parse_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parts = _MARKUP.split(
        _OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
    )
    stack = [_Element("", "", "/", 0)]
    open_tags = Counter()
    landmarks = {"main": [], "article": [], "h1": []}
    raw_blocks = []
    text_buffer = [parts[0]]
    link_chars = 0

    def close_tag(tag: str) -> None:
        while open_tags[tag] and (closed_tag := stack.pop().tag):
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    tags = zip(
        [*parts[2::5], ""], [*parts[3::5], "hr"], [*parts[4::5], ""], [*parts[5::5], ""]
    )
    for element_id, (closing_slash, tag, attributes, text) in enumerate(tags, 1):
        prev_element, tag = stack[-1], (tag or "wbr").lower()
        if closing_slash:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            if tag not in _INLINE_TAGS and tag not in (
                "button",
                "label",
                "select",
                "svg",
            ):
                close_tag("p")
            while stack[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_tag(stack[-1].block_tag)
            stack.append(_open_element(stack[-1], tag, attributes, element_id))
            open_tags[tag] += 1
            if tag in landmarks:
                landmarks[tag].append(stack[-1].furniture)
        if tag not in _INLINE_TAGS or stack[-1].furniture != prev_element.furniture:
            if words := unescape(raw_text := "".join(text_buffer)).split():
                raw_blocks.append(
                    (
                        " ".join(words),
                        prev_element,
                        (
                            link_chars > 0.8 * sum(map(str.isalnum, raw_text))
                            if link_chars
                            else False
                        ),
                    )
                )
            text_buffer, link_chars = [], 0
        text_buffer.append(text)
        link_chars += sum(map(str.isalnum, text)) if open_tags["a"] else 0
    content_ids = (0, _find_content_wrapper(raw_blocks, landmarks))
    return [
        Block(
            text,
            element.block_tag,
            element.place,
            is_links,
            element.furniture not in content_ids,
        )
        for text, element, is_links in raw_blocks
    ]


def _open_element(
    parent: _Element, tag: str, attributes: str, element_id: int
) -> _Element:
    names, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        attr_values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        labels = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
        # Heading IDs are derived from the heading text, so they say nothing about the element's role in the page.
        names = (
            set()
            if re.fullmatch(r"h\d", tag)
            else {name.lower() for name in _NAME.findall(labels)}
        )
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
    boilerplate_markers = names & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    if ARTICLE_PATH in parent.place or names & {"article", "entry", "post"}:
        boilerplate_markers -= {"header"}
    path = parent.place
    if len(path) < _MAX_PATH_LENGTH and (
        tag in _CONTAINER_TAGS or tag == "section" and names
    ):
        path += (tag if tag == "article" else ".".join([tag, *sorted(names)])) + "/"
    boilerplate_id = (
        element_id if boilerplate_markers or is_hidden else parent.furniture
    )
    return _Element(
        tag, parent.block_tag if tag in _INLINE_TAGS else tag, path, boilerplate_id
    )


def _find_content_wrapper(
    raw_blocks: list[tuple[str, _Element, bool]], landmarks: dict[str, list[int]]
) -> int:
    """Return the ID of an element flagged as boilerplate that wraps the main text (e.g. a page-wide form), or 0."""
    wrapper_ids = next((ids for ids in landmarks.values() if ids), [0])
    if 0 in wrapper_ids:
        return 0
    text_lengths = Counter()
    for text, element, _ in raw_blocks:
        text_lengths[element.furniture] += len(text)
    return max([0, *wrapper_ids], key=text_lengths.__getitem__)
