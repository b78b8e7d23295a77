"""Tokenize HTML pages for template inference.

A token is a block-level element or a block of text. Its ``role`` is a hash of its path from the
root, so the same tag or text at different locations in a page produces different tokens.
"""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import xxhash

# Layout elements, which may contain an article.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# Other elements that delimit a block of text.
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup li ol p pre summary tfoot th thead ul".split()
)
# Tags, and keywords in class, id or role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related share sidebar social sponsored widget".split()
)
# Neutral words allowed alongside boilerplate keywords in a name. Any other word prevents a match.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container global icons inner item items left links "
    "list main page panel posts primary right section side signup site slot top unit wrap "
    "wrapper".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Inline elements that can be marked as boilerplate.
_INLINE_TAGS = frozenset("a b em font i ins label small span strong".split())
# Maps a start tag to the open elements it implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BLOCK_TAGS = CONTAINER_TAGS | _TEXT_BLOCK_TAGS | _BOILERPLATE_TAGS

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\Z)"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|template|iframe|svg|select|button)(?![\w-])"
    rf"{_ATTRIBUTES_PATTERN}(?<!/>).*?(?:</\1\s*>|\Z)"
    rf"|(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN}))",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
# Truncates decimal character references longer than any code point; Python rejects very long ones.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    """A block-level element, or a block of text if ``tag`` is empty.

    ``parent`` is the index of the enclosing element, and ``weight`` is the number of text
    characters outside links. ``kind`` is an element's tag plus its first class, id or role name.
    ``chrome`` is True if the markup identifies it as boilerplate, such as a menu, footer or ad.
    """

    role: int
    parent: int
    tag: str = ""
    text: str = ""
    weight: int = 0
    kind: str = ""
    chrome: bool = False


def tokenize(page: str | None) -> list[Token]:
    """Return tokens in document order, with the root at index 0. Malformed HTML is tolerated.

    Text in an inline boilerplate element is skipped until the element or its block ends.
    """
    tokens, stack = [Token(0, 0, "body")], [0]
    text_parts: list[str] = []
    open_tags, sibling_counts = Counter(), Counter()
    link_chars, in_link, pos = 0, False, 0
    skip_stack: list[str] = []

    def add_token(label: str, **fields) -> None:
        role = xxhash.xxh64_intdigest(label.encode(), tokens[stack[-1]].role) >> 1
        tokens.append(Token(role, stack[-1], **fields))

    def close_element() -> str:
        tag = tokens[stack.pop()].tag
        open_tags[tag] -= 1
        return tag

    def flush_text() -> None:
        raw = "".join(text_parts)
        decoded = html.unescape(
            _OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
        )
        if text := " ".join(decoded.split()):
            add_token(f">{text}", text=text, weight=max(len(text) - link_chars, 0))
        text_parts.clear()

    for markup in _MARKUP_PATTERN.finditer(page or ""):
        if markup.start() > pos and not skip_stack:
            text_parts.append(page[pos : markup.start()])
            link_chars += in_link * len(text_parts[-1])
        pos, tag = markup.end(), (markup["tag"] or "").lower()
        if tag == "a":
            in_link = not markup["slash"] and "href" in markup["attributes"].lower()
        if tag in skip_stack[:1]:
            skip_stack = skip_stack[1:] if markup["slash"] else [*skip_stack, tag]
        elif tag in _INLINE_TAGS and not skip_stack and not markup[0].endswith("/>"):
            skip_stack = (
                [tag] if _classify_element(tag, markup["attributes"])[1] else []
            )
        if text_parts and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            flush_text()
            link_chars = 0
        if tag not in _BLOCK_TAGS:
            continue
        skip_stack = []
        if markup["slash"]:
            while open_tags[tag] and close_element() != tag:
                in_link = False
            continue
        while tokens[stack[-1]].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            close_element()
        kind, is_boilerplate = _classify_element(tag, markup["attributes"])
        label, is_boilerplate = kind, is_boilerplate and not (
            tag == "header" and open_tags["article"]
        )
        if label in ("div", "table", "td", "tr"):
            # Unnamed layout elements can only be distinguished by their position among siblings.
            sibling_counts[stack[-1], label] += 1
            label += str(sibling_counts[stack[-1], label])
        add_token(label, tag=tag, kind=kind, chrome=is_boilerplate)
        stack.append(len(tokens) - 1)
        open_tags[tag] += 1
    text_parts.append("" if skip_stack else (page or "")[pos:])
    flush_text()
    return tokens


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label, ignoring names with digits, and whether it is boilerplate."""
    names = re.findall(
        r"[\w-]+", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    )
    label = " ".join([tag, *(name for name in names if not re.search(r"\d", name))][:2])
    # Heading names are derived from the heading text, so they do not indicate boilerplate.
    return label, tag in _BOILERPLATE_TAGS or (
        tag not in _HEADING_TAGS and any(map(_is_boilerplate_name, names))
    )


def _is_boilerplate_name(name: str) -> bool:
    keywords = set(re.findall(r"[a-z]+", name)) - _LAYOUT_WORDS
    return bool(keywords) and keywords <= _BOILERPLATE_WORDS
