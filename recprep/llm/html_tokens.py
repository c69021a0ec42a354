"""Tokenize HTML into block-level opening tags, closing tags and text blocks.

The high 32 bits of a token code identify the element by its path from the root, so the same tag or
text at a different path is a different token. The low 32 bits are 0 for an opening tag, all ones
for a closing tag, and otherwise the hash of a text block directly inside the element. Unclosed
elements in malformed markup are closed as a browser would close them.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import chain
from typing import NamedTuple

import xxhash

TOKEN_HALF_BITS = 32
OPEN_TAG_CODE = 0
CLOSE_TAG_CODE = 2**TOKEN_HALF_BITS - 1

# Elements that can contain an article. Siblings with the same path are disambiguated by index.
CONTAINER_TAGS = frozenset("article center div main section td".split())

_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup li menu nav ol p pre summary table tbody tfoot th thead tr
    ul""".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and class, id or role names that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice
    popup promo related share sidebar social sponsor sponsored subscribe""".split()
)

# These markers also appear on full-page wrappers, so a nested article does not inherit them.
_POSSIBLE_WRAPPER_NAMES = frozenset("ad ads form menu nav sidebar".split())

# A name such as has-sidebar or tag-social describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(button|iframe|noscript|script|select|style|svg|template|textarea|title)(?=[\s>])
        [^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_LETTERS_RE = re.compile("[a-z]+")
_OVERSIZED_CHAR_REF_RE = re.compile("&#[0-9]{20,};?")


class Token(NamedTuple):
    """An opening tag, closing tag or text block.

    ``linked`` is the number of text characters inside links. ``tag`` is always the element's tag,
    even for text blocks. ``furniture`` flags boilerplate text.
    """

    code: int
    tag: str
    text: str = ""
    linked: int = 0
    furniture: bool = False


@dataclass(slots=True)
class _Element:
    tag: str
    code: int
    marks: frozenset[str]
    children: dict[str, int] = field(default_factory=dict)


class _PageTokenizer:
    def __init__(self):
        self.tokens = [Token(OPEN_TAG_CODE, "div")]
        self.path = [_Element("div", OPEN_TAG_CODE, frozenset())]
        self.open_tags = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False

    def text(self, raw: str) -> None:
        if "&" in raw:
            raw = unescape(_OVERSIZED_CHAR_REF_RE.sub("�", raw))
        self.pieces.append(raw)
        self.linked += len(raw) if self.in_link else 0

    def tag(self, name: str, is_closing: bool, attributes: str) -> None:
        if name == "a":
            self.in_link = not is_closing and "href" in attributes.lower()
        elif name == "br":
            self.pieces.append(" ")
        elif name == "hr":
            self._end_block()
        elif name in _BLOCK_TAGS:
            self._end_block()
            if not is_closing:
                self._open(name, attributes)
            elif self.open_tags[name]:
                while self._close() != name:
                    pass

    def finish(self) -> list[Token]:
        self._end_block()
        while self.path:
            self._close()
        return self.tokens

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                parent = self.path[-1]
                code = (
                    parent.code
                    + 1
                    + xxhash.xxh3_64_intdigest(text.encode()) % (CLOSE_TAG_CODE - 1)
                )
                link_chars = min(self.linked, len(text))
                self.tokens.append(
                    Token(code, parent.tag, text, link_chars, bool(parent.marks))
                )
            self.pieces, self.linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self.path[-1].tag, ()):
            self._close()
        parent = self.path[-1]
        names = _parse_attribute_names(attributes) if attributes else []
        segment = f"{tag}.{'-'.join(names[0])}" if names else tag
        if tag in CONTAINER_TAGS:
            parent.children[segment] = parent.children.get(segment, 0) + 1
            segment = f"{segment}#{parent.children[segment]}"
        code = (
            xxhash.xxh3_64_intdigest(segment.encode(), parent.code)
            >> TOKEN_HALF_BITS + 1
            << TOKEN_HALF_BITS
        )
        is_article_header = tag == "header" and self.open_tags["article"]
        markers = _BOILERPLATE_NAMES.intersection(chain(*names))
        if tag in _BOILERPLATE_TAGS and not is_article_header:
            markers |= {tag}
        markers |= (
            parent.marks - _POSSIBLE_WRAPPER_NAMES
            if tag in ("article", "main")
            else parent.marks
        )
        self.path.append(_Element(tag, code, markers))
        self.open_tags[tag] += 1
        self.tokens.append(Token(code, tag))

    def _close(self) -> str:
        element = self.path.pop()
        self.open_tags[element.tag] -= 1
        self.tokens.append(Token(element.code + CLOSE_TAG_CODE, element.tag))
        return element.tag


def _parse_attribute_names(attributes: str) -> list[list[str]]:
    """Split class, id and role names into words, dropping digits because they vary by page."""
    names = map(
        _LETTERS_RE.findall,
        " ".join(_NAME_ATTRIBUTE_RE.findall(attributes)).lower().split(),
    )
    return [parts for parts in names if parts and parts[0] not in _MODIFIER_WORDS]


def tokenize_page(html: str) -> list[Token]:
    """Return a page's tokens in order under one root element, skipping scripts, styles, etc."""
    tokenizer, position = _PageTokenizer(), 0
    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            tokenizer.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, name, attributes = match.groups()
        if name:
            tokenizer.tag(name.lower(), bool(closing_slash), attributes)
    tokenizer.text(html[position:])
    return tokenizer.finish()
