"""Parse HTML, including malformed pages, into leaf text blocks and their tag paths."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Tag paths are hashed to bitmasks of this width: one for layout tags, one for semantic names.
PATH_BITS = 64

# HTML element categories, by tag.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Open elements that a start tag implicitly closes, in addition to <p>, which any block closes.
IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, roles and class or id keywords that mark article content and boilerplate.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs button comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus foot footer form gdpr header login "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

_PAGE_TAGS = ("html", "body", "main")
# Classes such as "has-sidebar" or "tag-cookies" don't identify the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Path(NamedTuple):
    """Features inherited from enclosing elements. `furniture` counts boilerplate markers."""

    block_tag: str = ""
    layout: int = 0
    names: int = 0
    article: bool = False
    furniture: int = 0
    link: bool = False
    unrendered: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    path: Path


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in page order, with entities decoded and whitespace collapsed and trimmed."""
    parser = _BlockParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return _discount_page_wrappers(parser.blocks)


def path_bit(name: str) -> int:
    return 1 << zlib.crc32(name.encode()) % PATH_BITS


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [("", Path())]
        self._open_count = Counter()
        self._parts: list[str] = []
        self._link_length = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br":
            return self.handle_data(" ")
        if (
            tag not in INLINE_TAGS
            and tag not in UNRENDERED_TAGS
            and not self._path.unrendered
        ):
            self._end_block()
            while self._path.block_tag in ("p", *IMPLIED_ENDS.get(tag, ())):
                self.handle_endtag(self._path.block_tag)
        if tag not in VOID_TAGS:
            path = _extend_path(self._path, tag, dict(attributes))
            if path.furniture != self._path.furniture:
                self._end_block()
            self._open.append((tag, path))
            self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._path.unrendered:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_count[tag]:
            (_, parent), (closed_tag, current) = self._open[-2:]
            is_block = closed_tag not in INLINE_TAGS and not current.unrendered
            if is_block or current.furniture != parent.furniture:
                self._end_block()
            self._open.pop()
            self._open_count[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._path.unrendered:
            self._parts.append(data)
            self._link_length += len(data) * self._path.link

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip "<![...>" as browsers do; the base class fails on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    @property
    def _path(self) -> Path:
        return self._open[-1][1]

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._link_length / len(text), 1), self._path)
                )
            self._parts, self._link_length = [], 0


def _discount_page_wrappers(blocks: list[Block]) -> list[Block]:
    """Ignore page-wide boilerplate markers, such as an outer form, if they contain the article."""
    wrapper_count = min((block.path.furniture for block in blocks), default=0)
    if not wrapper_count or not any(
        path.article and path.furniture == wrapper_count for *_, path in blocks
    ):
        return blocks
    return [
        Block(
            text, link_density, path._replace(furniture=path.furniture - wrapper_count)
        )
        for text, link_density, path in blocks
    ]


def _extend_path(parent: Path, tag: str, attributes: dict[str, str | None]) -> Path:
    """Return the parent path extended with an element's tag and attributes."""
    if parent.unrendered or tag in UNRENDERED_TAGS:
        return parent._replace(unrendered=True)
    is_semantic = tag in ARTICLE_NAMES or tag in BOILERPLATE_NAMES
    names = {tag} if is_semantic else set()
    is_hidden = False
    if attributes and tag not in _PAGE_TAGS:
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        names.update(
            map(
                str.lower,
                _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attribute_text)),
            )
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style") or "")
        )
    if parent.article:
        # A header inside an article contains its title, so it is not boilerplate.
        names.discard("header")
    return Path(
        parent.block_tag if tag in INLINE_TAGS else tag,
        (
            parent.layout
            if tag in INLINE_TAGS
            else parent.layout | path_bit("div" if is_semantic else tag)
        ),
        parent.names | sum({path_bit(name) for name in names}),
        parent.article or not ARTICLE_NAMES.isdisjoint(names),
        (
            0
            if tag == "main"
            else parent.furniture
            + (is_hidden or not BOILERPLATE_NAMES.isdisjoint(names))
        ),
        parent.link or tag == "a",
    )
