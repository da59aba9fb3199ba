"""Split a web page into text blocks annotated with metadata from its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import Self

# HTML elements grouped by how they are rendered.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist noscript object select svg template video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Non-rendered raw text elements, mapped to a pattern matching their end tag or the end of input.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
# Open elements that each start tag implicitly closes, because their end tags are optional.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Words and tags that indicate the article, as bit flags. Higher bits mean higher confidence.
_ARTICLE_WORDS = {
    "main": 1,
    "content": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
_ARTICLE_TAGS = {"main": 1, "article": 4}
# Common comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*+(?:(?:reader |user )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|kommentare?|commentaires?|comentarios?)[\d\W]*",
    re.IGNORECASE,
)

# Matches a comment, tag or declaration. If unterminated, it extends to the end of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class _Element:
    """An open element, with its nearest ``block`` and boilerplate (``furniture``) elements."""

    tag: str
    depth: int = 0
    article: int = 0
    unseen: bool = False
    block: Self | None = None
    furniture: Self | None = None
    wraps_article: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with whitespace collapsed.

    ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_chars: int
    shared_depth: int
    element: _Element
    is_comment: bool = False

    @property
    def tag(self) -> str:
        return self.element.tag

    @property
    def link_density(self) -> float:
        return self.link_chars / len(self.text)

    @property
    def container_depth(self) -> int:
        return max(self.element.depth - 1, 0)

    @property
    def article(self) -> int:
        """Bitmask of the article flags set by the block's markup, or 0 if there are none."""
        return self.element.article

    @property
    def is_furniture(self) -> bool:
        boilerplate = self.element.furniture
        return (
            self.is_comment or boilerplate is not None and not boilerplate.wraps_article
        )


def split_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded. Tolerates malformed HTML."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.add_text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END and not _SELF_CLOSING.search(markup["rest"]):
            position = _RAW_TEXT_END[tag].search(html, position).start()
        elif tag:
            attrs = _ATTRIBUTE.findall(markup["rest"])
            parser.open(
                tag, {name.lower(): value.strip("\"'") for name, value in attrs}
            )
            if _SELF_CLOSING.search(markup["rest"]):
                parser.close(tag)
    parser.add_text(_decode_entities(html[position:]))
    parser.end_block()
    _mark_comments(parser.blocks)
    return parser.blocks


def _mark_comments(blocks: list[Block]) -> None:
    """Set ``is_comment`` on the blocks in reader comment sections.

    A section runs from its heading to the next heading of equal or higher rank, or to the end of
    its container.
    """
    heading = None
    for block in blocks:
        is_heading = block.tag in HEADINGS
        if is_heading and block.tag != "h1" and _COMMENTS_HEADING.fullmatch(block.text):
            heading = block
        elif heading and (
            block.shared_depth < heading.container_depth
            or is_heading
            and block.tag <= heading.tag
        ):
            heading = None
        block.is_comment = heading is not None


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("&#65533", text)) if "&" in text else text


class _BlockParser:
    """Tracks the stack of open elements and accumulates text blocks while a page is parsed."""

    def __init__(self):
        root = _Element("")
        root.block = root
        self.blocks: list[Block] = []
        self._stack, self._open = [root], Counter()
        self._pieces: list[str] = []
        self._link_chars = self._shared_depth = 0
        self._after_break = False

    def open(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "br":
            self._line_break()
        elif tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_block()
            while (
                inner := self._stack[-1].block.tag
            ) == "p" or inner in _CLOSED_BY.get(tag, ()):
                self.close(inner)
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._stack.append(self._new_element(tag, attrs))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        while self._open[tag]:
            element = self._stack[-1]
            if element.block is element:
                self.end_block()
            self._stack.pop()
            self._open[element.tag] -= 1
            if not self._pieces:
                self._shared_depth = min(self._shared_depth, self._stack[-1].depth)
            if element.tag == tag:
                break

    def add_text(self, data: str) -> None:
        element = self._stack[-1]
        if element.unseen or element.furniture is not element.block.furniture:
            return
        if not data.isspace():
            self._after_break = False
            if self._open["a"]:
                self._link_chars += len(" ".join(data.split()))
        elif not self._pieces:
            return
        self._pieces.append(data)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].block
            self.blocks.append(
                Block(text, self._link_chars, self._shared_depth, element)
            )
            self._shared_depth = element.depth
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        elif self._pieces:
            self._pieces.append(" ")
            self._after_break = True

    def _new_element(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._stack[-1]
        hidden = (
            parent.unseen or tag in _NON_TEXT_TAGS or bool(attrs) and _is_hidden(attrs)
        )
        element = _Element(tag, parent.depth, parent.article, hidden)
        element.block, element.furniture = parent.block, parent.furniture
        if hidden:
            return element
        if tag in _BLOCK_TAGS:
            element.block, element.depth = element, parent.depth + 1

        # Skip code listings (classes are for syntax highlighting) and headings (ids repeat text).
        use_attrs = attrs and not self._open["pre"] and tag not in HEADINGS
        words = _extract_name_words(attrs) if use_attrs else set()
        boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        if parent.article > 1:
            boilerplate_markers.discard("header")
        if boilerplate_markers:
            element.furniture = element
        elif tag in _BLOCK_TAGS:
            name_flag = max((_ARTICLE_WORDS.get(word, 0) for word in words), default=0)
            element.article |= name_flag | _ARTICLE_TAGS.get(tag, 0)

        # A form or "sidebar layout" may wrap the whole page; detect this by a nested main or title.
        boilerplate = element.furniture
        if boilerplate and boilerplate.tag in ("div", "form", "main", "section"):
            if (
                tag == "main"
                or tag == "h1"
                and element.article > max(boilerplate.article, 1)
            ):
                boilerplate.wraps_article = True
        return element


def _is_hidden(attrs: dict[str, str]) -> bool:
    style = attrs.get("style", "")
    return "hidden" in attrs or bool(_INVISIBLE_STYLE.search(style))


def _extract_name_words(attrs: dict[str, str]) -> set[str]:
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return {word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))}
