"""Parses HTML, including malformed HTML, into a tree of block elements whose leaves are text blocks.

Inline markup is flattened into its enclosing block. Content that is not rendered as text is dropped: comments,
scripts, styles, embedded objects, form controls and hidden elements. The extraction model classifies the rest.
Parsing takes linear time in the page length and handles nesting without recursion.
"""

import re
from collections import Counter
from html import unescape

TEXT = "#text"
ROOT = "#page"

BLOCK_TAGS = (
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul"
).split()
_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# The open elements that each start tag implicitly closes, since their end tags may be omitted.
_TABLE_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(_TABLE_CELL_TAGS, _TABLE_CELL_TAGS),
    "tr": {*_TABLE_CELL_TAGS, "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {*_TABLE_CELL_TAGS, "tr", "tbody", "thead"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
# Python rejects very long integer strings, and no valid code point has more than seven digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{8})0*+([0-9]{0,8})[0-9]*+")
_UNWANTED_INLINE = re.compile(
    r"(?<![\w-])(?:ads?|advert\w*|sr-only|screen-reader-text|visually-?hidden|skip-link)(?![\w-])"
)


def _parse_attributes(source: str) -> tuple[str, bool]:
    """Return an element's space-separated naming attribute values (class, id, etc.) and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    return " ".join(
        [attrs[name] for name in _NAMING_ATTRIBUTES if name in attrs]
    ), bool(is_hidden)


def _normalize_text(source: str) -> str:
    if "&" in source:
        source = unescape(_LONG_CHAR_REFERENCE.sub(r"&#0\1", source))
    return " ".join(source.split())


class Forest:
    """The nodes of multiple pages, stored as parallel lists in document order. Parents precede their children."""

    def __init__(self) -> None:
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.tags: list[str] = []
        self.names: list[str] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        self.controls: list[int] = []

    def add_node(
        self,
        parent: int,
        tag: str,
        names: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node and return its index. Pass -1 as ``parent`` for a root."""
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.controls.append(0)
        return len(self.parents) - 1

    def add_page(self, html: str) -> None:
        """Parse a page and append its tree."""
        self.roots.append(self.add_node(-1, ROOT))
        _PageParser(self).read(html.removeprefix("\ufeff"))


class _PageParser:
    def __init__(self, forest: Forest) -> None:
        self._forest = forest
        # Stack of open elements: (tag, node that owns the text, whether the text is hidden, whether it is in a link).
        self._open = [(ROOT, forest.roots[-1], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                self._forest.controls[self._open[-1][1]] += tag in _FORM_CONTROL_TAGS
                if not attributes.endswith("/"):
                    end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                    pos = end_match.end() if end_match else len(html)
            else:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            self._pieces.append(text)
            if in_link:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := _normalize_text("".join(self._pieces)):
                self._forest.add_node(
                    self._open[-1][1], TEXT, "", text, min(self._link_chars, len(text))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self._forest.controls[self._open[-1][1]] += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1][2]:
                self._end_block()
            return
        if tag in _BLOCK_TAG_SET:
            while (
                block_tag := self._forest.tags[self._open[-1][1]]
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
            self._end_block()
        elif attributes.endswith("/") and tag != "a":
            return
        elif tag == "a" and self._open[-1][0] == "a":
            self._close("a")

        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        _, node, parent_hidden, in_link = self._open[-1]
        if tag in _BLOCK_TAG_SET:
            node = self._forest.add_node(node, tag, names)
        elif tag in _IGNORED_TAGS or names and _UNWANTED_INLINE.search(names):
            is_hidden = True
        self._open.append(
            (
                tag,
                node,
                parent_hidden or is_hidden,
                in_link or tag == "a" and "href" in attributes.lower(),
            )
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        block_tag = self._forest.tags[self._open[-1][1]]
        if tag in _HEADING_TAGS and block_tag in _HEADING_TAGS:
            self._close(block_tag)
        elif tag in _BLOCK_TAG_SET or tag in _IGNORED_TAGS or tag == "a":
            if self._open_tags[tag]:
                self._close(tag)
            elif tag == "p":
                self._end_block()
        elif self._open_tags[tag]:
            # A plain inline end tag never closes a block, and is only matched against the top few stack entries.
            for open_tag, *_ in self._open[:-9:-1]:
                if open_tag == tag:
                    self._close(tag)
                if open_tag == tag or open_tag in _BLOCK_TAG_SET:
                    break

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any elements still open inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open[-1][0]
            if closed_tag in _BLOCK_TAG_SET:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
