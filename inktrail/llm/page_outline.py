"""Parse a web page into a tree of block elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Block elements that contain text. Siblings with the same label share one outline node.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 caption".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote address figcaption".split()
)

# Block elements used for layout. Siblings with the same label are distinguished by position.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu"
    " nav ol section summary table tbody td tfoot th thead tr ul".split()
)

# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements whose content is not rendered as text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)

# Open elements that a start tag implicitly closes, as in browsers. Any block also closes a `<p>`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sidebar social sponsor sponsored"
    " subscribe".split()
)

ARTICLE_WORDS = frozenset("article entry post story".split())

# Deeper elements reuse their ancestor's node, so excessive nesting does not drop any text.
MAX_DEPTH = 64

_DIGITS = re.compile(r"[0-9]+")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def normalize_numbers(text: str) -> str:
    """Replace each number with 0 so that dates and counters do not break template detection."""
    return _DIGITS.sub("0", text)


@dataclass(eq=False)
class Node:
    """An element, or sibling text elements with one label. `label` matches across a site's pages."""

    label: str
    parent: int
    is_furniture: bool = False
    is_article: bool = False
    has_title: bool = False
    is_heading: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    style: list[str] = field(default_factory=list)


class PageOutline(HTMLParser):
    """Parse a page into `nodes` (parents first) and `blocks` of (node index, text).

    Inline elements are not tracked, so an unclosed one does not affect the surrounding blocks.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node("", -1)]
        self.blocks: list[tuple[int, str]] = []
        self._by_label: dict[tuple[int, str], int] = {}
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._open: list[tuple[str, int]] = [("", 0)]
        self._n_open: Counter[str] = Counter()
        self._unseen_from = self._link_from = 0
        self._text: list[str] = []
        # Browsers treat marked sections as comments, but some Python versions raise an error.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self.handle_data(" ")
            return
        attr_map = {name: value or "" for name, value in attrs}
        if (
            self._unseen_from
            or tag in NON_CONTENT_TAGS
            or tag == "span"
            and _is_hidden(attr_map)
        ):
            self._unseen_from = self._unseen_from or len(self._open)
            self._push(tag, self._open[-1][1])
        elif tag in TEXT_TAGS or tag in LAYOUT_TAGS:
            self._start_block(tag, attr_map)
        elif tag == "a" and "href" in attr_map:
            self._link_from = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_from = 0
        elif not self._unseen_from and (tag in TEXT_TAGS or tag in LAYOUT_TAGS):
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._unseen_from:
            self._text.append(data)
            if self._link_from:
                self.nodes[self._open[-1][1]].n_link_chars += len(data.strip())

    def _start_block(self, tag: str, attrs: dict[str, str]) -> None:
        self._end_block()
        self._close("p")
        while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1][0])
        parent = self._open[-1][1]
        self._push(
            tag,
            self._child(parent, tag, attrs) if len(self._open) < MAX_DEPTH else parent,
        )

    def _push(self, tag: str, node: int) -> None:
        self._open.append((tag, node))
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        while self._n_open[tag]:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            if len(self._open) == self._unseen_from:
                self._unseen_from = 0
            if len(self._open) < self._link_from:
                self._link_from = 0
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text.clear()
            if text:
                self.blocks.append((self._open[-1][1], text))
                self.nodes[self._open[-1][1]].n_chars += len(text)

    def _child(self, parent: int, tag: str, attrs: dict[str, str]) -> int:
        css_names = f"{attrs.get('id', '')} {attrs.get('class', '')}" if attrs else ""
        label = f"{tag} {normalize_numbers(css_names)}" if attrs else tag
        parent_node = self.nodes[parent]
        parent_node.style.append(label)
        if tag in LAYOUT_TAGS:
            self._siblings[parent, label] += 1
            label = f"{label} {self._siblings[parent, label]}"
        if (parent, label) not in self._by_label:
            self._by_label[parent, label] = len(self.nodes)
            is_main = tag == "main" or attrs.get("role") == "main"
            is_article = parent_node.is_article or is_main or tag == "article"
            is_boilerplate = not is_main and _is_boilerplate(
                tag, css_names, attrs, parent_node.is_article
            )
            has_title = is_main or tag == "h1"
            is_heading = tag in HEADING_TAGS or tag == "th"
            self.nodes.append(
                Node(label, parent, is_boilerplate, is_article, has_title, is_heading)
            )
        return self._by_label[parent, label]


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))


def _is_boilerplate(
    tag: str, css_names: str, attrs: dict[str, str], in_article: bool
) -> bool:
    """Detect boilerplate from markup. An article's header is its headline and counts as content."""
    words = {
        word.lower() for word in _NAME_WORDS.findall(_MODIFIER_CLASS.sub("", css_names))
    }
    signals = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    if in_article or words & ARTICLE_WORDS:
        signals -= {"header"}
    return bool(signals) or attrs.get("role") in BOILERPLATE_ROLES or _is_hidden(attrs)
