"""Split a web page into text blocks, each with its tag path.

A single linear scan tolerates unclosed and unmatched tags. Paths contain only block-level elements,
so inline formatting never splits a block or, if left unclosed, changes the path of later text.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements grouped by layout and parsing behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_ELEMENTS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre search section"
    " summary table tbody td tfoot th thead tr ul".split()
)
WRAPPERS = frozenset("article center div form main section td".split())
VOID_ELEMENTS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
LINE_BREAKS = frozenset("br hr body html".split())
RAW_TEXT_ELEMENTS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
TEXTLESS_ELEMENTS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_ENDS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody", "caption"),
}
# Words in a class, id or role that commonly indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright cta"
    " dialog disclaimer discussion foot footer gdpr header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo rail recommended related replies"
    " reply respond responses share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar topbar widget".split()
)

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I) for name in RAW_TEXT_ELEMENTS
}
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated names such as "x7ad3f" are meaningless, even if they happen to contain a word.
GENERATED_NAME = re.compile(r"(?<![a-zA-Z\d])(?=[a-zA-Z]*\d+[a-zA-Z])[a-zA-Z\d]+")
# Names that describe content, such as "tag-social", "with-ads" or "entry-header".
CONTENT_NAME = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|topic|with|without)[-_]\S+"
    r"|(?:article|entry|post|story)[-_]*header(?!\S))",
    re.I,
)
HOME_LINK = re.compile(
    r"""href\s*=\s*["']?(?:(?:https?:)?//[^/\s"']+/?|/)(?![^\s"'])""", re.I
)
OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False, slots=True)
class TagPath:
    """A path from the root. Paths with the same tags and classes at each level share a ``kind``."""

    parent: "TagPath | None"
    tag: str
    kind: int
    classes: str = ""
    is_labelled_furniture: bool = False
    is_hidden: bool = False
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


class Block(NamedTuple):
    """Text with markup removed, character references decoded and whitespace collapsed."""

    path: TagPath
    text: str
    link_chars: int


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's classes, whether it is labelled boilerplate, and whether it is hidden."""
    if not attributes:
        return "", False, False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    # Ignore ids on headings and inline elements: they are link anchors named after their text.
    is_anchor = tag in HEADINGS or tag not in BLOCK_ELEMENTS
    classes = attrs.get("class", "")
    names = " ".join(
        [classes, attrs.get("role", ""), "" if is_anchor else attrs.get("id", "")]
    )
    labels = map(
        str.lower,
        LABEL_WORD.findall(GENERATED_NAME.sub("", CONTENT_NAME.sub("", names))),
    )
    is_boilerplate = not BOILERPLATE_WORDS.isdisjoint(labels)
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return (
        classes,
        is_boilerplate,
        is_hidden or bool(HIDDEN_STYLE.search(attrs.get("style", ""))),
    )


def _decode_references(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        return unescape(OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw))


class _Scanner:
    """Parser state: the currently open elements, and the paths and blocks found so far."""

    def __init__(self) -> None:
        self.path = TagPath(None, "body", 0)
        self.kinds, self.wrappers = {}, 0
        self.paths = [self.path]
        self.blocks = []
        self.open_tags = Counter()
        self.parts = []
        self.link_chars = 0
        self.in_link = False
        # Tag, nesting depth and enclosing path of the inline element whose text is being skipped.
        self.muted_tag = None
        self.muted_depth = 0
        self.muted_in = None

    def add_text(self, raw: str) -> None:
        if raw and not self.muted_depth:
            self.parts.append(text := _decode_references(raw))
            if self.in_link:
                self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(
                    Block(self.path, text, min(self.link_chars, len(text)))
                )
            self.parts, self.link_chars = [], 0

    def _leave(self) -> str:
        closed, self.path, self.in_link = self.path, self.path.parent, False
        self.open_tags[closed.tag] -= 1
        if closed is self.muted_in:
            self.muted_depth = 0
        return closed.tag

    def _enter(self, tag: str, attributes: str) -> None:
        self.end_block()
        tags_to_close = (
            HEADINGS if tag == "p" or tag in HEADINGS else IMPLIED_ENDS.get(tag, ())
        )
        while self.path.tag == "p" or self.path.tag in tags_to_close:
            self._leave()
        classes, *flags = _classify_element(tag, attributes)
        # Page regions often share the same markup, so wrappers are also keyed by position.
        self.wrappers += tag in WRAPPERS
        kind = self.kinds.setdefault(
            (self.path.kind, tag, classes, *flags), len(self.kinds) + 1
        )
        child_key = (kind, self.wrappers if tag in WRAPPERS else None)
        if child_key not in self.path.children:
            self.path.children[child_key] = TagPath(
                self.path, tag, kind, classes, *flags
            )
            self.paths.append(self.path.children[child_key])
        self.path = self.path.children[child_key]
        self.open_tags[tag] += 1

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_ELEMENTS:
            self._enter(tag, attributes)
        elif tag in LINE_BREAKS:
            self.end_block()
        elif self.muted_depth:
            self.muted_depth += tag == self.muted_tag
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
            # Outside an article, an <h1> that starts with a home page link is the site name.
            opens_heading = (
                self.path.tag == "h1" and not "".join(self.parts[:2]).strip()
            )
            if (
                opens_heading
                and not self.open_tags["article"]
                and HOME_LINK.search(attributes)
            ):
                self.path.is_labelled_furniture = True
        elif tag not in VOID_ELEMENTS and not attributes.endswith("/"):
            _, has_boilerplate_label, is_hidden = _classify_element(tag, attributes)
            # Inside <pre>, classes such as "comment" are only syntax highlighting.
            is_boilerplate = has_boilerplate_label and not self.open_tags["pre"]
            if is_hidden or is_boilerplate or tag in TEXTLESS_ELEMENTS:
                self.muted_tag, self.muted_depth, self.muted_in = tag, 1, self.path

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_ELEMENTS or tag in LINE_BREAKS:
            self.end_block()
            while self.open_tags[tag] and self._leave() != tag:
                continue
        elif self.muted_depth and tag == self.muted_tag:
            self.muted_depth -= 1
        elif tag == "a":
            self.in_link = False


def scan_page(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths, parents before children, and its blocks in document order."""
    scanner, pos = _Scanner(), 0
    while markup := MARKUP.search(html, pos):
        scanner.add_text(html[pos : markup.start()])
        (slash, name, attributes), pos = markup.groups(""), markup.end()
        tag = name.lower()
        if slash:
            scanner.end_tag(tag)
        elif tag in RAW_TEXT_ELEMENTS and not attributes.endswith("/"):
            pos = RAW_TEXT_ENDS[tag].search(html, pos).start()
        elif tag:
            scanner.start_tag(tag, attributes)
    scanner.add_text(html[pos:])
    scanner.end_block()
    return scanner.paths, scanner.blocks
