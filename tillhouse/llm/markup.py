"""Parse a web page into lines of text.

Tags are parsed in a single lenient pass, since real pages contain unclosed elements and unmatched
closing tags. Anything the markup identifies as boilerplate is removed along with the tags.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by their role in the page layout.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_LAYOUT_TAGS = _name_set(
    "article aside body center div footer form header main nav section td"
)
_BLOCK_TAGS = _LAYOUT_TAGS | _name_set(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hgroup hr li menu ol p pre summary table th tr ul"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set("blockquote figcaption p pre")
_SIBLING_CLOSING_TAGS = _name_set("dd dt li option td th tr")
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer menu nav object select svg video"
)
# ARIA roles and class/id keywords that identify the boilerplate around an article.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_HEADER_WORDS = _name_set("banner header logo masthead topbar")
_ARTICLE_WORDS = _name_set("article content entry post story")
_BODY_WORDS = _ARTICLE_WORDS | _name_set("body intro lead main standfirst text")
_FRAME_WORDS = _name_set("paywall side sidebar widget")
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disclaimer discussion disqus foot footer "
    "gdpr login menu modal nav navbar navigation newsletter notice pager pagination paywall popup "
    "promo recommended related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar widget"
)
# Full-line advert labels and appendix headings in English, German, French and Spanish.
_ADVERT_LABELS = _name_set(
    "advertisement sponsored anzeige werbung publicité publicidad"
)
_APPENDIX_HEADING = re.compile(
    r"""[\W\d]*+(?: (?:readers?'?\ )?comments | replies | leave\ a\ (?:comment|reply)
      | related\ (?:articles|posts|stories) | (?:leser)?kommentare | ähnliche\ artikel
      | commentaires | articles\ similaires | comentarios | artículos\ relacionados )[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe|template)(?=[\s/>])
        .*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOX_SUFFIX = re.compile(
    r"(?<=..)(?:area|banner|bar|block|box|form|links|list|menu|slot|wrap)$"
)
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|comments[-_](?:closed|enabled|open))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its classification flags.

    A `suspect` element is treated as boilerplate (`furniture`) unless it `wraps_content`. It is
    `plain` if its classes and id contain only boilerplate keywords, such as "sidebar". A `frame`
    has a name that is also used for layout wrappers around the whole article. A `continuation` has
    a name that identifies it as part of the article.
    """

    tag: str
    parent: Element | None
    classes: str = ""
    holds_blocks: bool = False
    furniture: bool = False
    suspect: bool = False
    plain: bool = False
    frame: bool = False
    framed: bool = False
    continuation: bool = False
    wraps_content: bool = False
    wraps_headline: bool = False
    holds_headline: bool = False
    header: bool = False
    of_article: bool = False
    headline: bool = False
    title: bool = False
    code: bool = False
    link: bool = False
    prose: bool = False
    content: bool = False
    container: Element | None = None

    def is_shown(self) -> bool:
        """Return whether to keep this element's text. In a header, only article titles are kept."""
        if self.furniture or self.framed:
            return False
        return not self.header or self.title and self.of_article


class Line(NamedTuple):
    """A block of text with metadata from its enclosing markup."""

    text: str
    container: Element
    is_link: bool
    is_prose: bool
    is_headline: bool
    in_content: bool


def extract_text_lines(html: str, open_frames: bool = False) -> list[Line]:
    """Return the page's text blocks in order, decoded and trimmed, with boilerplate removed.

    With `open_frames`, elements marked as an article are kept even inside a form or sidebar wrapper.
    """
    parser = _PageParser()
    pos = 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[pos : match.start()])
        pos = match.end()
        if match["closes"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(html[pos:])

    for element in parser.elements:
        _inherit_flags(element, open_frames)
    return list(filter(None, map(_build_line, parser.blocks)))


class _PageParser:
    """Track parsed elements, the stack of open elements and each block's text fragments."""

    def __init__(self):
        root = Element("", None)
        root.container = root
        self.elements: list[Element] = []
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self._stack, self._open = [root], Counter()
        self._headings = 0

    def add_text(self, text: str) -> None:
        if text:
            self.blocks[-1].append((self._stack[-1], text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if tag != "br":
                self.close("p")
            self._end_block()
            self._stack[-1].holds_blocks = True
        if tag in _HEADING_TAGS:
            self._headings += 1
            if (current_tag := self._stack[-1].tag).startswith(
                "under "
            ) and f"under {tag}" <= current_tag:
                self.close(current_tag)
        if tag == "a" or tag in _SIBLING_CLOSING_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        element = _build_element(tag, attributes, self._stack[-1])
        ancestor = element.parent if element.wraps_content else None
        while ancestor and not ancestor.wraps_content:
            ancestor.wraps_content, ancestor = True, ancestor.parent
        ancestor = element.parent if element.headline else None
        while ancestor and not ancestor.wraps_headline:
            ancestor.wraps_headline, ancestor = True, ancestor.parent
        element.parent.holds_headline |= (
            element.headline and element.parent.tag not in ("", "body")
        )
        self._push(element)

    def close(self, tag: str) -> None:
        is_appendix_heading = tag in _HEADING_TAGS and self._heads_appendix()
        if is_appendix_heading:
            self.blocks[-1].clear()
        if tag in _BLOCK_TAGS:
            self._end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._stack.pop().tag] -= 1
        if is_appendix_heading:
            self._push(Element(f"under {tag}", self._stack[-1], suspect=True))

    def _heads_appendix(self) -> bool:
        """Return whether the current heading starts a comments or related-articles section.

        The section ends at the next heading of the same or higher level, or with its container.
        """
        heading = " ".join(
            unescape("".join(text for _, text in self.blocks[-1])).split()
        )
        return self._headings > 1 and bool(_APPENDIX_HEADING.fullmatch(heading))

    def _push(self, element: Element) -> None:
        self.elements.append(element)
        self._stack.append(element)
        self._open[element.tag] += 1

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        furniture=tag in _BOILERPLATE_TAGS,
        suspect=tag == "form",
        frame=tag == "form",
        continuation=parent.tag == "main" and not attributes,
        wraps_content=tag == "main",
        header=tag == "header",
        headline=tag == "h1",
        title=tag in ("h1", "h2"),
        code=parent.code or tag in ("code", "pre"),
        prose=tag in _PROSE_TAGS,
        content=tag in ("article", "main"),
    )
    if attributes and tag not in ("html", "body"):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        element.classes = attrs.get("class", "")
        element.link = tag == "a" and "href" in attrs
        element.header |= parent.headline and attrs.get("href") == "/"
        if attrs.get("role") == "main" or attrs.get("itemprop") == "articleBody":
            element.content = element.wraps_content = True
        # Skip names unrelated to layout: those inside code are for syntax highlighting, and a
        # heading's id just repeats its text.
        if not parent.code:
            element_id = "" if tag in _HEADING_TAGS else attrs.get("id", "")
            _classify_by_names(
                element, _STATE_CLASS.sub("", f"{element.classes} {element_id}")
            )
        element.furniture |= (
            attrs.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        )
    return element


def _classify_by_names(element: Element, names: str) -> None:
    """Set the element's classification flags from the keywords in its classes and id."""
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    boilerplate_matches = _BOILERPLATE_WORDS & (
        words | {_BOX_SUFFIX.sub("", word) for word in words}
    )
    element.header |= bool(words & _HEADER_WORDS)
    element.of_article = bool(words & _ARTICLE_WORDS)
    element.continuation = bool(words) and words <= _BODY_WORDS
    element.suspect |= bool(boilerplate_matches)
    element.plain = bool(words) and words <= _BOILERPLATE_WORDS
    element.frame = element.suspect and boilerplate_matches <= _FRAME_WORDS


def _inherit_flags(element: Element, open_frames: bool) -> None:
    """Propagate the parent's flags. An article is a single container regardless of nesting."""
    parent = element.parent
    is_exempt = (
        element.wraps_content
        or element.wraps_headline
        and (open_frames or not element.plain)
    )
    if open_frames and element.frame and not element.plain:
        element.framed, is_exempt = not is_exempt, True
    else:
        element.framed = parent.framed and not (element.content or element.of_article)
    element.furniture |= parent.furniture or element.suspect and not is_exempt
    element.header |= parent.header
    element.headline |= parent.headline
    element.title |= parent.title
    element.link |= parent.link
    element.prose |= parent.prose
    element.content |= parent.content
    element.of_article |= parent.of_article or element.content
    parent_container = parent.container
    continues_article = (
        parent_container.tag == "article"
        or parent_container.holds_headline
        and element.continuation
    )
    starts_container = (
        element.tag in _LAYOUT_TAGS and element.holds_blocks and not continues_article
    )
    element.container = (
        element if starts_container or element.tag == "article" else parent_container
    )


def _build_line(pieces: list[tuple[Element, str]]) -> Line | None:
    visible = [
        (element, unescape(text)) for element, text in pieces if element.is_shown()
    ]
    text = " ".join("".join(text for _, text in visible).split())
    if not text:
        return None
    first = next(element for element, text in visible if text.strip())
    if not first.prose and text.lower() in _ADVERT_LABELS:
        return None
    link_chars = sum(len(text.strip()) for element, text in visible if element.link)
    non_link_counts = (
        sum(map(str.isalnum, text)) for element, text in visible if not element.link
    )
    is_link = (
        link_chars > 0 and link_chars > 3 * sum(non_link_counts) and not first.headline
    )
    return Line(
        text, first.container, is_link, first.prose, first.headline, first.content
    )
