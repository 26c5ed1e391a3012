"""Split an HTML page into text blocks in a single pass that runs in linear time on any input."""

import html
import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

BLOCK_TYPE = "struct<text string, link_chars int, tag string, parent int, rank int, furniture boolean>"

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section select summary table td
    th tr ul""".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
# Elements, and keywords in an id, class or role, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Keywords that indicate user comments, which can make up most of a page.
COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
# Elements that may look like boilerplate but still wrap the article.
WRAPPER_TAGS = frozenset("article center div form main section table td tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements and keywords that indicate the article. Higher ranks usually enclose it more tightly.
CONTENT_RANKS = {
    "article": 2,
    "articlebody": 2,
    "content": 1,
    "entry": 1,
    "main": 1,
    "post": 1,
    "story": 1,
}

# As in a browser, unterminated markup extends to the end of the page, so no input is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*+>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAMING_ATTRIBUTES = ("id", "class", "role", "itemprop")
# Classes like "no-sidebar" or "category-social" describe the surrounding layout or the topic, not the element's role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:author|category|has|no|tag|topic|with|without)[-_]\S+"
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class _Element(NamedTuple):
    tag: str
    # The (tag, id, parent id) of the innermost block element, which may be this element.
    block: tuple[str, int, int]
    rank: int
    is_unseen: bool
    # For a boilerplate element, the index of its first block; otherwise None.
    furniture_from: int | None
    in_comments: bool


def split_blocks(page: str | None) -> list[tuple]:
    """Return a page's text blocks as :data:`BLOCK_TYPE`, with character references decoded and whitespace collapsed.

    Hidden elements and user comment sections are excluded.
    """
    page = page or ""
    parser = _BlockParser()
    position = 0
    for markup in MARKUP_PATTERN.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"].lower())
    parser.add_text(page[position:])
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._open = [_Element("", ("", 0, 0), 0, False, None, False)]
        self._depths = Counter()
        self._pieces = []
        self._link_chars = 0
        self._n_elements = 0
        self._blocks, self._furniture = [], []

    def add_text(self, raw: str) -> None:
        if raw and not self._open[-1].is_unseen:
            self._pieces.append(
                text := html.unescape(
                    LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
                )
            )
            self._link_chars += len(" ".join(text.split())) if self._depths["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        enclosing_tag = self._open[-1].block[0]
        if is_block:
            self._end_block()
        if is_block and enclosing_tag == "p":
            self.close("p")
        elif tag in IMPLICITLY_CLOSED_TAGS and tag in ("a", enclosing_tag):
            self.close(tag)
        if tag in VOID_TAGS or (
            attributes.endswith(("'/", '"/', " /")) and not is_block
        ):
            self.add_text(" " * (tag == "br"))
            return
        keywords, is_hidden = _parse_attributes(attributes)
        # Keywords on inline elements or on <body> are not evidence of boilerplate.
        block_keywords = keywords if is_block and tag != "body" else set()
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            tag not in HEADING_TAGS
            and not block_keywords.isdisjoint(BOILERPLATE_KEYWORDS)
        )
        parent = self._open[-1]
        self._n_elements += 1
        self._depths[tag] += 1
        self._open.append(
            _Element(
                tag,
                (tag, self._n_elements, parent.block[1]) if is_block else parent.block,
                (
                    max(
                        parent.rank,
                        *(CONTENT_RANKS.get(name, 0) for name in (tag, *keywords)),
                    )
                    if tag != "body"
                    else 0
                ),
                parent.is_unseen or is_hidden,
                len(self._blocks) if is_boilerplate else None,
                parent.in_comments or not block_keywords.isdisjoint(COMMENT_KEYWORDS),
            )
        )

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._pop()

    def finish(self) -> list[tuple]:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        depths = self._furniture_depths(self._furniture)
        content_blocks = [
            block for block, depth in zip(self._blocks, depths) if not depth
        ]
        best_score = max(
            ((rank, tag == "h1") for _, _, tag, _, rank in content_blocks),
            default=(0, False),
        )
        cum_chars = [
            0,
            *accumulate(
                len(text) - link_chars for text, link_chars, *_ in self._blocks
            ),
        ]
        cum_candidates = [
            0,
            *accumulate(
                (rank, tag == "h1") >= best_score for _, _, tag, _, rank in self._blocks
            ),
        ]

        def is_wrapper(tag: str, start: int, end: int) -> bool:
            """Return whether the element holds most of the non-link text and no content block outranks its best one."""
            return (
                tag in WRAPPER_TAGS
                and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
                and cum_candidates[start] < cum_candidates[end]
            )

        depths = self._furniture_depths(
            [span for span in self._furniture if not is_wrapper(*span)]
        )
        # An article's title is often inside its own <header>, so allow it one level of boilerplate.
        return [
            (text, link_chars, tag, parent, rank, depth > (tag == "h1" and rank > 0))
            for (text, link_chars, tag, parent, rank), depth in zip(
                self._blocks, depths
            )
        ]

    def _furniture_depths(
        self, boilerplate_spans: list[tuple[str, int, int]]
    ) -> list[int]:
        deltas = [0] * (len(self._blocks) + 1)
        for _, start, end in boilerplate_spans:
            deltas[start] += 1
            deltas[end] -= 1
        return list(accumulate(deltas))

    def _pop(self) -> None:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element.furniture_from is not None:
            self._furniture.append(
                (element.tag, element.furniture_from, len(self._blocks))
            )

    def _end_block(self) -> None:
        if not self._open[-1].in_comments and (
            text := " ".join("".join(self._pieces).split())
        ):
            (tag, _, parent), rank = self._open[-1].block, self._open[-1].rank
            self._blocks.append((text, self._link_chars, tag, parent, rank))
        self._pieces, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's :data:`NAMING_ATTRIBUTES`, and whether the element is hidden."""
    values = dict(ATTRIBUTE_PATTERN.findall(attributes))
    keyword_text = MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in NAMING_ATTRIBUTES)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return set(re.findall("[a-z]+", keyword_text)), is_hidden
