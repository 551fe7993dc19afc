"""Extract a page's visible text as one line per block and classify each line by its markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from math import inf

# Line roles inferred from the markup: boilerplate, unclassified, or article body text.
FURNITURE, UNMARKED, ARTICLE = range(3)

# HTML elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Block elements that contain body text.
PROSE_TAGS = frozenset(
    "article blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# HTML elements whose content is excluded from the extracted text.
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Open elements that each start tag implicitly closes. Other block tags only close a paragraph.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt", "p"),
    "dt": ("dd", "dt", "p"),
    "li": ("li", "p"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Tags, ARIA roles, and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies search
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# False positives for boilerplate keywords, such as "has-sidebar", "tag-social" and "post-header".
_IGNORED_LABEL_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:category|has|no|tag|with|without)[-_]\S*|(?:article|entry|post)[-_]+header)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Detects the start of a comment section by its heading when the markup does not identify it.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ )?(reader )?(comments|responses|replies)( \(\d+\))?|leave a (comment|reply)"
)
# A numeric character reference too long for the standard library to convert. Decoded as U+FFFD.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


def extract_page_lines(html: str) -> tuple[list[str], bytes]:
    """Return each block's text and role (``FURNITURE``, ``UNMARKED`` or ``ARTICLE``), in order.

    Character references are decoded and whitespace, including line breaks, collapses to one space.
    Malformed HTML is tolerated.
    """
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.finish()
    return parser.lines, _Layout(parser.lines, parser.regions).roles()


@dataclass(slots=True)
class _Element:
    tag: str
    mark: str | None
    first_line: int
    # Number of enclosing block elements.
    depth: int


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[str] = []
        # Maps each region type (``mark``) to the line ranges of its elements.
        self.regions: dict[str, list[range]] = defaultdict(list)
        self._open: list[_Element] = []
        self._blocks: list[str] = []
        self._tags: dict[str, list[_Element]] = defaultdict(list)
        self._marks: Counter[str | None] = Counter()
        self._parts: list[str] = []
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._marks["unseen"]:
            self._end_line()
            while self._blocks and self._blocks[-1] in IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self.handle_endtag(self._blocks[-1])
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            region_type = self._mark(tag, dict(attrs))
            element = _Element(tag, region_type, len(self.lines), len(self._blocks))
            self._open.append(element)
            self._tags[tag].append(element)
            self._marks[element.mark] += 1
            if tag in BLOCK_TAGS:
                self._blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._marks["unseen"]:
            self._end_line()
        if not self._tags[tag]:
            return
        element = self._tags[tag][-1]
        # An inline formatting end tag does not close blocks that were opened inside it.
        if (
            tag in BLOCK_TAGS
            or tag == "a"
            or element.mark
            or element.depth == len(self._blocks)
        ):
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not (self._marks["unseen"] or self._marks["hidden"]):
            self._parts.append(data)
            if self._only_links and not self._tags["a"]:
                self._only_links = not any(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> None:
        # Flush the remaining buffer as text, unless the page was truncated inside a tag.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_line()
        while self._open:
            self._close()

    def _mark(self, tag: str, attrs: dict[str, str | None]) -> str | None:
        if tag in IGNORED_TAGS:
            return "unseen"
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
            return "hidden"
        if tag not in BLOCK_TAGS or tag in ("html", "body"):
            return None
        if tag == "main" or attrs.get("role") == "main":
            return "main"
        boilerplate_hints = BOILERPLATE_TAGS & {
            tag
        } | BOILERPLATE_KEYWORDS & _extract_attribute_words(attrs, "class", "role")
        id_words = _extract_attribute_words(attrs, "id")
        if self._marks["article"] or self._marks["main"]:
            # Here a header belongs to the article, and an id may be derived from a section heading.
            boilerplate_hints = (
                boilerplate_hints | id_words
                if id_words <= BOILERPLATE_KEYWORDS
                else boilerplate_hints
            ) - {"header"}
        else:
            boilerplate_hints |= id_words & BOILERPLATE_KEYWORDS
        is_comment = tag == "article" and self._tags["article"]
        if boilerplate_hints or is_comment:
            return "furniture"
        if tag == "article" or attrs.get("itemprop") == "articleBody":
            return "article"
        return "h1" if tag == "h1" else None

    def _close(self) -> str:
        element = self._open.pop()
        self._tags[element.tag].pop()
        self._marks[element.mark] -= 1
        if element.tag in BLOCK_TAGS:
            self._blocks.pop()
        if element.mark:
            self.regions[element.mark].append(
                range(element.first_line, len(self.lines))
            )
        return element.tag

    def _end_line(self) -> None:
        if line := " ".join("".join(self._parts).split()):
            line_range = range(len(self.lines), len(self.lines) + 1)
            if (
                self._only_links
                and any(map(str.isalnum, line))
                and not self._marks["h1"]
            ):
                self.regions["links"].append(line_range)
            if self._blocks and self._blocks[-1] in PROSE_TAGS:
                self.regions["prose"].append(line_range)
            self.lines.append(line)
        self._parts, self._only_links = [], True


def _extract_attribute_words(
    attrs: dict[str, str | None], *attr_names: str
) -> set[str]:
    attr_text = " ".join(filter(None, map(attrs.get, attr_names)))
    return (
        set(
            map(
                str.lower,
                _WORD_PATTERN.findall(_IGNORED_LABEL_PATTERN.sub("", attr_text)),
            )
        )
        if attr_text
        else set()
    )


class _Layout:
    """Identifies a page's article lines from its classified regions."""

    def __init__(self, lines: list[str], regions: dict[str, list[range]]) -> None:
        self.lines = lines
        self.regions = regions
        self._chars = [0, *accumulate(map(len, lines))]
        self._headline = self._covered(regions["h1"])
        self._headlines = [
            0,
            *accumulate(index in self._headline for index in range(len(lines))),
        ]
        boilerplate_regions = [
            region for region in regions["furniture"] if not self._wraps_page(region)
        ]
        self._unmarked = set(range(len(lines))) - self._covered(boilerplate_regions)

    def roles(self) -> bytes:
        article_indices = self._article()
        content_indices = article_indices or self._rest_of_page()
        prose_indices = article_indices & self._covered(self.regions["prose"])
        # Some sites put the headline just above the article element.
        if content_indices and not content_indices & self._headline:
            content_indices |= (
                {min(content_indices) - 1} & self._headline & self._unmarked
            )
        return bytes(
            (
                ARTICLE
                if index in prose_indices
                else UNMARKED if index in content_indices else FURNITURE
            )
            for index in range(len(self.lines))
        )

    def _article(self) -> set[int]:
        """Select lines of articles with a headline, else of all articles if too long for teasers."""
        articles = self.regions["article"]
        if (
            indices := self._covered(filter(self._has_headline, articles))
            & self._unmarked
        ):
            return indices
        indices = self._covered(articles) & self._unmarked
        return (
            indices
            if 4 * self._length(indices) > self._length(self._unmarked)
            else set()
        )

    def _rest_of_page(self) -> set[int]:
        """Select main (or all non-boilerplate) lines before the comments, except link-only lines."""
        indices = self._covered(self.regions["main"]) & self._unmarked or self._unmarked
        comment_starts = [
            index
            for index in indices
            if _COMMENT_HEADING_PATTERN.fullmatch(self.lines[index])
        ]
        end = min(
            (
                index
                for index in comment_starts
                if 3 * self._chars[index] > self._chars[-1]
            ),
            default=inf,
        )
        return {
            index
            for index in indices - self._covered(self.regions["links"])
            if index < end
        }

    def _wraps_page(self, region: range) -> bool:
        """Check whether a region holds the headline and most of the text, so is not boilerplate."""
        char_count = self._chars[region.stop] - self._chars[region.start]
        return self._has_headline(region) and 2 * char_count > self._chars[-1]

    def _has_headline(self, region: range) -> bool:
        return self._headlines[region.stop] > self._headlines[region.start]

    def _length(self, indices: set[int]) -> int:
        return sum(len(self.lines[index]) for index in indices)

    @staticmethod
    def _covered(regions: Iterable[range]) -> set[int]:
        indices, max_stop = set(), 0
        for region in sorted(regions, key=lambda region: region.start):
            indices.update(range(max(max_stop, region.start), region.stop))
            max_stop = max(max_stop, region.stop)
        return indices
