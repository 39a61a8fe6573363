"""Tokenize HTML into a flat sequence of tags and text runs, each with its ancestor context.

The scan runs in linear time, uses an explicit stack, and tolerates unclosed, unmatched and
truncated tags.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements grouped by HTML parsing rules.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_ELEMENTS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Elements and ARIA roles that identify boilerplate, and class or id keywords that suggest it.
BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright crumbs disqus foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply share sharing side sidebar signup "
    "skip social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class or id keywords that indicate main content, and prefixes that cause a name to be ignored.
CONTENT_WORDS = frozenset("article content entry main post story".split())
MODIFIER_WORDS = frozenset("category has is no tag with without".split())

# Landmark types, from the weakest to the strongest signal of main content.
UNMARKED, NAMED_CONTENT, MAIN, ARTICLE = range(4)


class BoilerplateSuspect(NamedTuple):
    """A group of elements suspected to be boilerplate based only on shared class or id keywords.

    ``is_mixed`` is true if this suspect and all enclosing suspects also have a content keyword.
    """

    parent: int = 0
    words: frozenset[str] = frozenset()
    is_mixed: bool = True


class LandmarkCandidate(NamedTuple):
    """The strongest landmark on or inside a suspect, and the index of the box where it starts."""

    landmark: int = UNMARKED
    box: int = 0


class TokenContext(NamedTuple):
    """A token's nearest enclosing block and suspect, strongest landmark, and boilerplate state."""

    block: str = "body"
    box: int = 0
    landmark: int = UNMARKED
    furniture: str = ""
    in_link: bool = False
    suspect: int = 0
    claim: LandmarkCandidate = LandmarkCandidate()


class Token(NamedTuple):
    """A tag such as ``p`` or ``/p``, or decoded text with its word count if ``tag`` is empty."""

    place: TokenContext
    tag: str = ""
    ends_block: bool = False
    text: str = ""
    words: int = 0


class Box(NamedTuple):
    """A block element, stored as its parent's index and an id for its path of tags and classes."""

    parent: int
    path: int


class Page(NamedTuple):
    """A page's tokens, plus the boxes and suspects their contexts index (parents come first)."""

    tokens: list[Token]
    boxes: list[Box]
    suspects: list[BoilerplateSuspect]


def tokenize(html: str) -> Page:
    """Split a page into tag and text tokens, skipping comments, scripts, styles and the title.

    Some sites wrap the whole page in an element that looks like boilerplate. If no words remain
    outside boilerplate, the page is rescanned with every landmark type allowed to override it.
    """
    page = _scan(html, freed_by={MAIN})
    contexts = (
        token.place
        for token in page.tokens
        if token.words and not token.place.furniture
    )
    if any(not ctx.suspect or ctx.claim.landmark for ctx in contexts):
        return page
    return _scan(html, freed_by={NAMED_CONTENT, MAIN, ARTICLE})


def mark_suspects_as_boilerplate(page: Page, spared: int = 0) -> Page:
    """Return the page with all suspects except ``spared`` and its ancestors marked boilerplate."""
    exempt_ids = {0}
    while spared:
        exempt_ids.add(spared)
        spared = page.suspects[spared].parent
    contexts = {
        token.place for token in page.tokens if token.place.suspect not in exempt_ids
    }
    replacements = {ctx: ctx._replace(furniture=ctx.block) for ctx in contexts}
    tokens = [Token(replacements.get(ctx, ctx), *rest) for ctx, *rest in page.tokens]
    return page._replace(tokens=tokens)


def _scan(html: str, freed_by: set[int]) -> Page:
    tokens: list[Token] = []
    elements, position = _OpenElements(freed_by), 0
    while position < len(html):
        markup = MARKUP.search(html, position)
        text = html[position : markup.start() if markup else None]
        if text:
            text = unescape(text)
            tokens.append(Token(elements.place, "", False, text, len(text.split())))
        if not markup:
            break
        position = markup.end()
        slash, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        if slash:
            elements.close(name)
            tokens.append(Token(elements.place, "/" + name, name in BLOCK_ELEMENTS))
        elif name not in RAW_TEXT_END_TAGS:
            tokens.append(
                Token(elements.open(name, attributes), name, name in BLOCK_ELEMENTS)
            )
        elif not attributes.endswith("/"):
            end_tag = RAW_TEXT_END_TAGS[name].search(html, position)
            position = end_tag.end() if end_tag else len(html)
    return Page(tokens, elements.boxes, elements.suspects)


class _OpenElements:
    """Stack of open elements. Landmarks in ``freed_by`` reset the inherited boilerplate state."""

    def __init__(self, freed_by: set[int]) -> None:
        self._freed_by = freed_by
        self.place = TokenContext()
        self.boxes = [Box(0, 0)]
        self.suspects = [BoilerplateSuspect()]
        self._suspect_numbers: dict[BoilerplateSuspect, int] = {}
        self._paths: dict[tuple[int, str, str], int] = {}
        self._stack: list[tuple[str, TokenContext]] = []
        self._counts: Counter[str] = Counter()

    def open(self, name: str, attributes: str) -> TokenContext:
        """Open an element and return the parent context, which its start tag belongs to."""
        while name in IMPLICITLY_CLOSED_BY.get(self.place.block, ()):
            self.close(self.place.block)
        if name == "a":
            self.place = self.place._replace(in_link=False)
        parent = self.place
        if name not in VOID_ELEMENTS and not _is_self_closing(attributes):
            self._stack.append((name, parent))
            self._counts[name] += 1
            attr_map = {
                key.lower(): "".join(value)
                for key, *value in ATTRIBUTE.findall(attributes)
            }
            self.place = self._place_inside(name, attr_map)
        return parent

    def close(self, name: str) -> None:
        closed = None
        while self._counts[name] and closed != name:
            closed, self.place = self._stack.pop()
            self._counts[closed] -= 1

    def _place_inside(self, name: str, attr_map: dict[str, str]) -> TokenContext:
        parent, (markers, keywords, landmark) = self.place, _classify_element(
            name, attr_map
        )
        if parent.landmark == ARTICLE:
            # A header inside an article contains the headline, so it is not boilerplate.
            markers = markers - {"header"}
            keywords = keywords - {"header"}
        resets_boilerplate = landmark in self._freed_by or (
            landmark and parent.furniture == "form"
        )
        inherited_boilerplate = "" if resets_boilerplate else parent.furniture
        box = (
            self._new_box(name, attr_map.get("class", ""))
            if name in BLOCK_ELEMENTS
            else parent.box
        )
        suspect, candidate = parent.suspect, parent.claim
        if landmark == MAIN:
            suspect, candidate = 0, LandmarkCandidate()
        elif keywords & BOILERPLATE_WORDS and not markers:
            suspect = self._suspect(keywords)
            candidate = LandmarkCandidate()
        return TokenContext(
            name if name in BLOCK_ELEMENTS else parent.block,
            box,
            max(parent.landmark, landmark),
            name if markers and landmark != MAIN else inherited_boilerplate,
            parent.in_link or name == "a",
            suspect,
            (
                LandmarkCandidate(landmark, box)
                if suspect and landmark > candidate.landmark
                else candidate
            ),
        )

    def _suspect(self, keywords: set[str]) -> int:
        parent = self.place.suspect
        is_mixed = self.suspects[parent].is_mixed and bool(keywords & CONTENT_WORDS)
        suspect = BoilerplateSuspect(parent, BOILERPLATE_WORDS & keywords, is_mixed)
        if suspect not in self._suspect_numbers:
            self._suspect_numbers[suspect] = len(self.suspects)
            self.suspects.append(suspect)
        return self._suspect_numbers[suspect]

    def _new_box(self, name: str, classes: str) -> int:
        key = self.boxes[self.place.box].path, name, classes
        self.boxes.append(
            Box(self.place.box, self._paths.setdefault(key, len(self._paths) + 1))
        )
        return len(self.boxes) - 1


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _classify_element(
    name: str, attr_map: dict[str, str]
) -> tuple[set[str], set[str], int]:
    """Return an element's boilerplate markers, class and id keywords, and landmark type."""
    markers = {name} & BOILERPLATE_ELEMENTS
    landmark = ARTICLE if name == "article" else MAIN if name == "main" else UNMARKED
    if not attr_map or name in ("html", "body"):
        return markers, set(), landmark
    role = attr_map.get("role", "").lower()
    keywords = set()
    for identifier in f"{attr_map.get('class', '')} {attr_map.get('id', '')}".split():
        parts = [part.lower() for part in NAME_PART.findall(identifier)]
        if parts and parts[0] not in MODIFIER_WORDS:
            keywords.update(parts)
    markers |= {role} & BOILERPLATE_ROLES
    is_hidden = "hidden" in attr_map or attr_map.get("aria-hidden") == "true"
    if is_hidden or HIDDEN_STYLE.search(attr_map.get("style", "")):
        markers.add("hidden")
    if role == "article" or attr_map.get("itemprop") == "articleBody":
        return markers, keywords, ARTICLE
    attr_landmark = (
        MAIN
        if role == "main"
        else NAMED_CONTENT if keywords & CONTENT_WORDS else UNMARKED
    )
    return markers, keywords, max(landmark, attr_landmark)
