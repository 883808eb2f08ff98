"""A lenient, single-pass HTML parser that produces a flat sequence of tag and text tokens."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements that do not start a new block of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Block elements that hold article content.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th thead "
    "tr ul".split()
)
# Block elements used for page layout.
LAYOUT_TAGS = frozenset(
    "address article body center details div head header hgroup html main section summary".split()
)
# Placeholder name for unrecognized elements.
OTHER = "other"
# Cues for text outside any boilerplate, and for text whose markup only partly matches a cue, such as "related-work".
PLAIN, HINTED = "plain", "hinted"

# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": PROSE_TAGS | LAYOUT_TAGS | {"aside", "footer", "form", "nav"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Maps each non-content element to its boilerplate cue.
_ELEMENT_CUES = {
    **dict.fromkeys(
        "audio button canvas iframe noscript object select svg template video".split(),
        "widget",
    ),
    **{
        "aside": "sidebar",
        "dialog": "notice",
        "footer": "footer",
        "form": "form",
        "menu": "menu",
        "nav": "menu",
    },
}
# Keywords in a class, id or role attribute that indicate each cue.
_CUE_WORDS = {
    "advert": "ad ads advert advertisement adverts banner promo sponsor sponsored",
    "comments": "comment comments replies reply",
    "footer": "contentinfo copyright footer",
    "header": "header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination toolbar",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup signup subscribe",
    "sidebar": "complementary related share sharing sidebar social widget",
}
_WORD_CUES = {word: cue for cue, words in _CUE_WORDS.items() for word in words.split()}
# Words that only describe position or layout, and so are ignored when matching cue keywords.
_NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box buttons container form inline inner item left links list main page panel "
    "posts primary reader right section site slot top unit user wrap wrapper".split()
)

_CONTAINER_TAGS = LAYOUT_TAGS | {
    "aside",
    "dialog",
    "footer",
    "form",
    "menu",
    "nav",
    "td",
}
# Text weight multipliers for finding the densest container: for text credited to the parent container, text in
# an article or main element, text nested under an element with a cue, and text in definite boilerplate.
_OUTER_SHARE = 0.6
_MARKED_SHARE = 2.0
_DOUBTED_SHARE = 0.3
_FURNITURE_SHARE = 1e-5

_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|title|textarea)(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate to eight digits: that already exceeds any code point, and int() rejects thousands of digits.
_NUMERIC_CHARREF_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A tag, or a text node if ``text`` is set. A text node takes the ``name`` of its enclosing link or block."""

    name: str
    text: str | None
    offset: int
    element: "Element"
    ends_block: bool


class Page(NamedTuple):
    """A page's tokens, with the token ranges of its ``core`` and of the enclosing ``landmark``, if any.

    The core is the element whose own blocks contain the most text, plus siblings with the same start tag and
    structure and at least half as much text (sections of one article). A landmark is an article or main element.
    """

    tokens: list[Token]
    core: range
    landmark: range | None


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its token range. ``cue`` is the type of boilerplate it is or is nested in."""

    name: str
    tag: str
    outer: "Element | None"
    start: int
    end: int | None = None
    cue: str = PLAIN
    is_surely_furniture: bool = False
    holder: str = "body"
    landmark: "Element | None" = None
    # box: nearest block container; weight: weighted text length of its own blocks; share: text weight multiplier.
    box: "Element | None" = None
    weight: float = 0
    has_prose: bool = False
    share: float = 1

    def is_like(self, other: "Element") -> bool:
        """Return whether two containers are siblings with the same start tag and the same ``has_prose`` value."""
        return self.outer is other.outer and (self.tag, self.has_prose) == (
            other.tag,
            other.has_prose,
        )


def parse_page(html: str) -> Page:
    """Tokenize a page, keeping text nodes wherever they appear. Comments, scripts and styles are skipped."""
    root = Element("", "", None, 0)
    root.box = root
    tokens: list[Token] = []
    elements, stack, open_counts, position = [root], [root], Counter(), 0

    def add_text(end: int) -> None:
        if end > position:
            text = unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", html[position:end]))
            tokens.append(Token(stack[-1].holder, text, position, stack[-1], False))
            _add_text_weight(stack[-1], len(text.strip()))

    def close_element() -> Element:
        closed = stack.pop()
        open_counts[closed.name] -= 1
        closed.end = len(tokens)
        return closed

    for match in _MARKUP_RE.finditer(html):
        add_text(match.start())
        position = match.end()
        _, is_end_tag, name, attributes = match.groups()
        if not name:
            continue
        name, element = name.lower(), stack[-1]
        token_name = (
            name
            if name in INLINE_TAGS or name in PROSE_TAGS or name in _CONTAINER_TAGS
            else OTHER
        )
        if is_end_tag:
            while open_counts[name] and (element := close_element()).name != name:
                pass
        else:
            while name in _IMPLICITLY_CLOSED_BY.get(stack[-1].name, ()):
                close_element()
            element = _open_element(
                Element(name, match[0], stack[-1], len(tokens) + 1), attributes
            )
            elements.append(element)
            if name not in _VOID_TAGS and not (
                token_name == OTHER and attributes.endswith("/")
            ):
                stack.append(element)
                open_counts[name] += 1
        tokens.append(
            Token(
                token_name,
                None,
                match.start(),
                element,
                name in PROSE_TAGS or name in _CONTAINER_TAGS,
            )
        )
    add_text(len(html))

    def get_span(first: Element, last: Element) -> range:
        return range(first.start, len(tokens) if last.end is None else last.end)

    densest = max(elements, key=lambda element: element.weight)
    core = [
        container
        for container in elements
        if container.is_like(densest) and 2 * container.weight >= densest.weight
    ]
    _propagate_cues(elements, core)
    return Page(
        tokens,
        get_span(core[0], core[-1]),
        densest.landmark and get_span(core[0].landmark, core[-1].landmark),
    )


def _open_element(element: Element, attributes: str) -> Element:
    name, parent = element.name, element.outer
    attrs = (
        {
            key: "".join(value)
            for key, *value in _ATTRIBUTE_RE.findall(attributes.lower())
        }
        if attributes
        else {}
    )
    is_main = name == "main" or attrs.get("role") == "main"
    is_landmark = is_main or name == "article" or attrs.get("itemprop") == "articlebody"
    element.landmark = element if is_landmark else parent.landmark
    element.box = element if name in _CONTAINER_TAGS or is_landmark else parent.box
    element.holder = (
        name
        if parent.holder != "a"
        and (name == "a" or name in PROSE_TAGS or name in _CONTAINER_TAGS)
        else parent.holder
    )

    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        element.cue, element.is_surely_furniture = "hidden", name not in (
            "html",
            "body",
        )
    elif name in _ELEMENT_CUES or name == "header":
        element.cue, element.is_surely_furniture = (
            _ELEMENT_CUES.get(name, name),
            name != "form",
        )
    elif (
        attrs
        and name not in INLINE_TAGS
        and not is_main
        and name not in ("html", "body")
    ):
        element.cue = _cue_from_labels(
            " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        )
    # Unlike a page header, an article header contains the title and is not boilerplate.
    if element.cue == "header" and parent.landmark:
        element.cue, element.is_surely_furniture = PLAIN, False
    discount = (
        _FURNITURE_SHARE
        if element.is_surely_furniture
        else 1 if element.cue in (PLAIN, HINTED) else _DOUBTED_SHARE
    )
    element.share = 1 if is_main else parent.share * discount
    return element


def _cue_from_labels(labels: str) -> str:
    fallback_cue = PLAIN
    for label in labels.split():
        cues = [
            _WORD_CUES.get(word)
            for word in re.findall("[a-z]+", label)
            if word not in _NEUTRAL_WORDS
        ]
        if cues and all(cues):
            return cues[0]
        fallback_cue = HINTED if any(cues) else fallback_cue
    return fallback_cue


def _add_text_weight(element: Element, num_chars: int) -> None:
    container = element.box
    if num_chars and element.holder != "a":
        weight = num_chars * element.share * (_MARKED_SHARE if element.landmark else 1)
        weight *= 1 if container.cue in (PLAIN, HINTED, "form") else _FURNITURE_SHARE
        container.weight += weight
        container.has_prose |= element.holder not in _CONTAINER_TAGS
        # Text directly inside a container may really be a paragraph of the parent container, so credit that too.
        if element.holder in _CONTAINER_TAGS and container.outer:
            container.outer.box.weight += weight * _OUTER_SHARE


def _propagate_cues(elements: list[Element], core: list[Element]) -> None:
    """Clear the cues of elements that wrap the core, and propagate all other cues to their descendants."""
    wrappers = {
        container
        for container in core
        if container.cue in (PLAIN, HINTED)
        or container.cue == "form"
        and container.has_prose
    }
    ancestor = core[0]
    while ancestor := ancestor.outer:
        if core[0].landmark or not ancestor.is_surely_furniture:
            wrappers.add(ancestor)
    for element in elements[1:]:
        if element in wrappers:
            element.cue = PLAIN
        elif element.name == "article" and element.cue in (PLAIN, HINTED):
            element.cue = "teaser"
        if element.outer.cue != PLAIN and element.cue in (PLAIN, HINTED):
            element.cue = element.outer.cue
