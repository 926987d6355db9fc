"""Parse an HTML page into text blocks, each with its tag path."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML elements that start a new block, and the subsets that structure text rather than layout.
BLOCK_TAGS = frozenset("""
    address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt li ol p pre section ul".split()
)

# Elements whose end tag may be omitted, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"button", "label"},
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr", "tbody", "tfoot"}),
    "tr": {"tr", "tbody", "tfoot"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Inline elements that may contain ads or hidden text, and the attribute tokens that identify them.
_INLINE_TAGS = frozenset("a em font i ins small span strong".split())
_INLINE_AD_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement invisible sponsored".split()
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[[^<]*?\]\]>|<[!?][^>]*>?"
    r"|<(?P<unread>script|style|title|textarea|select|noscript|template|svg|iframe"
    r"|audio|video|canvas|object)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=unread)\s*>|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?:\s|=|$)|display:\s*none|aria-hidden=["']?true""", re.IGNORECASE
)
_NON_FRAGMENT_HREF = re.compile(r"""href\s*=\s*["']?[^"'#\s]""", re.IGNORECASE)
# Truncate long numeric character references: eight digits already exceed the largest code point,
# and Python raises an error when parsing an integer with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Modifiers such as "has-comments" and "tag-social" describe related content, not the element itself.
_MODIFIER = re.compile(
    r"(?<![\w-])(?:has|with|without|no|tag|category)[-_][\w-]*", re.IGNORECASE
)
_NAME_PARTS = re.compile("[A-Z]+(?![a-z])|[A-Za-z][a-z]*")


class Step(NamedTuple):
    """The last element of a tag path. ``parent`` is the index of the parent path."""

    parent: int
    tag: str
    names: frozenset[str] = frozenset()


class Block(NamedTuple):
    path: int
    text: str
    link_chars: int


@dataclass(frozen=True)
class Page:
    """A parsed page. A path's id is its index in ``paths``, where parents precede their children.

    For each path, ``elements`` is the number of elements with that path, and ``is_single`` is true
    if each of them contains at most one block.
    """

    paths: list[Step]
    elements: list[int]
    is_single: list[bool]
    blocks: list[Block]


def parse(markup: str) -> Page:
    """Parse arbitrary markup in a single pass.

    Unmatched end tags are ignored, and unclosed elements are closed at the end of the input.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            parser.text(markup[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"])
    parser.text(markup[position:])
    parser.flush()
    return _group_by_path(parser.elements, parser.blocks)


def _group_by_path(elements: list[Step], blocks: list[Block]) -> Page:
    """Merge siblings with the same tag and names into one path.

    Unnamed layout elements are merged only if they also have the same structure.
    """
    block_counts = Counter(block.path for block in blocks)
    child_tags: list[set[str]] = [set() for _ in elements]
    for i in reversed(range(1, len(elements))):
        if block_counts[i]:
            block_counts[elements[i].parent] += block_counts[i]
            child_tags[elements[i].parent].add(elements[i].tag)

    path_ids: dict[tuple, int] = {}
    element_paths: list[int] = []
    for i, (parent, tag, names) in enumerate(elements):
        step = Step(element_paths[parent] if i else -1, tag, names)
        structure = (
            None
            if names or tag in TEXT_TAGS
            else (block_counts[i] == 1, *sorted(child_tags[i]))
        )
        element_paths.append(path_ids.setdefault((step, structure), len(path_ids)))
    multi_block_paths = {
        path for i, path in enumerate(element_paths) if block_counts[i] > 1
    }
    return Page(
        [step for step, _ in path_ids],
        list(Counter(element_paths).values()),
        [path not in multi_block_paths for path in path_ids.values()],
        [block._replace(path=element_paths[block.path]) for block in blocks],
    )


class _PageParser:
    """Collects elements and blocks. Each element has its own path until ``_group_by_path`` runs."""

    def __init__(self):
        self.elements = [Step(-1, "body")]
        self.blocks = []
        self._open = dict.fromkeys(BLOCK_TAGS, 0)
        self._inside = 0
        self._parts = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        self._inset, self._inset_depth = "", 0

    def text(self, raw: str) -> None:
        if self._inset_depth:
            return
        self._parts.append(
            html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self._after_break &= raw.isspace()
        if self._in_link:
            self._link_chars += len(self._parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if self._inset_depth:
            self._inset_depth += tag == self._inset
        elif tag in _INLINE_TAGS and not _INLINE_AD_NAMES.isdisjoint(
            _parse_attribute_names(attributes)
        ):
            self._inset, self._inset_depth = tag, int(not attributes.endswith("/"))
        if tag in BLOCK_TAGS:
            self.flush()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.elements[self._inside].tag, ()):
                self._leave()
            self.elements.append(
                Step(self._inside, tag, _parse_attribute_names(attributes))
            )
            self._inside = len(self.elements) - 1
            self._open[tag] += 1
        elif tag == "a":
            # Don't count a heading's link to its own anchor as link text.
            is_self_link = self.elements[self._inside].tag in HEADING_TAGS
            is_self_link = is_self_link and not _NON_FRAGMENT_HREF.search(attributes)
            self._in_link = "href" in attributes.lower() and not is_self_link
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.flush()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def end(self, tag: str) -> None:
        if self._inset_depth:
            self._inset_depth -= tag == self._inset
        if self._open.get(tag):
            self.flush()
            while self._leave() != tag:
                pass
        if tag in ("a", "li", "nav", "p", "td"):
            self._in_link = False

    def flush(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._inside, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars, self._inset_depth = [], 0, 0

    def _leave(self) -> str:
        step = self.elements[self._inside]
        self._inside = step.parent
        self._open[step.tag] -= 1
        return step.tag


def _parse_attribute_names(attributes: str) -> frozenset[str]:
    """Extract the words from class, id and role, dropping digits so numbered siblings share a path."""
    if not attributes:
        return frozenset()
    values = _MODIFIER.sub(
        "", " ".join(value for _, value in _NAME_ATTRIBUTE.findall(attributes))
    )
    hidden_marker = (
        ["invisible"] if _HIDDEN.search(_NAME_ATTRIBUTE.sub("", attributes)) else []
    )
    return frozenset(map(str.lower, [*_NAME_PARTS.findall(values), *hidden_marker]))
