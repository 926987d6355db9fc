"""Main content extraction using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's blocks share a few root-to-leaf tag paths that are rich in text and punctuation, both
in total and per block. Menus and notices lie on other paths with little of either. The four features
are fused into one score per path, scores are smoothed over neighbouring paths so that headings and
lists are boosted by nearby paragraphs, and a threshold selects the content. Element names and
structure only weight the score, so enough prose can outweigh any boilerplate marker.
"""

import operator
import re
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from feedmill.llm.page_blocks import HEADING_TAGS, TEXT_TAGS, Page, Step, parse
from feedmill.llm.tasks import with_text_columns

# Tags, and tokens in class, id and role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav".split())
BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement breadcrumb breadcrumbs comment comments complementary contentinfo
    cookie cookies disqus footer masthead menu modal nav navbar newsletter pagination popup promo
    sidebar sponsor sponsored subscribe teaser widget""".split())

# Tokens that may either mark boilerplate or name the topic of an article or section.
AMBIGUOUS_NAMES = frozenset("""
    alert banner consent copyright discussion navigation notice recommended related replies reply
    responses share sharing social""".split())

# Weight for paths under a boilerplate marker, or in a list structured like reader comments.
BOILERPLATE_WEIGHT = 0.01

# Minimum fused ratio for a path to count as real prose; two short paragraphs reach it.
STRONG_PROSE_THRESHOLD = 20

# Weight for paths outside the article's landmarks.
OUTSIDE_WEIGHT = 0.1

# Fraction of a path's score that propagates to paths one element further out.
SMOOTHING = 0.1

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？]")


def with_main_text(
    pages: DataFrame, threshold: float = 0.5, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the article ``text`` extracted from ``html`` to the ``keep`` columns (default: all).

    Blocks are joined by blank lines in document order, with character references decoded and
    whitespace collapsed. ``threshold`` is the fraction of the best path's score that content must
    reach; tied paths are all included. Each page is parsed independently and in full, however long
    or malformed, so duplicate rows get identical results. Null or empty HTML gives an empty text,
    and empty input gives an empty result. An existing ``text`` column is replaced.
    """

    def extract_batch(html_batch: list[bytes]) -> list:
        texts = (
            extract_main_text(html.decode(errors="replace"), threshold)
            for html in html_batch
        )
        return [[text.encode() for text in texts]]

    return with_text_columns(
        pages, extract_batch, "text string", reads=["html"], keep=keep
    )


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single HTML page."""
    page = parse(html)
    ratios, link_density = _compute_fused_ratios(page)
    weights = _boilerplate_weights(page, ratios)
    weights[_in_trailing_list(page, ratios * weights)] *= BOILERPLATE_WEIGHT
    scores = (
        ratios * weights * _landmark_proximity_weights(page, ratios * (weights == 1))
    )
    best_path = scores.argmax()
    is_prose = (
        ratios[best_path] >= STRONG_PROSE_THRESHOLD and page.elements[best_path] > 1
    )
    if not scores[best_path] or (weights[best_path] < 1 and not is_prose):
        return ""
    # Boilerplate markers on the best path and its ancestors are false positives; undo their penalty.
    for path in np.flatnonzero(
        _aggregate_subtrees(page, np.arange(len(weights)) == best_path, max)
    ):
        if weights[path] < 1:
            weights[
                _count_flags_on_path(page, np.arange(len(weights)) == path) > 0
            ] /= weights[path]
    smoothed = np.maximum(_smooth_scores(page, scores) * weights, scores)
    is_content = smoothed >= threshold * scores[best_path]
    is_content &= (link_density < 0.6) | (scores == scores.max())
    selected = [
        index for index, block in enumerate(page.blocks) if is_content[block.path]
    ]

    # Recover the title, which is often just outside the article's container or is a link.
    if not (_has_tag(page, {"h1"}) & is_content).any():
        titles = [
            index
            for index, block in enumerate(page.blocks[: selected[0]])
            if page.paths[block.path].tag
            in (HEADING_TAGS if index + 1 == selected[0] else {"h1"})
            and weights[block.path] > BOILERPLATE_WEIGHT
        ]
        selected = [*titles[-1:], *selected]
    return "\n\n".join(page.blocks[index].text for index in selected)


def _compute_fused_ratios(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's geometric mean of the four features, and its link density.

    Totals are averaged per container, so that lists of comments or teasers do not inflate them.
    """
    totals = np.zeros((len(page.paths), 4))
    for block in page.blocks:
        punctuation_count = len(_PUNCTUATION.findall(block.text))
        totals[block.path] += 1, len(block.text), block.link_chars, punctuation_count
    container_counts = [1]
    for path, step in enumerate(page.paths[1:], 1):
        is_container = not page.is_single[path] and step.tag not in TEXT_TAGS - {"li"}
        container_counts.append(
            page.elements[path] if is_container else container_counts[step.parent]
        )

    block_counts, chars, link_chars, punctuation = totals.T
    link_density = link_chars / np.maximum(chars, 1)
    numerators = chars - link_chars, punctuation * (1 - link_density) + 1
    features = [
        numerator / count
        for numerator in numerators
        for count in (container_counts, np.maximum(block_counts, 1))
    ]
    return np.prod(features, axis=0) ** 0.25, link_density


def _smooth_scores(page: Page, scores: np.ndarray) -> np.ndarray:
    """Propagate each path's score in full within its container, and with decay outside it."""
    smoothed = scores.copy()
    in_article = _count_flags_on_path(page, _has_tag(page, {"article"})) > 0
    for path in reversed(range(1, len(scores))):
        parent, tag, _ = page.paths[path]
        # A div may act as a paragraph, or wrap a single paragraph.
        is_paragraph = page.is_single[path] and (
            scores[path] > 0 or page.elements[path] > 1
        )
        is_text = tag in TEXT_TAGS or (
            tag == "div" and (is_paragraph or in_article[path])
        )
        is_text &= parent > 0 or tag not in ("div", "section")
        smoothed[parent] = max(
            smoothed[parent], smoothed[path] * (1 if is_text else SMOOTHING)
        )
    for path, (parent, tag, _) in enumerate(page.paths[1:], 1):
        # The body contains everything, so only its direct text children inherit its full score.
        is_inside = parent > 0 or tag in TEXT_TAGS
        smoothed[path] = max(
            smoothed[path], smoothed[parent] * (1 if is_inside else SMOOTHING)
        )
    # If the article uses <p> tags, bare text in a div is an aside and must qualify on its own score.
    if page.paths[scores.argmax()].tag == "p":
        smoothed[_has_tag(page, {"div"}) & page.is_single] *= SMOOTHING
    return np.maximum(smoothed, scores)


def _boilerplate_weights(page: Page, ratios: np.ndarray) -> np.ndarray:
    """Return per-path weights that penalise elements marked as boilerplate or hidden."""
    in_article = _count_flags_on_path(page, _has_tag(page, {"article", "main"})) > 0

    def has_explicit_marker(step: Step, inside_article: bool) -> bool:
        if step.tag in BOILERPLATE_TAGS or not step.names.isdisjoint(BOILERPLATE_NAMES):
            return True
        is_header = step.tag == "header" or "header" in step.names
        return (
            is_header
            and not inside_article
            and step.names.isdisjoint(("article", "entry", "post"))
        )

    is_explicit = np.array([*map(has_explicit_marker, page.paths, in_article)])
    is_ambiguous = np.array(
        [not step.names.isdisjoint(AMBIGUOUS_NAMES) for step in page.paths]
    )
    is_boilerplate = (
        is_explicit
        | _has_tag(page, {"form"})
        | (is_ambiguous & ~_is_section(page, ratios))
    )

    # Exempt wrappers: a form may enclose the whole page, and an article may be named after its topic.
    chars = np.zeros(len(page.paths))
    for block in page.blocks:
        chars[block.path] += len(block.text) - block.link_chars
    has_most_text = 2 * _aggregate_subtrees(page, chars) > chars.sum()
    is_wrapper = has_most_text & _aggregate_subtrees(
        page, _has_tag(page, {"h1", "main"}), max
    )
    is_hidden = (
        np.array(["invisible" in step.names for step in page.paths]) & ~is_wrapper
    )
    if (
        ratios[_count_flags_on_path(page, is_boilerplate) == 0].max()
        < STRONG_PROSE_THRESHOLD
    ):
        is_sole_article = _has_tag(page, {"article"}) & np.equal(page.elements, 1)
        is_wrapper |= has_most_text & (~is_explicit | is_sole_article)
    return BOILERPLATE_WEIGHT ** _count_flags_on_path(
        page, is_boilerplate & ~is_wrapper
    ) * (_count_flags_on_path(page, is_hidden) == 0)


def _is_section(page: Page, ratios: np.ndarray) -> np.ndarray:
    """Flag elements that are structured like an article section and sit alongside article content."""
    prose_ratios = ratios * _has_tag(page, {"p"})
    prose_parents = {
        step.parent
        for step, ratio in zip(page.paths, prose_ratios)
        if ratio > 0.1 * prose_ratios.max()
    }
    heading_parents = {step.parent for step in page.paths if step.tag in HEADING_TAGS}
    content_parents = prose_parents | {
        step.parent for step in page.paths if step.tag == "h1"
    }
    in_article = _count_flags_on_path(page, _has_tag(page, {"article"})) > 0

    def is_section(path: int, step: Step) -> bool:
        has_section_structure = path in prose_parents and (
            step.tag == "section" or path in heading_parents
        )
        return has_section_structure and (
            step.parent in content_parents or in_article[path]
        )

    return np.array(
        [is_section(*indexed_step) for indexed_step in enumerate(page.paths)]
    )


def _in_trailing_list(page: Page, scores: np.ndarray) -> np.ndarray:
    """Flag paths in a list of repeated elements that starts after several high-scoring paragraphs.

    This structure identifies reader comments and teasers regardless of their attribute names.
    """
    paragraph_parents = {step.parent for step in page.paths if step.tag == "p"}
    layout_parents = {step.parent for step in page.paths if step.tag not in TEXT_TAGS}

    def is_list_entry(path: int, step: Step) -> bool:
        entry_tags = (
            ("article", "div") if page.is_single[path] else ("article", "div", "li")
        )
        is_repeated = page.elements[path] >= 2 * page.elements[step.parent]
        # A list of plain headings and paragraphs is treated as part of its sibling paragraphs.
        is_plain_item = step.tag == "li" and path not in layout_parents
        container = page.paths[step.parent].parent if is_plain_item else step.parent
        return (
            step.tag in entry_tags
            and is_repeated
            and container not in paragraph_parents
        )

    in_list = (
        _count_flags_on_path(
            page,
            np.array(
                [is_list_entry(*indexed_step) for indexed_step in enumerate(page.paths)]
            ),
        )
        > 0
    )
    is_prose = _has_tag(page, {"p"}) & ~in_list & (scores >= 0.2 * scores.max())
    is_trailing, seen = in_list.copy(), set()
    for block in page.blocks:
        if is_prose[block.path] and block.path in seen:
            return is_trailing
        seen.add(block.path)
        is_trailing[block.path] = False
    return np.zeros_like(in_list)


def _landmark_proximity_weights(page: Page, ratios: np.ndarray) -> np.ndarray:
    """Return weights that favour ``<main>``, ``<article>`` and the prose nearest the title.

    These distinguish an article from unmarked reader comments, which may contain more text.
    """
    is_candidate = ratios > 0
    weights = np.ones(len(ratios))
    for tag in ("main", "article"):
        in_landmark = _count_flags_on_path(page, _has_tag(page, {tag})) == 1
        if (in_landmark & is_candidate).any():
            weights[~in_landmark] *= OUTSIDE_WEIGHT

    prose_scores = ratios * weights * ~_has_tag(page, HEADING_TAGS)
    subtree_max = _aggregate_subtrees(page, prose_scores, max)
    titles = np.flatnonzero(_has_tag(page, {"h1"}) & is_candidate)
    if len(titles) == 1:
        title_ancestor = titles[0]
        while subtree_max[title_ancestor] < 0.2 * prose_scores.max():
            title_ancestor = page.paths[title_ancestor].parent
        weights[
            _count_flags_on_path(page, np.arange(len(ratios)) == title_ancestor) == 0
        ] *= OUTSIDE_WEIGHT
    return weights


def _has_tag(page: Page, tags: set[str] | frozenset[str]) -> np.ndarray:
    return np.array([step.tag in tags for step in page.paths])


def _count_flags_on_path(page: Page, flags: np.ndarray) -> np.ndarray:
    """Count the flagged elements along each path from the root."""
    counts = flags.astype(int).tolist()
    for path, step in enumerate(page.paths[1:], 1):
        counts[path] += counts[step.parent]
    return np.array(counts)


def _aggregate_subtrees(
    page: Page, values: np.ndarray, combine: Callable = operator.add
) -> np.ndarray:
    """Combine each path's value with those of all its descendants."""
    totals = values.tolist()
    for path in reversed(range(1, len(totals))):
        parent = page.paths[path].parent
        totals[parent] = combine(totals[parent], totals[path])
    return np.array(totals)
