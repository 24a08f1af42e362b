"""Extract the main text of web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (CIKM 2013). An article's paragraphs share
a tag path from the root, and that path has a high text and punctuation density per block. These
features are aggregated per path, smoothed over the path tree, combined into one score and
thresholded relative to the best path. Smoothing retains headings, lists and one-word paragraphs
within the article. Elements whose markup or heading marks them as boilerplate (menus, ads,
comments) get zero weight, and a list of records outside the article, such as comments with author
lines, is weighted as a single record.
"""

import re
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import apply_text_udf, with_struct_fields
from tillwise.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_blocks

THRESHOLD = 0.3

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright disclaimer disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Headings that start a comments or related-links section, in English, German, French and Spanish.
_BOILERPLATE_TITLE_RE = re.compile(
    r"[\d\W]*(?:(?:reader |readers' |user )?comments|leave a (?:comment|reply)"
    r"|most (?:popular|read)|related (?:articles|posts|stories)"
    r"|(?:leser)?kommentare|commentaires|comentarios)[\d\W]*",
    re.IGNORECASE,
)
# A class that starts with one of these describes a layout or a topic, as in "has-sidebar".
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())
_CONTAINER_TAGS = frozenset("article center div main td".split())
_RECORD_TAGS = frozenset("article div li".split())

# Fraction of a path's feature totals that smoothing propagates across a container boundary.
_CONTAINER_COUPLING = 0.25
# Added to the punctuation per block so that unpunctuated text still gets a nonzero score.
_PUNCTUATION_PRIOR = 0.25
# Weight applied to text outside <main>, and again outside <article>, on pages that use them.
_OUTSIDE_WEIGHT = 0.1
# A headline is often in a sibling container of the article, so relax its cutoff by two boundaries.
_HEADLINE_ALLOWANCE = _CONTAINER_COUPLING**2
# Keep a headline of any length within three boundaries: its own container, the article's, and a
# wrapper around each part.
_HEADLINE_CLOSENESS = _CONTAINER_COUPLING**3

_PUNCTUATION_RE = re.compile("[.,;:!?…、。，；：！？،؛؟।]")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def with_main_text(
    pages: DataFrame, *, html: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``text`` column with the main content of each full HTML page, without a shuffle.

    Blocks are joined with newlines in document order, with HTML entities decoded and whitespace
    collapsed. A block is kept if its path scores at least ``threshold`` times the best score, so
    tied paths and duplicate blocks are all kept. Malformed markup is parsed on a best-effort
    basis. Null, empty and boilerplate-only pages produce an empty string.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[extract_main_text(page, threshold) for page in batch.to_pylist()]]

    return with_struct_fields(
        pages, apply_text_udf(html, "text string", lambda: extract_batch)
    )


def extract_main_text(page: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_blocks(page)
    paths, element_to_path = _build_tag_paths(elements, blocks)
    blocks = [
        block
        for block in blocks
        if paths[element_to_path[block.element]].may_be_content
    ]
    if not blocks:
        return ""
    scores = _score_paths(
        paths, [element_to_path[block.element] for block in blocks], blocks
    )
    min_score = threshold * scores.max()
    is_content = (scores >= min_score) & (scores > 0)
    if headlines := [path_id for path_id, path in enumerate(paths) if path.tag == "h1"]:
        best_headline = max(headlines, key=scores.__getitem__)
        is_content[best_headline] |= (
            scores[best_headline] > _HEADLINE_ALLOWANCE * min_score
            or _compute_path_closeness(scores.argmax(), paths)[best_headline]
            >= _HEADLINE_CLOSENESS
        )
    return "\n".join(
        block.text for block in blocks if is_content[element_to_path[block.element]]
    )


@dataclass
class _Path:
    """Elements sharing a sequence of tags and names from the root. Parents precede children."""

    parent: int
    tag: str
    # 2 within <article>, 1 within <main>, otherwise 0.
    nearness: int = 0
    is_surrounding: bool = False
    is_header: bool = False
    has_headline: bool = False
    elements: int = 0
    blocks: int = 0
    has_children: bool = False
    has_subheadings: bool = False

    @property
    def may_be_content(self) -> bool:
        is_title = self.nearness > 0 and self.tag in HEADING_TAGS
        return not self.is_surrounding and (is_title or not self.is_header)

    @property
    def coupling(self) -> float:
        """Smoothing weight of the edge between this path and its parent."""
        is_paragraph = self.elements > 1 and not self.has_children
        is_part_of_article = self.nearness == 2 and self.tag != "article"
        is_container = (
            self.tag in _CONTAINER_TAGS and not is_paragraph and not is_part_of_article
        )
        return _CONTAINER_COUPLING if is_container else 1.0

    def lists_records(self, parent_path: "_Path") -> bool:
        """Return whether the elements are multi-block records rather than article sections."""
        is_record = (
            self.tag in _RECORD_TAGS
            and self.has_children
            and self.blocks >= 2 * self.elements
        )
        is_in_article = (
            parent_path.has_headline
            or parent_path.nearness == 2
            or self.has_subheadings
        )
        return is_record and not is_in_article


class _SubtreeStats(NamedTuple):
    """Aggregated statistics for each element's subtree."""

    characters: list[int]
    blocks: list[int]
    has_headline: list[bool]
    # Elements that start with a boilerplate heading such as "Comments".
    titled_surroundings: set[int]


def _build_tag_paths(
    elements: list[Element], blocks: list[TextBlock]
) -> tuple[list[_Path], dict[int, int]]:
    """Build the path tree and map each element whose subtree contains text to its path."""
    char_counts, block_counts, has_headline, boilerplate_ids = _compute_subtree_stats(
        elements, blocks
    )
    # Content directly under the root may be the article, with or without a headline.
    paths = [_Path(0, "body", has_headline=True)]
    path_ids = {}
    element_to_path = {0: 0}
    for element_id, (parent, tag, names) in enumerate(elements):
        if not element_id or not char_counts[element_id]:
            continue
        tokens = _tokenize_names(names)
        parent_path = paths[element_to_path[parent]]
        # A form or "sidebar-layout" containing the headline and most of the text is a page wrapper.
        is_wrapper = (
            has_headline[element_id] and 2 * char_counts[element_id] > char_counts[0]
        )
        is_wrapper = tag == "main" or (
            is_wrapper and tag in ("article", "div", "form", "section")
        )
        path_key = (
            element_to_path[parent],
            tag,
            tokens,
            has_headline[element_id],
            is_wrapper,
            element_id in boilerplate_ids,
        )
        if path_key not in path_ids:
            is_boilerplate = tag in _BOILERPLATE_TAGS or not tokens.isdisjoint(
                _BOILERPLATE_WORDS
            )
            is_boilerplate |= element_id in boilerplate_ids
            path = _Path(
                element_to_path[parent], tag, has_headline=has_headline[element_id]
            )
            path.nearness = max(
                parent_path.nearness, {"article": 2, "main": 1}.get(tag, 0)
            )
            path.is_surrounding = not is_wrapper and (
                parent_path.is_surrounding or is_boilerplate
            )
            path.is_header = not is_wrapper and (
                parent_path.is_header or "header" in (tag, *tokens)
            )
            path_ids[path_key], parent_path.has_children = len(paths), True
            parent_path.has_subheadings |= tag in ("h2", "h3")
            paths.append(path)
        element_to_path[element_id] = path_ids[path_key]
        paths[path_ids[path_key]].elements += 1
        paths[path_ids[path_key]].blocks += block_counts[element_id]
    return paths, element_to_path


def _compute_subtree_stats(
    elements: list[Element], blocks: list[TextBlock]
) -> _SubtreeStats:
    size = len(elements)
    char_counts = [0] * size
    block_counts = [0] * size
    has_headline = [False] * size
    first_block = [len(blocks)] * size
    for block_index, (element_id, text, _) in enumerate(blocks):
        char_counts[element_id] += len(text)
        block_counts[element_id] += 1
        first_block[element_id] = min(first_block[element_id], block_index)
    for element_id in range(size - 1, 0, -1):
        parent, tag, _ = elements[element_id]
        char_counts[parent] += char_counts[element_id]
        block_counts[parent] += block_counts[element_id]
        first_block[parent] = min(first_block[parent], first_block[element_id])
        has_headline[parent] |= has_headline[element_id] or (
            tag == "h1" and char_counts[element_id] > 0
        )

    boilerplate_ids = set()
    for block_index, (element_id, text, _) in enumerate(blocks):
        container, tag, _ = elements[element_id]
        is_section_title = (
            tag in HEADING_TAGS
            and first_block[container] == block_index
            and not has_headline[container]
        )
        if is_section_title and _BOILERPLATE_TITLE_RE.fullmatch(text):
            boilerplate_ids.add(container)
    return _SubtreeStats(char_counts, block_counts, has_headline, boilerplate_ids)


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    tokenized_names = (
        [word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names.split()
    )
    non_modifiers = (
        tokens
        for tokens in tokenized_names
        if tokens and tokens[0] not in _MODIFIER_WORDS
    )
    return frozenset().union(*non_modifiers)


def _score_paths(
    paths: list[_Path], block_paths: list[int], blocks: list[TextBlock]
) -> np.ndarray:
    """Compute each path's content score. Paths with no blocks of their own score 0."""
    block_features = [
        (1, len(text) - link_chars, len(_PUNCTUATION_RE.findall(text)), link_chars)
        for _, text, link_chars in blocks
    ]
    totals = np.zeros((len(paths), 4))
    np.add.at(totals, block_paths, block_features)
    raw_count, raw_length, _, raw_link_chars = totals.T
    count, length, punctuation, _ = _smooth_path_totals(
        totals / _records(paths)[:, None], paths
    ).T

    count = np.maximum(count, 1e-9)
    text_ratio = length / count
    punctuation_ratio = punctuation / count
    base_score = length * np.sqrt(text_ratio * (_PUNCTUATION_PRIOR + punctuation_ratio))
    is_headline = np.array([path.tag == "h1" for path in paths])
    non_link_ratio = np.where(
        is_headline, 1, raw_length / np.maximum(raw_length + raw_link_chars, 1)
    )
    content_level = np.array([path.nearness for path in paths])
    level_gap = (content_level[raw_length > 0].max(initial=0) - content_level).clip(0)
    return (raw_count > 0) * base_score * non_link_ratio**2 * _OUTSIDE_WEIGHT**level_gap


def _records(paths: list[_Path]) -> np.ndarray:
    """Return the number of records each path's text is spread over, or 1 outside any list."""
    record_counts = [1.0]
    for path in paths[1:]:
        parent_path = paths[path.parent]
        records_per_list = (
            path.elements / parent_path.elements
            if path.lists_records(parent_path)
            else 1
        )
        record_counts.append(record_counts[path.parent] * max(1, records_per_list))
    return np.array(record_counts)


def _compute_path_closeness(source_id: int, paths: list[_Path]) -> np.ndarray:
    """Return the product of the coupling weights between ``source_id`` and each path."""
    return _smooth_path_totals(
        (np.arange(len(paths)) == source_id).astype(float), paths
    )


def _smooth_path_totals(totals: np.ndarray, paths: list[_Path]) -> np.ndarray:
    """For each path, sum all paths' totals, weighted by the product of couplings between them."""
    couplings = [path.coupling for path in paths]
    smoothed = totals.copy()
    for path_id in range(len(paths) - 1, 0, -1):
        smoothed[paths[path_id].parent] += couplings[path_id] * smoothed[path_id]
    for path_id in range(1, len(paths)):
        coupling = couplings[path_id]
        parent_totals = smoothed[paths[path_id].parent]
        smoothed[path_id] = (1 - coupling**2) * smoothed[
            path_id
        ] + coupling * parent_totals
    return smoothed
