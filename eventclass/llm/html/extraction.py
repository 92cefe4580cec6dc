"""Separate the main text of web pages from boilerplate using a minimum cut.

A classifier estimates each text block's log odds of being content from the enclosing markup and its shape features.
Blocks that are adjacent or close in the element tree are penalised for having different labels, and the minimum-cost
labelling is chosen. This keeps a short line within an article and drops a long sentence within a menu.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from eventclass.llm.common.batches import map_texts
from eventclass.llm.common.learning import fit_logistic, sample_texts
from eventclass.llm.html.blocks import HEADING_TAGS, Block, Element, parse_page
from eventclass.llm.html.min_cut import find_min_cut_labels

# Prior shape feature weights: intercept, log length, link density, ends a sentence, is heading, is paragraph.
_PRIOR_WEIGHTS = (-4.0, 0.9, -4.0, 0.8, 1.5, 0.8)
# Clip the shape score so it cannot override markup alone. Within an article, link density incurs an extra penalty.
_SHAPE_SCORE_LIMIT = 3.0
_ADJACENCY_WEIGHT = 0.25
_PROXIMITY_WEIGHT = 1.75
_MAX_TREE_DISTANCE = 6
_CAPACITY_SCALE = 100


class Region(Enum):
    """Page region inferred from markup. Values are log odds of being content; ``FURNITURE`` denotes boilerplate."""

    FURNITURE = -16.0
    OUTSIDE = -7.0
    UNMARKED = 0.0
    ARTICLE = 6.0


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic classifier over block shape features."""

    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def main_text(self, page: str) -> str:
        """Return the page's content blocks in document order, separated by blank lines."""
        blocks, regions = _extract_blocks_and_regions(page)
        features = _extract_shape_features(blocks)
        priors = np.array([region.value for region in regions])
        log_odds = (
            priors
            - priors.clip(0) * features[:, 2]
            + (features @ self.weights).clip(-_SHAPE_SCORE_LIMIT, _SHAPE_SCORE_LIMIT)
        )
        labels = find_min_cut_labels(
            (log_odds * _CAPACITY_SCALE).astype(int).tolist(),
            _iter_smoothness_edges(blocks, regions),
        )
        return "\n\n".join(block.text for block in itertools.compress(blocks, labels))


def fit_block_classifier(
    pages: DataFrame, *, sample_rows: int = 2_000, sample_bytes: int = 8_000_000
) -> BlockClassifier:
    """Fit shape feature weights on ``pages`` (html) that have article markup, for use on pages that do not.

    Whole pages are sampled by hash, up to ``sample_rows`` and a total of ``sample_bytes``. The weights are regularised
    towards the prior weights, which are returned unchanged if no page has article markup.
    """
    features = [np.empty((0, len(_PRIOR_WEIGHTS)))]
    labels = []
    for page in sample_texts(pages.select("html"), "html", sample_rows, sample_bytes)[
        "html"
    ].to_pylist():
        blocks, regions = _extract_blocks_and_regions(page)
        if Region.ARTICLE in regions:
            features.append(_extract_shape_features(blocks))
            labels += [region is Region.ARTICLE for region in regions]
    weights = fit_logistic(
        np.concatenate(features),
        np.array(labels),
        np.array(_PRIOR_WEIGHTS),
        ridge=1 + len(labels) / 10,
    )
    return BlockClassifier(tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add ``text`` (the main text of each row's full ``html``) and ``n_chars`` (its length in code points).

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are
    separated by blank lines. Null html and pages without content produce an empty string; malformed markup is parsed
    on a best-effort basis. Existing columns with these names are overwritten; all others are preserved. Duplicate rows
    are each processed, and empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [classifier.main_text(page) for page in batch.to_pylist()], pa.string()
        )

    extracted = pages.withColumn(
        "text", map_texts(pages.sparkSession, extract_batch, "string", column="html")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _extract_blocks_and_regions(page: str) -> tuple[list[Block], list[Region]]:
    """Return the page's blocks and the region of each.

    Content is identified by ``article`` elements, falling back to ``main``. With neither, no block is marked as content.
    """
    blocks, elements = parse_page(page)
    wrappers = _find_content_wrappers(elements)
    for landmark in ("article", "main"):
        element_regions = {elements[0]: Region.UNMARKED}
        for element in elements[1:]:
            region = element_regions[element.parent]
            is_banner = element.tag == "header" and region is Region.UNMARKED
            if (element.is_furniture or is_banner) and element not in wrappers:
                region = Region.FURNITURE
            elif element.tag == landmark and region is Region.UNMARKED:
                region = Region.ARTICLE
            element_regions[element] = region
        block_regions = [element_regions[block.element] for block in blocks]
        if Region.ARTICLE in block_regions:
            return blocks, [
                Region.OUTSIDE if region is Region.UNMARKED else region
                for region in block_regions
            ]
    return blocks, block_regions


def _find_content_wrappers(elements: list[Element]) -> set[Element]:
    """Find elements that contain ``main``, or an ``h1`` and most of the page's text. These are never boilerplate."""
    main_ancestors, h1_ancestors = set(), set()
    for element in reversed(elements):
        for tag, ancestors in (("main", main_ancestors), ("h1", h1_ancestors)):
            if element.tag == tag or element in ancestors:
                ancestors.update((element, element.parent))
    return main_ancestors | {
        e for e in h1_ancestors if e and 2 * e.characters > elements[0].characters
    }


def _extract_shape_features(blocks: list[Block]) -> np.ndarray:
    rows = [
        (
            1,
            math.log(len(text)),
            0 if element.tag == "h1" else link_density,
            text.rstrip("\"')”»")[-1:] in ".!?…。",
            element.tag in HEADING_TAGS,
            element.tag in ("p", "blockquote", "pre"),
        )
        for text, element, link_density in blocks
    ]
    return np.array(rows, np.float64).reshape(-1, len(_PRIOR_WEIGHTS))


def _iter_smoothness_edges(
    blocks: list[Block], regions: list[Region]
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges linking each block to the previous block and to the most recent one with the same parent."""
    last_child: dict[Element | None, int] = {}
    for index, (_, element, _) in enumerate(blocks):
        for prev_index in {index - 1, last_child.get(element.parent, -1)} - {-1}:
            weight = _ADJACENCY_WEIGHT * (prev_index == index - 1)
            if regions[prev_index] is regions[index]:
                weight += _PROXIMITY_WEIGHT * _tree_proximity(
                    blocks[prev_index].element, element
                )
            yield prev_index, index, int(weight * _CAPACITY_SCALE)
        last_child[element.parent] = index


def _tree_proximity(first: Element, second: Element) -> float:
    """Return 1 for elements at most as far apart as siblings, halving with each additional step of tree distance."""
    for distance in range(_MAX_TREE_DISTANCE):
        if first is second:
            return 0.5 ** max(0, distance - 2)
        first, second = (
            (first.parent, second)
            if first.depth > second.depth
            else (first, second.parent)
        )
    return 0.0
