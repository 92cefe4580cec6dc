"""Per-task logic of the Jaccard join: match a block of documents against itself or against another block."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from eventclass.llm.common.batches import iter_text_slices
from eventclass.llm.common.shingles import shingle_sets
from eventclass.llm.dedup.divide_skip import InvertedIndex

LINKS_SCHEMA = "set_id long, root long, links long"


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when the Jaccard similarity of their ``width``-word shingles is at least ``threshold``."""

    width: int
    threshold: Fraction

    def partner_sizes(self, size: int) -> tuple[int, int]:
        """Return the minimum and maximum size of a set that can match one of the given size."""
        return math.ceil(size * self.threshold), math.floor(size / self.threshold)

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the number of shared shingles needed to reach the threshold for each of ``other_sizes``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (size + other_sizes) // (numerator + denominator))


def _shingle_block(block: pa.Table, width: int) -> list[np.ndarray]:
    return [
        shingles
        for texts in iter_text_slices(block["text"].combine_chunks())
        for shingles in shingle_sets(texts, width)
    ]


def compute_centroid(block: pa.Table, similarity: Similarity) -> pa.Table:
    """Reduce a bucket's block (home, text) to one row whose ``centre`` holds the shingles in over half its texts."""
    shingles, counts = np.unique(
        np.concatenate(_shingle_block(block, similarity.width)), return_counts=True
    )
    centroid = pa.array(
        [shingles[2 * counts > len(block)].view(np.int64)], pa.list_(pa.int64())
    )
    return block.select(["home"]).slice(0, 1).append_column("centre", centroid)


def find_tile_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Find all links in a tile (set_id, copies, text, has_guests, is_guest).

    Pairs are aggregated within the task. Returns one row per linked set, with the minimum set_id of its connected
    component and the number of documents it is linked to, both local to the tile.
    """
    set_ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = set_ids.copy()
    link_counts = np.zeros(len(set_ids), np.int64)
    for row, matches in _iter_matches(tile, similarity):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        min_root, *other_roots = sorted({roots[row], *roots[matches].tolist()})
        for root in other_roots:
            roots[roots == root] = min_root
    return pa.table({"set_id": set_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _iter_matches(
    tile: pa.Table, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probe rows (``is_guest``) with their matching build rows.

    In a single-block tile, each set is probed against the sets that precede it in size order.
    """
    has_probe_side = tile["has_guests"][0].as_py()
    is_probe = tile["is_guest"].to_numpy()
    if is_probe.all():
        return
    sets = _shingle_block(tile, similarity.width)
    sizes = np.array([len(shingles) for shingles in sets])
    by_size = np.argsort(sizes)
    build_rows = by_size[~is_probe[by_size]]
    probe_rows = by_size[is_probe[by_size]]
    index = InvertedIndex([sets[row] for row in build_rows])
    build_sizes = sizes[build_rows]
    for position, row in enumerate(probe_rows if has_probe_side else build_rows):
        size = int(sizes[row])
        min_size, max_size = similarity.partner_sizes(size)
        stop = (
            np.searchsorted(build_sizes, max_size, "right")
            if has_probe_side
            else position
        )
        if search_range := range(np.searchsorted(build_sizes, min_size), stop):
            min_overlap = int(
                similarity.required_overlap(size, build_sizes[search_range.start])
            )
            candidates, overlaps = index.search(sets[row], min_overlap, search_range)
            yield row, build_rows[
                candidates[
                    overlaps
                    >= similarity.required_overlap(size, build_sizes[candidates])
                ]
            ]
