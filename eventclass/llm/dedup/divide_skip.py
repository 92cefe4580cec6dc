"""T-occurrence search within a block of sets: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip (Li, Lu and Lu, 2008). Each posting list entry is a bitmap covering a page of 64 sets, so when
there are thousands of near-duplicates, one heap operation processes 64 of them.
"""

import bisect
import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np

_PAGE_SIZE = 64
# Cost coefficient for probing a long list versus merging it. The value is taken from the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Inverted index over sets of 64-bit integers, identified by position. At least one set must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        elements = elements[order]
        set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
            order
        ]
        is_list_start = np.append(True, elements[1:] != elements[:-1])
        self._elements = elements[is_list_start]
        # All posting lists share one sorted array, each with its own key range.
        self._stride = len(sets) // _PAGE_SIZE + 1
        keys = (is_list_start.cumsum() - 1) * self._stride + set_ids // _PAGE_SIZE
        entry_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self._keys = keys[entry_starts]
        self._pages = memoryview(self._keys % self._stride)
        self._bits = np.bitwise_or.reduceat(
            np.uint64(1) << (set_ids % _PAGE_SIZE).astype(np.uint64), entry_starts
        ).astype("<u8")

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and overlap counts of sets in ``id_range`` sharing at least ``min_overlap`` (>= 1) elements with ``query``."""
        list_ids = np.searchsorted(self._elements, query)
        base_keys = (
            list_ids[self._elements.take(list_ids, mode="clip") == query] * self._stride
        )
        starts = np.searchsorted(self._keys, base_keys + id_range.start // _PAGE_SIZE)
        ends = np.searchsorted(
            self._keys, base_keys + (id_range.stop - 1) // _PAGE_SIZE, "right"
        )
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]
        counts = np.zeros((self._stride, _PAGE_SIZE), np.int64)
        if len(longest_first) >= min_overlap:
            max_list_length = (ends - starts).max() * _PAGE_SIZE
            n_long_lists = min(
                min_overlap - 1,
                int(min_overlap / (_PROBE_COST * math.log2(max_list_length) + 1)),
            )
            long_base_keys = np.sort(base_keys[longest_first[:n_long_lists]])
            short_lists = longest_first[n_long_lists:]
            for page, entries in self._merge_skip(
                starts[short_lists].tolist(),
                ends[short_lists].tolist(),
                min_overlap - n_long_lists,
            ):
                short_list_counts = self._tally(entries)
                if short_list_counts.max() >= min_overlap - n_long_lists:
                    counts[page] = short_list_counts + self._tally(
                        self._probe(long_base_keys + page)
                    )
        counts = counts.ravel()[id_range.start : id_range.stop]
        matches = np.flatnonzero(counts >= min_overlap)
        return matches + id_range.start, counts[matches]

    def _merge_skip(
        self, starts: list[int], ends: list[int], min_count: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield each page that appears in at least ``min_count`` posting lists, along with its entries.

        If the smallest page appears in too few lists, no page below the ``min_count``-th smallest can qualify, so the
        preceding lists skip ahead to that page.
        """
        pages = self._pages
        heap = [
            (pages[entry], entry, end) for entry, end in zip(starts, ends, strict=True)
        ]
        heapq.heapify(heap)
        while len(heap) >= min_count:
            page, popped = heap[0][0], []
            while heap and heap[0][0] == page:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_count:
                yield page, [entry for _, entry, _ in popped]
                next_page = page + 1
            else:
                popped += [
                    heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
                ]
                next_page = heap[0][0]
            for _, entry, end in popped:
                if (entry := bisect.bisect_left(pages, next_page, entry, end)) < end:
                    heapq.heappush(heap, (pages[entry], entry, end))

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Look up ``keys`` by binary search and return the indices of the matching entries."""
        entries = np.searchsorted(self._keys, keys)
        return entries[self._keys.take(entries, mode="clip") == keys]

    def _tally(self, entries: Sequence[int] | np.ndarray) -> np.ndarray:
        """For each set in a page, count the given entries whose bitmap contains it."""
        bits = np.unpackbits(self._bits[entries].view(np.uint8), bitorder="little")
        return bits.reshape(-1, _PAGE_SIZE).sum(axis=0, dtype=np.int32)
