"""Convert documents to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa

from eventclass.llm.common.words import Words, combine_hashes, non_space_alphabet


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = Words(texts, non_space_alphabet())
    # Zero-pad after each text so that shingles never cross text boundaries.
    padded = np.zeros(len(words) + (words.text_count + 1) * width, np.uint64)
    padded[np.arange(len(words)) + words.owners * width] = words.hashes()
    shingles = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        shingles = combine_hashes(shingles, padded[shift : shift + len(shingles)])
    starts = (words.counts + width).cumsum() - words.counts - width
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
