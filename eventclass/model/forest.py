"""An array-backed random forest for vectorised inference on Arrow batches inside Spark tasks.

This module imports nothing else from the package, so it can be pickled by value and sent to executors.
"""

import copy
import itertools
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np

_WORD = 64
# Blocks are sized so that the bitsets for one tree level fit in the CPU cache.
_WORDS_PER_BLOCK = 8
# Shallow trees are evaluated with bitsets, using 16-bit paths and a path lookup table of at most 128 MB.
_PATH_BITS = 16
_MAX_PATHS = 2**24


class Forest:
    """A fitted scaler, class order and decision trees for scoring raw features.

    ``nodes`` holds the columns ``tree_no``, ``node_no``, ``feature_no``, ``threshold``, ``left_no``, ``right_no``,
    ``weight_0`` and ``weight_1``, sorted by tree and node. A row goes left when its standardised feature is at most
    the threshold. Its fraud score is the class 1 probability of its leaf, averaged over the trees.
    ``feature_names`` lists the columns of the input matrices.
    """

    def __init__(
        self,
        version: int | str,
        feature_names: Sequence[str],
        means: Sequence[float],
        stds: Sequence[float],
        class_order: Sequence[int],
        nodes: Mapping[str, np.ndarray],
    ):
        self.version = version
        self.feature_names = tuple(feature_names)
        self.means = np.asarray(means, dtype=float)
        self.stds = np.asarray(stds, dtype=float)
        self.class_order = tuple(class_order)
        self.node_count = len(nodes["node_no"])
        self.tree_count = int(np.count_nonzero(nodes["node_no"] == 0))

        node_idx = np.arange(self.node_count, dtype=np.int32)
        is_leaf = nodes["feature_no"] < 0
        total_weight = nodes["weight_0"] + nodes["weight_1"]
        children = (
            np.column_stack([nodes["left_no"], nodes["right_no"]])
            + (node_idx - nodes["node_no"])[:, None]
        )
        # Leaves point to themselves, so every path can be traversed to the forest's maximum depth.
        self._children = np.where(is_leaf[:, None], node_idx[:, None], children)
        self._feature_no = nodes["feature_no"]
        self._threshold = nodes["threshold"]
        self._share = nodes[f"weight_{self.class_order.index(1)}"] / np.where(
            total_weight > 0, total_weight, 1
        )
        # Exclude trees with an empty bootstrap sample from scoring.
        self._roots = np.flatnonzero((nodes["node_no"] == 0) & (total_weight > 0))
        self._tree_no = nodes["tree_no"][self._roots]

    @property
    def base_score(self) -> float:
        """The baseline score: the mean class 1 probability of the root nodes."""
        return float(self._share[self._roots].mean())

    @cached_property
    def depth(self) -> int:
        """The maximum tree depth."""
        return sum(1 for _ in self._levels())

    def rebound(self, feature_names: Sequence[str], indices: Sequence[int]) -> "Forest":
        """Return a copy remapped to a new column layout, with the model's features at ``indices``."""
        remapped = copy.copy(self)
        vars(remapped).pop("_tests", None)
        remapped.feature_names = tuple(feature_names)
        remapped.means, remapped.stds = np.zeros((2, len(feature_names)))
        remapped.means[list(indices)], remapped.stds[list(indices)] = (
            self.means,
            self.stds,
        )
        remapped._feature_no = np.where(
            self._feature_no < 0, -1, np.take(indices, self._feature_no)
        )
        return remapped

    def fraud_scores(self, features: np.ndarray) -> np.ndarray:
        """Return the fraud score for each row of a raw feature matrix."""
        return sum(self._leaf_shares(features)) / len(self._roots)

    def scores_by_size(self, features: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
        """Score each row at each size using only trees with ``tree_no < size``. The score is 0 if there are none."""
        tree_counts = np.searchsorted(self._tree_no, sizes)
        cumulative_scores = np.cumsum(
            [np.zeros(len(features)), *self._leaf_shares(features)], axis=0
        )
        return cumulative_scores[tree_counts].T / np.maximum(tree_counts, 1)

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return the contribution of each feature's splits to each row's score, relative to ``base_score``."""
        row_offsets = np.arange(len(features)) * features.shape[1]
        contribs = np.zeros(features.size)
        for node, child in itertools.pairwise(self._walk(features)):
            flat_idx = row_offsets + np.maximum(self._feature_no[node], 0)
            contribs += np.bincount(
                flat_idx.ravel(),
                (self._share[child] - self._share[node]).ravel(),
                features.size,
            )
        return contribs.reshape(features.shape) / len(self._roots)

    def _walk(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the current node per tree and row at each level. Follows child indices, so it supports any depth."""
        with np.errstate(over="ignore"):
            scaled = np.divide(
                features - self.means,
                self.stds,
                out=np.zeros(features.shape),
                where=self.stds > 0,
            )
        row_idx = np.arange(len(features))
        node = np.broadcast_to(self._roots[:, None], (len(self._roots), len(row_idx)))
        yield node
        for _ in range(self.depth):
            goes_right = scaled[row_idx, self._feature_no[node]] > self._threshold[node]
            node = self._children[node, goes_right.view(np.uint8)]
            yield node

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each level's split nodes in tree order, as (positions in the level, node indices, tree indices).

        Positions number all left children of the previous level first, followed by the right children.
        """
        nodes = self._roots
        positions = trees = np.arange(len(nodes))
        while (is_split := self._feature_no[nodes] >= 0).any():
            yield positions[is_split], nodes[is_split], trees[is_split]
            nodes = self._children[nodes[is_split]].ravel()
            trees = trees[is_split].repeat(2)
            positions = np.arange(len(nodes)).reshape(2, -1).T.ravel()

    @cached_property
    def _tests(self) -> tuple[list[np.ndarray], list[tuple[np.ndarray, ...]]]:
        """The distinct thresholds per feature, and the threshold indices used at each level, grouped by tree."""
        thresholds = []
        threshold_idx = np.zeros(self.node_count, dtype=np.intp)
        for feature_no in range(len(self.means)):
            uses_feature = self._feature_no == feature_no
            distinct, inverse = np.unique(
                self._threshold[uses_feature], return_inverse=True
            )
            threshold_idx[uses_feature] = inverse + sum(map(len, thresholds))
            thresholds.append(distinct[:, None])
        levels = [
            (pos, threshold_idx[nodes], *np.unique(trees, return_index=True))
            for pos, nodes, trees in self._levels()
        ]
        return thresholds, levels

    @cached_property
    def _share_by_path(self) -> np.ndarray:
        leaves = self._roots
        for _ in range(self.depth):
            leaves = self._children[leaves].ravel()
        return self._share[leaves].reshape(len(self._roots), -1)

    def _leaf_shares(self, features: np.ndarray) -> Iterator[np.ndarray]:
        if self.depth > _PATH_BITS or self.tree_count * 2**self.depth > _MAX_PATHS:
            (leaves,) = deque(self._walk(features), maxlen=1)
            return iter(self._share[leaves])
        return (
            leaf_probs.take(path)
            for leaf_probs, path in zip(self._share_by_path, self._paths(features))
        )

    def _paths(self, features: np.ndarray) -> np.ndarray:
        """Encode the decision path for each tree and row as bits, most significant first, with 1 meaning right."""
        bitsets = self._compare(features)
        blocks = np.hsplit(
            bitsets, range(_WORDS_PER_BLOCK, bitsets.shape[1], _WORDS_PER_BLOCK)
        )
        return np.hstack(
            [self._descend(np.ascontiguousarray(block)) for block in blocks]
        )[:, : len(features)]

    def _compare(self, features: np.ndarray) -> np.ndarray:
        """Return one bitset per distinct threshold, marking the rows whose standardised feature exceeds it.

        Trees trained on binned features reuse a few thresholds, so this needs far fewer comparisons than one per split.
        """
        scaled = np.zeros((len(features) // _WORD + 1) * _WORD)
        bitsets = []
        for values, mean, std, thresholds in zip(
            features.T, self.means, self.stds, self._tests[0], strict=True
        ):
            with np.errstate(over="ignore"):
                scaled[: len(features)] = (values - mean) / std if std else 0
            bitsets.append(np.packbits(scaled > thresholds, axis=1))
        return np.vstack(bitsets).view(np.uint64)

    def _descend(self, threshold_bitsets: np.ndarray) -> np.ndarray:
        """Traverse all trees at once for a block of rows and return the encoded paths.

        The rows at each node are stored as a bitset, so a single AND splits 64 rows between its children.
        """
        tree_count = len(self._roots)
        word_count = threshold_bitsets.shape[1]
        node_bitsets = ~np.zeros((tree_count, word_count), dtype=np.uint64)
        paths = np.zeros((tree_count, word_count * _WORD), dtype=np.uint16)
        for positions, threshold_idx, trees, tree_offsets in self._tests[1]:
            left, right = children = np.empty(
                (2, len(positions), word_count), dtype=np.uint64
            )
            node_bitsets.take(positions, axis=0, out=left, mode="clip")
            threshold_bitsets.take(threshold_idx, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            goes_right = np.zeros((tree_count, word_count), dtype=np.uint64)
            goes_right[trees] = np.bitwise_or.reduceat(right, tree_offsets)
            paths += paths
            paths += np.unpackbits(goes_right.view(np.uint8), axis=1)
            node_bitsets = children.reshape(-1, word_count)
        return paths
