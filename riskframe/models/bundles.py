"""Block layouts for binned rows that speed up histogram building in the upper levels of many trees.

Features with low joint cardinality, such as the one-hot columns of a categorical, are bundled with the label
into one byte per row. A single count over that byte then gives exact histograms for all of them.
"""

import sys

import numpy as np
from pyspark import cloudpickle

from riskframe.models.bitmaps import TreePaths, pack_bitmaps
from riskframe.models.histograms import BINS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CODES = 256


class BundledRows:
    """Bundled features. `codes` has one byte per bundle and row; `cells` maps codes to label and bin per feature."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray):
        self.codes = []
        self.cells = {}
        self.bundle_of = {}
        codes = labels
        features = []
        codebook = np.array([[0, 1]])
        for feature in bins.max(axis=1).argsort(kind="stable").tolist():
            joint, distinct = _combine_codes(codes, bins[feature])
            if len(distinct) > _MAX_CODES:
                self._close_bundle(codes, features, codebook)
                (joint, distinct), features, codebook = (
                    _combine_codes(labels, bins[feature]),
                    [],
                    np.array([[0, 1]]),
                )
            codes = (
                np.searchsorted(distinct, np.arange(distinct[-1] + 1))
                .astype(np.uint8)
                .take(joint)
            )
            codebook = np.vstack([codebook[:, distinct // BINS], distinct % BINS])
            features.append(feature)
        self._close_bundle(codes, features, codebook)

    def _close_bundle(
        self, codes: np.ndarray, features: list[int], codebook: np.ndarray
    ) -> None:
        """Store a completed bundle. `codebook` holds each code's label, then its bin for each of `features`."""
        self.bundle_of |= dict.fromkeys(features, len(self.codes))
        self.cells |= zip(features, codebook[0] * BINS + codebook[1:])
        self.codes.append(codes)

    def tally(
        self,
        rows: np.ndarray,
        node_indices: np.ndarray,
        weights: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        """Return weighted histograms of all sampled rows and of class 1 rows, by node, its `features` and bin."""
        order = node_indices.argsort(kind="stable")
        ends = np.searchsorted(
            node_indices,
            np.arange(len(features), dtype=node_indices.dtype),
            "right",
            order,
        ).tolist()
        rows = rows.take(order)
        weights = weights.take(order).astype(float)
        histograms = np.zeros((*features.shape, 2 * BINS))
        for histogram, node_features, start, end in zip(
            histograms, features.tolist(), [0, *ends], ends
        ):
            node_rows = rows[start:end]
            node_weights = weights[start:end]
            bundle_counts = {}
            for slot, feature in enumerate(node_features):
                bundle = self.bundle_of[feature]
                cells = self.cells[feature]
                if bundle not in bundle_counts:
                    bundle_counts[bundle] = np.bincount(
                        self.codes[bundle].take(node_rows), node_weights, len(cells)
                    )
                histogram[slot] = np.bincount(cells, bundle_counts[bundle], 2 * BINS)
        return np.stack(
            [histograms[..., :BINS] + histograms[..., BINS:], histograms[..., BINS:]]
        )


def _combine_codes(
    codes: np.ndarray, column: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each row's (code, bin) pair as one integer. Return these joint codes and their distinct values."""
    joint = (codes * np.uint16(BINS) + column).astype(np.intp)
    seen = np.zeros(_MAX_CODES * BINS, bool)
    seen[joint] = True
    return joint, np.flatnonzero(seen)


class SplitBitmaps:
    """For every feature and bin of a block, a bitmap of the rows above that bin."""

    def __init__(self, bins: np.ndarray):
        self.size = bins.shape[1]
        self.highest = bins.max(axis=1).astype(np.intp)
        self.first = np.cumsum(self.highest + 1) - self.highest - 1
        masks = (
            column > threshold
            for column, max_bin in zip(bins, self.highest)
            for threshold in range(max_bin + 1)
        )
        self.bitmaps = pack_bitmaps(masks, self.size)


class ShallowRouter:
    """A `Router` for target leaves (`leaf_ids`) near the root. Reads a block's `SplitBitmaps` instead of its bins."""

    def __init__(self, tree: np.ndarray, leaf_ids: np.ndarray):
        node_ids = tree["node_no"].copy()
        self.tree, self.size = tree, len(leaf_ids)
        self.children = np.searchsorted(node_ids, 2 * node_ids[:, None] + [0, 1])
        self.on_the_way = np.isin(
            node_ids, leaf_ids[:, None] >> np.arange(1, int(leaf_ids[-1]).bit_length())
        )
        leaf_indices = np.where(
            np.isin(node_ids, leaf_ids), np.searchsorted(leaf_ids, node_ids), self.size
        )
        self.place = leaf_indices.astype(np.min_scalar_type(self.size))

    def __call__(
        self, split_bitmaps: SplitBitmaps, row_mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        feature = self.tree["feature"]
        split_ids = split_bitmaps.first[feature] + np.minimum(
            self.tree["bin"], split_bitmaps.highest[feature]
        )
        paths = TreePaths(0, self.children, np.where(self.on_the_way, split_ids, -1))
        leaf_indices = self.place[paths.ends()].take(
            paths.taken(split_bitmaps.bitmaps, split_bitmaps.size)
        )
        rows = np.flatnonzero((leaf_indices < self.size) & row_mask)
        return rows, leaf_indices.take(rows)
