"""Vectorized traversal of shallow trees using bitmaps.

Row-by-row traversal costs several random memory accesses per level. The trees in a forest share a few hundred
split conditions, so each is evaluated once into a bitmap with one bit per row, and a node's rows are the
bitwise AND of the bitmaps along its path.
"""

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every node costs one bit per row, so row-by-row traversal is cheaper for deeper trees.
MAX_DEPTH = 12
_MAX_PATHS = 2**21
_WORDS_PER_CHUNK = 1_024
# Traversing one level row by row costs at least as much as evaluating this many splits for all rows.
_SPLITS_PER_LEVEL = 8


def pack_bitmaps(split_masks: Iterable[np.ndarray], num_rows: int) -> list[np.ndarray]:
    """Pack `split_masks`, each marking which of `num_rows` rows go right, into bitmaps chunked by row range."""
    packed = np.array(list(map(np.packbits, split_masks)), np.uint8).reshape(
        -1, (num_rows + 7) // 8
    )
    words = np.zeros((len(packed), (num_rows + 63) // 64), np.uint64)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return [
        words[:, start : start + _WORDS_PER_CHUNK].copy()
        for start in range(0, words.shape[1], _WORDS_PER_CHUNK)
    ]


class TreePaths:
    """The root-to-leaf paths of a tree, encoded with one bit per level: 1 for the right branch, 0 otherwise.

    `children` holds the indices of each node's left and right child, and `split_ids` the index of its split's
    bitmap, or -1 for terminal nodes. One level past `MAX_DEPTH` is read so callers can detect deeper trees.
    """

    def __init__(self, root: int, children: np.ndarray, split_ids: np.ndarray):
        self.root = root
        self.children = children
        self.questions = split_ids
        self.levels = []
        nodes = np.array([root])
        while (
            len(internal := np.flatnonzero(split_ids[nodes] >= 0))
            and len(self.levels) <= MAX_DEPTH
        ):
            free_slots = np.flatnonzero(split_ids[nodes[: len(internal)]] < 0)
            source_slots = internal[internal >= len(internal)]
            nodes[free_slots] = nodes[source_slots]
            self.levels.append(
                (split_ids[nodes[: len(internal)]], free_slots, source_slots)
            )
            nodes = children[nodes[: len(internal)]].T.ravel()

    def ends(
        self, depth: int = MAX_DEPTH, can_split: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each path's terminal node, stopping early at `depth` or where `can_split` is false."""
        nodes = np.array([self.root])
        for level in range(len(self.levels)):
            descends = (
                (self.questions[nodes] >= 0)
                & (level < depth)
                & (can_split is None or can_split[nodes])
            )
            nodes = np.where(
                descends[:, None], self.children[nodes], nodes[:, None]
            ).ravel()
        return nodes

    def taken(self, bitmap_chunks: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
        """Return the encoded path of each of `num_rows` rows, given their packed split bitmaps."""
        return np.concatenate(list(map(self._descend, bitmap_chunks)))[:num_rows]

    def _descend(self, bitmaps: np.ndarray) -> np.ndarray:
        """Traverse one chunk. Left children reuse their parent's bitmap; internal nodes then fill the leaves' slots."""
        max_width = max((len(split_ids) for split_ids, _, _ in self.levels), default=1)
        paths = np.zeros(64 * bitmaps.shape[1], np.uint8)
        node_masks = np.empty((2 * max_width, bitmaps.shape[1]), np.uint64)
        node_masks[0] = ~np.uint64(0)
        for level, (split_ids, free_slots, source_slots) in enumerate(self.levels):
            if len(free_slots):
                node_masks[free_slots] = node_masks[source_slots]
            left = node_masks[: len(split_ids)]
            right = node_masks[len(split_ids) : 2 * len(split_ids)]
            bitmaps.take(split_ids, axis=0, out=right, mode="clip")
            right &= left
            if level + 1 < len(self.levels):
                left ^= right
            if level == 8:
                paths = paths.astype(np.uint16)
            paths += paths
            paths += np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8))
        return paths


@dataclass(frozen=True)
class ShallowEnsemble:
    """An ensemble's distinct split conditions (`questions`), and each tree's paths and their outputs per cut."""

    questions: Sequence[tuple[int, float, bool]]
    trees: Sequence[tuple[TreePaths, dict[tuple[int, int], np.ndarray]]]
    cuts: Sequence[tuple[int, int, int]]

    @classmethod
    def of(
        cls, nodes: dict[str, np.ndarray], cuts: Sequence[tuple[int, int, int]]
    ) -> "ShallowEnsemble | None":
        """Build from `TreeEnsemble.as_arrays`; None if the trees are too deep or share too few splits to benefit."""
        children = nodes["children"][:, ::-1]
        roots = nodes["roots"]
        internal = np.flatnonzero(
            (children != np.arange(len(children))[:, None]).any(axis=1)
        )
        split_to_id = {}
        split_ids = np.full(len(children), -1)
        split_ids[internal] = 0
        # Checking the first tree rejects most deep ensembles before any time is spent deduplicating splits.
        if len(TreePaths(roots[0], children, split_ids).levels) > MAX_DEPTH:
            return None
        splits = zip(
            *(
                nodes[name][internal].tolist()
                for name in ("feature", "threshold", "missing_left")
            )
        )
        split_ids[internal] = [
            split_to_id.setdefault(split, len(split_to_id)) for split in splits
        ]
        trees = [TreePaths(root, children, split_ids) for root in roots]
        depths = np.array([len(paths.levels) for paths in trees])
        if (
            max(depths) > MAX_DEPTH
            or sum(2**depths) > _MAX_PATHS
            or len(split_to_id) > _SPLITS_PER_LEVEL * sum(depths)
        ):
            return None
        limits = {
            cut[1:]: nodes["row_count"] >= cut[2] if cut[2] else None for cut in cuts
        }

        def get_path_outputs(paths: TreePaths) -> dict[tuple[int, int], np.ndarray]:
            return {
                limit: nodes["output"][paths.ends(limit[0], can_split)]
                for limit, can_split in limits.items()
            }

        return cls(
            list(split_to_id),
            [(paths, get_path_outputs(paths)) for paths in trees],
            cuts,
        )

    def leaf_sums(self, columns: np.ndarray) -> np.ndarray:
        """Return the summed leaf outputs with shape (cuts, rows), given `columns` with shape (features, rows)."""
        num_rows = columns.shape[1]
        is_missing = np.isnan(columns)

        def goes_right(
            feature: int, threshold: float, missing_left: bool
        ) -> np.ndarray:
            goes_left = columns[feature] <= threshold
            return ~(goes_left | is_missing[feature] if missing_left else goes_left)

        bitmap_chunks = pack_bitmaps(
            (goes_right(*split) for split in self.questions), num_rows
        )
        sums = np.zeros((len(self.cuts), num_rows))
        for tree_id, (paths, outputs) in enumerate(self.trees):
            row_paths = paths.taken(bitmap_chunks, num_rows).astype(np.intp)
            row_outputs = {
                limit: output.take(row_paths) for limit, output in outputs.items()
            }
            for total, cut in zip(sums, self.cuts):
                if tree_id < cut[0]:
                    total += row_outputs[cut[1:]]
        return sums
