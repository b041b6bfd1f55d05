"""Vectorized batch scoring of boosted trees using bitmask lookup tables.

Traversing hundreds of trees costs a hard-to-predict branch per node. Instead, each leaf of a tree
is represented by one bit. A feature value selects a bitmask of reachable leaves for every tree at
once, and ANDing the masks of all features leaves a single bit: the leaf a traversal would reach.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAX_LEAVES = 64
# Small enough for a chunk's bitmasks across all trees to fit in the CPU cache.
CHUNK_ROWS = 256

_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{(\S*)\})\)|Predict: (\S+)"
)


@dataclass(frozen=True)
class TreeSum:
    """A tree ensemble as lookup tables. `values` holds the weighted predictions by tree and leaf.

    `cuts` divides each feature into right-closed intervals. `masks` holds each feature's bitmasks
    of reachable leaves, indexed by interval and tree.
    """

    cuts: dict[int, np.ndarray]
    masks: dict[int, np.ndarray]
    values: np.ndarray

    @classmethod
    def of(cls, description: str, weights: list[float]) -> "TreeSum | None":
        """Build from `toDebugString` and `treeWeights`; None if a tree has too many leaves."""
        nodes = _NODE_PATTERN.finditer(description)
        splits = defaultdict(list)
        leaves = []

        def parse_subtree() -> int:
            feature, threshold, categories, prediction = next(nodes).groups()
            if prediction:
                leaves[-1].append(float(prediction))
                return 1 << (len(leaves[-1]) - 1)
            rule = (
                float(threshold)
                if threshold
                else list(map(float, categories.split(",")))
            )
            left_mask = parse_subtree()
            right_mask = parse_subtree()
            splits[int(feature)].append((len(leaves) - 1, rule, left_mask, right_mask))
            return left_mask | right_mask

        root_masks = []
        for _ in weights:
            leaves.append([])
            root_masks.append(parse_subtree())
        if (max_leaves := max(map(len, leaves))) > MAX_LEAVES:
            return None
        values = (
            np.array([preds + [0.0] * (max_leaves - len(preds)) for preds in leaves])
            * np.c_[weights]
        )
        initial_masks = np.array(root_masks, np.min_scalar_type(max(root_masks)))
        cuts, masks = {}, {}
        for feature, feature_splits in (splits or {0: []}).items():
            cuts[feature], masks[feature] = _build_cuts_and_masks(
                feature_splits, initial_masks
            )
        return cls(cuts, masks, values)

    def by_tree(self, features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and per-tree contributions for each chunk of `features`."""
        interval_idx = {
            i: cuts.searchsorted(features[:, i]) for i, cuts in self.cuts.items()
        }
        # The float64 exponent (at bit 52, with bias 1023) gives the index of the only set bit.
        tree_offsets = np.arange(0, self.values.size, self.values.shape[1]) - 1023
        for start in range(0, len(features), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            masks = (
                table.take(interval_idx[i][chunk], 0) for i, table in self.masks.items()
            )
            reachable = next(masks)
            for mask in masks:
                reachable &= mask
            leaf_idx = reachable.astype(np.float64).view(np.int64)
            leaf_idx >>= 52
            leaf_idx += tree_offsets
            yield chunk, self.values.take(leaf_idx)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of all tree contributions for each row of `features`."""
        sums = np.empty(len(features))
        for chunk, contributions in self.by_tree(features):
            sums[chunk] = contributions.sum(1)
        return sums

    def probabilities(self, *columns: pa.Array) -> pa.Array:
        """Return the positive-class probability, given one column of doubles per feature."""
        features = np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        ).T
        with np.errstate(over="ignore"):
            return pa.array(1 - 1 / (1 + np.exp(2 * self.margins(features))))

    def round_losses(
        self, batches: Iterable[pa.RecordBatch], classifies: bool
    ) -> Iterator:
        """Yield the row count and total loss per round for batches of `features` and `label`."""
        rounds = np.arange(len(self.values))
        row_counts = np.zeros_like(rounds)
        loss_sums = np.zeros(len(rounds))
        for batch in filter(len, batches):
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            labels = batch["label"].to_numpy()[:, None]
            row_counts += len(batch)
            for chunk, contributions in self.by_tree(features):
                label = labels[chunk]
                margin = contributions.cumsum(1)
                if classifies:
                    loss_sums += np.logaddexp(0, (2 - 4 * label) * margin).sum(0)
                else:
                    loss_sums += ((label - margin) ** 2).sum(0)
        yield pa.record_batch({"round": rounds, "rows": row_counts, "loss": loss_sums})


def _build_cuts_and_masks(
    splits: list[tuple], initial_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one feature's cuts and masks. A rule is a threshold or the categories that go left."""
    cut_points = set()
    for _, rule, _, _ in splits:
        cut_points.update(
            np.add.outer(rule, (-0.5, 0.5)).flat if isinstance(rule, list) else [rule]
        )
    cuts = np.array(sorted(cut_points))
    upper_bounds = np.append(cuts, np.nan)
    masks = np.tile(initial_masks, (len(cuts) + 1, 1))
    for tree_idx, rule, left_mask, right_mask in splits:
        goes_left = (
            np.isin(upper_bounds - 0.5, rule)
            if isinstance(rule, list)
            else upper_bounds <= rule
        )
        masks[:, tree_idx] &= ~np.where(
            goes_left, *np.array([right_mask, left_mask], masks.dtype)
        )
    return cuts, masks
