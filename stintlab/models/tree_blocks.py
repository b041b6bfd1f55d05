"""Executor-side code for `block_boosting`: feature binning, tree traversal and histograms.

A block is a dict of arrays. `bins` has one row per feature and one column per example. `label`,
`part` and `kind` (an index into the distinct `weights`) have one value per example, and `spans`
holds the number of bins per feature. `fits` holds the state of each fit: `margin` (the cumulative
raw prediction), `sampled` (the row sample mask) and `review` (statistics for the latest tree).
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

# Small enough for the arrays of one step to fit in the CPU cache.
BATCHES_PER_BLOCK = 4
# Up to this many distinct weights, rows are counted per weight, which avoids summing the weights.
MAX_JOINT_WEIGHTS = 2
# Minimum block size for using `JointHistogramAccumulator`.
MIN_JOINT_ROWS = 2_000
# Features share a joint histogram as long as it stays within these per-node and total cell limits.
MAX_NODE_CELLS, MAX_TABLE_CELLS = 2**12, 2**15

# Internal node -> (feature, left child, bins that go left as a list or an inclusive upper bound).
Routes = Mapping[int, tuple[int, int, int | list[int]]]
# Computes a per-row residual or loss from labels and margins.
RowFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Converts a batch of the `features` column to a matrix of shape (examples, features).
FeatureReader = Callable[[pa.Array], np.ndarray]


def as_listed(features: pa.Array) -> np.ndarray:
    """Convert an array column to a feature matrix. Implements `FeatureReader`."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def pack(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray], read: FeatureReader
) -> Iterator:
    """Pack `features`, `label`, `weight` and `part` into pickled blocks. Bins are right-closed."""
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for block_batches in batched(batches, BATCHES_PER_BLOCK):
        table = pa.Table.from_batches(block_batches)
        values = read(table["features"].combine_chunks())
        weights, weight_idx = np.unique(table["weight"].to_numpy(), return_inverse=True)
        part = table["part"].to_numpy()
        block = {
            "place": (partition_id, offset),
            "bins": np.array(list(map(np.searchsorted, edges, values.T)), np.uint8),
            "spans": [len(feature_edges) + 1 for feature_edges in edges],
            "label": table["label"].to_numpy(),
            "part": part.astype(np.min_scalar_type(part.max())),
            "kind": weight_idx.astype(np.min_scalar_type(len(weights))),
            "weights": weights,
            "fits": {},
        }
        offset += len(table)
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def deserialize_block(payload: bytes) -> dict:
    """Unpickle a block, deduplicating identical bin arrays so each is sent and aggregated once."""
    block, unique_bins = pickle.loads(payload), {}
    return block | {
        "bins": [unique_bins.setdefault(bins.tobytes(), bins) for bins in block["bins"]]
    }


def apply_fit_steps(block: dict, steps: Mapping[int, Callable]) -> dict:
    """Apply each fit's step to the block and that fit's state, and return the results by fit."""
    return {
        fit_id: step(block, block["fits"].get(fit_id)) for fit_id, step in steps.items()
    }


def advance(block: dict, steps: Mapping[int, Callable]) -> dict:
    """Return the block with its fit states updated by `steps`. Fits without a step are dropped."""
    return block | {"fits": apply_fit_steps(block, steps)}


def add(some: dict, more: dict) -> dict:
    """Merge two partial aggregates by adding each fit's tuples element-wise."""
    return {
        fit_id: tuple(map(np.add, sums, more[fit_id])) for fit_id, sums in some.items()
    }


def with_sample(
    block: dict,
    state: dict | None,
    parts: Sequence[int],
    share: float,
    seed: tuple[int, ...],
) -> dict:
    """Sample rows for one tree by partition and row offset, independently of block boundaries."""
    (partition_id, offset), num_rows = block["place"], len(block["label"])
    sampled = _isin(block["part"], parts)
    if share < 1:
        rng = np.random.Generator(
            np.random.PCG64([*seed, partition_id]).advance(offset)
        )
        sampled &= rng.random(num_rows) < share
    return (state or {"margin": np.zeros(num_rows), "review": np.zeros(0)}) | {
        "sampled": sampled
    }


def with_tree(
    block: dict,
    state: dict,
    routes: Routes,
    values: np.ndarray,
    residual: RowFunction,
    loss: RowFunction,
    validated_by: Sequence[int],
) -> dict:
    """Add each row's leaf value to its margin.

    The returned `review` holds the weighted loss and total weight of the validation parts, followed
    by the per-node weighted sum of the squared residuals that the leaves were fitted on.
    """
    label = block["label"]
    weight = block["weights"].take(block["kind"])
    node_ids = np.arange(len(values), dtype=np.min_scalar_type(len(values)))
    leaf_ids = _assign_leaf_codes(block["bins"], routes, node_ids).astype(np.intp)
    margin = state["margin"] + values.take(leaf_ids)
    sq_residuals = residual(label, state["margin"]) ** 2 * weight * state["sampled"]
    val_idx = np.flatnonzero(_isin(block["part"], validated_by))
    val_loss = (weight[val_idx] * loss(label[val_idx], margin[val_idx])).sum()
    stats = np.r_[
        val_loss,
        weight[val_idx].sum(),
        np.bincount(leaf_ids, sq_residuals, len(values)),
    ]
    return {"margin": margin, "review": stats}


def measure(blocks: Iterable[dict], steps: Mapping[int, dict]) -> Iterator[dict]:
    """Aggregate each fit's latest `review` and requested histograms over a partition's blocks."""
    accumulators = {
        fit_id: JointHistogramAccumulator(**kwargs) for fit_id, kwargs in steps.items()
    }
    stats = defaultdict(float)
    histograms = defaultdict(float)
    for block in blocks:
        use_joint = (
            len(block["weights"]) <= MAX_JOINT_WEIGHTS
            and len(block["label"]) >= MIN_JOINT_ROWS
        )
        for fit_id, kwargs in steps.items():
            state = block["fits"][fit_id]
            stats[fit_id] += state["review"]
            if use_joint:
                accumulators[fit_id].add(block, state)
            else:
                histograms[fit_id] += compute_histograms(block, state, **kwargs)
    if stats:
        yield {
            fit_id: (
                stats[fit_id],
                histograms[fit_id] + accumulators.pop(fit_id).total(),
            )
            for fit_id in steps
        }


class JointHistogramAccumulator:
    """Accumulates histograms over blocks with few distinct weights, several features at a time.

    The totals match those of `compute_histograms`. Each joint histogram has one cell per weight,
    node and combination of its features' bins. Cells are complex numbers, so a single addition
    updates both the row count and the residual sum for all of those features.
    """

    def __init__(
        self, routes: Routes, nodes: list[int], width: int, residual: RowFunction
    ):
        self._routes = routes
        self._nodes = nodes
        self._width = width
        self._residual = residual
        self._layout = None
        self._tables = []
        self._total = 0.0

    def add(self, block: dict, state: dict) -> None:
        """Accumulate a block's sampled rows."""
        self._lay_out(block)
        row_idx, node_idx = _select_rows_in_nodes(
            block, state, self._routes, self._nodes
        )
        index_dtype = np.min_scalar_type(max(table.size for _, table in self._tables))
        group_idx = (
            block["kind"].take(row_idx).astype(index_dtype) * len(self._nodes)
            + node_idx
        )
        residuals = self._residual(
            block["label"].take(row_idx), state["margin"].take(row_idx)
        )
        updates = np.empty(len(row_idx), complex)
        updates.real, updates.imag = 1, residuals
        for (first, *rest), table in self._tables:
            joint_bins = block["bins"][first]
            for feature, num_bins in zip(rest, table.shape[3:]):
                joint_bins = np.multiply(joint_bins, num_bins, dtype=index_dtype)
                joint_bins += block["bins"][feature]
            cell_idx = group_idx * table[0, 0].size
            cell_idx += joint_bins.take(row_idx)
            np.add.at(table.reshape(-1), cell_idx, updates)

    def total(self) -> np.ndarray | float:
        """Flush the joint histograms and return the per-feature totals; 0 if nothing was added."""
        if self._tables:
            canonical_idx, weights = self._layout
            sums = np.zeros(
                (len(weights), len(self._nodes), len(canonical_idx), self._width),
                complex,
            )
            for features, table in self._tables:
                for feature in features:
                    marginal = table.reshape(*table.shape[:3], -1).sum(3)
                    sums[:, :, feature, : marginal.shape[2]], table = (
                        marginal,
                        table.sum(2),
                    )
            sums = sums.take(canonical_idx, 2)
            weighted = sum(
                weight * histogram for weight, histogram in zip(weights, sums)
            )
            self._total += np.stack([sums.real.sum(0), weighted.real, weighted.imag], 2)
            self._layout, self._tables = None, []
        return self._total

    def _lay_out(self, block: dict) -> None:
        """Allocate new joint histograms if the weights or the duplicate features have changed."""
        first_seen, bin_counts = {}, block["spans"]
        canonical_idx = [
            first_seen.setdefault(id(bins), i) for i, bins in enumerate(block["bins"])
        ]
        layout = canonical_idx, block["weights"].tolist()
        if layout == self._layout:
            return
        self.total()
        group_shape = len(block["weights"]), len(self._nodes)
        max_cells = min(MAX_NODE_CELLS, MAX_TABLE_CELLS // math.prod(group_shape))
        bundles = []
        for feature in sorted(set(canonical_idx), key=bin_counts.__getitem__):
            if (
                not bundles
                or bin_counts[feature] * math.prod(bundles[-1].values()) > max_cells
            ):
                bundles.append({})
            bundles[-1][feature] = bin_counts[feature]
        self._tables = [
            ([*bundle], np.zeros((*group_shape, *bundle.values()), complex))
            for bundle in bundles
        ]
        self._layout = layout


def compute_histograms(
    block: dict,
    state: dict,
    routes: Routes,
    nodes: list[int],
    width: int,
    residual: RowFunction,
) -> np.ndarray:
    """Compute count, weight and weighted residual histograms of the sampled rows in `nodes`.

    The axes are (index in `nodes`, feature, statistic, bin), with the statistics in that order.
    """
    row_idx, node_idx = _select_rows_in_nodes(block, state, routes, nodes)
    offsets = node_idx.astype(np.intp) * width
    size = len(nodes) * width

    weights = block["weights"]
    weight_idx = block["kind"].take(row_idx).astype(np.intp)
    weight = weights.take(weight_idx)
    weighted_residuals = weight * residual(
        block["label"].take(row_idx), state["margin"].take(row_idx)
    )
    if group_by_weight := len(weights) <= MAX_JOINT_WEIGHTS:
        terms = (None, weighted_residuals)
        num_groups = len(weights)
        offsets = offsets + weight_idx * size
    else:
        terms = (None, weighted_residuals, weight)
        num_groups = 1
    sums = np.empty((len(terms), len(block["bins"]), num_groups * size))
    cell_idx = np.empty_like(offsets)
    for feature, bins in enumerate(block["bins"]):
        np.add(offsets, bins.take(row_idx), out=cell_idx)
        for i, term in enumerate(terms):
            sums[i, feature] = np.bincount(cell_idx, term, num_groups * size)
    sums = sums.reshape(len(terms), -1, num_groups, size)
    weight_sums = (sums[0] * weights[:, None] if group_by_weight else sums[2]).sum(1)
    totals = np.stack([sums[0].sum(1), weight_sums, sums[1].sum(1)], 1)
    return np.moveaxis(totals.reshape(-1, 3, len(nodes), width), 2, 0)


def _select_rows_in_nodes(
    block: dict, state: dict, routes: Routes, nodes: list[int]
) -> tuple[np.ndarray, ...]:
    """Return the indices of sampled rows in the given leaves, and each leaf's index in `nodes`."""
    # Number the requested leaves from 1; all other nodes get 0.
    codes = np.zeros(2 * len(routes) + 1, np.min_scalar_type(len(nodes)))
    codes[nodes] = range(1, len(nodes) + 1)
    leaf_codes = np.ascontiguousarray(_assign_leaf_codes(block["bins"], routes, codes))
    row_idx = np.flatnonzero((leaf_codes > 0) & state["sampled"])
    return row_idx, leaf_codes.take(row_idx) - 1


def _assign_leaf_codes(
    bins: Sequence[np.ndarray], routes: Routes, codes: np.ndarray
) -> np.ndarray:
    """Return the code of each row's leaf, given one unsigned code per node in `codes`.

    Vectorized comparisons and branchless selects over whole byte columns are faster than gathering
    rows or keeping a list of row indices per leaf.
    """

    def evaluate_subtree(node: int) -> np.ndarray:
        if node not in routes:
            return codes[node]
        feature, left_child, split = routes[node]
        goes_left = (
            _isin(bins[feature], split)
            if isinstance(split, list)
            else bins[feature] <= split
        )
        right_codes = evaluate_subtree(left_child + 1)
        selected = goes_left.view(np.uint8) * (
            evaluate_subtree(left_child) ^ right_codes
        )
        selected ^= right_codes
        return selected

    return np.broadcast_to(evaluate_subtree(0), bins[0].shape)


def _isin(values: np.ndarray, candidates: Sequence[int]) -> np.ndarray:
    return reduce(
        np.logical_or, (values == x for x in candidates), np.zeros(len(values), bool)
    )
