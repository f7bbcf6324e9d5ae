"""A fitted random forest, restructured for batch scoring of sources against destinations.

A pair reaches a leaf if and only if its source satisfies the splits on source features along the
path and its destination satisfies the rest. Each word's reachable leaves are computed once, so
scoring a block of pairs takes one matrix product instead of a traversal of every tree per pair.
In deep trees a word can reach few of the leaves, so for large blocks that product is sparse.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from lexiloom.execution.folders import Scratch
from lexiloom.functions.matrices import neighbourly_order

# Pickle the class by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Score differences below this are floating-point error caused by summation order.
ROUNDING_TOLERANCE = 1e-11

_LEAVES_PER_PRODUCT = 2048
_CELL_WORDS = 16
# Reachability masks take one bit per leaf and word, so words are processed in chunks of this size.
_CHUNK_WORDS = 512


@dataclass(frozen=True)
class PairForest:
    """The nodes of all trees as parallel arrays.

    A node's ``test`` indexes into ``features`` and ``thresholds``, which list the distinct splits.
    ``votes`` is a leaf's contribution to the forest's probability, and 0 for an internal node.
    """

    features: np.ndarray
    thresholds: np.ndarray
    roots: np.ndarray
    test: np.ndarray
    left: np.ndarray
    right: np.ndarray
    votes: np.ndarray

    def scores(self, sources: np.ndarray, destinations: np.ndarray) -> np.ndarray:
        """Return the probability of a link from each source (row) to each destination (column)."""
        source_masks = self._passable(sources, 0)
        dest_masks = self._passable(destinations, 1)
        padded_scores = self._add_votes(
            source_masks, dest_masks, np.arange(len(sources))
        )
        return padded_scores[:, : len(destinations)]

    def score_rows(
        self, sources: np.ndarray, destinations: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the rows of ``scores`` one at a time, summing only each pair's nonzero votes.

        This takes at most one step per pair and tree, regardless of the number of leaves.
        """
        members, leaf_sizes = self._members(destinations)
        starts = np.cumsum(leaf_sizes) - leaf_sizes
        votes = self.votes[self._voting]
        for offset in range(0, len(sources), _CHUNK_WORDS):
            chunk = sources[offset : offset + _CHUNK_WORDS]
            masks = self._passable(chunk, 0)
            masks[leaf_sizes == 0] = 0
            for leaves in islice(_iter_set_bit_rows(masks), len(chunk)):
                counts = leaf_sizes.take(leaves)
                columns = members.take(_concat_ranges(starts.take(leaves), counts))
                scores = np.bincount(
                    columns, votes.take(leaves).repeat(counts), len(destinations)
                )
                yield scores.astype(float, copy=False)

    def reach(self, destinations: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the voting leaves reachable by any of these destinations."""
        chunks = np.split(
            destinations, range(_CHUNK_WORDS, len(destinations), _CHUNK_WORDS)
        )
        return np.any(
            [self._passable(chunk, 1).any(axis=1) for chunk in chunks], axis=0
        )

    def ceilings(self, sources: np.ndarray, cell_masks: np.ndarray) -> np.ndarray:
        """Return score upper bounds per source (row) and cell, given each cell's ``reach`` mask."""
        return self._ceilings(self._passable(sources, 0), cell_masks.T)[: len(sources)]

    def contenders(
        self,
        sources: np.ndarray,
        destinations: np.ndarray,
        allowed: np.ndarray,
        top_k: np.ndarray,
    ) -> np.ndarray:
        """Like ``scores``, but NaN for pairs whose upper bound rules them out of a source's top k.

        ``top_k`` holds each source's best scores in ascending order. The pruning threshold rises
        as the source's allowed pairs are scored.
        """
        order = neighbourly_order(destinations, _CELL_WORDS)
        cells = np.split(order, range(_CELL_WORDS, len(order), _CELL_WORDS))
        source_masks = self._passable(sources, 0)
        dest_masks = self._passable(destinations[order], 1)
        masks_by_cell = np.split(
            dest_masks, np.arange(1, len(cells)) * _CELL_WORDS // 8, axis=1
        )
        bounds = self._ceilings(
            source_masks, np.stack([x.any(axis=1) for x in masks_by_cell], axis=1)
        )
        scores = np.full(allowed.shape, np.nan)
        top_k = top_k.copy()
        for cell in np.argsort(-bounds.sum(axis=0), kind="stable"):
            rows = np.flatnonzero(
                bounds[: len(sources), cell] > top_k[:, 0] + ROUNDING_TOLERANCE
            )
            block = np.ix_(rows, cells[cell])
            scores[block] = self._add_votes(source_masks, masks_by_cell[cell], rows)[
                :, : len(cells[cell])
            ]
            candidates = np.hstack(
                [top_k[rows], np.where(allowed[block], scores[block], -np.inf)]
            )
            top_k[rows] = np.sort(candidates, axis=1)[:, -top_k.shape[1] :]
        return scores

    @cached_property
    def _voting(self) -> np.ndarray:
        return np.flatnonzero(self.votes)

    @cached_property
    def _descent(self) -> list[tuple[np.ndarray, ...]]:
        """Build traversal arrays for each level below the roots, excluding non-voting leaves.

        For each node, they hold its parent's index in the previous level and the branch taken.
        For each voting leaf, they hold its index in the level and its index in ``_voting``.
        """
        steps = []
        level = self.roots
        leaf_ids = np.cumsum(self.votes > 0) - 1
        while len(parents := np.flatnonzero(self.left[level] >= 0)):
            nodes = level[parents]
            branch_ids = np.concatenate(
                [self.test[nodes], self.test[nodes] + len(self.features)]
            )
            level = np.concatenate([self.left[nodes], self.right[nodes]])
            mask = (self.left[level] >= 0) | (self.votes[level] > 0)
            level = level[mask]
            voting = np.flatnonzero(self.votes[level])
            steps.append(
                (
                    np.tile(parents, 2)[mask],
                    branch_ids[mask],
                    voting,
                    leaf_ids[level[voting]],
                )
            )
        return steps

    def _members(self, destinations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return destination indices grouped by reachable leaf, and the count for each leaf."""
        chunks = []
        index_dtype = np.min_scalar_type(len(destinations))
        for offset in range(0, len(destinations), _CHUNK_WORDS):
            masks = self._passable(destinations[offset : offset + _CHUNK_WORDS], 1)
            byte_idx = np.flatnonzero(masks != 0)
            bit_idx = np.flatnonzero(np.unpackbits(masks.ravel()[byte_idx]).view(bool))
            leaves, words = np.divmod(
                byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7), 8 * masks.shape[1]
            )
            counts = np.bincount(leaves, minlength=len(masks)).astype(np.int32)
            chunks.append(((words + offset).astype(index_dtype), counts))
        sizes = np.sum([counts for _, counts in chunks], axis=0)
        members = np.empty(sizes.sum(), index_dtype)
        write_offsets = np.cumsum(sizes) - sizes
        for words, counts in chunks:
            members[_concat_ranges(write_offsets, counts)] = words
            write_offsets += counts
        return members, sizes

    def _add_votes(
        self, source_masks: np.ndarray, dest_masks: np.ndarray, rows
    ) -> np.ndarray:
        """Sum the votes of the leaves reachable by both endpoints, for the sources in ``rows``."""
        scores = np.zeros((len(rows), 8 * dest_masks.shape[1]))
        reachable_leaves = np.flatnonzero(dest_masks.any(axis=1)) if len(rows) else []
        for start in range(0, len(reachable_leaves), _LEAVES_PER_PRODUCT):
            leaves = reachable_leaves[start : start + _LEAVES_PER_PRODUCT]
            indicator = (
                np.unpackbits(source_masks[leaves], axis=1)
                .take(rows, axis=1)
                .astype(float)
            )
            votes = self.votes[self._voting[leaves], None]
            scores += indicator.T @ (np.unpackbits(dest_masks[leaves], axis=1) * votes)
        return scores

    def _ceilings(self, source_masks: np.ndarray, cell_masks: np.ndarray) -> np.ndarray:
        """Sum per-tree upper bounds: the lesser of the largest and the total reachable vote."""
        bounds = np.zeros((8 * source_masks.shape[1], cell_masks.shape[1]))
        shared = np.flatnonzero(source_masks.any(axis=1) & cell_masks.any(axis=1))
        for leaves in np.split(
            shared, np.searchsorted(self._voting[shared], self.roots)
        ):
            cell_votes = cell_masks[leaves] * self.votes[self._voting[leaves], None]
            indicator = np.unpackbits(source_masks[leaves], axis=1).astype(float)
            bounds += np.minimum(
                indicator.T @ cell_votes, cell_votes.max(axis=0, initial=0)
            )
        return bounds

    def _passable(self, vectors: np.ndarray, endpoint: int) -> np.ndarray:
        """Return per voting leaf a bitmask of words reaching it as source (0) or destination (1)."""
        is_endpoint_split = self.features // vectors.shape[1] == endpoint
        goes_left = (
            vectors.T[self.features % vectors.shape[1]] <= self.thresholds[:, None]
        )
        left_masks = np.packbits(goes_left | ~is_endpoint_split[:, None], axis=1)
        right_masks = np.packbits(~goes_left | ~is_endpoint_split[:, None], axis=1)
        branch_masks = np.concatenate([left_masks, right_masks])
        all_ones = np.packbits(np.ones((1, len(vectors)), dtype=bool), axis=1)
        leaf_masks = all_ones.repeat(len(self._voting), 0)
        masks = all_ones.repeat(len(self.roots), 0)
        for parents, branch_ids, voting, leaf_ids in self._descent:
            masks = masks.take(parents, axis=0)
            masks &= branch_masks.take(branch_ids, axis=0)
            leaf_masks[leaf_ids] = masks.take(voting, axis=0)
        return leaf_masks


def _iter_set_bit_rows(bits: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of the set bits in each column of a bit-packed matrix."""
    for column in np.ascontiguousarray(bits.T):
        rows = np.flatnonzero(column != 0)
        nonzero_bytes = column.take(rows)
        for bit in range(8):
            yield rows.compress(nonzero_bytes & (128 >> bit) != 0)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    indices = (starts + lengths - np.cumsum(lengths)).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def read_forest_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> list[np.ndarray]:
    """Read a forest's nodes from the saved model, the only way to access them from Python.

    Returns their ids, left and right children, features, thresholds, negatives and positives.
    """
    model_dir = Scratch(spark, "forest")
    model.save(model_dir.path)
    table = (
        spark.read.parquet(f"{model_dir.path}/data")
        .selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "nodeData.impurityStats[0] AS negatives",
            "nodeData.impurityStats[1] AS positives",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    model_dir.discard()
    return [np.asarray(column) for column in table.columns[1:]]


def unpack_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> PairForest:
    """Convert a fitted forest to a ``PairForest`` for batch scoring."""
    ids, left, right, feature, threshold, negatives, positives = read_forest_nodes(
        spark, model
    )
    # Node ids start at 0 within each tree.
    tree_start = np.arange(len(ids)) - ids
    splits, split_ids = np.unique(
        np.column_stack([feature, threshold]), axis=0, return_inverse=True
    )
    is_leaf, counts = left < 0, negatives + positives
    # On tiny inputs a tree's bootstrap sample may be empty. Such a tree does not vote.
    voting_trees = np.count_nonzero(counts[ids == 0])
    votes = np.divide(
        positives, counts * voting_trees, out=np.zeros(len(ids)), where=counts > 0
    )
    return PairForest(
        features=splits[:, 0].astype(int),
        thresholds=splits[:, 1],
        roots=np.flatnonzero(ids == 0),
        test=split_ids.ravel().astype(np.int32),
        left=np.where(is_leaf, -1, tree_start + left).astype(np.int32),
        right=np.where(is_leaf, -1, tree_start + right).astype(np.int32),
        votes=votes * is_leaf,
    )
