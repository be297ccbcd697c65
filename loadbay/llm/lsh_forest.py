"""Generate near-duplicate candidates with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

A text's signature provides one label per tree. Each tree is a prefix trie stored as a sorted
sequence of labels, so a node is a contiguous range. Texts with similarity s share a node at depth
d with probability s**d, so shorter prefixes produce more candidates.

Prefix length is chosen per text. Oversized nodes, mostly caused by boilerplate, are skipped. The
search for a text ends at the first depth where its remaining trees meet the target recall;
otherwise it is repeated with a shorter prefix. Only texts that fall in oversized nodes at every
depth, such as heavily duplicated ones, use those entire nodes as candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, substring, when

from loadbay.llm import arrays
from loadbay.llm.components import find_local_roots
from loadbay.llm.shingles import min_hashes
from loadbay.llm.tables import materialize_narrow
from loadbay.llm.tasks import Batches, Columns, map_partitions, rebatch_by_group
from loadbay.operators.sizing import broadcast_if_small

SIGNATURE_SCHEMA = "labels binary, sketch binary"
_HEIGHT, _SYMBOL_BYTES = 8, 2
# With shorter prefixes, texts sharing only a phrase or two would make most nodes oversized.
_MIN_PREFIX_LENGTH = 3
_SKETCH_BITS = 256
_NODE_KEY = ["tree", "prefix"]
_LEAVES_PER_SCAN = 1 << 16


@dataclass(frozen=True)
class LshForest:
    """Finds each pair with similarity >= ``threshold`` with probability >= ``recall``.

    A node is oversized if it has more than ``node_leaves`` leaves.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    node_leaves: int = 128

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        if self.spare_trees(1) < 0:
            raise ValueError(
                f"{self.trees} trees cannot reach this recall at this threshold"
            )

    @property
    def _allowed_miss(self) -> float:
        """The false-negative budget allocated to each depth and to the sketch filter."""
        return (1 - self.recall) / (_HEIGHT + 1)

    def spare_trees(self, depth: int) -> int:
        """Return how many arbitrary trees can be skipped at ``depth``, or -1 if it is too deep."""
        return _binomial_lower_cutoff(
            self.trees, self.threshold**depth, self._allowed_miss
        )

    def depths(self) -> range:
        """Return prefix lengths to search, descending from the longest that meets the recall."""
        max_depth = next(
            depth for depth in range(_HEIGHT, 0, -1) if self.spare_trees(depth) >= 0
        )
        return range(max_depth, min(max_depth, _MIN_PREFIX_LENGTH) - 1, -1)

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> Columns:
        """Compute the ``labels`` and 1-bit MinHash ``sketch`` for each set of shingle hashes."""
        signatures = min_hashes(
            hashes, offsets, max(self.trees * _HEIGHT, _SKETCH_BITS)
        )
        labels = signatures[:, : self.trees * _HEIGHT].astype(f"<u{_SYMBOL_BYTES}")
        sketch = np.packbits(signatures[:, :_SKETCH_BITS] >> 63 == 1, axis=1)
        return {
            name: arrays.to_binary_array(
                rows.tobytes(), np.arange(len(offsets)) * rows[:1].nbytes
            )
            for name, rows in (("labels", labels), ("sketch", sketch))
        }

    def candidate_edges(self, signatures: DataFrame, scratch_dir: str) -> DataFrame:
        """Return edges between ``vertex`` IDs such that every candidate pair is connected.

        Emits at most one edge per leaf and depth instead of one per pair.
        """
        pending = signatures.select("vertex", "labels", "sketch")
        searchable_leaves = []
        oversized_by_depth = []
        for depth in self.depths():
            leaves = self._leaves(pending, depth)
            representative = when(count("*") > self.node_leaves, F.min("vertex")).alias(
                "partner"
            )
            oversized_nodes = materialize_narrow(
                leaves.groupBy(_NODE_KEY).agg(representative).dropna(), scratch_dir
            )
            oversized_by_depth.append(broadcast_if_small(oversized_nodes))
            searchable_leaves.append(
                leaves.join(oversized_by_depth[-1], _NODE_KEY, "left_anti")
            )
            if oversized_nodes.isEmpty():
                return self._search(searchable_leaves)
            skip_counts = (
                leaves.join(oversized_by_depth[-1], _NODE_KEY, "left_semi")
                .groupBy("vertex")
                .count()
            )
            below_recall = skip_counts.filter(
                col("count") > self.spare_trees(depth)
            ).hint("merge")
            pending = materialize_narrow(
                pending.join(below_recall, "vertex", "semi"), scratch_dir
            )
        fallback_edges = self._leaves(pending, self.depths()[0]).join(
            oversized_by_depth[0], _NODE_KEY
        )
        return self._search(searchable_leaves).union(
            fallback_edges.select("vertex", "partner")
        )

    def _search(self, leaves: list[DataFrame]) -> DataFrame:
        # Use a total ordering so that task retries produce the same edges.
        sort_cols = "prefix", "tree", "rest", "vertex"
        sorted_leaves = (
            reduce(DataFrame.union, leaves)
            .repartition(*_NODE_KEY)
            .sortWithinPartitions(*sort_cols)
        )
        scan = partial(_scan_nodes, self._sketch_tolerance())
        return map_partitions(sorted_leaves, scan, "vertex long, partner long")

    def _leaves(self, signatures: DataFrame, depth: int) -> DataFrame:
        tree_ids = explode(sequence(lit(0), lit(self.trees - 1)))

        def slice_label(start: int, end: int) -> Column:
            byte_offset = (col("tree") * _HEIGHT + start) * _SYMBOL_BYTES
            return substring("labels", byte_offset + 1, (end - start) * _SYMBOL_BYTES)

        label_cols = slice_label(0, depth).alias("prefix"), slice_label(
            depth, _HEIGHT
        ).alias("rest")
        return signatures.withColumn("tree", tree_ids).select(
            "tree", *label_cols, "vertex", "sketch"
        )

    def _sketch_tolerance(self) -> int:
        """Return the largest likely sketch Hamming distance for a pair at the threshold."""
        matching_bits_cutoff = _binomial_lower_cutoff(
            _SKETCH_BITS, (1 + self.threshold) / 2, self._allowed_miss
        )
        return _SKETCH_BITS - matching_bits_cutoff - 1


def _binomial_lower_cutoff(trials: int, p: float, alpha: float) -> int:
    """Return the largest k with ``P(X <= k) <= alpha`` for X ~ Binomial(trials, p), or -1."""
    counts = range(trials + 1)
    pmf = (comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in counts)
    return sum(cdf <= alpha for cdf in accumulate(pmf)) - 1


def _scan_nodes(tolerance: int, batches: Batches) -> Iterator[Columns]:
    """Connect leaves in the same node whose sketch Hamming distance is at most ``tolerance``."""
    for leaves, nodes in rebatch_by_group(batches, _NODE_KEY, _LEAVES_PER_SCAN):
        sketch_bytes, _ = arrays.flatten_bytes(leaves["sketch"])
        sketches = np.frombuffer(sketch_bytes, np.uint64).reshape(len(leaves), -1)
        remaining_in_node = (
            np.searchsorted(nodes, nodes, "right") - np.arange(len(nodes)) - 1
        )
        pairs = [np.empty((2, 0), np.int64)]
        active = np.arange(len(nodes))
        for offset in range(1, remaining_in_node.max() + 1):
            active = active[remaining_in_node[active] >= offset]
            distances = np.bitwise_count(
                sketches[active] ^ sketches[active + offset]
            ).sum(axis=1)
            pairs.append(np.stack([active, active + offset])[:, distances <= tolerance])
            if offset == 1:
                # Adjacent leaves share the longest prefixes and often connect the entire node.
                active = active[
                    np.isin(nodes[active], nodes[active[distances > tolerance]])
                ]
        edges = leaves["vertex"].to_numpy()[np.concatenate(pairs, axis=1)]
        vertices, local_ids = np.unique(edges, return_inverse=True)
        roots = vertices[
            find_local_roots(len(vertices), *local_ids.reshape(edges.shape))
        ]
        yield {
            "vertex": vertices[roots != vertices],
            "partner": roots[roots != vertices],
        }
