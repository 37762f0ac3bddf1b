"""A Burkhard-Keller tree over 64-bit fingerprints, stored in two flat arrays."""

from typing import NamedTuple

import numpy as np

from pricetrail.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

BYTES_PER_NODE = 12
_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)


class BKTree(NamedTuple):
    """BK-tree rooted at node 0. Edge `i` leads to node `i + 1`; edges are sorted by key, `65 * parent + distance`."""

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree level by level from one or more distinct fingerprints. Input order does not matter."""
        pending = fingerprints[splitmix64(fingerprints).argsort()]
        nodes = pending[:1]
        pending = pending[1:]
        edges = np.zeros(0, np.int32)
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            keys = parents * _NUM_DISTANCES + hamming_distance(pending, nodes[parents])
            new_edges, first_idx, inverse_idx = np.unique(
                keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + inverse_idx, first_idx)
            nodes = np.append(nodes, pending[first_idx])
            edges = np.append(edges, new_edges.astype(np.int32))
            pending = np.delete(pending, first_idx)
        return cls(nodes, edges)

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe indices, node indices) of all pairs within Hamming distance `radius`.

        By the triangle inequality, a subtree can contain a match only if its edge distance is within
        `radius` of the probe's distance to the parent.
        """
        edge_offsets = lengths_to_offsets(
            np.bincount(self.edges, minlength=len(self.nodes) * _NUM_DISTANCES)
        )
        probe_idx = np.arange(len(probes))
        node_idx = np.zeros(len(probes), np.int64)
        matches = [(probe_idx[:0], node_idx[:0])]
        while len(probe_idx):
            distance = hamming_distance(probes[probe_idx], self.nodes[node_idx])
            match_idx = np.flatnonzero(distance <= radius)
            matches.append((probe_idx[match_idx], node_idx[match_idx]))
            starts = edge_offsets[
                node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            ]
            n_edges = (
                edge_offsets[
                    node_idx * _NUM_DISTANCES
                    + np.minimum(distance + radius + 1, _NUM_DISTANCES)
                ]
                - starts
            )
            probe_idx = np.repeat(probe_idx, n_edges)
            node_idx = concat_ranges(starts + 1, n_edges)
        return tuple(np.concatenate(indices) for indices in zip(*matches))
