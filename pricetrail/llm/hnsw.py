"""Hierarchical navigable small world (HNSW) index for a single shard (Malkov and Yashunin, 2018).

Nodes are unit vectors, numbered so that each layer holds a prefix of them and node 0 is the entry point.
Searches and insertions are batched so that they can be vectorized with numpy.
"""

from typing import NamedTuple

import numpy as np

from pricetrail.llm.arrays import concat_ranges

NO_NODE = -1
_BATCH_ROWS = 256
_BATCH_COMPONENTS = 65_536
_EXPANSION_WIDTH = 8


def get_batch_size(dimensions: int) -> int:
    """Return the vectors per batch. Each gathers hundreds of others, so higher dimensions need smaller batches."""
    return min(max(_BATCH_COMPONENTS // dimensions, 1), _BATCH_ROWS)


class Graph(NamedTuple):
    """HNSW graph. `neighbours` is a flat array ordered by layer and node: `degree` slots each, doubled in layer 0."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int, seed: int) -> "Graph":
        """Build a graph from non-empty, shuffled `vectors`. One in `degree` nodes is promoted to each next layer."""
        levels = np.random.default_rng(seed).geometric(1 - 1 / degree, len(vectors)) - 1
        layer_sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
        graph = cls(
            vectors,
            layer_sizes,
            np.full(degree * (layer_sizes.sum() + len(vectors)), NO_NODE, np.int32),
        )
        n_inserted = 1
        batch_size = get_batch_size(vectors.shape[1])
        while n_inserted < len(vectors):
            end = min(n_inserted + min(n_inserted, batch_size), len(vectors))
            graph._insert(np.arange(n_inserted, end), degree, beam)
            n_inserted = end
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return a view of `neighbours` for each layer, starting at layer 0, with one row per node."""
        degree = len(self.neighbours) // (self.layer_sizes.sum() + len(self.vectors))
        ends = degree * (np.cumsum(self.layer_sizes) + len(self.vectors))
        return [
            part.reshape(size, -1)
            for part, size in zip(
                np.split(self.neighbours, ends[:-1]), self.layer_sizes
            )
        ]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate top `beam` nodes and similarities, nearest first, padded with `NO_NODE`."""
        base_layer, *upper_layers = self.layers()
        nodes = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(upper_layers):
            nodes, _ = self._search_layer(layer, queries, nodes[:, 0], 1)
        return self._search_layer(base_layer, queries, nodes[:, 0], beam)

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        """Insert consecutive `new_nodes` into each of their layers, from the top layer down."""
        vectors = self.vectors[new_nodes]
        entry_points = np.zeros(len(new_nodes), np.int64)
        for layer in reversed(self.layers()):
            to_insert = new_nodes[new_nodes < len(layer)]
            nodes, _ = self._search_layer(
                layer, vectors[len(to_insert) :], entry_points[len(to_insert) :], 1
            )
            entry_points[len(to_insert) :] = nodes[:, 0]
            if not len(to_insert):
                continue
            queries = vectors[: len(to_insert)]
            nodes, cosines = self._search_layer(
                layer, queries, entry_points[: len(to_insert)], beam
            )
            entry_points[: len(to_insert)] = nodes[:, 0]
            # Other nodes in this batch are not reachable in the graph yet, so add them as candidates directly.
            peers = np.where(to_insert[:, None] == to_insert, NO_NODE, to_insert)
            candidates = _top_k_nearest(
                np.hstack([nodes, peers]),
                np.hstack([cosines, queries @ queries.T]),
                beam,
            )
            selected = self._diverse(*candidates, degree)
            layer[to_insert, :degree] = selected
            self._link_back(layer, np.repeat(to_insert, degree), selected.ravel())

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer until each query's `beam` nearest nodes have all been expanded."""
        nodes = np.full((len(queries), beam), NO_NODE)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], cosines[:, 0] = entry_points, np.einsum(
            "ij,ij->i", queries, self.vectors[entry_points]
        )
        # The extra last column is a sentinel for NO_NODE, which is always marked visited and expanded.
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        active = np.arange(len(queries))
        visited[active, entry_points] = visited[:, NO_NODE] = expanded[:, NO_NODE] = (
            True
        )
        while len(active):
            rows, beam_nodes = active[:, None], nodes[active]
            expand_indices = np.argsort(
                expanded[rows, beam_nodes], axis=1, kind="stable"
            )[:, :_EXPANSION_WIDTH]
            to_expand = np.take_along_axis(beam_nodes, expand_indices, axis=1)
            candidates = np.where(
                expanded[rows, to_expand][..., None], NO_NODE, layer[to_expand]
            )
            candidates = np.sort(candidates.reshape(len(active), -1), axis=1)
            expanded[rows, to_expand] = True

            is_new = ~visited[rows, candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            candidates = _compact_nodes(candidates, is_new, is_new.sum(axis=1).max())
            visited[rows, candidates] = True
            similarities = (
                self.vectors.take(candidates, axis=0) @ queries[active, :, None]
            )[..., 0]
            similarities = np.hstack([cosines[active], similarities])
            nodes[active], cosines[active] = _top_k_nearest(
                np.hstack([beam_nodes, candidates]), similarities, beam
            )
            active = active[~expanded[rows, nodes[active]].all(axis=1)]
        return nodes, cosines

    def _diverse(
        self, candidates: np.ndarray, cosines: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select up to `max_degree` neighbours from candidates sorted nearest first, using the HNSW heuristic.

        Candidates closer to an already selected neighbour than to the node are pruned. This preserves
        edges in all directions, so dense clusters do not become disconnected.
        """
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                is_selected[:, i, None] & dominates[:, i, i + 1 :]
            )
        return _compact_nodes(candidates, is_selected, max_degree)

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add a reverse edge from each target to its source, pruning neighbour lists that exceed the maximum degree."""
        is_missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_missing)[targets[is_missing].argsort(kind="stable")]
        nodes, counts = np.unique(targets[order], return_counts=True)
        added = np.full((len(nodes), counts.max(initial=0)), NO_NODE)
        added[
            np.repeat(np.arange(len(nodes)), counts),
            concat_ranges(np.zeros_like(counts), counts),
        ] = sources[order]

        links = np.hstack([layer[nodes], added])
        max_degree = layer.shape[1]
        degrees = (links != NO_NODE).sum(axis=1)
        layer[nodes] = _compact_nodes(links, links != NO_NODE, max_degree)
        to_prune = np.flatnonzero(degrees > max_degree)
        batch_size = get_batch_size(self.vectors.shape[1])
        for start in range(0, len(to_prune), batch_size):
            batch = to_prune[start : start + batch_size]
            cosines = (
                self.vectors.take(links[batch], axis=0)
                @ self.vectors[nodes[batch], :, None]
            )[..., 0]
            layer[nodes[batch]] = self._diverse(
                *_top_k_nearest(links[batch], cosines, degrees[batch].max()), max_degree
            )


def _top_k_nearest(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` nearest nodes in each row and their cosine similarities, nearest first."""
    cosines = np.where(nodes == NO_NODE, -np.inf, cosines)
    order = np.argsort(-cosines, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        cosines, order, axis=1
    )


def _compact_nodes(nodes: np.ndarray, mask: np.ndarray, width: int) -> np.ndarray:
    """Left-align the first `width` nodes selected by `mask` in each row, padding with `NO_NODE`."""
    ranks = np.cumsum(mask, axis=1)
    rows, columns = np.nonzero(mask & (ranks <= width))
    packed = np.full((len(nodes), width), NO_NODE)
    packed[rows, ranks[rows, columns] - 1] = nodes[rows, columns]
    return packed
