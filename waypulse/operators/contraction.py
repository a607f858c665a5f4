"""Node contraction of a single network tile, run inside the tasks of :mod:`waypulse.operators.routing`.

Contracting a node adds a shortcut between each pair of its neighbours, which preserves the shortest-path costs among
the remaining nodes. A search at a contracted node continues upward to those neighbours. Contraction is deterministic
for a given set of edges, so each task recomputes it as needed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from waypulse.operators.tile_search import ROUNDING_SAFETY_FACTOR
from waypulse.operators.tiling import SEARCH_KEY, to_cost_matrix, to_point_matrix

_PAIRS_PER_ROUND = 1_000_000


class ContractedTile:
    """A tile whose interior nodes are iteratively contracted as long as their degree is at most ``max_degree``.

    Nodes are indexed in contraction order; indices from ``removed`` onward are the uncontracted core. Edges and
    shortcuts point from ``tails`` to higher-indexed ``heads``. Per metric, ``given`` holds their original cost,
    ``costs`` their minimum cost, and ``middles`` the contracted node on that cheapest path, or -1 if there is none.
    """

    def __init__(self, edges: pa.Table, max_degree: int):
        ids, endpoints = np.unique(
            np.r_[edges["a_node"].to_numpy(), edges["b_node"].to_numpy()],
            return_inverse=True,
        )
        self.size = len(ids)
        endpoints = endpoints.reshape(2, -1)
        boundary = endpoints[
            :, edges["a_tile"].to_numpy() != edges["b_tile"].to_numpy()
        ]
        rounds, keys = zip(
            *self._rounds(
                np.unique(self._key(*endpoints)),
                boundary,
                pd.util.hash_array(ids),
                max_degree,
            )
        )
        order = np.concatenate(rounds)
        rank = np.argsort(order)
        self.ids, self.removed, endpoints = (
            ids[order],
            self.size - len(rounds[-1]),
            rank[endpoints],
        )
        self._keys = np.sort(
            self._key(*rank[np.stack(np.divmod(np.concatenate(keys), self.size))])
        )
        self.tails, self.heads = np.divmod(self._keys, self.size)
        self._first_edge = np.searchsorted(
            self.tails, np.arange(self.size + 1).clip(max=self.removed)
        )
        self.points = np.empty((self.size, 3))
        self.points[endpoints[0]], self.points[endpoints[1]] = to_point_matrix(
            edges["a"]
        ), to_point_matrix(edges["b"])

        input_costs = to_cost_matrix(edges).T
        edge_idx = self.edge(*endpoints)
        self.given = np.full((len(input_costs), len(self._keys)), np.inf)
        for min_costs, costs in zip(self.given, input_costs):
            np.minimum.at(min_costs, edge_idx, costs)
        self.costs, self.middles = self.given.copy(), np.full(
            self.given.shape, -1, np.int32
        )
        for start, end in pairwise(
            self._first_edge[np.cumsum([0, *map(len, rounds[:-1])])]
        ):
            self._price_shortcuts(np.arange(start, end))

    def numbers(self, ids: pa.ChunkedArray) -> np.ndarray:
        """Map node ids to node indices, with -1 for nodes outside the tile."""
        return pd.Index(self.ids).get_indexer(ids.to_numpy())

    def edge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the index of the edge or shortcut between each pair of adjacent nodes."""
        return np.searchsorted(self._keys, self._key(a, b))

    def climb(self, labels: pa.Table, sides: np.ndarray) -> list[np.ndarray]:
        """Search upward from each side of a bidirectional search, visiting every node reachable below its bound.

        Returns four parallel arrays: the source row in ``labels``, the node, its cost, and its predecessor's
        position in these arrays (or -1).
        """
        metrics = labels["metric"].to_numpy()
        bounds = labels["bound"].to_numpy()
        node = self.numbers(labels["node"])
        row = np.lexsort((node, sides))
        visited = []
        offset = 0
        frontier = [
            row,
            node[row],
            labels["cost"].to_numpy()[row],
            np.full(len(row), -1),
        ]
        while len(frontier[0]):
            row, node, cost, _ = frontier
            side = sides[row]
            is_lowest = np.r_[True, side[1:] != side[:-1]]
            is_settled = (
                is_lowest | (node[is_lowest] >= self.removed)[np.cumsum(is_lowest) - 1]
            )
            settled, pending = np.flatnonzero(is_settled), np.flatnonzero(~is_settled)
            visited.append([values[settled] for values in frontier])
            source, edge = _expand_ranges(
                self._first_edge[node[settled]], self._first_edge[node[settled] + 1]
            )
            prev = settled[source]
            relaxed = [
                row[prev],
                self.heads[edge],
                cost[prev] + self.costs[metrics[row[prev]], edge],
                offset + source,
            ]
            # Each side's frontier is a clique, so its pending nodes are always among those just relaxed.
            idx = np.searchsorted(
                side[prev] * self.size + relaxed[1],
                side[pending] * self.size + node[pending],
            )
            keep_existing = cost[pending] <= relaxed[2][idx]
            for new, old in zip(relaxed, frontier):
                new[idx[keep_existing]] = old[pending[keep_existing]]
            within_bound = relaxed[2] < bounds[relaxed[0]]
            frontier, offset = [
                values[within_bound] for values in relaxed
            ], offset + len(settled)
        return [np.concatenate(values) for values in zip(*visited)]

    def unfold(
        self, a: np.ndarray, b: np.ndarray, metrics: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack hops from ``a`` to ``b``, returning each original edge's hop index and endpoints in path order."""
        hop = np.arange(len(a))
        while (
            is_shortcut := (middle := self.middles[metrics[hop], self.edge(a, b)]) >= 0
        ).any():
            second_half = np.cumsum(1 + is_shortcut)[is_shortcut] - 1
            hop, a, b = (np.repeat(values, 1 + is_shortcut) for values in (hop, a, b))
            a[second_half] = b[second_half - 1] = middle[is_shortcut]
        return hop, a, b

    def _key(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.minimum(a, b) * self.size + np.maximum(a, b)

    def _rounds(
        self,
        keys: np.ndarray,
        boundary: np.ndarray,
        hashes: np.ndarray,
        max_degree: int,
    ) -> Iterator[tuple]:
        """Yield the nodes contracted in each round with their edge keys, followed by the core nodes and edge keys.

        Of two adjacent nodes, the one with the lower degree is contracted first to limit the number of shortcuts.
        """
        tiebreaker = np.argsort(np.argsort(hashes))
        remaining = np.ones(self.size, bool)
        while True:
            a, b = np.divmod(keys, self.size)
            degree = np.bincount(np.r_[a, b], minlength=self.size)
            selected = remaining & (degree <= max_degree)
            selected[boundary] = False
            if not selected.any():
                break
            priority = (
                np.where(selected, degree, max_degree + 1) * self.size + tiebreaker
            )
            selected[np.where(priority[a] > priority[b], a, b)] = False
            selected &= np.cumsum(selected * degree**2) <= 2 * _PAIRS_PER_ROUND
            is_removed = selected[a] | selected[b]
            yield np.flatnonzero(selected), keys[is_removed]
            node, neighbour = np.divmod(
                np.sort(np.where(selected[a], keys, b * self.size + a)[is_removed]),
                self.size,
            )
            left, right = _pairs_within_groups(node)
            keys = np.sort(
                np.r_[keys[~is_removed], self._key(neighbour[left], neighbour[right])]
            )
            keys = keys[np.diff(keys, prepend=-1) > 0]
            remaining = remaining & ~selected
        yield np.flatnonzero(remaining), keys

    def _price_shortcuts(self, removed_edges: np.ndarray) -> None:
        left, right = (
            removed_edges[idx]
            for idx in _pairs_within_groups(self.tails[removed_edges])
        )
        shortcut = self.edge(self.heads[left], self.heads[right])
        for costs, middles in zip(self.costs, self.middles):
            via_cost = costs[left] + costs[right]
            improved = np.flatnonzero(via_cost < costs[shortcut])
            np.minimum.at(costs, shortcut[improved], via_cost[improved])
            best = improved[via_cost[improved] == costs[shortcut[improved]]]
            middles[shortcut[best]] = self.tails[left[best]]


def get_core_edges(edges: pa.Table, max_degree: int) -> pa.Table:
    """Return ``(a_node, b_node, costs)`` for the edges and shortcuts between core nodes."""
    tile = ContractedTile(edges, max_degree)
    core = np.flatnonzero(tile.tails >= tile.removed)
    costs = _to_list_array(
        np.full(len(core), len(tile.costs)), tile.costs[:, core].T.ravel()
    )
    return pa.table(
        {
            "a_node": tile.ids[tile.tails[core]],
            "b_node": tile.ids[tile.heads[core]],
            "costs": costs,
        }
    )


def search_tile_upward(
    labels: pa.Table, edges: pa.Table, schema: pa.Schema, *, max_degree: int
) -> pa.Table:
    """Propagate labels to core nodes, recording the path in ``onward`` and pruning any that cannot beat ``bound``.

    If the forward and backward searches meet below the bound, the cheapest such route becomes the new bound, and
    both of its labels are returned with ``has_met`` set.
    """
    tile = ContractedTile(edges, max_degree)
    search_ids = (
        labels.select(SEARCH_KEY).to_pandas().groupby(SEARCH_KEY).ngroup().to_numpy()
    )
    is_forward = labels["is_forward"].to_numpy()
    row, node, cost, predecessor = tile.climb(labels, 2 * search_ids + is_forward)
    search = search_ids[row]
    bound = np.empty(search_ids.max() + 1)
    bound[search_ids] = labels["bound"].to_numpy()

    visit_key = search * tile.size + node
    order = np.argsort(visit_key)
    meetings = order[np.flatnonzero(np.diff(visit_key[order]) == 0)[:, None] + [0, 1]]
    meetings = meetings[cost[meetings].sum(axis=1) < bound[search[meetings[:, 0]]]]
    meetings = meetings[np.argsort(cost[meetings].sum(axis=1), kind="stable")]
    improved, best = np.unique(search[meetings[:, 0]], return_index=True)
    bound[improved] = cost[meetings[best]].sum(axis=1)

    core = np.flatnonzero(node >= tile.removed)
    heuristic = np.linalg.norm(
        tile.points[node[core]] - to_point_matrix(labels["goal"])[row[core]], axis=1
    )
    selected = np.r_[
        meetings[best].ravel(),
        core[cost[core] + ROUNDING_SAFETY_FACTOR * heuristic < bound[search[core]]],
    ]
    paths = [selected]
    while (predecessor[paths[-1]] >= 0).any():
        paths.append(
            np.where(predecessor[paths[-1]] >= 0, predecessor[paths[-1]], paths[-1])
        )
    paths = np.column_stack(paths[::-1])
    has_predecessor = predecessor[paths] >= 0
    return _table(
        labels.take(row[selected]),
        schema,
        node=tile.ids[node[selected]],
        cost=cost[selected],
        bound=bound[search[selected]],
        has_met=np.arange(len(selected)) < 2 * len(best),
        onward=_to_list_array(
            has_predecessor.sum(axis=1), tile.ids[node[paths[has_predecessor]]]
        ),
    )


def unpack_shortcuts(
    hops: pa.Table, edges: pa.Table, schema: pa.Schema, *, max_degree: int
) -> pa.Table:
    """Unpack each hop into original edges: its ``nodes`` (excluding the first), ``length_m`` and ``effort_m``.

    All three are null if the hop's target node is no longer in this network.
    """
    tile = ContractedTile(edges, max_degree)
    hop_keys = [
        tile.numbers(hops["a_node"]),
        tile.numbers(hops["b_node"]),
        hops["metric"],
        hops["profile"],
    ]
    is_known = hop_keys[1] >= 0
    shape = (tile.size, tile.size, len(tile.costs), len(tile.costs))
    inverse = np.zeros(len(hops), int)
    flat_keys = np.ravel_multi_index(np.array(hop_keys)[:, is_known], shape)
    unique_keys, inverse[is_known] = np.unique(flat_keys, return_inverse=True)
    a, b, metric, profile = np.unravel_index(unique_keys, shape)
    hop, a, b = tile.unfold(a, b, metric)
    edge = tile.edge(a, b)
    inverse = pa.array(inverse, mask=~is_known)
    return _table(
        hops,
        schema,
        nodes=_to_list_array(np.bincount(hop), tile.ids[b]).take(inverse),
        length_m=pa.array(np.bincount(hop, tile.given[0, edge])).take(inverse),
        effort_m=pa.array(np.bincount(hop, tile.given[profile[hop], edge])).take(
            inverse
        ),
    )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[start, end)`` into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (ends - np.cumsum(ends - starts))[range_idx],
    )


def _pairs_within_groups(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of equal values in the sorted array ``groups``."""
    return _expand_ranges(
        np.arange(len(groups)) + 1, np.searchsorted(groups, groups, "right")
    )


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def _table(table: pa.Table, schema: pa.Schema, **columns: object) -> pa.Table:
    return pa.table(
        {
            name: columns[name] if name in columns else table[name]
            for name in schema.names
        }
    ).cast(schema)
