"""Distributed A* search over tiles, for networks too dense for :mod:`waypulse.operators.routing` to contract.

In each iteration, a task advances the searches that have entered a tile towards their end nodes. Only the costs at tile
borders are shuffled, each with the start node of its leg. A search expands only the nodes that could still improve its
best route, lowest estimate first, and terminates when none remain. The number of iterations therefore scales with the
tiles a route crosses, not with its edge count or the size of the surrounding network.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypulse.operators.skew import salted_join
from waypulse.operators.tiling import (
    ENDPOINT_COLUMNS,
    SEARCH_KEY,
    Tiles,
    to_cost_matrix,
    to_point_matrix,
)
from waypulse.workspace import materialize

# Scales down the straight-line heuristic so it stays admissible despite floating-point rounding.
ROUNDING_SAFETY_FACTOR = 1 - 1e-9

_SEARCHES_PER_SHARD = 200
# Each iteration expands the border crossings whose estimate is within this factor of the search's best.
_HORIZON_FACTOR = 1.5
# Search columns passed through each iteration, and the schema of a reached node's state.
_PASSTHROUGH_COLUMNS = [*SEARCH_KEY, "goal", "max_cost"]
_REACHED_NODE_SCHEMA = "node bigint, tile int, cost double, estimate double, via bigint, via_tile int, is_open boolean"


def search_tiles(tiles: Tiles, searches: DataFrame, include_path: bool) -> DataFrame:
    """Return the minimum ``cost`` for each search that has a route below its ``max_cost``.

    ``goal`` is the ECEF position of the end node. If ``include_path`` is set, also return the ``path`` of nodes,
    reconstructed by backtracking leg by leg along the best route only.
    """
    reached = _find_reached_nodes(tiles, searches)
    reached_goals = reached.filter("node = end_node AND cost < max_cost")
    if not include_path:
        return reached_goals.select(*SEARCH_KEY, "cost")
    legs = [reached_goals.withColumn("legs_after", F.lit(0))]
    while not (unfinished := legs[-1].filter("via != start_node")).isEmpty():
        predecessors = unfinished.selectExpr(
            *SEARCH_KEY, "via AS node", "legs_after + 1 AS legs_after"
        )
        legs.append(materialize(reached.join(predecessors, [*SEARCH_KEY, "node"])))
    route_legs = reduce(DataFrame.unionByName, legs).filter(F.isnotnull("via"))
    requests = route_legs.selectExpr(
        *SEARCH_KEY, "via", "node", "legs_after", "via_tile AS tile"
    )
    leg_paths = tiles.run(
        trace_legs,
        requests,
        SEARCH_KEY,
        "legs_after int, nodes array<bigint>",
        _SEARCHES_PER_SHARD,
    )
    sorted_legs = F.sort_array(
        F.collect_list(F.struct("legs_after", "nodes")), asc=False
    )
    path_tails = leg_paths.groupBy(*SEARCH_KEY).agg(
        F.flatten(sorted_legs["nodes"]).alias("onward")
    )
    path = F.expr("array(start_node) || coalesce(onward, array())")
    return reached_goals.join(path_tails, SEARCH_KEY, "left").select(
        *SEARCH_KEY, "cost", path.alias("path")
    )


def _find_reached_nodes(tiles: Tiles, searches: DataFrame) -> DataFrame:
    """Return the start, border and end nodes reached by each search, with the minimum cost to each."""
    starts = searches.selectExpr(*_PASSTHROUGH_COLUMNS, "start_node AS node")
    starts_with_tile = salted_join(
        starts, tiles.nodes.select("node", "tile"), ["node"], ENDPOINT_COLUMNS
    )
    initial_exprs = [
        "0D AS cost",
        "0D AS estimate",
        "bigint(NULL) AS via",
        "int(NULL) AS via_tile",
    ]
    candidates = starts_with_tile.selectExpr(
        "*", *initial_exprs, "true AS is_open", "0 AS pass"
    )
    completed = []
    while True:
        state = materialize(_select_next_frontier(candidates))
        completed.append(state.filter("is_done"))
        if (frontier := state.filter("is_due")).isEmpty():
            return reduce(DataFrame.unionByName, completed)
        reached = tiles.run(
            cross_tile,
            frontier,
            _PASSTHROUGH_COLUMNS,
            _REACHED_NODE_SCHEMA,
            _SEARCHES_PER_SHARD,
        )
        reached = reached.withColumn("pass", F.lit(len(completed)))
        active_state = state.filter("NOT is_done").withColumn(
            "is_open", F.expr("is_open AND NOT is_due")
        )
        candidates = reached.union(active_state.select(*reached.columns))


def _select_next_frontier(candidates: DataFrame) -> DataFrame:
    """Keep the lowest-cost row per search and node, and flag completed searches and the nodes to expand next.

    Cost ties go to the earlier iteration, so ``via`` pointers can never form a cycle.
    """
    search_window = Window.partitionBy(*SEARCH_KEY)
    is_best = (
        ~F.lag("node")
        .over(search_window.orderBy("node", "cost", "pass", "is_open", "via"))
        .eqNullSafe(F.col("node"))
    )
    goal_cost = F.min(F.when(F.col("node") == F.col("end_node"), F.col("cost"))).over(
        search_window
    )
    best_per_node = candidates.withColumns(
        {"is_best": is_best, "bound": F.least(goal_cost, "max_cost")}
    ).filter("is_best")
    is_expandable = (
        F.col("is_open")
        & (F.col("estimate") <= F.col("bound"))
        & (F.col("start_node") != F.col("end_node"))
    )
    horizon = (
        F.min(F.when(is_expandable, F.col("estimate"))).over(search_window)
        * _HORIZON_FACTOR
    )
    return best_per_node.withColumns(
        {
            "is_due": is_expandable & (F.col("estimate") <= horizon),
            "is_done": horizon.isNull(),
        }
    )


class Tile:
    """Adjacency list for the edges that start in one tile. ``border`` holds the nodes with an edge to another tile."""

    def __init__(self, edges: pa.Table):
        self.number = edges["tile"][0].as_py()
        self.steps = defaultdict(list)
        self.positions = {}
        self.elsewhere = {}
        self.border = set()
        cost_matrix = to_cost_matrix(edges).tolist()
        for start, end in ("ab", "ba"):
            columns = f"{start}_node", f"{start}_tile", f"{end}_node", f"{end}_tile"
            directed_edges = zip(
                *(edges[name].to_numpy().tolist() for name in columns),
                to_point_matrix(edges[end]).tolist(),
                cost_matrix,
            )
            for node, tile, next_node, next_tile, position, costs in directed_edges:
                self.positions[next_node] = tuple(position)
                if tile == self.number:
                    self.steps[node].append((next_node, costs))
                if next_tile != self.number:
                    self.elsewhere[next_node] = next_tile
                    self.border.add(node)

    def explore(
        self,
        metric: int,
        entries: Mapping[int, float],
        goal: Sequence[float],
        upper_bound: float,
    ) -> Iterator[tuple[float, int, float, int, int]]:
        """Run A*, yielding ``(estimate, node, cost, previous, entry)`` per reached node, lowest estimate first."""
        costs = dict(entries)
        frontier = sorted(
            (cost, node, cost, node, node) for node, cost in entries.items()
        )
        while frontier:
            _, node, cost, _, entry = current = heapq.heappop(frontier)
            if cost > costs[node]:
                continue
            yield current
            for neighbour, edge_costs in self.steps.get(node, ()):
                if (new_cost := cost + edge_costs[metric]) < costs.get(
                    neighbour, math.inf
                ):
                    estimate = new_cost + ROUNDING_SAFETY_FACTOR * math.dist(
                        self.positions[neighbour], goal
                    )
                    if estimate <= upper_bound:
                        costs[neighbour] = new_cost
                        heapq.heappush(
                            frontier, (estimate, neighbour, new_cost, node, entry)
                        )


def cross_tile(entries: pa.Table, edges: pa.Table, schema: pa.Schema) -> pa.Table:
    """Return the nodes each search visits on either side of the tile border, stopping at and including its end node."""
    tile = Tile(edges)
    entries_by_search = defaultdict(list)
    rows = []
    for entry in entries.to_pylist():
        entries_by_search[tuple(entry[name] for name in SEARCH_KEY)].append(entry)
    for search_entries in entries_by_search.values():
        search = search_entries[0]
        costs = {entry["node"]: entry["cost"] for entry in search_entries}
        goal = tuple(search["goal"].values())
        for estimate, node, cost, _, via in tile.explore(
            search["metric"], costs, goal, search["bound"]
        ):
            is_goal = node == search["end_node"]
            is_outside_tile = node in tile.elsewhere
            if is_goal or is_outside_tile or node in tile.border:
                location = {
                    "node": node,
                    "tile": tile.elsewhere.get(node, tile.number),
                    "via_tile": tile.number,
                }
                node_state = {
                    "cost": cost,
                    "estimate": estimate,
                    "via": via,
                    "is_open": is_outside_tile and not is_goal,
                }
                rows.append({**search, **location, **node_state})
            if is_goal:
                break
    return pa.Table.from_pylist(rows, schema)


def trace_legs(legs: pa.Table, edges: pa.Table, schema: pa.Schema) -> pa.Table:
    """For each leg, return the ``nodes`` on the lowest-cost path in the tile from ``via`` (exclusive) to ``node``."""
    tile, rows = Tile(edges), legs.to_pylist()
    for leg in rows:
        came_from = {}
        nodes = [leg["node"]]
        goal = tile.positions[leg["node"]]
        for _, node, _, previous, _ in tile.explore(
            leg["metric"], {leg["via"]: 0.0}, goal, math.inf
        ):
            came_from[node] = previous
            if node == leg["node"]:
                break
        while came_from[nodes[-1]] != leg["via"]:
            nodes.append(came_from[nodes[-1]])
        leg["nodes"] = nodes[::-1]
    return pa.Table.from_pylist(rows, schema)
