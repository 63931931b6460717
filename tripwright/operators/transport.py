"""Minimum-cost rebalancing of supply and demand between locations on a plane.

Uses the transportation simplex method, which is sequential and therefore runs inside a single task.
No distance matrix is stored, so memory is linear in the number of locations. Running time does not
depend on the quantities moved.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_transport_problem(
    locations: pa.Table, day_col: str, tolerance: float
) -> pa.Table:
    """Rebalance one day's vehicles between locations at ``x``, ``y``. ``balance`` must sum to 0.

    Returns ``day_col``, ``source`` and ``target`` (``place`` values), and the ``vehicles`` to move.
    ``tolerance`` bounds the relative optimality gap of the plan's total distance.
    """
    locations = locations.sort_by(
        [("balance", "descending"), ("y", "ascending"), ("x", "ascending")]
    )
    basis = _SpanningTreeBasis(
        locations["x"].to_numpy() + 1j * locations["y"].to_numpy(), locations["balance"]
    )
    while basis.improve(tolerance):
        pass
    sources, targets, vehicles = np.array(basis.moves(), np.int64).T
    moves = {
        day_col: locations[day_col].take(sources),
        "source": locations["place"].take(sources),
        "target": locations["place"].take(targets),
        "vehicles": vehicles,
    }
    return pa.table(moves)


class _SpanningTreeBasis:
    """A spanning tree over all locations, sources first. Each edge is stored at its child node.

    ``price`` holds the node potentials: a tree edge's length is its source's potential minus its
    target's. A pair closer than that difference has negative reduced cost and improves the plan.
    """

    def __init__(self, points: np.ndarray, balances: pa.ChunkedArray):
        self.points, balances = points, balances.to_pylist()
        self.sources = sum(balance > 0 for balance in balances)
        # Perturb each supply to keep all flows positive, so degenerate pivots cannot cause cycling.
        self.unit = 2 * self.sources + 1
        remaining = [abs(balance) * self.unit + (balance > 0) for balance in balances]
        remaining[-1] += self.sources
        self.total = sum(remaining[: self.sources])
        self.parent = [-1] * len(points)
        self.load = [0] * len(points)
        self.children: list[set[int]] = [set() for _ in points]
        self.depth = [0] * len(points)
        self.price = np.zeros(len(points))
        self._start_with_nearest(remaining)

    def moves(self) -> list[tuple[int, int, int]]:
        """Return the source, target and flow of each move, with the perturbation removed."""
        flows = ((load + self.sources) // self.unit for load in self.load)
        edges = zip(enumerate(self.parent), flows)
        return [
            (min(endpoints), max(endpoints), flow) for endpoints, flow in edges if flow
        ]

    def improve(self, tolerance: float) -> bool:
        """Pivot on each source's best edge if it saves enough. Return whether any pivot was made.

        If no edge saves over ``tolerance`` times the mean move distance, the relative optimality
        gap is at most ``tolerance``.
        """
        lengths = np.abs(self.points - self.points[self.parent])
        min_saving = max(
            tolerance * lengths.dot(np.array(self.load, float)) / self.total, 1e-9
        )
        improved = False
        for source in range(self.sources):
            adjusted_costs = self._distances(source) + self.price[self.sources :]
            best = int(adjusted_costs.argmin())
            if (saving := self.price[source] - adjusted_costs[best]) > min_saving:
                self._exchange(source, self.sources + best, saving)
                improved = True
        return improved

    def _distances(self, source: int) -> np.ndarray:
        return np.abs(self.points[self.sources :] - self.points[source])

    def _start_with_nearest(self, remaining: list[int]) -> None:
        """Build the initial basis by greedily assigning supply to the nearest unmet demand.

        The exhausted endpoint of each edge becomes the child node.
        """
        filled_penalty = np.zeros(len(remaining) - self.sources)
        exhausted = []
        for source in range(self.sources):
            distances = self._distances(source)
            while remaining[source]:
                target = self.sources + int((distances + filled_penalty).argmin())
                child, parent = sorted((source, target), key=remaining.__getitem__)
                self._hang(child, parent, remaining[child])
                remaining[parent] -= remaining[child]
                remaining[child] = 0
                filled_penalty[target - self.sources] = (
                    0 if remaining[target] else np.inf
                )
                exhausted.append(child)
        for node in reversed(exhausted):
            parent = self.parent[node]
            length = abs(self.points[node] - self.points[parent])
            self.price[node] = self.price[parent] + (
                length if node < self.sources else -length
            )
            self.depth[node] = self.depth[parent] + 1

    def _hang(self, node: int, parent: int, flow: int) -> None:
        self.children[self.parent[node]].discard(node)
        self.children[parent].add(node)
        self.parent[node], self.load[node] = parent, flow

    def _exchange(self, source: int, target: int, saving: float) -> None:
        """Pivot: push maximum flow around the entering edge's cycle and remove the leaving edge."""
        paths = [source], [target]
        while (a := paths[0][-1]) != (b := paths[1][-1]):
            deeper_path = paths[self.depth[a] < self.depth[b]]
            deeper_path.append(self.parent[deeper_path[-1]])
        delta, side, step = min(
            (self.load[path[step]], side, step)
            for side, path in enumerate(paths)
            for step in range(0, len(path) - 1, 2)
        )
        for path in paths:
            for i, node in enumerate(path[:-1]):
                self.load[node] += delta if i % 2 else -delta

        parent, flow = paths[1 - side][0], delta
        for node in paths[side][: step + 1]:
            previous_flow = self.load[node]
            self._hang(node, parent, flow)
            parent, flow = node, previous_flow
        subtree = [paths[side][0]]
        for node in subtree:
            self.depth[node] = self.depth[self.parent[node]] + 1
            subtree.extend(self.children[node])
        self.price[subtree] += saving if side else -saving
