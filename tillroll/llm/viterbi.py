"""Segment-parallel Viterbi search for the minimum-cost path through each sequence of a lattice.

Each segment is first decoded as if it began a word, then again from the actual final states and
relative costs of the previous segment. Paths quickly become independent of their initial state
(Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence",
2014), so the second pass usually ends like the first. Once every segment's initial states and
costs match its predecessor's final ones, the result equals that of a single sequential pass.
"""

from array import array

import numpy as np
import pandas as pd

from tillroll.llm.batches import concat_ranges, run_starts
from tillroll.llm.character_model import EDGE, CharacterModel, code_points_to_symbols
from tillroll.llm.lattices import MAX_REPEATS, Lattice

_SEGMENT_POSITIONS = 512
# A periodic sequence may never become independent of its initial state. After this many passes,
# its segments are decoded sequentially.
_MAX_PARALLEL_PASSES = 3
_COST_TOLERANCE = 1e-9


def _cheapest(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key, ordered by key."""
    order = np.argsort(keys, kind="stable")
    costs = costs[order]
    starts = run_starts(keys[order])
    min_costs = np.repeat(
        np.minimum.reduceat(costs, starts), np.diff(starts, append=len(keys))
    )
    best = order[costs == min_costs]
    return best[run_starts(keys[best])]


class _ViterbiSearch:
    """Search state that stores the last arc and a backpointer for each explored path id.

    A node is a lattice position (`mark`) paired with a state. The backpointer of a segment's first
    arc is the bitwise complement of its entry node.
    """

    def __init__(
        self, lattice: Lattice, model: CharacterModel, segment_starts: np.ndarray
    ):
        self._lattice, self._model = lattice, model
        self._symbols = code_points_to_symbols(lattice.letters)
        self._choices = np.diff(lattice.first_arc)
        self._opens_stretch = np.zeros(len(self._choices) + 1, bool)
        self._opens_stretch[lattice.first_mark] = True
        self._opens_piece = self._opens_stretch.copy()
        self._opens_piece[segment_starts] = True
        self._arcs, self._earlier = array("q"), array("q")
        self._finished = np.empty(len(lattice.first_mark) - 1, np.int64)

    def _node(self, mark: np.ndarray, state: np.ndarray) -> np.ndarray:
        return mark * len(self._model.costs) + state

    def _step(
        self, mark: np.ndarray, state: np.ndarray, cost: np.ndarray, path: np.ndarray
    ) -> list[np.ndarray]:
        """Extend the paths by one position, keeping the minimum-cost path to each node."""
        lattice, model = self._lattice, self._model
        arc = concat_ranges(lattice.first_arc[mark], self._choices[mark])
        parent = np.repeat(np.arange(len(mark)), self._choices[mark])
        mark = mark[parent] + 1
        state = state[parent]
        path = path[parent]
        cost = cost[parent] + lattice.costs[arc]
        for repeat in range(MAX_REPEATS):
            active = np.flatnonzero(lattice.copies[arc] > repeat)
            transition = state[active], self._symbols[arc[active]]
            cost[active], state[active] = (
                cost[active] + model.costs[transition],
                model.following[transition],
            )
        is_final = self._opens_stretch[mark]
        cost[is_final], state[is_final] = (
            cost[is_final] + model.costs[state[is_final], EDGE],
            0,
        )

        best = _cheapest(self._node(mark, state), cost)
        path_ids = len(self._arcs) + np.arange(len(best))
        self._arcs.frombytes(arc[best].tobytes())
        self._earlier.frombytes(path[best].tobytes())
        return [mark[best], state[best], cost[best], path_ids]

    def walk(self, entries: pd.DataFrame) -> pd.DataFrame:
        """Run a forward pass from the given segment entry nodes (`mark`, `state`, `cost`).

        Returns the entry nodes of the following segments, with relative costs.
        """
        mark, state, cost = (
            entries[name].to_numpy() for name in ("mark", "state", "cost")
        )
        frontier = [mark, state, cost, ~self._node(mark, state)]
        exits = [[column[:0] for column in frontier]]
        while len(frontier[0]):
            frontier = self._step(*frontier)
            at_boundary = self._opens_piece[frontier[0]]
            exits.append([column[at_boundary] for column in frontier])
            frontier = [column[~at_boundary] for column in frontier]

        mark, state, cost, path = map(np.concatenate, zip(*exits))
        is_final = self._opens_stretch[mark]
        self._finished[
            np.searchsorted(self._lattice.first_mark, mark[is_final]) - 1
        ] = path[is_final]
        next_entries = pd.DataFrame(
            {"mark": mark, "state": state, "cost": cost, "path": path}
        )[~is_final]
        return next_entries.assign(
            cost=next_entries["cost"]
            - next_entries.groupby("mark")["cost"].transform("min")
        )

    def chosen_arcs(self, reached: pd.DataFrame) -> np.ndarray:
        """Link the segments at the `reached` nodes and backtrack from the end of each sequence."""
        nodes = pd.Index(
            self._node(reached["mark"].to_numpy(), reached["state"].to_numpy())
        )
        ancestor = np.append(self._earlier, -1)
        roots = np.flatnonzero(ancestor < 0)
        ancestor[roots] = np.append(reached["path"], -1)[
            nodes.get_indexer(~ancestor[roots])
        ]
        # Pointer doubling backtracks long sequences in a logarithmic number of steps.
        path = self._finished
        while (has_ancestor := ancestor[path] >= 0).any():
            path = np.concatenate([path, ancestor[path[has_ancestor]]])
            ancestor = ancestor[ancestor]
        return np.sort(np.asarray(self._arcs)[path])


def _upsert_nodes(nodes: pd.DataFrame, updates: pd.DataFrame) -> pd.DataFrame:
    is_unchanged = ~np.isin(nodes["mark"], updates["mark"])
    return pd.DataFrame(
        {name: np.append(nodes[name][is_unchanged], updates[name]) for name in nodes}
    )


def _find_mismatched_positions(
    assumed: pd.DataFrame, reached: pd.DataFrame
) -> np.ndarray:
    joined = assumed.merge(reached, how="outer", on=["mark", "state"])
    return np.unique(
        joined["mark"][~((joined["cost_x"] - joined["cost_y"]).abs() < _COST_TOLERANCE)]
    )


def find_best_arcs(
    lattice: Lattice, model: CharacterModel, segment_size: int = _SEGMENT_POSITIONS
) -> np.ndarray:
    """Return the arc at each position on the minimum-cost path through its sequence.

    The result does not depend on `segment_size`.
    """
    counts = -(-np.diff(lattice.first_mark) // segment_size)
    starts = np.repeat(lattice.first_mark[:-1], counts) + segment_size * concat_ranges(
        0 * counts, counts
    )
    search = _ViterbiSearch(lattice, model, starts)
    assumed = pd.DataFrame({"mark": starts, "state": 0, "cost": 0.0})
    reached, num_passes = search.walk(assumed), 1
    assumed = assumed[np.isin(starts, reached["mark"])]
    while len(stale := _find_mismatched_positions(assumed, reached)):
        if num_passes >= _MAX_PARALLEL_PASSES:
            stale = stale[run_starts(np.searchsorted(lattice.first_mark, stale))]
        entries = reached[np.isin(reached["mark"], stale)]
        assumed = _upsert_nodes(assumed, entries)
        reached = _upsert_nodes(reached, search.walk(entries))
        num_passes += 1
    return search.chosen_arcs(reached)
