"""Online Viterbi decoding that emits each label as soon as all survivor paths agree on it (Šrámek et al., 2007).

The best path into each state, its *survivor*, is a leaf in a tree of backpointers. Nodes are reference counted, so a
branch is freed when its last survivor is pruned. Once the root has a single child, every survivor descends from that
child: its label is final, and it becomes the new root. Memory scales with the unresolved suffix, not the input length.
"""

from collections.abc import Hashable, Iterable, Iterator
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A weighted, labelled state transition. Ties in path cost go to the lexicographically smaller label sequence."""

    source: Hashable
    target: Hashable
    cost: int
    label: Any


class _Node:
    """A node in the backpointer tree. ``references`` counts its children, plus one while it is a survivor."""

    __slots__ = ("children", "label", "parent", "references")

    def __init__(self, parent: "_Node | None", label: Any):
        self.parent = parent
        self.label = label
        self.references = 1
        self.children = []
        if parent:
            parent.references += 1
            parent.children.append(self)

    def release(self) -> None:
        node = self
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


class SurvivorPaths:
    """Tracks the minimum-cost path from ``start_state`` to each reachable state, with path costs in ``costs``."""

    def __init__(self, start_state: Hashable):
        self._root = _Node(None, None)
        self._leaves = {start_state: self._root}
        self.costs = {start_state: 0}
        self._ranks = {start_state: 0}

    def advance(self, transitions: Iterable[Transition]) -> None:
        """Advance the decoder by one step.

        Ties are broken on the full unresolved label sequences, however far back they diverge. All survivors have the
        same length, so their lexicographic order is carried between steps as a rank, which avoids a traceback.
        """
        best_paths = {}
        for transition in transitions:
            if transition.source in self.costs:
                path = (
                    self.costs[transition.source] + transition.cost,
                    self._ranks[transition.source],
                    transition.label,
                    transition.source,
                )
                best_paths[transition.target] = min(
                    path, best_paths.get(transition.target, path)
                )
        ranked_states = sorted(best_paths, key=lambda state: best_paths[state][1:3])
        leaves = {
            state: _Node(self._leaves[source], label)
            for state, (_, _, label, source) in best_paths.items()
        }
        for leaf in self._leaves.values():
            leaf.release()
        self._leaves, self.costs = leaves, {
            state: path[0] for state, path in best_paths.items()
        }
        self._ranks = {state: rank for rank, state in enumerate(ranked_states)}

    def discard(self, state: Hashable) -> None:
        """Prune a survivor that can no longer be optimal, so that it does not prevent the others from coalescing."""
        self._leaves.pop(state).release()
        del self.costs[state], self._ranks[state]

    def rank(self, state: Hashable) -> int:
        """Return the rank of the survivor for ``state``, ordering by label sequence only."""
        return self._ranks[state]

    def settled(self) -> Iterator[Any]:
        """Yield, in order, the labels that all survivors have converged on since the last call."""
        while self._root.references == len(self._root.children) == 1:
            (self._root,) = self._root.children
            self._root.parent = None
            yield self._root.label
