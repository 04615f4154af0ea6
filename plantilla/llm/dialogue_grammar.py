"""Find the minimum-cost edits that turn a conversation into an optional system message and user/assistant pairs.

Edits are identified by their first letter: Keep, Rerole (change the role), Delete and Insert. Roles are also compared
by their first letter.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from plantilla.llm.survivors import Transition, SurvivorPaths

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# States: initial, after the system message, after a user message, after an assistant message, and final.
START, INSTRUCTED, ASKED, ANSWERED, END = range(5)

# The input symbol for one message: the first letter of its role and its fault, if any.
Symbol = tuple[str, str | None]


class Edit(NamedTuple):
    """An edit operation. ``role`` is the role assigned by an insertion or a role change."""

    initial: str
    role: str = ""


@dataclass(frozen=True)
class DialogueGrammar:
    """A conversation grammar with a cost for each edit.

    Keeping a message is free. A truncated message adds the ``truncated`` penalty unless it is deleted.
    """

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3
    _known_moves: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("Every edit but keeping must have a positive cost")

    def decode(
        self, symbols: Iterable[Symbol], start_state: int = START, end_state: int = END
    ) -> Iterator[Edit]:
        """Yield the minimum-cost edits from ``start_state`` to ``end_state``.

        Each edit is emitted as soon as it is final. Ties are broken by ASCII order.
        """
        paths = SurvivorPaths(start_state)
        for symbol in symbols:
            self.advance(paths, self._moves(symbol))
            for edits in paths.settled():
                yield from edits
        paths.advance(
            self.closing_moves()
            if end_state == END
            else [Transition(end_state, end_state, 0, ())]
        )
        for edits in paths.settled():
            yield from edits

    def crossings(self, symbols: list[Symbol]) -> list[Transition]:
        """Collapse the best paths through a segment, from each start state, into transitions labelled by path rank."""
        transitions = []
        for start_state in (START, INSTRUCTED, ASKED, ANSWERED):
            paths = SurvivorPaths(start_state)
            for symbol in symbols:
                self.advance(paths, self._moves(symbol))
            transitions += [
                Transition(start_state, state, cost, paths.rank(state))
                for state, cost in paths.costs.items()
            ]
        return transitions

    def advance(self, paths: SurvivorPaths, transitions: Iterable[Transition]) -> None:
        """Advance one step and prune survivor paths whose deletions make them too costly to be optimal.

        Any continuation from ``START`` or ``INSTRUCTED`` is also valid from ``ANSWERED``, at the cost of deleting at
        most one system message.
        """
        paths.advance(transitions)
        for state, margin in ((START, self.delete), (INSTRUCTED, 0)):
            if (
                state in paths.costs
                and paths.costs[state] > paths.costs[ANSWERED] + margin
            ):
                paths.discard(state)

    def closing_moves(self) -> list[Transition]:
        return [
            transition._replace(target=END)
            for transition in self._insertions()
            if transition.target in (START, ANSWERED)
        ]

    def price(self, edit: str, fault: str | None) -> int:
        penalty = self.truncated if fault == TRUNCATED else 0
        return {
            "K": penalty,
            "R": self.rerole + penalty,
            "D": self.delete,
            "I": self.insert,
        }[edit]

    def _moves(self, symbol: Symbol) -> list[Transition]:
        """Return all transitions that consume one message, including any insertions before it."""
        if symbol not in self._known_moves:
            self._known_moves[symbol] = [
                Transition(
                    source,
                    target,
                    cost + self.price(edit.initial, symbol[1]),
                    (*insertions, edit),
                )
                for source, state, cost, insertions in self._insertions()
                for edit, target in _iter_candidate_edits(state, *symbol)
            ]
        return self._known_moves[symbol]

    def _insertions(self) -> Iterator[Transition]:
        """Yield transitions for zero to two insertions from each state. A third would revisit the first one's state."""
        for source in (START, INSTRUCTED, ASKED, ANSWERED):
            state, edits = source, ()
            for count in range(3):
                yield Transition(source, state, count * self.insert, edits)
                role, state = _expected_transition(state)
                edits += (Edit("I", role),)


def _expected_transition(state: int) -> tuple[str, int]:
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _iter_candidate_edits(
    state: int, role_initial: str, fault: str | None
) -> Iterator[tuple[Edit, int]]:
    yield Edit("D"), state
    if fault not in (BLANK, DUPLICATE):
        expected_role, next_state = _expected_transition(state)
        yield (
            Edit("K") if role_initial == expected_role[0] else Edit("R", expected_role)
        ), next_state
        if state == START and role_initial == "s":
            yield Edit("K"), INSTRUCTED
