"""Minimum-cost edits that make a conversation valid.

A valid conversation is either empty or an optional system turn followed by complete user/assistant exchanges.

The search only needs an outline, which encodes each turn as one symbol: ``s``, ``u`` or ``a`` for its role and ``o``
for any other role, uppercase if the turn is truncated, and ``-`` for a turn that must be deleted. ``$`` marks the end
of the conversation. An audit is the edit script, with one letter per edit in order: Keep, Rerole, Delete or Insert.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from fitloom.llm.conversations.prefixes import Transition, Path, find_min_cost_paths

SPEAKERS = "sua"
OTHER = "o"
UNUSABLE = "-"
END = "$"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)
# Maps each state to the expected role and the next state.
NEXT_TURN = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
# A third consecutive insertion would only return to the state reached after the first.
MAX_INSERTIONS = 2


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is a penalty for each truncated turn not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )


class Repair(NamedTuple):
    """Result of repairing an outline.

    ``picks`` holds each output turn's original index (``None`` if inserted) and new role (``None`` if unchanged).
    """

    cost: int
    audit: str
    picks: list[tuple[int | None, str | None]]


class OutlineEditor:
    """Repairs outlines at minimum cost. Ties go to the lexicographically smallest edit script."""

    def __init__(self, costs: EditCosts):
        role_symbols = SPEAKERS + OTHER
        self._moves = {
            symbol: _best_transitions(symbol, costs)
            for symbol in role_symbols + role_symbols.upper() + UNUSABLE + END
        }

    def repair(
        self, outline: str, source: int = START, target: int = FINISHED
    ) -> Repair:
        """Return the minimum-cost repair of an outline, or of a segment of one between two given states."""
        path = self._paths(outline, source)[target]
        edit_script = bytes(path.script.letters()).decode()
        output_turns = []
        turn_index = 0
        state = source
        for edit in edit_script:
            if edit != "D":
                role, state = NEXT_TURN[state]
                if edit == "K" and outline[turn_index].lower() == "s":
                    state = AFTER_SYSTEM
                output_turns.append(
                    (None if edit == "I" else turn_index, None if edit == "K" else role)
                )
            turn_index += edit != "I"
        return Repair(path.cost, edit_script, output_turns)

    def crossings(self, outline: str) -> list[tuple[int, int, int]]:
        """Return ``(source, target, cost)`` of a segment's best path for each state pair, sorted by edit script."""
        paths = [
            (source, *entry)
            for source in NEXT_TURN
            for entry in self._paths(outline, source).items()
        ]
        return [
            (source, target, path.cost)
            for source, target, path in sorted(paths, key=lambda entry: entry[2].script)
        ]

    def _paths(self, outline: str, source: int) -> dict[int, Path]:
        return find_min_cost_paths(source, map(self._moves.get, outline))


def best_route(
    parts: Sequence[Sequence[tuple[int, int, int]]],
) -> list[tuple[int, int]]:
    """Return each segment's optimal source and target state, given its :meth:`OutlineEditor.crossings`."""
    steps = (
        [Transition(*candidate, [rank]) for rank, candidate in enumerate(candidates)]
        for candidates in parts
    )
    ranks = find_min_cost_paths(START, steps)[FINISHED].script.letters()
    return [candidates[rank][:2] for candidates, rank in zip(parts, ranks)]


def _best_transitions(symbol: str, costs: EditCosts) -> list[Transition]:
    """Return the cheapest transition for each state pair that inserts zero or more turns, then consumes ``symbol``."""
    transitions = []
    for source in NEXT_TURN:
        state = source
        for n_inserts in range(MAX_INSERTIONS + 1):
            for target, cost, edit in _candidate_edits(symbol, state, costs):
                transitions.append(
                    Transition(
                        source,
                        target,
                        n_inserts * costs.insert + cost,
                        n_inserts * b"I" + edit,
                    )
                )
            state = NEXT_TURN[state][1]
    return list(
        {
            transition[:2]: transition
            for transition in sorted(transitions, reverse=True)
        }.values()
    )


def _candidate_edits(
    symbol: str, state: int, costs: EditCosts
) -> Iterator[tuple[int, int, bytes]]:
    if symbol == END:
        if state in (START, AFTER_ASSISTANT):
            yield FINISHED, 0, b""
        return
    yield state, costs.delete, b"D"
    if symbol != UNUSABLE:
        (role, next_state), truncation_penalty = (
            NEXT_TURN[state],
            costs.truncated * symbol.isupper(),
        )
        yield next_state, costs.rerole + truncation_penalty, b"R"
        if symbol.lower() == role[0]:
            yield next_state, truncation_penalty, b"K"
        elif symbol.lower() == "s" and state == START:
            yield AFTER_SYSTEM, truncation_penalty, b"K"
