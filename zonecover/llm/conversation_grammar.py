"""State machine for valid conversations, and the edit operations that repair invalid ones.

A valid conversation is empty, or an optional system message followed by user/assistant message
pairs. Roles are encoded by their first letter. There are four states, and each row is a transition.
"""

from collections.abc import Iterator
from typing import NamedTuple

from zonecover.llm.hirschberg import Transition, Step

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"

# Each row is encoded as one symbol: its role's initial, in upper case if its text is truncated.
INITIALS, OTHER_ROLE, UNUSABLE = "sua", "o", "x"
# End-of-input symbol. Its step completes the conversation and returns to ``START``.
END = "$"

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_MISSING_AT_END = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


class Costs(NamedTuple):
    """The cost of each edit, which must be positive, and the penalty for keeping a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit(NamedTuple):
    """An edit's operation code, its cost, and the role it assigns to a row, if any."""

    edit: str
    cost: int
    given_role: str | None


def build_steps_by_symbol(costs: Costs) -> dict[str, Step]:
    """Build the transitions for each symbol. Labels list any insertions, then the row's own edit."""
    if min(costs.rerole, costs.delete, costs.insert) <= 0 or costs.truncated < 0:
        raise ValueError(f"Every edit must cost something: {costs}")

    def build_transition(
        symbol: str, source: int, target: int, label: str
    ) -> Transition:
        cost = sum(edit.cost for edit in decode_edits(symbol, source, label, costs))
        return Transition(source, target, cost, label)

    def iter_transitions(symbol: str) -> Iterator[Transition]:
        # Two consecutive insertions lead back to the same choices at a higher cost.
        for source in STATES:
            for prefix, state in [
                ("", source),
                (INSERT, _state_after_expected_role(source)),
            ]:
                yield build_transition(symbol, source, state, prefix + DELETE)
                if symbol != UNUSABLE:
                    yield build_transition(
                        symbol,
                        source,
                        _state_after_expected_role(state),
                        prefix + REROLE,
                    )
                if (state, symbol.lower()) in _TRANSITIONS:
                    yield build_transition(
                        symbol,
                        source,
                        _TRANSITIONS[state, symbol.lower()],
                        prefix + KEEP,
                    )

    def get_min_cost_transitions(symbol: str) -> Step:
        return list(
            {
                edge[:2]: edge
                for edge in sorted(iter_transitions(symbol), reverse=True)
            }.values()
        )

    roles = INITIALS + OTHER_ROLE
    end_step = [
        build_transition(END, state, START, INSERT * n)
        for state, n in _MISSING_AT_END.items()
    ]
    return {
        symbol: get_min_cost_transitions(symbol)
        for symbol in roles + roles.upper() + UNUSABLE
    } | {END: end_step}


def decode_edits(symbol: str, state: int, label: str, costs: Costs) -> Iterator[Edit]:
    """Yield the edits encoded in the label of a transition from ``state``."""
    truncation_penalty = costs.truncated if symbol.isupper() else 0
    edit_costs = {
        DELETE: costs.delete,
        INSERT: costs.insert,
        KEEP: truncation_penalty,
        REROLE: costs.rerole + truncation_penalty,
    }
    for op in label:
        yield Edit(
            op, edit_costs[op], _expected_role(state) if op in INSERT + REROLE else None
        )
        state = _state_after_expected_role(state)


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _state_after_expected_role(state: int) -> int:
    return _TRANSITIONS[state, _expected_role(state)[0]]
