"""A state machine of valid chat role transitions, and minimum-cost repair of role sequences that violate it.

The state is the role of the previous turn. Each turn is a matrix of state-to-state transition costs, and a sequence
of turns is the min-plus product of those matrices, so long sequences can be solved in chunks.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

STATES = ("start", "user", "assistant", "system", "tool")
START, USER, ASSISTANT, SYSTEM, TOOL = range(len(STATES))
# No turn transitions to START, so its index can be reused for an unknown role.
UNKNOWN = START

# Valid next roles for each state. A conversation must end with an assistant turn.
_ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}

# Aliases used for each role in chat logs.
ROLE_NAMES = {
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "ai", "bot", "gpt", "model"),
    SYSTEM: ("system", "developer"),
    TOOL: ("tool", "function"),
}


class RepairCosts(NamedTuple):
    """Costs to `merge` a turn into the previous one, `insert` an empty turn, `relabel` a turn or `guess` its role."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5
    guess: int = 1


class RepairStep(NamedTuple):
    """The repair for one turn: `merged` into the previous turn, or preceded by empty turns of the `inserted` roles."""

    merged: bool
    inserted: tuple[int, ...]
    cost: float


def _shortest_role_path(from_state: int, to_state: int) -> tuple[int, ...] | None:
    """Return the shortest sequence of roles needed between two states, or None if `to_state` is unreachable."""
    paths = [(from_state,)]
    for path in paths:
        if to_state in _ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, role) for role in _ALLOWED_TRANSITIONS[path[-1]] if role not in path
        ]
    return None


def step(from_state: int, to_state: int, costs: RepairCosts) -> RepairStep:
    """Return the minimum-cost repair for a transition from `from_state` to `to_state`, preferring a merge on ties."""
    candidates = (
        [RepairStep(True, (), costs.merge)] if from_state == to_state != START else []
    )
    if (inserted := _shortest_role_path(from_state, to_state)) is not None:
        candidates.append(RepairStep(False, inserted, costs.insert * len(inserted)))
    return min(
        candidates,
        key=lambda candidate: candidate.cost,
        default=RepairStep(False, (), np.inf),
    )


def closing_roles(last_state: int) -> tuple[int, ...]:
    """Return the roles of the empty turns needed to complete a conversation that stops in `last_state`."""
    return (
        ()
        if last_state == ASSISTANT
        else (*_shortest_role_path(last_state, ASSISTANT), ASSISTANT)
    )


def turn_matrices(costs: RepairCosts) -> np.ndarray:
    """Return turn costs indexed by [role, from_state, to_state]. Turns are never relabelled as system or tool."""
    states = range(len(STATES))
    label_costs = np.full((len(STATES), len(STATES)), np.inf)
    label_costs[:, [USER, ASSISTANT]] = costs.relabel
    label_costs[UNKNOWN, [USER, ASSISTANT]] = costs.guess
    np.fill_diagonal(label_costs, 0)
    step_costs = np.array(
        [
            [step(from_state, to_state, costs).cost for to_state in states]
            for from_state in states
        ]
    )
    return label_costs[:, None, :] + step_costs


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost between every pair of states across all `matrices`."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def cheapest_path(
    matrices: Sequence[np.ndarray],
    start_state: int,
    end_state: int | None,
    costs: RepairCosts,
) -> list[int]:
    """Return the minimum-cost (Viterbi) path through `matrices`, including `start_state` and `end_state`.

    If `end_state` is None, the conversation ends here and the cost of its closing turns is included. Ties are broken
    by the order of `STATES`.
    """
    best_costs = np.where(np.arange(len(STATES)) == start_state, 0, np.inf)
    backpointers = []
    for matrix in matrices:
        path_costs = best_costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0))
        best_costs = path_costs.min(axis=0)
    if end_state is None:
        end_state = int(
            np.argmin(
                best_costs
                + [
                    costs.insert * len(closing_roles(state))
                    for state in range(len(STATES))
                ]
            )
        )
    path = [end_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]
