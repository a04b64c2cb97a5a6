"""Compile byte-level regular expressions into the transition table of one minimal deterministic automaton (DFA).

Patterns are parsed with Python's regex parser. Thompson's construction combines them into one nondeterministic
automaton (NFA), the subset construction converts it to a DFA, and Moore's algorithm merges equivalent states.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts concatenated for a single scan.
SEPARATOR = 0xFF

# Counted repetitions of overlapping classes cause state explosion. Patterns that exceed this limit must be rewritten.
MAX_STATES = 20_000

_MATCHABLE_BYTES = frozenset(range(SEPARATOR))
_CATEGORIES = {
    "DIGIT": string.digits,
    "SPACE": string.whitespace,
    "WORD": string.ascii_letters + string.digits + "_",
}

# Size of the input chunks (lanes) that a vectorized scan processes in parallel.
_LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """DFA with initial state 0. ``transitions[state, classes[byte]]`` is the next state, and bit n of
    ``accepts[state]`` is set if the state accepts pattern n.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def states_along(self, data: np.ndarray, state: int = 0) -> np.ndarray:
        """Return the state after each byte of ``data``, starting from ``state``.

        All lanes are first scanned speculatively in parallel from state 0. Each is then rescanned from the previous
        lane's actual end state until the two scans converge, which takes a few bytes unless a match spans lanes.
        """
        n_lanes = -(-len(data) // _LANE_BYTES)
        n_classes = self.transitions.shape[1]
        symbols = np.zeros(n_lanes * _LANE_BYTES, np.uint8)
        symbols[: len(data)] = self.classes[data]
        speculative_states = np.empty((_LANE_BYTES, n_lanes), np.uint16)
        lane_states = np.zeros(n_lanes, np.intp)
        flat_transitions = self.transitions.ravel()
        for step, column in enumerate(symbols.reshape(n_lanes, -1).T.copy()):
            speculative_states[step] = lane_states = flat_transitions.take(
                lane_states * n_classes + column
            )
        states = speculative_states.T.ravel()
        states_view = memoryview(states)
        symbols_view = memoryview(symbols)
        transitions_view = memoryview(flat_transitions)
        for start in range(0, len(states), _LANE_BYTES):
            for pos in range(start, start + _LANE_BYTES):
                state = transitions_view[state * n_classes + symbols_view[pos]]
                if states_view[pos] == state:
                    break
                states_view[pos] = state
            state = states_view[start + _LANE_BYTES - 1]
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int | None:
        """Return the end offset of the longest match at ``start``, or None. Requires an anchored automaton."""
        transitions, classes, accepts = map(
            memoryview, (self.transitions, self.classes, self.accepts)
        )
        state = 0
        dead_state = transitions[0, classes[SEPARATOR]]
        end = start if accepts[0] else None
        for pos in range(start, len(data)):
            state = transitions[state, classes[data[pos]]]
            if accepts[state]:
                end = pos + 1
            elif state == dead_state:
                break
        return end


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts when the entire input consumed so far matches ``pattern``."""
    return _minimise_dfa(_nfa_to_dfa(_NFA([pattern], backwards=False)))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text backwards and accepts each pattern at the start positions of its matches.

    Supports up to 64 patterns with literals, classes, groups, alternation, repetition and the ``i`` flag. Matching is
    on UTF-8 bytes, so classes and case folding are ASCII-only. Anchors, lookarounds and backreferences are rejected.
    """
    if len(patterns) > 64:
        raise ValueError("an automaton takes at most 64 patterns")
    nfa = _NFA(patterns, backwards=True)
    nfa.moves[0].append((_MATCHABLE_BYTES | {SEPARATOR}, 0))
    return _minimise_dfa(_nfa_to_dfa(nfa))


class _NFA:
    """NFA starting in state 0, with byte transitions (``moves``), epsilon transitions (``skips``) and accept masks."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        self.accepts: dict[int, int] = {}
        self._backwards = backwards
        for pattern_index, pattern in enumerate(patterns):
            parsed = re._parser.parse(pattern.encode())
            self.accepts[self._after(self._sequence(parsed, 0, parsed.state.flags))] = (
                1 << pattern_index
            )

    def _after(self, *sources: int) -> int:
        """Add and return a state with an epsilon transition from each of ``sources``."""
        self.moves.append([])
        self.skips.append([])
        for source in sources:
            self.skips[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def _sequence(self, nodes: Sequence, state: int, flags: int) -> int:
        for operator, operand in reversed(nodes) if self._backwards else nodes:
            state = self._item(operator.name, operand, state, flags)
        return state

    def _item(self, operator: str, operand, state: int, flags: int) -> int:
        if operator == "SUBPATTERN":
            _, added_flags, removed_flags, nodes = operand
            return self._sequence(nodes, state, (flags | added_flags) & ~removed_flags)
        if operator == "BRANCH":
            return self._after(
                *(self._sequence(nodes, state, flags) for nodes in operand[1])
            )
        if operator == "MAX_REPEAT":
            return self._repetition(*operand, state, flags)
        target = self._after()
        self.moves[state].append((_byte_set(operator, operand, flags), target))
        return target

    def _repetition(
        self, min_count: int, max_count: int, nodes: Sequence, state: int, flags: int
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(nodes, state, flags)
        if max_count == re._parser.MAXREPEAT:
            loop_state = self._after(state)
            self.skips[self._sequence(nodes, loop_state, flags)].append(loop_state)
            return self._after(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self._sequence(nodes, exit_states[-1], flags))
        return self._after(*exit_states)

    def closure(self, states: set[int]) -> frozenset[int]:
        """Expand ``states`` in place to its epsilon closure and return it as a frozenset."""
        stack = list(states)
        while stack:
            new_states = set(self.skips[stack.pop()]) - states
            states |= new_states
            stack += new_states
        return frozenset(states)


def _byte_set(operator: str, operand, flags: int) -> frozenset[int]:
    """Return the set of bytes matched by a single parsed regex node."""
    if operator in ("LITERAL", "RANGE"):
        literals = bytes(
            [operand] if operator == "LITERAL" else range(operand[0], operand[1] + 1)
        )
        return _MATCHABLE_BYTES.intersection(
            literals + literals.swapcase() if flags & re.IGNORECASE else literals
        )
    if operator == "NOT_LITERAL":
        return _MATCHABLE_BYTES - _byte_set("LITERAL", operand, flags)
    if operator == "ANY":
        return _MATCHABLE_BYTES if flags & re.DOTALL else _MATCHABLE_BYTES - {ord("\n")}
    if operator == "CATEGORY":
        members = frozenset(_CATEGORIES[operand.name.rpartition("_")[2]].encode())
        return _MATCHABLE_BYTES - members if "_NOT_" in operand.name else members
    if operator == "IN":
        negated = operand[0][0].name == "NEGATE"
        members = frozenset().union(
            *(
                _byte_set(opcode.name, value, flags)
                for opcode, value in operand[negated:]
            )
        )
        return _MATCHABLE_BYTES - members if negated else members
    raise ValueError(f"a finite automaton cannot match the construct {operator}")


def _nfa_to_dfa(nfa: _NFA) -> Automaton:
    """Convert an NFA to a DFA by subset construction, using one representative byte per equivalence class."""
    byte_sets = [
        _MATCHABLE_BYTES,
        *{members for moves in nfa.moves for members, _ in moves},
    ]
    membership = [[byte in members for members in byte_sets] for byte in range(256)]
    _, representatives, classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    subsets = [nfa.closure({0})]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        moves, row = [move for state in subset for move in nfa.moves[state]], []
        for byte in representatives.tolist():
            next_subset = nfa.closure(
                {target for members, target in moves if byte in members}
            )
            if state_ids.setdefault(next_subset, len(subsets)) == len(subsets):
                subsets.append(next_subset)
            row.append(state_ids[next_subset])
        transitions.append(row)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; use fewer counted repetitions"
            )
    accepts = [sum(nfa.accepts.get(state, 0) for state in subset) for subset in subsets]
    return Automaton(
        classes.astype(np.uint8), np.array(transitions), np.array(accepts, np.uint64)
    )


def _minimise_dfa(dfa: Automaton) -> Automaton:
    """Apply Moore's algorithm: partition states by accept mask, then refine by transitions until stable."""
    blocks = np.unique(dfa.accepts, return_inverse=True)[1]
    n_blocks = 0
    while True:
        signatures = np.column_stack([blocks, blocks[dfa.transitions]])
        _, first_states, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_states) == n_blocks:
            break
        n_blocks = len(first_states)
    representatives = np.sort(first_states)
    new_state_ids = np.argsort(np.argsort(first_states))[blocks]
    return Automaton(
        dfa.classes,
        new_state_ids[dfa.transitions[representatives]],
        dfa.accepts[representatives],
    )
