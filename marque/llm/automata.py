"""Compile regular expressions to minimal byte-level DFAs, stored as transition tables.

Patterns use the ``re`` syntax for bytes. Anchors, lookaround, backreferences and lazy quantifiers are not supported.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

DEAD_STATE = 0

_LANE_BYTES = 256


class _GlushkovNFA:
    """A Glushkov NFA, with one state for each character class in the patterns.

    Pattern fragments are represented as ``(nullable, first states, last states)``.
    """

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.accepted = []
        self.follow = []

    def pattern(self, pattern: str) -> tuple:
        parsed = _parser.parse(pattern.encode())
        return self._sequence(parsed, parsed.state.flags)

    def _sequence(self, items: Sequence, flags: int) -> tuple:
        parts = [self._item(item, flags) for item in items]
        return self._chain(reversed(parts) if self.backwards else parts)

    def _chain(self, parts: Iterable[tuple]) -> tuple:
        nullable, first, last = True, set(), set()
        for part_nullable, part_first, part_last in parts:
            self._link(last, part_first)
            first = first | part_first if nullable else first
            last = last | part_last if part_nullable else part_last
            nullable = nullable and part_nullable
        return nullable, first, last

    def _link(self, sources: set, targets: set) -> None:
        for state in sources:
            self.follow[state] |= targets

    def _item(self, item: tuple, flags: int) -> tuple:
        opcode, args = item
        if opcode in (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY):
            byte_pattern = _compiler.compile(
                _parser.SubPattern(_parser.State(), [item]), flags
            )
            self.accepted.append(
                [bool(byte_pattern.match(bytes([byte]))) for byte in range(256)]
            )
            self.follow.append(set())
            return False, {len(self.follow) - 1}, {len(self.follow) - 1}
        if opcode is _parser.SUBPATTERN:
            _, add_flags, del_flags, inner = args
            return self._sequence(inner, (flags | add_flags) & ~del_flags)
        if opcode is _parser.BRANCH:
            nullable, first, last = zip(
                *(self._sequence(branch, flags) for branch in args[1])
            )
            return any(nullable), set().union(*first), set().union(*last)
        if opcode is _parser.MAX_REPEAT:
            n_min, n_max, inner = args
            copies = [
                self._sequence(inner, flags)
                for _ in range(max(n_min, 1) if n_max is _parser.MAXREPEAT else n_max)
            ]
            if n_max is _parser.MAXREPEAT:
                self._link(copies[-1][2], copies[-1][1])
            return self._chain(
                (nullable or i >= n_min, first, last)
                for i, (nullable, first, last) in enumerate(copies)
            )
        raise re.error(f"An automaton cannot express {opcode}.")


@dataclass(frozen=True)
class Automaton:
    """A DFA: ``transitions[state, byte]`` is the next state, and ``accepts[state, pattern]`` flags accepting states."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def longest_match(self, data: memoryview, start: int, end: int) -> int | None:
        """Return the end offset of the first pattern's longest match at ``start``, bounded by ``end``, or None."""
        transitions = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state = self.start
        match_end = start if accepts[self.start, 0] else None
        for pos in range(start, end):
            state = transitions[state, data[pos]]
            if state == DEAD_STATE:
                break
            if accepts[state, 0]:
                match_end = pos + 1
        return match_end

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorized lanes, each run speculatively from the start state. A lane whose actual
        entry state differs is rerun until it converges with the speculative path, usually within a byte or two.
        """
        lanes = np.pad(data, (0, -len(data) % _LANE_BYTES)).reshape(-1, _LANE_BYTES)
        lane_states = np.empty(lanes.T.shape, np.int32)
        flat_transitions = self.transitions.ravel()
        current = np.full(len(lanes), self.start, np.int32)
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states[step] = current = flat_transitions.take(current << 8 | column)
        states = np.ascontiguousarray(lane_states.T).ravel()[: len(data)]

        transitions = memoryview(self.transitions)
        state_view = memoryview(states)
        values = memoryview(lanes.ravel())
        pos = 0
        for lane_start in (
            (np.flatnonzero(current[:-1] != self.start) + 1) * _LANE_BYTES
        ).tolist():
            pos = max(pos, lane_start)
            while (
                pos < len(data)
                and (state := transitions[state_view[pos - 1], values[pos]])
                != state_view[pos]
            ):
                state_view[pos] = state
                pos += 1
        return states


def _determinize(
    nfa: _GlushkovNFA, first: set, unanchored: bool, byte_classes: np.ndarray
) -> tuple[list, np.ndarray]:
    """Run the subset construction. Return the reachable NFA state sets (None for the start) and their transitions."""
    class_states = [frozenset(np.flatnonzero(mask).tolist()) for mask in byte_classes]
    subsets, rows = [frozenset(), None], []
    state_ids = {subset: state_id for state_id, subset in enumerate(subsets)}
    for subset in subsets:
        initial = first if unanchored or subset is None else set()
        reachable = initial.union(*(nfa.follow[state] for state in subset or ()))
        rows.append([])
        for target in (states & reachable for states in class_states):
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            rows[-1].append(state_ids[target])
    return subsets, np.array(rows)


def _find_equivalent_states(transitions: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """Partition states into blocks of equivalent states using Moore's algorithm. A dead state gets block 0."""
    blocks = np.unique(accepts, axis=0, return_inverse=True)[1].ravel()
    while True:
        refined = np.unique(
            np.column_stack([blocks, blocks[transitions]]), axis=0, return_inverse=True
        )[1].ravel()
        if refined.max() == blocks.max():
            return refined
        blocks = refined


def compile_patterns(
    patterns: Sequence[str], backwards: bool = False, barrier: int | None = None
) -> Automaton:
    """Compile all patterns into a single DFA. Matches never contain the ``barrier`` byte.

    By default, matches are anchored at the first byte. With ``backwards``, the DFA reads the text in reverse and
    accepts wherever a match starts, which finds the start offsets of all matches of all patterns in one pass.
    """
    nfa = _GlushkovNFA(backwards)
    fragments = [nfa.pattern(pattern) for pattern in patterns]
    accepted = np.array(nfa.accepted, bool).reshape(-1, 256) & (
        np.arange(256) != barrier
    )
    byte_classes, byte_to_class = np.unique(accepted.T, axis=0, return_inverse=True)
    subsets, table = _determinize(
        nfa, set().union(*(first for _, first, _ in fragments)), backwards, byte_classes
    )
    accepts = np.array(
        [
            [
                nullable if s is None else bool(s & last)
                for nullable, _, last in fragments
            ]
            for s in subsets
        ]
    )

    blocks = _find_equivalent_states(table, accepts)
    representatives = np.unique(blocks, return_index=True)[1]
    transitions = np.ascontiguousarray(
        blocks[table[representatives]][:, byte_to_class.ravel()], np.int32
    )
    return Automaton(
        transitions,
        np.ascontiguousarray(accepts[representatives]),
        int(blocks[subsets.index(None)]),
    )
