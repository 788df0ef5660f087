"""Rules compiled into one minimal deterministic automaton that scans blocks of bytes.

A rule is a prefix followed by the longest run of bytes from a tail set. Prefixes are
written with the small builders below, turned into a nondeterministic automaton, made
deterministic by subset construction for all rules together, and minimised. The result is
a flat transition array: one lookup per byte advances every rule at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Node = tuple


def one_of(chars: str) -> Node:
    return ("set", frozenset(chars.encode()))


def either_case(word: str) -> Node:
    return seq(*(one_of(c.lower() + c.upper()) for c in word))


def seq(*parts: Node) -> Node:
    return ("seq", *parts)


def any_of(*parts: Node) -> Node:
    return ("any", *parts)


def maybe(part: Node) -> Node:
    return ("any", part, ("seq",))


def many(part: Node) -> Node:
    """Any number of repetitions, none included."""
    return ("many", part)


def backwards(node: Node) -> Node:
    """The expression that matches the reversed texts."""
    if node[0] == "set":
        return node
    parts = [backwards(p) for p in node[1:]]
    return (node[0], *(reversed(parts) if node[0] == "seq" else parts))


@dataclass(frozen=True)
class Rule:
    """``prefix`` then the longest run of at least one ``tail`` byte; a match whose tail is
    shorter than ``min_tail`` or whose whole is shorter than ``min_length`` is dropped after
    it has used up its bytes."""

    name: str
    prefix: Node
    tail: str
    min_tail: int = 1
    min_length: int = 1
    #: Tail bytes that the scan wants to see before it reports; at most min_tail.
    trigger: int = 1


class _Nfa:
    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def add(self, node: Node, start: int) -> int:
        """Appends ``node`` after ``start`` and returns its end state."""
        kind = node[0]
        if kind == "set":
            end = self.state()
            self.moves[start].append((node[1], end))
            return end
        if kind == "seq":
            for part in node[1:]:
                start = self.add(part, start)
            return start
        end = self.state()
        if kind == "any":
            for part in node[1:]:
                self.empty[self.add(part, start)].append(end)
        else:
            loop = self.state()
            self.empty[start].append(loop)
            self.empty[self.add(node[1], loop)].append(loop)
            self.empty[loop].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for nxt in self.empty[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``table[state * classes + byte_class]`` is the next state times ``classes``.

    State 0 is the start. ``accepts`` holds a bit per expression for each state; accepting
    states have the highest numbers, from ``first_accept`` on.
    """

    table: np.ndarray
    classes: int
    byte_class: np.ndarray
    accepts: np.ndarray
    first_accept: int
    #: The state (times ``classes``) that nothing leads out of, or -1.
    dead: int


def compile_all(expressions: list[Node], anywhere: bool) -> Automaton:
    """One automaton for all expressions; with ``anywhere`` a match may start at any byte."""
    nfa = _Nfa()
    start = nfa.state()
    ends = {}
    for bit, expression in enumerate(expressions):
        entry = nfa.state()
        nfa.empty[start].append(entry)
        ends[nfa.add(expression, entry)] = 1 << bit
    sets = {chars for moves in nfa.moves for chars, _ in moves}
    kinds: dict[tuple, int] = {}
    byte_class = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    member = [int(np.flatnonzero(byte_class == c)[0]) for c in range(len(kinds))]
    initial = nfa.closure({start})
    subsets, rows = {initial: 0}, []
    queue = [initial]
    for subset in queue:
        row = []
        for byte in member:
            reached = {end for s in subset for chars, end in nfa.moves[s] if byte in chars}
            nxt = nfa.closure(reached | ({start} if anywhere else set()))
            if nxt not in subsets:
                subsets[nxt] = len(subsets)
                queue.append(nxt)
            row.append(subsets[nxt])
        rows.append(row)
    accepts = np.array([sum(ends.get(s, 0) for s in subset) for subset in queue])
    return _minimal(np.array(rows), accepts, byte_class)


def _minimal(rows: np.ndarray, accepts: np.ndarray, byte_class: np.ndarray) -> Automaton:
    """Merges states that no continuation tells apart, by refining a partition of the states."""
    part = np.unique(accepts, return_inverse=True)[1]
    while True:
        keys = np.column_stack([part, part[rows]])
        finer = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
        if finer.max() == part.max():
            break
        part = finer
    _, example = np.unique(part, return_index=True)
    order = sorted(range(len(example)), key=lambda p: (accepts[example[p]] != 0, p != part[0]))
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.arange(len(order))
    states = example[order]
    classes = rows.shape[1]
    table = number[part[rows[states]]] * classes
    found = accepts[states]
    stuck = np.flatnonzero((table == np.arange(len(table))[:, None] * classes).all(axis=1) & (found == 0))
    dead = int(stuck[0]) * classes if len(stuck) else -1
    return Automaton(table.ravel(), classes, byte_class, found, int((found == 0).sum()), dead)


#: Bytes that one lane works through; lanes advance together.
LANE = 512


def scan(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, accept bits) of every byte of every text after which some rule accepts.

    The bytes are dealt to lanes that all take one byte per step, each from the start state.
    A lane whose predecessor ended in another state is then read again from that state, up to
    the byte where both readings agree, which is exact for matches of any length.
    """
    n, texts = len(data), len(offsets) - 1
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # A separator after each text sends every rule back to the start.
    table = np.column_stack([automaton.table.reshape(-1, automaton.classes), np.zeros(len(automaton.accepts), dtype=np.int64)])
    width = automaton.classes + 1
    table = (table // automaton.classes * width).ravel()
    lanes = -(-(n + texts) // LANE)
    kinds = np.full(lanes * LANE, automaton.classes, dtype=np.uint8)
    place = np.arange(n) + np.repeat(np.arange(texts), np.diff(offsets))
    kinds[place] = automaton.byte_class.astype(np.uint8)[data]
    kinds = np.ascontiguousarray(kinds.reshape(lanes, LANE).T)
    states = np.empty((LANE, lanes), dtype=np.int32)
    state = np.zeros(lanes, dtype=np.int64)
    for i in range(LANE):
        state = table[state + kinds[i]]
        states[i] = state
    entered = np.zeros(lanes, dtype=np.int64)
    while True:
        due = np.concatenate([[0], states[-1, :-1]])
        redo = np.flatnonzero(due != entered)
        if not len(redo):
            break
        state = entered[redo] = due[redo]
        for i in range(LANE):
            state = table[state + kinds[i, redo]]
            differs = states[i, redo] != state
            redo, state = redo[differs], state[differs]
            if not len(redo):
                break
            states[i, redo] = state
    steps, lane = np.nonzero(states >= automaton.first_accept * width)
    at = lane * LANE + steps
    order = np.argsort(at)
    bits = automaton.accepts[states[steps, lane] // width][order]
    at = at[order]
    ends = offsets[1:] + np.arange(texts)  # where each text's separator stands
    return at - np.searchsorted(ends, at), bits
