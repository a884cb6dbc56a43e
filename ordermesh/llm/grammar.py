"""Cheapest repairs of role sequences, computed once per repeated pattern.

A conversation is a string with one symbol per turn. Re-Pair rules name pairs of
neighbouring symbols that recur anywhere in the corpus, so a pattern shared by
many conversations becomes one symbol. Each symbol has a min-plus transfer
matrix: the cheapest edits that lead from one state of the repaired conversation
to another across its turns. A rule's matrix is the product of its two halves,
and the edits themselves stay a rope: the state between the halves says where to
read on. They are spelled out only for the path that a conversation takes.

Among equally cheap edits the alphabetically least win. Their texts need no
comparing: edits of the same turns from one state never begin with each other,
so the order of two joined ropes is that of their left halves or, if these are
the same, of their right ones. A matrix keeps that order as ranks.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

#: States: nothing kept yet, or the role of the last turn kept.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
KEEP, REROLE, DELETE, INSERT = "KRDI"
#: Cost of each edit; a truncated turn that stays costs more.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

#: Symbols: the role's initial, upper-case if the turn is truncated; ``o`` for other roles, ``x`` for turns that have to go.
OTHER, GONE = "o", "x"
TURNS = "suaoSUAO" + GONE
NEVER = 1 << 60
#: Runs of symbols whose matrices a task remembers.
REMEMBERED = 50_000

#: What follows each state: a user turn, but an assistant's after a user's.
_NEXT = (USER, USER, ASSISTANT, USER)
#: Cost of the insertions that end a conversation properly in each state, and how many they are.
_ENDS = tuple((COSTS[INSERT] * n, n) for n in (0, 2, 1, 0))


class Matrix(NamedTuple):
    """By state before and after, row by row: cost, rank among the edits from the same state, state between the halves."""

    costs: tuple[int, ...]
    ranks: tuple[int, ...]
    middles: tuple[int, ...] = ()


def _edits(turn: str, state: int) -> Iterable[tuple[int, int, str]]:
    """(state after, cost, edits) of one turn, with insertions only before it."""
    extra = TRUNCATED * turn.isupper()
    for n in range(4):
        before = n * COSTS[INSERT], INSERT * n
        yield state, before[0] + COSTS[DELETE], before[1] + DELETE
        if turn != GONE:
            yield _NEXT[state], before[0] + COSTS[REROLE] + extra, before[1] + REROLE
            kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
            if kept == _NEXT[state] or (kept == SYSTEM and state == NOTHING):
                yield kept, before[0] + COSTS[KEEP] + extra, before[1] + KEEP
        state = _NEXT[state]


def _one_turn(turn: str) -> tuple[Matrix, dict[tuple[int, int], str]]:
    best = {}
    for i in STATES:
        for j, cost, edits in _edits(turn, i):
            best[i, j] = min(best.get((i, j), (NEVER, "")), (cost, edits))
    texts = {at: edits for at, (_, edits) in best.items()}
    ranks = [sorted(texts.get((i, k), "") for k in STATES).index(texts.get((i, j), "")) for i in STATES for j in STATES]
    return Matrix(tuple(best.get((i, j), (NEVER, ""))[0] for i in STATES for j in STATES), tuple(ranks)), texts


def product(left: Matrix, right: Matrix) -> Matrix:
    """The edits of two neighbouring runs of turns."""
    costs, ranks, middles = [], [], []
    for i in STATES:
        order = []
        for j in STATES:
            cost, _, m = min((min(NEVER, left.costs[4 * i + m] + right.costs[4 * m + j]), left.ranks[4 * i + m], m) for m in STATES)
            costs.append(cost)
            middles.append(m)
            order.append((left.ranks[4 * i + m], right.ranks[4 * m + j], j))
        places = {j: rank for rank, (_, _, j) in enumerate(sorted(order))}
        ranks += [places[j] for j in STATES]
    return Matrix(tuple(costs), tuple(ranks), tuple(middles))


class Grammar:
    """Rules in the order they were made, each a (symbol, pair of symbols)."""

    def __init__(self, rules: Iterable[tuple[str, str]] = ()) -> None:
        self.rules = tuple(rules)
        self.halves = dict(self.rules)
        self.runs: dict[str, Matrix] = {}

    @cached_property
    def _known(self) -> tuple[dict[str, Matrix], dict[tuple[str, int, int], str]]:
        matrices, edits = {}, {}
        for turn in TURNS:
            matrices[turn], texts = _one_turn(turn)
            edits |= {(turn, i, j): text for (i, j), text in texts.items()}
        for symbol, (left, right) in self.rules:
            matrices[symbol] = product(matrices[left], matrices[right])
        return matrices, edits

    def compress(self, turns: str) -> str:
        for symbol, pair in self.rules:
            turns = turns.replace(pair, symbol)
        return turns

    def matrix(self, symbols: str) -> Matrix:
        """Edits of a whole run of symbols, halved until single symbols are left."""
        matrices, _ = self._known
        if symbols in matrices:
            return matrices[symbols]
        if symbols not in self.runs:
            if len(self.runs) > REMEMBERED:
                self.runs.clear()
            half = len(symbols) // 2
            self.runs[symbols] = product(self.matrix(symbols[:half]), self.matrix(symbols[half:]))
        return self.runs[symbols]

    def edits(self, symbols: str, before: int, after: int) -> str:
        """The edits that lead across a run of symbols, read off the ropes."""
        _, known = self._known
        if (symbols, before, after) in known:
            return known[symbols, before, after]
        half = len(symbols) // 2
        left, right = self.halves.get(symbols) or (symbols[:half], symbols[half:])
        middle = self.matrix(symbols).middles[4 * before + after]
        text = self.edits(left, before, middle) + self.edits(right, middle, after)
        if symbols in self.halves:
            known[symbols, before, after] = text
        return text


def path(matrices: list[Matrix]) -> tuple[int, list[int], str]:
    """(cost, state at every boundary, insertions at the end) of the cheapest repair across neighbouring runs."""
    reached = Matrix(tuple(0 if i == j else NEVER for i in STATES for j in STATES), (0,) * 16)
    steps = []
    for m in matrices:
        reached = product(reached, m)
        steps.append(reached.middles)
    cost, _, at = min((reached.costs[j] + _ENDS[j][0], reached.ranks[j], j) for j in (STATES if matrices else (NOTHING,)))
    states = [at]
    for middles in reversed(steps):
        states.append(middles[states[-1]])
    return cost, states[::-1], INSERT * _ENDS[at][1]
