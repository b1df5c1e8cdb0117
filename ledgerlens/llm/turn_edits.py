"""The cheapest edits that make a conversation's turns alternate.

A repaired conversation is empty, or a system turn at most and then pairs of
user and assistant turns. Each turn is one layer of a lattice whose nodes say
what the repaired conversation ends with so far; an edit is an arc to the next
layer at a whole-number cost. The shortest way through is found by auction: a
path grows from the start along the arcs that its end's price pays for, and
where none does, the price rises and the path draws back. At the end the prices
are dual to the costs, so every cheapest way consists of tight arcs, whose cost
is the difference of their ends' prices. The first of them in alphabetical
order is traced.

Long conversations are solved in stretches. A solved stretch is one layer of a
shorter lattice, with the cheapest edits between its ends as arcs.
"""

from __future__ import annotations

from functools import lru_cache

#: How a turn's role starts, and its first fault. A turn's kind is a letter for each combination.
ROLES = ("s", "u", "a", "other")
FAULTS = ("", "blank", "duplicate", "truncated")
KINDS = "ABCDEFGHIJKLMNOP"

_RETITLE, _DELETE, _INSERT, _CUT_SHORT = 3, 4, 3, 3

#: What the repaired conversation ends with.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_THEN = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}

#: Layers that are solved at once.
_STRETCH = 8

_UNREACHABLE = float("inf")

Arc = tuple[str, int, int]  # edits, cost, node of the next layer
Layer = list[list[Arc]]  # the arcs of each node, in order of their edits

#: After the last turn: add what the last pair lacks.
_END: Layer = [[("", 0, 0)], [("II", 2 * _INSERT, 0)], [("I", _INSERT, 0)], [("", 0, 0)]]


@lru_cache(maxsize=None)
def _edits(kind: str) -> Layer:
    """What can be done with a turn of ``kind``: keep, retitle or delete it, maybe after an insertion.

    A second insertion would only undo the first, and one before a deletion can as well follow it.
    """
    role, fault = ROLES[KINDS.index(kind) // len(FAULTS)], FAULTS[KINDS.index(kind) % len(FAULTS)]
    extra = _CUT_SHORT if fault == "truncated" else 0
    layer = []
    for node in range(4):
        arcs = [("D", _DELETE, node)]
        for added, cost, before in ([("", 0, node), ("I", _INSERT, _THEN[node])] if fault in ("", "truncated") else []):
            after = _THEN[before]
            if role == "s" and before == _NOTHING:
                arcs.append((added + "K", cost + extra, _SYSTEM))
            elif role == {_USER: "u", _ASSISTANT: "a"}[after]:
                arcs.append((added + "K", cost + extra, after))
            arcs.append((added + "R", cost + extra + _RETITLE, after))
        layer.append(sorted(arcs))
    return layer


def _settle(layers: list[Layer], start: int, prices: list[list[float]]) -> bool:
    """Raise ``prices`` until a path from ``start`` gets through; false if none can."""
    path = [start]
    while len(path) <= len(layers):
        depth, node = len(path) - 1, path[-1]
        after = prices[depth + 1]
        pays, ahead = _UNREACHABLE, 0
        for _, cost, to in layers[depth][node]:
            if cost + after[to] < pays:
                pays, ahead = cost + after[to], to
        if prices[depth][node] < pays:
            prices[depth][node] = pays
            if depth:
                path.pop()
        elif pays == _UNREACHABLE:
            return False
        else:
            path.append(ahead)
    return True


def _trace(layers: list[Layer], start: int, prices: list[list[float]]) -> str:
    """The alphabetically first way from ``start`` along tight arcs.

    Such an arc can lead to a node from which none goes on; the next is tried then.
    """
    way, dead = [(start, "")], set()
    while len(way) <= len(layers):
        depth, node = len(way) - 1, way[-1][0]
        for edits, cost, to in layers[depth][node]:
            if (depth + 1, to) not in dead and prices[depth][node] == cost + prices[depth + 1][to]:
                way.append((to, edits))
                break
        else:
            dead.add((depth, node))
            way.pop()
    return "".join(edits for _, edits in way)


def cheapest_edits(layers: list[Layer], starts: range, end: int) -> list[tuple[str, int] | None]:
    """Edits and cost of the shortest way from each of ``starts``, nodes of the first layer, to ``end`` behind the last.

    Of equally cheap ways, the one whose edits come first in alphabetical order.
    None where ``end`` cannot be reached. Prices serve all starts: they stay
    valid whichever path raised them.
    """
    prices = [[0.0] * 4 for _ in layers] + [[0.0 if node == end else _UNREACHABLE for node in range(4)]]
    return [(_trace(layers, start, prices), int(prices[0][start])) if _settle(layers, start, prices) else None for start in starts]


def _as_layer(layers: list[Layer]) -> Layer:
    ways = [cheapest_edits(layers, range(4), end) for end in range(4)]
    return [sorted((*ways[end][start], end) for end in range(4) if ways[end][start]) for start in range(4)]


@lru_cache(maxsize=50_000)
def _stretch(kinds: str) -> Layer:
    return _as_layer([_edits(kind) for kind in kinds])


@lru_cache(maxsize=200_000)
def _short_repair(kinds: str) -> tuple[str, int]:
    return cheapest_edits([*map(_edits, kinds), _END], range(1), 0)[0]


def repair(kinds: str) -> tuple[str, int]:
    """Edits and total cost for a conversation, given the kind of each of its turns.

    Edits are ``K`` keep, ``R`` retitle to user or assistant, ``D`` delete and
    ``I`` insert an empty turn, in order.
    """
    if len(kinds) <= _STRETCH:
        return _short_repair(kinds)
    layers = [_stretch(kinds[at : at + _STRETCH]) for at in range(0, len(kinds), _STRETCH)]
    while len(layers) > _STRETCH:
        layers = [_as_layer(layers[at : at + _STRETCH]) for at in range(0, len(layers), _STRETCH)]
    return cheapest_edits([*layers, _END], range(1), 0)[0]
