"""Context-tree weighting of bytes, for trees that no single task could hold.

Every byte is eight binary choices. Each choice has a tree of contexts, the
bytes before it, and every context holds a Krichevsky-Trofimov estimate of the
choice. A node's probability of what was seen there is half its own estimate's
and half that of its children together, so the trained tree mixes all depths
with weights that the text itself has settled. Where a context never occurred in
training, the deepest one that did speaks for it.

Every context that occurs has its node, so the tree grows with the text. It is
cut below the first ``TOP`` bytes: each part can be weighed wherever its grams
(a context and the byte after it) are brought together. ``top_of_tree`` weighs
what lies above, as if the tree ended at the cut.

A gram is a number: the byte just before comes first, the farthest last, then
the byte after the context. Sorted grams are the tree from left to right.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

DEPTH = 6
TOP = 2

#: Lower-cases A to Z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLOCK = 1 << 18
_NEXT = 255


def grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, gram) of every byte and end of text, a block at a time. Zero bytes come before a text, and one is its end."""
    raw, starts, sizes = _LOWER[data].tobytes(), (offsets - offsets[0]).tolist(), np.diff(offsets)
    stream = np.frombuffer((b"\0" * DEPTH).join([b"", *(raw[a:b] for a, b in zip(starts, starts[1:])), b""]), np.uint8)
    edges = np.append(0, np.cumsum(np.stack((sizes + 1, np.full(len(sizes), DEPTH - 1)), 1)))  # a text with its end, then a gap
    for begin in range(0, int(edges[-1]), _BLOCK):
        near = stream[begin : begin + _BLOCK + DEPTH].astype(np.int64)
        size = len(near) - DEPTH
        gram = near[DEPTH:]
        for back in range(1, DEPTH + 1):
            gram = gram | near[DEPTH - back : DEPTH - back + size] << 8 * (DEPTH + 1 - back)
        piece = np.repeat(np.arange(2 * len(sizes)), np.diff(np.clip(edges, begin, begin + size)))
        inside = piece & 1 == 0
        yield piece[inside] >> 1, gram[inside]


def distinct_grams(data: np.ndarray, offsets: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of some texts in order, and how often each occurs in those to learn from."""
    keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, gram in grams(data, offsets):
        gram = np.sort(gram << 1 | learnt[text])
        heads = np.flatnonzero(np.diff(gram, prepend=-1))
        keys.append(gram[heads] >> 1)
        times.append(np.diff(heads, append=len(gram)) * (gram[heads] & 1))
        if sum(map(len, keys[1:])) > len(keys[0]) // 2 + 2 * _BLOCK:  # what texts have in common is held once
            keys, times = ([x] for x in added(np.concatenate(keys), np.concatenate(times)))
    return added(np.concatenate(keys), np.concatenate(times))


def shortened(keys: np.ndarray) -> np.ndarray:
    """Grams of ``TOP`` bytes from whole ones."""
    return keys >> 8 * (DEPTH + 1 - TOP) << 8 | keys & _NEXT


def added(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's times."""
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[heads], np.add.reduceat(times[order], heads).astype(np.int64) if len(heads) else np.zeros(0, np.int64)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, shifted by five so that small arguments are exact enough too."""
    z = x + 5
    series = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + (1 / 12 - 1 / 360 / (z * z)) / z
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))


_HALVES, _WHOLES = (_log_gamma(np.arange(1 << 12) + x) for x in (0.5, 1.0))


def _log_factorial(n: np.ndarray, more: float) -> np.ndarray:
    """Log gamma of ``n + more``, looked up where ``n`` is small."""
    out = (_HALVES if more == 0.5 else _WHOLES)[np.minimum(n, (1 << 12) - 1).astype(np.int64)]
    large = np.flatnonzero(n >= 1 << 12)
    out[large] = _log_gamma(n[large] + more)
    return out


class _Part:
    """The nodes of depths ``first`` to ``last`` over sorted grams of the greatest of these depths."""

    def __init__(self, keys: np.ndarray, times: np.ndarray, first: int, last: int):
        self.first, self.last = first, last
        self.tables = {last: (keys, times.astype(np.float64), None)}
        for depth in range(last - 1, first - 1, -1):
            below, times, _ = self.tables[depth + 1]
            keys, up = np.unique(below >> 16 << 8 | below & _NEXT, return_inverse=True)
            self.tables[depth] = keys, np.bincount(up, times, len(keys)), up  # ``up`` leads from the depth below to this one

    def mixed(self, bit: int, above, until: int) -> np.ndarray:
        """For the choice of ``bit``, by node of depth ``until``: (sum of the weighed estimates, weight left, deepest estimate).

        ``above`` gives the same for the parents of the first depth's nodes, from the grams that these begin with.
        """
        nodes, log, heads = {}, None, None
        for depth in range(self.last, self.first - 1, -1):
            keys, times, up = self.tables[depth]
            begins = np.diff(keys >> 8 - bit, prepend=-1) != 0
            below, heads = heads, np.flatnonzero(begins)
            total, ones = np.add.reduceat(times, heads), np.add.reduceat(times * (keys >> 7 - bit & 1), heads)
            own = _log_factorial(ones, 0.5) + _log_factorial(total - ones, 0.5) - math.log(math.pi) - _log_factorial(total, 1.0)
            share = np.zeros(len(heads))
            if depth < self.last:
                parent = (np.cumsum(begins) - 1)[up[below]]
                nodes[depth + 1][0] = parent
                log = np.logaddexp(own, np.bincount(parent, log, len(heads))) - math.log(2)
                share = np.exp(own - math.log(2) - log)
            else:
                log = own
            nodes[depth] = [None, total > 0, share, (ones + 0.5) / (total + 1)]
        state = above(self.tables[self.first][0][heads])
        for depth in range(self.first, until + 1):
            parent, seen, share, chance = nodes[depth]
            done, left, deepest = state if parent is None else state[:, parent]
            share = np.where(seen, share, 0)
            state = np.stack((done + left * share * chance, left * (1 - share), np.where(seen, chance, deepest)))
        return state


def top_of_tree(keys: np.ndarray, times: np.ndarray) -> list[np.ndarray]:
    """What the contexts of less than ``TOP`` bytes say, by choice, from the added-up grams of ``TOP`` bytes."""
    every = np.arange(1 << 8 * TOP)  # all contexts get a place, also those that never occurred
    keys, times = added(np.concatenate((keys, every >> 8 << 16 | every & _NEXT)), np.concatenate((times, np.zeros(len(every)))))
    part = _Part(keys, times, 0, TOP)
    return [part.mixed(bit, lambda heads: np.repeat([[0.0], [1.0], [0.5]], len(heads), 1), TOP - 1) for bit in range(8)]


def gram_costs(keys: np.ndarray, times: np.ndarray, top: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each gram's last byte after its context; the grams are sorted and fill whole parts of the tree."""
    part, cost = _Part(keys, times, TOP, DEPTH), np.zeros(len(keys))
    for bit in range(8):
        done, left, deepest = part.mixed(bit, lambda heads: top[bit][:, heads >> 16 << bit | (heads & _NEXT) >> 8 - bit], DEPTH)
        node = np.cumsum(np.diff(keys >> 8 - bit, prepend=-1) != 0) - 1
        one = (done + left * deepest)[node]
        cost += np.log10(np.where(keys >> 7 - bit & 1, one, 1 - one))
    return cost
