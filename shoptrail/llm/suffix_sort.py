"""Suffix sorting by induction, with queues that move to disk.

The order of a few sampled suffixes (those that start a rise after a fall)
induces the order of all others in two sweeps over the first bytes.  The sampled
suffixes are themselves sorted by inducing the order of the stretches between
them, naming the stretches and sorting the shorter string of names.  Suffixes
wait in one first-in, first-out queue for each first byte, which together form a
priority queue; whole blocks of suffixes enter and leave at a time, and a queue
beyond its share of memory writes its blocks to an unnamed temporary file of the
task, which is gone when the task ends.
"""

from __future__ import annotations

import tempfile

import numpy as np

QUEUE_ITEMS_IN_MEMORY = 4 << 20


class BlockQueues:
    """A queue of positions for each symbol; blocks beyond the memory limit wait on disk."""

    def __init__(self, symbols: int, limit: int = QUEUE_ITEMS_IN_MEMORY):
        self.blocks: list[list] = [[] for _ in range(symbols)]
        self.limit, self.held, self.file = limit, 0, None

    def push(self, symbol: int, block: np.ndarray) -> None:
        if self.held + len(block) > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            at = self.file.seek(0, 2)
            self.file.write(np.ascontiguousarray(block))
            self.blocks[symbol].append((at, len(block), block.dtype))
        else:
            self.held += len(block)
            self.blocks[symbol].append(block)

    def take(self, symbol: int) -> np.ndarray:
        """All positions that wait for ``symbol``, in the order in which they came."""
        taken = []
        for block in self.blocks[symbol]:
            if isinstance(block, tuple):
                self.file.seek(block[0])
                taken.append(np.frombuffer(self.file.read(block[1] * block[2].itemsize), block[2]))
            else:
                self.held -= len(block)
                taken.append(block)
        self.blocks[symbol] = []
        return np.concatenate(taken) if taken else np.zeros(0, np.int64)


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last suffix (a unique least symbol) counts as smaller."""
    n = len(text)
    differs = np.flatnonzero(text[1:] != text[:-1])
    following = np.searchsorted(differs, np.arange(n - 1))
    rises = np.ones(n, bool)
    at = differs[np.minimum(following, len(differs) - 1)] if len(differs) else np.zeros(n - 1, np.int64)
    rises[:-1] = text[at] < text[at + 1]
    return rises


def _sweep(text: np.ndarray, member: np.ndarray, seeds: list[np.ndarray], symbols: range, limit: int) -> list[list[np.ndarray]]:
    """Suffixes of one kind (``member``) by symbol, induced from seeds and from each other in sweep order."""
    queues = BlockQueues(len(symbols), limit)
    sorted_blocks: list[list[np.ndarray]] = [[] for _ in symbols]

    def induce(block: np.ndarray) -> None:
        before = block[block > 0] - 1
        before = before[member[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else []:
            queues.push(int(text[part[0]]), part)

    for symbol in symbols:
        while len(block := queues.take(symbol)):
            sorted_blocks[symbol].append(block)
            induce(block)
        induce(seeds[symbol])
    return sorted_blocks


def induce_order(text: np.ndarray, rises: np.ndarray, samples: np.ndarray, symbols: int, limit: int) -> np.ndarray:
    """All suffixes in order, given the samples in order."""

    def by_symbol(positions: np.ndarray) -> list[np.ndarray]:
        order = positions[np.argsort(text[positions], kind="stable")]
        return np.split(order, np.searchsorted(text[order], np.arange(1, symbols)))

    falling = _sweep(text, ~rises, by_symbol(samples), range(symbols), limit)
    falling = [np.concatenate([*blocks, np.zeros(0, np.int64)]).astype(np.int64) for blocks in falling]
    climbing = _sweep(text, rises, [x[::-1] for x in falling], range(symbols - 1, -1, -1), limit)
    last = np.array([len(text) - 1])
    parts = [last]
    for symbol in range(symbols):
        parts += [falling[symbol], np.concatenate([*climbing[symbol], np.zeros(0, np.int64)]).astype(np.int64)[::-1]]
    return np.concatenate(parts)


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Suffixes of a short string of names in order, by doubling the compared length."""
    rank, width, n = names.astype(np.int64), 1, len(names)
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 2) + later
        order = np.argsort(key)
        key = key[order]
        new = np.zeros(n, np.int64)
        new[1:] = np.cumsum(key[1:] != key[:-1])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


def sort_suffixes(text: np.ndarray, symbols: int, limit: int = QUEUE_ITEMS_IN_MEMORY) -> np.ndarray:
    """Start positions of all suffixes in order; the last symbol of ``text`` must be 0 and occur nowhere else."""
    rises = rising(text)
    samples = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    if len(samples) < 2:
        return induce_order(text, rises, samples, symbols, limit)
    chosen = np.zeros(len(text), bool)
    chosen[samples] = True
    stretches = induce_order(text, rises, samples, symbols, limit)
    stretches = stretches[chosen[stretches]]
    ends = np.append(samples[1:], len(text) - 1)[np.searchsorted(samples, stretches)] + 1
    sizes = ends - stretches
    same = np.zeros(len(stretches), bool)
    open_pairs = np.flatnonzero(sizes[1:] == sizes[:-1]) + 1
    for k in range(int(sizes.max())):
        done = open_pairs[sizes[open_pairs] <= k]
        same[done] = True
        open_pairs = open_pairs[sizes[open_pairs] > k]
        open_pairs = open_pairs[text[stretches[open_pairs] + k] == text[stretches[open_pairs - 1] + k]]
        if not len(open_pairs):
            break
    same[open_pairs] = True
    names = np.zeros(len(text), np.int64)
    names[stretches] = np.cumsum(~same)
    return induce_order(text, rises, samples[_sort_names(names[samples])], symbols, limit)
