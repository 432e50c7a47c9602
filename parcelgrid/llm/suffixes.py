"""Sort the suffixes of a text shard by induction, with queues on disk.

Suffixes that are smaller than both neighbours are sorted first, by their leading bytes.
They fix the order of all others: scanning the suffixes in order, each hands the suffix one
byte before it to the queue of its first byte. A queue entry carries the position and the
number of bytes shared with the entry before it. Queues beyond a limit go to temporary files.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Queue entries that a shard holds in memory.
IN_MEMORY = 4_000_000


class Queues:
    """First-in, first-out queues of (position, shared bytes), one for each first byte.

    Suffixes arrive in sorted order, so each queue gives them back by priority.
    """

    def __init__(self, in_memory: int):
        self.waiting = [[] for _ in range(256)]
        self.files = [None] * 256
        self.held, self.in_memory = 0, in_memory

    def put(self, byte: int, positions: np.ndarray, shared: np.ndarray) -> None:
        self.waiting[byte].append(np.column_stack([positions, shared]))
        self.held += len(positions)
        if self.held > self.in_memory:
            for i, own in enumerate(self.waiting):
                if own:
                    self.files[i] = self.files[i] or tempfile.TemporaryFile()
                    self.files[i].write(np.concatenate(own).tobytes())
                    self.waiting[i] = []
            self.held = 0

    def take(self, byte: int) -> tuple[np.ndarray, np.ndarray]:
        """All entries of a queue, which is empty afterwards."""
        parts = []
        if self.files[byte]:
            self.files[byte].seek(0)
            parts.append(np.frombuffer(self.files[byte].read(), np.int64).reshape(-1, 2))
            self.files[byte].close()
            self.files[byte] = None
        parts += self.waiting[byte]
        self.held -= sum(map(len, self.waiting[byte]))
        self.waiting[byte] = []
        found = np.concatenate(parts) if parts else np.zeros((0, 2), np.int64)
        return found[:, 0], found[:, 1]


class _Scan:
    """Hands preceding suffixes on while suffixes are read in order."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, queues: Queues):
        self.text, self.wanted, self.queues = text, wanted, queues
        #: Fewest bytes shared since the last suffix handed to each queue.
        self.since = np.full(256, -1)

    def read(self, positions: np.ndarray, shared: np.ndarray) -> None:
        at = np.flatnonzero(positions > 0)
        at = at[self.wanted[positions[at] - 1] & (self.text[positions[at] - 1] > 0)]
        if not len(at):
            self.since = np.minimum(self.since, shared.min(initial=2**40))
            return
        first = self.text[positions[at] - 1]
        order = np.argsort(first, kind="stable")
        at, first = at[order], first[order]
        padded = np.append(shared, 2**40)
        begins = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        before = np.append(0, at[:-1] + 1)
        before[begins] = 0
        fewest = np.minimum.reduceat(padded, np.column_stack([before, at + 1]).ravel())[::2]
        fewest[begins] = np.minimum(fewest[begins], self.since[first[begins]])
        self.since = np.minimum(self.since, shared.min())
        for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(at)], strict=True):
            byte = int(first[a])
            self.queues.put(byte, positions[at[a:b]] - 1, fewest[a:b] + 1)
            self.since[byte] = padded[at[b - 1] + 1 :].min()


def _sample(text: np.ndarray, positions: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort some suffixes by their first ``width`` bytes; also the bytes shared with the one before."""
    padded = np.append(text, np.zeros(width, np.uint8))
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[positions]
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows = rows[order]
    differ = np.ones((len(rows), width + 1), bool)
    differ[1:, :width] = rows[1:] != rows[:-1]
    return positions[order], differ.argmax(axis=1)


def sort_suffixes(text: np.ndarray, width: int, in_memory: int = IN_MEMORY) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes by their first ``width`` bytes or more, without those that start with 0.

    ``text`` is an array of bytes that ends with 0; a 0 separates strings and is smaller than
    all other bytes. Returns positions, and for each the bytes shared with the one before,
    exact below ``width``.
    """
    rising = np.append(text[:-1] < text[1:], True)
    ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    small = np.repeat(rising[ends], np.diff(ends, prepend=-1))
    low = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    low, low_shared = _sample(text, low[text[low] > 0], width)
    bounds = np.searchsorted(text[low], np.arange(257))

    def common(a: int, b: int) -> int:
        differ = text[a : a + width][: len(text) - b] != text[b : b + width][: len(text) - a]
        return int(differ.argmax()) if differ.any() else len(differ)

    queues = Queues(in_memory)
    scan = _Scan(text, ~small, queues)
    zeros = np.flatnonzero(text == 0)
    scan.read(zeros, np.zeros(len(zeros), np.int64))
    large = []
    for byte in range(1, 256):
        parts, last = [], None
        while len((found := queues.take(byte))[0]):
            scan.read(*found)
            parts.append(found)
            last = int(found[0][-1])
        large.append(parts)
        positions = low[bounds[byte] : bounds[byte + 1]]
        if len(positions):
            shared = low_shared[bounds[byte] : bounds[byte + 1]].copy()
            shared[0] = 0 if last is None else common(last, int(positions[0]))
            scan.read(positions, shared)

    scan = _Scan(text, small, queues)
    done = []
    for byte in range(255, 0, -1):
        parts, last = [], None
        while len((found := queues.take(byte))[0]):
            scan.read(*found)
            parts.append(found)
            last = int(found[0][-1])
        if parts:
            positions, shared = (np.concatenate(x)[::-1] for x in zip(*parts, strict=True))
            shared = np.append(0, shared[:-1])
        if large[byte - 1]:
            own, own_shared = (np.concatenate(x) for x in zip(*large[byte - 1], strict=True))
            edge = 0 if last is None else common(int(own[-1]), last)
            scan.read(own[::-1], np.append(edge, own_shared[:0:-1]))
            if parts:
                shared[0] = edge
                positions, shared = np.concatenate([own, positions]), np.concatenate([own_shared, shared])
            else:
                positions, shared = own, own_shared
        if parts or large[byte - 1]:
            done.append((positions, shared))
    if not done:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*done[::-1], strict=True))
