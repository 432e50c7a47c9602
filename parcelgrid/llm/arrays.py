"""NumPy helpers shared by the text operators: Arrow text as byte arrays, rolling hashes
and windows over sequences that are laid end to end.

Texts of many documents are processed together as one array with a vector of offsets;
``offsets[i]:offsets[i + 1]`` is document ``i``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once by the array code of one task; its temporary arrays take some tens
#: of bytes for each byte of text.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_TOP = np.uint64(2**64 - 1)


def text_slices(
    batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``size`` bytes of text.

    Yields the rows, their UTF-8 bytes end to end and the offsets. Null texts are empty.
    A text longer than ``size`` comes alone and whole.
    """
    text = batch.column(batch.schema.get_field_index(column))
    text = text.cast(pa.large_binary())
    if text.null_count:
        text = text.fill_null(b"")
    rows = len(text)
    if not rows:
        return
    offsets = np.frombuffer(text.buffers()[1], np.int64, rows + 1, text.offset * 8)
    data = text.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        begin, end = int(offsets[first]), int(offsets[last])
        yield batch.slice(first, last - first), data[begin:end], offsets[first : last + 1] - begin
        first = last


class PerProcess:
    """A value that each process builds at first use; only its recipe is shipped."""

    def __init__(self, make):
        self.make = make

    def __getstate__(self):
        return {"make": self.make}

    def __call__(self):
        if "value" not in self.__dict__:
            self.value = self.make()
        return self.value


def once_per_worker(shared, make):
    """``make(shared.value)``, kept with the broadcast variable in each Python worker.

    Broadcast plain data and build the helper object from it here: workers are reused, so
    tables and caches inside the object outlive a task.
    """
    if "made" not in shared.__dict__:
        shared.made = make(shared.value)
    return shared.made


def _no_powers() -> dict:
    return {}


_kept_powers = PerProcess(_no_powers)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    kept = _kept_powers()
    if len(kept.get("powers", ())) < size:
        for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            kept[name] = np.cumprod(steps)
    return kept["powers"], kept["inverse"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of any span of a sequence from one pass of prefix sums.

    Equal spans have equal hashes wherever they start.
    """

    def __init__(self, values: np.ndarray):
        size = 1 << max(12, int(len(values)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the window of ``width`` values that starts at each position."""
        count = max(len(self.sums) - width, 0)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


#: One random-looking value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def lower_ascii() -> np.ndarray:
    """The identity table of bytes with A-Z mapped to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def white_space() -> np.ndarray:
    """Which bytes separate words: the space and the control characters 9 to 13."""
    table = np.zeros(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


def words(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each document.

    Words are runs of bytes outside ``gaps``, a mask of byte values that is white space
    unless given, and never cross documents.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~(white_space() if gaps is None else gaps)[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (``np.minimum`` or ``np.maximum``) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """A mask of the positions from which ``width`` values lie within one document."""
    total = int(offsets[-1])
    change = np.zeros(total + 1, np.int64)
    inner = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    np.add.at(change, offsets[:-1], 1)
    np.add.at(change, inner, -1)
    return np.cumsum(change[:-1]) > 0
