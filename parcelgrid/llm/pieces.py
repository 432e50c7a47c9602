"""Split texts into the pieces that byte-level BPE encodes one by one.

The split rule of the supported vocabularies is, in order of preference at each position:
one of the contractions 's 't 're 've 'm 'll 'd; letters, numbers or other signs, each run
with at most one leading space; white space up to the last one before a word; white space.
Here the rule is applied to whole blocks of text with array operations.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np

from parcelgrid.llm.arrays import BYTE_VALUES, PerProcess, Spans

OTHER, LETTER, NUMBER, SPACE = range(4)

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _class_table() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    points = range(sys.maxunicode + 1)
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in points), np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


_classes = PerProcess(_class_table)


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes and the byte position at which each starts."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), starts


def split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all pieces as byte positions, and the number of pieces before each text.

    ``data`` holds the UTF-8 bytes of the texts end to end. Pieces cover every byte and
    never cross texts.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    points, at = _code_points(data)
    kind = _classes()[points]
    texts = np.searchsorted(at, offsets)
    first = np.zeros(len(points) + 1, bool)
    first[texts] = True
    first = first[:-1]
    last = np.append(first[1:], True)

    run = np.append(True, kind[1:] != kind[:-1]) | first
    white = kind == SPACE
    # The last white space before a word leaves its run; a plain space joins the word.
    leaves = white & ~last & ~np.append(white[1:], False)
    start = run | leaves
    joined = np.append(False, (leaves & (points == 32))[:-1])
    start &= ~joined

    quotes = np.flatnonzero((points == 39) & start & ~last)
    if len(quotes):
        padded = np.append(points, [0, 0])
        end_of_text = texts[np.searchsorted(texts, quotes, side="right")]
        open_quotes = np.ones(len(quotes), bool)
        for letters in CONTRACTIONS:
            fits = open_quotes & (quotes + len(letters) < end_of_text)
            for i, letter in enumerate(letters, 1):
                fits &= padded[quotes + i] == ord(letter)
            found = quotes[fits]
            start[found + 1] = False
            after = found + len(letters) + 1
            start[after[after < len(start)]] = True
            open_quotes &= ~fits
    starts = at[start]
    return starts, np.searchsorted(starts, offsets)


class PieceTable:
    """Remembers one number per distinct piece, found by the hash of its bytes.

    A hash only proposes a piece: every occurrence is compared with the bytes kept in the
    table, and one that differs is worked out by itself. ``most`` bounds the pieces and
    ``most_bytes`` their text; a fuller table is emptied before the next texts.
    """

    def __init__(self, most: int = 700_000, most_bytes: int = 64_000_000):
        self.most, self.most_bytes = most, most_bytes
        self.clear()

    def clear(self) -> None:
        self.hashes, self.text = np.zeros(0, np.uint64), np.zeros(0, np.uint8)
        self.values, self.begins, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def is_full(self) -> bool:
        return len(self.hashes) > self.most or len(self.text) > self.most_bytes

    def _add(self, at: np.ndarray, hashes: np.ndarray, pieces: list[bytes], values) -> None:
        sizes = np.array([len(x) for x in pieces], np.int64)
        begins = len(self.text) + np.cumsum(sizes) - sizes
        self.text = np.concatenate([self.text, np.frombuffer(b"".join(pieces), np.uint8)])
        self.hashes = np.insert(self.hashes, at, hashes)
        self.values = np.insert(self.values, at, values)
        self.begins = np.insert(self.begins, at, begins)
        self.sizes = np.insert(self.sizes, at, sizes)

    def _differs(self, data: np.ndarray, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which pieces have other bytes than the entries ``at`` of the table."""
        first = starts[0]
        sizes = np.diff(starts, append=len(data))
        kept = np.arange(len(data) - first) + np.repeat(self.begins[at] - starts + first, sizes)
        other = self.text.take(kept, mode="clip") != data[first:]
        return np.logical_or.reduceat(other, starts - first) | (sizes != self.sizes[at])

    def look_up(self, data, starts, work_out) -> np.ndarray:
        """The value of every piece; ``work_out`` gets the new ones as a list of bytes."""
        if not len(starts):
            return np.zeros(0, np.int64)
        if self.is_full():
            self.clear()
        ends = np.append(starts[1:], len(data))

        def bytes_of(which: np.ndarray) -> list[bytes]:
            return [data[a:b].tobytes() for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)]

        hashes = Spans(BYTE_VALUES[data])(starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        if not known.all():
            pieces = bytes_of(example[~known])
            self._add(at[~known], distinct[~known], pieces, work_out(pieces))
            at = np.searchsorted(self.hashes, distinct)
        at = at[which]
        values = self.values[at]
        clashing = np.flatnonzero(self._differs(data, starts, at))
        if len(clashing):
            values[clashing] = work_out(bytes_of(clashing))
        return values
