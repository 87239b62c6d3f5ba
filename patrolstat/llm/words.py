"""Words of texts as arrays of 64-bit hashes, for operators that compare runs of words.

Texts are handled as the bytes of an Arrow column, many at a time, so that a worker hashes
millions of words a second and never makes a Python string for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = b" \t\n\v\f\r"
_CAPITALS = bytes(range(65, 91))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """A random number per byte, 0 for separators; capitals may share that of small letters."""
    table = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        table[list(_CAPITALS)] = table[[c + 32 for c in _CAPITALS]]
    table[list(separators)] = 0
    return table


#: Words between white space, as written.
PLAIN = _byte_table(_SPACE, fold_case=False)
#: Words between white space, A-Z read as a-z.
FOLDED = _byte_table(_SPACE, fold_case=True)
#: Runs of ASCII letters, digits and all other characters beyond ASCII, A-Z read as a-z.
ALPHANUMERIC = _byte_table(
    bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True
)


@dataclass
class Words:
    """Words of consecutive texts: a hash each, and where each text's words begin and end."""

    first_text: int
    bounds: np.ndarray
    hashes: np.ndarray

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Position of each text in its column, with the hashes of its words."""
        for i in range(len(self.bounds) - 1):
            yield self.first_text + i, self.hashes[self.bounds[i] : self.bounds[i + 1]]


class _Powers:
    """Powers of the multiplier and of its inverse, as many as the longest slice needs."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, SLICE_BYTES)
            self.up = np.multiply.accumulate(np.full(n, _MULTIPLIER, np.uint64))
            self.down = np.multiply.accumulate(np.full(n, _INVERSE, np.uint64))


_powers = _Powers()


def hashed_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Words of every text, in slices of about ``SLICE_BYTES``; a null text has none.

    A word's hash is the sum of its bytes' numbers times powers of an odd multiplier, taken
    as a difference of running sums.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    if not len(texts):
        return
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        values = table[data[offsets[first] : offsets[last]]]
        edges = offsets[first : last + 1] - offsets[first]
        _powers.reach(len(values) + 1)
        inside = np.concatenate(([False], values != 0, [False]))
        change = inside[1:] != inside[:-1]
        # Two texts may meet inside what would be one word.
        meet = edges[(edges > 0) & (edges < len(values))]
        joined = np.unique(meet[inside[meet] & inside[meet + 1]])
        change[joined] = True
        at = np.flatnonzero(change)
        if len(joined):
            at = np.sort(np.concatenate((at, joined)))
        starts, ends = at[::2], at[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers.up[: len(values)])))
        hashes = mixed((sums[ends] - sums[starts]) * _powers.down[starts])
        yield Words(first, np.searchsorted(starts, edges), hashes)
        first = last


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by start position."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    # Runs of 1, 2, 4, ... words come from doubling; those in the width's binary form are joined.
    power, length, done, result = words, 1, 0, None
    while True:
        if width & length:
            factor = np.uint64(pow(_MULTIPLIER, length, 1 << 64))
            last = power[done : done + len(words) - width + 1]
            result = last if result is None else result * factor + last
            done += length
        if length * 2 > width:
            return mixed(result)
        factor = np.uint64(pow(_MULTIPLIER, length, 1 << 64))
        power = power[:-length] * factor + power[length:]
        length *= 2


def split_words(text: str | None) -> list[bytes]:
    """The words that :data:`PLAIN` tells apart."""
    return text.encode().split() if text else []
