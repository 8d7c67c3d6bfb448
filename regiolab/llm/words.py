"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

The word-based operators run inside Spark tasks on Arrow batches.  Python
strings per word would dominate their cost, so a batch is cut into pieces of a
few megabytes and every word of a piece gets a 64-bit hash by array
operations.  Words are runs of anything but space and the control characters
tab to carriage return; letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Breaks between words of ASCII letters, digits and any character beyond ASCII.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[48:58] = PUNCTUATION[65:91] = PUNCTUATION[97:123] = PUNCTUATION[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """Some texts as one byte array: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into pieces of about ``piece_bytes``; yields (first row, texts).

    A text is never cut, and a null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def spans(texts: Texts, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word index (one more at the end)."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    np.logical_not(separators[texts.data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A word that runs up to the end of one text never continues in the next.
    inner = texts.bounds[1:-1]
    joined = np.unique(inner[inside[inner] & inside[inner + 1]])
    starts[joined] = True
    ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, texts.bounds)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest piece seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            size = max(size, PIECE_BYTES + 1)
            inverse = np.uint64(pow(int(_BASE), -1, 2**64))
            cls.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE)]), dtype=np.uint64)
            cls.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, inverse)]), dtype=np.uint64)
        return cls.up, cls.down


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to 64-bit hashes of the bytes between; equal bytes have equal hashes."""
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every lower-cased word in order, and each text's first word index."""
    starts, ends, first = spans(texts)
    return span_hasher(lower(texts.data))(starts, ends), first


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive words.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words, first = word_hashes(texts)
    joined = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        joined = joined * _BASE + words[k : k + len(joined)]
    joined = mix(joined)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(joined[a : b - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for k in range(a, b):
                whole = mix(whole * _BASE + words[k])
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
