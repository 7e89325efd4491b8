"""Words of many documents at once, as numpy arrays over an Arrow text column.

A text column is cut into blocks of consecutive documents.  In a block every
word gets its byte range, its document and a 64-bit hash, without creating a
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer document makes a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_table(keep: bytes, lower: bool) -> np.ndarray:
    """Maps each byte to itself (A-Z to a-z if ``lower``), or to 0 where it separates words."""
    table = np.zeros(256, np.uint8)
    for b in keep:
        table[b] = b + 32 if lower and 65 <= b <= 90 else b
    return table


#: Words of ASCII letters, digits and anything beyond ASCII.
ALNUM = _byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()), lower=True)
#: Words are what stands between ASCII white space; a NUL byte stands for a letter of its own.
SPACED = _byte_table(bytes(b for b in range(256) if b != 32 and not 9 <= b <= 13), lower=True)
#: The same words, with upper and lower case told apart.
CASED = _byte_table(bytes(b for b in range(256) if b != 32 and not 9 <= b <= 13), lower=False)
SPACED[0] = CASED[0] = 255


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of one block in order; ``bounds[d]:bounds[d + 1]`` are those of document ``d``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@dataclass
class TextBlock:
    """Consecutive documents: their first row in the batch, UTF-8 bytes and byte bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        own = bounds[row : end + 1]
        yield TextBlock(row, values[own[0] : own[-1]], own - own[0])
        row = end


class WordHasher:
    """Finds and hashes the words of blocks; keeps its power tables between blocks."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.full(n, _BASE, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = _BASE_INVERSE
            self.inverse = np.multiply.accumulate(steps)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running hash sums; ``span_hash`` takes the hash of any byte range from them."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=out[1:])
        return out

    def span_hash(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])

    def spans(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Normalised bytes, word starts, word ends and word bounds of each document."""
        data = self.table[block.data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = data != 0
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        # A word never runs on into the next document.
        inner = block.bounds[1:-1]
        cut = inner[inside[inner] & inside[inner + 1]]
        begins[cut] = stops[cut] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        return data, starts, ends, np.searchsorted(starts, block.bounds)

    def words(self, block: TextBlock) -> Words:
        data, starts, ends, bounds = self.spans(block)
        return Words(self.span_hash(self.sums(data), starts, ends), starts, ends, bounds)


def runs_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``n`` consecutive words of one document, and the bounds per document."""
    counts = np.maximum(np.diff(words.bounds) - (n - 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    total = np.zeros(len(first), np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words.hashes[first + i]
    return mix(total), bounds
