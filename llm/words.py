"""Word scanning of whole Arrow text columns with numpy: word bounds and word hashes, no per-word Python.

All separators are ASCII, so words are found on the UTF-8 bytes. A batch of texts is one byte buffer; every
result is an array over the words of the batch, in text order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1


def scatter(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers drawn from ``seed`` (splitmix64)."""
    out = []
    for _ in range(n):
        seed = (seed + 0x9E3779B97F4A7C15) & _MASK
        z = ((seed ^ (seed >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
        z = ((z ^ (z >> 27)) * 0x94D049BB133111EB) & _MASK
        out.append((z ^ (z >> 31)) | 1)
    return np.array(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = _byte_table(b" \t\n\x0b\x0c\r")
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Words are runs of letters and non-ASCII characters.
LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of a batch of texts.

    Text r is ``data[offset[r]:offset[r+1]]`` and has the words ``first[r]`` to ``first[r+1] - 1``; word i is
    ``data[start[i]:end[i]]``, of text ``row[i]``.
    """

    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, seed: int = 1) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end, seed)

    def fits(self, width: int) -> np.ndarray:
        """Whether a window of ``width`` words starting at each word stays in its text."""
        return np.arange(len(self)) + width <= self.first[self.row + 1]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(column: pa.Array, kind: np.ndarray = SPACED, lower: bool = False) -> Words:
    """The words of each text of a string column; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]  # a word never runs over into the next text
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, offsets, start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each non-empty, non-overlapping, ordered byte span, read eight bytes at a time."""
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    size = end - start
    scale = scatter(seed, 2)
    out = mix(size.astype(np.uint64) * scale[0])
    at, left, live = start, size, None
    while True:
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        piece = chunks[at] & (np.uint64(_MASK) >> (np.uint64(64) - keep))
        if live is None:
            out = mix((out ^ piece) * scale[1])
            live = np.flatnonzero(left > 8)
        else:
            out[live] = mix((out[live] ^ piece) * scale[1] + np.uint64(1))
            live = live[left > 8]
        if len(live) == 0:
            return out
        more = left > 8
        at, left = at[more] + 8, left[more] - 8


def again(keys: np.ndarray) -> np.ndarray:
    """Whether each key is equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def covered(size: int, start: np.ndarray, width: int | np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``width`` places from any of ``start``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + width, -1)
    return np.cumsum(edges)[:-1] > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values[first[r]:first[r+1]]`` for each r."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])


def small_batches(batches: Iterator[pa.RecordBatch], column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or one row, to bound what numpy holds."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(batch) + 1] if len(batch) else []
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def window_hashes(words: np.ndarray, width: int, seed: int = 7) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` word hashes; entry i covers words i to i+width-1 (the tail wraps to nothing).

    Windows are joined from halves, so the cost grows with log(width).
    """
    n, scale = len(words), scatter(seed, 2 * width.bit_length() + 2)
    power, size, done, out = words, 1, 0, None
    for level in range(width.bit_length()):
        if width >> level & 1:
            if out is None:
                out = mix(power * scale[2 * level])
            else:
                out = mix(out * scale[2 * level + 1] + _ahead(power, done))
            done += size
        if width >> (level + 1):
            power = mix(power * scale[2 * level] + _ahead(power, size))
            size *= 2
    return out if n else words


def _ahead(x: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(x)
    if by < len(x):
        out[:len(x) - by] = x[by:]
    return out


def word_values(words: Words) -> pa.LargeBinaryArray:
    """The bytes of each word as one Arrow column."""
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.start] = 1
    edges[words.end] -= 1  # where a text follows without a separator, a word begins as another one ends
    ends = np.concatenate([[0], np.cumsum(words.end - words.start)])
    inside = np.cumsum(edges, dtype=np.int8)[:-1].astype(bool)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(words.data[inside])])
