"""Finding passages of benchmark items in documents by Wu-Manber multi-pattern search over words.

The patterns are all windows of some consecutive words of an item. A shift table tells, for each pair of adjacent words,
how far the search may move on after reading it: most pairs occur in no pattern, and then a whole window can be
skipped. Where the pair ends a pattern, the patterns in its bucket are compared with the text, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from llm.words import ALPHANUMERIC, Words, covered, find_words, mix, small_batches, sums

#: Bytes of item text searched for in one pass; a larger benchmark takes more passes.
ITEMS_BYTES = 4 << 20

#: Words that one search cursor is in charge of.
_STRETCH = 512


def _joined(hashes: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes."""
    out = np.zeros(len(hashes), np.uint64)
    for column in hashes.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def _around(hashes: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    return hashes[start[:, None] + np.arange(width)]


@dataclass
class Patterns:
    """All windows of one width: the shift table by word pair, and the windows by hash with the items that hold them."""

    width: int
    words: Words
    pairs: np.ndarray
    shifts: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: Words, start: np.ndarray, width: int) -> Patterns:
        hashes, span = words.hashes(), min(2, width)
        tails = [_joined(_around(hashes, start + width - span - back, span)) for back in range(width - span + 1)]
        pairs = np.concatenate(tails)
        shifts = np.repeat(np.arange(len(tails)), len(start))
        order = np.lexsort((shifts, pairs))
        pairs, new = np.unique(pairs[order], return_index=True)
        whole = _joined(_around(hashes, start, width))
        by_hash = np.lexsort((words.row[start], whole))
        whole, first = np.unique(whole[by_hash], return_index=True)
        return cls(width, words, pairs, shifts[order][new], whole, start[by_hash][first],
                   np.append(first, len(start)), words.row[start][by_hash])

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the window number of each occurrence."""
        span = min(2, self.width)
        at = np.arange(self.width - 1, len(words), _STRETCH)
        stop = np.minimum(at + _STRETCH, len(words))
        found = []
        while len(at):
            pair = _joined(_around(hashes, at - span + 1, span))
            near = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            shift = np.where(self.pairs[near] == pair, self.shifts[near], self.width - span + 1)
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        start = np.concatenate(found or [np.zeros(0, np.int64)]) - self.width + 1
        start = start[words.row[start] == words.row[start + self.width - 1]]
        whole = _joined(_around(hashes, start, self.width))
        near = np.minimum(np.searchsorted(self.hashes, whole), len(self.hashes) - 1)
        start, near = start[self.hashes[near] == whole], near[self.hashes[near] == whole]
        same = np.ones(len(start), bool)
        for i in range(self.width):
            same &= _equal(words, start + i, self.words, self.start[near] + i)
        return start[same], near[same]


def _equal(a: Words, i: np.ndarray, b: Words, j: np.ndarray) -> np.ndarray:
    """Whether words i of ``a`` and j of ``b`` have the same bytes."""
    size = a.end[i] - a.start[i]
    out = size == b.end[j] - b.start[j]
    at = np.flatnonzero(out)
    size = size[at]
    if len(at):
        begins = np.cumsum(size) - size
        step = np.arange(size.sum()) - np.repeat(begins, size)
        equal = a.data[np.repeat(a.start[i[at]], size) + step] == b.data[np.repeat(b.start[j[at]], size) + step]
        out[at] = np.logical_and.reduceat(equal, begins)
    return out


def _patterns(texts: pa.Array, width: int) -> list[Patterns]:
    """The windows of all items, by width: items shorter than ``width`` are one window."""
    words = find_words(texts, ALPHANUMERIC, lower=True)
    size = np.minimum(words.counts()[words.row], width)
    begins = np.arange(len(words)) + size <= words.first[words.row + 1]
    return [Patterns.of(words, np.flatnonzero(begins & (size == w)), w) for w in np.unique(size).tolist()]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                            item_text: str = "text", width: int = 10, name: str = "found") -> DataFrame:
    """Mark the words of each document that belong to a passage of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, lower-cased (A-Z only). A passage is a window of ``width``
    consecutive words of an item, or a whole shorter item. Returns the rows and columns of ``docs`` with a
    column ``name`` (one of that name is replaced): ``n_words``, ``hits`` (numbers of the words inside any passage,
    from 0) and ``items`` (keys of the items with passages in the text; null keys are left out). Null or wordless texts
    have no words; null or wordless items are never found. Repeated items are all reported, each key once.
    """
    out = T.StructType([
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.IntegerType())),
        T.StructField("items", T.ArrayType(items.schema[item_key].dataType)),
    ])
    empty = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
                     F.array().cast(out["items"].dataType).alias("items"))
    docs = docs.withColumn(name, empty)
    for keys, texts in _in_parts(items.select(item_key, item_text)):
        docs = docs.mapInArrow(_search(docs.columns.index(text), keys, texts, width), T.StructType(
            [*docs.drop(name).schema.fields, T.StructField(name, out)]))
    return docs


def _in_parts(items: DataFrame) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The items in parts of bounded size; at least one part, so that every document is read."""
    keys, texts, size, any_part = [], [], 0, False
    kind = to_arrow_type(items.schema[0].dataType)
    for row in items.toLocalIterator():
        keys.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= ITEMS_BYTES:
            yield pa.array(keys, kind), pa.array(texts, pa.string())
            keys, texts, size, any_part = [], [], 0, True
    if keys or not any_part:
        yield pa.array(keys, kind), pa.array(texts, pa.string())


def _search(text: int, keys: pa.Array, texts: pa.Array, width: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = _patterns(texts, width)
        for batch in small_batches(batches, text):
            words = find_words(batch.column(text), ALPHANUMERIC, lower=True)
            hashes, earlier = words.hashes(), batch.column(len(batch.columns) - 1)
            hit = np.zeros(len(words), bool)
            before = earlier.field("hits")
            hit[np.repeat(words.first[:-1], before.value_lengths().to_numpy()) + before.flatten().to_numpy()] = True
            pairs = [np.zeros(0, np.int64)]
            for one in patterns:
                start, window = one.search(words, hashes)
                hit |= covered(len(words), start, one.width)
                size = one.first[window + 1] - one.first[window]
                item = one.items[np.repeat(one.first[window] - np.cumsum(size) + size, size) + np.arange(size.sum())]
                pairs.append(np.repeat(words.row[start], size) * len(keys) + item)
            pairs = np.unique(np.concatenate(pairs))
            found = earlier.field("items").to_pylist()
            for row, key in zip((pairs // max(1, len(keys))).tolist(), keys.take(pairs % max(1, len(keys))).to_pylist()):
                if key is not None and key not in found[row]:
                    found[row].append(key)
            ends = np.concatenate([[0], np.cumsum(sums(hit, words.first))])
            places = (np.arange(len(words)) - words.first[words.row])[hit]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.StructArray.from_arrays([
                pa.array(words.counts(), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places, pa.int32())),
                pa.array(found, pa.list_(keys.type)),
            ], ["n_words", "hits", "items"])], batch.schema.names)

    return search
