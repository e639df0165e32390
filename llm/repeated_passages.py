"""Exact removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words. Counting every window exactly would shuffle each of them, so a count-min
sketch goes first: each block adds up its windows in hashed cells, the cells of all blocks are merged, and a window
whose cell holds a single one is unique for certain. Cells can only overestimate, so no repeat is lost. The few windows left are
then grouped exactly by a 96-bit key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from llm.blocks import answers_of, ask, count_blocks, rows_of, store_blocks, totals, with_answers
from llm.words import Words, covered, find_words, span_hashes, sums, window_hashes

#: Cells of the sketch for each window of the corpus; more cells let fewer unique windows through.
CELLS_PER_WINDOW = 32


def _cells(words: Words, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's full hash and its cell (the hash with all but its first ``bits`` bits cleared)."""
    hashes = window_hashes(words.hashes(), width)[words.fits(width)]
    return hashes, hashes >> np.uint64(64 - bits) << np.uint64(64 - bits)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 35) -> DataFrame:
    """Remove each word covered by a ``width``-word window whose words also start anywhere else in the corpus.

    Returns ``key``, ``kept`` (the remaining words joined by one space), ``n_words`` and ``n_removed`` for each row,
    repeated rows included. Windows are judged on the input, so every copy of a repeated passage goes. A null or
    blank text has no words and keeps the empty string; texts under ``width`` words stay whole. Other columns are
    ignored.
    """
    blocks = store_blocks(docs, key, text, "passages")
    slices, size = count_blocks(blocks)
    slices = max(1, slices)
    bits = min(60, max(16, (CELLS_PER_WINDOW * size // 2).bit_length()))  # a word and its space take two bytes at least

    def sketch(row: dict) -> tuple[np.ndarray, np.ndarray]:
        cells, counts = np.unique(_cells(find_words(row["text"]), width, bits)[1], return_counts=True)
        return cells, np.minimum(counts, 2).astype(np.uint8)

    def several(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return totals(keys, counts) > 1

    def suspects(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows that the sketch can't tell to be unique: place among the windows, key, and further key bits."""
        words = find_words(row["text"])
        hashes, cells = _cells(words, width, bits)
        order = np.argsort(cells)
        ordered = cells[order]
        new = np.ones(len(cells), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        again = np.zeros(len(cells), bool)
        again[order] = answers_of(row, np.bool_)[np.cumsum(new) - 1]
        return np.flatnonzero(again), hashes[again], second_hashes(words, np.flatnonzero(words.fits(width))[again], width)

    def exact_keys(row: dict) -> tuple[np.ndarray, np.ndarray]:
        _, hashes, second = suspects(row)
        order = np.lexsort((second, hashes))
        keys = np.empty(len(order), _EXACT)
        keys["hash"], keys["second"] = hashes[order], second[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        begins = np.flatnonzero(new)
        more = np.empty(len(begins), _MORE)
        more["second"] = keys["second"][begins]
        more["often"] = np.diff(begins, append=len(keys)) > 1
        return keys["hash"][begins], more

    def repeated(keys: np.ndarray, more: np.ndarray) -> np.ndarray:
        order = np.lexsort((more["second"], keys))
        a, b = keys[order], more["second"][order]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
        out = np.empty(len(keys), bool)
        out[order] = same[1:] | same[:-1]
        return out | more["often"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words = find_words(row["text"])
            place, hashes, second = suspects(row)
            order = np.lexsort((second, hashes))
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (second[order][1:] != second[order][:-1])
            known = answers_of(row, np.bool_, "exact")
            hit = place[order[known[np.cumsum(new) - 1]]] if len(order) else place
            start = np.flatnonzero(words.fits(width))[hit]
            gone = covered(len(words), start, width)
            yield pa.RecordBatch.from_arrays([
                row["key"], kept_words(words, ~gone), pa.array(words.counts(), pa.int64()),
                pa.array(sums(gone, words.first), pa.int64()),
            ], [key, "kept", "n_words", "n_removed"])

    sketched = with_answers(blocks, ask(blocks, sketch, several, slices, np.uint8, np.bool_))
    grouped = ask(sketched, exact_keys, repeated, slices, _MORE, np.bool_)
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("kept", T.StringType()),
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
    ])
    return with_answers(sketched, grouped, "exact").mapInArrow(cut, schema)


def second_hashes(words: Words, start: np.ndarray, width: int) -> np.ndarray:
    """Further 32 bits for the windows from each of ``start``; only words of these windows are read."""
    inside = covered(len(words), start, width)
    hashes = span_hashes(words.data, words.start[inside], words.end[inside], 2)
    # A window's words stay side by side when all words outside windows are left out.
    return window_hashes(hashes, width, 11)[np.cumsum(inside)[start] - 1].astype(np.uint32)


_EXACT = np.dtype([("hash", np.uint64), ("second", np.uint32)])
_MORE = np.dtype([("second", np.uint32), ("often", np.bool_)])


def kept_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words marked in ``keep``, joined by one space."""
    start, size, row = words.start[keep], (words.end - words.start)[keep], words.row[keep]
    # Every kept word is copied with one space after it; the last space of a text is then left out.
    ends = np.cumsum(size + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    copied = np.ones(len(out), bool)
    copied[ends - 1] = False
    out[copied] = words.data[np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())] \
        if len(size) else np.zeros(0, np.uint8)
    last = np.ones(len(row), bool)
    last[:-1] = row[1:] != row[:-1]
    solid = np.ones(len(out), bool)
    solid[ends[last] - 1] = False
    sizes = np.bincount(row, size + 1, len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(sizes - 1, 0))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(out[solid]))
