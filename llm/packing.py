"""Packing tokenised documents into training sequences of fixed length, by fitted length patterns.

Only the histogram of piece lengths decides how many sequences are needed. Patterns of up to three lengths that fill a
sequence exactly are enumerated, a non-negative least-squares fit says how often to repeat each, the counts are
rounded, and what is left over is packed by best fit. Every piece then finds its place by its number among the pieces
of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from llm.tokens import Encoder
from llm.words import small_batches

#: Pieces of one length that one task numbers.
GROUP_ROWS = 4_000_000


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokenise each text, add the id ``end``, and cut what is longer than ``length`` ids into pieces.

    Returns per piece ``key``, ``piece`` (from 0), ``start`` (ids of the text before it), ``length`` and ``tokens`` (ids
    as little-endian unsigned 32-bit numbers). All pieces of a long text but the first are ``length`` ids long. A null or
    empty text is one piece holding ``end`` alone. ``tokenizer`` is the file of a byte-level BPE tokenizer.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        for batch in small_batches(batches, 1, 4 << 20):
            ids, first = encoder.encode(batch.column(1), end)
            size = np.diff(first)
            pieces = -(-size // length)
            row = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (size - 1) % length + 1
            start = np.where(piece == 0, 0, head[row] + (piece - 1) * length)
            held = np.where(piece == 0, head[row], length)
            # Pieces follow one another without gaps, so the ids are one buffer cut at the pieces' ends.
            cuts = np.concatenate([[0], np.cumsum(held)]).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(held, pa.int64()),
                pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))]),
            ], [key, "piece", "start", "length", "tokens"])

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("tokens", T.BinaryType()),
    ])
    return docs.select(key, F.col(text).cast("string")).mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, length: int, key: str = "doc_id") -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences are filled from 0 without gaps.

    ``pieces`` has ``key``, ``piece`` and ``length`` and any other columns, which stay. It is read twice, so it should be
    a stored table. Repeated rows are pieces of their own.
    """
    groups = max(1, pieces.count() // GROUP_ROWS)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(key, "piece"), F.lit(groups)).cast("int"))
    counts = np.zeros((length + 1, groups), np.int64)
    for size, group, n in pieces.groupBy("length", "_group").count().toLocalIterator():
        counts[size, group] = n
    before = np.cumsum(counts, axis=1) - counts
    plan = _places(_patterns(counts.sum(axis=1)), length)
    # The pieces of a length take its slots in turn: runs of slots at the same offset of consecutive sequences.
    begins = plan["size"] * _STRIDE + plan["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, group, number = (batch.column(names.index(x)).to_numpy().astype(np.int64) for x in ("length", "_group", "_number"))
            rank = before[size, group] + number - 1
            run = np.searchsorted(begins, size * _STRIDE + rank, "right") - 1
            yield pa.RecordBatch.from_arrays([
                *(batch.column(names.index(x)) for x in kept),
                pa.array(plan["sequence"][run] + rank - plan["rank"][run]), pa.array(plan["offset"][run]),
            ], [*kept, "sequence_id", "offset"])

    in_order = Window.partitionBy("length", "_group").orderBy(key, "piece")
    numbered = pieces.withColumn("_number", F.row_number().over(in_order))
    names = numbered.columns
    kept = [x for x in names if x not in ("_group", "_number", "sequence_id", "offset")]
    schema = T.StructType([*(numbered.schema[x] for x in kept), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(place, schema)


#: More than there are pieces of one length.
_STRIDE = 1 << 50


#: Shares of the fitted repeats to use: short pieces that no exact pattern takes can fill up the rest. The best wins.
_SHARES = (1.0, 0.95, 0.9, 0.8, 0.6, 0.4)


def _patterns(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence and how many sequences hold just these, for all pieces of a length histogram."""
    length, left = len(counts) - 1, counts.copy()
    full = [((length,), int(left[length]))] if left[length] else []
    left[length] = 0
    exact = _exact_fits(length, left)
    repeats = _fit(exact, left.astype(np.float64))
    plans = [_rounded(exact, repeats * share, left.copy()) for share in _SHARES]
    return full + min(plans, key=lambda plan: sum(n for _, n in plan))


def _rounded(exact: np.ndarray, repeats: np.ndarray, left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Whole numbers of patterns, and the residual pieces by best fit."""
    # Cumulative rounding keeps the number of sequences; no length is used more often than it occurs.
    whole, out = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64), []
    for i in np.flatnonzero(whole):
        sizes = tuple(int(x) for x in exact[i] if x)
        most = min(left[x] // sizes.count(x) for x in sizes)
        if n := int(min(whole[i], most)):
            out.append((sizes, n))
            for x in sizes:
                left[x] -= n
    return out + _best_fit(len(left) - 1, left)


def _exact_fits(length: int, counts: np.ndarray) -> np.ndarray:
    """All sets of two or three occurring lengths that add up to ``length``; 0 for no third."""
    a, b = np.meshgrid(np.arange(1, length), np.arange(length), indexing="ij")
    c = length - a - b
    rows = np.stack([a, b, c], axis=-1)[(a >= c) & (c >= b) & (c > 0)]
    occurs = np.append(counts[:-1] > 0, False)
    occurs[0] = True
    return rows[occurs[rows].all(axis=1)]


def _fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often each pattern must repeat to give ``counts``."""
    if len(patterns) == 0:
        return np.zeros(0)
    real = patterns > 0
    repeats = np.full(len(patterns), counts.sum() / real.sum())
    wanted = np.where(real, counts[patterns], 0).sum(axis=1)
    for _ in range(rounds):
        given = np.bincount(patterns[real], np.repeat(repeats, real.sum(axis=1)), len(counts))
        repeats *= wanted / np.maximum(np.where(real, given[patterns], 0).sum(axis=1), 1e-12)
    return repeats


def _best_fit(length: int, counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest sequence with room; equal sequences are handled as one."""
    room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(length + 1)]
    for size in range(length, 0, -1):
        n, free = int(counts[size]), size
        while n:
            while free < length and not room[free]:
                free += 1
            sizes, many = room[free].pop() if room[free] else ((), n)
            used = min(n, many)
            if many > used:
                room[free].append((sizes, many - used))
            room[free - size].append(((*sizes, size), used))
            n -= used
    return [group for groups in room for group in groups]


def _places(patterns: list[tuple[tuple[int, ...], int]], length: int) -> dict[str, np.ndarray]:
    """Runs of slots, by length and by rank among the pieces of that length."""
    used, sequence, runs = np.zeros(length + 1, np.int64), 0, []
    for sizes, n in patterns:
        offset = 0
        for size in sizes:
            runs.append((size, used[size], sequence, offset))
            used[size] += n
            offset += size
        sequence += n
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return dict(zip(("size", "rank", "sequence", "offset"), table.T.copy()))
