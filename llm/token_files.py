"""Token files: the ids of whole texts in key order, compressed by grammars that allow random access.

Documents are dealt over tasks by ranges of their keys, and each task writes shards of about a million ids. In a shard,
frequent pairs of neighbouring ids are replaced by new symbols, again and again (Re-Pair). The shard keeps the symbols that are
left, the pair behind each new symbol and the number of ids that it stands for, so that any document is decoded without
the documents before it. The files are Parquet, so Spark commits them task by task and a lost executor repeats its own shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.blocks import pack, rows_of, unpack
from llm.tokens import Encoder
from llm.words import small_batches

#: Ids after which a shard ends.
SHARD_IDS = 1 << 20
#: A pair must occur this often in a shard to get a symbol; a round that removes a smaller share of the symbols is the last.
LEAST_REPEATS, LEAST_GAIN = 16, 0.02

_SLOTS = np.uint64(64 - 18)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grammar:
    """Ids as ``symbols``. Symbol ``base + k`` stands for ``pairs[k]``, which are ``lengths[k]`` ids; smaller ones are ids."""

    base: int
    pairs: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Replace frequent pairs until that hardly shortens the sequence; each round replaces many pairs at once."""
        symbols, base = ids.astype(np.uint32), int(ids.max()) + 1 if len(ids) else 1
        pairs, sizes = [np.zeros((0, 2), np.uint32)], np.ones(base, np.int64)
        while len(symbols) > 1:
            before = len(symbols)
            chosen, symbols = _replace_pairs(symbols, len(sizes))
            pairs.append(chosen)
            sizes = np.concatenate([sizes, sizes[chosen].sum(axis=1)])
            if before - len(symbols) < LEAST_GAIN * before:
                break
        return cls(base, np.concatenate(pairs), sizes[base:], symbols)

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every symbol one after another, and where each symbol's ids begin."""
        out = np.arange(self.base, self.base + len(self.pairs), dtype=np.uint32)
        while (new := out >= self.base).any():
            first = np.arange(len(out)) + np.cumsum(new) - new
            pair = self.pairs[out[new] - self.base]
            out = np.repeat(out, 1 + new)
            out[first[new]], out[first[new] + 1] = pair[:, 0], pair[:, 1]
        sizes = np.concatenate([np.ones(self.base, np.int64), self.lengths])
        return np.concatenate([np.arange(self.base, dtype=np.uint32), out]), np.concatenate([[0], np.cumsum(sizes)])

    def decode(self, spans: np.ndarray) -> Iterator[np.ndarray]:
        """The ids from ``a`` to ``b`` for each row (a, b) of ``spans``; only symbols that reach into a span are expanded."""
        ids, first = self.expansions()
        ends = np.cumsum(np.diff(first)[self.symbols])
        for a, b in spans.tolist():
            i, j = np.searchsorted(ends, a, "right"), np.searchsorted(ends, b, "left") + 1
            symbols = self.symbols[i:j]
            size = first[symbols + 1] - first[symbols]
            found = ids[np.repeat(first[symbols] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            skipped = a - (int(ends[i - 1]) if i else 0)
            yield found[skipped:skipped + b - a]


def _replace_pairs(symbols: np.ndarray, new: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that got the symbols from ``new`` on, most frequent first, and the sequence with them.

    Where chosen pairs overlap, the more frequent one is replaced, and in a run of one symbol every other pair.
    """
    keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    slot = (keys * _SPREAD >> _SLOTS).astype(np.int32)
    # Pairs are counted by slot first; only those whose slot is full enough need an exact count.
    often = np.sort(keys[(np.bincount(slot) >= LEAST_REPEATS)[slot]])
    cuts = np.flatnonzero(np.append(True, often[1:] != often[:-1])[:len(often)])
    counts = np.diff(np.append(cuts, len(often)))
    pairs, counts = often[cuts][counts >= LEAST_REPEATS], counts[counts >= LEAST_REPEATS]
    pairs = pairs[np.argsort(-counts, kind="stable")]
    # Of pairs with one slot, the most frequent one stays; the others wait for the next round.
    mine, first = np.unique((pairs * _SPREAD >> _SLOTS).astype(np.int32), return_index=True)
    none = np.int32(len(pairs))
    ranks = np.full(1 << 18, none)
    ranks[mine] = first
    rank = ranks[slot]
    rank[np.append(pairs, ~np.uint64(0))[rank] != keys] = none
    again = np.flatnonzero((rank[1:] == rank[:-1]) & (rank[1:] < none)) + 1
    runs = np.cumsum(np.diff(again, prepend=-1) > 1)
    rank[again[(np.arange(len(again)) - np.searchsorted(runs, runs)) % 2 == 0]] = none
    wins = rank < none
    wins[1:] &= rank[1:] < rank[:-1]
    wins[:-1] &= rank[:-1] < rank[1:]
    at = np.flatnonzero(wins)
    rank = rank[at]
    used = np.zeros(len(pairs), bool)
    used[rank] = True
    out, stays = symbols.copy(), np.ones(len(symbols), bool)
    out[at] = (new + np.cumsum(used) - 1).astype(np.uint32)[rank]
    stays[at + 1] = False
    pairs = pairs[used]
    return np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32), out[stays]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Tokenise every text, add the id ``end``, and write all ids to the new folder ``path`` in ascending order of ``key``.

    A null or empty text has the id ``end`` alone. Null keys come first; rows with one key follow one another, so repeated rows
    stay. Other columns are ignored. An empty table gives files without shards. A text is never split, so a very long one makes a
    shard as long. ``tokenizer`` is the file of a byte-level BPE tokenizer.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder.of(tokenizer), TaskContext.get().partitionId()
        number, start, keys, sizes, ids = 0, 0, [], [], []

        def row() -> pa.RecordBatch:
            grammar, names = Grammar.of(np.concatenate(ids)), pa.concat_arrays(keys)
            values = [part, number, start, sum(map(len, ids)), grammar.base, pack(np.concatenate(sizes)), pack(grammar.pairs.ravel()),
                      pack(grammar.lengths.astype(np.uint32)), pack(grammar.symbols)]
            columns = [pa.array([v], kind) for v, kind in zip(values, [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4])]
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names), *columns], schema.fieldNames())

        for batch in small_batches(batches, 1, 2 << 20):
            found, first = encoder.encode(batch.column(1), end)
            keys.append(batch.column(0))
            sizes.append(np.diff(first).astype(np.uint32))
            ids.append(found)
            if sum(map(len, ids)) >= SHARD_IDS:
                yield row()
                number, start, keys, sizes, ids = number + 1, start + sum(map(len, ids)), [], [], []
        if ids:
            yield row()

    schema = T.StructType([
        T.StructField("keys", T.ArrayType(docs.schema[key].dataType)), T.StructField("part", T.IntegerType()),
        T.StructField("shard", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("n_ids", T.LongType()), T.StructField("base", T.IntegerType()),
        *(T.StructField(x, T.BinaryType()) for x in ("sizes", "pairs", "lengths", "symbols")),
    ])
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    # Rows with one key may be many, so what follows the key spreads them over tasks too.
    ties = rows.withColumn("content", F.xxhash64("text")).withColumn("place", F.spark_partition_id())
    dealt = ties.repartitionByRange("key", "content", "place").sortWithinPartitions("key", "content")
    dealt.select("key", "text").mapInArrow(shards, schema).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """The documents of token files, or those whose key is in the one column of ``wanted``.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``, the document's ids as little-endian
    unsigned 32-bit numbers.
    """
    shards = spark.read.parquet(path)
    # One row for each task that wrote, so that this order is short.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    shards = shards.join(parts, "part").withColumn("start", F.col("start") + F.col("before")).drop("before")
    if wanted is None:
        shards = shards.withColumn("wanted", F.lit(None).cast("array<int>"))
    else:
        places = shards.select("part", "shard", F.posexplode("keys").alias("at", "key"))
        places = places.join(wanted.toDF("key"), "key", "left_semi").groupBy("part", "shard")
        shards = shards.join(places.agg(F.sort_array(F.collect_list("at")).alias("wanted")), ["part", "shard"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            pairs, lengths, symbols, sizes = (unpack(row[x], np.uint32) for x in ("pairs", "lengths", "symbols", "sizes"))
            ends = np.cumsum(sizes, dtype=np.int64)
            grammar = Grammar(row["base"], pairs.reshape(-1, 2), lengths.astype(np.int64), symbols)
            if row["wanted"] is None:
                chosen, spans = np.arange(len(ends)), np.array([[0, ends[-1]]])
            else:
                chosen = row["wanted"].to_numpy()
                spans = np.stack([ends - sizes, ends], axis=1)[chosen]
            ids = np.concatenate(list(grammar.decode(spans))).astype("<u4")
            cuts = np.concatenate([[0], np.cumsum(sizes[chosen], dtype=np.int64)]) * 4
            tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chosen), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([
                row["keys"].take(pa.array(chosen)), pa.array(row["start"] + (ends - sizes)[chosen], pa.int64()),
                pa.array(sizes[chosen], pa.int64()), tokens.cast(pa.binary()),
            ], schema.fieldNames())

    schema = T.StructType([
        T.StructField("key", shards.schema["keys"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType()),
    ])
    return shards.mapInArrow(decode, schema)
