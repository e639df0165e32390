"""Corpus-wide questions about words and windows, asked block by block.

Texts are stored in blocks of some megabytes. A block sends the distinct keys that it holds (word or window hashes)
to key slices, each slice combines what all blocks sent, and every block gets the answers to its own keys back, in
its own key order. So a key costs one entry per block however often it occurs, nothing is broadcast, and neither a
block nor a slice grows with the corpus: there are more of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.storage import written_in_buckets
from llm.words import small_batches

#: Bytes of text after which a block ends.
BLOCK_BYTES = 8 << 20


def store_blocks(docs: DataFrame, key: str, text: str, job: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows ``(block, key array, text array)``: the documents in order of the scan, some megabytes in each row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), column.combine_chunks())
                     for column in table.columns]
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists], ["block", "key", "text"])

        for batch in small_batches(batches, 1, block_bytes // 4):
            held.append(batch)
            size += batch.column(1).nbytes
            if size >= block_bytes:
                yield row()
                number, held, size = number + 1, [], 0
        if held:
            yield row()

    schema = T.StructType([
        T.StructField("block", T.LongType()),
        T.StructField("key", T.ArrayType(docs.schema[key].dataType)),
        T.StructField("text", T.ArrayType(T.StringType())),
    ])
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return written_in_buckets(rows.mapInArrow(cut, schema), "block", job)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers with equal bytes side by side, so that the shuffle's compression drops the empty ones."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def pack_small(numbers: np.ndarray) -> bytes:
    """As ``pack``, without the highest bytes if no number has them; the first byte tells how many bytes each number keeps."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    kept = numbers.itemsize
    while kept > 1 and not planes[kept - 1].any():
        kept -= 1
    return bytes([kept]) + planes[:kept].tobytes()


def unpack_small(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    data = np.frombuffer(data, np.uint8)
    planes = data[1:].reshape(data[0], -1)
    out = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    out[:, :len(planes)] = planes.T
    return out.view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack_small(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes | pa.Buffer) -> np.ndarray:
    return np.cumsum(unpack_small(data, np.uint64), dtype=np.uint64)


#: Batches in which a block sends its keys, so that few are held twice.
_BATCHES = 8
_SENT = "slice long, block long, keys binary, more binary"

#: Rows a block sends: its sorted distinct keys (unsigned 64 bits) and one entry of further data for each.
Question = Callable[[dict], tuple[np.ndarray, np.ndarray]]
#: What a slice answers: from all keys that came in and their further data, one value for each.
Answer = Callable[[np.ndarray, np.ndarray], np.ndarray]


#: The block number under which slices report on themselves.
REPORT = -1


def ask(blocks: DataFrame, question: Question, answer: Answer, slices: int, more: type, answers: type,
        report: Answer | None = None) -> DataFrame:
    """Send every block's keys to slices of the key range; rows ``(slice, block, answer)``, answers in key order.

    With ``report``, each slice adds a row for block ``REPORT`` holding the whole numbers it gives, as comma-joined text.
    """
    edges = np.array([(i << 64) // slices for i in range(1, slices)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            keys, extra = question(row)
            ends = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            parts = [(s, a, b) for s, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            some = -(-len(parts) // _BATCHES) or 1
            for group in (parts[i:i + some] for i in range(0, len(parts), some)):
                yield pa.RecordBatch.from_arrays([
                    pa.array([s for s, _, _ in group], pa.int64()),
                    pa.array([row["block"]] * len(group), pa.int64()),
                    pa.array([pack_sorted(keys[a:b]) for _, a, b in group], pa.binary()),
                    pa.array([pack_small(extra[a:b]) for _, a, b in group], pa.binary()),
                ], ["slice", "block", "keys", "more"])

    def combine(sent: pa.Table) -> pa.Table:
        keys = [unpack_sorted(x.as_buffer()) for x in sent["keys"]]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        keys = np.concatenate(keys)
        extra = np.concatenate([unpack_small(x.as_buffer(), more) for x in sent["more"]])
        found = [pack_small(x) for x in np.split(answer(keys, extra).astype(answers), ends)]
        numbers, blocks = sent["slice"].to_pylist(), sent["block"].to_pylist()
        if report is not None:
            numbers, blocks = [*numbers, numbers[0]], [*blocks, REPORT]
            found.append(",".join(map(str, report(keys, extra).tolist())).encode())
        return pa.table({"slice": pa.array(numbers, pa.int64()), "block": pa.array(blocks, pa.int64()),
                         "answer": pa.array(found, pa.binary())})

    sent = blocks.mapInArrow(send, _SENT)
    return sent.groupBy("slice").applyInArrow(combine, "slice long, block long, answer binary")


def with_answers(blocks: DataFrame, answers: DataFrame, name: str = "answers") -> DataFrame:
    """Each block's row with its answers in slice order; only the answers are shuffled."""
    lists = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slice", "answer"))).alias(name))
    lists = lists.withColumn(name, F.col(f"{name}.answer"))
    return blocks.join(lists.hint("shuffle_hash"), "block", "left")


def count_blocks(blocks: DataFrame) -> tuple[int, int]:
    """The number of blocks and the bytes of text in them."""
    size = F.aggregate("text", F.lit(0).cast("long"), lambda n, t: n + F.coalesce(F.octet_length(t), F.lit(0)))
    row = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return row[0], row[1]


def answers_of(row: dict, kind: type, name: str = "answers") -> np.ndarray:
    """The answers to a block's keys, one for each sorted distinct key."""
    parts = [unpack_small(x.as_buffer(), kind) for x in row[name]] if row[name] is not None else []
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each row as a dictionary: lists as Arrow arrays, the rest as Python values."""
    for batch in batches:
        for i in range(len(batch)):
            row = {}
            for name, column in zip(batch.schema.names, batch.columns):
                value = column[i]
                row[name] = value.values if isinstance(value, pa.ListScalar) else value.as_py()
            yield row


def totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each key, the sum of the counts of all equal keys."""
    order = np.argsort(keys, kind="stable")  # quick where sorted keys follow one another
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    begins = np.flatnonzero(new)
    del ordered, new
    sums = np.add.reduceat(counts[order].astype(np.int64), begins) if len(keys) else np.zeros(0, np.int64)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(sums, np.diff(begins, append=len(keys)))
    return out


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in order; for many keys, sorting them is faster than the hash table of ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]
