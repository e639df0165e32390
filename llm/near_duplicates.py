"""Near-duplicate documents by min-max hashing of word shingles.

A permutation of all shingles gives two values of a document's signature, the smallest and the largest of its own
shingles, so half the hash evaluations do. Documents that agree in one band of the signature are candidates; the links
between candidates are confirmed on their full shingle sets, and documents linked with one another form a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.components import connected_components
from llm.storage import written
from llm.words import scatter, find_words, mix, small_batches, sums, window_hashes

#: Bands of the signature and values in each: a pair at a similarity of 0.75 is missed once in 200,000 times.
BANDS, BAND_VALUES = 32, 4

#: Bytes of text of candidates that are compared in one task; larger groups are compared in pairs of blocks.
BLOCK_BYTES = 16 << 20


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, text by text, and where each text's begin.

    A text of fewer than ``width`` words has all its words as one shingle.
    """
    words = find_words(texts, lower=True)
    hashes, count = words.hashes(), words.counts()
    fits, row = words.fits(width), words.row
    keys, owner = [window_hashes(hashes, width)[fits]], [row[fits]]
    short = (count > 0) & (count < width)
    for size in np.unique(count[short]).tolist():
        texts_so_short = np.flatnonzero(count == size)
        keys.append(window_hashes(hashes, size, 100 + size)[words.first[texts_so_short]])
        owner.append(texts_so_short)
    keys, owner = np.concatenate(keys), np.concatenate(owner)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def sign(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``key``, ``n_shingles``, ``content`` (equal for equal shingle sets) and ``bands`` (null without shingles)."""
    turns = scatter(23, BANDS * BAND_VALUES // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 4 << 20):
            shingles, first = _shingles(batch.column(1), width)
            size = np.diff(first)
            some = np.flatnonzero(size)
            values = np.empty((len(some), BANDS * BAND_VALUES), np.uint64)
            for i, turn in enumerate(turns if len(some) else ()):
                turned = (shingles ^ (shingles >> np.uint64(29))) * turn
                turned ^= turned >> np.uint64(32)
                values[:, 2 * i] = np.minimum.reduceat(turned, first[some])
                values[:, 2 * i + 1] = np.maximum.reduceat(turned, first[some])
            bands = np.zeros((len(some), BANDS), np.uint64)
            for j in range(BAND_VALUES):
                bands = mix(bands * turns[0] + values[:, j::BAND_VALUES] + np.arange(BANDS, dtype=np.uint64))
            content = [sums(mix(shingles ^ x).view(np.int64), first) for x in turns[:2]]
            ends = np.concatenate([[0], np.cumsum(np.where(size > 0, BANDS, 0))])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(size, pa.int64()),
                pa.StructArray.from_arrays([pa.array(x) for x in content], ["a", "b"]),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel().view(np.int64))),
            ], [key, "n_shingles", "content", "bands"])

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("content", T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ])
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, schema)


def _components(shingles: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each text the number of a text that stands for its component, all links being looked at.

    The search goes from text to text and compares each one it reaches only with texts not reached yet, so a group of
    copies costs one comparison for each copy, not for each pair.
    """
    size = np.diff(first)
    label = np.full(len(size), -1)
    left, owner = shingles, np.repeat(np.arange(len(size)), size)  # of the texts not reached yet
    for root in range(len(size)):
        reached = [root] if label[root] < 0 else []
        label[reached] = root
        while reached:
            at = reached.pop()
            keep = label[owner] < 0
            left, owner = left[keep], owner[keep]
            if not len(left):
                break
            own = shingles[first[at]:first[at + 1]]
            near = np.minimum(np.searchsorted(own, left), len(own) - 1)
            common = np.bincount(owner[own[near] == left], minlength=len(size))
            linked = np.flatnonzero((common > 0) & (100 * common >= percent * (size + size[at] - common)))
            label[linked] = root
            reached.extend(linked.tolist())
    return label


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` of their union or more.

    Words are split at white space and lower-cased (A-Z only). Returns per document ``key``, ``n_shingles``,
    ``component`` (the smallest key that links lead to, its own included) and ``kept`` (true for that smallest one). Null or
    wordless texts have no shingles and are linked with nothing. Keys must be unique and not null; other columns are ignored.
    """
    signed = written(sign(docs, key, text, width), "near_duplicates")
    some = signed.where("n_shingles > 0")
    # Equal sets are one class; only its first document goes on, so large groups of copies end here.
    classes = some.groupBy("content").agg(F.min(key).alias("first"))
    member = some.select(key, "content").join(classes, "content").select(key, "first")
    first = some.join(classes.select(F.col("first").alias(key)), key, "left_semi")
    banded = first.select(F.col(key).alias("doc"), F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("doc").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(banded.join(heads.drop("n"), "band").select("doc", "head"))
    linked = _confirm(docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text")), groups, width, percent)
    component = F.coalesce("component", "first", key)
    return (signed.select(key, "n_shingles").join(member, key, "left")
            .join(linked.withColumnRenamed("doc", "first"), "first", "left")
            .select(key, "n_shingles", component.alias("component"), (F.col(key) == component).alias("kept")))


def _confirm(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Split groups of candidates into components of confirmed links: rows ``(doc, component)``."""
    texts = written(docs.join(groups.select(F.col("node").alias("doc"), F.col("component").alias("group")), "doc"), "near_duplicates")
    blocks = texts.groupBy("group").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int").alias("blocks"))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc")
        label = _components(*_shingles(group["text"], width), percent)
        return pa.table({"doc": group["doc"], "component": group["doc"].take(pa.array(label))})

    schema = T.StructType([T.StructField("doc", docs.schema["doc"].dataType), T.StructField("component", docs.schema["doc"].dataType)])
    whole = texts.join(blocks.where("blocks <= 1"), "group")
    linked = whole.groupBy("group").applyInArrow(link, schema)
    if blocks.where("blocks > 1").isEmpty():
        return linked
    # A group too large for one task is dealt into blocks; every two blocks meet in a task, so every pair does.
    split = texts.join(blocks.where("blocks > 1"), "group").withColumn("mine", F.pmod(F.xxhash64("doc"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = split.withColumn("other", other).where("mine != other").withColumn(
        "pair", F.array(F.least("mine", "other"), F.greatest("mine", "other")))
    return linked.union(connected_components(met.groupBy("group", "pair").applyInArrow(link, schema)))
