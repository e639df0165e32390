"""Quality rules for web documents: repetition inside a text, and lines that many documents of a host share.

Lines are compared by a hash that ignores case, white space and digits' values. A line found in more documents of one
host than a limit is boilerplate; a document that is left with little text without such lines is depleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.storage import written
from llm.words import Words, again, covered, find_words, mix, small_batches, span_hashes, sums, window_hashes

#: Words in a window whose repeats inside a text count, and the most of a text that repeats may make up, in percent.
REPEAT_WINDOW, MOST_REPEATED = 5, 20
#: The fewest words of a document, before and after boilerplate is removed.
FEWEST_WORDS = 10
#: The least share of its words that a document keeps without boilerplate.
LEAST_LEFT = 0.2
#: A line in more different documents of a host than this is boilerplate.
MOST_DOCUMENTS = 20

_DIGITS = np.arange(256, dtype=np.uint8)
_DIGITS[48:58] = 48
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the lines with a word: first byte, byte after the last, first word."""
    start = np.union1d(words.offset[:-1], np.flatnonzero(words.data == 10) + 1)
    stop = np.append(start[1:], len(words.data))
    stop = np.where(words.data[stop - 1] == 10, stop - 1, stop) if len(words.data) else stop
    line = np.searchsorted(start, words.start, "right") - 1
    line, first = np.unique(line, return_index=True)
    return start[line], stop[line], first


def _line_keys(words: Words, first: np.ndarray) -> np.ndarray:
    """A signed hash of each line's words, in lower case and with all digits alike."""
    plain = find_words_like(words)
    place = np.arange(len(words)) - np.repeat(first, np.diff(first, append=len(words)))
    return mix(np.add.reduceat(mix(plain + place.astype(np.uint64)), first)).view(np.int64) if len(first) else first


def find_words_like(words: Words) -> np.ndarray:
    data = _DIGITS[words.data]
    capital = (data >= 65) & (data <= 90)
    return span_hashes(data + capital * np.uint8(32), words.start, words.end)


def measure(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """Word and line statistics of each text, and its distinct lines.

    Returns ``key``, ``host``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``content`` (a hash of
    the words) and ``lines`` (hash and number of words of each distinct line). Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            words = find_words(batch.column(2))
            hashes, row, first = words.hashes(), words.row.astype(np.uint64), words.first
            # Mixing in the text's number lets one sort find what repeats inside a text.
            windows = window_hashes(hashes, REPEAT_WINDOW)[words.fits(REPEAT_WINDOW)] + mix(row)[words.fits(REPEAT_WINDOW)]
            starts = np.flatnonzero(words.fits(REPEAT_WINDOW))[again(windows) | again(windows[::-1])[::-1]]
            begin, stop, word = _lines(words)
            copies = again(span_hashes(words.data, begin, stop) + mix(row[word]))
            many = np.diff(word, append=len(words))
            late = np.searchsorted(np.flatnonzero((words.data & 0xC0) == 0x80), words.offset)
            symbols = np.searchsorted(np.flatnonzero(_SYMBOLS[words.data]), words.offset)
            content = sums(mix(hashes + np.arange(len(words), dtype=np.uint64) - first[words.row].astype(np.uint64)).view(np.int64), first)
            order = np.lexsort((keys := _line_keys(words, word), words.row[word]))
            new = np.ones(len(order), bool)
            new[1:] = (keys[order][1:] != keys[order][:-1]) | (words.row[word][order][1:] != words.row[word][order][:-1])
            held = np.add.reduceat(many[order], np.flatnonzero(new)) if len(order) else many
            ends = np.searchsorted(words.row[word][order][new], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), *(pa.array(x.astype(np.int64)) for x in (
                    words.counts(), sums(words.end - words.start, first) - np.diff(late), np.diff(symbols),
                    sums(copies, np.searchsorted(words.row[word], np.arange(len(batch) + 1))),
                    sums(covered(len(words), starts, REPEAT_WINDOW), first), content)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(keys[order][new], pa.int64()), pa.array(held, pa.int64())], ["line", "words"])),
            ], schema.fieldNames())

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("host", T.StringType()),
        *(T.StructField(x, T.LongType()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content")),
        T.StructField("lines", T.ArrayType(T.StructType([T.StructField("line", T.LongType()), T.StructField("words", T.LongType())]))),
    ])
    return docs.select(key, F.col(host).cast("string"), F.col(text).cast("string")).mapInArrow(count, schema)


def judge_quality(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                  most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Measure each document and decide whether to keep it.

    Returns the measures of ``measure`` without its hashes, and ``base_failed`` (too few words, or too many of them in
    repeated windows), ``boilerplate`` (hashes of the lines to remove), ``n_left`` (words without those lines) and ``kept``.
    A line is boilerplate if more than ``most_documents`` texts of the host have it, equal texts counted once; the document
    with the smallest key keeps it, so that no line is lost for good. Documents without a host form one host. Rows with
    equal keys share their boilerplate.
    """
    measured = written(measure(docs, key, host, text), "quality")
    # The host goes into the line's hash; each different text adds one row for a line, so a hot line stays countable.
    lines = measured.select(key, "content", F.explode("lines").alias("l"),
                            F.coalesce(F.xxhash64("host"), F.lit(0)).alias("h"), F.col("host").isNull().alias("none"))
    lines = lines.select(key, "content", F.xxhash64("h", "none", "l.line").alias("hosted"), "l.line", "l.words")
    texts = lines.groupBy("hosted", "content").agg(F.min(key).alias("first"))
    common = texts.groupBy("hosted").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"))
    common = common.where(F.col("n") > most_documents).select("hosted", "first")
    removed = (lines.join(common, "hosted").where(F.col(key) != F.col("first"))
               .groupBy(key, "line").agg(F.max("words").alias("words"))
               .groupBy(key).agg(F.collect_list("line").alias("boilerplate"), F.sum("words").alias("gone")))
    judged = measured.drop("content", "lines").join(removed, key, "left")
    n, repeated, left = F.col("n_words"), F.col("n_repeat_words"), F.col("n_words") - F.coalesce("gone", F.lit(0))
    return judged.select(
        key, "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((n < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED * n)).alias("base_failed"),
        F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"), left.alias("n_left"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("n_left") >= FEWEST_WORDS) & (F.col("n_left") >= LEAST_LEFT * n))


def remove_lines(docs: DataFrame, judged: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, without their boilerplate lines; all columns stay."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            words = find_words(batch.column(at))
            begin, stop, first = _lines(words)
            gone, owner = batch.column(len(batch.columns) - 1), words.row[first]
            listed = np.repeat(np.arange(len(batch)), gone.value_lengths().to_numpy()).astype(np.uint64)
            wanted = mix(gone.flatten().to_numpy().view(np.uint64)) + mix(listed)
            drop = np.isin(mix(_line_keys(words, first).view(np.uint64)) + mix(owner.astype(np.uint64)), wanted)
            texts = batch.column(at).to_pylist()
            for row in np.unique(owner[drop]).tolist():
                mine = np.flatnonzero((owner == row) & ~drop)
                texts[row] = b"\n".join(words.data[a:b].tobytes() for a, b in zip(begin[mine], stop[mine])).decode()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:-1]], batch.schema.names[:-1])

    kept = judged.where("kept").select(F.col(key).alias("_kept"), F.col("boilerplate").alias("_boilerplate")).dropDuplicates(["_kept"])
    at = docs.columns.index(text)
    return docs.join(kept, F.col(key).eqNullSafe(F.col("_kept"))).drop("_kept").mapInArrow(cut, docs.schema)
