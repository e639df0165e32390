"""Scoring texts by a smoothed n-gram language model learnt from the same corpus.

The model is a weighted backoff automaton. Its states are the word sequences seen in training; an arc leads on by a
word seen after the state, and a failure arc to the state without its first word, at the price of the backoff weight.
With Dirichlet smoothing, ``p(w | h) = (c(hw) + m p(w | h')) / (c(h) + m)``, where h' is h without its first word,
the weight of a failure arc is ``m / (c(h) + m)`` and all probabilities after a state add up to one.

No machine holds the automaton. Each block of texts asks for the counts of its own n-grams and builds the part of the
automaton that its texts walk through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.blocks import REPORT, answers_of, ask, count_blocks, distinct, rows_of, store_blocks, totals, with_answers
from llm.storage import written
from llm.words import find_words, small_batches, window_hashes

#: Stands for the end of a text, which counts as a token.
_END = np.uint64(0x5851F42D4C957F2D)
_ODD = np.uint64(1)

#: Bytes of text whose n-grams are held at once.
_AT_ONCE = 1 << 20


class _Tokens:
    """The token stream of some texts, and where each text begins in it."""

    def __init__(self, texts: pa.Array):
        words = find_words(texts, lower=True)
        self.tokens, self.sizes = np.insert(words.hashes(), words.first[1:], _END), words.counts() + 1
        self.first = np.cumsum(self.sizes) - self.sizes

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each token, the key of the ``size`` tokens that end with it, and whether these lie in one text."""
        inside = np.ones(len(self.tokens), bool)
        if size == 1:  # single tokens have odd keys, longer n-grams even ones
            return self.tokens | _ODD, inside
        for i in range(size - 1):
            inside[self.first[self.sizes > i] + i] = False
        ahead = window_hashes(self.tokens, size, size) & ~_ODD
        return np.concatenate([np.zeros(min(size - 1, len(ahead)), np.uint64), ahead])[:len(ahead)], inside


def _parts(row: dict) -> Iterator[pa.RecordBatch]:
    """The texts of a block, some at a time, with their keys and whether they are learnt from."""
    columns = [row["text"], row["key"].field("key"), row["key"].field("learn")]
    return small_batches([pa.RecordBatch.from_arrays(columns, ["text", "key", "learn"])], 0, _AT_ONCE)


def _add(keys: np.ndarray, counts: np.ndarray, more: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their counts, with those of further sorted distinct keys added."""
    at = np.searchsorted(keys, more)
    new = np.ones(len(more), bool)
    new[at < len(keys)] = keys[at[at < len(keys)]] != more[at < len(keys)]
    counts[at[~new]] += times[~new]
    return np.insert(keys, at[new], more[new]), np.insert(counts, at[new], times[new])


def _counted(row: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of a block's n-grams of up to ``order`` tokens, and how often each is learnt from."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    for part in _parts(row):
        tokens = _Tokens(part["text"])
        learnt = np.repeat(part["learn"].to_numpy(zero_copy_only=False), tokens.sizes)
        grams = [tokens.grams(size) for size in range(1, order + 1)]
        seen, times = np.unique(np.concatenate([gram[inside & learnt] for gram, inside in grams]), return_counts=True)
        other = distinct(np.concatenate([gram[inside & ~learnt] for gram, inside in grams]))
        keys, counts = _add(keys, counts, seen, times.astype(np.uint32))
        keys, counts = _add(keys, counts, other, np.zeros(len(other), np.uint32))
    return keys, counts


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, and any value for one that is not among the sorted ``keys``."""
    order = np.argsort(wanted)  # in order, neighbours are found near each other
    out = np.empty(len(wanted))
    out[order] = values[np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)]
    return out


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", order: int = 3,
                weight: float = 200.0) -> DataFrame:
    """Score every text by an n-gram model of the rows where ``learn`` holds.

    Texts are lower-cased (A-Z only) and split at white space; the end of a text is a token of its own, so a null or
    empty text has one token. ``order`` is the longest n-gram, ``weight`` the smoothing mass m of the shorter ones.
    Returns ``key``, ``learnt`` (false where ``learn`` is null), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``unigram_score`` (add-one smoothed single tokens) and ``score``, both log10 probabilities of the
    text. Every row is scored, repeated ones included; other columns are ignored.
    """
    rows = docs.select(F.struct(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn")).alias("key"),
                       F.col(text).alias("text"))
    blocks = store_blocks(rows, "key", "text", "language_model")

    def vocabulary(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Distinct tokens and all tokens in training."""
        single = (keys & _ODD == _ODD) & (counts > 0)
        return np.array([len(distinct(keys[single])), counts[single].sum(dtype=np.int64)])

    slices = max(1, count_blocks(blocks)[0])
    answers = written(ask(blocks, lambda row: _counted(row, order), totals, slices, np.uint32, np.uint64, vocabulary), "language_model")
    parts = F.split(F.col("answer").cast("string"), ",")
    sums = [F.coalesce(F.sum(parts[i].cast("long")), F.lit(0)) for i in range(2)]
    types, known = answers.where(F.col("block") == REPORT).agg(*sums).first()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            keys, counts = _counted(row, order)[0], answers_of(row, np.uint64)
            for part in _parts(row):
                tokens = _Tokens(part["text"])
                total = lambda values: np.add.reduceat(values, tokens.first)
                for size in range(1, order + 1):
                    gram, inside = tokens.grams(size)
                    count = np.where(inside, _found(keys, counts, gram), 0)
                    if size == 1:
                        chance = (count + 1) / (known + types + 1)
                        single, seen = total(np.log10(chance)), total((count > 0).astype(np.int64))
                    else:
                        # The state before a token is the n-gram that ended one token earlier, if it was ever seen.
                        state = np.where(inside, np.concatenate([[0], before[:-1]]), 0)
                        chance = (count + weight * chance) / (state + weight)
                    before = count
                yield pa.RecordBatch.from_arrays([
                    part["key"], part["learn"], pa.array(tokens.sizes, pa.int64()), pa.array(seen, pa.int64()),
                    pa.array(np.full(len(part), known), pa.int64()), pa.array(single), pa.array(total(np.log10(chance))),
                ], schema.fieldNames())

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("learnt", T.BooleanType()),
        *(T.StructField(x, T.LongType()) for x in ("n_tokens", "n_known", "train_tokens")),
        T.StructField("unigram_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
    ])
    return with_answers(blocks, answers).mapInArrow(walk, schema)
