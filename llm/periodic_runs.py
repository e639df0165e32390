"""Finding and collapsing stretches of a text that repeat a few words over and over.

A run is a longest stretch in which words ``period`` apart are equal. Runs are found with a suffix automaton: its states stand for
the substrings of a word sequence, and each state's suffix link leads to a shorter suffix. When a word is appended, the substrings
that now end here are those on the path from the newest state to the root. That path is recoloured with the new end, as the access
operation of a link-cut tree does, and every segment of one colour that it meets tells how far back the longest of its
substrings ended last. If that distance fits often enough into the substring, both ends lie in one run.

The automaton costs some microseconds a word, so it only sees stretches where runs can be: four words in a row must have occurred
shortly before, and so must the words around them. This leaves out no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.repeated_passages import kept_words
from llm.words import covered, find_words, mix, small_batches, word_values

#: A run has at least this many words and repeats its period this often.
LEAST_WORDS, LEAST_REPEATS = 6, 4

#: Words in a row whose last occurrence tells where runs can be.
_GRAM = 4


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and greatest substring lengths of all states, and the state of each prefix; state 0 is the root."""
    arcs: list[dict[int, int]] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for word in words:
        new = len(link)
        arcs.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in arcs[at]:
            arcs[at][word] = new
            at = link[at]
        if at >= 0:
            after = arcs[at][word]
            if length[after] != length[at] + 1:
                copy = len(link)
                arcs.append(arcs[after].copy())
                length.append(length[at] + 1)
                link.append(link[after])
                link[after] = copy
                while at >= 0 and arcs[at].get(word) == after:
                    arcs[at][word] = copy
                    at = link[at]
                after = copy
            link[new] = after
        prefixes.append(new)
        last = new
    return link, length, prefixes


def _heads(link: list[int], length: list[int]) -> list[int]:
    """The state nearest the root on each state's heavy path; any path to the root crosses few of these."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy, head = [1] * len(link), [0] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in order[1:]:
        above = link[state]
        head[state] = head[above] if heavy[above] == state and above else state
    return head


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a word sequence by start and period, ``period`` being the smallest of each run."""
    link, length, prefixes = _automaton(words)
    head, runs, reached, n = _heads(link, length), [], {}, len(words)
    # The coloured segments of each heavy path, the one nearest the root last: length at its far end, and last end.
    colours: dict[int, list[tuple[int, int]]] = {}
    for end, state in enumerate(prefixes):
        while state > 0:
            top = head[state]
            path, size = colours.setdefault(top, []), length[state]
            while path:
                far, before = path[-1]
                repeated, period = min(far, size), end - before
                if repeated >= (LEAST_REPEATS - 1) * period and repeated + period >= LEAST_WORDS and end >= reached.get(period, 0):
                    first, stop = end - repeated - period + 1, end + 1
                    while first and words[first - 1] == words[first - 1 + period]:
                        first -= 1
                    while stop < n and words[stop] == words[stop - period]:
                        stop += 1
                    reached[period] = stop
                    runs.append((first, stop - first, period))
                if far <= size:
                    path.pop()
                if far >= size:
                    break
            path.append((size, end))
            state = link[top]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _stretches(ids: np.ndarray, row: np.ndarray, first: np.ndarray, whole: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of disjoint stretches that hold all runs. ``whole`` tells where ``_GRAM`` words of one text begin."""
    at = np.flatnonzero(whole)
    key = row[at].astype(np.uint64)
    for i in range(_GRAM):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + ids[at + i].astype(np.uint64))
    # Place and key share a number, so that plain sorting puts the places of a key in order. Different keys that look equal do no harm.
    bits = np.uint64(len(ids).bit_length())
    order = np.sort(key >> bits << bits | at.astype(np.uint64))
    place, key = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), order >> bits
    back = np.zeros(len(ids), np.int64)
    again = key[1:] == key[:-1]
    back[place[1:][again]] = (place[1:] - place[:-1])[again]
    at = np.flatnonzero(back)
    back, begins, ends, most = back[at], [], [], 1
    while len(at):
        # Of a run with a period up to ``most`` but over half of it, so many places in a row have occurred within ``most`` words.
        near = at[back <= most]
        cuts = np.flatnonzero(np.diff(near, prepend=-2) > 1)
        size = np.diff(np.append(cuts, len(near)))
        long = size >= max(LEAST_WORDS - most - _GRAM + 1, (LEAST_REPEATS - 1) * (most // 2 + 1) - _GRAM + 1)
        start = near[cuts[long]]
        begins.append(np.maximum(start - most, first[row[start]]))
        ends.append(start + size[long] + _GRAM - 1)
        if most >= back.max():
            break
        most *= 2
    if begins:
        begins, ends = np.concatenate(begins), np.concatenate(ends)
        order = np.argsort(begins, kind="stable")
        begins, reach = begins[order], np.maximum.accumulate(ends[order])
        new = np.flatnonzero(np.append(True, begins[1:] >= reach[:-1])[:len(begins)])
        yield from zip(begins[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist() if len(new) else [])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    Words are separated by white space. A run has at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` times its period, and no
    neighbouring word continues it. Runs may overlap; a word goes if it lies in any run after that run's first period. Returns
    for each row ``key``, ``runs`` (start, length and period in words, by start and period) and ``kept``, the words left, joined
    by one space. A null or blank text has no runs and keeps the empty string. Repeated rows stay, other columns are ignored, and an
    empty table gives an empty result. Texts are judged whole; memory grows with the longest stretch that repeats itself.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 4 << 20):
            words = find_words(batch.column(1))
            ids = word_values(words).dictionary_encode().indices.to_numpy()
            found = [np.zeros((0, 3), np.int64)]
            for begin, end in _stretches(ids, words.row, words.first, words.fits(_GRAM)):
                runs = find_runs(ids[begin:end].tolist())
                found.append(np.array(runs, np.int64).reshape(-1, 3) + [begin, 0, 0])
            start, length, period = np.concatenate(found).T
            # Stretches come in order, so the runs do too.
            row = words.row[start]
            struct = pa.StructArray.from_arrays([pa.array(start - words.first[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            cuts = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32))
            gone = covered(len(words), start + period, length - period)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(cuts, struct), kept_words(words, ~gone)], [key, "runs", "kept"])

    run = T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")])
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("runs", T.ArrayType(run)), T.StructField("kept", T.StringType())])
    return docs.select(key, F.col(text).cast("string")).mapInArrow(find, schema)
