"""Periodic runs against a search of every period at every place, on small invented texts."""

from __future__ import annotations

import random
import re

import pytest

from llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words):
    """Every longest stretch for every period; a stretch with a smaller period of its own isn't a run of the larger one."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(6, 4 * period) and not any(words[start + q:end] == words[start:end - q] for q in range(1, period)):
                runs.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def invented_words(rng, letters):
    words = []
    while len(words) < rng.randrange(80):
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
        words += (part * rng.randrange(1, 8))[:rng.randrange(1, 60)]
    return words


def test_runs_of_many_small_sequences():
    rng = random.Random(11)
    for n in range(3000):
        words = invented_words(rng, range(1 + n % 5))
        assert find_runs(words) == plain_runs(words), words


def test_a_long_run_takes_linear_time():
    assert find_runs([1] * 100_000) == [(0, 100_000, 1)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    join = lambda words: "".join(f"{w}{rng.choice([' ', ' ', '  ', chr(10), chr(9)])}" for w in words)
    texts = [join(invented_words(rng, ["a", "b", "É", "dd", "a,"][:2 + i % 4])) for i in range(300)]
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts += [join(prose(500) + prose(70) * 5 + prose(40) + ["x", "y"] * 30 + prose(9)) for _ in range(5)]
    return [*texts, None, "", " \n ", "one", "a a a a a", "a a a a a a", "ha " * 4000, "ha ha ha ha ha ha", "no break here " * 6]


def test_texts_keep_one_period_of_each_run(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "again"), (None, "b b b b b b b", None)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    expected = []
    for key, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((key, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    order = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.kept) for r in found), key=order) == sorted(expected, key=order)


def test_an_empty_table_has_no_runs(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
