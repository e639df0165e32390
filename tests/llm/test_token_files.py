"""Token files against the plain tokenizer: order, places, ids, and decoding of single documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gapmap.session import run_dir
from llm.queries import tokenizer_file
from llm.token_files import Grammar, read_token_files, write_token_files

#: Invented texts with nulls, copies, white space, other scripts, a long one and a repeated row.
ROWS = [(7, "One two three."), (3, None), (5, ""), (None, "no key"), (2, "a " * 5000), (9, "Straße  naïve\n\n 東京 🙂"), (7, "One two three."),
        (1, " \t\n "), (4, "x"), *((i, f"line {i % 7} of the same kind, " * (i % 5 + 1)) for i in range(20, 400))]


@pytest.fixture(scope="module")
def files(spark):
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in ROWS], "doc_id long, text string, tokens string, start int")
    path = run_dir(spark, "token_files")
    write_token_files(docs.repartition(5), path, tokenizer_file(), end=0)
    return path


def test_files_hold_all_ids_in_key_order(spark, files):
    plain = Tokenizer.from_file(tokenizer_file())
    start, expected = 0, []
    for key, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0])):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((key, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = sorted(read_token_files(spark, files).collect(), key=lambda row: row.start)
    assert [(r.key, r.start, r.n_tokens, bytes(r.tokens)) for r in found] == expected


def test_single_documents_are_read_alone(spark, files):
    whole = {(r.key, r.start): bytes(r.tokens) for r in read_token_files(spark, files).collect()}
    some = read_token_files(spark, files, spark.createDataFrame([(7,), (2,), (399,), (12345,)], "doc_id long")).collect()
    assert sorted(r.key for r in some) == [2, 7, 7, 399]
    assert all(whole[r.key, r.start] == bytes(r.tokens) for r in some)


def test_an_empty_table_gives_no_documents(spark):
    path = run_dir(spark, "token_files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file(), end=0)
    assert read_token_files(spark, path).collect() == []


@pytest.mark.parametrize("kind", ["few", "many", "runs", "one", "none"])
def test_grammars_give_every_span_back(kind):
    rng = random.Random(3)
    ids = np.array({
        "few": [rng.randrange(3) for _ in range(5000)],
        "many": [int(rng.paretovariate(0.5)) % 50000 for _ in range(20000)],
        "runs": [x for _ in range(300) for x in [rng.randrange(4)] * rng.randrange(1, 60)],
        "one": [4],
        "none": [],
    }[kind], np.uint32)
    grammar = Grammar.of(ids)
    assert len(grammar.symbols) <= len(ids)
    if kind == "runs":
        assert len(grammar.symbols) < len(ids) / 4
    spans = np.sort(np.array([[rng.randrange(len(ids) + 1) for _ in "ab"] for _ in range(200)]), axis=1)
    assert all((found == ids[a:b]).all() for found, (a, b) in zip(grammar.decode(spans), spans.tolist(), strict=True))
