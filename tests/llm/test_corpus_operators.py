"""Corpus operators against plain versions of what they compute, on small invented texts with odd rows."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm import blocks, language_model, line_dedup, near_duplicates, quality, repeated_passages
from llm.components import connected_components
from llm.decontamination import find_benchmark_passages
from llm.language_model import score_texts
from llm.packing import _best_fit, _patterns, place_pieces, token_pieces
from llm.queries import tokenizer_file
from llm.repeated_passages import remove_repeated_passages
from llm.secrets import RULES, find_secrets, trigram_query
from llm.url_trust import UrlRule, judge_urls
from llm.words import find_words, window_hashes

SPACED = re.compile("[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented_texts() -> list[str | None]:
    """Made-up prose: copies, near copies, shared passages, repeats, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ka", "to", "É", "mi", "Ru", "né", "x"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: "".join(word() + rng.choice([" ", " ", " ", "  ", "\n", "\t", ", "]) for _ in range(n))
    passage = prose(45)
    texts = [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [texts[3]] * 3 + [prose(20) + "\n" + passage + "\n" + prose(15) for _ in range(6)]
    base = prose(200).split(" ")
    for i in range(8):
        near = list(base)
        near[i * 7] = "changed"
        texts.append(" ".join(near))
    return [*texts, None, "", " \n\t ", "one", "one two", "Two one", "a " * 3000, (prose(30) + "\n") * 3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i, "clash") for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long, kept string").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented_texts()))


def test_repeated_passages_are_cut_everywhere(docs, texts):
    words, width = {i: SPACED.findall(t or "") for i, t in texts.items()}, 35
    seen = Counter(tuple(w[k:k + width]) for w in words.values() for k in range(len(w) - width + 1))
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if seen[tuple(w[k:k + width])] > 1:
                gone.update(range(k, k + width))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].kept, got[i].n_words, got[i].n_removed) == (kept, len(w), len(gone))


def test_repeated_rows_count_as_repeats(spark):
    text = " ".join(map(str, range(40)))
    rows = remove_repeated_passages(spark.createDataFrame([(1, text), (1, text)], "doc_id int, text string")).collect()
    assert [r.kept for r in rows] == ["", ""]


@pytest.mark.parametrize("order", [None, 2, 3])
def test_scores_follow_the_smoothed_counts(docs, texts, order):
    tokens = {i: [*SPACED.findall(lower(t)), None] for i, t in texts.items()}
    learnt = {i for i in texts if i % 3}
    longest = order or 3
    seen = Counter(tuple(w[k:k + n]) for i in learnt for w in [tokens[i]] for n in range(1, longest + 1) for k in range(len(w) - n + 1))
    total, types = sum(n for gram, n in seen.items() if len(gram) == 1), sum(len(gram) == 1 for gram in seen)
    options = {"order": order} if order else {}
    for r in score_texts(docs, F.col("doc_id") % 3 != 0, weight=7.0, **options).collect():
        unigram = score = 0.0
        words = tokens[r.doc_id]
        for k, w in enumerate(words):
            chance = (seen[w,] + 1) / (total + types + 1)
            unigram += math.log10(chance)
            for n in range(1, min(k, longest - 1) + 1):
                before = tuple(words[k - n:k])
                chance = (seen[*before, w] + 7 * chance) / (seen[before] + 7)
            score += math.log10(chance)
        assert r.unigram_score == pytest.approx(unigram) and r.score == pytest.approx(score)
        assert (r.train_tokens, r.n_tokens) == (total, len(words))
        assert r.n_known == sum(seen[w,] > 0 for w in words)


def test_counting_a_block_takes_little_memory():
    """Six workers share an executor, so a block's n-grams must not take many times the size of its text."""
    rng = np.random.default_rng(3)  # invented texts of random numbers as words
    texts = pa.array([" ".join(map(str, rng.integers(10_000, 99_999, 1000))) for _ in range(700)])
    row = {"text": texts, "key": pa.StructArray.from_arrays([pa.array(range(700)), pa.array([i % 7 > 0 for i in range(700)])], ["key", "learn"])}
    tracemalloc.start()
    try:
        keys, counts = language_model._counted(row, 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 17 * texts.nbytes
    assert counts.sum() == 600 * (1001 + 1000 + 999) and (keys[1:] > keys[:-1]).all()


@pytest.mark.parametrize("most", [0, 1, 255, 256, 70_000, 2**40, 2**64 - 1])
def test_small_numbers_are_sent_in_few_bytes(most):
    numbers = np.array([0, most, most // 2, 0], np.uint64)
    data = blocks.pack_small(numbers)
    assert blocks.unpack_small(data, np.uint64).tolist() == numbers.tolist()
    assert len(data) == 1 + 4 * max(1, -(-most.bit_length() // 8))


def test_chances_after_a_word_add_up_to_one():
    one, two, weight = Counter("aabbbc"), Counter({"ab": 2, "bb": 1}), 5
    total = sum(one.values()) + len(one) + 1
    after_a = [(two["a" + w] + weight * (one[w] + 1) / total) / (one["a"] + weight) for w in "abc?"]
    assert sum(after_a) == pytest.approx((2 + weight) / (one["a"] + weight))


@pytest.mark.parametrize("block_bytes", [16 << 20, 500])
def test_near_duplicates_equal_all_pairs(docs, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)  # small blocks split the groups
    sets = {}
    for i, t in texts.items():
        w = SPACED.findall(lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    component[i] = min(component[i], component[j])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component, r.kept) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 300: 300, 301: 300}


def test_benchmark_passages_equal_plain_search(spark, docs, texts):
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    items = [(1, texts[0]), (2, " ".join(words(texts[5])[2:30])), (3, "one two"), (4, None), (5, "!!"), (6, "ONE, two"), (7, texts[50])]
    windows = [(k, w[i:i + 10]) for k, t in items if (w := words(t)) for i in range(max(1, len(w) - 9))]
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == [*docs.columns, "found"]
    for r in found.collect():
        w, hits, keys = words(texts[r.doc_id]), set(), set()
        for key, window in windows:
            for i in range(len(w) - len(window) + 1):
                if w[i:i + len(window)] == window:
                    hits.update(range(i, i + len(window)))
                    keys.add(key)
        assert (r.found.n_words, r.found.hits, set(r.found["items"])) == (len(w), sorted(hits), keys)


def test_quality_measures_and_shared_lines(spark, docs, texts):
    for r in quality.judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        w, places = SPACED.findall(text), {}
        for k in range(len(w) - 4):
            places.setdefault(tuple(w[k:k + 5]), []).append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    own = " ".join(f"w{i}" for i in range(12))
    notice = "Read OUR terms 2024 before you go on to the next page of this site"
    rows = [(i, f"{own} {'abcde'[i]}\n{notice}", "h") for i in range(5)] + [(9, notice + "\nmore", "h"), (10, notice, "other")]
    shared = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = quality.judge_quality(shared, most_documents=3)
    assert {r.doc_id: r.kept for r in judged.collect()} == {**{i: True for i in range(5)}, 9: False, 10: True}
    left = {r.doc_id: r.text for r in quality.remove_lines(shared, judged).collect()}
    assert left[0] == rows[0][1] and left[1] == f"{own} b" and 9 not in left


def test_pieces_hold_all_tokens_and_fill_sequences(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = token_pieces(docs, tokenizer_file(), 64, 2)
    rows = sorted(place_pieces(pieces, 64).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in texts.items():
        mine = [r for r in rows if r.doc_id == i]
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in mine]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in mine] == [sum(r.length for r in mine[:k]) for k in range(len(mine))]
        assert all(r.length == 64 for r in mine[1:])
    end = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 64


def test_patterns_use_every_piece_once():
    counts = np.bincount(np.random.default_rng(1).integers(1, 101, 5000), minlength=101)
    plan = _patterns(counts)
    used = Counter()
    for sizes, n in plan:
        assert sum(sizes) <= 100
        used.update({x: n * sizes.count(x) for x in set(sizes)})
    assert [used[i] for i in range(101)] == counts.tolist()
    assert sum(n for _, n in plan) <= sum(n for _, n in _best_fit(100, counts))


def test_secrets_are_found_at_their_places(spark):
    # Invented credentials for this test.
    rows = [(1, 'é Token: "abcdef12" x'), (2, "secret=token:longvalue"), (3, "AKIA" + "Q" * 16 + " AKIAX"), (4, "0" * 24 + " " + "a" * 23),
            (5, None), (6, ""), (7, "API_KEY = abc, passwd=a.b/c=d-e"), (8, "login at ftp://me:pw@host"), (8, "no secret")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.secrets]) for r in found)
    assert spans == [(1, [("assign", 2, 18)]), (2, []), (3, [("access", 0, 20)]), (4, [("hex", 0, 24)]), (5, []), (6, []),
                     (7, [("assign", 15, 31)]), (8, []), (8, [("login", 9, 21)])]
    assert trigram_query("ab(cd|ef)g+") == [[frozenset({"abc", "bcd"}), frozenset({"abe", "bef"})]]
    assert [r.kind for r in RULES if not trigram_query(r.pattern)] == ["hex"]


def test_urls_follow_rules_then_trust(spark):
    link = '<a class=x href="http://bad.zz/spam">x</a>'
    rows = [(1, "https://A.bad.zz/spam?x", ""), (2, "http://bad.zz", ""), (3, "x://good.zz/ok/1", ""), (4, None, None), (5, "no address", ""),
            (6, "http://fan.yy/1", link), (7, "http://new.yy/", "")]
    rules = (UrlRule("block", "zz", "/"), UrlRule("allow", "good.zz", "/ok"))
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules=rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.bad.zz", "/spam", "zz/", "block")
    assert (got[2].path, got[2].rule) == ("", None)
    assert (got[3].rule, got[3].verdict) == ("good.zz/ok", "allow")
    assert [(got[i].host, got[i].verdict) for i in (4, 5)] == [("", "allow")] * 2
    assert got[6].distrust > got[7].distrust == 0


def test_hosts_that_link_only_to_blocked_ones_are_blocked_however_many(spark):
    page = lambda *hosts: "".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    linkers = {"two": ["bad.zz"] * 2, "many": ["worse.zz"] * 30, "mixed": ["bad.zz", "a.yy", "b.yy", "c.yy"]}
    rows = [(1, "http://bad.zz/", ""), (2, "http://worse.zz/", ""), (3, "http://mixed.yy/", page(*linkers["mixed"]))]
    rows += [(10 + i, f"http://fan{i}.yy/", page(h)) for i, h in enumerate(linkers["two"] + linkers["many"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = judge_urls(pages, rules=(UrlRule("block", "zz", "/"),)).collect()
    assert {r.host for r in got if r.verdict == "allow"} == {"mixed.yy"}


def test_one_of_each_group_of_similar_lines_stays(spark):
    line = "the quick brown fox jumps over the lazy dog and runs far away from every hunter in the big old forest tonight"
    rows = [(1, f"{line}\nown line one"), (2, f"  {line.upper()} \n\nanother line\nanother line"), (3, line + " again"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = line_dedup.repeated_lines(docs)
    assert {r.doc_id: r.removed for r in removed.collect()} == {2: [0, 3], 3: [0]}
    left = {r.doc_id: r.text for r in line_dedup.remove_lines(docs, removed).collect()}
    assert left == {1: rows[0][1], 2: "\nanother line", 3: "", 4: None, 5: ""}


def test_lines_are_compared_at_every_character(spark):
    # Made-up lines: addresses that differ only late in their one word, and a line with one word changed.
    names = ["annual-report-of-the-board", "map/of/rivers", "q?x=81&y=77", "Ünïcode😀😀"]
    line = "every morning the old baker carries warm loaves down to the small harbour market"
    rows = [*enumerate([f"https://example.com/{x}" for x in names]), (10, line), (11, line.replace("warm", "cold")), (12, "ab"), (13, "abc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()} == {11: [0]}


def test_the_tasks_that_read_texts_store_their_lines(spark, monkeypatch):
    stored, plans = line_dedup.written_in_buckets, {}

    def spy(df, *args):
        plans[tuple(df.columns)] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, *args)

    monkeypatch.setattr(line_dedup, "written_in_buckets", spy)
    docs = spark.createDataFrame([(1, "one line\nanother"), (2, "one line")], "doc_id long, text string")
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()} == {2: [0]}
    assert "Exchange" not in plans["line", "plain"]


def test_a_shingle_takes_part_in_few_values_of_a_signature(spark):
    # Made-up hashes: a long line, whose parts all have shingles, and one with a single shingle.
    rng = random.Random(3)
    hashed = [(1, rng.randrange(-2**63, 2**63)) for _ in range(400)] + [(2, 12345)]
    rows = line_dedup._signatures(spark.createDataFrame(hashed, "line long, h long")).collect()
    values = {r.line: r["values"] for r in rows}
    assert all(None not in x and len(x) == line_dedup.BANDS * line_dedup.BAND_VALUES for x in values.values())
    assert len(set(values[1])) == len(values[1])
    assert len(set(values[2])) > len(values[2]) - line_dedup.PARTS  # empty parts borrow different values


def test_similar_lines_are_linked_whatever_else_shares_their_bands(spark):
    # Made-up lines: families with one stem and ends of their own, so many are similar to some of their family only.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    lines = []
    for _ in range(150):
        stem = [word() for _ in range(24)]
        for _ in range(4):
            cut = rng.randrange(7)
            lines.append(" ".join(stem[cut:] + [word() for _ in range(rng.randrange(4))]))
    sets = [{x[i:i + 5] for i in range(len(x) - 4)} for x in lines]
    similar = {(i, j) for i in range(len(lines)) for j in range(i) if 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j])}
    links = line_dedup.line_links(spark.createDataFrame(list(enumerate(lines)), "line long, plain string"))
    assert {(max(r), min(r)) for r in links.collect()} <= similar
    group = {r.node: r.component for r in connected_components(links).collect()}
    found = sum(group.get(i, i) == group.get(j, j) for i, j in similar)
    assert len(similar) > 200 and found >= 0.98 * len(similar)


@pytest.mark.parametrize("block_lines", [64, 5])
def test_clusters_that_share_a_band_are_all_linked(spark, block_lines, monkeypatch):
    # Made-up licence lines: one stem, twenty clusters of three with an end of their own; one band holds them all.
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block_lines)  # small blocks split the group
    signed = line_dedup._signed
    monkeypatch.setattr(line_dedup, "_signed", lambda lines: signed(lines).withColumn("bands", F.array(F.lit(1).cast("long"))))
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    stem, ends = letters(40), [letters(40) for _ in range(20)]
    lines = [(3 * i + j, f"{stem} {end} {j}") for i, end in enumerate(ends) for j in range(3)]
    links = line_dedup.line_links(spark.createDataFrame(lines, "line long, plain string"))
    assert {r.node: r.component for r in connected_components(links).collect()} == {i: i - i % 3 for i in range(60)}


def test_only_words_of_suspect_windows_are_hashed_again(monkeypatch):
    words = find_words(pa.array([" ".join(str(i * i) for i in range(300)), None, "a b", " ".join(map(str, range(90)))]))
    start = np.array([3, 4, 5, 200, 310])
    expected = window_hashes(words.hashes(2), 35, 11)[start].astype(np.uint32)
    hashed, span_hashes = [], repeated_passages.span_hashes
    monkeypatch.setattr(repeated_passages, "span_hashes", lambda data, start, *args: hashed.append(len(start)) or span_hashes(data, start, *args))
    assert repeated_passages.second_hashes(words, start, 35).tolist() == expected.tolist()
    assert hashed == [37 + 35 + 35]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeated_passages(docs), score_texts(docs, F.lit(True)), near_duplicates.near_duplicates(docs),
                   find_benchmark_passages(docs, items), quality.judge_quality(docs), find_secrets(docs), line_dedup.repeated_lines(docs),
                   place_pieces(token_pieces(docs, tokenizer_file(), 64, 2), 64)):
        assert result.count() == 0
