"""The source audit against exact counting in plain Python, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from llm import source_divergence
from llm.source_divergence import audit_sources, undominated


def plain_audit(rows, least_docs, top):
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        counts[lang, source].update(terms(text))
        docs[lang].update(set(terms(text)))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for l, s in counts if l == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            above = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def invented_rows():
    rng = random.Random(8)
    names = [chr(97 + i % 26) * (1 + i // 26) for i in range(200)] + ["É", "é", "ß", "東京", "ﬀ", "🙂"]
    weights = [1 / (i + 1) for i in range(len(names))]
    rows = []
    for i in range(900):
        source = rng.choice(["a", "a", "a", "b", "c", "É", None, "z" * 40])
        rng.shuffle(names) if i % 300 == 0 else None
        words = rng.choices(names, weights, k=rng.randrange(60))
        rows.append((rng.choice([" ", ", ", "1", "\n"]).join(w.upper() if rng.random() < 0.2 else w for w in words), rng.choice(["en", "en", "de", None]), source))
    return [*rows, *rows[:50], (None, "en", "only null"), ("", "xx", "p"), (None, "xx", "q"), ("123 456", "xx", None), ("alone", "yy", "r")]


@pytest.mark.parametrize("tile, slice_rows, top", [(256, 500_000, 50), (3, 40, 7)])
def test_audit_equals_exact_counting(spark, monkeypatch, tile, slice_rows, top):
    monkeypatch.setattr(source_divergence, "TILE", tile)
    monkeypatch.setattr(source_divergence, "SLICE_ROWS", slice_rows)
    rows = invented_rows()
    docs = spark.createDataFrame([(*row, "clash", i) for i, row in enumerate(rows)], "text string, lang string, source string, term string, n int")
    found = audit_sources(docs.repartition(4), least_docs=12, top=top).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_audit(rows, 12, top)


def test_an_empty_table_has_no_sources(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_undominated_rows_are_those_with_few_above_them():
    rng = random.Random(2)
    rows = [(f"t{i:04}", rng.randrange(30), rng.randrange(30)) for i in range(1500)]
    rng.shuffle(rows)
    term, n, lang_n = map(list, zip(*rows))
    found = undominated(pa.table({"term": term, "n": n, "lang_n": lang_n}), 5, step=100)
    names, n, lang_n = np.array(term), np.array(n), np.array(lang_n)
    above = [((n >= b) & (lang_n <= c) & (names < a)).sum() for a, b, c in rows]
    assert set(found["term"].to_pylist()) == {a for (a, _, _), k in zip(rows, above) if k < 5}
