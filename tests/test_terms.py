"""Lexicon terms in texts against a plain search of every text for every term."""

from __future__ import annotations

import random
from collections import Counter

from gapmap.operators.terms import texts_with_terms
from gapmap.plans.sentiment import sentiment_gap_drivers

TERMS = ["good", "Good food", "very good", "very", "very good food", "😀", "😀😀", "5-star", "a", "a a", "É", "...", "food.", "-", "", None, "straße", "$5", "not  ", "never seen"]


def holds(text, term):
    text, term = (text or "").lower(), (term or "").lower()
    # As in \p{L} and \p{Nd}.
    solid = lambda x: x.isalpha() or x.isdecimal()
    at = text.find(term) if term else -1
    while at >= 0:
        if not (at and solid(text[at - 1])) and not solid(text[at + len(term):at + len(term) + 1] or " "):
            return True
        at = text.find(term, at + 1)
    return False


def test_terms_are_found_as_by_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["good", "Good", "GOODness", "food", "very", " ", " ", " ", ".", "😀", "5", "-", "star", "a", "é", "É", "...", "$", "not", "Straße", "x", "\n"]
    texts = [(str(i % 4), "".join(rng.choices(parts, k=rng.randrange(30)))) for i in range(800)] + [("0", None), ("1", ""), ("2", "a" * 5000)]
    lexicon = spark.createDataFrame([(t, 1.0) for t in [*TERMS, "GOOD"]], "term string, valence double")
    found = texts_with_terms(spark.createDataFrame(texts, "month string, text string").repartition(3), lexicon, "month").collect()
    expected = Counter((m, t.lower()) for m, text in texts for t in TERMS if t and holds(text, t))
    assert {(r.month, r.term): r.texts for r in found} == expected


def test_an_empty_lexicon_finds_nothing(spark):
    lexicon = spark.createDataFrame([("",)], "term string")
    assert texts_with_terms(spark.createDataFrame([("m", "text")], "month string, text string"), lexicon, "month").collect() == []


def test_drivers_have_a_row_for_every_term_and_month(spark, sf0001):
    rows = sentiment_gap_drivers(spark, sf0001).collect()
    terms, months = {r.term for r in rows}, {r.year_month for r in rows}
    assert len(rows) == len(terms) * len(months) == len({(r.year_month, r.term) for r in rows})
    assert any(r.venue_reviews for r in rows) and any(r.stay_reviews == 0 for r in rows)
    assert all(abs(r.gap_contribution - r.valence * (r.stay_share - r.venue_share)) < 1e-12 for r in rows)
