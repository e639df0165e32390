"""Sentiment scores follow the compound-score rules exactly, on real and made-up text."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gapmap.functions import sentiment
from gapmap.functions.sentiment import DEFAULT_LEXICON, add_sentiment, lexicon_of, with_named_emoji
from gapmap.functions.text import clean_text
from gapmap.plans.sentiment import lexicon_sentiment_monthly, venue_vs_stay_monthly
from plain_sentiment import clean, compound
from support import odd_root

# Made-up review sentences, one per rule.
SENTENCES = [
    "The food was good.",
    "The food was not good.",
    "The food was very good!",
    "The food was VERY GOOD but the room was BAD",
    "good but terrible",
    "no problem at all",
    "no good",
    "kind of good",
    "at least good",
    "least good",
    "never so good",
    "without doubt good",
    "Great!!! ??",
    "Great???? really",
    "isn't bad",
    "wasn't really good",
    "GOOD food, GREAT staff",
    "ALL CAPS EVERYWHERE GREAT",
    "hardly good",
    "really, really good",
    "",
    "   ",
    "!!!",
    "no",
    "nice <b>place</b> see http://x.y/z now",
]


@pytest.mark.parametrize("text", SENTENCES)
def test_sentence_matches_plain_rules(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    got = add_sentiment(df, "text").first()["sentiment"]
    assert got == pytest.approx(compound(clean(text)), abs=1e-4)


def test_each_different_word_is_looked_up_once(monkeypatch):
    looked_up, described = [], sentiment._described
    monkeypatch.setattr(sentiment, "_described", lambda word, lexicon: looked_up.append(word) or described(word, lexicon))
    totals = sentiment.word_totals(pa.array([["very", "good", "food"], None, []] * 500), DEFAULT_LEXICON)
    assert list(totals[:3]) == [pytest.approx(1.9 + 0.293), 0.0, 0.0] and len(totals) == 1500
    assert sorted(looked_up) == ["food", "good", "very"]


def test_rule_directions(spark):
    rows = spark.createDataFrame([(s,) for s in SENTENCES], "text string")
    scores = {r.text: r.sentiment for r in add_sentiment(rows, "text").collect()}
    assert scores["The food was good."] > 0
    assert scores["The food was not good."] < 0
    assert scores["The food was very good!"] > scores["The food was good."]
    assert scores["good but terrible"] < 0
    assert scores[""] == 0.0 and scores["   "] == 0.0 and scores["!!!"] == 0.0


def test_null_text_scores_zero(spark):
    df = spark.createDataFrame([(None,), ("",)], "text string")
    assert [r.sentiment for r in add_sentiment(df, "text").collect()] == [0.0, 0.0]


def _compare_table(spark, root, table, column):
    df = spark.read.parquet(f"{root}/{table}.parquet").select(F.col(column).alias("text"))
    scored = add_sentiment(df, "text").select("text", "sentiment", clean_text(F.col("text")).alias("clean"))
    bad = []
    for row in scored.collect():
        if row.clean != clean(row.text):
            bad.append(("clean", row.text))
        elif abs(row.sentiment - compound(clean(row.text))) > 1e-4:
            bad.append((row.sentiment, compound(clean(row.text)), row.text))
    assert not bad, bad[:3]


@pytest.mark.parametrize("table,column", [("review", "text"), ("stay_reviews", "comments"), ("tip", "text")])
def test_every_text_matches_plain_rules(spark, sf001, table, column):
    _compare_table(spark, sf001, table, column)


@pytest.mark.parametrize("table,column", [("review", "text"), ("stay_reviews", "comments")])
def test_odd_texts_match_plain_rules(spark, table, column):
    root = odd_root()
    if root is None:
        pytest.skip("no odd copy of the tables")
    _compare_table(spark, root, table, column)


def test_null_text_counts_in_the_mean(spark):
    from gapmap.operators.sentiment import monthly_sentiment

    df = spark.createDataFrame([(None, "2020-01-05"), ("text", "2020-01-06")], "text string, d string")
    scored = add_sentiment(df.withColumn("d", F.to_date("d")), "text").withColumn(
        "sentiment", F.when(F.col("text").isNull(), F.col("sentiment")).otherwise(F.lit(0.8))
    )
    row = monthly_sentiment(scored, "d", "avg", "n").first()
    assert (row.year_month, row.avg, row.n) == ("2020-01", pytest.approx(0.4), 2)


def test_hashed_lookup_gives_the_same_scores(spark, sf001):
    big = dict(DEFAULT_LEXICON)
    big.update({f"zzfiller{i}": 1.0 for i in range(600)})
    df = spark.read.parquet(f"{sf001}/review.parquet").select("review_id", "text")
    a = add_sentiment(df, "text", lexicon=big).select("review_id", F.col("sentiment").alias("a"))
    b = add_sentiment(df, "text").select("review_id", F.col("sentiment").alias("b"))
    assert a.join(b, "review_id").where("a != b").count() == 0


def test_zone_sentiment_gap_matches_brute_force(spark, sf001):
    import pandas as pd

    from gapmap.operators import zones
    from gapmap.plans.sentiment import zone_sentiment_gap

    got = {r.zone_id: r for r in zone_sentiment_gap(spark, sf001).collect()}
    grid = zones.grid_centres()

    def zone_of(lat, lon):
        return min(grid, key=lambda c: ((lat - c[1]) ** 2 + (lon - c[2]) ** 2, c[0]))[0]

    biz = pd.read_parquet(f"{sf001}/business.parquet")
    biz = biz[(biz.city == "Calder Springs") & biz.latitude.notna() & biz.longitude.notna()].drop_duplicates("business_id")
    biz_zone = {b: zone_of(a, o) for b, a, o in zip(biz.business_id, biz.latitude, biz.longitude)}
    lst = pd.read_parquet(f"{sf001}/listings.parquet")
    lst = lst[lst.latitude.notna() & lst.longitude.notna()].drop_duplicates("id")
    lst_zone = {i: zone_of(a, o) for i, a, o in zip(lst.id, lst.latitude, lst.longitude)}
    venue, stay = {}, {}
    for b, t in zip(*pd.read_parquet(f"{sf001}/review.parquet")[["business_id", "text"]].T.values):
        if b in biz_zone:
            venue.setdefault(biz_zone[b], []).append(compound(clean(t)))
    for i, t in zip(*pd.read_parquet(f"{sf001}/stay_reviews.parquet")[["listing_id", "comments"]].T.values):
        if i in lst_zone:
            stay.setdefault(lst_zone[i], []).append(compound(clean(t)))
    assert set(got) == set(venue) | set(stay)
    for z, row in got.items():
        if z in venue:
            assert row.venue_review_count == len(venue[z])
            assert row.venue_avg_sentiment == pytest.approx(sum(venue[z]) / len(venue[z]), abs=1e-9)
        if z in stay:
            assert row.stay_review_count == len(stay[z])
            assert row.stay_avg_sentiment == pytest.approx(sum(stay[z]) / len(stay[z]), abs=1e-9)


def test_zone_sentiment_monthly_sums_to_the_zone_totals(spark, sf001):
    from gapmap.plans.sentiment import zone_sentiment_gap, zone_sentiment_monthly

    monthly = zone_sentiment_monthly(spark, sf001)
    totals = {r.zone_id: r for r in zone_sentiment_gap(spark, sf001).collect()}
    sums = monthly.groupBy("zone_id").agg(
        F.sum("stay_review_count").alias("stay"),
        F.sum(F.col("stay_avg_sentiment") * F.col("stay_review_count")).alias("stay_total"),
    ).collect()
    for r in sums:
        if r.stay:
            assert r.stay == totals[r.zone_id].stay_review_count
            assert r.stay_total / r.stay == pytest.approx(totals[r.zone_id].stay_avg_sentiment, abs=1e-9)
    assert monthly.where("year_month is null and venue_review_count is not null").count() == 0


# A made-up lexicon with phrases and emoji, and scores worked out by hand: s / sqrt(s * s + 15).
PHRASES_AND_EMOJI = {"good": 2.0, "again": 1.0, "never again": -3.0, "not good": -1.0, "Naïve": -1.0, "😀": 1.0}


@pytest.mark.parametrize("text, score", [
    ("Never again, thanks", -0.6124),       # -3: the phrase, not its word "again"
    ("the food was not good", -0.25),       # -1: the phrase, not a negated "good"
    ("whatnot good", 0.4588),               # 2: phrases start and end at whole words
    ("naïve food", -0.25),                  # terms match in any case
    ("lunch😀😀, then home", 0.4588),        # 1 + 1: emoji count without spaces around them
    ("a good lunch", 0.4588),   # private-use characters in a text are ignored
    ("lunch then home", 0.0),
])
def test_phrases_and_emoji_count_as_words(spark, text, score):
    df = spark.createDataFrame([(text,)], "text string")
    assert add_sentiment(df, "text", lexicon=PHRASES_AND_EMOJI).first()["sentiment"] == score


def test_emoji_are_worth_the_words_of_their_names():
    lexicon = with_named_emoji({"grinning": 1.5, "crying": -2.0, "😿": 0.5})
    assert lexicon["😀"] == 1.5 and lexicon["😢"] == -2.0 and lexicon["😿"] == 0.5 and "🍕" not in lexicon


def test_lexicon_of_a_table_skips_empty_terms(spark):
    rows = [("good", 2.0), (None, 1.0), (" ", 1.0), ("bad", None), (" not good ", -1.0)]
    assert lexicon_of(spark.createDataFrame(rows, "term string, valence double")) == {"good": 2.0, "not good": -1.0}


def test_monthly_comparison_uses_the_lexicon_table(spark, sf001):
    rows = lexicon_sentiment_monthly(spark, sf001).collect()
    plain = {r.year_month: r for r in venue_vs_stay_monthly(spark, sf001).collect()}
    assert rows and {r.year_month for r in rows} == set(plain)
    assert all(r.yelp_review_count == plain[r.year_month].yelp_review_count for r in rows)
    assert any(r.yelp_avg_sentiment != plain[r.year_month].yelp_avg_sentiment for r in rows)
