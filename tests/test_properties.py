"""Property tests: cleaning and scoring agree with plain Python on generated text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapmap.functions.sentiment import BOOSTERS, DEFAULT_LEXICON, NEGATIONS, add_sentiment
from gapmap.functions.text import clean_text
from plain_sentiment import clean, compound

SPACES = ["\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", " ", "\x85", "\xa0", " ", " ", "　"]
PIECES = ["<", ">", "<b>", "</p>", "http://x.y/z?a=1", "www.site.test", "http", "www.", "a", "Bb", "é", "😀",
          "&amp;", "!", "?", ",", "'"] + SPACES
WORDS = (sorted(DEFAULT_LEXICON)[:30] + sorted(BOOSTERS)[:15] + list(NEGATIONS[:15])
         + ["but", "kind", "of", "least", "at", "very", "so", "this", "never", "without", "doubt", "or",
            "food", "room", "the", "!", "?", "!!!", "??", ":)", "10/10"])

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=30).map("".join), min_size=40, max_size=40)


def decorate(word: str, style: int) -> str:
    return [word, word.upper(), word.capitalize(), word + "!", "(" + word + ")", word + "..."][style]


sentences = st.lists(
    st.lists(st.tuples(st.sampled_from(WORDS), st.integers(0, 5)), min_size=0, max_size=12).map(
        lambda ws: " ".join(decorate(w, s) for w, s in ws)
    ),
    min_size=40, max_size=40,
)

FAST = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(texts)
def test_clean_text_matches_python_re(spark, batch):
    # Generated strings stand in for review text for the test.
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r.c for r in df.select(clean_text(F.col("t")).alias("c")).collect()]
    assert got == [clean(t) for t in batch]


@FAST
@given(sentences)
def test_scores_match_plain_rules(spark, batch):
    # Generated word sequences stand in for review text for the test.
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r.sentiment for r in add_sentiment(df, "t").collect()]
    want = [compound(clean(t)) for t in batch]
    assert all(abs(g - w) <= 1e-4 for g, w in zip(got, want)), [
        (t, g, w) for t, g, w in zip(batch, got, want) if abs(g - w) > 1e-4
    ][:3]
