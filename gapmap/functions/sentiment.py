"""Rule-based sentiment (VADER-style compound score) of text columns.

The score follows the published VADER method (Hutto and Gilbert, ICWSM 2014):
token valences from a lexicon, adjusted by boosters and dampeners in the three
preceding tokens, negation, emphasis by capitals, the contrastive "but",
exclamation and question marks, then normalised by ``s / sqrt(s^2 + 15)`` and
rounded to 4 places.

Texts are cleaned and split by native expressions.  The rules then work on whole
Arrow batches of words: each different word is looked up once, and only words of
the lexicon are weighed.  The lexicon is a parameter: ``DEFAULT_LEXICON`` is a small
one on VADER's -4..+4 scale; ``load_lexicon`` reads the full published
lexicon file when scores must equal the standard analyser.  A lexicon may also
hold phrases and emoji, which then count as one word each; ``with_named_emoji``
adds the emoji whose names hold words of the lexicon.
"""

from __future__ import annotations

import math
import re
import string
import sys
import unicodedata
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.functions.text import NON_WHITE_SPACE, WHITE_SPACE, clean_text

# Rule constants of the VADER method: booster step, capitals step, negation
# factor, the normalisation constant and the punctuation steps.
BOOST_STEP = 0.293
CAPS_STEP = 0.733
NEGATION_FACTOR = -0.74
NORMALISATION_ALPHA = 15.0
EXCLAMATION_STEP = 0.292
QUESTION_STEP = 0.18
QUESTION_CAP = 0.96

# A small lexicon of common review words: word -> mean valence on the -4..+4 scale.
DEFAULT_LEXICON: dict[str, float] = {
    "amazing": 2.8, "awesome": 3.1, "beautiful": 2.9, "best": 3.2, "clean": 1.7,
    "comfortable": 1.5, "cozy": 1.9, "delicious": 2.7, "enjoy": 2.2, "enjoyed": 2.3,
    "excellent": 2.7, "fantastic": 2.6, "favorite": 2.0, "fine": 0.8, "fresh": 1.3,
    "friendly": 2.2, "fun": 2.3, "glad": 2.0, "good": 1.9, "great": 3.1, "happy": 2.7,
    "helpful": 1.8, "kind": 2.4, "love": 3.2, "loved": 2.9, "lovely": 2.8, "nice": 1.8,
    "ok": 0.9, "okay": 0.9, "perfect": 2.7, "pleasant": 2.3, "recommend": 1.5,
    "super": 2.9, "thanks": 1.9, "welcoming": 2.0, "wonderful": 2.7,
    "annoying": -1.7, "awful": -2.0, "bad": -2.5, "boring": -1.3, "broken": -1.8,
    "cold": -0.8, "dirty": -1.9, "disappointing": -2.2, "disgusting": -2.4, "gross": -2.1,
    "hate": -2.7, "hated": -3.2, "horrible": -2.5, "mess": -1.5, "nasty": -2.6,
    "no": -1.2, "noisy": -1.2, "overpriced": -1.5, "poor": -2.1, "problem": -1.7,
    "rude": -2.0, "sad": -2.1, "slow": -0.9, "smelly": -1.5, "stale": -1.5,
    "terrible": -2.1, "unhelpful": -1.7, "worse": -2.1, "worst": -3.1, "wrong": -2.1,
}

# Boosters (+) and dampeners (-) of the VADER method, single words only.
BOOSTERS: dict[str, float] = {
    **{w: BOOST_STEP for w in (
        "absolutely amazingly awfully completely considerable considerably decidedly deeply "
        "effing enormous enormously entirely especially exceptional exceptionally extreme "
        "extremely fabulously flipping flippin frackin fracking fricking frickin frigging "
        "friggin fully fuckin fucking fuggin fugging greatly hella highly hugely incredible "
        "incredibly intensely major majorly more most particularly purely quite really "
        "remarkably so substantially thoroughly total totally tremendous tremendously uber "
        "unbelievably unusually utter utterly very"
    ).split()},
    **{w: -BOOST_STEP for w in (
        "almost barely hardly kinda kindof kind-of less little marginal marginally occasional "
        "occasionally partly scarce scarcely slight slightly somewhat sorta sortof sort-of"
    ).split()},
}

# Negation words of the VADER method; any token containing "n't" negates too.
NEGATIONS: tuple[str, ...] = tuple((
    "aint arent cannot cant couldnt darent didnt doesnt ain't aren't can't couldn't daren't "
    "didn't doesn't dont hadnt hasnt havent isnt mightnt mustnt neither don't hadn't hasn't "
    "haven't isn't mightn't mustn't neednt needn't never none nope nor not nothing nowhere "
    "oughtnt shant shouldnt uhuh wasnt werent oughtn't shan't shouldn't uh-uh wasn't weren't "
    "without wont wouldnt won't wouldn't rarely seldom despite"
).split())

MAX_LEXICON_ENTRIES = 20_000


def load_lexicon(spark: SparkSession, path: str) -> dict[str, float]:
    """Read a lexicon file of ``token<TAB>mean valence[<TAB>...]`` lines.

    Lines without a number in second place are skipped.
    """
    parts = F.split(F.col("value"), "\t")
    return lexicon_of(spark.read.text(path).select(F.get(parts, 0).alias("term"), F.get(parts, 1).try_cast("double").alias("valence")))


def lexicon_of(terms: DataFrame) -> dict[str, float]:
    """The lexicon held by the columns ``term`` and ``valence``; rows with a null or an empty term are skipped.

    A lexicon is a bounded dimension (the published one has about 7,500
    entries); more than ``MAX_LEXICON_ENTRIES`` rows raise instead of reaching
    the driver.
    """
    terms = terms.select(F.trim("term").alias("term"), F.col("valence").cast("double").alias("valence"))
    rows = terms.where("term != '' AND valence IS NOT NULL").limit(MAX_LEXICON_ENTRIES + 1).collect()
    if len(rows) > MAX_LEXICON_ENTRIES:
        raise ValueError(f"the lexicon has more than {MAX_LEXICON_ENTRIES} entries")
    return {r.term: r.valence for r in rows}


def with_named_emoji(lexicon: Mapping[str, float]) -> dict[str, float]:
    """``lexicon`` and the emoji whose Unicode names hold words of it, each worth the sum of those words.

    With "grinning" at 1.5, the emoji named GRINNING FACE is worth 1.5. Emoji that the lexicon lists keep their valence.
    """
    named = {}
    for symbol in map(chr, range(0x2190, sys.maxunicode + 1)):
        if unicodedata.category(symbol) == "So":
            words = unicodedata.name(symbol, "").lower().split()
            if value := sum(lexicon.get(word, 0.0) for word in words):
                named[symbol] = value
    return named | dict(lexicon)


def _is_emoji(term: str) -> bool:
    return not term.isascii() and not any(map(str.isalnum, term))


# Private-use characters around a phrase of the lexicon found in a text.
PHRASE_START, PHRASE_END = "\uE000", "\uE001"


def _any_of(terms: list[str]) -> str:
    """A pattern for any of ``terms``, longer ones first."""
    return "(?:" + "|".join(re.escape(t) for t in sorted(terms, key=lambda t: (-len(t), t))) + ")"


def _split_words(text: Column, lexicon: Mapping[str, float]) -> Column:
    """The words of ``text``; phrases and emoji of the lexicon are one word each, phrases still in their marks."""
    phrases, emoji = [t for t in lexicon if " " in t], [t for t in lexicon if _is_emoji(t)]
    if emoji:
        text = F.regexp_replace(text, _any_of(emoji), " $0 ")
    if not phrases:
        return F.array_remove(F.split(text, f"{WHITE_SPACE}+"), "")
    marks = PHRASE_START + PHRASE_END
    found = rf"(?iu)(?<![\p{{L}}\p{{N}}]){_any_of(phrases)}(?![\p{{L}}\p{{N}}])"
    marked = F.regexp_replace(F.translate(text, marks, ""), found, f"{PHRASE_START}$0{PHRASE_END}")
    word = f"(?:{PHRASE_START}[^{PHRASE_END}]*{PHRASE_END}|{NON_WHITE_SPACE})+"
    return F.regexp_extract_all(marked, F.lit(word), F.lit(0))


# Words that a rule names; each is known by its place here, and all others by 0.
_NAMED = ["", "no", "or", "nor", "never", "so", "this", "without", "doubt", "least", "at", "very", "kind", "of", "but"]
_WORD = np.dtype([("name", "i1"), ("valence", "f8"), ("boost", "f8"), ("upper", "?"), ("negates", "?")])
_NO_WORD = np.array((0, np.nan, np.nan, False, False), _WORD)


def _described(word: str, lexicon: Mapping[str, float]) -> tuple:
    """A word as ``_WORD``, without the punctuation around it."""
    word = word.replace(PHRASE_START, "").replace(PHRASE_END, "")
    stripped = word.strip(string.punctuation)
    word = word if len(stripped) <= 2 else stripped
    low = word.lower()
    return (_NAMED.index(low) if low in _NAMED else 0, lexicon.get(low, np.nan), BOOSTERS.get(low, np.nan),
            word == word.upper() and word != low, low in NEGATIONS or "n't" in low)


def word_totals(texts: pa.ListArray, lexicon: Mapping[str, float]) -> np.ndarray:
    """The sum of the weighed valences of each text, given as its words."""
    sizes = pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False)
    coded = texts.flatten().dictionary_encode()
    different = np.array([_described(w, lexicon) for w in coded.dictionary.to_pylist()], _WORD)
    words = different[coded.indices.to_numpy()]
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    capitals = np.bincount(text, words["upper"], len(sizes))
    mixed = (capitals > 0) & (capitals < sizes)

    at = np.flatnonzero(~np.isnan(words["valence"]) & np.isnan(words["boost"]))
    i, n = place[at], sizes[text[at]]

    def near(step: int) -> np.ndarray:
        """The words ``step`` places on in the same text."""
        there = (i + step >= 0) & (i + step < n)
        return np.where(there, words[np.where(there, at + step, 0)], _NO_WORD)

    def named(word: np.ndarray, *names: str) -> np.ndarray:
        return np.isin(word["name"], [_NAMED.index(x) for x in names])

    this, after, before = near(0), near(1), [near(-1), near(-2), near(-3)]
    one, two, three = before
    loud = lambda word: word["upper"] & mixed[text[at]]
    louder = lambda value, than: np.where(than > 0, value + CAPS_STEP, value - CAPS_STEP)

    value = np.where(named(this, "no") & ~np.isnan(after["valence"]), 0.0, this["valence"])
    after_no = named(one, "no") | named(two, "no") | named(three, "no") & named(one, "or", "nor")
    value = np.where(after_no, this["valence"] * NEGATION_FACTOR, value)
    value = np.where(loud(this), louder(value, value), value)
    negations = [
        np.where(one["negates"], NEGATION_FACTOR, 1.0),
        np.select([named(two, "never") & named(one, "so", "this"), named(two, "without") & named(one, "doubt"), two["negates"]],
                  [1.25, 1.0, NEGATION_FACTOR], 1.0),
        np.select([named(three, "never") & named(two, "so", "this") | named(one, "so", "this"),
                   named(three, "without") & (named(two, "doubt") | named(one, "doubt")), three["negates"]],
                  [1.25, 1.0, NEGATION_FACTOR], 1.0),
    ]
    # Each of the three words before modifies the valence if it is not itself sentiment-laden.
    for back, (word, damp, negation) in enumerate(zip(before, (1.0, 0.95, 0.9), negations)):
        boosts = ~np.isnan(word["boost"])
        scalar = np.where(boosts, np.where(value < 0, -word["boost"], word["boost"]), 0.0)
        scalar = np.where(boosts & loud(word), louder(scalar, value), scalar)
        value = np.where((i > back) & np.isnan(word["valence"]), (value + scalar * damp) * negation, value)
    least = np.isnan(one["valence"]) & named(one, "least") & ~named(two, "at", "very")
    value = np.where(least, value * NEGATION_FACTOR, value)
    value = np.where(named(this, "kind") & named(after, "of"), 0.0, value)

    but = np.full(len(sizes), -1)
    found = np.flatnonzero(named(words, "but"))[::-1]
    but[text[found]] = place[found]  # the first one of a text is set last
    but = but[text[at]]
    value = np.where((but < 0) | (i == but), value, np.where(i < but, value * 0.5, value * 1.5))
    return np.bincount(text[at], value, len(sizes))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def add_sentiment(
    df: DataFrame,
    text_col: str,
    out_col: str = "sentiment",
    lexicon: Mapping[str, float] | None = None,
    clean: bool = True,
) -> DataFrame:
    """Add ``out_col``: the compound score of ``text_col`` in [-1, 1], 4 places.

    With ``clean`` the text is first normalised by ``clean_text``; phrases of
    the lexicon are found only where single spaces part their words.  Null, empty
    or unscorable text scores 0.0.  Works on batch and streaming frames.
    """
    given = DEFAULT_LEXICON if lexicon is None else lexicon
    # Terms match in any case; one that is listed in lower case goes before its other spellings.
    terms = {t.lower(): float(given[t]) for t in sorted(given, key=lambda t: (t == t.lower(), t))}

    @F.arrow_udf("double")
    def weighed(words: pa.Array) -> pa.Array:
        return pa.array(word_totals(words, terms), pa.float64())

    text_tmp, total_tmp = "__sent_text", "__sent_total"
    staged = df.withColumn(text_tmp, clean_text(F.col(text_col)) if clean else F.col(text_col))
    staged = staged.withColumn(total_tmp, weighed(_split_words(F.col(text_tmp), terms)))

    total = F.col(total_tmp)
    t = F.col(text_tmp)
    exclaim = F.least(_count_char(t, "!"), F.lit(4)) * EXCLAMATION_STEP
    questions = _count_char(t, "?")
    question = F.when(questions > 3, QUESTION_CAP).when(questions > 1, questions * QUESTION_STEP).otherwise(0.0)
    emphasis = exclaim + question
    total = F.when(total > 0, total + emphasis).when(total < 0, total - emphasis).otherwise(total)
    compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), total / F.sqrt(total * total + NORMALISATION_ALPHA)))
    score = F.when(t.isNull() | (t == ""), F.lit(0.0)).otherwise(F.round(compound, 4))

    return staged.withColumn(out_col, F.coalesce(score, F.lit(0.0))).drop(text_tmp, total_tmp)


def normalise(total: float, alpha: float = NORMALISATION_ALPHA) -> float:
    """The compound normalisation, for callers that combine raw sums themselves."""
    return max(-1.0, min(1.0, total / math.sqrt(total * total + alpha)))
