"""A plain-Python version of the compound sentiment rules, token by token, to check the Spark expressions."""

from __future__ import annotations

import math
import re
import string

from gapmap.functions.sentiment import (
    BOOST_STEP, BOOSTERS, CAPS_STEP, DEFAULT_LEXICON, EXCLAMATION_STEP, NEGATION_FACTOR, NEGATIONS,
    NORMALISATION_ALPHA, QUESTION_CAP, QUESTION_STEP,
)

assert BOOST_STEP > 0


def clean(text):
    if text is None:
        return None
    text = re.sub(r"<[^>]+>", " ", text)
    text = re.sub(r"http\S+|www\.\S+", " ", text)
    text = re.sub(r"\s+", " ", text)
    return text.strip()


def _strip(token):
    stripped = token.strip(string.punctuation)
    return token if len(stripped) <= 2 else stripped


def _negated(word):
    return word in NEGATIONS or "n't" in word


def compound(text, lexicon=DEFAULT_LEXICON):
    if not text:
        return 0.0
    words = [_strip(w) for w in text.split()]
    if not words:
        return 0.0
    lower = [w.lower() for w in words]
    caps = sum(1 for w in words if w.isupper())
    cap_diff = 0 < len(words) - caps < len(words)
    values = []
    for i, word in enumerate(words):
        low = lower[i]
        if low in BOOSTERS or (i < len(words) - 1 and low == "kind" and lower[i + 1] == "of") or low not in lexicon:
            values.append(0.0)
            continue
        v = lexicon[low]
        if low == "no" and i != len(words) - 1 and lower[i + 1] in lexicon:
            v = 0.0
        if (i > 0 and lower[i - 1] == "no") or (i > 1 and lower[i - 2] == "no") or (
            i > 2 and lower[i - 3] == "no" and lower[i - 1] in ("or", "nor")
        ):
            v = lexicon[low] * NEGATION_FACTOR
        if word.isupper() and cap_diff:
            v = v + CAPS_STEP if v > 0 else v - CAPS_STEP
        for s in range(3):
            if i > s and lower[i - s - 1] not in lexicon:
                j = i - s - 1
                scalar = 0.0
                if lower[j] in BOOSTERS:
                    scalar = BOOSTERS[lower[j]]
                    if v < 0:
                        scalar = -scalar
                    if words[j].isupper() and cap_diff:
                        scalar = scalar + CAPS_STEP if v > 0 else scalar - CAPS_STEP
                if s == 1:
                    scalar *= 0.95
                if s == 2:
                    scalar *= 0.9
                v = v + scalar
                if s == 0 and _negated(lower[i - 1]):
                    v *= NEGATION_FACTOR
                if s == 1:
                    if lower[i - 2] == "never" and lower[i - 1] in ("so", "this"):
                        v *= 1.25
                    elif lower[i - 2] == "without" and lower[i - 1] == "doubt":
                        pass
                    elif _negated(lower[i - 2]):
                        v *= NEGATION_FACTOR
                if s == 2:
                    if (lower[i - 3] == "never" and lower[i - 2] in ("so", "this")) or lower[i - 1] in ("so", "this"):
                        v *= 1.25
                    elif lower[i - 3] == "without" and (lower[i - 2] == "doubt" or lower[i - 1] == "doubt"):
                        pass
                    elif _negated(lower[i - 3]):
                        v *= NEGATION_FACTOR
        if i > 1 and lower[i - 1] not in lexicon and lower[i - 1] == "least":
            if lower[i - 2] not in ("at", "very"):
                v *= NEGATION_FACTOR
        elif i > 0 and lower[i - 1] not in lexicon and lower[i - 1] == "least":
            v *= NEGATION_FACTOR
        values.append(v)
    if "but" in lower:
        b = lower.index("but")
        values = [v * 0.5 if k < b else v * 1.5 if k > b else v for k, v in enumerate(values)]
    total = 0.0
    for v in values:
        total += v
    bangs = min(text.count("!"), 4) * EXCLAMATION_STEP
    marks = text.count("?")
    question = QUESTION_CAP if marks > 3 else marks * QUESTION_STEP if marks > 1 else 0.0
    if total > 0:
        total += bangs + question
    elif total < 0:
        total -= bangs + question
    score = total / math.sqrt(total * total + NORMALISATION_ALPHA)
    return round(max(-1.0, min(1.0, score)), 4)
