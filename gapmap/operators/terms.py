"""Finding the terms of a lexicon in texts: words, phrases and emoji, overlapping ones included.

Texts and terms are cut into the same pieces: each run of letters and digits, and each other character. A term occurs where its
pieces follow one another, so all terms are looked up at once by joining runs of pieces, instead of searching every text for every term.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapmap.session import broadcast_if_small

_WORD = r"[\p{L}\p{Nd}]"


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(rf"({_WORD}+|[^\p{{L}}\p{{Nd}}])"))


def texts_with_terms(texts: DataFrame, lexicon: DataFrame, by: str, text: str = "text") -> DataFrame:
    """``(by, term, texts)``: how many texts of each value of ``by`` hold each term, in lower case; only terms that were found.

    A term occurs where its characters stand, whatever their case, with no letter or digit directly before or after. A text counts
    once for a term, however often it holds it. Null texts hold nothing, and empty terms never occur.
    """
    terms = lexicon.select(F.lower("term").alias("term")).where("term != ''").distinct()
    # The numbers of pieces that terms have: a few small numbers, whatever the size of the lexicon.
    sizes = sorted(r[0] for r in terms.select(F.size(_pieces(F.col("term")))).distinct().collect())
    if not sizes:
        return texts.select(by, F.lit("").alias("term"), F.lit(0).cast("long").alias("texts")).limit(0)
    cut = texts.select(by, _pieces(F.col(text)).alias("pieces"))
    cut = cut.withColumn("word", F.transform("pieces", lambda piece: piece.rlike(f"^{_WORD}")))
    is_word = lambda at: F.coalesce(F.get("word", at), F.lit(False))

    def runs(size: int) -> Column:
        places = F.when(F.size("pieces") >= size, F.sequence(F.lit(0), F.size("pieces") - size)).otherwise(F.array().cast("array<int>"))
        free = F.filter(places, lambda at: ~is_word(at - 1) & ~is_word(at + size))
        return F.transform(free, lambda at: F.array_join(F.slice("pieces", at + 1, F.lit(size)), ""))

    found = cut.select(by, F.explode(F.array_distinct(reduce(F.concat, map(runs, sizes)))).alias("term"))
    return found.join(broadcast_if_small(terms), "term").groupBy(by, "term").agg(F.count(F.lit(1)).alias("texts"))
