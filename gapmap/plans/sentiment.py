"""Batch sentiment jobs over venue reviews and lodging reviews.

Venue reviews count when their date parses as ``yyyy-MM-dd HH:mm:ss`` (UTC);
lodging reviews count by their date.  Null, empty or unscorable text scores
0.0 and still counts in every mean.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.functions.labels import sentiment_gap, tourism_status
from gapmap.functions.sentiment import add_sentiment, lexicon_of
from gapmap.functions.text import clean_text
from gapmap.functions.values import parse_event_time, year_month
from gapmap.operators import sentiment as ops
from gapmap.operators import zones
from gapmap.operators.joins import skewed_join
from gapmap.operators.terms import texts_with_terms
from gapmap.session import spread, use_utc
from gapmap.sources.tables import table


def scored_reviews(spark: SparkSession, root: str, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Venue reviews with a parsed event time ``ts`` and a ``sentiment`` score."""
    use_utc(spark)
    reviews = table(spark, root, "review").select("review_id", "text", parse_event_time(F.col("date")).alias("ts"))
    return add_sentiment(spread(reviews), "text", lexicon=lexicon)


def sentiment_score(spark: SparkSession, root: str, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Compound score of every venue review and every lodging review, by source and id."""
    venue = add_sentiment(
        spread(table(spark, root, "review").select(F.lit("review").alias("source"), F.col("review_id").alias("id"), "text")),
        "text", lexicon=lexicon,
    )
    stay = ops.ensure_column(table(spark, root, "stay_reviews"), "comments", "")
    stay = add_sentiment(
        spread(stay.select(F.lit("stay_review").alias("source"), F.col("id").cast("string").alias("id"),
                           F.col("comments").alias("text"))),
        "text", lexicon=lexicon,
    )
    return venue.unionByName(stay).select("source", "id", "sentiment")


def venue_monthly_sentiment(spark: SparkSession, root: str, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Mean score and number of venue reviews per calendar month."""
    scored = scored_reviews(spark, root, lexicon).where(F.col("ts").isNotNull())
    return ops.monthly_sentiment(scored, "ts", "venue_avg_sentiment", "venue_review_count")


def stay_review_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of lodging reviews."""
    return ops.sample_rows(table(spark, root, "stay_reviews"), fraction, seed).select(
        "listing_id", "id", "date", "comments"
    )


def stay_reviews_of_listings(spark: SparkSession, root: str) -> DataFrame:
    """Lodging reviews of known listings, as ``(id, date, text)``."""
    return ops.reviews_of_listings(table(spark, root, "stay_reviews"), table(spark, root, "listings"))


def stay_monthly_baseline(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42,
                          fallback_empty: bool = False, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Monthly lodging sentiment of a sample of reviews, cached for the stream join.

    A failure to read or score the lodging data raises, unless
    ``fallback_empty`` asks for an empty baseline instead.
    """
    use_utc(spark)
    try:
        baseline = ops.stay_baseline(table(spark, root, "stay_reviews"), table(spark, root, "listings"), fraction, seed, lexicon)
        baseline = baseline.cache()
        baseline.count()
        return baseline
    except Exception:
        if not fallback_empty:
            raise
        return ops.empty_baseline(spark)


def venue_vs_stay_monthly(spark: SparkSession, root: str, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Venue and lodging sentiment month by month, with the gap and the tourism status."""
    venue = venue_monthly_sentiment(spark, root, lexicon).select(
        "year_month",
        F.col("venue_avg_sentiment").alias("yelp_avg_sentiment"),
        F.col("venue_review_count").alias("yelp_review_count"),
    )
    stay = ops.stay_baseline(table(spark, root, "stay_reviews"), table(spark, root, "listings"), fraction=1.0, lexicon=lexicon)
    return ops.compare_months(venue, stay)


def lexicon_sentiment_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Venue and lodging sentiment month by month, scored by the words, phrases and emoji of the ``lexicon`` table."""
    return venue_vs_stay_monthly(spark, root, lexicon_of(table(spark, root, "lexicon")))


def sentiment_gap_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much each term of the ``lexicon`` table adds to a month's gap between lodging and venue sentiment.

    One row for each term and month with reviews of both kinds: the texts that hold the term, their share among all texts of the month,
    and the difference of the shares times the term's valence. Terms that nobody used have zeros.
    """
    use_utc(spark)
    lexicon = table(spark, root, "lexicon")
    venue = table(spark, root, "review").select(year_month(parse_event_time(F.col("date"))).alias("year_month"), "text")
    stay = stay_reviews_of_listings(spark, root).select(year_month(F.col("date")).alias("year_month"), "text")
    months, found = None, []
    for kind, rows in (("venue", venue), ("stay", stay)):
        rows = rows.where(F.col("year_month").isNotNull())
        texts = spread(rows).select("year_month", clean_text(F.col("text")).alias("text"))
        found.append(texts_with_terms(texts, lexicon, "year_month").withColumnRenamed("texts", f"{kind}_reviews"))
        total = rows.groupBy("year_month").agg(F.count(F.lit(1)).alias(f"{kind}_total"))
        months = total if months is None else months.join(total, "year_month")
    # A row for each month and each term: the months are few.
    out = lexicon.select("term", "valence", F.lower("term").alias("_term")).join(F.broadcast(months), how="cross")
    for counts in found:
        out = out.join(counts.withColumnRenamed("term", "_term"), ["year_month", "_term"], "left")
    out = out.fillna(0, ["venue_reviews", "stay_reviews"])
    share = lambda kind: (F.col(f"{kind}_reviews") / F.col(f"{kind}_total")).alias(f"{kind}_share")
    out = out.select("year_month", "term", "valence", "venue_reviews", "stay_reviews", share("venue"), share("stay"))
    return out.withColumn("gap_contribution", F.col("valence") * (F.col("stay_share") - F.col("venue_share")))


def sliding_venue_sentiment(spark: SparkSession, root: str, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Venue sentiment over 30-day windows sliding by one day, whole history."""
    return ops.sliding_by_day(scored_reviews(spark, root, lexicon), "ts", 30)


def _zone_sentiment(spark: SparkSession, root: str, city: str, centres, by_month: bool,
                    lexicon: Mapping[str, float] | None) -> DataFrame:
    grid = centres if centres is not None else zones.grid_centres()
    places = table(spark, root, "business").where(F.col("city") == city)
    zoned_biz = zones.assign_zones(places, grid).select("business_id", "zone_id").distinct()
    zoned_lst = zones.assign_zones(table(spark, root, "listings"), grid).select(
        F.col("id").alias("listing_id"), "zone_id"
    ).distinct()
    venue = table(spark, root, "review").select(
        "business_id", "text", year_month(parse_event_time(F.col("date"))).alias("year_month")
    )
    if by_month:
        venue = venue.where(F.col("year_month").isNotNull())
    venue = skewed_join(spread(venue), zoned_biz, "business_id")
    stay = ops.ensure_column(table(spark, root, "stay_reviews")).select(
        "listing_id", F.col("comments").alias("text"), year_month(F.col("date")).alias("year_month")
    )
    stay = skewed_join(spread(stay), zoned_lst, "listing_id")
    keys = ["zone_id", "year_month"] if by_month else ["zone_id"]

    def per_zone(rows: DataFrame, avg_name: str, count_name: str) -> DataFrame:
        scored = add_sentiment(rows, "text", lexicon=lexicon)
        return scored.groupBy(*keys).agg(F.avg("sentiment").alias(avg_name), F.count("*").alias(count_name))

    joined = per_zone(venue, "venue_avg_sentiment", "venue_review_count").join(
        per_zone(stay, "stay_avg_sentiment", "stay_review_count"), keys, "full"
    )
    stay_avg, venue_avg = F.col("stay_avg_sentiment"), F.col("venue_avg_sentiment")
    return joined.select(
        *keys, "venue_avg_sentiment", "venue_review_count", "stay_avg_sentiment", "stay_review_count",
        sentiment_gap(stay_avg, venue_avg).alias("sentiment_gap"),
        tourism_status(stay_avg, venue_avg).alias("tourism_status"),
    )


def zone_sentiment_gap(spark: SparkSession, root: str, city: str = "Calder Springs",
                       centres=None, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """Venue and lodging review sentiment per zone, their gap (lodging minus venue) and the tourism status.

    Reviews are joined to the zoned businesses of ``city`` and lodging reviews
    to the zoned listings before scoring, so only the texts of the zoned
    places are scored.  Both zoned sides hold one row per place and are
    broadcast when small (else their hot keys are split off), so a business
    or listing holding many reviews causes no skew.  A zone with reviews on
    one side only keeps a row with nulls on the other.
    """
    use_utc(spark)
    return _zone_sentiment(spark, root, city, centres, by_month=False, lexicon=lexicon)


def zone_sentiment_monthly(spark: SparkSession, root: str, city: str = "Calder Springs",
                           centres=None, lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """The zone sentiment gap per calendar month: where lodging sentiment drifts from venue sentiment.

    Venue reviews count in the month of their event time (reviews without one
    drop out), lodging reviews in the month of their date.
    """
    use_utc(spark)
    return _zone_sentiment(spark, root, city, centres, by_month=True, lexicon=lexicon)


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

LISTED_STAY_REVIEWS_SQL = """
SELECT s.id, s.date, s.comments AS text FROM stay_reviews s JOIN listings l ON s.listing_id = l.id
"""
