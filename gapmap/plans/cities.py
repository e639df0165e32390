"""City-level views of the venue data: region filters, the city index and routing.

Every function taking ``(spark, root)`` reads the tables under ``root``.  The
routing rules are those of the city split: businesses in one of the 50 US
states, a missing city named ``Unknown``, names compared exactly, cities with
at least 100 distinct businesses kept, and a business indexed under several
kept cities sent to the least city name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.functions.text import clean_text
from gapmap.functions.values import name_fwd, name_slash, name_words, parse_event_time, year_month, year_prefix
from gapmap.operators import routing
from gapmap.operators.joins import skewed_join
from gapmap.operators.regions import CANADA_CODES, US_STATES, cities_in_region, city_name, filter_cities, filter_region
from gapmap.session import use_utc
from gapmap.sources.tables import entity, table

ALLOW_LIST_DEFAULT = ("Norrow", "Kestrel Falls", "Beaumarché")
US_MIN_BUSINESSES = 100


def us_index(spark: SparkSession, root: str, min_businesses: int = US_MIN_BUSINESSES) -> DataFrame:
    """Kept-city index of the US split: ``(business_id, city)``, unique on ``business_id``."""
    return routing.kept_index(table(spark, root, "business"), US_STATES, min_businesses)


def routed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with the kept US city of their business; others dropped."""
    return routing.route_by_city(table(spark, root, "review"), us_index(spark, root))


# ---- filters ---------------------------------------------------------------------

def us_state_filter(spark: SparkSession, root: str) -> DataFrame:
    """Businesses in one of the 50 US states."""
    return filter_region(table(spark, root, "business"), US_STATES).select("business_id", "city", "state")


def canada_state_filter(spark: SparkSession, root: str) -> DataFrame:
    """Businesses in a Canadian province or territory."""
    return filter_region(table(spark, root, "business"), CANADA_CODES).select("business_id", "city", "state")


def city_allow_list(spark: SparkSession, root: str, cities: Sequence[str] = ALLOW_LIST_DEFAULT) -> DataFrame:
    """Businesses whose city is exactly on the allow-list; an empty list keeps all."""
    return filter_cities(table(spark, root, "business"), list(cities)).select("business_id", "city")


def unknown_city_default(spark: SparkSession, root: str) -> DataFrame:
    """Businesses with ``Unknown`` for a missing city."""
    return table(spark, root, "business").select("business_id", city_name(F.col("city")).alias("city_name"))


def region_city_admission(spark: SparkSession, root: str) -> DataFrame:
    """Per city: the state of its least business id, and whether that is a US state."""
    return cities_in_region(table(spark, root, "business"), US_STATES).select("city", "first_state", "admitted")


# ---- index and routing -------------------------------------------------------------

def city_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``(city, business_id)`` over all businesses, no region filter."""
    return routing.city_index(table(spark, root, "business"))


def large_cities(spark: SparkSession, root: str, min_businesses: int = US_MIN_BUSINESSES) -> DataFrame:
    """US cities with at least ``min_businesses`` distinct businesses."""
    index = routing.city_index(table(spark, root, "business"), US_STATES)
    return routing.large_cities(index, min_businesses).select("city", "businesses")


def top_cities(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` Canadian cities with most distinct businesses."""
    return routing.top_cities(routing.city_index(table(spark, root, "business"), CANADA_CODES), n)


def route_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Each review of a business in a kept US city, with that city."""
    return routed_reviews(spark, root).select("review_id", "business_id", "city")


def city_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviewers of each kept city."""
    return routing.city_users(routed_reviews(spark, root))


def route_users(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer row once per kept city where the user wrote a routed review."""
    pairs = routing.city_users(routed_reviews(spark, root))
    return routing.route_users(table(spark, root, "reviewer"), pairs).select("user_id", "city")


def user_city_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: distinct kept cities, routed reviews and the least city."""
    return routing.user_footprint(routed_reviews(spark, root))


def city_review_volume(spark: SparkSession, root: str) -> DataFrame:
    """Routed reviews per kept city and year partition."""
    routed = routed_reviews(spark, root).withColumn("year", year_prefix(F.col("date")))
    return routed.groupBy("city", "year").agg(F.count("*").alias("reviews"))


def routing_audit(spark: SparkSession, root: str, min_businesses: int = US_MIN_BUSINESSES) -> DataFrame:
    """Per entity: rows read, routed, dropped and written by the US split, and cities reached.

    One left join and one aggregate per entity; a user copied into several
    cities counts once as routed and once per city as written.
    """
    index = routing.kept_index(table(spark, root, "business"), US_STATES, min_businesses)
    parts = []
    for name in ("business", "review", "tip", "checkin", "photo"):
        rows = entity(spark, root, name).select("business_id")
        joined = skewed_join(rows, index, "business_id", "left")
        parts.append(joined.agg(
            F.lit(name).alias("entity"),
            F.count("*").alias("rows_read"),
            F.count("city").alias("rows_routed"),
            F.count("city").alias("rows_written"),
            F.count_distinct("city").alias("cities"),
        ))
    pairs = routing.city_users(routing.route_by_city(table(spark, root, "review"), index))
    users = table(spark, root, "reviewer").select("user_id", F.monotonically_increasing_id().alias("row"))
    copies = users.join(pairs, "user_id", "left")
    user_row = copies.agg(
        F.lit("user").alias("entity"),
        F.count_distinct("row").alias("rows_read"),
        F.count_distinct(F.when(F.col("city").isNotNull(), F.col("row"))).alias("rows_routed"),
        F.count("city").alias("rows_written"),
        F.count_distinct("city").alias("cities"),
    )
    parts.append(user_row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "entity", "rows_read", "rows_routed",
        (F.col("rows_read") - F.col("rows_routed")).alias("rows_dropped"),
        "rows_written", "cities",
    )


# ---- per-row columns of reviews and cities -----------------------------------------

def city_safe_name(spark: SparkSession, root: str) -> DataFrame:
    """The three folder-name spellings of each distinct city name."""
    cities = table(spark, root, "business").where(F.col("city").isNotNull()).select("city").distinct()
    c = F.col("city")
    return cities.select(
        "city", name_slash(c).alias("name_slash"), name_fwd(c).alias("name_fwd"), name_words(c).alias("name_words")
    )


def review_year_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Year partition key of each review: the first four characters of its date."""
    return table(spark, root, "review").select("review_id", year_prefix(F.col("date")).alias("year"))


def review_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Event time of each review, null for text that is not a valid date-time."""
    use_utc(spark)
    return table(spark, root, "review").select("review_id", "date", parse_event_time(F.col("date")).alias("ts"))


def review_year_month(spark: SparkSession, root: str) -> DataFrame:
    """``yyyy-MM`` month key of each review's event time."""
    use_utc(spark)
    ts = parse_event_time(F.col("date"))
    return table(spark, root, "review").select("review_id", year_month(ts).alias("year_month"))


def text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Review text without markup or links, with normalised white space."""
    return table(spark, root, "review").select("review_id", clean_text(F.col("text")).alias("clean_text"))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------------

_US = ", ".join(f"'{s}'" for s in US_STATES)
_CA = ", ".join(f"'{s}'" for s in CANADA_CODES)

# The kept-city index of the US split: each business id's least kept city name.
US_CITY_INDEX_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT coalesce(city, 'Unknown') AS city, business_id FROM business WHERE state IN ({_US})
), kept AS (
    SELECT city FROM pairs GROUP BY city HAVING count(*) >= {US_MIN_BUSINESSES}
)
SELECT business_id, min(city) AS city FROM pairs WHERE city IN (SELECT city FROM kept) GROUP BY business_id
"""

US_BUSINESSES_SQL = f"SELECT business_id, city, state FROM business WHERE state IN ({_US})"
CANADIAN_BUSINESSES_SQL = f"SELECT business_id, city, state FROM business WHERE state IN ({_CA})"
ALLOWED_CITY_BUSINESSES_SQL = (
    "SELECT business_id, city FROM business WHERE city IN ("
    + ", ".join(f"'{c}'" for c in ALLOW_LIST_DEFAULT) + ")"
)
CITY_NAMES_SQL = "SELECT business_id, coalesce(city, 'Unknown') AS city_name FROM business"
CITY_ADMISSION_SQL = f"""
SELECT city, first_state, coalesce(first_state IN ({_US}), false) AS admitted
FROM (
    SELECT coalesce(city, 'Unknown') AS city, first(state ORDER BY business_id) AS first_state
    FROM business GROUP BY 1
)
"""
CITY_BUSINESS_PAIRS_SQL = "SELECT DISTINCT coalesce(city, 'Unknown') AS city, business_id FROM business"
LARGE_US_CITIES_SQL = f"""
SELECT coalesce(city, 'Unknown') AS city, count(DISTINCT business_id) AS businesses
FROM business WHERE state IN ({_US}) GROUP BY 1 HAVING count(DISTINCT business_id) >= {US_MIN_BUSINESSES}
"""
TOP_CANADIAN_CITIES_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, city, businesses FROM (
    SELECT row_number() OVER (ORDER BY businesses DESC, city) AS rank, city, businesses
    FROM (SELECT coalesce(city, 'Unknown') AS city, count(DISTINCT business_id) AS businesses
          FROM business WHERE state IN ({_CA}) GROUP BY 1)
) WHERE rank <= 10
"""
ROUTED_REVIEWS_SQL = f"""
SELECT r.review_id, r.business_id, i.city
FROM review r JOIN ({US_CITY_INDEX_SQL}) i USING (business_id)
"""
CITY_REVIEWERS_SQL = f"""
SELECT DISTINCT i.city, r.user_id
FROM review r JOIN ({US_CITY_INDEX_SQL}) i USING (business_id) WHERE r.user_id IS NOT NULL
"""
REVIEWERS_PER_CITY_SQL = f"""
SELECT u.user_id, c.city FROM reviewer u JOIN ({CITY_REVIEWERS_SQL}) c USING (user_id)
"""
REVIEWER_FOOTPRINT_SQL = f"""
SELECT r.user_id, count(DISTINCT i.city) AS cities, count(*) AS reviews, min(i.city) AS first_city
FROM review r JOIN ({US_CITY_INDEX_SQL}) i USING (business_id) WHERE r.user_id IS NOT NULL GROUP BY r.user_id
"""
CITY_YEAR_REVIEWS_SQL = f"""
SELECT i.city, substr(r.date, 1, 4) AS year, count(*) AS reviews
FROM review r JOIN ({US_CITY_INDEX_SQL}) i USING (business_id) GROUP BY 1, 2
"""
_ROUTED_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS entity, count(*) AS rows_read, count(i.city) AS rows_routed,
               count(i.city) AS rows_written, count(DISTINCT i.city) AS cities
        FROM {name} e LEFT JOIN ({US_CITY_INDEX_SQL}) i USING (business_id)"""
    for name in ("business", "review", "tip", "checkin", "photo")
)
ROUTING_COUNTS_SQL = f"""
WITH counts AS (
    {_ROUTED_COUNTS}
    UNION ALL
    SELECT 'user', (SELECT count(*) FROM reviewer),
           (SELECT count(*) FROM reviewer WHERE user_id IN (SELECT user_id FROM ({CITY_REVIEWERS_SQL}))),
           (SELECT count(*) FROM ({REVIEWERS_PER_CITY_SQL})),
           (SELECT count(DISTINCT city) FROM ({REVIEWERS_PER_CITY_SQL}))
)
SELECT entity, rows_read, rows_routed, rows_read - rows_routed AS rows_dropped, rows_written, cities FROM counts
"""
CITY_FOLDER_NAMES_SQL = r"""
SELECT city, replace(replace(city, '/', '_'), '\', '_') AS name_slash, replace(city, '/', '_') AS name_fwd,
       replace(replace(city, ',', ''), ' ', '_') AS name_words
FROM (SELECT DISTINCT city FROM business WHERE city IS NOT NULL)
"""
REVIEW_YEARS_SQL = "SELECT review_id, substr(date, 1, 4) AS year FROM review"
_EVENT_TIME = (
    r"CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
    r"THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END"
)
REVIEW_TIMES_SQL = f"SELECT review_id, date, {_EVENT_TIME} AS ts FROM review"
REVIEW_MONTHS_SQL = f"SELECT review_id, strftime({_EVENT_TIME}, '%Y-%m') AS year_month FROM review"
_WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_NWS = r"[^\t-\r\x1c-\x20\x85\p{Z}]"
CLEAN_REVIEW_TEXT_SQL = rf"""
SELECT review_id, trim(regexp_replace(regexp_replace(regexp_replace(text, '<[^>]+>', ' ', 'g'),
       'http{_NWS}+|www\.{_NWS}+', ' ', 'g'), '{_WS}+', ' ', 'g')) AS clean_text
FROM review
"""
