"""What users do with the search: their sessions, and better words for terms that find nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import book_terms, name_terms
from quarry.plans.restaurants import facility_name_terms
from quarry.session import read_table


def search_terms() -> Column:
    """The sorted set of terms that a search for its ``target`` takes from ``query`` (null: none)."""
    query = F.coalesce("query", F.lit(""))
    return F.array_sort(F.array_distinct(F.when(F.col("target") == "books", book_terms(query)).otherwise(name_terms(query))))


def search_sessions(log: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Per user and session: its searches, how many repeat an earlier one, and how many refine the one before.

    A session ends where the user pauses for longer than ``max_gap_minutes``. A
    repeat has the target and terms of any earlier search of the session. A
    refinement isn't a repeat, and shares its target and a term with the search
    directly before it.

    Searches are ordered within hours, so a user who never stops searching still
    spreads over many tasks. What an hour needs to know of those before it, the
    last search and the start of the open session, comes from one row per hour.
    """
    gap = F.make_dt_interval(mins=F.lit(max_gap_minutes))
    searches = log.where(F.col("target").isin("restaurants", "books") & F.col("user_id").isNotNull() & F.col("searched_at").isNotNull())
    searches = searches.select(
        "user_id",
        F.date_trunc("hour", "searched_at").alias("hour"),
        F.struct("searched_at", "search_id").alias("at"),
        F.struct("searched_at", "target", search_terms().alias("terms")).alias("search"),
        "query",
    )
    in_hour = Window.partitionBy("user_id", "hour").orderBy("at")
    began = lambda before: F.col("at.searched_at") - F.col(before)["searched_at"] > gap
    searches = searches.withColumn("before", F.lag("search").over(in_hour))
    searches = searches.withColumn("start", F.max(F.when(began("before"), F.col("at.searched_at"))).over(in_hour))

    hours = searches.groupBy("user_id", "hour").agg(
        F.min("at").alias("at"), F.max_by("search", "at").alias("last"), F.max("start").alias("start")
    )
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    hours = hours.withColumn("last_before", F.lag("last").over(by_hour))
    opens = F.when(F.col("last_before").isNull() | began("last_before"), F.col("at.searched_at"))
    hours = hours.withColumn("opens", opens)
    still_open = F.last(F.coalesce("start", "opens"), ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("user_id", "hour", "last_before", F.coalesce("opens", still_open).alias("open"))

    placed = searches.join(hours, ["user_id", "hour"]).select(
        "user_id", F.coalesce("start", "open").alias("started_at"), "at", "search", "query", F.coalesce("before", "last_before").alias("before")
    )
    refines = (
        ~began("before")
        & (F.col("before.target") == F.col("search.target"))
        & F.arrays_overlap("before.terms", "search.terms")
    )
    different = placed.groupBy("user_id", "started_at", "search.target", "search.terms").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.coalesce(refines, F.lit(False)), "at").alias("refined"),
        F.max(F.struct("at", "query")).alias("last"),
    )
    sessions = different.groupBy("user_id", "started_at").agg(
        F.max("last").alias("last"), F.sum("n").alias("num_searches"), F.count(F.lit(1)).alias("n"), F.count_if("refined").alias("num_refined")
    )
    return sessions.select(
        "user_id",
        "started_at",
        F.col("last.at.searched_at").alias("ended_at"),
        "num_searches",
        (F.col("num_searches") - F.col("n")).alias("num_repeats"),
        "num_refined",
        F.col("last.query").alias("last_query"),
    )


def shortened(term: Column, most: Column, prefix: int = 8) -> Column:
    """The term's first ``prefix`` characters, and what is left of them without any one or, if ``most`` is 2, any two.

    Two terms that are up to two edits apart have one of these in common: the
    characters that both starts keep are at most two fewer than the start has.
    """
    without = lambda text: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(prefix))),
    )
    start = F.substring(term, F.lit(1), F.lit(prefix))
    one = without(start)
    two = F.when(most > 1, F.flatten(F.transform(one, without))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(start), F.when(most > 0, one).otherwise(F.array().cast("array<string>")), two))


def suggest_search_terms(log: DataFrame, known: DataFrame) -> DataFrame:
    """Per searched restaurant term that no facility name has: the closest known term, up to two edits away.

    An edit inserts, deletes or replaces a character. The distance must be less than
    half the searched term's length; ties go to the term in more rows of ``known``
    ``(term, num_rows)``, then to the first one. Terms are compared only where
    their starts agree but for the characters that edits can change.
    """
    asked = log.where("target = 'restaurants'").select(F.explode(F.array_distinct(name_terms("query"))).alias("term"))
    unknown = asked.groupBy("term").agg(F.count(F.lit(1)).alias("num_searches")).join(known, "term", "left_anti")
    allowed = F.least(F.lit(2), F.floor((F.length("term") - 1) / 2)).cast("int")
    tried = unknown.select("term", allowed.alias("allowed"), F.explode(shortened(F.col("term"), allowed)).alias("start"))
    starts = known.select(
        F.col("term").alias("suggestion"), "num_rows", F.explode(shortened(F.col("term"), F.lit(2))).alias("start")
    )
    near = F.abs(F.length("term") - F.length("suggestion")) <= F.col("allowed")
    pairs = tried.join(starts, "start").where(near).withColumn("distance", F.levenshtein("term", "suggestion", 2))
    best = (
        pairs.where(F.col("distance").between(1, F.col("allowed")))
        .groupBy("term")
        .agg(F.min(F.struct("distance", -F.col("num_rows"), "suggestion")).alias("best"))
    )
    return unknown.join(best, "term", "left").select("term", "num_searches", "best.suggestion", "best.distance")


def search_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of all known users, to see how often they repeat or refine a search."""
    return search_sessions(read_table(spark, root, "search_log"))


def suggest_search_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Known terms in place of mistyped ones, over all restaurant searches and facility names."""
    known = facility_name_terms(read_table(spark, root, "inspections")).select("term", "num_rows")
    return suggest_search_terms(read_table(spark, root, "search_log"), known)


SEARCH_SESSIONS_SQL = r"""
WITH searches AS (
  SELECT search_id, user_id, target, query, searched_at,
         list_sort(list_distinct(CASE WHEN target = 'books' THEN list_filter(list_transform(
             string_split(regexp_replace(coalesce(query, ''), '^\s+|\s+$', '', 'g'), ' '),
             lambda p: lower(replace(regexp_replace(p, '[^\p{L}\p{N}'']', '', 'g'), 'Σ', 'σ'))), lambda t: t <> '')
           ELSE regexp_extract_all(lower(coalesce(query, '')), '[\p{L}\p{N}]+') END)) AS terms
  FROM search_log WHERE target IN ('restaurants', 'books') AND user_id IS NOT NULL AND searched_at IS NOT NULL
), gaps AS (
  SELECT *, coalesce(searched_at - lag(searched_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM searches WINDOW w AS (PARTITION BY user_id ORDER BY searched_at, search_id)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY searched_at, search_id) AS session FROM gaps
), compared AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, session, target, terms ORDER BY searched_at, search_id) > 1 AS repeats,
         coalesce(lag(target) OVER w = target AND list_has_any(lag(terms) OVER w, terms), false) AS shares
  FROM numbered WINDOW w AS (PARTITION BY user_id, session ORDER BY searched_at, search_id)
)
SELECT user_id, min(searched_at) AS started_at, max(searched_at) AS ended_at, count(*) AS num_searches,
       count(*) FILTER (repeats) AS num_repeats, count(*) FILTER (shares AND NOT repeats) AS num_refined,
       last(query ORDER BY searched_at, search_id) AS last_query
FROM compared GROUP BY user_id, session
"""
