"""Weekly summaries of bestseller titles that answer any span of weeks.

A summary is a sketch of one publisher's titles in one week. Sketches of several
weeks merge into one that counts a repeated title once, so the number of titles in
a span needs no document again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table, run_folder

#: Base-2 logarithm of a sketch's registers; the standard error is about 0.8%.
SKETCH_SIZE = 14


def weekly_titles(docs: DataFrame) -> DataFrame:
    """``(publisher, week, titles)``: a sketch of the titles for each publisher and week, named by its Monday."""
    week = F.to_date(F.date_trunc("week", "bestsellers_date")).alias("week")
    dated = docs.where(F.col("bestsellers_date").isNotNull())
    return dated.groupBy("publisher", week).agg(F.hll_sketch_agg("title", SKETCH_SIZE).alias("titles"))


def titles_in_span(weekly: DataFrame, span: int = 52) -> DataFrame:
    """``(publisher, week, approx_titles)`` over each listed week and the ``span - 1`` before it.

    Spans of twice the length come from merging two of half the length, so a week's
    sketch is copied about ``2 * log2(span)`` times instead of ``span`` times.
    Overlapping halves do no harm, as a title counts once however often it is merged.
    """
    if span < 1:
        raise ValueError("a span has at least one week")
    merged, length = weekly.withColumn("listed", F.lit(True)), 1
    while length < span:
        step = min(length, span - length)
        later = merged.select("publisher", F.date_add("week", 7 * step).alias("week"), "titles", F.lit(False).alias("listed"))
        both = merged.unionByName(later).groupBy("publisher", "week")
        merged = both.agg(F.hll_union_agg("titles").alias("titles"), F.max("listed").alias("listed"))
        length += step
    return merged.where("listed").select("publisher", "week", F.hll_sketch_estimate("titles").alias("approx_titles"))


def publisher_active_titles_job(spark: SparkSession, root: str, span: int = 52, out_dir: str | None = None) -> DataFrame:
    """Each publisher's approximate number of titles in the year up to each week, from stored weekly summaries."""
    folder = out_dir or run_folder(spark, "weekly_titles")
    weekly_titles(read_table(spark, root, "bestsellers")).write.parquet(folder)
    return titles_in_span(spark.read.parquet(folder), span)
