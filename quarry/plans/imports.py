"""Report on the received CSV files: what each one brought that was not known before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import datetime_ntz
from quarry.plans.inspections import KEPT_ROWS_SQL
from quarry.session import read_table
from quarry.sources.inspection_rows import inspection_fault, violation_fault

POSITION = ["src_file", "src_line"]


def import_file_report(raw: DataFrame, key: str, fault: Column) -> DataFrame:
    """Per ``src_file``: rows, rejected rows, and kept rows that are new, repeated or changed.

    A kept row repeats an earlier one that equals it in everything but its
    position; it is new where no earlier one has its ``key``. So the first rows
    of different contents are new or changed, and all others repeat. Two
    aggregates find the first position of every content and of every key; a key
    or row that is sent again and again is reduced before each shuffle.
    """
    content = F.unhex(F.sha2(F.to_json(F.struct(*(c for c in raw.columns if c not in POSITION))), 256))
    at = F.struct(*POSITION)
    rows = raw.select(*POSITION, F.col(key).alias("key"), fault.isNull().alias("kept"), content.alias("content"), "activity_date")
    day = F.when(F.col("kept"), datetime_ntz("activity_date"))
    files = rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if("kept").alias("num_kept"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )
    contents = rows.where("kept").groupBy("key", "content").agg(F.min(at).alias("first"))
    keys = contents.groupBy("key").agg(F.min("first").alias("first"))
    per_file = lambda found, name: found.groupBy(F.col("first.src_file").alias("src_file")).agg(F.count(F.lit(1)).alias(name))
    known = files.join(per_file(contents, "num_first"), "src_file", "left").join(per_file(keys, "num_new"), "src_file", "left")
    return known.na.fill(0, ["num_first", "num_new"]).select(
        "src_file",
        "num_rows",
        (F.col("num_rows") - F.col("num_kept")).alias("num_rejected"),
        "num_new",
        (F.col("num_kept") - F.col("num_first")).alias("num_repeated"),
        (F.col("num_first") - F.col("num_new")).alias("num_changed"),
        "first_date",
        "last_date",
    )


def import_file_report_job(spark: SparkSession, root: str) -> DataFrame:
    """What every file of inspections and violations brought, to check each import."""
    reports = [
        import_file_report(read_table(spark, root, source), key, fault).select(F.lit(source).alias("source"), "*")
        for source, key, fault in (
            ("inspections", "serial_number", inspection_fault()),
            ("violations", "row_id", violation_fault()),
        )
    ]
    return reports[0].unionByName(reports[1])


def _source_sql(source: str, key: str) -> str:
    return f"""
SELECT '{source}' AS source, r.src_file, r.src_line, r.{key} AS key, k.src_file IS NOT NULL AS kept, k.activity_date,
       (SELECT to_json(c) FROM (SELECT r.* EXCLUDE (src_file, src_line)) c) AS content
FROM {source} r LEFT JOIN kept_{source} k ON k.src_file = r.src_file AND k.src_line = r.src_line"""


IMPORT_FILE_REPORT_SQL = KEPT_ROWS_SQL + f"""
, received AS ({_source_sql("inspections", "serial_number")} UNION ALL {_source_sql("violations", "row_id")}
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY source, kept, key ORDER BY src_file, src_line) AS nth_of_key,
         row_number() OVER (PARTITION BY source, kept, content ORDER BY src_file, src_line) AS nth_of_content
  FROM received
)
SELECT source, src_file, count(*) AS num_rows, count(*) FILTER (NOT kept) AS num_rejected,
       count(*) FILTER (kept AND nth_of_key = 1) AS num_new,
       count(*) FILTER (kept AND nth_of_content > 1) AS num_repeated,
       count(*) FILTER (kept AND nth_of_content = 1 AND nth_of_key > 1) AS num_changed,
       min(activity_date) AS first_date, max(activity_date) AS last_date
FROM placed GROUP BY 1, 2
"""
