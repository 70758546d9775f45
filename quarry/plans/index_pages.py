"""The facility-name index in pages of limited size.

A frequent term's posting list would be one huge value. Here a term has numbered
pages of at most ``page_size`` serial numbers in reading order, each with the
positions of its first and last posting. A load writes new pages and the last ones
that it fills up; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans import restaurants
from quarry.session import read_table, run_folder
from quarry.streaming.tables import read_newest, write_batch

PAGE_KEYS = ["term", "page"]
PAGE_SCHEMA = (
    T.StructType()
    .add("term", "string")
    .add("page", "long")
    .add("serial_numbers", T.ArrayType(T.StringType()))
    .add("first_file", "string")
    .add("first_line", "long")
    .add("last_file", "string")
    .add("last_line", "long")
)

#: Lines of a file that are put in order by one task for one term.
CHUNK_LINES = 65_536


def numbered(post: DataFrame, behind: DataFrame) -> DataFrame:
    """``post`` with each posting's place ``n`` in its term's list, which goes on after ``(term, length)`` of ``behind``.

    Postings are counted in chunks of lines, so a term that most names share isn't sorted by one task.
    """
    chunk = ["term", "src_file", "chunk"]
    post = post.withColumn("chunk", F.expr(f"src_line div {CHUNK_LINES}"))
    before = F.sum("size").over(Window.partitionBy("term").orderBy("src_file", "chunk").rowsBetween(Window.unboundedPreceding, -1))
    sizes = post.groupBy(*chunk).agg(F.count(F.lit(1)).alias("size")).withColumn("before", F.coalesce(before, F.lit(0)))
    starts = sizes.join(behind, "term", "left").select(*chunk, (F.col("before") + F.coalesce("length", F.lit(0))).alias("start"))
    within = F.row_number().over(Window.partitionBy(*chunk).orderBy("src_line", "pos")) - 1
    return post.withColumn("within", within).join(starts, chunk).withColumn("n", F.col("start") + F.col("within"))


def new_pages(post: DataFrame, pages: DataFrame, page_size: int = 100) -> DataFrame:
    """The pages that ``post`` adds to ``pages``, and the last pages that it fills up.

    All of ``post`` must come from later files, or later lines, than what ``pages`` holds.
    """
    asked = pages.join(post.select("term").distinct(), "term", "left_semi")
    last = asked.groupBy("term").agg(F.max_by(F.struct(*PAGE_SCHEMA.names[1:]), "page").alias("last"))
    length = (F.col("last.page") * page_size + F.size("last.serial_numbers")).alias("length")
    found = numbered(post, last.select("term", length))
    entry = F.struct("n", "serial_number", "src_file", "src_line")
    added = found.groupBy("term", F.expr(f"n div {page_size}").alias("page")).agg(F.sort_array(F.collect_list(entry)).alias("added"))
    joined = added.join(last.select("term", "last.*").withColumnRenamed("serial_numbers", "old"), PAGE_KEYS, "left")
    return joined.select(
        *PAGE_KEYS,
        F.concat(F.coalesce("old", F.array().cast("array<string>")), "added.serial_number").alias("serial_numbers"),
        F.coalesce("first_file", F.col("added.src_file")[0]).alias("first_file"),
        F.coalesce("first_line", F.col("added.src_line")[0]).alias("first_line"),
        F.element_at("added", -1)["src_file"].alias("last_file"),
        F.element_at("added", -1)["src_line"].alias("last_line"),
    )


def add_load(spark: SparkSession, base: str, post: DataFrame, load: int, page_size: int = 100) -> None:
    """Write load number ``load`` (from 0) into the index at ``base``; one that has been written is left as it is."""
    write_batch(new_pages(post, read_pages(spark, base), page_size).select(*PAGE_SCHEMA.names), base, load, PAGE_KEYS)


def read_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages of the index at ``base`` as the last load left them."""
    return read_newest(spark, base, PAGE_KEYS, PAGE_SCHEMA)


def restaurant_index_pages_job(
    spark: SparkSession, root: str, cutoff: str = "inspections_201901", out_dir: str | None = None
) -> DataFrame:
    """The paged facility-name index after a load of the files before ``cutoff`` and one of the others."""
    base = out_dir or run_folder(spark, "restaurant_index_pages")
    post = restaurants.postings(restaurants.restaurant_rows(read_table(spark, root, "inspections")))
    for load, rows in enumerate((F.col("src_file") < cutoff, F.col("src_file") >= cutoff)):
        add_load(spark, base, post.where(rows), load)
    return read_pages(spark, base)


RESTAURANT_INDEX_PAGES_SQL = restaurants.NAME_POSTINGS_SQL + """
, numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY term ORDER BY src_file, src_line, pos) - 1) // 100 AS page FROM postings)
SELECT term, page, list(serial_number ORDER BY src_file, src_line, pos) AS serial_numbers,
  first(src_file ORDER BY src_file, src_line, pos) AS first_file, first(src_line ORDER BY src_file, src_line, pos) AS first_line,
  last(src_file ORDER BY src_file, src_line, pos) AS last_file, last(src_line ORDER BY src_file, src_line, pos) AS last_line
FROM numbered GROUP BY term, page
"""
