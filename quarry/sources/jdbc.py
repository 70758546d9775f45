"""Reading inspection and violation rows from a relational database over JDBC.

The export job can take its input from database tables instead of landed CSV
files. Reads are split into parallel range queries on a numeric column, so a
large table is read by many tasks rather than through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_sql(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``query`` (a table name or a parenthesised sub-query with an alias)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def inspection_rows_from_database(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table of inspection rows as text columns, the shape the loaders expect."""
    df = scan_sql(spark, url, table, properties=properties)
    return df.select(*[F.col(c).cast("bigint" if c == "src_line" else "string").alias(c) for c in df.columns])
