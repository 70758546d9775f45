"""Weighted rendezvous sharding of records by a stable key.

Every shard draws a number for a key from a hash of both, stretched by the
shard's weight, and the highest draw takes the record. A new shard changes no
other shard's draw, so it only takes records, and takes its own share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, read_table


def shard_of(key: str, weights: list[float]) -> Column:
    """The shard number that ``key`` belongs to; null keys share one shard. Weights must be above 0."""
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), F.col(key)), 11)  # 53 bits, exact in a double
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_in_shard(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each shard.

    Each input partition numbers its own rows and starts where the ones before
    it end, so neither a large shard nor a repeated key gathers in one task.
    """
    fixed = cut_lineage(rows)
    part, place = F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__place")
    placed = fixed.select("*", part, place)
    counts = placed.groupBy(shard, "__part").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(shard, "__part", F.coalesce(before, F.lit(0)).alias("__start"))
    own = F.row_number().over(Window.partitionBy(shard, "__part").orderBy("__place")) - 1
    numbered = placed.withColumn("__own", own).join(starts, [shard, "__part"])
    return numbered.withColumn(slot, F.col("__start") + F.col("__own")).select(*rows.columns, slot)


def shard_records(docs: DataFrame, weights: list[float], id_col: str = "doc_id") -> DataFrame:
    """``(id, size, text_crc32, law, shard, slot, grown_shard)`` per row.

    ``size`` is the text's UTF-8 bytes plus 1, and a null text counts as empty.
    ``grown_shard`` is where the row goes with one more shard of the mean weight.
    Repeated ids share a shard; other columns aren't read.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        F.col(id_col),
        (F.octet_length(raw) + F.lit(1).cast("long")).alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(id_col, weights).alias("shard"),
        shard_of(id_col, grown).alias("grown_shard"),
    )
    return number_in_shard(placed).select(
        id_col, "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal weight."""
    return shard_records(read_table(spark, tables_dir, "documents"), [1.0] * 16)
