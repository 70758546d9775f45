"""Bulk update and keyed upsert, both as new DataFrames written to new locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows matching ``predicate``; other rows are unchanged."""
    hit = F.coalesce(predicate, F.lit(False))
    out = df
    for name, value in assignments.items():
        out = out.withColumn(name, F.when(hit, value).otherwise(F.col(name)))
    return out


def update_counts(df: DataFrame, predicate: Column, old: Column, new: Column) -> DataFrame:
    """One row ``(matched, modified, upserted)`` for an update of ``old`` to ``new``.

    A matched row counts as modified unless its old value already equals the new
    one; an update never inserts, so ``upserted`` is 0.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return df.agg(
        F.count_if(hit).cast("bigint").alias("matched"),
        F.count_if(hit & ~F.coalesce(old == new, F.lit(False))).cast("bigint").alias("modified"),
        F.lit(0).cast("bigint").alias("upserted"),
    )


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Every batch row plus every target row whose key is not in the batch.

    Re-applying the same batch changes nothing; an empty batch leaves the target.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
