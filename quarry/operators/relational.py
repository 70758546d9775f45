"""Relational operators that Spark has no single built-in for.

Each is a short composition of DataFrame operations so that Catalyst plans it:
aggregates get map-side partial aggregation, one-row sides are broadcast (their
size is one row by construction), and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``key`` is ``NOT IN`` the right key column, with SQL NULL rules.

    One NULL on the right empties the result; a NULL on the left survives only
    when the right side is empty. A plain ``left_anti`` gets both cases wrong.
    The guard is a one-row aggregate (``n = count(*)``, ``nn = count(key)``)
    broadcast to every task; the anti join itself is a normal shuffle join.
    """
    rk = right_key or key
    keys = right.select(F.col(rk).alias("__k"))
    guard = keys.agg(F.count(F.lit(1)).alias("__n"), F.count("__k").alias("__nn"))
    distinct_keys = keys.where(F.col("__k").isNotNull()).distinct()
    anti = left.join(distinct_keys, left[key] == distinct_keys["__k"], "left_anti")
    return (
        anti.crossJoin(F.broadcast(guard))
        .where((F.col("__n") == 0) | ((F.col("__n") == F.col("__nn")) & F.col(key).isNotNull()))
        .drop("__n", "__nn")
    )


def at_least_all(df: DataFrame, value: str, other: DataFrame | None = None, other_value: str | None = None) -> DataFrame:
    """Rows with ``value >= ALL (SELECT other_value FROM other)``; ties are kept.

    Any NULL in the subquery column makes the comparison unknown, so the result
    is empty; an empty subquery keeps every row.
    """
    src = df if other is None else other
    ov = other_value or value
    guard = src.agg(
        F.count(F.lit(1)).alias("__n"), F.count(ov).alias("__nn"), F.max(ov).alias("__m")
    )
    return (
        df.crossJoin(F.broadcast(guard))
        .where((F.col("__n") == 0) | ((F.col("__n") == F.col("__nn")) & (F.col(value) >= F.col("__m"))))
        .drop("__n", "__nn", "__m")
    )


def groups_at_least_all(df: DataFrame, key: Column, threshold_key: Column, out: str = "num_rows") -> DataFrame:
    """Groups of ``key`` whose row count reaches the largest row count per ``threshold_key``.

    The two groupings can differ: several ``threshold_key`` groups under one
    ``key`` may reach the threshold together, so this is not an arg-max.
    Returns ``(__key, out)``.
    """
    threshold = (
        df.groupBy(threshold_key.alias("__t")).agg(F.count(F.lit(1)).alias("__c")).agg(F.max("__c").alias("__max"))
    )
    counts = df.groupBy(key.alias("__key")).agg(F.count(F.lit(1)).alias(out))
    return counts.crossJoin(F.broadcast(threshold)).where(F.col(out) >= F.col("__max")).drop("__max")


def count_if_all(df: DataFrame, keys: Sequence[str], value: str, cap, out: str = "count") -> DataFrame:
    """Count each group's rows, dropping a whole group when any ``value`` exceeds ``cap``.

    One aggregate pass (count and max, both with partial aggregation), then a
    filter: filtering rows on the cap before grouping would be wrong.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(out), F.max(value).alias("__max"))
        .where(F.col("__max") <= F.lit(cap))
        .drop("__max")
    )


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``max_by`` over a struct is a declarative aggregate, so a key with millions
    of versions is reduced map-side before the shuffle (unlike a window, which
    would send every version of a hot key to one task).
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    picked = F.max_by(F.struct(*cols), F.struct(*order)).alias("__row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("__row")[c].alias(c) for c in cols])


def with_previous(
    df: DataFrame, key: str, part: str, order: Sequence[str], values: Sequence[str], out: str = "previous"
) -> DataFrame:
    """``df`` with a struct of ``values`` of the row before it in its key's ``order``, null for the first.

    ``part`` never falls along ``order``. Rows are put in order within each key
    and part, and a part's first row follows the last one of the part before. So
    a key with a large share of all rows spreads over as many tasks as it has parts.
    """
    one = F.struct(*values)
    last = df.groupBy(key, part).agg(F.max_by(one, F.struct(*order)).alias("__last"))
    earlier = last.select(
        F.col(key).alias("__key"),
        F.col(part).alias("__of"),
        F.lag("__last").over(Window.partitionBy(key).orderBy(part)).alias("__earlier"),
    )
    linked = df.withColumn("__before", F.lag(one).over(Window.partitionBy(key, part).orderBy(*order))).join(
        earlier, F.col(key).eqNullSafe(F.col("__key")) & F.col(part).eqNullSafe(F.col("__of")), "left"
    )
    return linked.select(*df.columns, F.coalesce("__before", "__earlier").alias(out))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, pos: str = "pos"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``pos``.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before
    the shuffle, so each map task ships at most ``k`` rows per group even when one
    group holds most of the data.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def min_spelling_by_lower(df: DataFrame, col: str, *aggs: Column) -> DataFrame:
    """Group by ``lower(col)`` and report the smallest spelling (binary order) as ``col``."""
    return df.groupBy(F.lower(F.col(col)).alias("__lower")).agg(F.min(col).alias(col), *aggs)


def distinct_count_with_null(col: str) -> Column:
    """Distinct values of ``col`` where NULL counts as one value."""
    return F.count_distinct(F.struct(F.col(col)))


def spread_join(big: DataFrame, small: DataFrame, key: str, spread_by: str, salts: int = 16) -> DataFrame:
    """Inner equi-join on ``key`` where one key value may match a large share of ``big``.

    ``big`` rows get a salt from a hash of ``spread_by`` and every ``small`` row is
    repeated once per salt; joining on ``(key, salt)`` with a shuffle hash join
    sends one hot key to ``salts`` tasks instead of one, however the inputs were
    partitioned. Used where a frequent search term would otherwise put most of
    the join output in a single task.
    """
    spark = big.sparkSession
    salted = big.withColumn("__salt", F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)).cast("int"))
    copies = F.broadcast(spark.range(salts).select(F.col("id").cast("int").alias("__salt")))
    repeated = small.crossJoin(copies)
    return salted.join(repeated.hint("shuffle_hash"), [key, "__salt"]).drop("__salt")
