"""Mixing sources to target weights by pivotal rounding.

Every document of a source is wanted the same number of times, mostly a
fraction. Two documents at a time pass their fractions to each other at random
until one of them is 0 or 1, so whole copies come out and the sum stays. Blocks
of documents of about one length do this in parallel, so words stay near their
target too; each block leaves at most one fraction, and those meet in blocks of
their own, level by level, until each source has one left.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.rows import with_row_key
from quarry.session import cut_lineage, read_table


def word_count(text: str = "text") -> Column:
    """Number of runs of anything but ASCII white space; a null text has none."""
    separated = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.regexp_replace(separated, r"[\x20\x09-\x0D]+", "")).cast("long")


def targets(sizes: dict[str | None, int], most: float = 3.0, cycle: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Each source's share of the sum of ``sizes``.

    Sources in code-point order, null last, weigh by ``cycle`` in turn. None gets
    over ``most`` times its size; what is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
    left, found = float(sum(sizes.values())), {}
    free = sorted(order, key=lambda s: sizes[s] / weights[s])
    while free:
        source = free[0]
        if left * weights[source] / sum(weights[s] for s in free) <= most * sizes[source]:
            total = sum(weights[s] for s in free)
            return found | {s: left * weights[s] / total for s in free}
        found[source] = most * sizes[source]
        left -= found[source]
        free = free[1:]
    return found


def pivotal(fractions: np.ndarray, draws: np.random.Generator, last: bool) -> np.ndarray:
    """Fractions in (0, 1) rounded to 0 or 1 in pairs; one may stay between, unless ``last``."""
    out, held = fractions.copy(), None
    for i, chance in enumerate(draws.random(len(out))):
        if held is None:
            held = i
            continue
        a, b = out[held], out[i]
        total = a + b
        if total < 1:  # one gives all it has
            out[held], out[i] = (total, 0) if chance * total < a else (0, total)
        else:  # one is filled up
            out[held], out[i] = (1, total - 1) if chance * (2 - total) < 1 - b else (total - 1, 1)
        pair = [held, i]
        whole = np.round(out[pair])
        out[pair] = np.where(abs(out[pair] - whole) < 1e-9, whole, out[pair])
        held = next((j for j in pair if 0 < out[j] < 1), None)
    if last and held is not None:
        out[held] = float(draws.random() < out[held])
    return out


def settling(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that rounds the fractions of one block."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        # The longest documents come first, so that the last fraction, which only chance settles, is a short one's.
        group = group.sort_values(["size", "key", "row"], ascending=[False, True, True])
        seed = crc32(f"{group['source'].iloc[0]}|{group['block'].iloc[0]}|{last}".encode())
        return group.assign(fraction=pivotal(group["fraction"].to_numpy(), np.random.default_rng(seed), last))

    return settle


def copies(rows: DataFrame, per_block: int = 4096) -> DataFrame:
    """``(row, copies)`` for ``rows`` of (row, key, source, size, wanted), where ``wanted`` is any number from 0 on.

    Pairs and draws come from sizes, sources and the hashed ``key``, so reruns agree.
    """
    whole = F.floor("wanted").cast("int")
    parts = rows.select("row", "key", "source", "size", whole.alias("whole"), (F.col("wanted") - whole).alias("fraction"))
    out = parts.where("fraction = 0").select("row", F.col("whole").alias("copies"))
    # Blocks take documents of about one length, in order; a crowded length is dealt over several blocks.
    length = F.floor(F.log2(F.col("size") + 1) * 16).cast("int")
    level = parts.where("fraction > 0").withColumn("length", length)
    cells = level.groupBy("source", "length").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("length")) - F.col("n")
    cells = cells.select(
        F.col("source").alias("s"),
        F.col("length").alias("l"),
        F.floor(before / per_block).alias("first"),
        F.ceil(F.col("n") / per_block).alias("blocks"),
    )
    level = level.join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("length") == F.col("l")))
    level = level.withColumn("block", F.col("first") + F.pmod("key", "blocks"))
    columns = ["row", "key", "source", "size", "whole", "fraction", "block"]
    kinds = "row string, key long, source string, size long, whole int, fraction double, block long"
    last = False
    while True:
        settled = cut_lineage(level.select(columns).groupBy("source", "block").applyInPandas(settling(last), kinds))
        done = settled.where("fraction in (0, 1)")
        out = out.union(done.select("row", (F.col("whole") + F.col("fraction")).cast("int").alias("copies")))
        if last:
            return out
        rest = settled.where("fraction not in (0, 1)")
        last = (rest.agg(F.max("block")).first()[0] or 0) < per_block
        level = rest.withColumn("block", F.floor(F.col("block") / per_block))


def mix_sources(
    docs: DataFrame, size: Column, most: float = 3.0, source_col: str = "source", id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the times that the mix takes the row.

    Targets follow ``targets``; one row per source reaches the driver. A source
    without words has target 0. Columns of ``docs`` with those names are replaced.
    """
    made = ("size", "source_size", "target", "copies")
    keyed = with_row_key(docs, "__row")
    key = F.xxhash64(id_col).alias("key")
    rows = cut_lineage(keyed.select(F.col("__row").alias("row"), key, F.col(source_col).alias("source"), size.alias("size")))
    sizes = {s: n for s, n in rows.groupBy("source").agg(F.sum("size")).collect()}
    wanted = [(s, n, t, t / n if n else 0.0) for (s, n), t in zip(sizes.items(), map(targets(sizes, most).get, sizes), strict=True)]
    shares = docs.sparkSession.createDataFrame(wanted, "s string, source_size long, target double, wanted double")
    rows = rows.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    taken = rows.select("row", "size", "source_size", "target").join(copies(rows.drop("source_size", "target")), "row")
    taken = taken.withColumnRenamed("row", "__row")
    kept = [c for c in docs.columns if c not in made]
    return keyed.select("__row", *kept).join(taken, "__row").select(*kept, *made)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = read_table(spark, tables_dir, "documents")
    found = mix_sources(docs, word_count())
    return found.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )
