"""Suggestions of new items to owners, by how alike items are to those that an owner has.

Nearly every item gets a score for nearly every owner, so scores are never stored or
shuffled. Owners are split into groups and items into blocks, and one task holds one
group and one block: it adds up its scores and passes on only the best ``k`` of each
owner. What is shuffled is the owners once per block and the likenesses once per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import top_k_per_group
from quarry.session import cut_lineage

#: Items held by the owners of one group, and likenesses in one block: about 100 MB in a task.
HELD_PER_GROUP = 500_000
LIKENESSES_PER_BLOCK = 4_000_000


def likenesses(owners: DataFrame) -> DataFrame:
    """``(item, other, alike)`` in both directions for items held together in ``(owner, items)``.

    ``alike`` is the number of owners of both over the root of the product of their numbers of owners.
    """
    one = owners.select(F.explode("items").alias("item"), "items")
    fans = one.groupBy("item").agg(F.count(F.lit(1)).cast("double").alias("fans"))
    both = (
        one.select("item", F.explode(F.filter("items", lambda x: x > F.col("item"))).alias("other"))
        .groupBy("item", "other")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    alike = both.join(fans, "item").join(fans.toDF("other", "other_fans"), "other").withColumn(
        "alike", F.col("both") / F.sqrt(F.col("fans") * F.col("other_fans"))
    )
    return alike.select("item", "other", "alike").unionByName(
        alike.select(F.col("other").alias("item"), F.col("item").alias("other"), "alike")
    )


def _best_of_block(owners: pd.DataFrame, alike: pd.DataFrame, k: int) -> Iterator[tuple[str, int, float]]:
    """The ``k`` best new items of one block for each owner, scores rounded half up to 9 decimals."""
    items = np.unique(np.concatenate(alike["others"].to_list()))
    places = (np.searchsorted(items, others) for others in alike["others"])
    rows = dict(zip(alike["item"].to_list(), zip(places, alike["alikes"])))
    for owner, held in zip(owners["owner"], owners["items"]):
        score = np.zeros(len(items))
        for item in held.tolist():
            if item in rows:
                at, values = rows[item]
                score[at] += values
        own = np.minimum(np.searchsorted(items, held), len(items) - 1)
        score[own[items[own] == held]] = 0
        score = np.floor(score * 1e9 + 0.5) / 1e9
        least = np.partition(score, -k)[-k] if len(score) > k else 0
        found = np.flatnonzero((score >= least) & (score > 0))
        for at in found[np.argsort(-score[found], kind="stable")][:k].tolist():
            yield owner, items[at], score[at]


def best_new_items(owners: DataFrame, k: int) -> DataFrame:
    """``(owner, pos, item, score)``: the ``k`` best items that each owner of ``(owner, items)`` hasn't got.

    ``items`` are different numbers. An item scores the sum of its likenesses to all that the
    owner has, rounded half up to 9 decimals; ties go to the smaller number.
    """
    owners = cut_lineage(owners)
    alike = cut_lineage(likenesses(owners))
    groups = 1 + (owners.agg(F.sum(F.size("items"))).first()[0] or 0) // HELD_PER_GROUP
    blocks = 1 + alike.count() // LIKENESSES_PER_BLOCK

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    pair = F.struct("other", "alike")
    by_item = (
        alike.groupBy("item", F.pmod(F.xxhash64("other"), F.lit(blocks)).cast("int").alias("block"))
        .agg(F.collect_list(pair).alias("found"))
        .select("item", F.col("found.other").alias("others"), F.col("found.alike").alias("alikes"), "block", each(groups).alias("group"))
    )
    by_owner = owners.select("owner", "items", F.pmod(F.xxhash64("owner"), F.lit(groups)).cast("int").alias("group"), each(blocks).alias("block"))

    def best(some: pd.DataFrame, likely: pd.DataFrame) -> pd.DataFrame:
        rows = _best_of_block(some, likely, k) if len(some) and len(likely) else []
        return pd.DataFrame(rows, columns=["owner", "item", "score"])

    found = (
        by_owner.groupBy("group", "block")
        .cogroup(by_item.groupBy("group", "block"))
        .applyInPandas(best, "owner string, item long, score double")
    )
    return top_k_per_group(found, ["owner"], [F.col("score").desc(), F.col("item")], k)
