"""Exact nearest vectors by inner product with a vector-approximation file.

The approximation holds each component's cell on a coarse grid. A scan of the
cells bounds every inner product from above; exact vectors are then read in the
order of those bounds until no further one can reach the k-th best result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, read_table


def cells(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each component's cell as a byte, and the lower and upper edges of every dimension's cells."""
    least, most = vectors.min(0), vectors.max(0)
    width = (most - least) // (1 << bits) + 1
    number = ((vectors - least) // width).astype(np.uint8)
    low = least[:, None] + width[:, None] * np.arange(1 << bits)
    return number, low, low + width[:, None] - 1


def best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, bits: int):
    """``(query, vector, score)`` places of each query's ``k`` best vectors, ties to the smaller id.

    ``own`` and ``rows`` name the rows of queries and vectors; a query skips its own.
    """
    number, low, high = cells(vectors, bits)
    dimensions = np.arange(vectors.shape[1])
    lower, upper = low[dimensions, number].astype(float), high[dimensions, number].astype(float)
    bounds = np.maximum(queries, 0) @ upper.T + np.minimum(queries, 0) @ lower.T
    found = []
    for q, bound in enumerate(bounds):
        order = np.argsort(-bound, kind="stable")
        order = order[rows[order] != own[q]]
        read, scores, step = 0, np.empty(0, np.int64), 4 * k
        while read < len(order):
            if len(scores) >= k and np.partition(scores, -k)[-k] > bound[order[read]]:
                break
            more = vectors[order[read : read + step]] @ queries[q]
            scores, read, step = np.concatenate([scores, more]), read + step, 2 * step
        near = order[: len(scores)]
        top = np.lexsort((ids[near], -scores))[:k]
        found += [(q, v, s) for v, s in zip(near[top].tolist(), scores[top].tolist(), strict=True)]
    return found


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    bits: int = 6,
    block: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` largest inner products of each query row with the other rows.

    Components become ``floor(scale * x)``, and shorter vectors count as ending in
    zeros. Rows that are null or hold a null or non-finite component take no part,
    nor do rows with a null id. Queries and vectors meet in blocks of about
    ``block`` rows; the products must stay below 2^53.
    """
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & ~F.coalesce(bad, F.lit(False)))
    rows = cut_lineage(
        rows.select(F.col(id_col).alias("id"), whole.alias("v"), is_query.alias("q"), F.monotonically_increasing_id().alias("row"))
    )
    n_vectors, n_queries, longest = rows.agg(F.count(F.lit(1)), F.count_if("q"), F.max(F.size("v"))).first()
    left, right = (max(1, -(-n // block)) for n in (n_queries, n_vectors))
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("q").select("id", "v", "row", F.lit(True).alias("q"), deal(left).alias("a"), every(right).alias("b"))
    others = rows.select("id", "v", "row", F.lit(False).alias("q"), every(left).alias("a"), deal(right).alias("b"))

    def search(table: pa.Table) -> pa.Table:
        asked = table["q"].to_numpy()
        lists, numbers = table["v"].combine_chunks(), table["row"].to_numpy()
        ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        dense = np.zeros((len(lists), max(1, longest)), np.int64)
        row = np.repeat(np.arange(len(lists)), np.diff(ends))
        dense[row, np.arange(ends[-1]) - ends[row]] = lists.flatten().to_numpy()
        ids = table["id"].to_numpy()
        found = []
        if asked.any() and not asked.all():
            found = best(dense[asked], numbers[asked], dense[~asked], numbers[~asked], ids[~asked], k, bits)
        q, v, score = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table(
            {"query": numbers[asked][q], "query_id": ids[asked][q], id_col: ids[~asked][v], "score": score}
        )

    kinds = f"query long, query_id long, `{id_col}` long, score long"
    found = queries.union(others).groupBy("a", "b").applyInArrow(search, kinds)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every row whose id is divisible by 50."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
