"""Clusters of vectors around centroids, in exact integer arithmetic.

Each round puts the centroids into a vantage-point tree, which the driver builds
and broadcasts. A vector visits the tree's nodes in the order of the least distance
that they can still offer and stops when none can beat, or tie with, its best one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import stored
from quarry.session import read_table

#: Components below this size keep every squared distance of up to 128 of them within 63 bits.
MOST_COMPONENT = 1 << 27

#: More than the rounding error of any distance between such vectors.
ROUNDING = 1e-4


def squared(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector (rows) to each point (columns)."""
    away = vectors[:, None, :] - points[None, :, :]
    return np.einsum("vpd,vpd->vp", away, away)


@dataclass
class Node:
    """Centroids by number; an inner node also has a vantage point and two children with their distances from it."""

    members: np.ndarray
    vantage: int = -1
    children: tuple[int, ...] = ()
    nearest: tuple[float, ...] = ()
    farthest: tuple[float, ...] = ()


class VantageTree:
    """A vantage-point tree over numbered centroids."""

    def __init__(self, centroids: np.ndarray, leaf_size: int = 4):
        self.centroids, self.nodes = centroids, []
        self._add(np.arange(len(centroids)), max(1, leaf_size))

    def _add(self, members: np.ndarray, leaf_size: int) -> int:
        place = len(self.nodes)
        node = Node(members)
        self.nodes.append(node)
        if len(members) > leaf_size:
            node.vantage = int(members[0])
            away = np.sqrt(squared(self.centroids[members], self.centroids[members[:1]])[:, 0].astype(float))
            halves = np.array_split(np.argsort(away, kind="stable"), 2)
            node.nearest = tuple(float(away[half].min()) for half in halves)
            node.farthest = tuple(float(away[half].max()) for half in halves)
            node.children = tuple(self._add(members[half], leaf_size) for half in halves)
        return place

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the smaller number on a tie, and the squared distance.

        All vectors take their own next node at the same time, so numpy handles
        those at one node together.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.zeros(len(vectors), np.int64)
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            at = bounds[searching].argmin(1)
            useful = bounds[searching, at] <= np.sqrt(best[searching].astype(float)) + ROUNDING
            searching, at = searching[useful], at[useful]
            for place in np.unique(at):
                rows, node = searching[at == place], self.nodes[place]
                reached = bounds[rows, place]
                bounds[rows, place] = np.inf
                if node.children:
                    away = np.sqrt(squared(vectors[rows], self.centroids[[node.vantage]])[:, 0].astype(float))
                    for child, near, far in zip(node.children, node.nearest, node.farthest, strict=True):
                        bounds[rows, child] = np.maximum(reached, np.maximum(near - away, away - far))
                    continue
                members = np.sort(node.members)
                found = squared(vectors[rows], self.centroids[members])
                first = found.argmin(1)
                least, which = found[np.arange(len(rows)), first], members[first]
                better = (least < best[rows]) | ((least == best[rows]) & (which < number[rows]))
                best[rows[better]], number[rows[better]] = least[better], which[better]
        return number, best


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch["v"].flatten().to_numpy().reshape(-1, dimensions)


def whole_vectors(
    vectors: DataFrame, dimensions: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(id, v)`` with components ``floor(scale * x)``.

    Left out are vectors that are null, have another number of components, or hold
    one that is null, not finite or ``MOST_COMPONENT`` or more in size. Repeated
    rows stay, and so do rows with a null id.
    """
    x = F.col(vector_col)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < MOST_COMPONENT))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    return vectors.where((F.size(x) == dimensions) & usable).select(F.col(id_col).alias("id"), whole.alias("v"))


def first_centroids(rows: DataFrame, k: int, seed: str = "3") -> np.ndarray:
    """The ``k`` vectors (all, if fewer) whose ``seed:id`` has the smallest SHA-256; a null id counts as empty text."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r["v"] for r in rows.orderBy(order, "v").limit(k).collect()], np.int64)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of each one's vectors, or as before without any."""
    k, dimensions = centroids.shape
    tree = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors = _matrix(batch, dimensions)
            number, _ = tree.value.search(vectors)
            order = np.argsort(number, kind="stable")
            found, starts = np.unique(number[order], return_index=True)
            if len(found):
                total[found] += np.add.reduceat(vectors[order], starts, axis=0)
                count += np.bincount(number, minlength=k)
        listed = pa.ListArray.from_arrays(pa.array(np.arange(k + 1) * dimensions, pa.int32()), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(count), listed], ["cluster", "n", "total"])

    parts = rows.select("v").mapInArrow(sums, "cluster long, n long, total array<long>").where("n > 0")
    places = parts.select("cluster", "n", F.posexplode("total").alias("place", "part"))
    means = places.groupBy("cluster", "place").agg(F.sum("part"), F.sum("n"))
    moved = centroids.copy()
    for cluster, place, total, n in means.collect():
        moved[cluster, place] = total // n
    tree.unpersist()
    return moved


def cluster_vectors(rows: DataFrame, centroids: np.ndarray, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """``rows`` ``(id, v)`` as ``(id, cluster, distance)``, and the final centroids.

    After ``rounds`` moves of the centroids, each vector belongs to the nearest one,
    the smaller number on a tie; ``distance`` is squared. Rounds end early once no
    centroid moves, which later rounds wouldn't change. Only the
    centroids ever reach the driver.
    """
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, _moved(rows, centroids)
        if (before == centroids).all():
            break
    tree = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids) if len(centroids) else None)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = tree.value.search(_matrix(batch, centroids.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(number.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(assign, f"id {kind}, cluster int, distance long"), centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 64-component embedding's cluster out of 8, with the clusters' inertia and final centroids."""
    rows = stored(whole_vectors(read_table(spark, tables_dir, "embeddings"), 64, 1024), "cluster-vectors")
    found, centroids = cluster_vectors(rows, first_centroids(rows, 8))
    found = stored(found, "clusters")
    hashes = [(i, sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    described = spark.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    each = F.broadcast(inertia.join(described, "cluster").crossJoin(total))  # one row per centroid
    return found.join(each, "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
