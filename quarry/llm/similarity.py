"""Documents linked by the Jaccard similarity of their word shingles, found with PartEnum signatures.

Two sets of similar size and Jaccard similarity ``g`` or more differ in at most
``k`` elements. The shingle domain is hashed into more than ``k`` parts, and each
part's content is a signature: ``k`` differences can't touch all of them, so
linked sets share one. Where few differences are allowed, parts go in groups of
three, and every subset of two is a signature, which says more. A set drops its
least telling signatures beyond the number that its own size needs; links survive
that because both sides rank a shared signature alike, so only spoiled ones can
stand before the first shared one.

Sets that share a signature are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.rows import stored, with_row_key
from quarry.operators.graph import connected_components
from quarry.session import cut_lineage, read_table

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: spreads every input bit over the output."""
    x = (x ^ (x >> U(33))) * U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(33))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's different shingles of ``size`` words, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.empty(0, U)
    different = {w: i for i, w in enumerate(dict.fromkeys(words))}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, different), U, len(different))
    hashes = hashes[np.fromiter(map(different.__getitem__, words), np.int64, len(words))]
    size = min(size, len(words))
    found = hashes[: len(words) - size + 1]
    for i in range(1, size):
        found = mix(found) + hashes[i : len(words) - size + 1 + i]
    return np.unique(mix(found + U(size)))


class PartEnum:
    """Signatures for a Jaccard threshold.

    ``spare``: parts made beyond the needed ones, as a share, so that the least
    telling signatures can be dropped. ``subsets_to``: the largest number of
    differences for which subsets of two parts in three are enumerated.
    """

    def __init__(self, threshold: float, spare: float = 0.3, subsets_to: int = 8):
        self.threshold, self.spare, self.subsets_to = threshold, spare, subsets_to

    def band(self, size: int) -> tuple[int, int]:
        """Number and largest size of the band that ``size`` is in; linked sets are in one or in neighbours."""
        least, number = 1, 0
        while (most := floor(least / self.threshold + 1e-9)) < size:
            least, number = most + 1, number + 1
        return number, most

    def differences(self, size: int, other: int) -> int:
        """The most elements that are in only one of two linked sets of these sizes."""
        return floor((size + other) * (1 - self.threshold) / (1 + self.threshold) + 1e-9)

    def signatures(self, found: np.ndarray) -> np.ndarray:
        if not len(found):
            return np.empty(0, U)
        number, most = self.band(len(found))
        above = floor((most + 1) / self.threshold + 1e-9)
        values = mix(found + U(1))
        return np.concatenate([self._of_band(found, values, number + i, m) for i, m in enumerate((most, above))])

    def _of_band(self, found: np.ndarray, values: np.ndarray, number: int, most: int) -> np.ndarray:
        errors = self.differences(most, most)
        partner = min(most, floor(len(found) / self.threshold + 1e-9))
        own = self.differences(len(found), partner)
        wanted = errors + 1 + (ceil(self.spare * (errors + 1)) if errors else 0)
        subsets = 0 < errors <= self.subsets_to
        groups, each = ((wanted + 1) // 2, 3) if subsets else (wanted, 1)
        parts = (found % U(groups * each)).astype(np.int64)
        content = np.zeros(groups * each, U)
        np.add.at(content, parts, values)
        count = np.bincount(parts, minlength=groups * each)
        if subsets:  # all of a group but one part
            content, count = (x.reshape(groups, 3) for x in (content, count))
            content, count = ((x.sum(1, keepdims=True) - x).ravel() for x in (content, count))
            # One difference spoils two of a group's three signatures, another one the third.
            surplus = 2 * groups - own - 1 if own >= groups else 3 * groups - 2 * own - 1
        else:
            surplus = groups - own - 1
        made = mix(content + mix(np.arange(len(content), dtype=U) + U(number << 32)))
        return made[np.lexsort((made, count))[surplus:]]


def links(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """A spanning set of the links among ``sets``: enough to tell which are connected."""
    sizes = np.array([len(s) for s in sets])
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    width = min(n_columns, max(256, (1 << 24) // len(sets))) or 1
    for start in range(0, n_columns, width):
        a, b = np.searchsorted(columns, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[rows[a:b], columns[a:b] - start] = 1
        common += held @ held.T
    hundredths = round(100 * threshold)
    found, left = [], np.ones(len(sets), bool)
    while left.any():
        edge = [int(np.flatnonzero(left)[0])]
        left[edge] = False
        while edge:
            i = edge.pop()
            near = np.flatnonzero(left & (100 * common[i] >= hundredths * (sizes[i] + sizes - common[i])))
            left[near] = False
            found += [(i, j) for j in near.tolist()]
            edge += near.tolist()
    return found


def compared(
    pairs: DataFrame, sets: DataFrame, size: int, threshold: float, block: int = 400_000, most: int = 1500
) -> DataFrame:
    """``(src, dst)`` links among each ``centre`` of ``pairs`` (centre, node) and its nodes.

    ``sets`` has ``(node, n_shingles, text)``. A centre's sets are dealt into
    blocks of about ``block`` shingles and ``most`` sets, and each pair of blocks
    is one group, so no group takes more than two blocks.
    """
    members = pairs.unionByName(pairs.select("centre", F.col("centre").alias("node")).distinct())
    sized = members.join(sets.select("node", "n_shingles"), "node")
    needed = F.greatest(F.sum("n_shingles") / block, F.count(F.lit(1)) / most)
    blocks = sized.groupBy("centre").agg(F.ceil(needed).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (
        members.join(blocks, "centre")
        .select("node", "centre", own, other)
        .select("node", "centre", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .join(sets.select("node", "text"), "node")
    )

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        found = links([shingles(t, size) for t in table["text"].to_pylist()], threshold)
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"src": nodes[found[:, 0]], "dst": nodes[found[:, 1]]})

    return dealt.groupBy("centre", "a", "b").applyInArrow(compare, "src long, dst long")


def similar_documents(docs: DataFrame, size: int = 3, threshold: float = 0.9, id_col: str = "doc_id") -> DataFrame:
    """``(id, n_shingles, component_id)``: the smallest id that links lead to from each document, its own included.

    Documents link when the Jaccard similarity of their shingle sets is
    ``threshold`` (in whole hundredths) or more. Documents without words, or with
    a null text, link with nothing. Equal sets are one node, known by a 64-bit
    hash, so thousands of copies cost one comparison. Other columns aren't read.
    Repeated ids are documents of their own, and null ids never name a component.
    """
    scheme = PartEnum(threshold)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = with_row_key(docs.select(F.col(id_col).alias("id"), "text"), "row")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed: set[int] = set()  # copies within one task send their signatures once
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            found = [shingles(t, size) for t in batch["text"].to_pylist()]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in found]
            sizes = pa.array([len(s) for s in found], pa.int64())
            doc = pa.StructArray.from_arrays([batch["id"], batch["row"], sizes], ["id", "row", "n_shingles"])
            names = ["node", "signature", "doc"]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.nulls(len(doc), pa.int64()), doc], names)
            new = {n: s for n, s in zip(nodes, found, strict=True) if n is not None and n not in signed}
            signed.update(new)
            made = [scheme.signatures(s).view(np.int64) for s in new.values()]
            values = np.concatenate([np.empty(0, np.int64), *made])
            owners = np.repeat(np.fromiter(new, np.int64, len(new)), [len(m) for m in made])
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(values), pa.nulls(len(values), doc.type)], names)

    # One row per document and one per signature, through one shuffle; document rows are spread by their place.
    key = F.coalesce("signature", F.xxhash64("doc.row"))
    found = cut_lineage(
        texts.select("id", "row", "text")
        .mapInArrow(sign, f"node long, signature long, doc struct<id: {kind}, row: string, n_shingles: long>")
        .withColumn("signature", key)
        .withColumn("centre", F.min("node").over(Window.partitionBy("signature")))
        .where("doc is not null or node <> centre")
        .select("centre", "node", "doc")
        .distinct()
    )
    signed = found.where("doc is not null").select("node", "doc.*")
    pairs = found.where("node <> centre").select("centre", "node").distinct()
    compared_nodes = pairs.select("node").union(pairs.select("centre")).distinct()
    one_each = (
        signed.select("node", "row", "n_shingles")
        .join(compared_nodes, "node")
        .groupBy("node")
        .agg(F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"))
    )
    sets = stored(one_each.join(texts.select("row", "text"), "row").select("node", "n_shingles", "text"), "sets")
    linked = cut_lineage(compared(pairs, sets, size, threshold).distinct())
    nodes = connected_components(linked).select("node", "component")
    known = signed.select("id", "n_shingles", "node").join(nodes, "node", "left")
    known = known.select("id", "n_shingles", F.coalesce("component", "node").alias("component"))
    names = known.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return known.join(names, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document under three-word shingles and a similarity of 0.9."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
