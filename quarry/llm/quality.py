"""Quality rules: surface measures of a text and a hashed n-gram likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials
are counted: one over documents that people have trusted, one over the whole raw
corpus. A document's score is the mean log ratio of the two over its n-grams, so
long and short texts compare; it is kept where the score reaches a fixed bound.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: N-grams that each bucket has on both sides beforehand, so that buckets seen a few times say little.
#: They weigh as much as the mean number of copies of a trusted text: what is only repeated says nothing new.
PRIOR = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def word_numbers(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word's place among the different words, and those words."""
    places: dict[bytes, int] = {}
    numbers = np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words))
    return numbers, list(places)


def repeated(numbers: np.ndarray, window: int = 3) -> int:
    """How many words stand in a window of words that the text has twice or more."""
    places = len(numbers) - window + 1
    if places < 2:
        return 0
    codes = numbers[:places]
    for i in range(1, window):
        codes = codes * (len(numbers) + 1) + numbers[i : i + places]
        if i + 1 < window and len(numbers) > 1_000_000:  # keep the next product within 64 bits
            codes = np.unique(codes, return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    same = np.diff(codes[order]) == 0
    starts = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    covered = np.zeros(len(numbers), bool)
    for i in range(window):
        covered[starts + i] = True
    return int(covered.sum())


def measures(text: str, raw: bytes, numbers: np.ndarray) -> tuple[int, ...]:
    """The values of MEASURES for one text, given its bytes and word numbers."""
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (
        len(numbers),
        len(text) - len(raw) + len(raw.translate(None, WHITE_SPACE)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated(numbers),
    )


def buckets(numbers: np.ndarray, different: list[bytes], n_buckets: int) -> np.ndarray:
    """The hash buckets of a text's words and word pairs."""
    hashes = np.fromiter(map(crc32, different), np.uint64, len(different))[numbers]
    pairs = (hashes[:-1] * np.uint64(0x9E3779B1) + hashes[1:]) * np.uint64(0x9E3779B97F4A7C15)
    return (np.concatenate([hashes, pairs >> np.uint64(32)]) % np.uint64(n_buckets)).astype(np.int64)


def trusted_ids(labels: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """Ids of up to ``most`` documents labelled as good and not toxic, chosen by a hash of the id."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select(id_col).distinct()
    return good.orderBy(F.xxhash64(id_col), id_col).limit(most)


def ngram_weights(docs: DataFrame, trusted: DataFrame, n_buckets: int, id_col: str = "doc_id") -> np.ndarray:
    """Log ratio of the trusted to the raw share of each bucket, counted over all of ``docs``.

    ``trusted`` has a bounded number of ids. Each task sends one row per bucket
    at most, and one per trusted text under a negative number made from its
    checksum; their sums reach the driver. A table and several copies of it give
    the same weights. Without trusted documents all weights are 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, n_buckets), np.int64)
        copies: Counter[int] = Counter()
        for batch in batches:
            for text, good in zip(batch["text"].to_pylist(), batch["trusted"].to_pylist(), strict=True):
                raw = (text or "").encode()
                found = np.bincount(buckets(*word_numbers(raw.split()), n_buckets), minlength=n_buckets)
                totals[0] += found
                if good:
                    totals[1] += found
                    copies[-1 - crc32(raw)] += 1
        used = np.flatnonzero(totals[0])
        texts = np.array(list(copies.items()), np.int64).reshape(-1, 2).T
        values = np.hstack([np.vstack([used, totals[:, used]]), texts[[0, 1, 1]]])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], ["bucket", "raw", "good"])

    marked = docs.select(F.col(id_col), F.col("text")).join(
        F.broadcast(trusted.select(id_col, F.lit(True).alias("trusted"))), id_col, "left"
    )
    sums = (
        marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(count, "bucket long, raw long, good long")
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("good"))
    )
    raw, good = np.zeros(n_buckets), np.zeros(n_buckets)
    copies = []
    for bucket, n_raw, n_good in sums.collect():
        if bucket < 0:
            copies.append(n_good)
        else:
            raw[bucket], good[bucket] = n_raw, n_good
    if not good.any():
        return np.zeros(n_buckets)
    expected = raw * (good.sum() / raw.sum())
    prior = PRIOR * np.mean(copies)
    return np.log((good + prior) / (expected + prior))


@dataclass
class Rules:
    """The weights of n-gram buckets, and the least mean weight of a document that is kept."""

    weights: np.ndarray
    least_score: float

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the MEASURES, whether the base rules fail, whether it is kept, and its score."""
        counts, scores = np.zeros((len(texts), len(MEASURES)), np.int64), np.zeros(len(texts))
        for i, text in enumerate(texts):
            raw = (text or "").encode()
            numbers, different = word_numbers(raw.split())
            counts[i] = measures(text or "", raw, numbers)
            if len(numbers):
                scores[i] = self.weights[buckets(numbers, different, len(self.weights))].mean()
        failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
        return counts, failed, ~failed & (scores >= self.least_score), scores


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    least_score: float = -0.16,
    n_buckets: int = 1 << 16,
    most_trusted: int = 20_000,
    id_col: str = "doc_id",
) -> Rules:
    """Rules from up to ``most_trusted`` documents labelled as good, and all of ``docs`` as the raw side."""
    return Rules(ngram_weights(docs, trusted_ids(labels, most_trusted, id_col), n_buckets, id_col), least_score)


def quality_rules(docs: DataFrame, rules: Rules, id_col: str = "doc_id") -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, score)`` per document.

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word windows. ``kept``: not failed, and a high enough ``score``. A null
    text counts as one without words. Other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, *verdict = shared.value.judge(batch["text"].to_pylist())
            values = [pa.array(x) for x in (*counts.T, *verdict)]
            names = [id_col, *MEASURES, "base_failed", "kept", "score"]
            yield pa.RecordBatch.from_arrays([batch[id_col], *values], names)

    kind = docs.schema[id_col].dataType.simpleString()
    columns = "".join(f", {m} long" for m in MEASURES)
    return docs.select(F.col(id_col), F.col("text")).mapInArrow(
        judge, f"`{id_col}` {kind}{columns}, base_failed boolean, kept boolean, score double"
    )


def keep_good(docs: DataFrame, rules: Rules) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(rules)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.judge(batch["text"].to_pylist())[2]))

    return docs.mapInArrow(keep, docs.schema)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules(docs, learn_rules(docs, read_table(spark, tables_dir, "labels")))
