"""A quality classifier that reads bytes: a small convolutional network in numpy.

Learned filters answer to overlapping chunks of bytes over the whole document. Each
filter's strongest answer counts, and together they give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

#: The symbol behind a text's last byte.
PADDING = 256

#: Chunks that are compared with the filters at a time.
MOST_CHUNKS = 1 << 15


@dataclass
class ByteNetwork:
    """Bytes as small vectors (``symbols``), filters over two halves of a chunk, and the weights of their answers.

    A chunk is two steps long and the next one starts one step later, so each
    half is compared once for each place it takes.
    """

    symbols: np.ndarray  # 257 x width
    filters: np.ndarray  # 2 x (step * width) x filters
    offsets: np.ndarray  # filters
    weights: np.ndarray  # filters
    bias: np.ndarray  # 1
    step: int

    @classmethod
    def new(cls, seed: int, width: int = 8, step: int = 6, filters: int = 48) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        symbols = normal(PADDING + 1, width, scale=1)
        symbols[PADDING] = 0
        return cls(
            symbols,
            normal(2, step * width, filters, scale=(2 * step * width) ** -0.5),
            np.zeros(filters, np.float32),
            normal(filters, scale=filters**-0.5),
            np.zeros(1, np.float32),
            step,
        )

    def laid_out(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts as steps of symbols, padded to whole ones and by one more, and where each text starts."""
        sizes = np.array([max(1, -(-len(t) // self.step)) + 1 for t in texts])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        steps = np.full(starts[-1] * self.step, PADDING, np.int16)
        for text, start in zip(texts, starts.tolist(), strict=False):
            steps[start * self.step : start * self.step + len(text)] = np.frombuffer(text, np.uint8)
        return steps.reshape(-1, self.step), starts

    def strongest(self, steps: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each text's strongest answer of every filter, over all its chunks."""
        pooled = np.full((len(starts) - 1, len(self.offsets)), -np.inf, np.float32)
        for first in range(0, len(steps) - 1, MOST_CHUNKS):
            part = self.symbols.take(steps[first : first + MOST_CHUNKS + 1], axis=0).reshape(-1, self.filters.shape[1])
            answers = part[:-1] @ self.filters[0]
            answers += part[1:] @ self.filters[1]
            ends = starts[1:-1] - 1 - first  # a chunk can't reach into the next text
            answers[ends[(ends >= 0) & (ends < len(answers))]] = -np.inf
            at = np.searchsorted(starts, first, side="right") - 1
            last = np.searchsorted(starts, first + len(answers))
            cuts = np.maximum(starts[at:last] - first, 0)
            pooled[at:last] = np.maximum(pooled[at:last], np.maximum.reduceat(answers, cuts, axis=0))
        return pooled

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of good quality of each whole text; null counts as empty."""
        if not texts:
            return np.empty(0)
        pooled = np.tanh(self.strongest(*self.laid_out([(t or "").encode() for t in texts])) + self.offsets)
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.bias).astype(float)))

    def gradients(self, texts: list[bytes], good: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, by each array of parameters; only each filter's strongest chunk has a part."""
        steps, starts = self.laid_out(texts)
        part = self.symbols[steps].reshape(len(steps), -1)
        answers = np.vstack([part[:-1] @ self.filters[0] + part[1:] @ self.filters[1], np.zeros(len(self.offsets), np.float32)])
        chunk = np.array([s + answers[s : e - 1].argmax(0) for s, e in zip(starts, starts[1:], strict=False)])
        pooled = np.tanh(answers[chunk, np.arange(len(self.offsets))] + self.offsets)
        wrong = (1 / (1 + np.exp(-(pooled @ self.weights + self.bias))) - good) / len(texts)
        down = (wrong[:, None] * self.weights * (1 - pooled**2)).astype(np.float32)
        filters, symbols = np.empty_like(self.filters), np.zeros_like(self.symbols)
        for half in (0, 1):
            filters[half] = np.einsum("tfi,tf->if", part[chunk + half], down)
            each = (down[:, :, None] * self.filters[half].T).reshape(*chunk.shape, self.step, -1)
            np.add.at(symbols, steps[chunk + half], each)
        symbols[PADDING] = 0
        return [symbols, filters, down.sum(0), wrong @ pooled, wrong.sum(keepdims=True)]


def fit(texts: list[str], good: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """A network fitted to texts and their labels (1 good, 0 bad) with Adam; both labels weigh the same."""
    network, draw = ByteNetwork.new(seed), np.random.default_rng(seed)
    encoded = [t.encode() for t in texts]
    kinds = [np.flatnonzero(good == label) for label in (0, 1)]
    if not all(map(len, kinds)):
        network.weights[:] = 0
        network.bias[:] = 0 if not len(good) else 4 * good[0] - 2
        return network
    parameters = [network.symbols, network.filters, network.offsets, network.weights, network.bias]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    total = epochs * max(1, len(texts) // batch)
    for step in range(1, total + 1):
        chosen = np.concatenate([draw.choice(kind, batch // 2) for kind in kinds])
        found = network.gradients([encoded[i] for i in chosen], good[chosen])
        for parameter, gradient, mean, square in zip(parameters, found, means, squares, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            change = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
            parameter -= rate * (1 - step / (total + 1)) * change
    return network


def learn_quality(
    docs: DataFrame, labels: DataFrame, most_documents: int = 1500, most_characters: int = 20_000, id_col: str = "doc_id"
) -> ByteNetwork:
    """A network from the texts of ``docs`` and the 0 or 1 in ``quality`` of ``labels``; rows with a null in either are left out.

    It is fitted on the driver, on up to ``most_documents`` different texts of each
    label, those with the smallest hashes. Texts over ``most_characters`` aren't
    used to learn, so that the sample stays below ``2 * most_documents *
    most_characters`` characters. A text with both labels counts for each. Only ids
    and hashes are joined with the labels; texts are read for the chosen hashes alone.
    """
    short = docs.where(F.length("text") <= most_characters).withColumn("hash", F.xxhash64("text"))
    known = labels.where(F.col("quality").isin(0, 1)).select(id_col, F.col("quality").cast("int").alias("good"))
    hashes = short.select(id_col, "hash").join(known, id_col).select("hash", "good").distinct()
    smallest = lambda label: hashes.where(F.col("good") == label).orderBy("hash").limit(most_documents)
    chosen = short.select("hash", "text").join(F.broadcast(smallest(0).union(smallest(1))), "hash")
    rows = chosen.groupBy("hash", "good").agg(F.min("text").alias("text")).toPandas().sort_values(["good", "hash"])
    return fit(rows["text"].tolist(), rows["good"].to_numpy(int))


def score_quality(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id") -> DataFrame:
    """``(id, score)`` of every row; all of each ``text`` is read, null as empty, and no other column."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([rows[id_col], pa.array(shared.value.scores(rows["text"].to_pylist()))], [id_col, "score"])

    return docs.select(id_col, "text").mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: a third of them, by a checksum of the id (null: as empty text)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "quality")
    found = score_quality(docs, learn_quality(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
