"""Language identification by words first, backing off to character n-grams.

The model knows how often frequent words and n-grams occur in each language. A
known word scores by its log frequencies. An unseen one scores by its longest
n-grams that the model knows, shorter ones only where no longer one is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table

#: Runs of letters, and of other numbers such as ``½``.
WORD = re.compile(r"[^\W\d_]+")
NO_LANGUAGE = "und"


@dataclass
class Frequencies:
    """Log frequency per language (columns of ``values``) of each entry (its row in ``places``), and whether it occurs there."""

    places: dict[str, int]
    values: np.ndarray
    occurs: np.ndarray


@dataclass
class LanguageModel:
    """Frequencies of words, and of n-grams by their length."""

    languages: list[str]
    words: Frequencies
    ngrams: dict[int, Frequencies]
    most_remembered: int = 300_000
    seen: dict[str, int] = field(default_factory=dict)
    remembered: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))

    def word(self, word: str) -> np.ndarray:
        """The word's log frequencies; zeros where nothing about it is known."""
        if (place := self.words.places.get(word)) is not None:
            return self.words.values[place]
        marked = f"^{word}$"
        for size in sorted(self.ngrams, reverse=True):
            known = self.ngrams[size].places
            found = [known[g] for i in range(len(marked) - size + 1) if (g := marked[i : i + size]) in known]
            if found:
                return self.ngrams[size].values.take(found, axis=0).sum(0) / len(found)
        return np.zeros(len(self.languages), np.float32)

    def occurs(self, word: str) -> np.ndarray:
        """For each language, 1 if the model has seen the word in it, else 0."""
        place = self.words.places.get(word)
        return np.zeros(len(self.languages), np.float32) if place is None else self.words.occurs[place]

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language, its share of the probability, and how well the text fits it.

        The fit is the share of words that the model has seen in that language, with
        one more word counted as seen, so that a few unseen words alone say little.
        NO_LANGUAGE and zeros without a letter.
        """
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return NO_LANGUAGE, 0.0, 0.0
        if len(self.seen) > self.most_remembered:
            self.seen.clear()
        for word in set(words).difference(self.seen):
            place = self.seen[word] = len(self.seen)
            if place >= len(self.remembered):
                self.remembered = np.resize(self.remembered, (2 * place + 1024, 2 * len(self.languages)))
            self.remembered[place] = np.concatenate([self.word(word), self.occurs(word)])
        places = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        total, known = np.split(self.remembered.take(places, axis=0).sum(0), 2)
        share, best = np.exp(total - total.max()), int(total.argmax())
        return self.languages[best], float(share.max() / share.sum()), float((known[best] + 1) / (len(words) + 1))


def _log_shares(counts: DataFrame, key: str, languages: list[str]) -> Frequencies:
    """Smoothed log frequencies from a bounded table (key, lang, n)."""
    rows, places = counts.select(key, "lang", "n").toPandas(), {}
    at = [places.setdefault(k, len(places)) for k in rows[key]]
    values = np.full((len(places), len(languages)), 0.5)
    np.add.at(values, (np.array(at, int), rows["lang"].map(languages.index).to_numpy(int)), rows["n"].to_numpy(float))
    return Frequencies(places, np.log(values / values.sum(0)).astype(np.float32), (values > 0.5).astype(np.float32))


def learn_languages(
    labelled: DataFrame,
    most_documents: int = 5_000,
    most_words: int = 20_000,
    most_ngrams: int = 20_000,
    longest: int = 4,
) -> LanguageModel:
    """A model from ``(text, lang)`` rows; rows with a null in either are left out.

    It is fitted on about ``most_documents`` different texts of each language (all, if fewer),
    chosen by a hash of the text, each counted once. It keeps each language's ``most_words`` commonest words and
    the ``most_ngrams`` commonest n-grams of each length up to ``longest``.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    chosen, steps = F.lit(False), 1 << 30
    for lang, n in usable.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect():
        drawn = F.pmod(F.xxhash64("text"), F.lit(steps)) < int(steps * min(1, most_documents / n))
        chosen = chosen | ((F.col("lang") == lang) & drawn)
    sample = usable.where(chosen).distinct()
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = sample.select("lang", words.alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).cache()
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())

    def commonest(table: DataFrame, key: str, most: int) -> DataFrame:
        """The rows of all languages for the keys that are among the ``most`` commonest of some language."""
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), key))
        best = F.min("place").over(Window.partitionBy(key))
        return table.withColumn("place", place).withColumn("best", best).where(F.col("best") <= most)

    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    ngrams = {}
    for size in range(1, longest + 1):
        starts = F.sequence(F.lit(1), F.length(marked) - (size - 1))
        found = F.explode(F.transform(starts, lambda i, size=size: F.substring(marked, i, F.lit(size))))
        table = counts.where(F.length(marked) >= size).select("lang", "n", found.alias("ngram"))
        table = table.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        ngrams[size] = _log_shares(commonest(table, "ngram", most_ngrams), "ngram", languages)
    model = LanguageModel(languages, _log_shares(commonest(counts, "word", most_words), "word", languages), ngrams)
    counts.unpersist()
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``fit`` (both 0 to 1); all of each ``text`` is read, and nothing else."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "fit")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch["text"].to_pylist()]
            languages, scores, fits = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.float64())],
                [*names, "lang_pred", "score", "fit"],
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    return docs.select(*names).mapInArrow(predict, f"{columns}, lang_pred string, score double, fit double")


def held_out(id_col: str = "doc_id", folds: int = 5):
    """Whether a document is kept from training: one fold of ``folds``, by a checksum of the id (null: as empty text)."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out()).select("text", "lang"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
