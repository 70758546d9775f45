"""A corpus from raw documents to packed training sequences.

Each stage takes all that the one before it kept, as a Parquet table, and applies
one operator of ``quarry.llm``: documents in no known language go, then those of
low quality, then near duplicates; sources are mixed to their target weights, and
what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import languages, mixing, packing, quality, similarity
from quarry.llm.rows import stored, with_row_key
from quarry.session import read_table


#: Least share of a document's words that its language must know. Texts in known languages reach over twice as much.
LEAST_FIT = 0.2


def set_aside(docs: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns called like one of ``names`` renamed, and what to select to get all of them back."""
    other = {c: f"__own_{c}" for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(other), [F.col(other.get(c, c)).alias(c) for c in docs.columns]


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text fits a known language and is more likely in it than in all others together."""
    model = languages.learn_languages(docs.where(~languages.held_out()).select("text", "lang"))
    rows, own = set_aside(docs, ("lang_pred", "score", "fit"))
    found = languages.identify(rows, model)
    known = (F.col("lang_pred") != languages.NO_LANGUAGE) & (F.col("score") > 0.5) & (F.col("fit") >= LEAST_FIT)
    return found.where(known).select(own)


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs, quality.learn_rules(docs, read_table(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by 0.8 of their five-word shingles, and all documents without words."""
    keyed = with_row_key(docs, "__row")
    groups = similarity.similar_documents(keyed, size=5, threshold=0.8, id_col="__row")
    copies = groups.where("component_id <> __row").select("__row")
    return keyed.join(copies, "__row", "left_anti").select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    rows, own = set_aside(docs, ("size", "source_size", "target", "copies"))
    mixed = mixing.mix_sources(rows, mixing.word_count())
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("__copy")
    return mixed.select(*own, times).drop("__copy")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 1024 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs))


STAGES = [
    ("language ID", in_known_language),
    ("quality rules", of_good_quality),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources to target weights", mixed_by_source),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result is the last one's."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
