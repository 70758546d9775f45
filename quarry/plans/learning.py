"""Prediction jobs: inspection grades from cited codes, book genres from text."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import book_terms
from quarry.operators.learn import fit_predict_tokens
from quarry.plans.inspections import current_of, kept_violations
from quarry.session import cut_lineage, read_table


def inspection_examples(current: DataFrame, violations: DataFrame) -> DataFrame:
    """Per current inspection: its upper-cased grade and the set of violation codes cited."""
    codes = violations.groupBy("serial_number").agg(F.sort_array(F.collect_set("violation_code")).alias("codes"))
    return current.join(codes, "serial_number", "left").select(
        "serial_number",
        "activity_date",
        F.upper("grade").alias("label"),
        F.coalesce("codes", F.array().cast("array<string>")).alias("codes"),
    )


def predict_inspection_grade(current: DataFrame, violations: DataFrame, split: str = "2019-01-01") -> DataFrame:
    """Grade predictions for inspections on or after ``split``, trained on the earlier ones."""
    examples = cut_lineage(inspection_examples(current, violations))
    cut = F.lit(split).cast("timestamp_ntz")
    train = examples.where(F.col("activity_date") < cut)
    test = examples.where(F.col("activity_date") >= cut)
    scored = fit_predict_tokens(train, test, "codes", "label", model="logistic", n_features=1 << 14)
    return scored.select("serial_number", F.col("prediction_label").alias("predicted_grade"))


def genre_examples(books: DataFrame) -> DataFrame:
    """One example per book id: the first record with genres gives the label and the text terms.

    Records are in the order of their files' names and their rows there, so ``books`` has to be a table read from files.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    labelled = books.select("*", place.alias("__order")).where(F.size("genre") > 0)
    first = labelled.groupBy("book_id").agg(
        F.min_by(F.struct("genre", "title", "description"), F.col("__order")).alias("__r")
    )
    text = F.concat_ws(" ", F.concat_ws(" ", F.col("__r.title")), F.concat_ws(" ", F.col("__r.description")))
    return first.select(
        "book_id",
        F.element_at(F.col("__r.genre"), 1).alias("label"),
        book_terms(text).alias("terms"),
    )


def book_genre_classifier(books: DataFrame) -> DataFrame:
    """Genre predictions for books whose id ends in '7', trained on the others."""
    examples = cut_lineage(genre_examples(books).where(F.col("label").isNotNull()))
    held_out = F.col("book_id").endswith("7")
    scored = fit_predict_tokens(examples.where(~held_out), examples.where(held_out), "terms", "label", model="bayes")
    return scored.select("book_id", F.col("prediction_label").alias("predicted_genre"))


def violation_code_rules(violations: DataFrame, percent: int = 1) -> DataFrame:
    """Which codes come with which others in one inspection: one row per frequent set of codes and code in it.

    A set is frequent when two inspections and ``percent`` of all have all its
    codes. ``confidence`` is the share of inspections with the ``antecedent``
    codes that have the ``consequent`` too; ``lift`` sets it against all inspections.
    """
    cited = cut_lineage(violations.groupBy("serial_number").agg(F.collect_set("violation_code").alias("items")))
    total = cited.count()
    least = max(2, -(-total * percent // 100))
    # Half a row below the bound, so that rounding the share can't raise it.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1)), minConfidence=0.0)
    return growth.fit(cited).associationRules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("num_inspections"),
        "confidence",
        "lift",
    )


def violation_code_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Violation codes that tend to be cited together."""
    return violation_code_rules(kept_violations(spark, root))


def predict_inspection_grade_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict recent inspection grades from the violation codes cited."""
    return predict_inspection_grade(current_of(spark, root), kept_violations(spark, root))


def book_genre_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict held-out book genres from title and description text."""
    return book_genre_classifier(read_table(spark, root, "books"))
