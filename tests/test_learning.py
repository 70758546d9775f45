"""Held-out accuracy of the two learners."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.plans import inspections, learning
from quarry.session import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grade_prediction_accuracy(spark, scale):
    root = data_dir(scale)
    current = inspections.current_of(spark, root)
    pred = learning.predict_inspection_grade_job(spark, root)
    recent = current.where(F.col("activity_date") >= F.lit("2019-01-01").cast("timestamp_ntz"))
    assert pred.count() == recent.count()
    joined = pred.join(current.select("serial_number", F.upper("grade").alias("label")), "serial_number")
    assert joined.where("predicted_grade = label").count() >= 0.9 * joined.count()
    assert {r[0] for r in pred.select("predicted_grade").distinct().collect()} <= {"A", "B", "C", ""}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_genre_classifier_accuracy(spark, scale):
    root = data_dir(scale)
    books = read_table(spark, root, "books")
    pred = learning.book_genre_classifier_job(spark, root)
    labels = learning.genre_examples(books)
    joined = pred.join(labels, "book_id")
    assert pred.count() == labels.where(F.col("book_id").endswith("7")).count()
    assert joined.where("predicted_genre = label").count() >= 0.9 * joined.count()
