"""What the search jobs write, and labels of books with several records."""

import json
from pathlib import Path
from pyspark.sql import functions as F

from quarry.plans import learning


def test_first_record_in_file_order_gives_the_genre(spark, tmp_dir):
    schema = "book_id string, genre array<string>, title array<string>, description array<string>"
    first = [("b1", [], ["none"], []), ("b1", ["War", "Sea"], ["ships"], []), ("b1", ["Art"], ["paint"], [])]
    second = [("b1", ["Law"], ["court"], []), *((f"x{i}", ["Law"], ["court"], []) for i in range(500))]
    for name, rows in (("a", first), ("b", second)):
        folder = f"{tmp_dir}/books.parquet/part={name}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    table = spark.read.parquet(f"{tmp_dir}/books.parquet").drop("part")
    found = learning.genre_examples(table).where("book_id = 'b1'").first()
    assert (found.label, found.terms) == ("War", ["ships"])
