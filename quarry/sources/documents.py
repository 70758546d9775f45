"""Bestseller documents exported from a document store.

The export holds prices in mixed raw forms (``26.99``, ``0``,
``{"$numberInt":"27"}``, ``{"$numberDouble":"9.99"}``,
``{"$numberDecimal":"28.95"}``). Documents are read with an explicit schema that
keeps ``price`` as text, and the typed collection carries one numeric
``price_value`` that every bestseller job uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import price_value

RAW_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), False),
        T.StructField("bestsellers_date", T.TimestampNTZType()),
        T.StructField("published_date", T.TimestampNTZType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("rank_last_week", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("weeks_on_list", T.IntegerType()),
        T.StructField("price", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("primary_isbn13", T.StringType()),
        T.StructField("amazon_product_url", T.StringType()),
    ]
)

TYPED_COLUMNS = [
    "doc_id", "bestsellers_date", "list_name", "rank", "title", "author", "publisher",
    "weeks_on_list", "price_value",
]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported Parquet collection with the explicit document schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def scan_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines exports; wrapped numbers (``{"$numberInt": ...}``) stay text.

    Numeric fields that may come wrapped are read as raw JSON text and unwrapped
    here, so a document whose ``rank`` is ``{"$numberInt":"3"}`` still types.
    """
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType()) if isinstance(f.dataType, (T.IntegerType, T.TimestampNTZType)) else f
            for f in RAW_SCHEMA.fields
        ]
    )
    raw = spark.read.schema(text_schema).json(path)

    def unwrap(c: str):
        inner = F.coalesce(
            F.get_json_object(F.col(c), "$['$numberInt']"),
            F.get_json_object(F.col(c), "$['$numberLong']"),
            F.get_json_object(F.col(c), "$['$date']"),
            F.col(c),
        )
        return inner

    cols = []
    for f in RAW_SCHEMA.fields:
        if isinstance(f.dataType, T.IntegerType):
            cols.append(unwrap(f.name).try_cast("int").alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.regexp_replace(unwrap(f.name), "Z$", "").try_cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a JSON Lines export, with the fields that are null and those that are missing.

    Each line is parsed once into a variant, which keeps the two apart; a line that
    isn't JSON is an error. Integers and dates may be plain or wrapped
    (``{"$numberInt": ...}``, ``{"$date": ...}``). ``price`` becomes
    ``price_value``. ``null_fields`` lists the fields with an explicit null, and
    ``missing_fields`` those that the document lacks, both in binary order.
    """
    docs = spark.read.text(path).select(F.parse_json("value").alias("doc"))
    names = sorted(RAW_SCHEMA.names)

    def text(name: str, *wrappers: str) -> Column:
        paths = [f"$.{name}['{w}']" for w in wrappers] + [f"$.{name}"]
        return F.coalesce(*[F.try_variant_get("doc", p, "string") for p in paths])

    def typed(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.IntegerType):
            return text(field.name, "$numberInt", "$numberLong").try_cast("int").alias(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            return F.regexp_replace(text(field.name, "$date"), "Z$", "").try_cast("timestamp_ntz").alias(field.name)
        return price_value(text("price")).alias("price_value") if field.name == "price" else text(field.name).alias(field.name)

    def listed(test: Callable[[Column], Column]) -> Column:
        fields = [F.when(test(F.try_variant_get("doc", f"$.{name}", "variant")), F.lit(name)) for name in names]
        return F.array_compact(F.array(*fields))

    nulls, missing = listed(F.is_variant_null), listed(lambda value: value.isNull())
    return docs.select(*map(typed, RAW_SCHEMA), nulls.alias("null_fields"), missing.alias("missing_fields"))


def load_bestsellers(raw: DataFrame) -> DataFrame:
    """Typed collection: one row per document, ``price`` replaced by ``price_value``."""
    return raw.select(
        "doc_id",
        F.col("bestsellers_date").cast("timestamp_ntz").alias("bestsellers_date"),
        "list_name",
        F.col("rank").cast("int").alias("rank"),
        "title",
        "author",
        "publisher",
        F.col("weeks_on_list").cast("int").alias("weeks_on_list"),
        price_value("price").alias("price_value"),
    )
