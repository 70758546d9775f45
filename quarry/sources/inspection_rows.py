"""Typed loading of the inspections and violations CSV rows.

The raw rows arrive as text exactly as they stood in the CSV files, with the
file name and line number they came from. Loading validates each row, keeps
valid rows unchanged (no trimming or case folding; ``''`` stays ``''``), types a
few columns, and sets aside invalid rows with the first failing check as the
reason. Kept plus rejected always equals the input row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import datetime_ntz, int_text, is_serial, score_0_100
from quarry.functions.text import strip_ws
from quarry.session import cut_lineage
from quarry.sources.versions import next_version

# Column order of the typed inspections table.
INSPECTION_COLUMNS = [
    "serial_number", "activity_date", "facility_name", "score", "grade", "service_code",
    "service_description", "employee_id", "facility_address", "facility_city", "facility_id",
    "facility_state", "facility_zip", "owner_id", "owner_name", "pe_description",
    "program_element_pe", "program_name", "program_status", "record_id", "src_file", "src_line",
]

# The 25 source columns of a violations CSV row, in file order.
VIOLATION_SOURCE_COLUMNS = [
    "serial_number", "activity_date", "facility_name", "violation_code", "violation_description",
    "violation_status", "points", "grade", "facility_address", "facility_city", "facility_id",
    "facility_state", "facility_zip", "employee_id", "owner_id", "owner_name", "pe_description",
    "program_element_pe", "program_name", "program_status", "record_id", "score", "service_code",
    "service_description", "row_id",
]

# Columns a violations load returns (the written table keeps all 25 plus src_file, src_line).
VIOLATION_COLUMNS = [
    "serial_number", "activity_date", "facility_name", "violation_code", "violation_description",
    "violation_status", "points", "grade", "facility_id", "owner_id", "owner_name", "score",
    "service_code", "program_element_pe", "row_id", "src_file", "src_line",
]

REJECT_COLUMNS = ["src_file", "src_line", "serial_number", "reason", "raw_score", "raw_date"]


def _typed(raw: DataFrame, int_columns: list[str]) -> dict[str, Column]:
    typed = {c: F.col(c) for c in raw.columns}
    typed["activity_date"] = datetime_ntz("activity_date")
    typed["score"] = score_0_100("score")
    for c in int_columns:
        typed[c] = int_text(c)
    return typed


def inspection_fault() -> Column:
    """The first check that a raw inspection row fails (NULL for kept rows)."""
    return (
        F.when(~is_serial("serial_number"), F.lit("bad_serial"))
        .when(datetime_ntz("activity_date").isNull(), F.lit("bad_date"))
        .when(score_0_100("score").isNull(), F.lit("bad_score"))
    )


def violation_fault() -> Column:
    """The first check that a raw violation row fails (NULL for kept rows)."""
    points_ok = (strip_ws("points") == F.lit("")) | int_text("points").isNotNull()
    return F.coalesce(inspection_fault(), F.when(~F.coalesce(points_ok, F.lit(False)), F.lit("bad_points")))


def inspections_with_reason(raw: DataFrame) -> DataFrame:
    """Typed inspection rows plus ``reason`` (NULL for kept rows) and the raw score/date text."""
    typed = _typed(raw, ["service_code", "program_element_pe"])
    return raw.select(
        *[typed[c].alias(c) for c in INSPECTION_COLUMNS],
        inspection_fault().alias("reason"),
        F.col("score").alias("raw_score"),
        F.col("activity_date").alias("raw_date"),
    )


def violations_with_reason(raw: DataFrame) -> DataFrame:
    """Typed violation rows (all source columns) plus ``reason`` and raw score/date text."""
    typed = _typed(raw, ["points", "service_code", "program_element_pe"])
    return raw.select(
        *[typed[c].alias(c) for c in [*VIOLATION_SOURCE_COLUMNS, "src_file", "src_line"]],
        violation_fault().alias("reason"),
        F.col("score").alias("raw_score"),
        F.col("activity_date").alias("raw_date"),
    )


def load_inspections(raw: DataFrame) -> DataFrame:
    """Kept inspection rows, typed, in the column order of the inspections table."""
    return inspections_with_reason(raw).where(F.col("reason").isNull()).select(*INSPECTION_COLUMNS)


def rejected_inspections(raw: DataFrame) -> DataFrame:
    """Inspection rows the load sets aside, with the reason."""
    return inspections_with_reason(raw).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def load_violations(raw: DataFrame, all_columns: bool = False) -> DataFrame:
    """Kept violation rows, typed; ``all_columns`` keeps every source column."""
    cols = [*VIOLATION_SOURCE_COLUMNS, "src_file", "src_line"] if all_columns else VIOLATION_COLUMNS
    return violations_with_reason(raw).where(F.col("reason").isNull()).select(*cols)


def rejected_violations(raw: DataFrame) -> DataFrame:
    """Violation rows the load sets aside, with the reason."""
    return violations_with_reason(raw).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def write_load(checked: DataFrame, columns: list[str], table_dir: str, quarantine_dir: str) -> str:
    """Write kept rows as a new version of the table and rejects to the quarantine table.

    A load replaces the table's earlier load by becoming its newest committed
    version (``<table_dir>/v=<n>``); the quarantine gets the same version
    number. Nothing is deleted. The checked rows are computed once and split
    with two filters over a checkpointed copy, so the source is validated a
    single time. Returns the folder of the new table version.
    """
    spark = checked.sparkSession
    version = next_version(spark, table_dir, quarantine_dir)
    checked = cut_lineage(checked)
    checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("errorifexists").parquet(
        f"{quarantine_dir}/v={version}"
    )
    folder = f"{table_dir}/v={version}"
    checked.where(F.col("reason").isNull()).select(*columns).write.mode("errorifexists").parquet(folder)
    return folder


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, with outer quotes taken off and doubled ones made single."""
    found = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'), F.lit(1))
    quoted = lambda f: F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith('"'), quoted(f)).otherwise(f))


def scan_csv_rows(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read header-first CSV files as text rows with ``src_file`` and ``src_line``.

    Each file's header says where its columns stand, so files may differ in
    their order; a file without one of ``columns`` is an error. Every value stays
    text and an empty field stays ``''``. Quoted fields may hold commas and
    doubled quotes, but no line breaks. Line numbers count the header as line 1,
    so they are exact for files whose records each take one line; they are
    computed per file from a distributed row index, never on the driver.
    """
    text = spark.read.text(path).select(
        F.col("value").alias("__text"),
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    # Row index within each file: rows of one split are consecutive in __mid,
    # and splits of one file are ordered by their start offset.
    per_split = text.groupBy("src_file", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"), F.min_by("__text", "__mid").alias("__line")
    )
    w = Window.partitionBy("src_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__n").over(w), F.lit(0))
    header = F.first("__line").over(Window.partitionBy("src_file").orderBy("__block"))
    offsets = per_split.select(
        "src_file", "__block", (before - F.col("__first")).alias("__shift"), header.alias("__header")
    )
    numbered = text.join(offsets, ["src_file", "__block"])
    numbered = numbered.withColumn(
        "src_line", (F.col("__shift") + F.col("__mid") + 1).cast("bigint")
    ).where(F.col("src_line") > 1)

    def named(column: str) -> Column:
        place = F.array_position("__header", F.lit(column)).cast("int")
        missing = F.raise_error(F.concat(F.lit(f"no column {column} in "), "src_file"))
        value = F.coalesce(F.get("__fields", place - 1), F.lit(""))
        return F.when(place == 0, missing).otherwise(value).alias(column)

    fields = numbered.withColumns({c: csv_fields(F.col(t)) for c, t in (("__fields", "__text"), ("__header", "__header"))})
    return fields.select(*map(named, columns), "src_file", "src_line")


def scan_csv_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read ``columns`` by header name from the CSV files of a folder; quoted values may hold line breaks.

    Every value stays text and an empty field is ``''``. A file is read by one
    task, as only its start tells which line breaks are quoted. Files with the
    same header line are read together; one row per different header reaches the driver
    with its files' paths.
    """
    lines = spark.read.text(path).select("value", F.monotonically_increasing_id().alias("at"), "_metadata.*")
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    texts = None
    for _, files in first.groupBy("header").agg(F.collect_list("file_path")).collect():
        reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"')
        found = reader.csv(files).select(*[F.coalesce(c, F.lit("")).alias(c) for c in columns])
        texts = found if texts is None else texts.unionByName(found)
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)) if texts is None else texts


def read_inspections_csv(spark: SparkSession, path: str) -> DataFrame:
    """Inspection rows of CSV files that name all their columns, whatever their order."""
    return scan_csv_records(spark, path, INSPECTION_COLUMNS).withColumn("src_line", F.col("src_line").cast("bigint"))
