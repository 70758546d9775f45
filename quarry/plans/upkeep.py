"""Jobs that keep the collections in order: corrections, copied values, repeated imports, separate tables.

Every job writes a new version or folder and leaves what it reads as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import latest_by_key, with_previous
from quarry.plans.bestsellers import TYPED_BESTSELLERS_SQL
from quarry.plans.inspections import KEPT_ROWS_SQL, current_inspections, current_of, kept_inspections, kept_violations
from quarry.session import cut_lineage, run_folder, table_path, workspace
from quarry.sources.documents import RAW_SCHEMA, TYPED_COLUMNS, load_bestsellers, read_documents
from quarry.sources.inspection_rows import INSPECTION_COLUMNS
from quarry.sources.versions import next_version

RECEIVED = ["src_file", "src_line"]

FACILITY_COLUMNS = [
    "facility_id", "facility_name", "facility_address", "facility_city", "facility_state", "facility_zip",
    "owner_id", "pe_description", "program_element_pe", "program_name", "program_status", "record_id",
]

OWN_INSPECTION_COLUMNS = [
    "serial_number", "activity_date", "score", "grade", "service_code", "service_description", "employee_id",
    "facility_id", "src_file", "src_line",
]


def inspection_corrections(kept: DataFrame) -> DataFrame:
    """Each version of an inspection whose score or grade differs from the version received before it.

    Grades that differ only in case are the same. A score changed and changed back gives two rows.
    """
    versions = with_previous(
        kept.select("serial_number", "facility_id", "score", "grade", *RECEIVED),
        "serial_number", "src_file", RECEIVED, ["score", "grade"], "before",
    )
    old, new = F.col("before"), F.struct("score", "grade")
    same = old["score"].eqNullSafe(new["score"]) & F.upper(old["grade"]).eqNullSafe(F.upper(new["grade"]))
    return versions.where(old.isNotNull() & ~same).select(
        *RECEIVED,
        "serial_number",
        "facility_id",
        old["score"].alias("old_score"),
        F.col("score").alias("new_score"),
        old["grade"].alias("old_grade"),
        F.col("grade").alias("new_grade"),
    )


def normalized_inspections(current: DataFrame) -> dict[str, DataFrame]:
    """The facilities, owners and inspections tables of flat rows; a shared value comes from the row received last."""
    return {
        "facilities": latest_by_key(current, "facility_id", RECEIVED, FACILITY_COLUMNS).select(*FACILITY_COLUMNS),
        "owners": latest_by_key(current, "owner_id", RECEIVED, ["owner_name"]),
        "inspections": current.select(*OWN_INSPECTION_COLUMNS),
    }


def sync_violation_scores(violations: DataFrame, current: DataFrame) -> DataFrame:
    """``violations`` with the score and grade of their inspection's current version, ``matched`` and ``changed``.

    A citation without a current inspection stays as it is, and so does a grade
    that differs only in case.
    """
    latest = current.select(
        "serial_number", F.col("score").alias("__score"), F.col("grade").alias("__grade"), F.lit(True).alias("matched")
    )
    joined = violations.join(latest, "serial_number", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))
    new_score = F.col("matched") & ~F.col("score").eqNullSafe(F.col("__score"))
    new_grade = F.col("matched") & ~F.upper("grade").eqNullSafe(F.upper("__grade"))
    return joined.withColumns(
        {
            "changed": new_score | new_grade,
            "score": F.when(new_score, F.col("__score")).otherwise(F.col("score")),
            "grade": F.when(new_grade, F.col("__grade")).otherwise(F.col("grade")),
        }
    ).select(*violations.columns, "matched", "changed")


def merge_repeated_imports(raw: DataFrame) -> DataFrame:
    """One document per set that is equal in all but ``doc_id``: the one with the least id, and the number of ``copies``."""
    values = [c for c in raw.columns if c != "doc_id"]
    merged = raw.groupBy(*values).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    return merged.select(*raw.columns, "copies")


# --------------------------------------------------------------------------- jobs


def inspection_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Every later change to an inspection's score or grade."""
    return inspection_corrections(kept_inspections(spark, root))


def normalize_inspections_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the facilities, owners and inspections tables; returns the facilities."""
    base = out_dir or run_folder(spark, "normalized_inspections")
    current = cut_lineage(current_inspections(kept_inspections(spark, root), INSPECTION_COLUMNS))
    for name, table in normalized_inspections(current).items():
        table.write.parquet(table_path(base, name))
    return spark.read.parquet(table_path(base, "facilities"))


def sync_violation_scores_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the corrected citations as a new table version, and how many matched and changed as a report beside it."""
    base = out_dir or workspace(spark, "tables")
    table, reports = f"{base}/violations", f"{base}/violation_sync_reports"
    version = next_version(spark, table, reports)
    violations = kept_violations(spark, root, all_columns=True)
    synced = cut_lineage(sync_violation_scores(violations, current_of(spark, root)))
    synced.drop("matched", "changed").write.parquet(f"{table}/v={version}")
    counts = synced.agg(F.count_if("matched").alias("matched"), F.count_if("changed").alias("changed"))
    counts.write.json(f"{reports}/v={version}")
    return synced.select(*RECEIVED, "row_id", "serial_number", "score", "grade", "changed")


def merge_repeated_imports_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the bestseller collection without repeated imports; returns its typed documents and their copies."""
    path = out_dir or run_folder(spark, "bestsellers_merged")
    merged = cut_lineage(merge_repeated_imports(read_documents(spark, table_path(root, "bestsellers"))))
    merged.drop("copies").write.parquet(path)
    typed = load_bestsellers(merged.withColumn("doc_id", F.struct("doc_id", "copies")))
    return typed.select("doc_id.doc_id", "doc_id.copies", *TYPED_COLUMNS[1:])


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what each job returns.

INSPECTION_CORRECTIONS_SQL = KEPT_ROWS_SQL + """
, versions AS (
  SELECT *, lag(score) OVER w AS old_score, lag(grade) OVER w AS old_grade, row_number() OVER w AS n
  FROM kept_inspections WINDOW w AS (PARTITION BY serial_number ORDER BY src_file, src_line)
)
SELECT src_file, src_line, serial_number, facility_id, old_score, score AS new_score, old_grade, grade AS new_grade
FROM versions WHERE n > 1 AND (score <> old_score OR upper(grade) IS DISTINCT FROM upper(old_grade))
"""

NORMALIZE_INSPECTIONS_SQL = KEPT_ROWS_SQL + f"""
SELECT {", ".join(FACILITY_COLUMNS)} FROM current_inspections
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY src_file DESC, src_line DESC) = 1
"""

SYNC_VIOLATION_SCORES_SQL = KEPT_ROWS_SQL + """
SELECT v.src_file, v.src_line, v.row_id, v.serial_number, coalesce(c.score, v.score) AS score,
       CASE WHEN c.serial_number IS NULL OR upper(c.grade) IS NOT DISTINCT FROM upper(v.grade) THEN v.grade ELSE c.grade END AS grade,
       c.serial_number IS NOT NULL AND (c.score <> v.score OR upper(c.grade) IS DISTINCT FROM upper(v.grade)) AS changed
FROM kept_violations v LEFT JOIN current_inspections c USING (serial_number)
"""

MERGE_REPEATED_IMPORTS_SQL = TYPED_BESTSELLERS_SQL + f"""
, merged AS (SELECT min(doc_id) AS doc_id, count(*) AS copies FROM bestsellers GROUP BY {", ".join(RAW_SCHEMA.names[1:])})
SELECT DISTINCT m.doc_id, m.copies, {", ".join("d." + c for c in TYPED_COLUMNS[1:])} FROM merged m JOIN docs d USING (doc_id)
"""
