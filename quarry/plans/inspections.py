"""Food-inspection jobs over the inspections and violations CSV rows.

The raw tables hold every CSV field as text plus the landing metadata
``src_file`` and ``src_line``. ``load_inspections``/``load_violations`` validate
and type them; ``current_inspections`` keeps the version of each inspection
received last. Everything else builds on those three.

Name comparisons follow the reporting rules of the inspection questions: names
are grouped by their lower-cased text and reported with their smallest spelling
in binary order, while accents and spaces stay significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import chain_stem
from quarry.operators.graph import connected_components
from quarry.operators.relational import (
    at_least_all,
    groups_at_least_all,
    latest_by_key,
    min_spelling_by_lower,
    not_in,
    top_k_per_group,
    with_previous,
)
from quarry.session import cut_lineage, read_table, run_folder, workspace
from quarry.sources import inspection_rows as rows
from quarry.sources.sinks import append_lines

CURRENT_COLUMNS = [
    "serial_number", "activity_date", "facility_name", "score", "grade", "facility_id",
    "facility_city", "owner_id", "owner_name", "employee_id", "service_code", "src_file", "src_line",
]

# --------------------------------------------------------------------------- core


def current_inspections(kept: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per serial number: the kept version with the greatest (src_file, src_line)."""
    cols = columns or CURRENT_COLUMNS
    return latest_by_key(kept, "serial_number", ["src_file", "src_line"], cols).select(*cols)


def collapse_repeats(violations: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the violation rows, with full repeats (equal apart from src_file, src_line) collapsed to one.

    Rows are compared by a SHA-256 digest of all their values, so that tasks keep that instead of long texts.
    They are dealt out by it first: few rows repeat, so a task that reads a large file would only fill its memory
    by looking for repeats in it.
    """
    values = F.struct(*[F.col(c).cast("string") for c in violations.columns if c not in ("src_file", "src_line")])
    found = violations.select(F.unhex(F.sha2(F.to_json(values), 256)).alias("__row"), *columns)
    return found.repartition("__row").distinct().drop("__row")


def avg_score_by_grade(kept: DataFrame) -> DataFrame:
    """Mean score per grade (case ignored, '' dropped), reported by the smallest spelling."""
    graded = kept.where(F.col("grade") != "")
    return graded.groupBy(F.upper("grade").alias("__g")).agg(
        F.min("grade").alias("grade"), F.avg(F.col("score").cast("double")).alias("avg_score")
    ).select("grade", "avg_score")


def top_scoring_facilities(kept: DataFrame) -> DataFrame:
    """Names (case-insensitive) of rows whose score is >= every score."""
    top = at_least_all(kept.select("facility_name", "score"), "score")
    return min_spelling_by_lower(top, "facility_name").select("facility_name")


def most_cited_facilities(violations: DataFrame) -> DataFrame:
    """Names cited at least as often as the most-cited single facility id."""
    counted = groups_at_least_all(
        violations, F.lower("facility_name"), F.col("facility_id"), out="num_violations"
    )
    spelling = violations.groupBy(F.lower("facility_name").alias("__key")).agg(F.min("facility_name").alias("facility_name"))
    return counted.join(spelling, "__key").select("facility_name", F.col("num_violations").cast("bigint"))


def clean_facilities(inspections: DataFrame, violations: DataFrame) -> DataFrame:
    """Sorted names of facilities whose facility id is NOT IN the cited ids.

    A name is listed when any one of its facility ids is clean. The NOT IN test
    keeps SQL's NULL rules: one NULL cited id would make nothing clean.
    """
    clean = not_in(inspections.select("facility_id", "facility_name"), violations.select("facility_id"), "facility_id")
    names = min_spelling_by_lower(clean, "facility_name")
    return names.orderBy("__lower", "facility_name").select("facility_name")


def facilities_with_violation(violations: DataFrame, substring: str = "cafe", code: str = "F030") -> DataFrame:
    """Names containing ``substring`` (case-insensitive) cited for ``code`` (case-insensitive)."""
    hits = violations.where(
        F.lower("facility_name").contains(substring.lower()) & (F.lower("violation_code") == code.lower())
    )
    return min_spelling_by_lower(hits, "facility_name").select("facility_name")


def inspection_violation_summary(current: DataFrame, violations: DataFrame) -> DataFrame:
    """Per current inspection: distinct citations and total points over distinct (row_id, points)."""
    pairs = violations.select("serial_number", "row_id", "points").distinct()
    per_serial = pairs.groupBy("serial_number").agg(
        F.count_distinct("row_id").alias("__n"), F.sum("points").alias("__p")
    )
    return current.join(per_serial, "serial_number", "left").select(
        "serial_number",
        "facility_id",
        "activity_date",
        "score",
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("num_violations"),
        F.coalesce("__p", F.lit(0)).cast("bigint").alias("total_points"),
    )


def facility_score_history(current: DataFrame, min_drop: int = 10) -> DataFrame:
    """Per inspection: its facility's inspection before it, the change of score, and whether it dropped by ``min_drop``.

    A facility's inspections are taken month by month, so one with a large share of all rows spreads over many tasks.
    """
    order, month = ["activity_date", "serial_number"], F.year("activity_date") * 12 + F.month("activity_date")
    rows_ = current.select("facility_id", "score", *order, month.alias("__month"))
    linked = with_previous(rows_, "facility_id", "__month", order, ["serial_number", "score"])
    before = F.col("previous")
    change = F.col("score") - before["score"]
    return linked.select(
        "serial_number",
        "facility_id",
        "activity_date",
        "score",
        before["serial_number"].alias("previous_serial_number"),
        before["score"].alias("previous_score"),
        change.alias("change"),
        F.coalesce(change <= -min_drop, F.lit(False)).alias("sharp_drop"),
    )


def facility_latest_inspection(current: DataFrame) -> DataFrame:
    """Per facility: latest inspection (greatest date, then serial number) and inspection count."""
    return current.groupBy("facility_id").agg(
        F.max_by(
            F.struct("serial_number", "activity_date", "score", "grade"), F.struct("activity_date", "serial_number")
        ).alias("__l"),
        F.count(F.lit(1)).alias("num_inspections"),
    ).select(
        "facility_id",
        F.col("__l.serial_number").alias("serial_number"),
        F.col("__l.activity_date").alias("activity_date"),
        F.col("__l.score").alias("score"),
        F.col("__l.grade").alias("grade"),
        "num_inspections",
    )


def repeat_violation_facilities(violations: DataFrame, min_inspections: int = 3) -> DataFrame:
    """(facility, code) pairs cited in at least ``min_inspections`` distinct inspections."""
    return (
        violations.groupBy("facility_id", "violation_code")
        .agg(
            F.count_distinct("serial_number").alias("num_inspections"),
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
        )
        .where(F.col("num_inspections") >= min_inspections)
    )


def violation_code_top_k(violations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most cited codes per calendar year, ties broken by code."""
    counts = (
        collapse_repeats(violations, ["activity_date", "violation_code"])
        .groupBy(F.year("activity_date").alias("year"), "violation_code")
        .agg(F.count(F.lit(1)).alias("num_citations"))
    )
    ranked = top_k_per_group(counts, ["year"], [F.desc("num_citations"), F.asc("violation_code")], k, pos="rank")
    return ranked.select("year", "rank", "violation_code", "num_citations")


def violation_points_by_code(violations: DataFrame) -> DataFrame:
    """Per violation code and calendar year: citations, citations with points, total and mean points."""
    return (
        collapse_repeats(violations, ["activity_date", "violation_code", "points"])
        .groupBy("violation_code", F.year("activity_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("num_citations"),
            F.count("points").alias("num_with_points"),
            F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("total_points"),
            F.avg(F.col("points").cast("double")).alias("avg_points"),
        )
    )


def owner_facility_stats(current: DataFrame) -> DataFrame:
    """Per owner: smallest owner name, distinct facilities, inspections, mean score."""
    return current.groupBy("owner_id").agg(
        F.min("owner_name").alias("owner_name"),
        F.count_distinct("facility_id").alias("num_facilities"),
        F.count(F.lit(1)).alias("num_inspections"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
    )


def _share_a() -> F.Column:
    return F.avg(F.when(F.upper("grade") == "A", F.lit(1.0)).otherwise(F.lit(0.0)))


def monthly_score_trend(current: DataFrame) -> DataFrame:
    """Per calendar month: inspections, mean score and share of A grades."""
    return current.groupBy(F.trunc(F.to_date("activity_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("num_inspections"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        _share_a().alias("share_a"),
    )


def inspector_workload(current: DataFrame) -> DataFrame:
    """Per inspector and year: inspections, distinct facilities, mean score, share of A."""
    return current.groupBy("employee_id", F.year("activity_date").alias("year")).agg(
        F.count(F.lit(1)).alias("num_inspections"),
        F.count_distinct("facility_id").alias("num_facilities"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        _share_a().alias("share_a"),
    )


def inspector_peer_scores(current: DataFrame) -> DataFrame:
    """Per inspector: their mean score, and the mean that other inspectors gave the same facilities.

    Every inspection that another inspector's can be compared with counts once,
    however many those are. Scores are summed per facility and inspector first, so
    what others gave is the facility's total less the inspector's own part.
    """
    parts = current.groupBy("facility_id", "employee_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
    facility = Window.partitionBy("facility_id")
    others = F.sum("n").over(facility) - F.col("n")
    peer_score = (F.sum("score").over(facility) - F.col("score")) / others
    compared = parts.select("employee_id", "n", "score", F.when(others > 0, peer_score).alias("peer_score"))
    total = F.sum("n")
    return (
        compared.where(F.col("peer_score").isNotNull())
        .groupBy("employee_id")
        .agg(
            total.alias("num_inspections"),
            (F.sum("score") / total).alias("avg_score"),
            (F.sum(F.col("n") * F.col("peer_score")) / total).alias("avg_peer_score"),
        )
    )


def facility_name_variants(kept: DataFrame) -> DataFrame:
    """Facilities whose rows spell the name in more than one exact way."""
    spellings = kept.groupBy("facility_id", "facility_name").agg(F.count(F.lit(1)).alias("__n"))
    return (
        spellings.groupBy("facility_id")
        .agg(F.sort_array(F.collect_list("facility_name")).alias("spellings"), F.sum("__n").alias("num_rows"))
        .where(F.size("spellings") > 1)
        .select("facility_id", "spellings", F.col("num_rows").cast("bigint"))
    )


def facility_owner_clusters(current: DataFrame) -> DataFrame:
    """Facilities clustered through shared owners; cluster id is the smallest facility id.

    Facility nodes are prefixed '0' and owner nodes '1', so the smallest node of
    a cluster is always its smallest facility id.
    """
    edges = current.select(
        F.concat(F.lit("0"), "facility_id").alias("src"), F.concat(F.lit("1"), "owner_id").alias("dst")
    ).distinct()
    comps = connected_components(edges).where(F.startswith("node", F.lit("0")))
    comps = comps.select(
        F.substring("node", 2, 1 << 30).alias("facility_id"), F.substring("component", 2, 1 << 30).alias("cluster_id")
    )
    sizes = comps.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "cluster_id").select("facility_id", "cluster_id", "cluster_size")


def chain_score_summary(current: DataFrame) -> DataFrame:
    """Results per chain: names sharing a stem across at least two facility ids."""
    return (
        current.groupBy(chain_stem("facility_name").alias("stem"))
        .agg(
            F.count_distinct("facility_id").alias("num_facilities"),
            F.count(F.lit(1)).alias("num_inspections"),
            F.avg(F.col("score").cast("double")).alias("avg_score"),
            F.min("score").alias("min_score"),
        )
        .where(F.col("num_facilities") >= 2)
    )


def violations_without_inspection(violations: DataFrame, kept: DataFrame) -> DataFrame:
    """Citations whose serial number appears in no kept inspection row."""
    orphans = violations.join(kept.select("serial_number").distinct(), "serial_number", "left_anti")
    return orphans.groupBy("serial_number", "violation_code", "row_id").agg(
        F.count(F.lit(1)).alias("num_rows"), F.min("src_file").alias("first_file")
    )


def approx_score_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of scores per city (Greenwald-Khanna sketch)."""
    return current.groupBy("facility_city").agg(
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("__q"), F.count(F.lit(1)).alias("num_inspections")
    ).select(
        "facility_city",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        "num_inspections",
    )


def sample_inspections_by_grade(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified Bernoulli sample per upper-cased grade.

    Each row is drawn when a seeded hash of its serial number falls below the
    fraction, so the sample does not depend on partitioning or task order and
    the same seed on the same input always gives the same rows.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "serial_number"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return current.where(u < F.lit(fraction)).select("serial_number", "grade", "facility_id", "score")


# --------------------------------------------------------------------------- inputs


def kept_inspections(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the inspections table that pass the load rules, typed."""
    return rows.load_inspections(read_table(spark, root, "inspections"))


def kept_violations(spark: SparkSession, root: str, all_columns: bool = False) -> DataFrame:
    """Rows of the violations table that pass the load rules, typed."""
    return rows.load_violations(read_table(spark, root, "violations"), all_columns=all_columns)


def current_of(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each inspection, from the raw table."""
    return current_inspections(kept_inspections(spark, root))


# --------------------------------------------------------------------------- jobs


def load_inspections_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate and type the inspections rows; write a new table version and its quarantine rows."""
    base = out_dir or workspace(spark, "tables")
    table, quarantine = f"{base}/inspections", f"{base}/quarantine_inspections"
    checked = rows.inspections_with_reason(read_table(spark, root, "inspections"))
    return spark.read.parquet(rows.write_load(checked, rows.INSPECTION_COLUMNS, table, quarantine))


def rejected_inspection_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Inspection rows set aside by the load, with the first failing check."""
    return rows.rejected_inspections(read_table(spark, root, "inspections"))


def load_violations_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate and type the violations rows; write a new version with all columns and the quarantine rows."""
    base = out_dir or workspace(spark, "tables")
    table, quarantine = f"{base}/violations", f"{base}/quarantine_violations"
    checked = rows.violations_with_reason(read_table(spark, root, "violations"))
    folder = rows.write_load(checked, [*rows.VIOLATION_SOURCE_COLUMNS, "src_file", "src_line"], table, quarantine)
    return spark.read.parquet(folder).select(*rows.VIOLATION_COLUMNS)


def current_inspections_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current version per serial number, written range-partitioned and sorted by the key."""
    path = out_dir or run_folder(spark, "current_inspections")
    current = current_of(spark, root)
    current.repartitionByRange("serial_number").sortWithinPartitions("serial_number").write.mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.parquet(path)


def avg_score_by_grade_job(spark: SparkSession, root: str) -> DataFrame:
    """Average score for each letter grade."""
    return avg_score_by_grade(kept_inspections(spark, root))


def top_scoring_facilities_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities that received the highest score, ties included."""
    return top_scoring_facilities(kept_inspections(spark, root))


def most_cited_facilities_job(spark: SparkSession, root: str) -> DataFrame:
    """Names cited at least as often as the most-cited facility id."""
    return most_cited_facilities(kept_violations(spark, root))


def clean_facilities_job(spark: SparkSession, root: str) -> DataFrame:
    """Sorted names of never-cited facilities."""
    return clean_facilities(kept_inspections(spark, root), kept_violations(spark, root))


def export_clean_facilities_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append the clean facility names to a text folder; return this run's lines.

    Each run appends its lines into its own sub-folder of the output, so the
    whole folder reads as every line ever exported and nothing is replaced.
    """
    folder = out_dir or workspace(spark, "exports", "clean_facilities")
    names = cut_lineage(clean_facilities_job(spark, root).select(F.col("facility_name").alias("line")))
    run = run_folder(spark, "export_runs").rsplit("/", 1)[-1]
    append_lines(names, "line", f"{folder}/run={run}")
    return names


def facilities_with_violation_job(spark: SparkSession, root: str) -> DataFrame:
    """Names containing 'cafe' that were cited for code F030."""
    return facilities_with_violation(kept_violations(spark, root))


def inspection_violation_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per inspection: score, distinct citations and total points."""
    violations = collapse_repeats(kept_violations(spark, root), ["serial_number", "row_id", "points"])
    return inspection_violation_summary(current_of(spark, root), violations)


def facility_latest_inspection_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest inspection and inspection count per facility."""
    return facility_latest_inspection(current_of(spark, root))


def repeat_violation_facilities_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities cited for one code in several inspections."""
    return repeat_violation_facilities(kept_violations(spark, root))


def violation_code_top_k_job(spark: SparkSession, root: str) -> DataFrame:
    """Most cited violation codes per year."""
    return violation_code_top_k(kept_violations(spark, root, all_columns=True))


def violation_points_by_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Points per violation code and year over de-duplicated citations."""
    return violation_points_by_code(kept_violations(spark, root, all_columns=True))


def owner_facility_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities, inspections and mean score per owner."""
    return owner_facility_stats(current_of(spark, root))


def monthly_score_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Inspections, mean score and share of A grades per month."""
    return monthly_score_trend(current_of(spark, root))


def inspector_workload_job(spark: SparkSession, root: str) -> DataFrame:
    """Inspections per inspector and year."""
    return inspector_workload(current_of(spark, root))


def inspector_peer_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """How each inspector scores compared with others at the same facilities, to find lenient and strict ones."""
    return inspector_peer_scores(current_of(spark, root))


def facility_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Facilities with more than one spelling of their name."""
    return facility_name_variants(kept_inspections(spark, root))


def facility_owner_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Facility clusters linked through shared owners."""
    return facility_owner_clusters(current_of(spark, root))


def facility_score_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Score changes from one inspection of a facility to the next, with sharp drops flagged."""
    return facility_score_history(current_of(spark, root))


def chain_score_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Inspection results per restaurant chain."""
    return chain_score_summary(current_of(spark, root))


def violations_without_inspection_job(spark: SparkSession, root: str) -> DataFrame:
    """Citations whose inspection never arrived."""
    return violations_without_inspection(kept_violations(spark, root), kept_inspections(spark, root))


def approx_score_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score quantiles per city."""
    return approx_score_quantiles(current_of(spark, root))


def sample_inspections_by_grade_job(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified one-percent sample of current inspections per grade."""
    return sample_inspections_by_grade(current_of(spark, root), fraction, seed)


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables (views inspections, violations) stating what
# each job returns; the tests compare the jobs with it.

_DATE_OK = r"""regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND substr({c}, 1, 4) <> '0000'"""

_INT_OK = r"""(regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL)"""

KEPT_ROWS_SQL = (
    r"""
WITH ins AS (
  SELECT *, regexp_replace(score, '^\s+|\s+$', '', 'g') AS s_txt,
         regexp_replace(service_code, '^\s+|\s+$', '', 'g') AS sc_txt,
         regexp_replace(program_element_pe, '^\s+|\s+$', '', 'g') AS pe_txt
  FROM inspections
), kept_inspections AS (
  SELECT serial_number, CAST(try_strptime(activity_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS activity_date,
         facility_name, TRY_CAST(s_txt AS INTEGER) AS score, grade,
         CASE WHEN """
    + _INT_OK.format(c="sc_txt")
    + r""" THEN TRY_CAST(sc_txt AS INTEGER) END AS service_code,
         service_description, employee_id, facility_address, facility_city, facility_id, facility_state,
         facility_zip, owner_id, owner_name, pe_description,
         CASE WHEN """
    + _INT_OK.format(c="pe_txt")
    + r""" THEN TRY_CAST(pe_txt AS INTEGER) END AS program_element_pe,
         program_name, program_status, record_id, src_file, src_line
  FROM ins
  WHERE regexp_full_match(serial_number, '[A-Za-z0-9]{9}') AND """
    + _DATE_OK.format(c="activity_date")
    + r"""
    AND """
    + _INT_OK.format(c="s_txt")
    + r""" AND TRY_CAST(s_txt AS INTEGER) BETWEEN 0 AND 100
), vio AS (
  SELECT *, regexp_replace(score, '^\s+|\s+$', '', 'g') AS s_txt,
         regexp_replace(points, '^\s+|\s+$', '', 'g') AS p_txt
  FROM violations
), kept_violations AS (
  SELECT serial_number, CAST(try_strptime(activity_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS activity_date,
         facility_name, violation_code, violation_description, violation_status,
         CASE WHEN p_txt = '' THEN NULL ELSE TRY_CAST(p_txt AS INTEGER) END AS points, grade,
         facility_address, facility_city, facility_id, facility_state, facility_zip, employee_id, owner_id,
         owner_name, pe_description, program_element_pe, program_name, program_status, record_id,
         TRY_CAST(s_txt AS INTEGER) AS score, service_code, service_description, row_id, src_file, src_line
  FROM vio
  WHERE regexp_full_match(serial_number, '[A-Za-z0-9]{9}') AND """
    + _DATE_OK.format(c="activity_date")
    + r"""
    AND """
    + _INT_OK.format(c="s_txt")
    + r""" AND TRY_CAST(s_txt AS INTEGER) BETWEEN 0 AND 100
    AND (p_txt = '' OR """
    + _INT_OK.format(c="p_txt")
    + r""")
), current_inspections AS (
  SELECT * FROM kept_inspections
  QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY src_file DESC, src_line DESC) = 1
), unique_violations AS (
  SELECT DISTINCT * EXCLUDE (src_file, src_line) FROM kept_violations
)
"""
)

LOAD_INSPECTIONS_SQL = KEPT_ROWS_SQL + "SELECT * FROM kept_inspections"

REJECTED_INSPECTION_ROWS_SQL = (
    r"""
WITH ins AS (SELECT *, regexp_replace(score, '^\s+|\s+$', '', 'g') AS s_txt FROM inspections)
SELECT src_file, src_line, serial_number,
       CASE WHEN NOT coalesce(regexp_full_match(serial_number, '[A-Za-z0-9]{9}'), false) THEN 'bad_serial'
            WHEN NOT coalesce("""
    + _DATE_OK.format(c="activity_date")
    + r""", false) THEN 'bad_date'
            ELSE 'bad_score' END AS reason,
       score AS raw_score, activity_date AS raw_date
FROM ins
WHERE NOT coalesce(regexp_full_match(serial_number, '[A-Za-z0-9]{9}') AND """
    + _DATE_OK.format(c="activity_date")
    + " AND "
    + _INT_OK.format(c="s_txt")
    + r""" AND TRY_CAST(s_txt AS INTEGER) BETWEEN 0 AND 100, false)
"""
)

LOAD_VIOLATIONS_SQL = KEPT_ROWS_SQL + """
SELECT serial_number, activity_date, facility_name, violation_code, violation_description, violation_status,
       points, grade, facility_id, owner_id, owner_name, score,
       CASE WHEN regexp_full_match(trim(service_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(service_code) AS INTEGER) END
         AS service_code,
       CASE WHEN regexp_full_match(trim(program_element_pe), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(program_element_pe) AS INTEGER) END AS program_element_pe,
       row_id, src_file, src_line
FROM kept_violations
"""

CURRENT_INSPECTIONS_SQL = KEPT_ROWS_SQL + """
SELECT serial_number, activity_date, facility_name, score, grade, facility_id, facility_city, owner_id,
       owner_name, employee_id, service_code, src_file, src_line
FROM current_inspections
"""

AVG_SCORE_BY_GRADE_SQL = KEPT_ROWS_SQL + """
SELECT min(grade) AS grade, avg(CAST(score AS DOUBLE)) AS avg_score
FROM kept_inspections WHERE grade <> '' GROUP BY upper(grade)
"""

TOP_SCORING_FACILITIES_SQL = KEPT_ROWS_SQL + """
SELECT min(facility_name) AS facility_name FROM kept_inspections
WHERE score >= ALL (SELECT score FROM kept_inspections) GROUP BY lower(facility_name)
"""

MOST_CITED_FACILITIES_SQL = KEPT_ROWS_SQL + """
SELECT min(facility_name) AS facility_name, CAST(count(*) AS BIGINT) AS num_violations
FROM kept_violations GROUP BY lower(facility_name)
HAVING count(*) >= (SELECT max(c) FROM (SELECT count(*) AS c FROM kept_violations GROUP BY facility_id))
"""

CLEAN_FACILITIES_SQL = KEPT_ROWS_SQL + """
SELECT min(facility_name) AS facility_name FROM kept_inspections
WHERE facility_id NOT IN (SELECT facility_id FROM kept_violations)
GROUP BY lower(facility_name)
"""

EXPORT_CLEAN_FACILITIES_SQL = KEPT_ROWS_SQL + """
SELECT min(facility_name) AS line FROM kept_inspections
WHERE facility_id NOT IN (SELECT facility_id FROM kept_violations)
GROUP BY lower(facility_name)
"""

FACILITIES_WITH_VIOLATION_SQL = KEPT_ROWS_SQL + """
SELECT min(facility_name) AS facility_name FROM kept_violations
WHERE contains(lower(facility_name), 'cafe') AND lower(violation_code) = 'f030'
GROUP BY lower(facility_name)
"""

INSPECTION_VIOLATION_SUMMARY_SQL = KEPT_ROWS_SQL + """
, pairs AS (SELECT DISTINCT serial_number, row_id, points FROM unique_violations)
, per AS (SELECT serial_number, count(DISTINCT row_id) AS n, sum(points) AS p FROM pairs GROUP BY serial_number)
SELECT c.serial_number, c.facility_id, c.activity_date, c.score,
       CAST(coalesce(per.n, 0) AS BIGINT) AS num_violations, CAST(coalesce(per.p, 0) AS BIGINT) AS total_points
FROM current_inspections c LEFT JOIN per ON per.serial_number = c.serial_number
"""

FACILITY_SCORE_HISTORY_SQL = KEPT_ROWS_SQL + """
SELECT serial_number, facility_id, activity_date, score, lag(serial_number) OVER w AS previous_serial_number,
       lag(score) OVER w AS previous_score, score - lag(score) OVER w AS change,
       coalesce(score - lag(score) OVER w <= -10, false) AS sharp_drop
FROM current_inspections WINDOW w AS (PARTITION BY facility_id ORDER BY activity_date, serial_number)
"""

FACILITY_LATEST_INSPECTION_SQL = KEPT_ROWS_SQL + """
SELECT facility_id, serial_number, activity_date, score, grade,
       CAST(count(*) OVER (PARTITION BY facility_id) AS BIGINT) AS num_inspections
FROM current_inspections
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY activity_date DESC, serial_number DESC) = 1
"""

REPEAT_VIOLATION_FACILITIES_SQL = KEPT_ROWS_SQL + """
SELECT facility_id, violation_code, CAST(count(DISTINCT serial_number) AS BIGINT) AS num_inspections,
       min(activity_date) AS first_date, max(activity_date) AS last_date
FROM kept_violations GROUP BY facility_id, violation_code HAVING count(DISTINCT serial_number) >= 3
"""

VIOLATION_CODE_TOP_K_SQL = KEPT_ROWS_SQL + """
, counted AS (
  SELECT CAST(year(activity_date) AS INTEGER) AS year, violation_code, CAST(count(*) AS BIGINT) AS num_citations
  FROM unique_violations GROUP BY 1, 2
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY num_citations DESC, violation_code) AS INTEGER) AS rank,
       violation_code, num_citations
FROM counted
QUALIFY rank <= 5
"""

VIOLATION_POINTS_BY_CODE_SQL = KEPT_ROWS_SQL + """
SELECT violation_code, CAST(year(activity_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS num_citations,
       CAST(count(points) AS BIGINT) AS num_with_points, CAST(coalesce(sum(points), 0) AS BIGINT) AS total_points,
       avg(CAST(points AS DOUBLE)) AS avg_points
FROM unique_violations GROUP BY 1, 2
"""

OWNER_FACILITY_STATS_SQL = KEPT_ROWS_SQL + """
SELECT owner_id, min(owner_name) AS owner_name, CAST(count(DISTINCT facility_id) AS BIGINT) AS num_facilities,
       CAST(count(*) AS BIGINT) AS num_inspections, avg(CAST(score AS DOUBLE)) AS avg_score
FROM current_inspections GROUP BY owner_id
"""

MONTHLY_SCORE_TREND_SQL = KEPT_ROWS_SQL + """
SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS num_inspections,
       avg(CAST(score AS DOUBLE)) AS avg_score, avg(CASE WHEN upper(grade) = 'A' THEN 1.0 ELSE 0.0 END) AS share_a
FROM current_inspections GROUP BY 1
"""

INSPECTOR_WORKLOAD_SQL = KEPT_ROWS_SQL + """
SELECT employee_id, CAST(year(activity_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS num_inspections,
       CAST(count(DISTINCT facility_id) AS BIGINT) AS num_facilities, avg(CAST(score AS DOUBLE)) AS avg_score,
       avg(CASE WHEN upper(grade) = 'A' THEN 1.0 ELSE 0.0 END) AS share_a
FROM current_inspections GROUP BY 1, 2
"""

INSPECTOR_PEER_SCORES_SQL = KEPT_ROWS_SQL + """
, peers AS (
  SELECT i.serial_number, i.employee_id, any_value(i.score) AS score, avg(CAST(p.score AS DOUBLE)) AS peer_score
  FROM current_inspections i
  JOIN current_inspections p ON p.facility_id = i.facility_id AND p.employee_id <> i.employee_id
  GROUP BY 1, 2
)
SELECT employee_id, CAST(count(*) AS BIGINT) AS num_inspections, avg(CAST(score AS DOUBLE)) AS avg_score,
       favg(peer_score) AS avg_peer_score
FROM peers GROUP BY 1
"""

FACILITY_NAME_VARIANTS_SQL = KEPT_ROWS_SQL + """
SELECT facility_id, list_sort(list_distinct(list(facility_name))) AS spellings, CAST(count(*) AS BIGINT) AS num_rows
FROM kept_inspections GROUP BY facility_id HAVING count(DISTINCT facility_name) > 1
"""

CHAIN_SCORE_SUMMARY_SQL = KEPT_ROWS_SQL + """
SELECT regexp_replace(lower(facility_name), ' #[0-9]+$', '') AS stem,
       CAST(count(DISTINCT facility_id) AS BIGINT) AS num_facilities, CAST(count(*) AS BIGINT) AS num_inspections,
       avg(CAST(score AS DOUBLE)) AS avg_score, min(score) AS min_score
FROM current_inspections GROUP BY 1 HAVING count(DISTINCT facility_id) >= 2
"""

VIOLATIONS_WITHOUT_INSPECTION_SQL = KEPT_ROWS_SQL + """
SELECT serial_number, violation_code, row_id, CAST(count(*) AS BIGINT) AS num_rows, min(src_file) AS first_file
FROM kept_violations WHERE serial_number NOT IN (SELECT serial_number FROM kept_inspections)
GROUP BY 1, 2, 3
"""
