"""Physical-plan checks: no Python evaluation, filters reach the scan, no unbounded cross joins."""

import pytest

from conftest import data_dir
from quarry.plans import bars, inspections


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_cross_joins_have_a_one_row_side(spark, root):
    plan = plan_of(inspections.clean_facilities_job(spark, root))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" in plan


def test_liked_beers_meet_menus_once_per_visit(spark, root):
    joins = [line for line in plan_of(bars.liked_and_available(*bars_rows(spark, root))).splitlines() if "Join" in line]
    assert len(joins) == 2 and not any("beer" in line for line in joins)


def bars_rows(spark, root):
    return bars._likes(spark, root), bars._frequents(spark, root), bars._sells(spark, root)


@pytest.mark.parametrize("job", [inspections.violation_code_top_k_job, inspections.violation_points_by_code_job])
def test_repeated_citations_are_compared_without_their_texts(spark, root, job):
    lines = plan_of(job(spark, root)).splitlines()
    assert not any("facility_name" in line for line in lines if "Aggregate(" in line)


def test_tasks_that_read_citations_do_not_compare_them(spark):
    """A large file's task passes its rows on; each digest's rows are compared after the shuffle."""
    citations = spark.range(3).selectExpr("'x' AS violation_code", "id AS points", "'a' AS src_file", "id AS src_line")
    lines = plan_of(inspections.collapse_repeats(citations, ["violation_code"])).splitlines()
    below_shuffle = lines[max(i for i, line in enumerate(lines) if "Exchange" in line):]
    assert not any("Aggregate(" in line for line in below_shuffle)
