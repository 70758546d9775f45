"""Approximate and sampling jobs stay within their stated error bounds on the test tables."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.plans import bars, inspections
from quarry.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_approx_distinct_drinkers(spark, root):
    freq = bars.parse_frequents(read_table(spark, root, "frequents"))
    exact = {r.bar: r.n for r in freq.groupBy("bar").agg(F.count_distinct("drinker").alias("n")).collect()}
    got = {r.bar: r.approx_drinkers for r in bars.approx_distinct_drinkers_per_bar_job(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] + 2 for b in exact)


def test_approx_score_quantiles(spark, root):
    current = inspections.current_of(spark, root)
    scores = {}
    for r in current.select("facility_city", "score").collect():
        scores.setdefault(r.facility_city, []).append(r.score)
    got = {r.facility_city: r for r in inspections.approx_score_quantiles_job(spark, root).collect()}
    assert got.keys() == scores.keys()
    for city, values in scores.items():
        values.sort()
        n = len(values)
        assert got[city].num_inspections == n
        for q, v in ((0.5, got[city].p50), (0.9, got[city].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1


def test_stratified_sample(spark, root):
    current = inspections.current_of(spark, root)
    sample = inspections.sample_inspections_by_grade_job(spark, root)
    assert sample.count() == sample.select("serial_number").distinct().count()
    again = inspections.sample_inspections_by_grade_job(spark, root)
    assert sorted(sample.collect()) == sorted(again.collect())
    sizes = {r[0]: r[1] for r in current.groupBy(F.upper("grade")).count().collect()}
    taken = {r[0]: r[1] for r in sample.groupBy(F.upper("grade")).count().collect()}
    for stratum, n in sizes.items():
        k = taken.get(stratum, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert sample.join(current.select("serial_number", "grade", "facility_id", "score"),
                       ["serial_number", "grade", "facility_id", "score"], "left_anti").count() == 0
