"""Writes that stopped halfway: a rerun gives each row exactly once."""

from quarry.operators.graph import connected_components
from quarry.sources.inspection_rows import REJECT_COLUMNS, write_load


def test_load_goes_on_after_a_load_that_stopped_behind_its_quarantine(spark, tmp_dir):
    rejects = ", ".join(f"'x' AS {c}" for c in REJECT_COLUMNS if c != "reason")
    checked = spark.sql(f"SELECT {rejects}, CAST(NULL AS string) AS reason, 1 AS kept")
    checked.write.parquet(f"{tmp_dir}/rejected/v=0")
    folder = write_load(checked, ["kept"], f"{tmp_dir}/table", f"{tmp_dir}/rejected")
    assert folder.endswith("v=1") and spark.read.parquet(folder).count() == 1


def test_long_chain_is_one_component(spark):
    chain = spark.range(700).selectExpr("id AS src", "id + 1 AS dst")
    assert connected_components(chain).select("component").distinct().count() == 1
