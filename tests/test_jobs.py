"""Job-level behaviour: appends, versioned loads, store merges and file sources."""

import os

from compare import spark_rows
from conftest import data_dir
from quarry.plans import inspections
from quarry.session import read_table
from quarry.sources.delimited import parse_sells, scan_lines


def test_export_appends_on_every_run(spark, tmp_dir):
    root = data_dir("sf0.001")
    out = os.path.join(tmp_dir, "export")
    first = inspections.export_clean_facilities_job(spark, root, out_dir=out)
    inspections.export_clean_facilities_job(spark, root, out_dir=out)
    names = [r.line for r in first.collect()]
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == sorted(names * 2)
    assert names == [r.facility_name for r in inspections.clean_facilities_job(spark, root).collect()]


def test_loads_are_new_versions_with_quarantine(spark, tmp_dir):
    root = data_dir("sf0.001")
    a = inspections.load_inspections_job(spark, root, out_dir=tmp_dir)
    b = inspections.load_inspections_job(spark, root, out_dir=tmp_dir)
    assert sorted(os.listdir(os.path.join(tmp_dir, "inspections"))) == ["v=0", "v=1"]
    assert spark_rows(a) == spark_rows(b)
    rejected = spark.read.parquet(os.path.join(tmp_dir, "quarantine_inspections", "v=1"))
    assert a.count() + rejected.count() == read_table(spark, root, "inspections").count()


def test_delimited_text_files_parse_like_the_table(spark, tmp_dir):
    root = data_dir("sf0.001")
    lines = [r.line for r in read_table(spark, root, "sells").collect()]
    path = os.path.join(tmp_dir, "sells.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    from_file = parse_sells(scan_lines(spark, path))
    assert spark_rows(from_file) == spark_rows(parse_sells(read_table(spark, root, "sells")))
