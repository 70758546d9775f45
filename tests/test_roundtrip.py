"""Writers and readers give back what they were given, empty results included."""

import os
from quarry.sources.documents import load_bestsellers, read_export, scan_json_documents
from quarry.sources.inspection_rows import scan_csv_rows


def test_csv_rows_with_line_numbers(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "inspections_201801_000.csv"), "w") as fh:
        fh.write('serial_number,facility_name,score\n')
        fh.write('DA0000001,"JOE\'S ""BEST"" CAFE",91\n')
        fh.write('DA0000002,,N/A\n')
        fh.write('DA0000003,"A, B",\n')
    got = scan_csv_rows(spark, folder, ["serial_number", "facility_name", "score"]).orderBy("src_line").collect()
    assert [tuple(r) for r in got] == [
        ("DA0000001", 'JOE\'S "BEST" CAFE', "91", "inspections_201801_000.csv", 2),
        ("DA0000002", "", "N/A", "inspections_201801_000.csv", 3),
        ("DA0000003", "A, B", "", "inspections_201801_000.csv", 4),
    ]


def test_json_documents_unwrap_numbers(spark, tmp_dir):
    path = os.path.join(tmp_dir, "docs.json")
    with open(path, "w") as fh:
        fh.write('{"doc_id": "a", "rank": {"$numberInt": "3"}, "price": {"$numberDouble": "9.99"}, "title": "X"}\n')
        fh.write('{"doc_id": "b", "rank": 4, "price": "26.99", "title": null}\n')
    docs = load_bestsellers(scan_json_documents(spark, path)).orderBy("doc_id").collect()
    assert [(d.doc_id, d.rank, d.price_value) for d in docs] == [("a", 3, 9.99), ("b", 4, 26.99)]


def test_csv_columns_are_found_by_name(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "orders")
    os.makedirs(folder)
    texts = {"a.csv": 'name,score,id\n"A ""B"", C",9,x\n,,\n', "b.csv": 'id,extra,name,score\ny,,"",\nz,"1,2",N,7\n'}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = sorted(map(tuple, scan_csv_rows(spark, folder, ["id", "name", "score"]).collect()), key=lambda r: r[3:])
    assert got == [
        ("x", 'A "B", C', "9", "a.csv", 2),
        ("", "", "", "a.csv", 3),
        ("y", "", "", "b.csv", 2),
        ("z", "N", "7", "b.csv", 3),
    ]


def test_csv_line_numbers_across_splits(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "split")
    os.makedirs(folder)
    for name, n in (("inspections_201801_000.csv", 1500), ("inspections_201802_000.csv", 700)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("serial_number,facility_name,score\n")
            for i in range(n):
                fh.write(f'DA{i:07d},"NAME {i}, LLC",{i % 101}\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_csv_rows(spark, folder, ["serial_number", "facility_name", "score"])
        assert rows.rdd.getNumPartitions() > 4
        got = {(r.src_file, r.src_line, r.serial_number, r.facility_name) for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(f, i + 2, f"DA{i:07d}", f"NAME {i}, LLC")
            for f, n in (("inspections_201801_000.csv", 1500), ("inspections_201802_000.csv", 700)) for i in range(n)}
    assert got == want


def test_export_tells_null_fields_from_missing_ones(spark, tmp_dir):
    # Made-up documents with plain and wrapped values.
    lines = [
        '{"doc_id":"a","title":null,"rank":{"$numberInt":"3"},"price":{"$numberDouble":"9.99"},"bestsellers_date":{"$date":"2018-01-01T00:00:00Z"}}',
        '{"doc_id":"b","title":"A \\"quoted\\" title\\n","rank":4,"price":26.50,"publisher":"","weeks_on_list":null,"other":1}',
        '{"doc_id":"c","price":"free","rank":{"$numberInt":"many"},"author":{"first":"x"}}',
    ]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{tmp_dir}/export")
    a, b, c = sorted(read_export(spark, f"{tmp_dir}/export").collect(), key=lambda r: r.doc_id)
    assert (a["rank"], a.price_value, str(a.bestsellers_date), a.null_fields) == (3, 9.99, "2018-01-01 00:00:00", ["title"])
    assert (b["rank"], b.price_value, b.title, b.publisher, b.null_fields) == (4, 26.5, 'A "quoted" title\n', "", ["weeks_on_list"])
    assert (c["rank"], c.price_value, c.null_fields) == (None, None, [])
    assert "title" not in a.missing_fields and "author" in a.missing_fields and a.missing_fields == sorted(a.missing_fields)
    assert "rank" not in c.missing_fields and "title" in c.missing_fields
