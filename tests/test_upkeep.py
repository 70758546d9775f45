"""Catalog and CSV round trips, and code rules against counting every set."""

from collections import Counter
from itertools import combinations

from compare import spark_rows
from quarry.plans import learning
from quarry.sources.inspection_rows import scan_csv_records


def test_csv_records_keep_quoted_line_breaks(spark, tmp_dir):
    for name, text in (("a", 'id,note\n1,"x\ny ""z"", 1"\n2,\n'), ("b", 'note,id\n"",3\n  t ,4\n')):
        with open(f"{tmp_dir}/{name}.csv", "w") as fh:
            fh.write(text)
    got = scan_csv_records(spark, f"{tmp_dir}/*.csv", ["id", "note"])
    assert spark_rows(got) == Counter([("1", 'x\ny "z", 1'), ("2", ""), ("3", ""), ("4", "  t ")])


def test_code_rules_equal_counted_sets(spark):
    cited = ["abc", "abc", "ab", "a", "bd", "bd", "c", "abcd"]
    rows = [(str(i), c) for i, codes in enumerate(cited) for c in codes * 2]
    got = learning.violation_code_rules(spark.createDataFrame(rows, "serial_number string, violation_code string"))
    count = {s: sum(set(s) <= set(c) for c in cited) for n in range(1, 5) for s in combinations("abcd", n)}
    want = Counter()
    for s, n in count.items():
        for code in s if len(s) > 1 and n >= 2 else ():
            others = tuple(c for c in s if c != code)
            confidence = n / count[others]
            want[others, code, n, float(f"{confidence:.9g}"), float(f"{confidence * 8 / count[code,]:.9g}")] += 1
    assert spark_rows(got) == want
