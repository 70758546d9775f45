"""Small hand-made inputs that pin down the semantics the big tables cannot show."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import book_terms, name_terms
from quarry.operators.relational import at_least_all, not_in
from quarry.plans import bars, inspections
from quarry.sources.delimited import MalformedLineError, parse_sells, rejected_lines
from quarry.sources.inspection_rows import INSPECTION_COLUMNS, VIOLATION_SOURCE_COLUMNS, load_inspections, load_violations


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "line string")


@pytest.fixture()
def bar_files(spark):
    # bars, beers and drinkers made up for the test
    sells = lines(spark, "Oak,Bud,5", "Oak,Bud Light,3", "Oak,Stout,9", "Elm,Bud,4", "Elm,Budweiser,6", "Ash,bud,2")
    frequents = lines(spark, "ann,Oak", "ann,Elm", "bo,Oak", "bo,Elm", "cy,Yew")
    likes = lines(spark, "ann,Bud", "ann,Porter", "cy,Bud", "di,Stout")
    return sells, frequents, likes


def test_cheap_brand_bars_veto_rules(spark, bar_files):
    sells, _, _ = bar_files
    got = {tuple(r) for r in bars.cheap_brand_bars(parse_sells(sells)).collect()}
    assert got == {("Oak", 2)}


def test_avg_price_is_true_division(spark, bar_files):
    sells, _, _ = bar_files
    got = {r.bar: r.average_price for r in bars.avg_price_by_bar(parse_sells(sells)).collect()}
    assert got == pytest.approx({"Oak": 17 / 3, "Elm": 5.0, "Ash": 2.0})


def test_drinkers_without_likes_once(spark, bar_files):
    _, frequents, likes = bar_files
    got = bars.drinkers_without_likes(bars.parse_frequents(frequents), bars.parse_likes(likes)).collect()
    assert [r.drinker for r in got] == ["bo"]


def test_liked_and_available_once(spark, bar_files):
    sells, frequents, likes = bar_files
    got = bars.liked_and_available(bars.parse_likes(likes), bars.parse_frequents(frequents), parse_sells(sells))
    assert [tuple(r) for r in got.collect()] == [("ann", "Bud")]


def test_dirty_sells_lines(spark):
    # deliberately malformed lines, made up for the test
    raw = lines(spark, "a,Bud,3,", "a,Bud,", "a,Bud, 3", "a,Bud,3.5", "bar,beer,price", "", "a,b,99999999999", "a,,+7")
    kept = {tuple(r) for r in parse_sells(raw).collect()}
    assert kept == {("a", "Bud", 3), ("a", "", 7)}
    reasons = {(r.line, r.reason) for r in rejected_lines(raw, lines(spark), lines(spark)).collect()}
    assert reasons == {
        ("a,Bud,3,", "arity"), ("a,Bud,", "price"), ("a,Bud,3.5", "price"), ("bar,beer,price", "header"),
        ("", "arity"), ("a,b,99999999999", "price"),
    }
    with pytest.raises(MalformedLineError):
        parse_sells(raw, strict=True)


def test_pair_files_header_and_arity(spark):
    raw = lines(spark, "drinker,bar", "ann,Oak", "ann,Oak,extra", "solo", "ann,Oak")
    got = [tuple(r) for r in bars.parse_frequents(raw).collect()]
    assert got == [("ann", "Oak"), ("ann", "Oak")]


def _inspection_rows(spark, rows):
    """Raw inspection rows from (facility_id, facility_name, score, grade); made up for the test."""
    data = []
    for i, (fid, name, score, grade) in enumerate(rows):
        rec = {c: "" for c in INSPECTION_COLUMNS}
        rec.update(serial_number=f"DA{i:07d}", activity_date="2018-01-02 00:00:00", facility_id=fid,
                   facility_name=name, score=score, grade=grade, src_file="inspections_201801_000.csv")
        rec["src_line"] = i + 2
        data.append(tuple(rec[c] for c in INSPECTION_COLUMNS))
    schema = ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in INSPECTION_COLUMNS)
    return spark.createDataFrame(data, schema)


def _violation_rows(spark, rows):
    cols = [*VIOLATION_SOURCE_COLUMNS, "src_file", "src_line"]
    data = []
    for i, (fid, name, code) in enumerate(rows):
        rec = {c: "" for c in cols}
        rec.update(serial_number=f"DA{i:07d}", activity_date="2018-01-02 00:00:00", facility_id=fid,
                   facility_name=name, violation_code=code, score="90", points="1", row_id=f"DA{i:07d}{code}",
                   src_file="violations_201801_000.csv")
        rec["src_line"] = i + 2
        data.append(tuple(rec[c] for c in cols))
    schema = ", ".join(f"{c} {'bigint' if c == 'src_line' else 'string'}" for c in cols)
    return spark.createDataFrame(data, schema)


@pytest.fixture()
def facilities(spark):
    ins = _inspection_rows(spark, [
        ("F1", "SUN CAFE", "100", "A"), ("F2", "Sun Cafe", "90", "A"), ("F3", "GRILL", "100", "A"),
        ("F4", "GRILL", "80", "B"), ("F5", "DELI", "60", ""),
    ])
    vio = _violation_rows(spark, [
        ("F1", "SUN CAFE", "F030"), ("F2", "Sun Cafe", "F030"), ("F3", "GRILL", "F030"),
        ("F3", "GRILL", "F010"), ("F6", "CAFE UNO", "F010"),
    ])
    return load_inspections(ins), load_violations(vio)


def test_facilities_with_violation_ignores_case(facilities):
    _, vio = facilities
    assert [r[0] for r in inspections.facilities_with_violation(vio).collect()] == ["SUN CAFE"]


def test_top_scoring_keeps_ties(facilities):
    ins, _ = facilities
    assert sorted(r[0] for r in inspections.top_scoring_facilities(ins).collect()) == ["GRILL", "SUN CAFE"]


def test_most_cited_counts_names_against_ids(facilities):
    _, vio = facilities
    got = {tuple(r) for r in inspections.most_cited_facilities(vio).collect()}
    assert got == {("GRILL", 2), ("SUN CAFE", 2)}


def test_clean_facilities_sorted(facilities):
    ins, vio = facilities
    assert [r[0] for r in inspections.clean_facilities(ins, vio).collect()] == ["DELI", "GRILL"]


def test_avg_score_by_grade_drops_empty(facilities):
    ins, _ = facilities
    got = {r.grade: r.avg_score for r in inspections.avg_score_by_grade(ins).collect()}
    assert got == pytest.approx({"A": 290 / 3, "B": 80.0})


def test_not_in_null_rules(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",)], "k string")
    assert sorted(r.k for r in not_in(left, right, "k").collect()) == ["b"]
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    assert not_in(left, with_null, "k").count() == 0
    empty = spark.createDataFrame([], "k string")
    assert not_in(left, empty, "k").count() == 3


def test_at_least_all_null_empties(spark):
    df = spark.createDataFrame([(1,), (3,), (3,)], "v int")
    assert [r.v for r in at_least_all(df, "v").collect()] == [3, 3]
    with_null = spark.createDataFrame([(1,), (None,)], "v int")
    assert at_least_all(df, "v", with_null, "v").count() == 0


def _docs(spark):
    # bestseller documents made up for the test
    raw = spark.createDataFrame(
        [
            ("d1", "A HISTORY", "Ada", "Harper", 1, 0, 1, "10"),
            ("d2", "A HISTORY", "Ada", "Harper", 1, 1, 2, '{"$numberInt":"10"}'),
            ("d3", "A HISTORY", "Ada", "Harper", 3, 1, 3, '{"$numberDouble":"20"}'),
            ("d4", "BREATHLESS", "Ada", "Harper", 20, 0, 1, '{"$numberDecimal":"30"}'),
            ("d5", "Breathless", "Ben", "Other", 21, 0, 1, "28.5"),
            ("d6", None, "Cal", "Other", 22, 0, 1, "99"),
        ],
        "doc_id string, title string, author string, publisher string, rank int, rank_last_week int, "
        "weeks_on_list int, price string",
    )
    return raw.select(
        "doc_id", F.lit(None).cast("timestamp_ntz").alias("bestsellers_date"), F.lit("list").alias("list_name"),
        "rank", "rank_last_week", "title", "author", "publisher", "weeks_on_list", "price",
    )


def terms_of(spark, fn, text):
    return spark.createDataFrame([(text,)], "t string").select(fn(F.col("t")).alias("x")).first().x


@pytest.mark.parametrize(
    "text,name,book",
    [
        ("Joe's", ["joe", "s"], ["joe's"]),
        ("Bar-B-Q #004", ["bar", "b", "q", "004"], ["barbq", "004"]),
        ("end.\nNext", ["end", "next"], ["endnext"]),
        ("Café_2", ["café", "2"], ["café2"]),
        ("ΣΟΦΙΑΣ", ["σοφιας"], ["σοφιασ"]),
    ],
)
def test_two_tokenizers(spark, text, name, book):
    assert terms_of(spark, name_terms, text) == name
    assert terms_of(spark, book_terms, text) == book


def _restaurant_rows(spark, rows):
    """Restaurant rows from (serial_number, facility_name, score); made up for the test."""
    return spark.createDataFrame(
        [(s, n, sc, "inspections_201801_000.csv", i + 2) for i, (s, n, sc) in enumerate(rows)],
        "serial_number string, facility_name string, score string, src_file string, src_line bigint",
    )


@pytest.fixture()
def catalog(spark):
    # catalog records made up for the test
    return spark.createDataFrame(
        [
            ("007", ["Lee, Ann"], ["Night Rain"], ["Sci-Fi"], ["Rain at night."]),
            ("b2", ["O'Day"], ["Night"], ["Rain"], [""]),
        ],
        "book_id string, author array<string>, title array<string>, genre array<string>, description array<string>",
    )
