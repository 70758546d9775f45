"""Search sessions over odd times, and suggested terms against comparing all pairs of terms."""

import datetime as dt
import random
from collections import Counter

from compare import spark_rows
from quarry.plans import search_log

LOG = "search_id long, user_id long, target string, query string, searched_at timestamp_ntz"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_sessions_run_on_over_hours_and_end_after_a_pause(spark):
    noon = dt.datetime(2019, 1, 1, 12)
    asked = [(0, "bar"), (30, "BAR!"), (60, "bar grill"), (90, None), (90, "&"), (120, "grill"), (150.1, "grill bar"), (400, "bar")]
    rows = [(i, 1, "restaurants", q, noon + dt.timedelta(minutes=m)) for i, (m, q) in enumerate(asked)]
    rows += [(90, None, "books", "x", noon), (91, 2, "other", "x", noon), (92, 2, "books", "x", None)]
    got = search_log.search_sessions(spark.createDataFrame(rows, LOG))
    at = lambda minutes: str(noon + dt.timedelta(minutes=minutes))
    want = [(1, at(0), at(120), 6, 2, 1, "grill"), (1, at(150.1), at(150.1), 1, 0, 0, "grill bar"), (1, at(400), at(400), 1, 0, 0, "bar")]
    assert spark_rows(got) == Counter(want)


def test_suggestions_equal_comparing_all_pairs(spark):
    draw = random.Random(3)
    word = lambda most: "".join(draw.choices("abcé", k=draw.randrange(1, most)))
    known = {word(14): draw.randrange(1, 4) for _ in range(250)}
    asked = Counter()
    for term in draw.choices(list(known), k=250):
        letters = list(term)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randrange(2)] = draw.choice(["", "a", "é", "z"])
        if letters := "".join(letters):
            asked[letters] += 1
    want = Counter()
    for term, n in asked.items():
        if term not in known:
            near = [(edits(term, k), -rows, k.encode(), k) for k, rows in known.items()]
            near = [x for x in near if x[0] <= 2 and 2 * x[0] < len(term)]
            want[term, n, *((min(near)[3], min(near)[0]) if near else (None, None))] += 1
    log = spark.createDataFrame([(0, 1, "restaurants", t.upper() + " & " + t, None) for t in asked.elements()], LOG)
    got = search_log.suggest_search_terms(log, spark.createDataFrame(list(known.items()), "term string, num_rows long"))
    assert spark_rows(got) == want and sum(x[2] is None for x in want) > 5
