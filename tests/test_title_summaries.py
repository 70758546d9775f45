"""Title counts from weekly summaries against exact counts over the documents."""

import datetime as dt
import random

import pytest

from quarry.plans.title_summaries import titles_in_span, weekly_titles


@pytest.fixture(scope="module")
def docs():
    """Made-up list entries: titles recur over weeks, and some weeks have none."""
    draw = random.Random(8)
    start = dt.datetime(2018, 12, 3)
    rows = []
    for publisher, weeks, titles in (("Big", 60, 3000), (None, 20, 9), ("Rare", 3, 2)):
        for _ in range(6000 if publisher == "Big" else 40):
            day = start + dt.timedelta(days=7 * draw.choice(range(0, weeks, 2)) + draw.randrange(7))
            rows.append((publisher, draw.choice([None, f"t{draw.randrange(titles)}"]), day))
    return [*rows, ("Undated", "t1", None), ("Untitled", None, start)]


@pytest.mark.parametrize("span", [1, 2, 7, 52])
def test_any_span_is_within_the_error(spark, docs, span):
    table = spark.createDataFrame(docs, "publisher string, title string, bestsellers_date timestamp_ntz")
    found = {(r.publisher, r.week): r.approx_titles for r in titles_in_span(weekly_titles(table), span).collect()}
    dated = [(p, t, (d - dt.timedelta(days=d.weekday())).date()) for p, t, d in docs if d]
    assert set(found) == {(p, w) for p, _, w in dated}
    for (publisher, week), n in found.items():
        since = week - dt.timedelta(weeks=span - 1)
        exact = len({t for p, t, w in dated if p == publisher and t is not None and since <= w <= week})
        assert abs(n - exact) <= 0.05 * exact + 2
