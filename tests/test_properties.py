"""Property tests: Spark expressions and jobs against brute-force Python versions on generated input."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quarry.functions.text import book_terms, name_terms
from quarry.operators.mutate import update_counts, update_where, upsert_by_key

# Letters, digits, punctuation, white space and a few characters with tricky case rules.
ALPHABET = st.sampled_from(list("aZ09 _-'#&.,\t\nÉéßΣσςİ٣Ⅻ½") + [" ", " "])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=25)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _is_term_char(ch: str) -> bool:
    return unicodedata.category(ch)[0] in "LN"


def brute_name_terms(text: str) -> list[str]:
    out, cur = [], ""
    for ch in text.lower():
        if _is_term_char(ch):
            cur += ch
        elif cur:
            out.append(cur)
            cur = ""
    return out + ([cur] if cur else [])


def brute_book_terms(text: str) -> list[str]:
    pieces = text.strip().split(" ")
    terms = ["".join(ch.lower() if ch != "Σ" else "σ" for ch in p if _is_term_char(ch) or ch == "'") for p in pieces]
    return [t for t in terms if t]


def spark_terms(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.x for r in df.select("i", fn(F.col("t")).alias("x")).orderBy("i").collect()]


@SETTINGS
@given(TEXTS)
def test_name_tokenizer_matches_definition(spark, texts):
    assert spark_terms(spark, texts, name_terms) == [brute_name_terms(t) for t in texts]


@SETTINGS
@given(TEXTS)
def test_book_tokenizer_matches_definition(spark, texts):
    assert spark_terms(spark, texts, book_terms) == [brute_book_terms(t) for t in texts]


NAMES = st.lists(st.sampled_from(["Taco-Taco #004", "Joe's Taco", "SUN CAFE", "Café Uno", "BAR-B-Q #12", "", "taco"]),
                 min_size=1, max_size=8)
QUERIES = st.lists(st.sampled_from(["taco", "JOE 004", "cafe", "café", "!!", "", "b q", "uno zzz", "12"]),
                   min_size=1, max_size=4)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), st.integers(0, 9)), max_size=8),
       st.lists(st.tuples(st.sampled_from(["k1", "k2", "k5"]), st.integers(0, 9)), max_size=5))
def test_upsert_is_idempotent_and_keeps_batch(spark, target, batch):
    batch = list({k: (k, v) for k, v in batch}.values())
    t = spark.createDataFrame(target, "k string, v int")
    b = spark.createDataFrame(batch, "k string, v int")
    once = upsert_by_key(t, b, "k")
    twice = upsert_by_key(once, b, "k")
    assert sorted(once.collect()) == sorted(twice.collect())
    batch_keys = {k for k, _ in batch}
    assert sorted(tuple(r) for r in once.collect()) == sorted(
        [r for r in target if r[0] not in batch_keys] + batch
    )


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Breathless", "A HISTORY", None]), st.sampled_from([1.0, 28.5, None])),
                min_size=1, max_size=8))
def test_update_reports_counts_and_is_idempotent(spark, docs):
    df = spark.createDataFrame(docs, "title string, price double")
    hit = F.col("title").rlike("(?iu)breathless")
    counts = update_counts(df, hit, F.col("price"), F.lit(28.5)).first()
    assert counts.matched == sum(1 for t, _ in docs if t == "Breathless")
    assert counts.modified == sum(1 for t, p in docs if t == "Breathless" and p != 28.5)
    updated = update_where(df, hit, {"price": F.lit(28.5)})
    assert update_counts(updated, hit, F.col("price"), F.lit(28.5)).first().modified == 0
