"""License notices in texts, found by an exact set-similarity join with known wordings.

Texts are cut into overlapping blocks of words. A block matches a wording when it
holds at least a given share of the wording's different words. Words are ordered
by how many documents have them, the rarest first: a block that matches must have
one of a wording's first few words, must have enough words of wordings at all, and
must still be able to reach the share from the place of the first common word. In a
block that matches, the words must also stand about as close as in the wording.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

#: Phrases that name a license by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wordings of notices and their labels.
WORDINGS = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]


def spaced_words(text: Column) -> Column:
    """The lower-cased words (letters, digits and whatever isn't ASCII) with one space around each."""
    words = F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def phrase_starts(words: Column, phrase: str) -> Column:
    """The places, from 0, where the phrase's words stand one after another in an array of words."""
    terms = phrase.split(" ")
    last = F.size(words) - len(terms)
    fits = lambda i: reduce(lambda a, b: a & b, (F.get(words, i + n) == t for n, t in enumerate(terms)))
    return F.when(last >= 0, F.filter(F.sequence(F.lit(0), last), fits)).otherwise(F.array().cast("array<int>"))


def labelled_places(words: Column, phrase: str, label: str) -> Column:
    """``(at, label)`` for each place of the phrase."""
    return F.transform(phrase_starts(words, phrase), lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


def by_rarity(texts: DataFrame, terms: list[str]) -> DataFrame:
    """One row ``(vocabulary)``: ``terms`` in the order of how many rows of ``texts`` have them in ``words``, then by name."""
    counts = (
        texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, terms)))).alias("term"))
        .union(texts.sparkSession.createDataFrame([(t,) for t in terms], "term string"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.agg(F.array_sort(F.collect_list(F.struct("n", "term")))["term"].alias("vocabulary"))


def license_notices(
    docs: DataFrame,
    wordings: list[tuple[str, str]] = WORDINGS,
    phrases: dict[str, str] = PHRASES,
    share: float = 0.9,
    block: int = 48,
    id_col: str = "doc_id",
) -> DataFrame:
    """``(id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` per row of ``docs``.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word``
    are the smallest and largest of them (null: none). ``labels`` adds those of
    matching ``wordings``; ``score`` is the best share of a wording found, 1 for a
    phrase, else 0. Both label columns are sorted, joined by commas, and may be
    empty. A null text counts as empty.

    A wording of n words matches where ``share`` of its different words stand
    within n / ``share`` words. Blocks overlap by half, so each such stretch stands
    whole in one; wordings longer than half a ``block`` get blocks of twice, four
    times and so on that many words.
    """
    spark = docs.sparkSession
    spaced = docs.select(F.col(id_col).alias("id"), spaced_words(F.coalesce("text", F.lit(""))).alias("spaced"))
    split = spaced.select("id", "spaced", F.filter(F.split("spaced", " "), lambda w: w != "").alias("words"))
    # One row with the wordings' own words, whatever the size of the corpus.
    known = by_rarity(split, sorted({t for _, text in wordings for t in text.split(" ")})).first()[0]
    ordered = [(label, sorted(set(text.split(" ")), key=known.index)) for label, text in wordings]
    needed = [ceil(share * len(terms) - 1e-9) for _, terms in ordered]
    prefixes = [terms[: len(terms) - n + 1] for (_, terms), n in zip(ordered, needed, strict=True)]
    spans = [ceil(len(text.split(" ")) / share - 1e-9) for _, text in wordings]
    halves = [block // 2 << max(0, (-(-n // (block // 2)) - 1).bit_length()) for n in spans]
    index = spark.createDataFrame(
        [(t, half, *x, n, m) for half, x, n, m, prefix in zip(halves, ordered, needed, spans, prefixes, strict=True) for t in prefix],
        "term string, half int, label string, terms array<string>, needed int, span int",
    )
    first = F.array(*(F.lit(t) for t in known if any(t in prefix for prefix in prefixes)))

    named = reduce(lambda a, b: a | b, (F.contains("spaced", F.lit(f" {p} ")) for p in phrases))
    places = F.flatten(F.array(*(labelled_places(F.col("words"), p, label) for p, label in phrases.items())))
    in_order = F.array(*map(F.lit, known))

    def blocks(half: int) -> Column:
        """``(half, start, held)`` of the blocks of twice ``half`` words that hold the first words of a wording."""
        starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(half))
        held = lambda i: F.array_intersect(in_order, F.slice("words", i, F.lit(2 * half)))
        every = F.transform(starts, lambda i: F.struct(F.lit(half).alias("half"), i.alias("start"), held(i).alias("held")))
        return F.filter(every, lambda b: F.arrays_overlap(b["held"], first))

    based = split.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.when(named, places).alias("places"),
        F.when(F.arrays_overlap("words", first), F.concat(*map(blocks, sorted(set(halves))))).alias("blocks"),
        "words",
    )
    held = based.select("row", "id", "n_words", "places", "words", F.explode_outer("blocks").alias("block"))
    stretch = F.slice("words", F.col("block.start"), 2 * F.col("block.half")).alias("stretch")
    held = held.select("row", "id", "n_words", "places", "block.half", "block.held", stretch)
    terms = held.select("*", F.posexplode_outer("held").alias("at", "term"))
    common = F.size(F.array_intersect("terms", "held"))
    # If a term is the first that both have, a match needs enough known words from there on.
    able = F.size("held") - F.col("at") >= F.col("needed")
    close = F.exists(
        F.sequence(F.lit(1), F.size("stretch")),
        lambda i: F.size(F.array_intersect("terms", F.slice("stretch", i, F.col("span")))) >= F.col("needed"),
    )
    match = F.when(able & (common >= F.col("needed")), close)
    found = terms.join(F.broadcast(index), ["term", "half"], "left").withColumn("match", match)
    per_row = found.groupBy("row", "id", "n_words", "places").agg(
        F.collect_set(F.when(F.col("match"), F.col("label"))).alias("added"),
        F.max(F.when(F.col("match"), common / F.size("terms"))).alias("share"),
    )
    labels = F.array_distinct(F.coalesce(F.col("places")["label"], F.array().cast("array<string>")))
    at = F.col("places")["at"]
    return per_row.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce(F.size(at), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, "added")), ",").alias("labels"),
        F.when(F.size(at) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of every document."""
    return license_notices(read_table(spark, tables_dir, "documents"))
