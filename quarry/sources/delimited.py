"""Header-less comma-separated lines read by position (the bar files).

Lines are split at every comma with no quoting. A line is kept only when it has
exactly the expected number of fields (and, for ``sells``, an integer price);
everything else is set aside with a reason rather than failing the job, unless
``strict=True`` is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import int_text

SELLS_HEADER = "bar,beer,price"
FREQUENTS_HEADER = "drinker,bar"
LIKES_HEADER = "drinker,beer"


class MalformedLineError(ValueError):
    """Raised in strict mode for the first line that does not parse."""


def _fields(line: str = "line"):
    return F.split(F.col(line), ",", -1)


def sells_with_reason(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every sells line with its parsed fields and the reason it is rejected (NULL when kept)."""
    f = _fields(line)
    price = int_text(F.get(f, 2))
    reason = (
        F.when(F.col(line) == SELLS_HEADER, F.lit("header"))
        .when(F.size(f) != 3, F.lit("arity"))
        .when(price.isNull(), F.lit("price"))
    )
    return lines.select(
        F.col(line).alias("line"),
        F.get(f, 0).alias("bar"),
        F.get(f, 1).alias("beer"),
        price.alias("price"),
        reason.alias("reason"),
    )


def pairs_with_reason(lines: DataFrame, names: Sequence[str], header: str, line: str = "line") -> DataFrame:
    """Every two-field line with its fields and rejection reason (NULL when kept)."""
    f = _fields(line)
    reason = F.when(F.col(line) == header, F.lit("header")).when(F.size(f) != 2, F.lit("arity"))
    return lines.select(
        F.col(line).alias("line"),
        F.get(f, 0).alias(names[0]),
        F.get(f, 1).alias(names[1]),
        reason.alias("reason"),
    )


def _kept(parsed: DataFrame, columns: Sequence[str], strict: bool) -> DataFrame:
    if strict:
        bad = parsed.where(F.col("reason").isNotNull()).select("line", "reason").head(1)
        if bad:
            raise MalformedLineError(f"malformed line ({bad[0]['reason']}): {bad[0]['line']!r}")
    return parsed.where(F.col("reason").isNull()).select(*columns)


def parse_sells(lines: DataFrame, strict: bool = False, line: str = "line") -> DataFrame:
    """Typed ``(bar, beer, price)`` rows of the kept sells lines; repeats stay."""
    return _kept(sells_with_reason(lines, line), ["bar", "beer", "price"], strict)


def parse_frequents(lines: DataFrame, strict: bool = False, line: str = "line") -> DataFrame:
    """``(drinker, bar)`` rows of the kept frequents lines."""
    return _kept(pairs_with_reason(lines, ["drinker", "bar"], FREQUENTS_HEADER, line), ["drinker", "bar"], strict)


def parse_likes(lines: DataFrame, strict: bool = False, line: str = "line") -> DataFrame:
    """``(drinker, beer)`` rows of the kept likes lines."""
    return _kept(pairs_with_reason(lines, ["drinker", "beer"], LIKES_HEADER, line), ["drinker", "beer"], strict)


def rejected_lines(sells: DataFrame, frequents: DataFrame, likes: DataFrame, line: str = "line") -> DataFrame:
    """``(source, line, reason)`` for every line of the three files that is not kept."""
    parts = [
        sells_with_reason(sells, line).select(F.lit("sells").alias("source"), "line", "reason"),
        pairs_with_reason(frequents, ["drinker", "bar"], FREQUENTS_HEADER, line).select(
            F.lit("frequents").alias("source"), "line", "reason"
        ),
        pairs_with_reason(likes, ["drinker", "beer"], LIKES_HEADER, line).select(
            F.lit("likes").alias("source"), "line", "reason"
        ),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("reason").isNotNull())


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of delimited files as a one-column ``line`` table."""
    return spark.read.text(path).withColumnRenamed("value", "line")
