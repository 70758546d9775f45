"""Bar, beer and drinker jobs over the three header-less line files.

``sells`` lines are ``bar,beer,price``, ``frequents`` lines ``drinker,bar`` and
``likes`` lines ``drinker,beer``. All names are compared as exact text. Each
job has a DataFrame-level function (typed rows in, result out) and a ``*_job``
function that reads the tables below a folder, runs it and performs the job's
writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import bipartite_start, connected_components, pagerank
from quarry.operators.relational import count_if_all, top_k_per_group
from quarry.operators.suggest import best_new_items
from quarry.session import cut_lineage, read_table, run_folder
from quarry.sources.delimited import parse_frequents, parse_likes, parse_sells, rejected_lines
from quarry.sources.sinks import write_tsv

# --------------------------------------------------------------------------- core


def cheap_brand_bars(sells: DataFrame, prefix: str = "Bud", cap: int = 5) -> DataFrame:
    """Per bar, the number of brand lines, unless any brand line costs more than ``cap``.

    A brand line's beer starts with ``prefix`` (case-sensitive). Only brand lines
    can veto a bar, the cap is inclusive, and repeated lines count.
    """
    brand = sells.where(F.startswith(F.col("beer"), F.lit(prefix)))
    return count_if_all(brand, ["bar"], "price", cap, out="count").select("bar", F.col("count").cast("bigint"))


def avg_price_by_bar(sells: DataFrame) -> DataFrame:
    """Mean price per bar with true division, repeated lines counted."""
    return sells.groupBy("bar").agg(F.avg(F.col("price").cast("double")).alias("average_price"))


def drinkers_without_likes(frequents: DataFrame, likes: DataFrame) -> DataFrame:
    """Distinct bar-goers who are the drinker of no likes line."""
    goers = frequents.select("drinker").distinct()
    return goers.join(likes.select("drinker").distinct(), "drinker", "left_anti")


def liked_and_available(likes: DataFrame, frequents: DataFrame, sells: DataFrame) -> DataFrame:
    """Distinct ``(drinker, beer)``: a liked beer sold at some bar the drinker visits.

    Each visit takes the drinker's liked beers along to the bar as one array, and
    keeps those on its menu. So there is a row per visit, not one per visit and beer.
    """
    liked = likes.groupBy("drinker").agg(F.collect_set("beer").alias("beers"))
    menus = sells.groupBy("bar").agg(F.collect_set("beer").alias("menu"))
    visits = frequents.select("drinker", "bar").distinct().join(liked, "drinker").join(menus, "bar")
    return visits.select("drinker", F.explode(F.array_intersect("beers", "menu")).alias("beer")).distinct()


def bar_beer_menu(sells: DataFrame) -> DataFrame:
    """Per bar: sorted distinct beers, line count and price range."""
    return sells.groupBy("bar").agg(
        F.sort_array(F.collect_set("beer")).alias("beers"),
        F.count(F.lit(1)).alias("num_lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def beer_demand_supply(likes: DataFrame, sells: DataFrame) -> DataFrame:
    """Per beer: distinct drinkers liking it, distinct bars selling it, mean price."""
    demand = likes.groupBy("beer").agg(F.count_distinct("drinker").alias("num_drinkers"))
    supply = sells.groupBy("beer").agg(
        F.count_distinct("bar").alias("num_bars"), F.avg(F.col("price").cast("double")).alias("avg_price")
    )
    return demand.join(supply, "beer", "full").select(
        "beer",
        F.coalesce("num_drinkers", F.lit(0)).cast("bigint").alias("num_drinkers"),
        F.coalesce("num_bars", F.lit(0)).cast("bigint").alias("num_bars"),
        "avg_price",
    )


def recommend_beers(likes: DataFrame, k: int = 10) -> DataFrame:
    """Per drinker, the ``k`` beers most like those they already like.

    Two beers are alike by the number of drinkers who like both over the root of
    the product of their numbers of drinkers. A new beer scores the sum over all
    beers that the drinker likes. Beers are numbered in name order, so ties go to
    the first name.
    """
    liked = likes.where("drinker IS NOT NULL AND beer IS NOT NULL").select("drinker", "beer").distinct()
    in_order = liked.select("beer").distinct().repartitionByRange("beer").sortWithinPartitions("beer")
    names = cut_lineage(in_order.withColumn("item", F.monotonically_increasing_id()))
    owners = liked.join(names, "beer").groupBy(F.col("drinker").alias("owner")).agg(F.collect_list("item").alias("items"))
    return best_new_items(owners, k).join(names, "item").select(F.col("owner").alias("drinker"), "pos", "beer", "score")


def bar_communities(frequents: DataFrame) -> DataFrame:
    """Connected groups of drinkers and bars linked by visits.

    Node ids carry a kind prefix that sorts bars ('0') before drinkers ('1'),
    so the smallest id of a component is its smallest bar name.
    """
    edges = frequents.select(
        F.concat(F.lit("1"), F.col("drinker")).alias("src"), F.concat(F.lit("0"), F.col("bar")).alias("dst")
    )
    comps = connected_components(edges)
    return comps.select(
        F.when(F.startswith("node", F.lit("0")), F.lit("bar")).otherwise(F.lit("drinker")).alias("kind"),
        F.substring("node", 2, 1 << 30).alias("name"),
        F.substring("component", 2, 1 << 30).alias("component"),
    )


def beer_popularity_rank(likes: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of beers on the symmetric drinker-beer graph of distinct likes.

    Drinkers and beers are numbered first, so the many steps join and shuffle numbers, not names.
    """
    pairs = likes.select(
        F.concat(F.lit("d"), F.col("drinker")).alias("d"), F.concat(F.lit("b"), F.col("beer")).alias("b")
    ).distinct()
    names = pairs.select(F.col("d").alias("name")).unionByName(pairs.select(F.col("b").alias("name"))).distinct()
    names = cut_lineage(names.withColumn("node", F.monotonically_increasing_id()))
    numbered = cut_lineage(
        pairs.join(names.toDF("d", "src"), "d").join(names.toDF("b", "dst"), "b").select("src", "dst")
    )
    back = numbered.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    edges = numbered.withColumn("__drinker", F.lit(True)).unionByName(back.withColumn("__drinker", F.lit(False)))
    comps = connected_components(numbered)
    sided = edges.join(comps.withColumnRenamed("node", "src"), "src")
    start = bipartite_start(sided, "__drinker", "component", damping)
    ranks = pagerank(edges.select("src", "dst"), damping=damping, initial=start)
    return ranks.join(names.where(F.startswith("name", F.lit("b"))), "node").select(
        F.substring("name", 2, 1 << 30).alias("beer"), F.col("score")
    )


def approx_distinct_drinkers_per_bar(frequents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drinkers per bar (a fixed-size sketch per bar)."""
    return frequents.groupBy("bar").agg(
        F.approx_count_distinct("drinker", rsd).cast("bigint").alias("approx_drinkers")
    )


# --------------------------------------------------------------------------- jobs


def _sells(spark: SparkSession, root: str) -> DataFrame:
    return parse_sells(read_table(spark, root, "sells"))


def _frequents(spark: SparkSession, root: str) -> DataFrame:
    return parse_frequents(read_table(spark, root, "frequents"))


def _likes(spark: SparkSession, root: str) -> DataFrame:
    return parse_likes(read_table(spark, root, "likes"))


def _written(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None, header: list[str] | None) -> DataFrame:
    """Materialise ``df`` once, write it as TSV (with a header when given) and return it."""
    result = cut_lineage(df)
    write_tsv(result, out_dir or run_folder(spark, job), header=header is not None, header_names=header)
    return result


def parse_sells_job(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Typed sells rows; malformed lines dropped (or a failure in strict mode)."""
    return parse_sells(read_table(spark, root, "sells"), strict=strict)


def rejected_bar_lines_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Malformed lines of the three bar files with a reason, written to a quarantine folder."""
    rejects = rejected_lines(
        read_table(spark, root, "sells"), read_table(spark, root, "frequents"), read_table(spark, root, "likes")
    )
    path = out_dir or run_folder(spark, "quarantine/bar_lines")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def cheap_brand_bars_job(
    spark: SparkSession, root: str, prefix: str = "Bud", cap: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Cheap brand bars, written as unquoted tab-separated ``bar, count`` lines without header."""
    return _written(spark, cheap_brand_bars(_sells(spark, root), prefix, cap), "cheap_brand_bars", out_dir, None)


def avg_price_by_bar_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Average price per bar, written as TSV with the header ``Bar, Average_price``."""
    return _written(
        spark, avg_price_by_bar(_sells(spark, root)), "avg_price_by_bar", out_dir, ["Bar", "Average_price"]
    )


def drinkers_without_likes_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Drinkers who like nothing, written as TSV with the header ``Drinker``."""
    df = drinkers_without_likes(_frequents(spark, root), _likes(spark, root))
    return _written(spark, df, "drinkers_without_likes", out_dir, ["Drinker"])


def liked_and_available_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Liked beers available at a visited bar, written as TSV with the header ``Drinker, Beer``."""
    df = liked_and_available(_likes(spark, root), _frequents(spark, root), _sells(spark, root))
    return _written(spark, df, "liked_and_available", out_dir, ["Drinker", "Beer"])


def bar_beer_menu_job(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's distinct beers, line count and price range."""
    return bar_beer_menu(_sells(spark, root))


def beer_demand_supply_job(spark: SparkSession, root: str) -> DataFrame:
    """Per beer, drinkers liking it against bars selling it and their mean price."""
    return beer_demand_supply(_likes(spark, root), _sells(spark, root))


def recommend_beers_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten new beers for each drinker, by what they like."""
    return recommend_beers(_likes(spark, root))


def bar_communities_job(spark: SparkSession, root: str) -> DataFrame:
    """Drinkers and bars split into groups connected by visits."""
    return bar_communities(_frequents(spark, root))


def beer_popularity_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Beers ranked by PageRank on the who-likes-what graph."""
    return beer_popularity_rank(_likes(spark, root))


def approx_distinct_drinkers_per_bar_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct drinkers per bar."""
    return approx_distinct_drinkers_per_bar(_frequents(spark, root))


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw line tables (views sells, frequents, likes) stating
# what each job returns; the tests compare the jobs with it.

PARSED_BAR_LINES_SQL = r"""
WITH sells_split AS (
  SELECT line, string_split(line, ',') AS f FROM sells
), sells_parsed AS (
  SELECT f[1] AS bar, f[2] AS beer, regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS p
  FROM sells_split WHERE len(f) = 3 AND line <> 'bar,beer,price'
), parsed_sells AS (
  SELECT bar, beer, CAST(p AS INTEGER) AS price FROM sells_parsed
  WHERE regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS INTEGER) IS NOT NULL
), parsed_frequents AS (
  SELECT string_split(line, ',')[1] AS drinker, string_split(line, ',')[2] AS bar FROM frequents
  WHERE len(string_split(line, ',')) = 2 AND line <> 'drinker,bar'
), parsed_likes AS (
  SELECT string_split(line, ',')[1] AS drinker, string_split(line, ',')[2] AS beer FROM likes
  WHERE len(string_split(line, ',')) = 2 AND line <> 'drinker,beer'
)
"""

PARSE_SELLS_SQL = PARSED_BAR_LINES_SQL + "SELECT bar, beer, price FROM parsed_sells"

CHEAP_BRAND_BARS_SQL = PARSED_BAR_LINES_SQL + """
SELECT bar, CAST(count(*) AS BIGINT) AS count FROM parsed_sells
WHERE starts_with(beer, 'Bud') GROUP BY bar HAVING max(price) <= 5
"""

AVG_PRICE_BY_BAR_SQL = PARSED_BAR_LINES_SQL + """
SELECT bar, avg(CAST(price AS DOUBLE)) AS average_price FROM parsed_sells GROUP BY bar
"""

RECOMMEND_BEERS_SQL = PARSED_BAR_LINES_SQL + """
, liked AS (SELECT DISTINCT drinker, beer FROM parsed_likes),
fans AS (SELECT beer, count(*) AS n FROM liked GROUP BY beer),
alike AS (
  SELECT a.beer, b.beer AS other, count(*) / sqrt(any_value(f.n)::DOUBLE * any_value(g.n)) AS s
  FROM liked a JOIN liked b ON a.drinker = b.drinker AND a.beer <> b.beer
  JOIN fans f ON f.beer = a.beer JOIN fans g ON g.beer = b.beer GROUP BY ALL),
scored AS (
  SELECT l.drinker, s.beer, round(sum(s.s), 9) AS score FROM liked l JOIN alike s ON s.other = l.beer
  WHERE NOT EXISTS (SELECT 1 FROM liked x WHERE x.drinker = l.drinker AND x.beer = s.beer) GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY drinker ORDER BY score DESC, beer) AS pos FROM scored)
SELECT drinker, pos, beer, score FROM placed WHERE pos <= 10"""

DRINKERS_WITHOUT_LIKES_SQL = PARSED_BAR_LINES_SQL + """
SELECT DISTINCT drinker FROM parsed_frequents
WHERE drinker NOT IN (SELECT drinker FROM parsed_likes)
"""

LIKED_AND_AVAILABLE_SQL = PARSED_BAR_LINES_SQL + """
SELECT DISTINCT l.drinker, l.beer FROM parsed_likes l
JOIN parsed_sells s ON s.beer = l.beer
JOIN parsed_frequents f ON f.drinker = l.drinker AND f.bar = s.bar
"""

BAR_BEER_MENU_SQL = PARSED_BAR_LINES_SQL + """
SELECT bar, list_sort(list_distinct(list(beer))) AS beers, CAST(count(*) AS BIGINT) AS num_lines,
       min(price) AS min_price, max(price) AS max_price
FROM parsed_sells GROUP BY bar
"""

BEER_DEMAND_SUPPLY_SQL = PARSED_BAR_LINES_SQL + """
, demand AS (SELECT beer, count(DISTINCT drinker) AS n FROM parsed_likes GROUP BY beer)
, supply AS (SELECT beer, count(DISTINCT bar) AS n, avg(CAST(price AS DOUBLE)) AS p FROM parsed_sells GROUP BY beer)
SELECT coalesce(d.beer, s.beer) AS beer, CAST(coalesce(d.n, 0) AS BIGINT) AS num_drinkers,
       CAST(coalesce(s.n, 0) AS BIGINT) AS num_bars, s.p AS avg_price
FROM demand d FULL OUTER JOIN supply s ON d.beer = s.beer
"""

REJECTED_BAR_LINES_SQL = r"""
WITH s AS (SELECT line, string_split(line, ',') AS f FROM sells)
SELECT 'sells' AS source, line,
       CASE WHEN line = 'bar,beer,price' THEN 'header' WHEN len(f) <> 3 THEN 'arity' ELSE 'price' END AS reason
FROM s
WHERE line = 'bar,beer,price' OR len(f) <> 3
   OR NOT regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
   OR TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS INTEGER) IS NULL
UNION ALL
SELECT 'frequents', line, CASE WHEN line = 'drinker,bar' THEN 'header' ELSE 'arity' END
FROM frequents WHERE line = 'drinker,bar' OR len(string_split(line, ',')) <> 2
UNION ALL
SELECT 'likes', line, CASE WHEN line = 'drinker,beer' THEN 'header' ELSE 'arity' END
FROM likes WHERE line = 'drinker,beer' OR len(string_split(line, ',')) <> 2
"""
