"""Products whose raters overlap, for 'also rated' suggestions without a fitted model.

Counting the users who rated both of two products takes one row for each two products of a user. Users who
rated very many products would make single tasks of that work. So each user's products are dealt into
slices, and each two slices meet under a key of their own: a user with few products stays one small
group, and one with a million becomes many of the same size. No user or product is left out.

Where only pairs with two common raters or more are asked for, the users with most products needn't be
paired out in full. Each product carries a bit for each of them that rated it, so pairs found by way of
other users count them in. Of their own products, only those that a heavier user rated too are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Products that a slice holds on average.
SLICE = 256

# Users with most products that are counted by bits, at most 62.
HEAVIEST = 62


def _mark_heaviest(rated: DataFrame) -> DataFrame:
    """Add ``light``, 0 for rows of the heaviest users, and the product's ``heavy`` bits; drop rows that link nothing."""
    counts = rated.groupBy("user_id").agg(F.count("*").alias("n"))
    most = counts.orderBy(F.desc("n"), "user_id").limit(HEAVIEST)
    bits = most.select("user_id", F.row_number().over(Window.orderBy(F.desc("n"), "user_id")).alias("nth"))
    marked = rated.join(F.broadcast(bits), "user_id", "left")
    own = marked.where("nth is not null").groupBy("product_id").agg(F.bit_or(F.expr("shiftleft(1L, nth - 1)")).alias("heavy"))
    marked = marked.join(own, "product_id", "left").withColumn("heavy", F.coalesce("heavy", F.lit(0).cast("long")))
    # The lightest rater of a pair yields it, so a heavy user only needs what someone heavier rated too.
    marked = marked.where(F.expr("nth is null or (heavy & (shiftleft(1L, nth - 1) - 1)) <> 0"))
    return marked.select("user_id", "product_id", F.col("nth").isNull().cast("int").alias("light"), "heavy")


def count_common_raters(rated: DataFrame, slice_size: int = SLICE, fewest: int = 1) -> DataFrame:
    """``low, high, common_users`` for each two products that ``fewest`` users or more rated both.

    ``rated`` holds distinct (user_id, product_id).
    """
    if fewest > 1:
        rated = _mark_heaviest(rated)
    else:
        rated = rated.select("user_id", "product_id", F.lit(1).alias("light"), F.lit(0).cast("long").alias("heavy"))
    slices = F.ceil(F.count("*") / slice_size).cast("int").alias("slices")
    dealt = rated.join(rated.groupBy("user_id").agg(slices), "user_id")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("slices")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    meeting = [F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]
    products = F.collect_list(F.struct("own", "product_id", "heavy")).alias("products")
    groups = dealt.groupBy("user_id", "light", *meeting).agg(products)

    # Two products of one slice meet where it meets itself, and only there.
    left = groups.withColumn("left", F.explode("products"))
    apart = (F.col("first") == F.col("second")) | (F.col("right.own") != F.col("left.own"))
    pairs = left.withColumn("right", F.explode("products")).where((F.col("left.product_id") < F.col("right.product_id")) & apart)
    heavy = F.bit_count(F.col("left.heavy").bitwiseAND(F.col("right.heavy")))
    counts = pairs.groupBy(F.col("left.product_id").alias("low"), F.col("right.product_id").alias("high")).agg(
        (F.sum("light") + F.max(heavy)).alias("common_users")
    )
    return counts.where(F.col("common_users") >= fewest)


def also_rated(ratings: DataFrame, k: int = 10, fewest: int = 2) -> DataFrame:
    """For every product, the ``k`` others with the largest share of common raters.

    Similarity is the number of users who rated both products, at least ``fewest``, divided by those who
    rated one of them or both. Returns product_id, also_product_id, common_users, similarity and
    rec_rank, ties by the lower also_product_id. Repeated ratings count once, their values don't matter.
    """
    rated = ratings.select("user_id", "product_id").distinct()
    raters = rated.groupBy("product_id").agg(F.count("*").alias("raters"))
    links = count_common_raters(rated, fewest=fewest)
    for name in ("low", "high"):
        links = links.join(raters.select(F.col("product_id").alias(name), F.col("raters").alias(f"{name}_raters")), name)
    either = F.col("low_raters") + F.col("high_raters") - F.col("common_users")
    ways = F.array(F.struct(F.col("low").alias("a"), F.col("high").alias("b")), F.struct(F.col("high").alias("a"), F.col("low").alias("b")))
    found = links.select(F.inline(ways).alias("product_id", "also_product_id"), "common_users", (F.col("common_users") / either).alias("similarity"))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "also_product_id")
    return found.withColumn("rec_rank", F.row_number().over(best)).where(F.col("rec_rank") <= k)


def also_rated_sql(valid_ratings_sql: str) -> str:
    """Reference SQL (DuckDB) over a query of valid ratings: every two products of every user."""
    return f"""
WITH rated AS (SELECT DISTINCT user_id, product_id FROM ({valid_ratings_sql})),
raters AS (SELECT product_id, count(*) AS n FROM rated GROUP BY ALL),
links AS (SELECT a.product_id, b.product_id AS also_product_id, count(*) AS common_users
          FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL HAVING count(*) >= 2)
SELECT l.product_id, also_product_id, common_users, common_users / (a.n + b.n - common_users) AS similarity,
       CAST(row_number() OVER (PARTITION BY l.product_id ORDER BY common_users / (a.n + b.n - common_users) DESC, also_product_id) AS INTEGER) AS rec_rank
FROM links l JOIN raters a ON a.product_id = l.product_id JOIN raters b ON b.product_id = also_product_id
QUALIFY rec_rank <= 10
"""
