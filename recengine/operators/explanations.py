"""Why a product is recommended: the products a user rated that add most to its score.

A user's vector is the least-squares solution x for their ratings, so the score of a product with vector
y falls apart into one part per rating: y solved against the user's normal equations, times the rated
product's vector and its rating. A recommendation costs one small solve. The parts are one row for each
recommended and rated product of a user, as many rows as ratings times the length of a list; only the best
few of each recommendation outlive the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recengine.functions.vectors import dot
from recengine.operators.factors import factor_rank, normal_equations, solve_normal_equations

# Contributions that differ less than this many decimals show tie, and those that show none don't count.
DECIMALS = 9


def explain_recommendations(
    recommended: DataFrame, ratings: DataFrame, product_factors: DataFrame, k: int = 3, reg: float = 0.01
) -> DataFrame:
    """The ``k`` rated products with the largest positive contribution to each recommended pair's score.

    ``recommended`` holds (user_id, product_id), ``ratings`` (user_id, product_id, rating) without
    nulls; repeated ratings add up. The recommended product itself is never its own reason. Returns
    user_id, product_id, reason_rank, reason_product_id, contribution and score; pairs without a
    reason, without ratings of their user or with an unknown product have no row.
    """
    rank = factor_rank(product_factors)
    vectors = product_factors.select(F.col("id").cast("int").alias("product_id"), F.col("features").cast("array<double>").alias("y"))
    sums = normal_equations(ratings, "user_id", "product_id", product_factors, rank)
    # The right-hand side of the user's own solution gives the score; the product's vector takes its place.
    own = F.array(*(F.col(f"b_{i}") for i in range(rank)))
    pairs = recommended.select("user_id", "product_id").distinct().join(sums, "user_id").join(vectors, "product_id")
    pairs = pairs.withColumn("pair", F.struct("user_id", "product_id", own.alias("own")))
    pairs = pairs.withColumns({f"b_{i}": F.get("y", i) for i in range(rank)}).drop("user_id", "product_id", "y")
    solved = solve_normal_equations(pairs, "pair", reg, rank).select("pair.*", F.col("features").alias("z"))
    solved = solved.select("user_id", "product_id", "z", dot("z", "own").alias("score"))

    rated = ratings.groupBy("user_id", "product_id").agg(F.sum("rating").alias("rating")).join(vectors, "product_id")
    reasons = solved.join(rated.withColumnRenamed("product_id", "reason_product_id"), "user_id")
    contribution = dot("z", "y") * F.col("rating")
    reasons = reasons.where("product_id <> reason_product_id").withColumn("contribution", contribution).where(F.col("contribution") > 10.0**-DECIMALS)
    best = Window.partitionBy("user_id", "product_id").orderBy(F.round("contribution", DECIMALS).desc(), "reason_product_id")
    return reasons.withColumn("reason_rank", F.row_number().over(best)).where(F.col("reason_rank") <= k).select(
        "user_id", "product_id", "reason_rank", "reason_product_id", "contribution", "score"
    )
