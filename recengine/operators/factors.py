"""Factor models: persistence, validation and least-squares half-steps.

A factor model is two tables, ``user_factors`` and ``product_factors``, each
``id BIGINT, features ARRAY<FLOAT>``; the score of a pair is the dot product
of its two vectors. Models fitted with :mod:`pyspark.ml` ALS convert to this
form, so saved models are plain Parquet that any later job can scan.

The least-squares steps solve, for every user (or product) with n ratings,
``(Y^T Y + lambda * n * I) x = Y^T r`` - the weighted-lambda regularisation
that Spark's ALS uses. The Gram matrix and right-hand side are built with one
grouped aggregation of per-rating outer products (rank*(rank+1)/2 + rank sums,
partially aggregated before the shuffle, so a best-selling product costs one
row per map task), and each small system is then solved with NumPy on Arrow
batches of aggregated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recengine.functions.vectors import has_bad_element, is_zero_vector
from recengine.session import shared_folder
from recengine.sinks.versions import current_version, save_version
from recengine.sources.tables import FACTORS

_KIND = "factor-model"


@dataclass
class FactorModel:
    user_factors: DataFrame
    product_factors: DataFrame

    @classmethod
    def from_tables(cls, user_factors: DataFrame, product_factors: DataFrame) -> FactorModel:
        def norm(df):
            ids = F.col("id").cast("long").alias("id")
            return df.select(ids, F.col("features").cast("array<float>").alias("features"))

        return cls(norm(user_factors), norm(product_factors))

    @classmethod
    def from_als(cls, model) -> FactorModel:
        """Convert a fitted :class:`pyspark.ml.recommendation.ALSModel`."""
        return cls.from_tables(model.userFactors, model.itemFactors)

    def save(self, path: str, overwrite: bool = False) -> None:
        """Save the model; refuse an existing one unless ``overwrite``."""

        def write(folder: str) -> None:
            self.user_factors.write.parquet(f"{folder}/user_factors")
            self.product_factors.write.parquet(f"{folder}/product_factors")

        save_version(self.user_factors.sparkSession, path, _KIND, write, overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a saved model; a missing or incomplete folder raises instead of returning nothing."""
        saved = current_version(spark, path, _KIND)
        users = spark.read.schema(FACTORS).parquet(f"{saved}/user_factors")
        products = spark.read.schema(FACTORS).parquet(f"{saved}/product_factors")
        return cls(users, products)

    def sides(self) -> DataFrame:
        """Both tables stacked with a ``side`` column ('user' or 'product')."""
        return self.user_factors.select(F.lit("user").alias("side"), "id", "features").unionByName(
            self.product_factors.select(F.lit("product").alias("side"), "id", "features")
        )


def validate_factors(factors: DataFrame, side: str, rank: int = 10) -> DataFrame:
    """One-row health check of a factor table: ids unique, one vector length, finite values."""
    features = F.col("features")
    stats = factors.agg(
        F.count("*").alias("vectors"),
        F.countDistinct("id").alias("distinct_ids"),
        F.min(F.when(features.isNotNull(), F.size(features))).cast("int").alias("min_length"),
        F.max(F.when(features.isNotNull(), F.size(features))).cast("int").alias("max_length"),
        F.count_if(features.isNull()).alias("null_vectors"),
        F.count_if(features.isNotNull() & has_bad_element(features)).alias("bad_vectors"),
        F.count_if(features.isNotNull() & is_zero_vector(features)).alias("zero_vectors"),
    )
    valid = (
        (F.col("distinct_ids") == F.col("vectors"))
        & F.coalesce((F.col("min_length") == rank) & (F.col("max_length") == rank), F.lit(False))
        & (F.col("null_vectors") == 0)
        & (F.col("bad_vectors") == 0)
    )
    return stats.select(F.lit(side).alias("side"), "*").withColumn("valid", valid)


def validate_factor_model(model: FactorModel, rank: int = 10) -> DataFrame:
    return validate_factors(model.user_factors, "user", rank).unionByName(
        validate_factors(model.product_factors, "product", rank)
    )


def factor_rank(factors: DataFrame) -> int:
    """The length that all vectors have; an error if they differ or there are none."""
    length = factors.where("features is not null").select(F.size("features").alias("n"))
    shortest, longest = length.agg(F.min("n"), F.max("n")).first()
    if not longest or shortest != longest:
        raise ValueError(f"factor vectors have {shortest} to {longest} elements")
    return int(longest)


def _upper_pairs(rank: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(rank) for j in range(i, rank)]


def normal_equations(ratings: DataFrame, key: str, other: str, other_factors: DataFrame, rank: int) -> DataFrame:
    """Per ``key``: n, the upper triangle of Y^T Y and Y^T r over its ratings against ``other`` vectors."""
    vectors = other_factors.select(F.col("id").alias(other), F.col("features").alias("_v"))
    joined = ratings.select(key, other, "rating").join(vectors, other)
    v = [F.get(F.col("_v"), i).cast("double") for i in range(rank)]
    sums = [F.sum(v[i] * v[j]).alias(f"g_{i}_{j}") for i, j in _upper_pairs(rank)]
    rhs = [F.sum(v[i] * F.col("rating")).alias(f"b_{i}") for i in range(rank)]
    return joined.groupBy(key).agg(F.count("*").alias("n"), *sums, *rhs)


def _solver(key: str, rank: int, reg: float):
    pairs = _upper_pairs(rank)
    iu = np.array([p[0] for p in pairs])
    ju = np.array([p[1] for p in pairs])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            n = batch.column("n").to_numpy(zero_copy_only=False).astype(np.float64)
            upper = np.stack([batch.column(f"g_{i}_{j}").to_numpy(zero_copy_only=False) for i, j in pairs], axis=1)
            gram = np.zeros((m, rank, rank))
            gram[:, iu, ju] = upper
            gram[:, ju, iu] = upper
            gram[:, np.arange(rank), np.arange(rank)] += (reg * n)[:, None]
            b = np.stack([batch.column(f"b_{i}").to_numpy(zero_copy_only=False) for i in range(rank)], axis=1)
            x = np.linalg.solve(gram, b[:, :, None])[:, :, 0]
            offsets = pa.array(np.arange(0, (m + 1) * rank, rank, dtype=np.int32))
            features = pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1), pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(key), features], names=[key, "features"])

    return solve


def solve_factors(
    ratings: DataFrame, key: str, other: str, other_factors: DataFrame, reg: float, rank: int | None = None
) -> DataFrame:
    """Least-squares vectors for every ``key`` with ratings, against fixed ``other`` vectors."""
    rank = rank or factor_rank(other_factors)
    return solve_normal_equations(normal_equations(ratings, key, other, other_factors, rank), key, reg, rank)


def combine_normal_equations(sums: DataFrame, key: str) -> DataFrame:
    """Add up the normal equations of each ``key``, such as those of several batches of ratings."""
    return sums.groupBy(key).agg(*(F.sum(c).alias(c) for c in sums.columns if c != key))


def solve_normal_equations(sums: DataFrame, key: str, reg: float, rank: int) -> DataFrame:
    """``key`` and its least-squares vector ``features`` from the sums of :func:`normal_equations`."""
    schema = T.StructType(
        [T.StructField(key, sums.schema[key].dataType), T.StructField("features", T.ArrayType(T.DoubleType()))]
    )
    return sums.mapInArrow(_solver(key, rank, reg), schema)


def solve_user_factors(ratings: DataFrame, product_factors: DataFrame, reg: float = 0.01) -> DataFrame:
    """One half-step of the factor fit: user vectors against the given product vectors."""
    return solve_factors(ratings, "user_id", "product_id", product_factors, reg)


def als_sweeps(
    ratings: DataFrame, model: FactorModel, sweeps: int = 2, reg: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Alternating least-squares sweeps from given vectors, in double precision.

    Ratings are restricted to known users and products. Each half-step is
    checkpointed to the shared folder so the lineage stays one step deep and a
    lost executor only recomputes the current step.
    """
    spark = ratings.sparkSession
    shared_folder(spark)
    rank = factor_rank(model.product_factors)
    users = model.user_factors.select("id", F.col("features").cast("array<double>").alias("features"))
    products = model.product_factors.select("id", F.col("features").cast("array<double>").alias("features"))
    known = (
        ratings.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .select("user_id", "product_id", "rating")
        .checkpoint(eager=True)
    )

    def refresh(old: DataFrame, solved: DataFrame, key: str) -> DataFrame:
        fresh = solved.select(F.col(key).cast("long").alias("id"), F.col("features").alias("_new"))
        merged = old.join(fresh, "id", "left").select("id", F.coalesce("_new", "features").alias("features"))
        return merged.checkpoint(eager=True)

    for _ in range(sweeps):
        users = refresh(users, solve_factors(known, "user_id", "product_id", products, reg, rank), "user_id")
        products = refresh(products, solve_factors(known, "product_id", "user_id", users, reg, rank), "product_id")
    return users, products
