"""Factor models: save and load, validation, and least-squares steps checked against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, plan_text
from recengine.operators.factors import FactorModel, als_sweeps, solve_user_factors, validate_factor_model
from recengine.session import run_folder
from recengine.sources.rating_records import clean_ratings
from recengine.sources.tables import read_table

SCHEMA = "id bigint, features array<float>"


def _given(spark, folder):
    return FactorModel.from_tables(read_table(spark, folder, "user_factors"), read_table(spark, folder, "product_factors"))


def _numpy_solve(ratings, vectors, key, other, reg):
    groups = {}
    for r in ratings:
        groups.setdefault(r[key], []).append((np.array(vectors[r[other]], dtype=float), r["rating"]))
    out = {}
    for k, rows in groups.items():
        y = np.array([v for v, _ in rows])
        b = np.array([x for _, x in rows])
        out[k] = np.linalg.solve(y.T @ y + reg * len(rows) * np.eye(y.shape[1]), y.T @ b)
    return out


def test_save_and_load_round_trip(spark):
    model = _given(spark, data_dir("sf0.001"))
    path = run_folder(spark, "model-test")
    model.save(path)
    loaded = FactorModel.load(spark, path)
    assert sorted(map(tuple, loaded.sides().collect())) == sorted(map(tuple, model.sides().collect()))
    with pytest.raises(Exception):
        model.save(path)
    model.save(path, overwrite=True)
    with pytest.raises(Exception):
        FactorModel.load(spark, path + "-missing").user_factors.count()


def test_validation_flags_bad_vectors(spark):
    users = spark.createDataFrame(
        [(1, [0.0, 0.0]), (1, [1.0, 2.0]), (2, None), (3, [float("nan"), 1.0]), (4, [1.0])], SCHEMA
    )
    products = spark.createDataFrame([(10, [1.0, 2.0])], SCHEMA)
    rows = {r["side"]: r for r in validate_factor_model(FactorModel(users, products), rank=2).collect()}
    u, p = rows["user"], rows["product"]
    assert (u["vectors"], u["distinct_ids"], u["min_length"], u["max_length"]) == (5, 4, 1, 2)
    assert (u["null_vectors"], u["bad_vectors"], u["zero_vectors"], u["valid"]) == (1, 1, 1, False)
    assert p["valid"] is True


def test_solve_user_factors_matches_numpy(spark):
    folder = data_dir("sf0.001")
    ratings = clean_ratings(read_table(spark, folder, "rating_records"))
    products = read_table(spark, folder, "product_factors")
    got = {r["user_id"]: np.array(r["features"]) for r in solve_user_factors(ratings, products, 0.01).collect()}
    vectors = {r["id"]: r["features"] for r in products.collect()}
    rows = [r for r in ratings.collect() if r["product_id"] in vectors]
    want = _numpy_solve(rows, vectors, "user_id", "product_id", 0.01)
    assert set(got) == set(want)
    for k, x in want.items():
        assert np.max(np.abs(got[k] - x)) <= 1e-6 * max(np.max(np.abs(x)), 1e-12)


def test_two_sweeps_match_numpy(spark):
    folder = data_dir("sf0.001")
    ratings = clean_ratings(read_table(spark, folder, "rating_records"))
    model = _given(spark, folder)
    users, products = als_sweeps(ratings, model, sweeps=2, reg=0.01)
    u = {r["id"]: np.array(r["features"], dtype=float) for r in model.user_factors.collect()}
    p = {r["id"]: np.array(r["features"], dtype=float) for r in model.product_factors.collect()}
    rows = [r for r in ratings.collect() if r["user_id"] in u and r["product_id"] in p]
    for _ in range(2):
        u.update(_numpy_solve(rows, p, "user_id", "product_id", 0.01))
        p.update(_numpy_solve(rows, u, "product_id", "user_id", 0.01))
    got_u = {r["id"]: np.array(r["features"]) for r in users.collect()}
    got_p = {r["id"]: np.array(r["features"]) for r in products.collect()}
    assert set(got_u) == set(u) and set(got_p) == set(p)
    for want, got in ((u, got_u), (p, got_p)):
        for k, x in want.items():
            assert np.max(np.abs(got[k] - x)) <= 1e-6 * max(np.max(np.abs(x)), 1e-9) + 1e-12


def test_hot_product_is_aggregated_not_gathered(spark):
    ratings = spark.range(5000).select(
        (F.col("id") % 50).cast("int").alias("user_id"), F.lit(7).alias("product_id"), F.lit(4.0).alias("rating")
    )
    products = spark.createDataFrame([(7, [0.5, 0.25])], SCHEMA)
    plan = plan_text(solve_user_factors(ratings, products))
    assert "partial_sum" in plan


def test_a_save_that_stops_halfway_leaves_the_old_model(spark, scratch):
    from recengine.operators.factors import FactorModel

    schema = "id bigint, features array<float>"
    old = spark.createDataFrame([(1, [1.0])], schema)
    FactorModel.from_tables(old, old).save(f"{scratch}/model")
    broken = old.selectExpr("id", "array(cast(raise_error('made-up fault') as float)) AS features")
    try:
        FactorModel(old.selectExpr("id + 1 AS id", "features"), broken).save(f"{scratch}/model", overwrite=True)
    except Exception as fault:
        assert "made-up fault" in str(fault)
    assert {r.id for r in FactorModel.load(spark, f"{scratch}/model").sides().collect()} == {1}
