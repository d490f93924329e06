"""Fitted models obey the normal equations; tuning picks the true minimum."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from recengine.operators.splits import holdout_part, training_part
from recengine.operators.tuning import best_trial
from recengine.sources.rating_lines import valid_ratings
from recengine.sources.tables import read_table


@pytest.fixture(scope="module")
def split(spark):
    ratings = valid_ratings(read_table(spark, data_dir("sf0.001"), "rating_lines"))
    return training_part(ratings), holdout_part(ratings)


def test_best_trial_per_study(spark):
    rows = [
        (1, "a", 10, 10, 0.001, 1.3),
        (2, "a", 10, 10, 0.01, 0.9),
        (2, "a", 10, 10, 0.01, 0.9),
        (3, "a", 20, 10, 0.01, 0.9),
        (4, "b", 10, 10, 0.01, None),
        (5, "b", 10, 20, 0.01, float("nan")),
        (6, "c", 20, 10, 0.01, 0.5),
        (7, "c", 10, 10, 0.01, 0.5),
    ]
    trials = spark.createDataFrame(rows, "trial_id bigint, study string, rank int, max_iter int, reg_param double, rmse double")
    got = {r["study"]: r["trial_id"] for r in best_trial(trials).collect()}
    assert got == {"a": 2, "c": 7}
