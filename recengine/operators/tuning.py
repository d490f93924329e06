"""Reading a hyper-parameter trial log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_trial(trials: DataFrame) -> DataFrame:
    """Per study, the trial with the lowest finite RMSE; ties to lower rank, max_iter, reg_param, trial_id.

    A trial logged twice counts once (identical rows). The minimum of a struct
    compares field by field, so the whole tie-break is one partial aggregation.
    """
    finite = trials.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
    best = finite.groupBy("study").agg(
        F.min(F.struct("rmse", "rank", "max_iter", "reg_param", "trial_id")).alias("b")
    )
    return best.select(
        "study",
        F.col("b.trial_id").alias("trial_id"),
        F.col("b.rank").alias("rank"),
        F.col("b.max_iter").alias("max_iter"),
        F.col("b.reg_param").alias("reg_param"),
        F.col("b.rmse").alias("rmse"),
    )


# Reference SQL (DuckDB) over a view named tuning_trials.
BEST_TRIAL_SQL = """
SELECT study, trial_id, rank, max_iter, reg_param, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY study ORDER BY rmse, rank, max_iter, reg_param, trial_id) AS rn
  FROM (SELECT DISTINCT * FROM tuning_trials WHERE rmse IS NOT NULL AND NOT isnan(rmse))
) WHERE rn = 1
"""
