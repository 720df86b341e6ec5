"""Model evaluation metrics, returned as single-row DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from dealmill.functions.columns import ColumnOrName, as_column
from dealmill.functions.measures import tally

SCORE_DECIMALS = 4


def compute_ranking_metrics(
    df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute the number of ``cases``, the ``auc``, and the predicted and observed positive rates.

    ``auc`` is the probability that a positive ranks above a negative, with ties counted as half. It
    is computed from a histogram of rounded probabilities, so at most 10,001 rows are ranked.
    """
    histogram = df.groupBy(F.round(probability_col, SCORE_DECIMALS).alias("score")).agg(
        count_if(label_col).alias("hits"),
        count_if(~col(label_col)).alias("misses"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("score")) - col("misses") / 2
    num_cases = tally(col("hits") + col("misses"))
    num_pairs = F.sum("hits").cast("double") * F.sum("misses")
    return histogram.withColumn("outscored", negatives_below).agg(
        num_cases.alias("cases"),
        try_divide(F.sum(col("hits") * col("outscored")), num_pairs).alias("auc"),
        try_divide(F.sum("expected"), num_cases).alias("predicted_share"),
        try_divide(F.sum("hits"), num_cases).alias("observed_share"),
    )


def compute_mae(
    df: DataFrame, actual_col: str, prediction_col: str, baseline: ColumnOrName
) -> DataFrame:
    """Compute the number of ``cases`` and the mean absolute error of the model and a baseline."""
    actual = col(actual_col).cast("double")
    return df.withColumn("guess", as_column(baseline)).agg(
        count("*").alias("cases"),
        avg(F.abs(actual - col(prediction_col))).alias("model_error"),
        avg(F.abs(actual - col("guess"))).alias("baseline_error"),
    )
