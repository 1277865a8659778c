"""Prediction of a period's settled value from an early published estimate.

Early estimates are based on few sites and have a multiplicative bias that shrinks with capture
age. The model is the median ratio of settled to captured value in each 15-minute age bin. The
median is robust to spikes and outages that appear in only one of the two values.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, isnotnull, lit

from heliolake import settled
from heliolake.forecasting.backtests import HOLD_OUT_FROM
from heliolake.functions import utc
from heliolake.models.day_ahead import split_by_time
from heliolake.models.quantiles import compute_shrunk_quantiles
from heliolake.revisions.accuracy import (
    EARLY_STAGE,
    capture_age,
    join_captures_to_settled,
)
from heliolake.schemas import PERIOD_KEY
from heliolake.sources.tables import read_tables

_AGE_BIN_SECONDS = 15 * utc.MINUTE
_NUM_AGE_BINS = EARLY_STAGE // _AGE_BIN_SECONDS + 1


def fit_settlement_ratios(training: DataFrame) -> list[float]:
    """Estimate the median settled-to-captured ratio per age bin, or 1 without any valid samples."""
    ratio = col("settled_mw") / col("generation_mw")
    valid_samples = training.filter(
        (col("generation_mw") > 0) & isnotnull("settled_mw")
    )
    return [
        median
        for [median] in compute_shrunk_quantiles(
            valid_samples, ratio, _age_bin(), _NUM_AGE_BINS, [0.5], 1.0
        )
    ]


def predict_settled(
    vintages: DataFrame, periods: DataFrame, hold_out_from: datetime
) -> DataFrame:
    """Train on early captures of periods before ``hold_out_from``, and predict the held-out ones."""
    early_captures = settled.get_published_captures(vintages).filter(
        capture_age() <= EARLY_STAGE
    )
    samples = join_captures_to_settled(
        early_captures, periods, "generation_mw", how="left"
    )
    training, held_out = split_by_time(samples, hold_out_from)
    prediction = col("generation_mw") * lit(fit_settlement_ratios(training))[_age_bin()]
    return held_out.select(
        *PERIOD_KEY,
        "captured_at_utc",
        col("generation_mw").alias("captured_mw"),
        "settled_mw",
        greatest(prediction, lit(0.0)).alias("predicted_mw"),
    )


def settled_value_model(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Train a model on early published estimates, and predict the held-out settled values."""
    vintages, periods = read_tables(spark, data_dir, "vintages", "generation_periods")
    return predict_settled(vintages, periods, hold_out_from)


def _age_bin() -> Column:
    return greatest(floor(capture_age() / _AGE_BIN_SECONDS), lit(0)).cast("int")
