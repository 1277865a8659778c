"""80% prediction intervals for the day-ahead forecast.

The output model's errors depend mostly on the predicted yield: zero at night, and largest under
broken cloud. Intervals are therefore estimated from training residuals binned by predicted yield.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, sqrt

from heliolake import settled
from heliolake.forecasting.backtests import HOLD_OUT_FROM
from heliolake.functions.literals import typed_literal
from heliolake.models.day_ahead import read_samples, split_by_time
from heliolake.models.output_model import OutputModel, clip_to_unit_interval
from heliolake.models.quantiles import compute_shrunk_quantiles

QUANTILES = {"p10_mw": 0.1, "p50_mw": 0.5, "p90_mw": 0.9}
_NUM_YIELD_BINS = 20


def compute_residual_quantiles(
    model: OutputModel, training: DataFrame
) -> list[list[float]]:
    """Compute the ``QUANTILES`` of actual minus predicted yield for each predicted-yield bin.

    Daylight bins are shrunk towards their pooled quantiles, so sparse bins still get an interval.
    """
    residual = clip_to_unit_interval(col("yield")) - _expected_yield()
    predictions = model.predict(settled.with_yield(training))
    probabilities = list(QUANTILES.values())
    night_quantiles = compute_shrunk_quantiles(
        predictions.filter(_yield_bin() == 0),
        residual,
        _yield_bin(),
        1,
        probabilities,
        0.0,
    )
    day_quantiles = compute_shrunk_quantiles(
        predictions.filter(_yield_bin() > 0),
        residual,
        _yield_bin() - 1,
        _NUM_YIELD_BINS,
        probabilities,
        0.0,
    )
    return night_quantiles + day_quantiles


def predict_intervals(training: DataFrame, df: DataFrame) -> DataFrame:
    """Fit a model on ``training`` and add the predicted output ``QUANTILES`` to ``df``."""
    model = OutputModel.train(training)
    residual_quantiles = typed_literal(
        compute_residual_quantiles(model, training), "array<array<double>>"
    )[_yield_bin()]
    return model.predict(df).withColumns(
        {
            name: clip_to_unit_interval(_expected_yield() + residual_quantiles[index])
            * col("capacity_mwp")
            for index, name in enumerate(QUANTILES)
        }
    )


def day_ahead_intervals(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast the held-out days with an 80% prediction interval per region and half-hour."""
    intervals = predict_intervals(
        *split_by_time(read_samples(spark, data_dir), hold_out_from)
    )
    return intervals.selectExpr(
        "region_id", "time", "generation_mw AS actual_mw", *QUANTILES
    )


def _expected_yield() -> Column:
    return col("predicted_mw") / col("capacity_mwp")


def _yield_bin() -> Column:
    """Bin the predicted yield. Bin 0 is zero output, and the square root narrows bins near zero."""
    return ceil(sqrt(_expected_yield()) * _NUM_YIELD_BINS).cast("int")
