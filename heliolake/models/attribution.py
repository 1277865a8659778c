"""Feature attribution for the output model's forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, expr, lit, when

from heliolake.forecasting.backtests import HOLD_OUT_FROM
from heliolake.functions.errors import mae
from heliolake.models.day_ahead import read_samples, split_by_time
from heliolake.models.output_model import OutputModel
from heliolake.models.terms import CALENDAR_FEATURES, WEATHER_FEATURES

_ATTRIBUTION_FEATURES = (*WEATHER_FEATURES, *CALENDAR_FEATURES)


def compute_feature_attributions(
    model: OutputModel, training: DataFrame, df: DataFrame
) -> DataFrame:
    """Measure how ablating each feature changes the daylight forecasts for ``df``.

    The feature is replaced by its mean over the daylight rows of ``training``. Its contribution is
    the full forecast minus the ablated one, and ``mae_increase_mw`` is the resulting rise in MAE.
    Correlated features compensate for each other, so individual scores understate their joint effect.
    """
    is_daylight = col("shortwave_radiation") > 0
    means = (
        training.filter(is_daylight)
        .selectExpr(*[f"avg({name})" for name in _ATTRIBUTION_FEATURES])
        .first()
    )
    masked_features = {
        name: when(expr(f"input = '{name}'"), mean).otherwise(col(name))
        for name, mean in zip(_ATTRIBUTION_FEATURES, means)
        if mean is not None
    }
    ablation_samples = (
        model.predict(df.filter(is_daylight), "full_mw")
        .withColumn("input", explode(lit(list(_ATTRIBUTION_FEATURES))))
        .withColumns(masked_features)
    )
    full = col("full_mw")
    ablated = col("without_mw")
    actual = col("generation_mw")
    feature_kind = when(col("input").isin(*CALENDAR_FEATURES), "calendar").otherwise(
        "weather"
    )
    return (
        model.predict(ablation_samples, "without_mw")
        .groupBy("input", feature_kind.alias("kind"))
        .agg(
            count("*").alias("samples"),
            avg(full - ablated).alias("mean_contribution_mw"),
            mae(full - ablated).alias("mean_abs_contribution_mw"),
            (mae(ablated - actual) - mae(full - actual)).alias("mae_increase_mw"),
        )
    )


def feature_attribution(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Compute each weather and calendar feature's contribution to the held-out forecasts."""
    training, held_out = split_by_time(read_samples(spark, data_dir), hold_out_from)
    return compute_feature_attributions(OutputModel.train(training), training, held_out)
