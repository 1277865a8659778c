"""Point-in-time nowcasts for the three hours after each capture, using only data published by then.

The output model makes a base forecast from short-lead weather. The latest captured value gives
that forecast's current residual, and a small regression learns how much of the residual persists.
"""

import json
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from heliolake import settled
from heliolake.forecasting.backtests import HOLD_OUT_FROM
from heliolake.functions import utc
from heliolake.functions.errors import mae
from heliolake.models.day_ahead import build_day_ahead_samples, split_by_time
from heliolake.models.output_model import FEATURES, OutputModel, clip_to_unit_interval
from heliolake.models.scores import record_scores
from heliolake.operators.joins import lookup_join
from heliolake.operators.products import compute_gram_matrices
from heliolake.revisions.leakage import get_latest_figures
from heliolake.schemas import HISTORICAL_FORECAST
from heliolake.sources.lake import Lake
from heliolake.sources.scratch import materialize
from heliolake.sources.tables import read_tables

HORIZON = 3 * utc.HOUR
NOWCAST_FEATURES = (*FEATURES, "known_mw", "known_time")

_RESIDUAL = "coalesce(known_mw - expected_then_mw, 0) / capacity_mwp"
_SCALED_RESIDUAL = (
    f"{_RESIDUAL} * expected_mw / (coalesce(expected_then_mw, 0) + 0.05 * capacity_mwp)"
)
# Regression terms for the residual correction, normalised by capacity.
_TERMS = {
    "miss": f"IF(expected_mw > 0, {_RESIDUAL}, 0)",
    "scaled_miss": _SCALED_RESIDUAL,
    "fresh_scaled_miss": f"{_SCALED_RESIDUAL} * exp(-hours_ahead)",
}


def build_nowcast_samples(vintages: DataFrame, base_forecasts: DataFrame) -> DataFrame:
    """Pair the latest value in each supply point capture with every period within the horizon."""
    next_period_start = utc.ceil_to("captured_at_utc", utc.HALF_HOUR)
    known_time_forecasts = base_forecasts.selectExpr(
        "region_id", "time AS known_time", "expected_mw AS expected_then_mw"
    )
    latest_values = settled.filter_supply_points(get_latest_figures(vintages))
    target_periods = (
        lookup_join(
            latest_values, known_time_forecasts, ["region_id", "known_time"], "left"
        )
        .withColumn("offset", explode(lit(list(range(0, HORIZON, utc.HALF_HOUR)))))
        .withColumn("time", utc.shift(next_period_start, col("offset")))
        .withColumn("hours_ahead", utc.seconds_between("known_time", "time") / utc.HOUR)
    )
    return lookup_join(target_periods, base_forecasts, ["region_id", "time"])


def fit_persistence_weights(training: DataFrame) -> dict[str, float]:
    """Fit ridge weights that predict the base forecast's residual. All are 0 without samples."""
    target = (
        "least(greatest(actual_mw / capacity_mwp, 0), 1) - expected_mw / capacity_mwp"
    )
    valid_samples = training.filter(
        "actual_mw IS NOT NULL AND known_mw BETWEEN 0 AND capacity_mwp"
    )
    columns = [*_TERMS, "target"]
    terms = valid_samples.selectExpr(*_TERMS.values(), target).toDF(*columns)
    gram_matrix = sum(
        compute_gram_matrices(terms, columns, lit(0)).values(), np.eye(len(columns))
    )
    return dict(
        zip(
            _TERMS,
            np.linalg.solve(gram_matrix[:-1, :-1], gram_matrix[:-1, -1]).tolist(),
        )
    )


def nowcast_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    hold_out_from: datetime = HOLD_OUT_FROM,
) -> DataFrame:
    """Train and save a nowcast model, and predict the three hours after each held-out capture."""
    lake = Lake(spark, root)
    tables = ("vintages", "generation_periods", "weather_hours")
    vintages, periods, weather_hours = read_tables(spark, data_dir, *tables)
    base_samples = build_day_ahead_samples(
        periods, weather_hours, settled.Feed(HISTORICAL_FORECAST)
    )
    model = OutputModel.train(split_by_time(base_samples, hold_out_from)[0])
    base_forecasts = model.predict(base_samples, "expected_mw").selectExpr(
        "region_id",
        "time",
        "capacity_mwp",
        "shortwave_radiation AS radiation",
        "generation_mw AS actual_mw",
        "expected_mw",
    )
    samples = materialize(build_nowcast_samples(vintages, materialize(base_forecasts)))
    training, _ = split_by_time(samples, hold_out_from)
    weights = fit_persistence_weights(training)
    correction = {"inputs": NOWCAST_FEATURES, "terms": _TERMS, "weights": weights}
    model.save(lake, "nowcast", {"correction.json": json.dumps(correction, indent=2)})

    correction_sql = " + ".join(
        f"{weight!r}D * {_TERMS[name]}" for name, weight in weights.items()
    )
    prediction = clip_to_unit_interval(
        expr(f"expected_mw / capacity_mwp + {correction_sql}")
    ) * col("capacity_mwp")
    held_out = samples.filter(
        col("captured_at_utc") >= utc.timestamp_literal(hold_out_from)
    )
    held_out = held_out.withColumn("predicted_mw", prediction)
    record_scores(_evaluate_against_baselines(training, held_out), "nowcast", lake)
    value_cols = ("capacity_mwp", "known_mw", "actual_mw", "predicted_mw")
    return held_out.select("region_id", "captured_at_utc", "time", *value_cols)


def _evaluate_against_baselines(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Compute the MAE of the model and of the persistence and radiation-only baselines."""
    slope_sql = "try_divide(sum(radiation * actual_mw / capacity_mwp), sum(radiation * radiation))"
    slope = training.dropna(subset="actual_mw").selectExpr(slope_sql).first()[0] or 0.0
    actual = col("actual_mw")
    return held_out.agg(
        count(actual).alias("samples"),
        mae(col("predicted_mw") - actual).alias("mae_mw"),
        mae(col("known_mw") - actual).alias("persistence_mae_mw"),
        mae(slope * col("radiation") * col("capacity_mwp") - actual).alias(
            "radiation_mae_mw"
        ),
    )
