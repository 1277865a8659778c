"""Training, evaluation and serving of the output model on day-ahead weather forecasts."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    first,
    inline,
    isnotnull,
    lit,
    struct,
)

from heliolake import schemas, settled
from heliolake.forecasting.backtests import HOLD_OUT_FROM, SETUP_FEEDS, SETUPS
from heliolake.functions import utc
from heliolake.functions.errors import mae
from heliolake.models.output_model import OutputModel, Settings
from heliolake.models.scores import record_scores
from heliolake.models.terms import with_calendar_features
from heliolake.operators.joins import sort_merge_join, lookup_join
from heliolake.schemas import LIVE_FORECAST, WEATHER_VARIABLES
from heliolake.session import run_concurrently
from heliolake.settled import DAY_AHEAD, REGION_HOUR_KEY, Feed
from heliolake.sources.files import new_run_id
from heliolake.sources.lake import Lake, Table
from heliolake.sources.scratch import materialize
from heliolake.sources.tables import read_tables

# The first model is evaluated on held-out days; the serving model is trained on the full history.
EVALUATED_MODEL = "day_ahead"
SERVING_MODEL = "day_ahead_serving"

OUTPUT_FORECASTS = Table(
    "gold",
    "output_forecasts",
    {
        "region_id": "bigint",
        **schemas.timestamp_columns("time", "issued_at"),
        **schemas.double_columns("capacity_mwp", "shortwave_radiation", "predicted_mw"),
        "run": "string",
    },
    partition_by=["run"],
    order_by=["region_id", "time"],
)


def build_day_ahead_samples(
    periods: DataFrame, weather_hours: DataFrame, feed: Feed = DAY_AHEAD
) -> DataFrame:
    """Materialize the supply point periods that have a positive capacity and a radiation forecast."""
    weather = _get_weather_with_radiation(weather_hours, feed)
    return materialize(
        sort_merge_join(
            _get_output_with_capacity(periods), weather, REGION_HOUR_KEY
        ).drop("hour")
    )


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables from ``data_dir`` and apply :func:`build_day_ahead_samples`."""
    return build_day_ahead_samples(
        *read_tables(spark, data_dir, "generation_periods", "weather_hours")
    )


def split_by_time(samples: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split samples into those before ``cutoff`` and those at or after it."""
    is_before_cutoff = col("time") < utc.timestamp_literal(cutoff)
    return samples.filter(is_before_cutoff), samples.filter(~is_before_cutoff)


def train_and_evaluate(
    samples: DataFrame,
    hold_out_from: datetime,
    lake: Lake,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save a model, and return its predictions for the held-out samples.

    Records the model's MAE alongside that of a time-of-day baseline.
    """
    training, held_out = split_by_time(samples, hold_out_from)
    model = OutputModel.train(training, settings)
    model.save(lake, EVALUATED_MODEL)
    predictions = materialize(
        model.predict(held_out)
        .withColumnRenamed("generation_mw", "actual_mw")
        .select(
            "region_id", "time", "slot", "capacity_mwp", "actual_mw", "predicted_mw"
        )
    )

    # Small enough to broadcast: one row for each of the 48 half-hour slots.
    slot_means = (
        settled.with_yield(training)
        .groupBy("slot")
        .agg(avg("yield").alias("usual_yield"))
    )
    baseline = col("usual_yield") * col("capacity_mwp")
    scores = predictions.join(broadcast(slot_means), "slot", "left").agg(
        count("actual_mw").alias("samples"),
        mae(col("predicted_mw") - col("actual_mw")).alias("mae_mw"),
        mae(baseline - col("actual_mw")).alias("baseline_mae_mw"),
    )
    record_scores(scores, EVALUATED_MODEL, lake)
    return predictions.drop("slot")


def compare_training_sources(
    periods: DataFrame, weather_hours: DataFrame, hold_out_from: datetime, lake: Lake
) -> DataFrame:
    """Predict the same held-out samples under each of the three setups, and record their MAEs.

    ``lookahead_gap_mw`` is the increase in MAE when a model trained on reanalysis is evaluated on
    real forecasts instead of reanalysis.
    """
    samples = _get_output_with_capacity(periods).filter(isnotnull("generation_mw"))
    for source, feed in SETUP_FEEDS.items():
        weather_struct = struct(*WEATHER_VARIABLES).alias(source)
        weather = _get_weather_with_radiation(weather_hours, feed).select(
            *REGION_HOUR_KEY, weather_struct
        )
        samples = sort_merge_join(samples, weather, REGION_HOUR_KEY)
    training, held_out = split_by_time(materialize(samples), hold_out_from)

    experiments = [
        partial(_evaluate_source, source, training, held_out) for source in SETUP_FEEDS
    ]
    predictions = materialize(
        reduce(DataFrame.unionByName, run_concurrently(lake.spark, *experiments))
        .groupBy("region_id", "time", col("generation_mw").alias("actual_mw"))
        .pivot("setup", [f"{setup}_mw" for setup in SETUPS])
        .agg(first("predicted_mw"))
    )

    errors = {setup: mae(col(f"{setup}_mw") - col("actual_mw")) for setup in SETUPS}
    scores = predictions.agg(
        *[error.alias(f"{setup}_mae_mw") for setup, error in errors.items()],
        (errors["deployed"] - errors["hindsight"]).alias("lookahead_gap_mw"),
    )
    record_scores(scores, "lookahead_bias", lake)
    return predictions


def score_live_runs(
    model: OutputModel, periods: DataFrame, weather_hours: DataFrame
) -> DataFrame:
    """Forecast half-hourly output for the upcoming hours in each region's latest live run."""
    live_weather = weather_hours.filter(col("source") == LIVE_FORECAST)
    latest_fetches = live_weather.groupBy("region_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    latest_runs = materialize(
        sort_merge_join(
            latest_fetches, settled.get_current_capacity(periods), ["region_id"]
        )
    )
    future_weather = live_weather.filter(
        (col("time") >= col("fetched_at")) & isnotnull("shortwave_radiation")
    )
    features = (
        lookup_join(future_weather, latest_runs, ["region_id", "fetched_at"])
        .distinct()
        .withColumn("time", explode(array("time", utc.shift("time", utc.HALF_HOUR))))
        .withColumnRenamed("fetched_at", "issued_at")
    )
    return model.predict(with_calendar_features(features))


def day_ahead_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    hold_out_from: datetime = HOLD_OUT_FROM,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train a day-ahead output model for all regions, and predict the held-out days."""
    samples = read_samples(spark, data_dir)
    return train_and_evaluate(samples, hold_out_from, Lake(spark, root), settings)


def lookahead_bias_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    hold_out_from: datetime = HOLD_OUT_FROM,
) -> DataFrame:
    """Train the same model on reanalysis and on forecasts to measure look-ahead bias."""
    periods, weather_hours = read_tables(
        spark, data_dir, "generation_periods", "weather_hours"
    )
    return compare_training_sources(
        periods, weather_hours, hold_out_from, Lake(spark, root)
    )


def serve_forecasts(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Apply the saved serving model to the latest live weather, and store the forecasts."""
    lake, run_id = Lake(spark, root), new_run_id()
    periods, weather_hours = read_tables(
        spark, data_dir, "generation_periods", "weather_hours"
    )
    forecasts = score_live_runs(
        OutputModel.load(lake, SERVING_MODEL), periods, weather_hours
    )
    lake.append(OUTPUT_FORECASTS, forecasts.withColumn("run", lit(run_id)))
    return lake.read(OUTPUT_FORECASTS).filter(col("run") == run_id).drop("run")


def live_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save the serving model on the full history, then serve forecasts with it."""
    lake = Lake(spark, root)
    OutputModel.train(read_samples(spark, data_dir), settings).save(lake, SERVING_MODEL)
    return serve_forecasts(spark, data_dir, lake.root)


def _evaluate_source(
    source: str, training: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Train on one weather source, and predict once per ``setup`` with that training source."""
    model = OutputModel.train(training.select("*", f"{source}.*"))
    setups = [
        struct(lit(f"{setup}_mw").alias("setup"), f"{inference_source}.*")
        for setup, (training_source, inference_source) in SETUPS.items()
        if training_source == source
    ]
    return model.predict(held_out.select("*", inline(array(*setups))))


def _get_output_with_capacity(periods: DataFrame) -> DataFrame:
    return with_calendar_features(
        settled.get_supply_point_output(periods).filter(col("capacity_mwp") > 0)
    )


def _get_weather_with_radiation(weather_hours: DataFrame, feed: Feed) -> DataFrame:
    return settled.get_feed_weather(weather_hours, feed).filter(
        isnotnull("shortwave_radiation")
    )
