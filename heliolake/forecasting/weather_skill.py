"""Weather forecast accuracy, run-to-run changes, point-in-time selection and bias correction."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
)

from heliolake import settled
from heliolake.functions import utc
from heliolake.functions.errors import mae
from heliolake.operators.joins import sort_merge_join
from heliolake.operators.latest import first_per_key
from heliolake.operators.windows import between, with_bounded_window, with_neighbours
from heliolake.schemas import (
    LIVE_FORECAST,
    PREVIOUS_RUNS,
    REANALYSIS,
    WEATHER_VARIABLES,
)
from heliolake.settled import REGION_HOUR_KEY, GROUND_TRUTH
from heliolake.sources.tables import read_table

# Inputs to a day-ahead run must be available by this time on the previous day.
DAY_AHEAD_DEADLINE = 9 * utc.HOUR
# Lookback range for bias correction. These days precede the issue time at every lead time.
BIAS_HISTORY_DAYS = (8, 21)

_REGION_TIME_KEYS = ["region_id", "time"]


def score_forecasts(weather_df: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE against reanalysis for each feed and variable."""
    truth_df = settled.get_feed_weather(weather_df, GROUND_TRUTH).selectExpr(
        "region_id",
        "hour AS time",
        *[f"{name} AS true_{name}" for name in WEATHER_VARIABLES],
    )
    error_exprs = [f"{name} - true_{name} AS {name}" for name in WEATHER_VARIABLES]
    agg_exprs = [f"""struct(
            '{name}' AS variable,
            count({name}) AS pairs,
            sum({name}) AS signed,
            sum(abs({name})) AS absolute,
            sum({name} * {name}) AS squared)""" for name in WEATHER_VARIABLES]
    forecasts_df = settled.weather(weather_df.filter(col("source") != REANALYSIS))
    return (
        sort_merge_join(forecasts_df, truth_df, _REGION_TIME_KEYS)
        .selectExpr("source", "lead_days", *error_exprs)
        .groupBy("source", "lead_days")
        .agg(expr(f"array({', '.join(agg_exprs)}) AS totals"))
        .select("source", "lead_days", inline("totals"))
        .filter(col("pairs") > 0)
        .selectExpr(
            "source",
            "lead_days",
            "variable",
            "pairs",
            "round(signed / pairs, 9) AS bias",
            "absolute / pairs AS mae",
            "sqrt(squared / pairs) AS rmse",
        )
    )


def select_day_ahead_forecasts(weather_df: DataFrame) -> DataFrame:
    """Select the best radiation forecast per region and hour as of the day-ahead deadline.

    Prefer the latest live run fetched in time, then the archived run with the shortest lead time.
    """
    is_live = col("source") == LIVE_FORECAST
    deadline = utc.shift(utc.floor_to("time", utc.DAY), DAY_AHEAD_DEADLINE - utc.DAY)
    is_available = (is_live & (col("fetched_at") <= deadline)) | (
        col("source") == PREVIOUS_RUNS
    )
    candidates_df = weather_df.filter(
        is_available & isnotnull("shortwave_radiation")
    ).select(
        *_REGION_TIME_KEYS,
        "source",
        "lead_days",
        "fetched_at",
        "shortwave_radiation",
        "temperature_2m",
        "cloud_cover",
    )
    order_by = [is_live.desc(), "lead_days", desc("fetched_at")]
    return first_per_key(candidates_df, _REGION_TIME_KEYS, order_by)


def compare_live_runs(weather_df: DataFrame) -> DataFrame:
    """Summarize the change in forecast radiation for future hours between consecutive live runs."""
    run_keys = ["region_id", "fetched_at"]
    live_df = weather_df.filter(col("source") == LIVE_FORECAST)
    run_pairs_df = (
        with_neighbours(
            live_df.select(*run_keys).distinct(),
            ["region_id"],
            ["fetched_at"],
            time="fetched_at",
        )
        .selectExpr(*run_keys, "previous.fetched_at AS previous_fetched_at")
        .filter(isnotnull("previous_fetched_at"))
    )
    future_df = live_df.filter(col("time") >= col("fetched_at"))
    current_df = future_df.select(*run_keys, "time", "shortwave_radiation").distinct()
    previous_df = current_df.withColumnsRenamed(
        {
            "fetched_at": "previous_fetched_at",
            "shortwave_radiation": "previous_radiation",
        }
    )
    change = col("shortwave_radiation") - col("previous_radiation")
    run_hours_df = sort_merge_join(run_pairs_df, current_df, run_keys, "left")
    return (
        sort_merge_join(
            run_hours_df,
            previous_df,
            ["region_id", "previous_fetched_at", "time"],
            "left",
        )
        .groupBy(*run_pairs_df.columns)
        .agg(
            count(change).alias("hours"),
            avg(change).alias("mean_change"),
            mae(change).alias("mean_abs_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
        )
    )


def remove_recent_bias(weather_df: DataFrame) -> DataFrame:
    """Subtract the recent mean error for the same hour of day from archived radiation forecasts."""
    min_lag, max_lag = (days * utc.DAY for days in BIAS_HISTORY_DAYS)

    def bias_columns(window: WindowSpec) -> dict[str, Column]:
        history_window = between(window, -max_lag, -min_lag)
        return {
            "history_days": count("error").over(history_window).cast("int"),
            "bias": coalesce(avg("error").over(history_window), lit(0.0)),
        }

    truth_df = settled.get_radiation(weather_df, GROUND_TRUTH)
    errors_df = (
        sort_merge_join(
            settled.get_radiation_by_lead(weather_df, "forecast"),
            truth_df,
            REGION_HOUR_KEY,
            "left",
        )
        .withColumnRenamed("hour", "time")
        .withColumn("error", col("forecast") - col("radiation"))
        .withColumn("hour_of_day", utc.slot_of_day("time", utc.HOUR))
    )
    corrected = greatest(col("forecast") - col("bias"), lit(0.0)).alias("corrected")
    partition_keys = ["region_id", "lead_days", "hour_of_day"]
    return with_bounded_window(
        errors_df, partition_keys, bias_columns, back=max_lag
    ).select(
        "region_id", "lead_days", "time", "forecast", "history_days", "bias", corrected
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every forecast source and lead time against reanalysis, for each weather variable."""
    return score_forecasts(read_table(spark, data_dir, "weather_hours"))


def best_available_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest forecast available to a day-ahead run for each region and hour."""
    return select_day_ahead_forecasts(read_table(spark, data_dir, "weather_hours"))


def live_forecast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in forecast radiation between consecutive live runs."""
    return compare_live_runs(read_table(spark, data_dir, "weather_hours"))


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-correct fixed-lead radiation forecasts using their errors on earlier days."""
    return remove_recent_bias(read_table(spark, data_dir, "weather_hours"))
