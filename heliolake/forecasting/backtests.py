"""Baseline forecasts, evaluated out of sample, that any trained model should outperform.

The radiation forecasts fit ``yield = slope * radiation`` by least squares. This needs only two
sums, so all regions, lead times and days are fitted with an aggregation instead of a loop.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    isnotnull,
    lit,
    try_divide,
    when,
)

from heliolake import settled
from heliolake.forecasting.features import LAST_COMPLETE_DAY_LAG
from heliolake.functions import utc
from heliolake.functions.errors import mae, rmse
from heliolake.operators.joins import sort_merge_join, lookup_join
from heliolake.operators.windows import between, with_bounded_window, value_at_offset
from heliolake.schemas import REGION_KEY
from heliolake.settled import DAY_AHEAD, REGION_HOUR_KEY, GROUND_TRUTH
from heliolake.sources.scratch import materialize
from heliolake.sources.tables import read_table, read_tables

# Default train/test split: models train on data before this timestamp and are tested on the rest.
HOLD_OUT_FROM = datetime(2025, 4, 1, tzinfo=UTC)
TRAINING_DAYS = 14

SETUP_FEEDS = {"truth": GROUND_TRUTH, "forecast": DAY_AHEAD}
# Maps each setup to its (training, test) weather feeds.
SETUPS = {
    "hindsight": ("truth", "truth"),
    "deployed": ("truth", "forecast"),
    "honest": ("forecast", "forecast"),
}


def score_persistence(generation_df: DataFrame) -> DataFrame:
    """Compute the monthly error of a persistence forecast that repeats the last complete day."""
    forecasts_df = with_bounded_window(
        settled.get_latest_generation(generation_df, "generation_mw", "capacity_mwp"),
        REGION_KEY,
        lambda window: {
            "forecast_mw": value_at_offset(
                window, "generation_mw", -LAST_COMPLETE_DAY_LAG
            )
        },
        back=LAST_COMPLETE_DAY_LAG,
    )
    error = col("forecast_mw") - col("generation_mw")
    capacity = when(col("capacity_mwp") > 0, col("capacity_mwp"))
    return (
        forecasts_df.filter(error.isNotNull())
        .groupBy(*REGION_KEY, utc.month_start("time").alias("month"))
        .agg(
            count("*").alias("periods"),
            mae(error).alias("mae_mw"),
            rmse(error).alias("rmse_mw"),
            mae(error / capacity).alias("normalised_mae"),
        )
        .withColumn("month", utc.month_label(col("month")))
    )


def compare_setups(
    generation_df: DataFrame, weather_df: DataFrame, hold_out_from: datetime
) -> DataFrame:
    """Compute each region's holdout error under the three ``SETUPS``, on identical samples."""
    samples_df = settled.with_yield(settled.get_supply_point_output(generation_df))
    for name, feed in SETUP_FEEDS.items():
        samples_df = sort_merge_join(
            samples_df, settled.get_radiation(weather_df, feed, name), REGION_HOUR_KEY
        )
    samples_df = materialize(
        samples_df.select("region_id", "time", "yield", *SETUP_FEEDS)
    )
    setup_structs = ", ".join(
        f"struct('{setup}' AS setup, {train_col} AS radiation, {test_col} AS test_radiation)"
        for setup, (train_col, test_col) in SETUPS.items()
    )
    setup_samples_df = samples_df.selectExpr("*", f"inline(array({setup_structs}))")
    is_holdout = col("time") >= utc.timestamp_literal(hold_out_from)
    fit_keys = ["region_id", "setup"]
    slopes_df = _fit_slopes(
        setup_samples_df.filter(~is_holdout)
        .groupBy(*fit_keys)
        .agg(*_training_aggregates()),
        fit_keys,
    )
    test_df = lookup_join(
        setup_samples_df.filter(is_holdout), materialize(slopes_df), fit_keys
    )
    error = col("slope") * col("test_radiation") - col("yield")
    return _score_fits(test_df, fit_keys, mae(error).alias("mae"))


def backtest_by_day(
    generation_df: DataFrame, weather_df: DataFrame, days: int = TRAINING_DAYS
) -> DataFrame:
    """Compute daily error per lead time, refitting on the last ``days`` full days at issue time.

    Training windows slide over daily sums, not over samples.
    """
    output_df = settled.with_yield(settled.get_supply_point_output(generation_df))
    series_keys = ["region_id", "lead_days"]
    fit_keys = [*series_keys, "day"]
    samples_df = materialize(
        sort_merge_join(
            output_df, settled.get_radiation_by_lead(weather_df), REGION_HOUR_KEY
        )
        .withColumn("day", utc.floor_to("hour", utc.DAY))
        .select(*fit_keys, "radiation", "yield", "capacity_mwp", "generation_mw")
    )

    # Each day produces two rows: a query row on its own date that receives the fit, and a training
    # row that carries its sums on the first date they can be used without leakage.
    usable_from = utc.shift("day", (col("lead_days") + 1) * utc.DAY)
    is_query_row = col("asks")
    timeline_df = (
        samples_df.groupBy(*fit_keys)
        .agg(*_training_aggregates())
        .withColumn("asks", explode(lit([True, False])))
        .withColumn("day", when(is_query_row, col("day")).otherwise(usable_from))
    )
    lookback = (days - 1) * utc.DAY

    def window_sums(window: WindowSpec) -> dict[str, Column]:
        training_window = between(window, -lookback, 0)
        sum_cols = ("train_rows", "products", "squares")
        return {
            name: F.sum(when(~is_query_row, col(name))).over(training_window)
            for name in sum_cols
        }

    sums_df = with_bounded_window(
        timeline_df, series_keys, window_sums, back=lookback, time="day"
    ).filter(is_query_row)
    error = col("slope") * col("radiation") * col("capacity_mwp") - col("generation_mw")
    scores_df = _score_fits(
        sort_merge_join(samples_df, _fit_slopes(sums_df, fit_keys), fit_keys),
        fit_keys,
        mae(error).alias("mae_mw"),
    )
    return scores_df.withColumn("day", utc.date("day")).withColumnRenamed("day", "date")


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the day-ahead persistence baseline, which repeats the last complete day."""
    return score_persistence(read_table(spark, data_dir, "generation_periods"))


def lookahead_bias(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Quantify per region how much testing on reanalysis understates a forecast's error."""
    generation_df, weather_df = read_tables(
        spark, data_dir, "generation_periods", "weather_hours"
    )
    return compare_setups(generation_df, weather_df, hold_out_from)


def rolling_backtest(
    spark: SparkSession, data_dir: str, days: int = TRAINING_DAYS
) -> DataFrame:
    """Backtest a radiation-to-output forecast day by day, at every lead time."""
    generation_df, weather_df = read_tables(
        spark, data_dir, "generation_periods", "weather_hours"
    )
    return backtest_by_day(generation_df, weather_df, days)


def _training_aggregates() -> list[Column]:
    radiation = col("radiation")
    return [
        count("*").alias("train_rows"),
        F.sum(radiation * col("yield")).alias("products"),
        F.sum(radiation * radiation).alias("squares"),
    ]


def _fit_slopes(sums_df: DataFrame, fit_keys: list[str]) -> DataFrame:
    slopes_df = sums_df.select(
        *fit_keys, "train_rows", try_divide("products", "squares").alias("slope")
    )
    return slopes_df.filter(isnotnull("slope"))


def _score_fits(test_df: DataFrame, fit_keys: list[str], metric: Column) -> DataFrame:
    grouped = test_df.groupBy(*fit_keys, "train_rows")
    return grouped.agg(
        count("*").alias("test_rows"), first("slope").alias("slope"), metric
    )
