"""Feature table for day-ahead forecasts, using only features available at prediction time."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import avg, dayofyear

from heliolake import schemas, settled
from heliolake.functions import utc
from heliolake.operators.guards import RejectedInput
from heliolake.operators.joins import sort_merge_join
from heliolake.operators.windows import between, with_bounded_window, value_at_offset
from heliolake.settled import DAY_AHEAD, REGION_HOUR_KEY, Feed
from heliolake.sources.lake import Lake, Table
from heliolake.sources.tables import read_tables

DAY_AHEAD_FEATURES = Table(
    "gold",
    "day_ahead_features",
    {
        "region_id": "bigint",
        "time": "timestamp",
        **schemas.double_columns("target_mw", "capacity_mwp"),
        **schemas.VARIABLES,
        "slot": "int",
        "day_of_year": "int",
        **schemas.double_columns("lag_2d_mw", "lag_7d_mw", "recent_mean_mw"),
    },
    partition_by=["month"],
    order_by=["region_id", "time"],
    dated_by="time",
)

# Tomorrow's forecast is issued today, when the last complete day is yesterday.
LAST_COMPLETE_DAY_LAG = 2 * utc.DAY
_WEEK = 7 * utc.DAY
_MAX_LAG = LAST_COMPLETE_DAY_LAG + 6 * utc.DAY


def build_features(
    generation_df: DataFrame, weather_df: DataFrame, feed: Feed = DAY_AHEAD
) -> DataFrame:
    """Add forecast weather, calendar and lag features to each supply point's settled output.

    Lags use time offsets, not row offsets, so a gap yields null instead of shifting them.
    """
    if feed.source == schemas.REANALYSIS:
        raise RejectedInput(
            f"{feed.source} is made after the fact and cannot be a feature"
        )
    target_df = settled.get_supply_point_output(generation_df).withColumnRenamed(
        "generation_mw", "target_mw"
    )
    calendar_features_df = target_df.withColumns(
        {"slot": utc.slot("time"), "day_of_year": dayofyear(utc.date("time"))}
    )
    lag_features_df = with_bounded_window(
        calendar_features_df, ["region_id", "slot"], _build_lag_features, back=_MAX_LAG
    )
    joined_df = sort_merge_join(
        lag_features_df,
        settled.get_feed_weather(weather_df, feed),
        REGION_HOUR_KEY,
        "left",
    )
    return joined_df.select(*DAY_AHEAD_FEATURES.columns)


def day_ahead_features(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source: str = DAY_AHEAD.source,
    lead_days: int = DAY_AHEAD.lead_days,
) -> DataFrame:
    """Build the gold feature table for day-ahead forecasts."""
    generation_df, weather_df = read_tables(
        spark, data_dir, "generation_periods", "weather_hours"
    )
    features_df = build_features(generation_df, weather_df, Feed(source, lead_days))
    return Lake(spark, root).publish(DAY_AHEAD_FEATURES, features_df)


def _build_lag_features(same_slot: WindowSpec) -> dict[str, Column]:
    last_week_window = between(same_slot, -_MAX_LAG, -LAST_COMPLETE_DAY_LAG)
    return {
        "lag_2d_mw": value_at_offset(same_slot, "target_mw", -LAST_COMPLETE_DAY_LAG),
        "lag_7d_mw": value_at_offset(same_slot, "target_mw", -_WEEK),
        "recent_mean_mw": avg("target_mw").over(last_week_window),
    }
