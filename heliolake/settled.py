"""Deduplicated views of the bronze layer, used as input by every analysis.

Bronze writers do not enforce uniqueness: a period or hour may be stored once per load, and any row
may be duplicated. These views keep one row per key, from the latest load.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from heliolake.functions import utc
from heliolake.operators.latest import newest_per_key
from heliolake.operators.sizing import deduplicate_rows
from heliolake.schemas import (
    HOUR_KEY,
    PERIOD_KEY,
    PREVIOUS_RUNS,
    REANALYSIS,
    SUPPLY_POINT,
    WEATHER_VARIABLES,
)

# Join key between a supply point's half-hourly generation and its hourly weather.
REGION_HOUR_KEY = ["region_id", "hour"]


class Feed(NamedTuple):
    """A weather source at a given lead time."""

    source: str
    lead_days: int = 0

    def matches(self) -> Column:
        """Return a predicate that selects this feed's weather rows."""
        return (col("source") == self.source) & (col("lead_days") == self.lead_days)

    def as_struct(self) -> Column:
        """Return the feed as a struct literal with ``source`` and ``lead_days``."""
        return struct(
            *[lit(value).alias(name) for name, value in self._asdict().items()]
        )


GROUND_TRUTH = Feed(REANALYSIS)
DAY_AHEAD = Feed(PREVIOUS_RUNS, 1)


def get_latest_generation(periods: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per region and period, with the given ``columns`` (default: all)."""
    return _keep_latest_load(periods, PERIOD_KEY, columns)


def weather(weather_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per series and hour, with the given ``columns`` (default: all)."""
    return _keep_latest_load(weather_df, HOUR_KEY, columns)


def filter_supply_points(df: DataFrame) -> DataFrame:
    """Filter to supply points, the regions with weather data, and drop ``entity_type``."""
    return df.filter(col("entity_type") == SUPPLY_POINT).drop("entity_type")


def get_supply_point_output(periods: DataFrame) -> DataFrame:
    """Return settled output and capacity of supply points, with each period's ``hour``.

    Periods start at :00 or :30, and both halves of an hour are deduplicated in one group. The result
    is therefore partitioned like hourly weather, so joining the two needs no extra shuffle.
    """

    def build_latest_struct(condition: str) -> Column:
        fields = ("time", "generation_mw", "capacity_mwp")
        agg_exprs = [
            f"max_by({name}, IF({condition}, fetched_at, NULL)) AS {name}"
            for name in fields
        ]
        return expr(f"struct({', '.join(agg_exprs)})")

    return (
        filter_supply_points(periods)
        .withColumn("hour", utc.floor_to("time", utc.HOUR))
        .groupBy(*REGION_HOUR_KEY)
        .agg(
            array(
                build_latest_struct("time = hour"), build_latest_struct("time > hour")
            ).alias("halves")
        )
        .select(*REGION_HOUR_KEY, inline("halves"))
        .filter(isnotnull("time"))
    )


def get_feed_weather(
    weather_df: DataFrame, feed: Feed, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Return a feed's latest ``variables`` per ``region_id`` and ``hour``."""
    feed_df = weather_df.filter(feed.matches()).withColumnRenamed("time", "hour")
    return _keep_latest_load(feed_df, REGION_HOUR_KEY, variables)


def get_radiation(
    weather_df: DataFrame, feed: Feed, output_col: str = "radiation"
) -> DataFrame:
    """Return a feed's latest shortwave radiation as ``output_col``, dropping nulls."""
    latest_df = get_feed_weather(weather_df, feed, ["shortwave_radiation"])
    return latest_df.withColumnRenamed("shortwave_radiation", output_col).filter(
        isnotnull(output_col)
    )


def get_radiation_by_lead(
    weather_df: DataFrame, output_col: str = "radiation"
) -> DataFrame:
    """Like :func:`get_radiation`, but for previous runs across all ``lead_days``."""
    runs_df = weather(
        weather_df.filter(col("source") == PREVIOUS_RUNS), "shortwave_radiation"
    )
    renamed_df = runs_df.withColumnsRenamed(
        {"time": "hour", "shortwave_radiation": output_col}
    )
    return renamed_df.filter(isnotnull(output_col)).drop("source")


def with_yield(generation_df: DataFrame) -> DataFrame:
    """Add ``yield`` (output per unit of capacity), dropping rows where it is undefined."""
    valid_df = generation_df.filter(
        isnotnull("generation_mw") & (col("capacity_mwp") > 0)
    )
    return valid_df.withColumn("yield", try_divide("generation_mw", "capacity_mwp"))


def get_current_capacity(periods: DataFrame) -> DataFrame:
    """Return the latest positive ``capacity_mwp`` for each supply point."""
    capacity_df = get_supply_point_output(periods).filter(col("capacity_mwp") > 0)
    return newest_per_key(capacity_df, ["region_id"], "time").select(
        "region_id", "capacity_mwp"
    )


def get_settled_values(periods: DataFrame) -> DataFrame:
    """Return ``settled_mw`` for each period whose latest load has a non-null value."""
    latest_df = get_latest_generation(periods, "generation_mw").withColumnRenamed(
        "generation_mw", "settled_mw"
    )
    return latest_df.filter(isnotnull("settled_mw"))


def deduplicate_captures(vintages: DataFrame, *columns: str) -> DataFrame:
    """Select the period key, ``captured_at_utc`` and ``columns``, and drop duplicate rows."""
    return deduplicate_rows(vintages.select(*PERIOD_KEY, "captured_at_utc", *columns))


def get_published_captures(vintages: DataFrame) -> DataFrame:
    """Return the captured rows with a non-null ``generation_mw``."""
    return vintages.filter(isnotnull("generation_mw"))


def _keep_latest_load(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    if not columns:
        return newest_per_key(df, key, "fetched_at")
    projected_df = df.select(*key, *columns, "fetched_at")
    return newest_per_key(projected_df, key, "fetched_at").drop("fetched_at")
