"""Consistency checks of generation against weather data and across grid levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from heliolake import settled
from heliolake.functions import utc
from heliolake.operators.joins import sort_merge_join, lookup_join
from heliolake.operators.runs import find_runs
from heliolake.schemas import LICENCE_AREA
from heliolake.settled import REGION_HOUR_KEY, GROUND_TRUTH
from heliolake.sources.tables import read_tables

SHIFT_MINUTES = (-60, -30, 0, 30, 60)
# Radiation in W/m2 at or above which any working panel has non-zero output.
SUNSHINE_THRESHOLD = 100
MIN_OUTAGE_PERIODS = 2


def join_shifted_radiation(periods: DataFrame, weather_hours: DataFrame) -> DataFrame:
    """Join each supply point's output to the radiation ``shift_minutes`` later, for every shift.

    Each hourly row includes the previous and next hour's readings, so one join covers all shifts.
    """
    offsets = [-1, 0, 1]
    readings = [
        expr(f"max(IF(offset = {offset}, radiation, NULL))") for offset in offsets
    ]
    adjacent_radiation = (
        settled.get_radiation(weather_hours, GROUND_TRUTH)
        .withColumn("offset", explode(lit(offsets)))
        .groupBy(
            "region_id", utc.shift("hour", -col("offset") * utc.HOUR).alias("hour")
        )
        .agg(array(*readings).alias("around"))
    )
    offset_seconds = (
        utc.seconds_between("hour", "time") + col("shift_minutes") * utc.MINUTE
    )
    offset = floor(offset_seconds / utc.HOUR).cast("int")
    return (
        sort_merge_join(
            settled.get_supply_point_output(periods),
            adjacent_radiation,
            REGION_HOUR_KEY,
        )
        .withColumn("shift_minutes", explode(lit(list(SHIFT_MINUTES))))
        .withColumn("radiation", get("around", offset - offsets[0]))
        .dropna(subset=["radiation", "generation_mw"])
    )


def correlate_shifts(periods: DataFrame, weather_hours: DataFrame) -> DataFrame:
    """Correlate output with radiation at each shift. A non-zero best shift means misalignment."""
    x, y = "radiation", "generation_mw"
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    rank_window = Window.partitionBy("region_id").orderBy(
        F.round("correlation", 9).desc_nulls_last(),
        F.abs("shift_minutes"),
        "shift_minutes",
    )
    return (
        join_shifted_radiation(periods, weather_hours)
        .groupBy("region_id", "shift_minutes")
        .agg(
            count("*").alias("pairs"), when(has_variance, pearson).alias("correlation")
        )
        .withColumn(
            "is_best", isnotnull("correlation") & (row_number().over(rank_window) == 1)
        )
    )


def reconcile_parents(periods: DataFrame, regions: DataFrame) -> DataFrame:
    """Reconcile each licence area's generation against the sum of its child supply points."""
    children = settled.filter_supply_points(regions).select("region_id", "parent_id")
    child_counts = children.groupBy("parent_id").agg(count("*").alias("children"))
    child_totals = (
        lookup_join(settled.get_supply_point_output(periods), children, ["region_id"])
        .groupBy("parent_id", "time")
        .agg(
            count("generation_mw").alias("reporting"),
            F.sum("generation_mw").alias("children_mw"),
        )
    )
    area_periods = periods.filter(col("entity_type") == LICENCE_AREA)
    parents = settled.get_latest_generation(area_periods, "generation_mw").selectExpr(
        "region_id AS parent_id", "time", "generation_mw AS parent_mw"
    )
    joined = sort_merge_join(parents, child_totals, ["parent_id", "time"], "left")
    return lookup_join(joined, child_counts, ["parent_id"], "left").select(
        col("parent_id").alias("region_id"),
        "time",
        "parent_mw",
        coalesce("children", lit(0)).alias("children"),
        coalesce("reporting", lit(0)).alias("reporting"),
        "children_mw",
        F.round(col("parent_mw") - col("children_mw"), 6).alias("difference_mw"),
    )


def find_outages(periods: DataFrame, weather_hours: DataFrame) -> DataFrame:
    """Find runs of consecutive periods in which a supply point had no output despite sunshine."""
    sunny_hours = settled.get_radiation(weather_hours, GROUND_TRUTH).filter(
        col("radiation") >= SUNSHINE_THRESHOLD
    )
    idle_periods = settled.get_supply_point_output(periods).filter(
        col("generation_mw") <= 0
    )
    candidates = sort_merge_join(idle_periods, sunny_hours, REGION_HOUR_KEY)
    runs = find_runs(
        candidates, ["region_id"], max_step=utc.HALF_HOUR, totals=["radiation"]
    )
    return runs.filter(col("length") >= MIN_OUTAGE_PERIODS).select(
        "region_id",
        col("first_time").alias("outage_start"),
        utc.shift("last_time", utc.HALF_HOUR).alias("outage_end"),
        col("length").alias("periods"),
        (col("radiation") / col("length")).alias("mean_radiation"),
    )


def alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect regions whose generation timestamps are misaligned with the weather data."""
    return correlate_shifts(
        *read_tables(spark, data_dir, "generation_periods", "weather_hours")
    )


def parent_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each licence area's published generation with the sum of its supply points."""
    return reconcile_parents(
        *read_tables(spark, data_dir, "generation_periods", "grid_regions")
    )


def daylight_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a region reports no output despite sufficient radiation."""
    return find_outages(
        *read_tables(spark, data_dir, "generation_periods", "weather_hours")
    )
