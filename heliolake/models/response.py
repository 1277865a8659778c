"""Robust regression of each region's performance ratio, limiting the effect of outages and spikes.

The ratio b minimises the Huber loss of y - b x, where x is radiation in kW/m2 and y is yield.
At the minimum, the negative gradient (``pull``), sum(x * clip(y - b x, -DELTA, DELTA)), is zero.
It is non-increasing and piecewise linear in b, with breakpoints where a residual crosses +/-DELTA,
so its root can be found without iteration from cumulative sums over the sorted breakpoints.

To avoid processing a large region in a single task, breakpoints are first aggregated into coarse
bins. Only the bin containing the root is then refined, into bins with negligible binning error.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    first,
    floor,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from heliolake import settled
from heliolake.operators.joins import sort_merge_join, lookup_join
from heliolake.operators.latest import first_per_key
from heliolake.settled import REGION_HOUR_KEY, GROUND_TRUTH
from heliolake.sources.scratch import materialize
from heliolake.sources.tables import read_tables

# Huber threshold as a fraction of capacity: the loss is quadratic below it and linear above it.
DELTA = 0.02
MIN_SAMPLES = 10
_COARSE_BINS = 2**9
_FINE_BINS = 2**27


def fit_performance_ratios(samples: DataFrame) -> DataFrame:
    """Fit the ratio of ``y`` to ``x`` per ``region_id`` with enough samples. Requires ``x`` > 0."""
    samples = materialize(samples.select("region_id", "x", "y"))
    # Between breakpoints, the negative gradient is DELTA * sum(x) + sum(lift) - b * sum(slope),
    # where lift and slope are summed over the breakpoints below b.
    breakpoints = samples.selectExpr(
        "region_id",
        f"{DELTA}D * x / 2 AS start",
        f"""inline(array(
            struct((y - {DELTA}D) / x AS bend, x * (y - {DELTA}D) AS lift, x * x AS slope),
            struct((y + {DELTA}D) / x AS bend, -x * (y + {DELTA}D) AS lift, -x * x AS slope)))""",
    )
    coarse_bins = _find_root_bin(breakpoints, _bin(_COARSE_BINS)).selectExpr(
        "region_id", "bin AS coarse_bin"
    )
    # Breakpoints outside the coarse bin go into one underflow bin and one overflow bin.
    width = _FINE_BINS // _COARSE_BINS
    offset = _bin(_FINE_BINS) - col("coarse_bin") * width
    fine_bin = least(greatest(offset, lit(-1)), lit(width))
    with_coarse_bin = lookup_join(breakpoints, materialize(coarse_bins), ["region_id"])
    ratios = materialize(
        _find_root_bin(with_coarse_bin, fine_bin).select("region_id", "zero")
    )

    abs_error = F.abs(col("y") - col("zero") * col("x"))
    loss = when(abs_error <= DELTA, abs_error * abs_error / 2).otherwise(
        DELTA * (abs_error - DELTA / 2)
    )
    return (
        lookup_join(samples, ratios, ["region_id"])
        .groupBy("region_id")
        .agg(
            count("*").alias("samples"),
            first("zero").alias("performance_ratio"),
            avg(loss).alias("mean_loss"),
        )
        .filter(col("samples") >= MIN_SAMPLES)
    )


def robust_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each region's performance ratio against reanalysis radiation."""
    periods, weather_hours = read_tables(
        spark, data_dir, "generation_periods", "weather_hours"
    )
    daylight_hours = settled.get_radiation(weather_hours, GROUND_TRUTH).filter(
        col("radiation") > 0
    )
    output = settled.with_yield(settled.get_supply_point_output(periods))
    samples = sort_merge_join(output, daylight_hours, REGION_HOUR_KEY)
    return fit_performance_ratios(
        samples.selectExpr("*", "radiation / 1000 AS x", "yield AS y")
    )


def _bin(bins_per_unit: int) -> Column:
    """Bin breakpoints on an asinh scale, which widens away from 0 so that outliers add few bins."""
    return floor(asinh("bend") * bins_per_unit)


def _find_root_bin(breakpoints: DataFrame, bin_index: Column) -> DataFrame:
    """Find each region's first ``bin`` by whose end the gradient reaches 0, and the root (``zero``)."""
    region_window = Window.partitionBy("region_id")
    cumulative_window = region_window.orderBy("bin")
    bins = (
        breakpoints.groupBy("region_id", bin_index.alias("bin"))
        .agg(
            F.min("bend").alias("low"),
            F.max("bend").alias("high"),
            *[F.sum(name).alias(name) for name in ("start", "lift", "slope")],
        )
        .withColumns(
            {
                "level": F.sum("start").over(region_window)
                + F.sum("lift").over(cumulative_window),
                "rate": F.sum("slope").over(cumulative_window),
            }
        )
        .selectExpr(
            "region_id",
            "bin",
            "struct(low AS at, level - lift - low * (rate - slope) AS pull) AS first",
            "struct(high AS at, level - high * rate AS pull) AS last",
        )
        .withColumn("before", lag("last").over(cumulative_window))
    )
    root = when(col("first.pull") > 0, _interpolate_root("first", "last")).otherwise(
        _interpolate_root("before", "first")
    )
    root_bins = first_per_key(
        bins.filter(col("last.pull") <= 0), ["region_id"], ["bin"]
    )
    return root_bins.select("region_id", "bin", root.alias("zero"))


def _interpolate_root(left: str, right: str) -> Column:
    """Linearly interpolate the gradient's root between two points that bracket it."""
    fraction = try_divide(f"{left}.pull", col(f"{left}.pull") - col(f"{right}.pull"))
    return col(f"{left}.at") + fraction * (col(f"{right}.at") - col(f"{left}.at"))
