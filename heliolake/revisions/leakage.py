"""Point-in-time nowcast features and the leakage caused by backtesting on settled values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from heliolake import settled
from heliolake.functions import utc
from heliolake.functions.errors import mae
from heliolake.operators.asof import as_of_join
from heliolake.operators.latest import newest_per_key
from heliolake.revisions.accuracy import with_settled_value
from heliolake.schemas import CAPTURE_KEY, PERIOD_KEY, REGION_KEY
from heliolake.sources.tables import read_tables

# Nowcasts ignore captures older than this.
MAX_CAPTURE_AGE = utc.DAY


def get_latest_figures(vintages: DataFrame) -> DataFrame:
    """Return each capture's latest non-null generation as ``known_time`` and ``known_mw``."""
    published_df = settled.get_published_captures(vintages).selectExpr(
        *CAPTURE_KEY, "time AS known_time", "generation_mw AS known_mw"
    )
    return newest_per_key(published_df, CAPTURE_KEY, "known_time")


def with_figure_known_at_start(periods: DataFrame, vintages: DataFrame) -> DataFrame:
    """Join each settled period to the latest value captured as of its start time."""
    # Only the last capture before a period starts can match, however often a region is polled.
    next_period_start = utc.ceil_to("captured_at_utc", utc.HALF_HOUR)
    captures_df = get_latest_figures(vintages).withColumn("time", next_period_start)
    latest_captures_df = newest_per_key(
        captures_df, PERIOD_KEY, "captured_at_utc"
    ).drop("time")
    generation_df = settled.get_latest_generation(periods, "generation_mw")
    targets_df = generation_df.withColumnRenamed("generation_mw", "target_mw")
    return as_of_join(
        targets_df,
        latest_captures_df,
        REGION_KEY,
        "time",
        "captured_at_utc",
        within=MAX_CAPTURE_AGE,
    ).select(*targets_df.columns, "captured_at_utc", "known_time", "known_mw")


def measure_leakage(vintages: DataFrame, periods: DataFrame) -> DataFrame:
    """Compare the MAE of a half-hour persistence forecast on captured and settled values.

    ``leakage_mw`` is the amount by which a backtest on settled values understates the live MAE.
    """
    is_base = col("time") == col("known_time")
    base_and_target_times = explode(
        array("known_time", utc.shift("known_time", utc.HALF_HOUR))
    )
    samples_df = get_latest_figures(vintages).withColumn("time", base_and_target_times)
    return (
        with_settled_value(samples_df, periods)
        .groupBy(*CAPTURE_KEY, "known_mw")
        .agg(
            F.max(when(is_base, col("settled_mw"))).alias("base_mw"),
            F.max(when(~is_base, col("settled_mw"))).alias("target_mw"),
        )
        .dropna(subset=["base_mw", "target_mw"])
        .groupBy(*REGION_KEY)
        .agg(
            count("*").alias("samples"),
            mae(col("known_mw") - col("target_mw")).alias("live_mae_mw"),
            mae(col("base_mw") - col("target_mw")).alias("settled_mae_mw"),
        )
        .withColumn(
            "leakage_mw", F.round(col("live_mae_mw") - col("settled_mae_mw"), 9)
        )
    )


def nowcast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settled period with the latest value known at its start, before later revisions."""
    return with_figure_known_at_start(
        *read_tables(spark, data_dir, "generation_periods", "vintages")
    )


def target_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a backtest on settled values overstates live nowcast accuracy."""
    return measure_leakage(
        *read_tables(spark, data_dir, "vintages", "generation_periods")
    )
