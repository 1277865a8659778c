"""Accuracy metrics comparing captured values with settled values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    max_by,
    min_by,
    percentile_approx,
    when,
)

from heliolake import settled
from heliolake.functions import utc
from heliolake.functions.errors import mae, rmse, fraction_where
from heliolake.operators.joins import sort_merge_join, lookup_join
from heliolake.operators.latest import order_key_ids_first
from heliolake.operators.sizing import sized_for
from heliolake.schemas import PERIOD_KEY, REGION_KEY
from heliolake.sources.scratch import materialize
from heliolake.sources.tables import read_tables

# The service revises a value continually for this long after its period has ended.
EARLY_STAGE = 3 * utc.HOUR
# percentile_approx has a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def capture_age() -> Column:
    """Return the seconds from the end of a period to its capture."""
    return utc.seconds_between("period_end_utc", "captured_at_utc")


def join_captures_to_settled(
    vintages: DataFrame, periods: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Deduplicate captures, keeping ``columns``, and join each to its period's ``settled_mw``."""
    return with_settled_value(
        settled.deduplicate_captures(vintages, "period_end_utc", *columns), periods, how
    )


def with_settled_value(
    df: DataFrame, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``settled_mw``, avoiding join skew on frequently captured periods."""
    return lookup_join(
        df, materialize(settled.get_settled_values(periods)), PERIOD_KEY, how
    )


def compare_first_and_last_captures(
    vintages: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return each period's first and last captured values and their deltas to the settled value."""
    captured_at = "captured_at_utc"
    capture_summary = (
        settled.deduplicate_captures(
            settled.get_published_captures(vintages), "generation_mw"
        )
        .groupBy(*order_key_ids_first(vintages, PERIOD_KEY))
        .agg(
            count("*").alias("captures"),
            F.min(captured_at).alias("first_captured_at"),
            min_by("generation_mw", captured_at).alias("first_mw"),
            F.max(captured_at).alias("last_captured_at"),
            max_by("generation_mw", captured_at).alias("last_mw"),
        )
    )
    return (
        sort_merge_join(
            capture_summary, settled.get_settled_values(periods), PERIOD_KEY, "left"
        )
        .withColumn("first_revision_mw", col("settled_mw") - col("first_mw"))
        .withColumn("last_revision_mw", col("settled_mw") - col("last_mw"))
    )


def errors_by_age(vintages: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute error metrics by capture age in whole hours, weighting all captures equally."""
    error = col("generation_mw") - col("settled_mw")
    return (
        join_captures_to_settled(
            settled.get_published_captures(vintages), periods, "generation_mw"
        )
        .groupBy("entity_type", _age_hours())
        .agg(
            count("*").alias("samples"),
            avg(error).alias("bias_mw"),
            mae(error).alias("mae_mw"),
            rmse(error).alias("rmse_mw"),
            fraction_where(error == 0).alias("settled_share"),
        )
    )


def relative_revisions(vintages: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimate quantiles, by age, of the absolute revision relative to a positive settled value."""
    revision = F.abs(col("generation_mw") - col("settled_mw")) / col("settled_mw")
    return (
        join_captures_to_settled(
            settled.get_published_captures(vintages), periods, "generation_mw"
        )
        .filter(col("settled_mw") > 0)
        .groupBy("entity_type", _age_hours())
        .agg(
            count("*").alias("samples"),
            percentile_approx(revision, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )


def limit_coverage(vintages: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute confidence interval coverage of the settled value for early and later captures."""
    lower = col("lcl_mw")
    upper = col("ucl_mw")
    settled_mw = col("settled_mw")
    stage = when(capture_age() <= EARLY_STAGE, "early").otherwise("later")
    return (
        join_captures_to_settled(
            vintages.filter(lower <= upper), periods, "lcl_mw", "ucl_mw"
        )
        .groupBy(*REGION_KEY, stage.alias("stage"))
        .agg(
            count("*").alias("samples"),
            count_if(settled_mw < lower).alias("below"),
            count_if(settled_mw > upper).alias("above"),
            fraction_where(settled_mw.between(lower, upper)).alias("coverage"),
            avg(upper - lower).alias("mean_width_mw"),
        )
    )


def vintage_vs_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and last captured value of every period with its settled value."""
    return compare_first_and_last_captures(
        *read_tables(spark, data_dir, "vintages", "generation_periods")
    )


def revision_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of published values against settled values, by capture age."""
    return _compute_summary(errors_by_age, spark, data_dir)


def revision_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 relative revision by capture age."""
    return _compute_summary(relative_revisions, spark, data_dir)


def confidence_limit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the published confidence limits contained the settled value."""
    return _compute_summary(limit_coverage, spark, data_dir)


def _compute_summary(
    summary_fn: Callable[[DataFrame, DataFrame], DataFrame],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    """Eagerly compute a summary of captures joined to settled values, with bounded task sizes."""
    vintages, periods = read_tables(spark, data_dir, "vintages", "generation_periods")
    with sized_for(vintages):
        return materialize(summary_fn(vintages, periods))


def _age_hours() -> Column:
    return floor(capture_age() / utc.HOUR).cast("int").alias("age_hours")
