"""Load spec validation, to avoid API calls for requests that cannot succeed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnotnull, isnull, when

from heliolake.operators.guards import fail_on_any
from heliolake.schemas import LIVE_FORECAST, PREVIOUS_RUNS
from heliolake.sources.tables import read_table

# The weather API archives forecasts with lead times from one day up to this limit.
MAX_LEAD_DAYS = 7


def check_weather_specs(specs: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``reason``: the first violated rule, or null. If ``strict``, raise on any violation.

    ``lead_days`` is required for previous runs and not allowed for other sources. A live forecast
    always starts today, so its dates are ignored.
    """
    lead = col("lead_days")
    needs_lead = col("source") == PREVIOUS_RUNS
    needs_dates = col("source") != LIVE_FORECAST
    reason = (
        when(needs_lead & lead.isNull(), "lead_missing")
        .when(needs_lead & ~lead.between(1, MAX_LEAD_DAYS), "lead_out_of_range")
        .when(~needs_lead & lead.isNotNull(), "lead_not_allowed")
        .when(needs_dates, _date_range_error())
    )
    return _with_reason(specs, reason, "weather", strict)


def check_generation_specs(specs: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``reason``: the date range error, or null. If ``strict``, raise on any error."""
    return _with_reason(specs, _date_range_error(), "generation", strict)


def filter_valid_specs(checked_specs: DataFrame) -> DataFrame:
    """Return the specs that passed validation."""
    return checked_specs.filter(isnull("reason")).drop("reason")


def request_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report the validation status and failure reason of every weather and generation spec."""
    weather = check_weather_specs(read_table(spark, data_dir, "weather_specs"), strict)
    generation = check_generation_specs(
        read_table(spark, data_dir, "generation_specs"), strict
    )
    report_exprs = ["spec_id", "reason IS NULL AS valid", "reason"]
    return weather.selectExpr("'weather' AS dataset", *report_exprs).unionByName(
        generation.selectExpr("'generation' AS dataset", *report_exprs)
    )


def _date_range_error() -> Column:
    start = col("start_date")
    end = col("end_date")
    is_missing = start.isNull() | end.isNull()
    return when(is_missing, "dates_missing").when(start > end, "range_reversed")


def _with_reason(
    specs: DataFrame, reason: Column, dataset: str, strict: bool
) -> DataFrame:
    checked_specs = specs.withColumn("reason", reason)
    if strict:
        message = format_string(
            f"{dataset} spec %d breaks the rule %s", "spec_id", "reason"
        )
        fail_on_any(checked_specs, isnotnull("reason"), message)
    return checked_specs
