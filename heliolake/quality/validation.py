"""Validate stored values against physical constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, inline, lit, size

from heliolake import schemas, settled
from heliolake.schemas import PERIOD_KEY, SERIES_KEY, WEATHER_VARIABLES
from heliolake.session import run_concurrently
from heliolake.sources.files import new_run_id
from heliolake.sources.lake import Lake, Table
from heliolake.sources.scratch import staged
from heliolake.sources.tables import read_checked_table

# Violation predicate per rule. Comparisons with null are not violations: most fields are optional.
GENERATION_RULES = {
    "missing": "generation_mw IS NULL",
    "negative": "generation_mw < 0",
    "over_capacity": "generation_mw > installedcapacity_mwp",
    "no_capacity": "capacity_mwp <= 0",
    "limits_crossed": "lcl_mw > ucl_mw",
    "outside_limits": "generation_mw < lcl_mw OR generation_mw > ucl_mw",
}

# Valid range of each weather variable.
_IRRADIANCE = "BETWEEN 0 AND 1500"
_CELSIUS = "BETWEEN -90 AND 60"
_PERCENT = "BETWEEN 0 AND 100"
WEATHER_RANGES = {
    "shortwave_radiation": _IRRADIANCE,
    "direct_radiation": _IRRADIANCE,
    "diffuse_radiation": _IRRADIANCE,
    "direct_normal_irradiance": _IRRADIANCE,
    "temperature_2m": _CELSIUS,
    "relative_humidity_2m": _PERCENT,
    "dew_point_2m": _CELSIUS,
    "cloud_cover": _PERCENT,
    "cloud_cover_low": _PERCENT,
    "cloud_cover_mid": _PERCENT,
    "cloud_cover_high": _PERCENT,
    "wind_speed_10m": ">= 0",
    "surface_pressure": "BETWEEN 300 AND 1100",
    "precipitation": ">= 0",
    "is_day": "IN (0, 1)",
}

VALID_GENERATION = Table(
    "silver",
    "generation",
    schemas.GENERATION_PERIODS,
    partition_by=["month"],
    order_by=PERIOD_KEY,
    dated_by="time",
    can_empty=True,
)
INVALID_GENERATION = Table(
    "silver",
    "generation_quarantine",
    schemas.GENERATION_PERIODS | {"rules": "array<string>", "run": "string"},
    partition_by=["run"],
    order_by=PERIOD_KEY,
)


def with_rule_violations(periods: DataFrame) -> DataFrame:
    """Add ``rules``, the names of all rules that a period violates."""
    rule_exprs = [
        f"IF({predicate}, '{rule}', NULL)"
        for rule, predicate in GENERATION_RULES.items()
    ]
    return periods.withColumn(
        "rules", expr(f"array_compact(array({', '.join(rule_exprs)}))")
    )


def validate_generation(periods: DataFrame, lake: Lake) -> DataFrame:
    """Write valid settled periods to silver, quarantine the rest, and return the violations.

    Every month partition in the input is overwritten, even if it has no valid rows left. The
    quarantine table is partitioned by run, so rows corrected since are not reported again.
    """
    run_id = new_run_id()
    is_valid = size("rules") == 0
    with staged(
        with_rule_violations(settled.get_latest_generation(periods))
    ) as checked:
        invalid_rows = checked.filter(~is_valid).withColumn("run", lit(run_id))
        run_concurrently(
            lake.spark,
            lambda: lake.replace(
                VALID_GENERATION, checked.filter(is_valid), over=checked
            ),
            lambda: lake.append(INVALID_GENERATION, invalid_rows),
        )
    quarantined = lake.read(INVALID_GENERATION).filter(col("run") == run_id)
    return quarantined.select(
        *PERIOD_KEY, explode("rules").alias("rule"), "generation_mw"
    )


def profile_weather(weather_hours: DataFrame) -> DataFrame:
    """Compute the hour, null and out-of-range counts and the min/max per series and variable."""
    profile_exprs = [f"""struct(
            '{name}' AS variable,
            count(*) AS hours,
            count(*) - count({name}) AS null_count,
            count_if(NOT ({name} {WEATHER_RANGES[name]})) AS out_of_range,
            min({name}) AS min_value,
            max({name}) AS max_value)""" for name in WEATHER_VARIABLES]
    return (
        settled.weather(weather_hours)
        .groupBy(*SERIES_KEY)
        .agg(expr(f"array({', '.join(profile_exprs)}) AS profiles"))
        .select(*SERIES_KEY, inline("profiles"))
    )


def generation_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate stored generation against its schema and value rules; quarantine invalid rows."""
    periods = read_checked_table(spark, data_dir, "generation_periods")
    return validate_generation(periods, Lake(spark, root))


def weather_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema of stored weather, and count its null and out-of-range values."""
    return profile_weather(read_checked_table(spark, data_dir, "weather_hours"))
