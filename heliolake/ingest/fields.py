"""Ingestion and profiling of every field requested from the APIs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from heliolake.functions.json_cells import parse_number
from heliolake.payloads import generation, weather
from heliolake.payloads.replies import union_datasets
from heliolake.schemas import EXTRA_FIELDS, WEATHER_VARIABLES
from heliolake.session import run_concurrently
from heliolake.sources.bronze import GENERATION, WEATHER, read_wide
from heliolake.sources.lake import Lake, Table


def profile_columns(df: DataFrame, field_to_column: Mapping[str, str]) -> DataFrame:
    """Compute the row count, non-null count and numeric sum for each spec and ``field``."""
    dtypes = dict(df.dtypes)

    def profile_field(field: str, col_name: str) -> Column:
        value = col("`" + col_name.replace("`", "``") + "`")
        number = (
            value
            if dtypes[col_name] == "double"
            else parse_number(value.cast("string"))
        )
        total = F.round(F.sum(number), 6).alias("total")
        return struct(lit(field).alias("field"), count(value).alias("filled"), total)

    profiles = array(
        *[profile_field(field, col_name) for field, col_name in field_to_column.items()]
    )
    spec_stats_df = df.groupBy("spec_id").agg(
        count("*").alias("row_count"), profiles.alias("fields")
    )
    return spec_stats_df.select("spec_id", "row_count", inline("fields"))


def requested_columns(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    dataset: str = GENERATION.name,
) -> DataFrame:
    """Load all fields of every valid response, then read each back as a column and profile it."""
    lake = Lake(spark, root)
    generation_table = GENERATION.named(dataset)
    weather_responses_df = weather.read_inspected(spark, data_dir)
    generation_responses_df = generation.read_inspected(spark, data_dir)
    run_concurrently(
        spark,
        lambda: lake.replace(WEATHER, weather.decode_hours(weather_responses_df)),
        lambda: lake.replace(
            generation_table, generation.decode_periods(generation_responses_df)
        ),
    )

    def profile_table(
        table: Table,
        standard_fields: tuple[str, ...],
        responses_df: DataFrame,
        field_names: Column,
    ) -> DataFrame:
        wide_df, extra_columns = read_wide(lake, table, gather=True)
        field_col = explode(when(col("row_count") > 0, field_names)).alias("field")
        requested_df = responses_df.select("spec_id", field_col).distinct()
        profiles_df = profile_columns(
            wide_df, {name: name for name in standard_fields} | extra_columns
        )
        return profiles_df.join(requested_df, ["spec_id", "field"])

    weather_profile_df = profile_table(
        WEATHER, WEATHER_VARIABLES, weather_responses_df, col("names")
    )
    generation_profile_df = profile_table(
        generation_table,
        ("generation_mw", *EXTRA_FIELDS),
        generation_responses_df,
        generation.field_names(),
    )
    return union_datasets(
        {"weather": weather_profile_df, "generation": generation_profile_df}, "*"
    )
