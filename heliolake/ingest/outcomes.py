"""Run the weather and generation loads, recording each spec's outcome to surface failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, min_by, when

from heliolake.ingest.failures import require_no_failures
from heliolake.ingest.generation import load_generation, recorded_generation_service
from heliolake.ingest.weather import load_weather, recorded_weather_service
from heliolake.payloads.replies import union_datasets
from heliolake.plans.endpoints import read_endpoints
from heliolake.plans.requests import plan_generation, plan_weather
from heliolake.session import run_concurrently
from heliolake.sources.bronze import GENERATION, WEATHER
from heliolake.sources.files import new_run_id
from heliolake.sources.lake import Lake, Table
from heliolake.sources.services import Service
from heliolake.sources.tables import read_tables

_OUTCOME_SCHEMA = {
    "dataset": "string",
    "spec_id": "bigint",
    "outcome": "string",
    "requests": "int",
    "failed_requests": "int",
    "first_failed": "int",
    "rows_stored": "bigint",
}
LOAD_OUTCOMES = Table(
    "gold", "load_outcomes", _OUTCOME_SCHEMA | {"run": "string"}, ["run"], ["spec_id"]
)


def classify_outcomes(
    specs: DataFrame, requests: DataFrame, failures: DataFrame, stored: DataFrame
) -> DataFrame:
    """Classify each spec's ``outcome`` as invalid, unanswered, unsound, empty or loaded.

    If several requests failed, the lowest-numbered chunk determines the outcome. An unchunked
    spec has a single request.
    """
    chunk_no = col("chunk_no") if "chunk_no" in failures.columns else lit(1)
    request_counts = requests.groupBy("spec_id").agg(count("*").alias("requests"))
    failure_stats = failures.groupBy("spec_id").agg(
        count("*").alias("failed_requests"),
        F.min(chunk_no).alias("first_failed"),
        min_by(col("reason").rlike("^(no_answer|status_)"), chunk_no).alias(
            "was_unanswered"
        ),
    )
    row_counts = stored.groupBy("spec_id").agg(count("*").alias("rows_stored"))
    spec_stats = request_counts.join(failure_stats, "spec_id", "left").join(
        row_counts, "spec_id", "left"
    )
    outcome = (
        when(isnull("requests"), "invalid")
        .when(col("was_unanswered"), "unanswered")
        .when(isnotnull("first_failed"), "unsound")
        .when(isnull("rows_stored"), "empty")
        .otherwise("loaded")
    )
    return (
        specs.select("spec_id")
        .join(spec_stats, "spec_id", "left")
        .withColumn("outcome", outcome)
        .withColumn("rows_stored", when(col("outcome") == "loaded", col("rows_stored")))
        .fillna(0, ["requests", "failed_requests", "rows_stored"])
    )


def load_outcomes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    service: Service | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the weather and generation loads, and record the outcome of every spec."""
    lake = Lake(spark, root)
    endpoints = read_endpoints(spark, data_dir)
    run_id = new_run_id()
    weather_specs, generation_specs = read_tables(
        spark, data_dir, "weather_specs", "generation_specs"
    )
    weather_service = service or recorded_weather_service(spark, data_dir)
    generation_service = service or recorded_generation_service(spark, data_dir)
    weather_failures, generation_failures = run_concurrently(
        spark,
        lambda: load_weather(weather_specs, endpoints, weather_service, lake),
        lambda: load_generation(generation_specs, endpoints, generation_service, lake),
    )
    hours, periods = (
        lake.read_columns(table, "spec_id") for table in (WEATHER, GENERATION)
    )
    weather = classify_outcomes(
        weather_specs, plan_weather(weather_specs, endpoints), weather_failures, hours
    )
    generation = classify_outcomes(
        generation_specs,
        plan_generation(generation_specs, endpoints),
        generation_failures,
        periods,
    )
    outcomes = union_datasets({"weather": weather, "generation": generation}, "*")
    lake.append(LOAD_OUTCOMES, outcomes.withColumn("run", lit(run_id)))
    if strict:
        require_no_failures(weather_failures, "weather")
        require_no_failures(generation_failures, "generation")
    return (
        lake.read(LOAD_OUTCOMES).filter(col("run") == run_id).select(*_OUTCOME_SCHEMA)
    )
