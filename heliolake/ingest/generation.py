"""Ingest settled half-hourly generation data into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliolake import schemas
from heliolake.ingest.failures import report_failures, require_no_failures
from heliolake.operators.joins import sort_merge_join, lookup_join
from heliolake.payloads.generation import (
    decode_periods,
    inspect_generation,
    parse_sound_generation,
    read_inspected,
)
from heliolake.plans.checks import check_generation_specs
from heliolake.plans.endpoints import Endpoints, read_endpoints
from heliolake.plans.requests import plan_generation
from heliolake.schemas import PERIOD_KEY
from heliolake.session import run_concurrently
from heliolake.sources.bronze import (
    GENERATION,
    GENERATION_SPECS,
    summarise_months,
    upsert,
)
from heliolake.sources.lake import Lake, Table
from heliolake.sources.landing import RawStore, fetch_and_store
from heliolake.sources.services import RecordedService, Service
from heliolake.sources.tables import read_seed, read_table

RAW_GENERATION = RawStore(
    "generation",
    schemas.GENERATION_CONTEXT,
    ["spec_id", "chunk_no"],
    inspect_generation,
)


def load_generation(
    specs: DataFrame,
    endpoints: Endpoints,
    service: Service,
    lake: Lake,
    merge: bool = False,
    table: Table = GENERATION,
) -> DataFrame:
    """Fetch, decode and write the generation data for ``specs``, and return the failures.

    A spec is written only if all its chunks succeeded, since a partial range would overwrite a
    month with incomplete data. Successful chunks are cached in the raw store, so a rerun fetches
    only the missing ones.

    By default, every affected month is overwritten. Use ``merge`` to upsert into existing history:
    a response starting on the 1st includes the last half-hour of the previous month, and would
    otherwise overwrite that entire month with a single row.
    """
    responses, _ = run_concurrently(
        lake.spark,
        lambda: fetch_and_store(
            plan_generation(specs, endpoints), service, RAW_GENERATION, lake
        ),
        lambda: _upsert_specs(specs, lake),
    )
    failures = report_failures(
        check_generation_specs(specs), responses, table.name, lake
    )
    complete_responses = lookup_join(
        responses, failures.select("spec_id"), ["spec_id"], "left_anti"
    )
    # Repartition for parallelism: the scan packs the few files with valid bodies into fewer tasks.
    periods = decode_periods(
        parse_sound_generation(complete_responses.repartition(*RAW_GENERATION.ids))
    )
    if merge:
        upsert(lake, table, periods, PERIOD_KEY)
    else:
        lake.replace(table, periods)
    return failures


def recorded_generation_service(spark: SparkSession, data_dir: str) -> Service:
    """Return a service that replays the generation responses recorded in ``data_dir``."""
    responses = read_table(spark, data_dir, "generation_replies")
    return RecordedService(responses, RAW_GENERATION.ids, trusted=["entity_type"])


def generation_backfill(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    service: Service | None = None,
    merge: bool = False,
    strict: bool = False,
    dataset: str = GENERATION.name,
) -> DataFrame:
    """Backfill the bronze table for the generation specs, using recorded responses by default."""
    lake = Lake(spark, root)
    table = GENERATION.named(dataset)
    specs = read_table(spark, data_dir, "generation_specs")
    service = service or recorded_generation_service(spark, data_dir)
    failures = load_generation(
        specs, read_endpoints(spark, data_dir), service, lake, merge, table
    )
    if strict:
        require_no_failures(failures, dataset)
    return lake.read(table).select("spec_id", *PERIOD_KEY, *schemas.FIGURES)


def generation_bronze(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    dataset: str = GENERATION.name,
) -> DataFrame:
    """Seed the generation table, overwrite the months in the responses, and summarise by month."""
    lake = Lake(spark, root)
    table = GENERATION.named(dataset)
    lake.replace(table, read_seed(data_dir, "generation_periods", lake, table))
    lake.replace(table, decode_periods(read_inspected(spark, data_dir)))
    responses = read_table(spark, data_dir, "generation_replies")
    return summarise_months(lake, table, "generation_mw", "generation_sum", responses)


def generation_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    dataset: str = GENERATION.name,
) -> DataFrame:
    """Seed the generation table and upsert the responses, preserving other rows in their months."""
    lake = Lake(spark, root)
    table = GENERATION.named(dataset)
    upsert(
        lake, table, read_seed(data_dir, "generation_periods", lake, table), PERIOD_KEY
    )
    upsert(lake, table, decode_periods(read_inspected(spark, data_dir)), PERIOD_KEY)
    return lake.read_columns(table, *schemas.GENERATION_PERIODS)


def _upsert_specs(specs: DataFrame, lake: Lake) -> None:
    """Upsert specs by ``spec_id`` so that pending fetches can be derived from the lake alone."""

    def merge_by_spec_id(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return sort_merge_join(
            existing, incoming, ["spec_id"], "left_anti"
        ).unionByName(incoming)

    # Skip unchanged specs: if they were read from this table, its files must not be rewritten.
    existing_specs = GENERATION_SPECS.conform(lake.read(GENERATION_SPECS))
    lake.merge(
        GENERATION_SPECS,
        GENERATION_SPECS.conform(specs).subtract(existing_specs),
        merge_by_spec_id,
    )
