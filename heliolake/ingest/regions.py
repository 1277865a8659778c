"""Ingest the published lists of licence areas and supply points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    isnotnull,
    isnull,
    posexplode,
    struct,
    when,
)

from heliolake import schemas
from heliolake.functions.json_cells import parse_whole_number
from heliolake.operators.latest import first_per_key
from heliolake.payloads.replies import (
    flag_failed_calls,
    deduplicate_replies,
    if_valid,
    quarantine,
)
from heliolake.payloads.tabular import column_index, inspect_table, entity_field_name
from heliolake.plans.endpoints import Endpoints, read_endpoints
from heliolake.plans.requests import plan_region_lists
from heliolake.schemas import REGION_KEY, SUPPLY_POINT
from heliolake.sources.bronze import REGIONS
from heliolake.sources.lake import Lake
from heliolake.sources.landing import RawStore, fetch_and_store
from heliolake.sources.services import Service
from heliolake.sources.tables import read_table

RAW_REGIONS = RawStore(
    "regions", {"entity_type": "string"}, ["entity_type"], inspect_table
)


def fetch_region_lists(
    endpoints: Endpoints, service: Service, lake: Lake, use_cache: bool = True
) -> DataFrame:
    """Fetch both lists via the raw store and return the responses with validation results."""
    requests = plan_region_lists(lake.spark, endpoints, use_cache)
    return flag_failed_calls(
        inspect_table(fetch_and_store(requests, service, RAW_REGIONS, lake))
    )


def decode_regions(validated: DataFrame) -> DataFrame:
    """Explode each valid list into one row per ``position``, keeping null and duplicate ids."""
    column_indexes = {
        "id_at": column_index(entity_field_name("id")),
        "name_at": column_index(entity_field_name("name")),
        "parent_at": when(col("entity_type") == SUPPLY_POINT, column_index("pes_id")),
        "code_at": column_index("pes_code"),
    }
    exploded_rows = posexplode(if_valid(col("rows"))).alias("index", "row")
    return (
        validated.withColumns(column_indexes)
        .select("reply_id", "entity_type", "fetched_at", *column_indexes, exploded_rows)
        .select(
            "reply_id",
            (col("index") + 1).alias("position"),
            "entity_type",
            parse_whole_number(get("row", "id_at")).alias("region_id"),
            get("row", "name_at").alias("region_name"),
            parse_whole_number(get("row", "parent_at")).alias("parent_id"),
            get("row", "code_at").alias("pes_code"),
            "fetched_at",
        )
    )


def merge_regions(seed: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Full outer join two region tables on the region key.

    Prefers the site and coordinates from ``seed``, and the name and parent from ``refreshed``.
    """

    def nest_attributes(regions: DataFrame, prefix: str) -> DataFrame:
        name_and_parent = struct("region_name", "parent_id").alias(f"{prefix}_naming")
        location = struct("site_id", *schemas.COORDINATES).alias(f"{prefix}_place")
        return regions.select(*REGION_KEY, name_and_parent, location)

    return (
        nest_attributes(seed, "given")
        .join(nest_attributes(refreshed, "refreshed"), REGION_KEY, "full")
        .withColumn("naming", coalesce("refreshed_naming", "given_naming"))
        .withColumn("place", coalesce("given_place", "refreshed_place"))
        .select(*REGION_KEY, "naming.*", "place.*")
    )


def apply_listings(stored: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert each region's latest listed name and parent, with the change type in ``change``.

    Sites and coordinates are not published, so their stored values are preserved. Regions missing
    from the listings are also kept.
    """
    name_and_parent = struct("region_name", "parent_id")
    newest_first = [desc(name) for name in ("fetched_at", "reply_id", "position")]
    latest_listings = first_per_key(
        listings.filter(isnotnull("region_id")), REGION_KEY, newest_first
    )
    change_type = (
        when(isnull("stored"), "added")
        .when(isnull("listed"), "unlisted")
        .when(col("stored") == col("listed"), "same")
        .otherwise("changed")
    )
    return (
        stored.withColumn("stored", name_and_parent)
        .join(
            latest_listings.select(*REGION_KEY, name_and_parent.alias("listed")),
            REGION_KEY,
            "full",
        )
        .withColumns({"details": coalesce("listed", "stored"), "change": change_type})
        .select(*REGION_KEY, "details.*", "site_id", *schemas.COORDINATES, "change")
    )


def region_list(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Decode the region lists, using recorded responses by default, and quarantine invalid ones."""
    listings = _load_listings(data_dir, Lake(spark, root), service, use_cache=True)
    return listings.drop("fetched_at")


def region_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Refresh the region table from the published lists, and report each region's change type."""
    lake = Lake(spark, root)
    listings = _load_listings(data_dir, lake, service, use_cache=False)
    existing = merge_regions(
        read_table(spark, data_dir, "grid_regions"), lake.read(REGIONS)
    )
    refreshed = apply_listings(existing, listings)
    # This table is both source and target, so it is rewritten through the journal.
    lake.merge(REGIONS, refreshed, lambda _, incoming: incoming)
    return lake.read(REGIONS).select(*REGIONS.columns)


def _load_listings(
    data_dir: str, lake: Lake, service: Service | None, use_cache: bool
) -> DataFrame:
    if service is None:
        responses = read_table(lake.spark, data_dir, "region_replies")
        validated = inspect_table(deduplicate_replies(responses))
    else:
        endpoints = read_endpoints(lake.spark, data_dir)
        validated = fetch_region_lists(endpoints, service, lake, use_cache)
    quarantine(validated, "regions", lake)
    return decode_regions(validated)
