"""API endpoint configuration."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from heliolake.operators.guards import RejectedInput
from heliolake.schemas import WEATHER_SOURCES
from heliolake.sources.tables import read_table

GENERATION_SERVICE = "generation"
SERVICES = (*WEATHER_SOURCES, GENERATION_SERVICE)


class Endpoint(NamedTuple):
    """A service's base URL and the namespace that isolates its cached responses."""

    namespace: str
    url: str


Endpoints = Mapping[str, Endpoint]


def read_endpoints(spark: SparkSession, data_dir: str) -> Endpoints:
    """Load each service's endpoint. The config has at most five rows, so it is safe to collect."""
    known_services = read_table(spark, data_dir, "endpoints").filter(
        col("service").isin(*SERVICES)
    )
    rows = known_services.take(len(SERVICES) + 1)
    endpoints = {row.service: Endpoint(row.namespace, row.url) for row in rows}
    if len(endpoints) < len(rows):
        raise RejectedInput("a service has more than one endpoint")
    return endpoints
