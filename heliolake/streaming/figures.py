"""Streaming jobs that maintain the latest generation figures, national totals and revision alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from heliolake import schemas, settled
from heliolake.operators.latest import newest_per_key
from heliolake.schemas import PERIOD_KEY
from heliolake.sources.files import Location, new_run_id
from heliolake.sources.lake import Lake, Table
from heliolake.sources.tables import stream_table
from heliolake.streaming import runner

_DAILY_PARTITIONING = {"partition_by": ["date"], "dated_by": "time"}

LATEST_PUBLISHED = Table(
    "gold",
    "latest_published",
    schemas.VINTAGES | {"first_captured_at": "timestamp"},
    order_by=PERIOD_KEY,
    **_DAILY_PARTITIONING,
)
_REVISION_SCHEMA = {
    **schemas.PERIOD,
    "first_captured_at": "timestamp",
    "first_mw": "double",
    "latest_captured_at": "timestamp",
    **schemas.double_columns("latest_mw", "change_mw"),
}
FIGURE_REVISIONS = Table(
    "silver",
    "figure_movements",
    _REVISION_SCHEMA,
    order_by=PERIOD_KEY,
    **_DAILY_PARTITIONING,
)
REVISION_ALERTS = Table(
    "gold",
    "revision_alerts",
    _REVISION_SCHEMA,
    order_by=PERIOD_KEY,
    can_empty=True,
    **_DAILY_PARTITIONING,
)
REGIONAL_FIGURES = Table(
    "silver",
    "regional_figures",
    schemas.PERIOD | {"generation_mw": "double", "captured_at_utc": "timestamp"},
    order_by=PERIOD_KEY,
    **_DAILY_PARTITIONING,
)
NATIONAL_TOTALS = Table(
    "gold",
    "national_totals",
    {
        "entity_type": "string",
        "time": "timestamp",
        "regions": "bigint",
        "generation_mw": "double",
        **schemas.timestamp_columns("oldest_captured_at", "newest_captured_at"),
    },
    order_by=["entity_type", "time"],
    **_DAILY_PARTITIONING,
)


def update_latest(captures: DataFrame, lake: Lake) -> None:
    """Upsert each period's latest row, including nulls, and its first capture timestamp."""

    def aggregate_latest(df: DataFrame) -> DataFrame:
        return df.groupBy(*PERIOD_KEY).agg(
            *[max_by(name, "captured_at_utc").alias(name) for name in schemas.FIGURES],
            F.max("captured_at_utc").alias("captured_at_utc"),
            F.min("first_captured_at").alias("first_captured_at"),
        )

    updates_df = captures.withColumn("first_captured_at", col("captured_at_utc"))
    lake.fold(LATEST_PUBLISHED, updates_df, aggregate_latest)


def update_alerts(captures: DataFrame, lake: Lake, threshold_mw: float) -> None:
    """Upsert each period's first and latest figures, then recompute alerts for the affected dates."""

    def aggregate_revisions(df: DataFrame) -> DataFrame:
        revisions_df = df.groupBy(*PERIOD_KEY).agg(
            F.min("first_captured_at").alias("first_captured_at"),
            min_by("first_mw", "first_captured_at").alias("first_mw"),
            F.max("latest_captured_at").alias("latest_captured_at"),
            max_by("latest_mw", "latest_captured_at").alias("latest_mw"),
        )
        return revisions_df.withColumn(
            "change_mw", F.round(col("latest_mw") - col("first_mw"), 6)
        )

    updates_df = settled.get_published_captures(captures).selectExpr(
        *PERIOD_KEY,
        "captured_at_utc AS first_captured_at",
        "generation_mw AS first_mw",
        "captured_at_utc AS latest_captured_at",
        "generation_mw AS latest_mw",
    )
    lake.fold(FIGURE_REVISIONS, updates_df, aggregate_revisions)
    _replace_alerts(lake.read_touched(FIGURE_REVISIONS, updates_df), lake, threshold_mw)


def apply_alert_threshold(lake: Lake, threshold_mw: float) -> None:
    """Persist the alert threshold and rebuild all alerts if it has changed."""
    settings_dir = Location(lake.spark, f"{lake.root}/settings/{REVISION_ALERTS.name}")
    entries = settings_dir.children()
    threshold_text = repr(float(threshold_mw))
    if entries and entries[-1].read_text() == threshold_text:
        return
    if lake.has(FIGURE_REVISIONS):
        # Mark the rebuild as in progress: if it is interrupted, the alerts match neither threshold.
        (settings_dir / new_run_id()).write_text("changing")
        _replace_alerts(lake.read(FIGURE_REVISIONS), lake, threshold_mw)
    (settings_dir / new_run_id()).write_text(threshold_text)


def read_open_alerts(lake: Lake) -> DataFrame:
    """Return the currently open revision alerts."""
    return lake.read(REVISION_ALERTS).select(*REVISION_ALERTS.columns)


def update_totals(captures: DataFrame, lake: Lake) -> None:
    """Upsert each region's latest figure, then recompute national totals for the affected dates."""
    published_df = settled.get_published_captures(captures)
    keep_latest = partial(newest_per_key, key=PERIOD_KEY, by="captured_at_utc")
    lake.fold(REGIONAL_FIGURES, published_df, keep_latest)
    totals_df = (
        lake.read_touched(REGIONAL_FIGURES, published_df)
        .groupBy("entity_type", "time")
        .agg(
            count("*").alias("regions"),
            F.sum("generation_mw").alias("generation_mw"),
            F.min("captured_at_utc").alias("oldest_captured_at"),
            F.max("captured_at_utc").alias("newest_captured_at"),
        )
    )
    lake.replace(NATIONAL_TOTALS, totals_df)


def latest_published_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a serving table of the latest published figure for each period."""
    lake = Lake(spark, root)
    captures = stream_table(spark, data_dir, "vintages")
    runner.run(captures, update_latest, lake, LATEST_PUBLISHED.name, every)
    return lake.read(LATEST_PUBLISHED).select(*LATEST_PUBLISHED.columns)


def revision_alert_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
    threshold_mw: float = 1.0,
) -> DataFrame:
    """Flag periods whose figure has changed by at least ``threshold_mw`` since first publication."""
    lake = Lake(spark, root)
    apply_alert_threshold(lake, threshold_mw)
    process_batch = partial(update_alerts, threshold_mw=threshold_mw)
    runner.run(
        _stream_figures(spark, data_dir),
        process_batch,
        lake,
        REVISION_ALERTS.name,
        every,
    )
    return read_open_alerts(lake)


def live_national_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the national half-hourly total, replacing each region's figure as it is revised."""
    lake = Lake(spark, root)
    runner.run(
        _stream_figures(spark, data_dir),
        update_totals,
        lake,
        NATIONAL_TOTALS.name,
        every,
    )
    return lake.read(NATIONAL_TOTALS).select(*NATIONAL_TOTALS.columns)


def _replace_alerts(revisions_df: DataFrame, lake: Lake, threshold_mw: float) -> None:
    alerts_df = revisions_df.filter(F.abs("change_mw") >= threshold_mw)
    lake.replace(REVISION_ALERTS, alerts_df, over=revisions_df)


def _stream_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "vintages").select(*REGIONAL_FIGURES.columns)
