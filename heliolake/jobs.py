"""Job registry, keyed by name. A job takes a session and data directory and returns a DataFrame."""

from heliolake.curated.generation import (
    capacity_history,
    daily_energy,
    largest_ramps,
    national_series,
    solar_position,
    yield_profile_quantiles,
)
from heliolake.curated.refresh import lake_refresh, refresh_from_replies
from heliolake.curated.weather import (
    parent_weather,
    silver_join,
    site_day_write,
    weather_half_hourly,
)
from heliolake.forecasting.backtests import (
    lookahead_bias,
    persistence_baseline,
    rolling_backtest,
)
from heliolake.forecasting.features import day_ahead_features
from heliolake.forecasting.weather_skill import (
    best_available_weather,
    forecast_bias_correction,
    forecast_error_by_lead,
    live_forecast_changes,
)
from heliolake.ingest.compaction import compact_vintages, vintage_compaction
from heliolake.ingest.fields import requested_columns
from heliolake.ingest.generation import (
    generation_backfill,
    generation_bronze,
    generation_merge,
)
from heliolake.ingest.outcomes import load_outcomes
from heliolake.ingest.queue import fetch_responses, incremental_landing
from heliolake.ingest.rebuild import lake_rebuild
from heliolake.ingest.regions import region_list, region_refresh
from heliolake.ingest.vintages import vintage_append, vintage_capture
from heliolake.ingest.weather import (
    operational_filter,
    weather_bronze,
    weather_ingest,
    weather_merge,
)
from heliolake.models.attribution import feature_attribution
from heliolake.models.clusters import region_profile_clusters
from heliolake.models.day_ahead import (
    day_ahead_model,
    live_forecast_scoring,
    lookahead_bias_model,
    serve_forecasts,
)
from heliolake.models.intervals import day_ahead_intervals
from heliolake.models.nowcast import nowcast_model
from heliolake.models.response import robust_response_fit
from heliolake.models.settlement import settled_value_model
from heliolake.models.tuning import model_tuning
from heliolake.payloads.audits import (
    generation_payload_checks,
    header_drift,
    payload_checks,
    weather_payload_checks,
)
from heliolake.payloads.generation import chunk_union, generation_normalise
from heliolake.payloads.tabular import tabular_decode
from heliolake.payloads.weather import (
    lead_harmonise,
    weather_decode,
    weather_provenance,
)
from heliolake.plans.checks import request_checks
from heliolake.plans.chunks import backfill_range_merge, range_chunks
from heliolake.plans.requests import (
    generation_requests,
    vintage_requests,
    weather_requests,
)
from heliolake.plans.resume import backfill_resume, weather_refetch_plan
from heliolake.quality.consistency import (
    alignment_check,
    daylight_outages,
    parent_reconciliation,
)
from heliolake.quality.gaps import generation_gap_fill, generation_gaps
from heliolake.quality.inventory import month_buckets, repeated_key_audit
from heliolake.quality.validation import generation_validation, weather_validation
from heliolake.revisions.accuracy import (
    confidence_limit_coverage,
    revision_by_age,
    revision_quantiles,
    vintage_vs_settled,
)
from heliolake.revisions.history import (
    late_publications,
    published_versions_estimate,
    revision_history,
    time_order,
    vintage_as_of,
)
from heliolake.revisions.leakage import nowcast_features, target_leakage
from heliolake.streaming.captures import capture_sessions_stream, vintage_stream
from heliolake.streaming.figures import (
    latest_published_stream,
    live_national_stream,
    revision_alert_stream,
)
from heliolake.streaming.health import fetch_health_stream
from heliolake.streaming.polling import live_service_poll
from heliolake.streaming.weather import live_forecast_stream, live_silver_stream

JOBS = {
    job.__name__: job
    for job in (
        request_checks,
        range_chunks,
        backfill_range_merge,
        weather_requests,
        generation_requests,
        vintage_requests,
        backfill_resume,
        weather_refetch_plan,
        weather_payload_checks,
        generation_payload_checks,
        payload_checks,
        header_drift,
        generation_normalise,
        chunk_union,
        tabular_decode,
        weather_decode,
        lead_harmonise,
        weather_provenance,
        generation_backfill,
        generation_bronze,
        generation_merge,
        fetch_responses,
        incremental_landing,
        lake_rebuild,
        region_list,
        region_refresh,
        vintage_capture,
        vintage_append,
        vintage_compaction,
        compact_vintages,
        weather_ingest,
        weather_bronze,
        weather_merge,
        operational_filter,
        load_outcomes,
        requested_columns,
        alignment_check,
        parent_reconciliation,
        daylight_outages,
        generation_gaps,
        generation_gap_fill,
        month_buckets,
        repeated_key_audit,
        generation_validation,
        weather_validation,
        national_series,
        daily_energy,
        capacity_history,
        largest_ramps,
        yield_profile_quantiles,
        solar_position,
        site_day_write,
        silver_join,
        weather_half_hourly,
        parent_weather,
        lake_refresh,
        refresh_from_replies,
        vintage_vs_settled,
        revision_by_age,
        revision_quantiles,
        confidence_limit_coverage,
        vintage_as_of,
        time_order,
        revision_history,
        late_publications,
        published_versions_estimate,
        nowcast_features,
        target_leakage,
        persistence_baseline,
        lookahead_bias,
        rolling_backtest,
        day_ahead_features,
        forecast_error_by_lead,
        best_available_weather,
        live_forecast_changes,
        forecast_bias_correction,
        feature_attribution,
        region_profile_clusters,
        day_ahead_model,
        lookahead_bias_model,
        live_forecast_scoring,
        serve_forecasts,
        day_ahead_intervals,
        robust_response_fit,
        settled_value_model,
        nowcast_model,
        model_tuning,
        vintage_stream,
        capture_sessions_stream,
        latest_published_stream,
        revision_alert_stream,
        live_national_stream,
        fetch_health_stream,
        live_service_poll,
        live_forecast_stream,
        live_silver_stream,
    )
}
