"""Tests for model accuracy on held-out days and agreement with brute-force references."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from heliolake.forecasting.backtests import HOLD_OUT_FROM
from heliolake.models import day_ahead
from heliolake.models.attribution import compute_feature_attributions
from heliolake.models.clusters import cluster_profiles, build_daily_profiles
from heliolake.models.intervals import QUANTILES, predict_intervals
from heliolake.models.nowcast import nowcast_model
from heliolake.models.output_model import (
    FEATURES,
    OutputModel,
    Settings,
    prepare_training_samples,
)
from heliolake.models.response import DELTA, fit_performance_ratios, robust_response_fit
from heliolake.models.scores import MODEL_SCORES
from heliolake.models.settlement import predict_settled, settled_value_model
from heliolake.models.tuning import rank_hyperparameters, score_folds, assign_time_spans
from heliolake.operators.guards import RejectedInput
from heliolake.sql_text import load_sql
from tests.builders import HOUR, NOON, make_period, vintage
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, sample_folder


@pytest.fixture(scope="module")
def data_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def samples(spark, data_dir):
    return day_ahead.read_samples(spark, data_dir)


@pytest.fixture(scope="module")
def training(samples):
    return day_ahead.split_by_time(samples, HOLD_OUT_FROM)[0]


@pytest.fixture(scope="module")
def held_out(samples):
    return day_ahead.split_by_time(samples, HOLD_OUT_FROM)[1]


@pytest.fixture(scope="module")
def model(training):
    return OutputModel.train(training)


@pytest.fixture(scope="module")
def yields_by_slot(training):
    yields_df = training.selectExpr("slot", "generation_mw / capacity_mwp AS share")
    return to_pandas(yields_df).groupby("slot")["share"]


def to_pandas(df):
    return df.toArrow().to_pandas()


def half_hour_slots(pdf):
    return pdf.time.dt.hour * 2 + pdf.time.dt.minute // 30


def test_day_ahead_model_beats_time_of_day_baseline(samples, yields_by_slot, lake):
    pdf = to_pandas(day_ahead.train_and_evaluate(samples, HOLD_OUT_FROM, lake))
    baseline = half_hour_slots(pdf).map(yields_by_slot.mean()) * pdf.capacity_mwp
    mae = (pdf.predicted_mw - pdf.actual_mw).abs().mean()
    baseline_mae = (baseline - pdf.actual_mw).abs().mean()
    assert pdf.predicted_mw.between(0, pdf.capacity_mwp).all()
    assert mae < 0.5 * baseline_mae
    assert dict(
        collect_sorted_rows(lake.read(MODEL_SCORES), "metric", "value")
    ) == pytest.approx(
        {
            "mae_mw": mae,
            "baseline_mae_mw": baseline_mae,
            "samples": pdf.actual_mw.count(),
        }
    )


def test_held_out_labels_do_not_leak_into_predictions(samples, held_out, model, lake):
    is_held_out = col("time") >= lit(HOLD_OUT_FROM)
    altered_df = samples.withColumn(
        "generation_mw", when(is_held_out, 0).otherwise(samples.generation_mw)
    )
    predictions_df = day_ahead.train_and_evaluate(altered_df, HOLD_OUT_FROM, lake)
    columns = ("region_id", "time", "predicted_mw")
    assert_same_rows(
        predictions_df.select(*columns), model.predict(held_out).select(*columns)
    )


def test_load_restores_latest_complete_model_with_same_predictions(
    model, held_out, lake
):
    with pytest.raises(FileNotFoundError):
        OutputModel.load(lake, "sun")
    OutputModel.train(held_out, Settings("radiation")).save(lake, "sun")
    model.save(lake, "sun")
    Path(lake.root, "models/sun/9999-unfinished").mkdir()
    assert_same_rows(
        OutputModel.load(lake, "sun").predict(held_out), model.predict(held_out)
    )
    metadata = json.loads(max(Path(lake.root).rglob("model.json")).read_text())
    assert metadata["inputs"] == list(FEATURES)


def test_empty_training_set_falls_back_to_radiation_baseline(training, held_out):
    pdf = to_pandas(OutputModel.train(training.limit(0)).predict(held_out))
    expected = 0.8 * pdf.shortwave_radiation.clip(lower=0) / 1000 * pdf.capacity_mwp
    np.testing.assert_allclose(pdf.predicted_mw, expected)


def test_predict_handles_unknown_regions_and_invalid_weather(model, held_out):
    overrides = {
        "region_id": lit(-5),
        "cloud_cover": lit(None),
        "temperature_2m": lit(-9999.0),
    }
    pdf = to_pandas(model.predict(held_out.withColumns(overrides)))
    assert pdf.predicted_mw.between(0, pdf.capacity_mwp).all()
    assert (pdf.predicted_mw / pdf.capacity_mwp).corr(pdf.shortwave_radiation) > 0.95
    with pytest.raises(RejectedInput, match="cloud_cover"):
        model.predict(held_out.drop("cloud_cover"))


def test_reanalysis_features_introduce_lookahead_bias(spark, data_dir, lake):
    pdf = to_pandas(day_ahead.lookahead_bias_model(spark, data_dir, lake.root))
    mae = pdf.filter(like="_mw").sub(pdf.actual_mw, axis=0).abs().mean()
    assert mae.hindsight_mw < min(mae.deployed_mw, mae.honest_mw)
    assert mae.max() < 0.25 * pdf.actual_mw.mean()
    scores = dict(collect_sorted_rows(lake.read(MODEL_SCORES), "metric", "value"))
    assert scores["lookahead_gap_mw"] == pytest.approx(
        mae.deployed_mw - mae.hindsight_mw
    )


def test_prediction_intervals_cover_about_80_percent_and_beat_time_of_day_baseline(
    training, held_out, yields_by_slot
):
    pdf = to_pandas(predict_intervals(training, held_out)).dropna(
        subset="generation_mw"
    )
    bounds = np.column_stack([0 * pdf.p10_mw, pdf[[*QUANTILES, "capacity_mwp"]]])
    assert (np.diff(bounds) >= 0).all()
    daylight_pdf = pdf[pdf.shortwave_radiation >= 50]
    assert (
        0.7
        < daylight_pdf.generation_mw.between(
            daylight_pdf.p10_mw, daylight_pdf.p90_mw
        ).mean()
        < 0.9
    )

    def pinball_loss(predicted, quantile):
        residuals = pdf.generation_mw - predicted
        return np.maximum(quantile * residuals, (quantile - 1) * residuals).sum()

    small_training_df = (
        training.filter("shortwave_radiation > 100")
        .orderBy("time", "region_id")
        .limit(20)
    )
    small_sample_pdf = to_pandas(
        predict_intervals(
            small_training_df, held_out.filter("shortwave_radiation > 100")
        )
    )
    assert (small_sample_pdf.p10_mw < small_sample_pdf.p90_mw).mean() > 0.95

    for column, quantile in QUANTILES.items():
        baseline = pdf.slot.map(yields_by_slot.quantile(quantile)) * pdf.capacity_mwp
        assert pinball_loss(pdf[column], quantile) < pinball_loss(baseline, quantile)


def test_live_forecasts_are_scored_with_saved_model(spark, data_dir, awkward_dir, lake):
    pdf = to_pandas(day_ahead.live_forecast_scoring(spark, data_dir, lake.root))
    assert (pdf.predicted_mw / pdf.capacity_mwp).corr(pdf.shortwave_radiation) > 0.95
    assert (pdf.predicted_mw[pdf.shortwave_radiation == 0] == 0).all()

    served_df = day_ahead.serve_forecasts(spark, awkward_dir, lake.root)
    expected_sql = f"""WITH {load_sql("latest_loads")}
        SELECT DISTINCT region_id, time + to_minutes(unnest([0, 30])) AS time,
            fetched_at AS issued_at, capacity_mwp, shortwave_radiation
        FROM (
            FROM weather_hours WHERE source = 'live_forecast'
            QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY region_id))
        JOIN (
            SELECT region_id, arg_max(capacity_mwp, time) AS capacity_mwp
            FROM points WHERE capacity_mwp > 0 GROUP BY region_id) USING (region_id)
        WHERE time >= fetched_at AND shortwave_radiation IS NOT NULL"""
    assert_same_rows(served_df.drop("predicted_mw"), run_sql(expected_sql, awkward_dir))
    assert (
        served_df.filter("predicted_mw BETWEEN 0 AND capacity_mwp").count()
        == served_df.count()
        > 0
    )


def test_fold_score_matches_model_trained_only_on_earlier_data(training):
    hyperparameters = Settings("radiation_calendar", penalty=2.0, region_penalty=3.0)
    prepared_df = assign_time_spans(prepare_training_samples(training), folds=2)
    spans = collect_sorted_rows(
        prepared_df.groupBy("span").agg(F.min("time"), F.max("time"))
    )
    assert spans[0][2] < spans[1][1] and spans[1][2] < spans[2][1]

    fold_training_df, remaining_df = day_ahead.split_by_time(training, spans[1][1])
    validation_df = day_ahead.split_by_time(remaining_df, spans[2][1])[0].filter(
        "shortwave_radiation > 0"
    )
    pdf = to_pandas(
        OutputModel.train(fold_training_df, hyperparameters).predict(validation_df)
    )
    scores = dict(
        collect_sorted_rows(
            score_folds(prepared_df, [hyperparameters], 2), "fold", "mae_mw"
        )
    )
    assert scores[1] == pytest.approx(
        (pdf.predicted_mw - pdf.generation_mw).abs().mean()
    )


def test_tuning_ranks_over_regularised_model_last(training):
    over_regularised = Settings("radiation", penalty=1e12, region_penalty=1e12)
    ranking_df = rank_hyperparameters(training, [over_regularised, Settings()])
    assert collect_sorted_rows(ranking_df, "rank", "terms", "folds") == [
        (1, "all", 3),
        (2, "radiation", 3),
    ]


def test_attribution_is_highest_for_radiation_and_zero_for_unused_features(
    training, held_out
):
    model = OutputModel.train(training, Settings("radiation_calendar"))
    attributions_df = compute_feature_attributions(model, training, held_out)
    contributions = dict(
        collect_sorted_rows(attributions_df, "input", "mean_abs_contribution_mw")
    )
    assert max(contributions, key=contributions.get) == "shortwave_radiation"
    used_features = {
        name for name, contribution in contributions.items() if contribution > 1e-12
    }
    assert used_features == {"shortwave_radiation", "slot", "day_of_year"}


def test_early_captures_are_corrected_towards_settled_value(spark, data_dir):
    pdf = to_pandas(settled_value_model(spark, data_dir))
    mae = pdf.filter(like="_mw").sub(pdf.settled_mw, axis=0).abs().mean()
    assert (pdf.predicted_mw >= 0).all()
    assert mae.predicted_mw < 0.7 * mae.captured_mw


def test_predict_settled_falls_back_to_captured_value_without_history(table):
    readings = [(1, 5.0), (1, 5.0), (2, -1.0), (3, None), (3.5, 6.0), (4, 7.0)]
    captures_df = table(
        "vintages", [vintage(NOON, NOON + h * HOUR, mw) for h, mw in readings]
    )
    predictions_df = predict_settled(
        captures_df, table("generation_periods", []), HOLD_OUT_FROM
    )
    assert collect_sorted_rows(predictions_df, "settled_mw", "predicted_mw") == [
        (None, 0),
        (None, 5),
        (None, 6),
    ]


def assert_minimal_huber_loss(fit, x, y):
    def huber_loss(ratio):
        abs_error = np.abs(y - ratio * x)
        return np.where(
            abs_error <= DELTA, abs_error**2 / 2, DELTA * (abs_error - DELTA / 2)
        ).mean()

    low, high = -1e7, 1e7
    for _ in range(100):
        mid = (low + high) / 2
        is_below_optimum = np.sum(x * np.clip(y - mid * x, -DELTA, DELTA)) > 0
        low, high = (mid, high) if is_below_optimum else (low, mid)
    _, num_samples, ratio, mean_loss = fit
    assert num_samples == len(x)
    assert mean_loss == pytest.approx(huber_loss(ratio), rel=1e-9, abs=1e-15)
    assert mean_loss == pytest.approx(huber_loss(low), rel=1e-12, abs=1e-15)


def test_robust_fit_matches_bisection_on_edge_cases(spark):
    rng = np.random.default_rng(2)
    radiation = rng.uniform(0.001, 1, 500)
    region_samples = [
        (
            radiation,
            np.where(
                rng.random(500) < 0.2, 0, 0.8 * radiation + rng.normal(0, 0.03, 500)
            ),
        ),
        (np.full(10, 0.5), np.full(10, 0.4)),
        (np.full(10, 0.5), np.array([0.0, 0.9] * 5)),
        (radiation[:11] * 1e-4, rng.normal(-3, 5, 11)),
        (np.full(12, 900.0), rng.normal(0.5, 0.01, 12)),
        (radiation[:20], np.zeros(20)),
        (radiation[:9], radiation[:9]),
    ]
    rows = [
        (n, float(a), float(b))
        for n, (x, y) in enumerate(region_samples)
        for a, b in zip(x, y)
    ]
    fits_df = fit_performance_ratios(
        spark.createDataFrame(rows, "region_id long, x double, y double")
    )
    for fit, (x, y) in zip(
        collect_sorted_rows(fits_df), region_samples[:-1], strict=True
    ):
        assert_minimal_huber_loss(fit, x, y)


def test_robust_fit_uses_all_settled_daylight_periods(spark, awkward_dir):
    samples_sql = f"""WITH {load_sql("latest_loads")}
        SELECT region_id, list([radiation / 1000, generation_mw / capacity_mwp])
        FROM points JOIN truth USING (region_id, hour)
        WHERE generation_mw IS NOT NULL AND capacity_mwp > 0 AND radiation > 0
        GROUP BY region_id HAVING count(*) >= 10"""
    fits = collect_sorted_rows(robust_response_fit(spark, awkward_dir))
    for fit, (_, pairs) in zip(
        fits, collect_sorted_rows(run_sql(samples_sql, awkward_dir)), strict=True
    ):
        assert_minimal_huber_loss(fit, *np.array(pairs).T)


@pytest.mark.parametrize(
    ("distinct", "regions"), [(0, 0), (1, 5), (3, 40), (4, 4), (60, 60)]
)
def test_clusters_are_stable_and_non_empty(spark, distinct, regions):
    unique_profiles = np.random.default_rng(distinct).random((distinct, 24))
    rows = [
        (region, unique_profiles[region % distinct].tolist())
        for region in range(regions)
    ]
    profiles_df = spark.createDataFrame(rows, "region_id bigint, profile array<double>")
    assignments = collect_sorted_rows(
        cluster_profiles(profiles_df, 4), "region_id", "cluster", "distance"
    )
    labels = np.array([cluster for _, cluster, _ in assignments])
    assert list(dict.fromkeys(labels)) == list(range(1, min(distinct, 4) + 1))

    points = np.array([profile for _, profile in rows])
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    for point, (_, label, distance) in zip(points, assignments, strict=True):
        distances = {
            cluster: np.linalg.norm(point - centroid)
            for cluster, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[label]) and distances[label] == min(
            distances.values()
        )
    reclustered_df = cluster_profiles(profiles_df.repartition(3), 4)
    assert collect_sorted_rows(reclustered_df, "region_id", "cluster") == [
        row[:2] for row in assignments
    ]


def test_daily_profile_requires_all_24_hours(table):
    full_day = [make_period(NOON + step * HOUR, (12 + step) % 24) for step in range(24)]
    partial_day = [row | {"region_id": 2} for row in full_day[1:]]
    profiles_df = build_daily_profiles(
        table("generation_periods", full_day + partial_day)
    )
    [(region, num_periods, profile)] = collect_sorted_rows(profiles_df)
    assert (region, num_periods) == (1, 24)
    assert profile == pytest.approx([hour / 10 for hour in range(24)])


def test_nowcast_predicts_all_held_out_samples_and_beats_both_baselines(spark, lake):
    expected_sql = load_sql("held_out_nowcast_samples")
    predictions_df = nowcast_model(spark, sample_folder("sf0.01"), lake.root)
    assert_same_rows(
        predictions_df.drop("predicted_mw"),
        run_sql(expected_sql, sample_folder("sf0.01")),
    )
    assert (
        predictions_df.filter("predicted_mw BETWEEN 0 AND capacity_mwp").count()
        == predictions_df.count()
    )
    scores = dict(collect_sorted_rows(lake.read(MODEL_SCORES), "metric", "value"))
    assert scores["mae_mw"] < 0.95 * min(
        scores["persistence_mae_mw"], scores["radiation_mae_mw"]
    )
