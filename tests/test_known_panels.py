"""Tests for the model jobs on synthetic regions with known ground truth and injected bad records."""

import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import lit
from heliolake.forecasting.backtests import HOLD_OUT_FROM
from heliolake.models.attribution import feature_attribution
from heliolake.models.clusters import region_profile_clusters
from heliolake.models.day_ahead import (
    day_ahead_model,
    lookahead_bias_model,
    read_samples,
    split_by_time,
)
from heliolake.models.intervals import day_ahead_intervals
from heliolake.models.output_model import OutputModel
from heliolake.models.response import robust_response_fit
from heliolake.models.settlement import settled_value_model
from heliolake.models.tuning import model_tuning
from tests.builders import (
    DAY,
    HALF_HOUR,
    HOUR,
    LOADED_AT,
    add_data_file,
    hour,
    make_period,
    vintage,
)
from tests.support import collect_sorted_rows

# Performance ratio by region: the fraction of rated capacity generated at 1000 W/m2.
RATIOS = {1: 0.60, 2: 0.62, 3: 0.90, 4: 0.92}
DAYS = range(-24, 4)
HELD_OUT_PERIODS = len(RATIOS) * 4 * 48
# Ratio of each early estimate to its settled value.
SHORTFALL = 0.9
UNKNOWN, UNSIZED, UNFORECAST = (HOLD_OUT_FROM + hours * HOUR for hours in (10, 11, 12))


@pytest.fixture(scope="module")
def panels(tmp_path_factory):
    rng = random.Random(4)
    hours, periods, captures = [], [], []
    for (region_id, ratio), day, hour_of_day in product(
        RATIOS.items(), DAYS, range(24)
    ):
        start = HOLD_OUT_FROM + day * DAY + hour_of_day * HOUR
        radiation = max(
            0.0, -800 * math.cos((hour_of_day + 0.5) * math.pi / 12)
        ) * rng.uniform(0.2, 1)
        forecast = None if start == UNFORECAST else radiation * rng.gauss(1, 0.1)
        hours.append(hour(start, radiation, region_id=region_id))
        hours.append(
            hour(
                start,
                forecast,
                region_id=region_id,
                source="previous_runs",
                lead_days=1,
            )
        )
        for time in (start, start + HALF_HOUR):
            generation_mw = 10 * ratio * radiation / 1000
            captures.append(
                vintage(
                    time, time + HOUR, generation_mw * SHORTFALL, region_id=region_id
                )
            )
            if day < 0 and rng.random() < 0.01:
                generation_mw = rng.choice([None, 0.0, -3.0, 2 * generation_mw])
            row = make_period(
                time, None if time == UNKNOWN else generation_mw, region_id=region_id
            )
            periods.append(row | {"capacity_mwp": 0.0} if time == UNSIZED else row)

    stale_overrides = {
        "fetched_at": LOADED_AT - DAY,
        "generation_mw": 99.0,
        "shortwave_radiation": 999.0,
    }
    data_dir = tmp_path_factory.mktemp("panels")
    for table_name, rows in (("weather_hours", hours), ("generation_periods", periods)):
        add_data_file(
            data_dir,
            table_name,
            [*rows, *rows[::7], *[row | stale_overrides for row in rows[::5]]],
        )
    add_data_file(data_dir, "vintages", captures + captures[::7])
    region = {"entity_type": "gsp", "region_id": 1, "latitude": 0.0, "longitude": 0.0}
    add_data_file(data_dir, "grid_regions", [region])
    return str(data_dir)


def mean_absolute_error(df, prediction_col, actual_col="actual_mw"):
    return df.selectExpr(f"avg(abs({prediction_col} - {actual_col}))").first()[0]


def test_model_predicts_every_usable_period_and_fits_each_region(spark, panels):
    predictions_df = day_ahead_model(spark, panels)
    times = [time for (time,) in collect_sorted_rows(predictions_df, "time")]
    assert len(times) == HELD_OUT_PERIODS - 3 * len(RATIOS)
    assert UNKNOWN in times and UNSIZED not in times and UNFORECAST not in times
    totals_df = (
        predictions_df.dropna().groupBy("region_id").sum("predicted_mw", "actual_mw")
    )
    for _, predicted, actual in collect_sorted_rows(totals_df):
        assert predicted == pytest.approx(actual, rel=0.06)


def test_ground_truth_weather_gives_much_lower_error_than_forecast(spark, panels):
    predictions_df = lookahead_bias_model(spark, panels)
    assert predictions_df.count() == HELD_OUT_PERIODS - 4 * len(RATIOS)
    assert (
        mean_absolute_error(predictions_df, "hindsight_mw")
        < mean_absolute_error(predictions_df, "honest_mw") / 3
    )


def test_prediction_intervals_cover_about_80_percent_and_are_zero_at_night(
    spark, panels
):
    intervals_pdf = day_ahead_intervals(spark, panels).toArrow().to_pandas()
    daylight_pdf = intervals_pdf[intervals_pdf.actual_mw > 0]
    assert (
        0.7
        < daylight_pdf.actual_mw.between(
            daylight_pdf.p10_mw, daylight_pdf.p90_mw
        ).mean()
        < 0.9
    )
    assert (intervals_pdf.p90_mw[intervals_pdf.actual_mw == 0] == 0).all()


def test_tuning_prefers_low_region_penalty_when_regions_differ(spark, panels):
    ranking = collect_sorted_rows(model_tuning(spark, panels), "rank", "region_penalty")
    assert [penalty for _, penalty in ranking] == [5.0] * 6 + [100.0] * 6


def test_radiation_is_the_only_important_feature(spark, panels):
    train_df, holdout_df = split_by_time(read_samples(spark, panels), HOLD_OUT_FROM)
    model = OutputModel.train(train_df)
    is_daylight = "shortwave_radiation > 0"
    mean_radiation = (
        train_df.filter(is_daylight).selectExpr("avg(shortwave_radiation)").first()[0]
    )
    daylight_df = holdout_df.filter(is_daylight)
    ablated_mae, baseline_mae = (
        mean_absolute_error(model.predict(df), "predicted_mw", "generation_mw")
        for df in (
            daylight_df.withColumn("shortwave_radiation", lit(mean_radiation)),
            daylight_df,
        )
    )
    mae_increases = dict(
        collect_sorted_rows(
            feature_attribution(spark, panels), "input", "mae_increase_mw"
        )
    )
    assert ablated_mae > 2 * baseline_mae
    assert mae_increases.pop("shortwave_radiation") == pytest.approx(
        ablated_mae - baseline_mae
    )
    assert max(map(abs, mae_increases.values())) < 0.02


def test_settled_value_model_corrects_early_estimate_bias(spark, panels):
    predictions_df = settled_value_model(spark, panels)
    assert predictions_df.count() == HELD_OUT_PERIODS
    assert mean_absolute_error(predictions_df, "predicted_mw", "settled_mw") < 0.001


def test_robust_fit_recovers_performance_ratios(spark, panels):
    fitted_ratios = dict(
        collect_sorted_rows(
            robust_response_fit(spark, panels), "region_id", "performance_ratio"
        )
    )
    assert fitted_ratios == pytest.approx(RATIOS, abs=0.002)


def test_clustering_separates_low_and_high_performance_regions(spark, panels):
    clusters_df = region_profile_clusters(spark, panels, count=2)
    assert collect_sorted_rows(clusters_df, "region_id", "cluster") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
