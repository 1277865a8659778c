"""Tests for the command-line interface."""

import pytest

from heliolake import cli
from heliolake.jobs import JOBS
from heliolake.models.day_ahead import EVALUATED_MODEL
from heliolake.models.output_model import OutputModel, Settings
from tests.builders import HOUR, NOON, add_data_file, vintage, make_weather_spec
from tests.support import collect_sorted_rows, sample_folder


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_passes_options_to_job_and_writes_output(spark, tmp_path):
    add_data_file(
        tmp_path,
        "vintages",
        [vintage(NOON, NOON + hours * HOUR, hours) for hours in (1, 2)],
    )
    output_path = str(tmp_path / "known")
    cli.main(
        [
            "vintage_as_of",
            str(tmp_path),
            "--cut-off",
            "2025-06-01T13:30",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "generation_mw") == [
        (1.0,)
    ]


def test_invalid_input_exits_with_error_message(tmp_path):
    add_data_file(tmp_path, "weather_specs", [make_weather_spec(3, "previous_runs")])
    with pytest.raises(SystemExit, match="weather spec 3 breaks the rule lead_missing"):
        cli.main(["request_checks", str(tmp_path), "--strict"])


def test_live_service_calls_are_opt_in():
    parse = cli.build_parser().parse_args
    assert not parse(["weather_ingest", "tables"]).live
    assert (
        parse(["weather_ingest", "tables", "--live", "--connections", "4"]).connections
        == 4
    )
    assert not parse(["live_service_poll", "tables"]).live
    assert parse(["live_service_poll", "tables", "--live"]).live


def test_saved_model_uses_hyperparameter_options(lake):
    data_dir = sample_folder("sf0.001")
    cli.main(
        ["day_ahead_model", data_dir, "--root", lake.root, "--region-penalty", "100"]
    )
    assert OutputModel.load(lake, EVALUATED_MODEL).settings == Settings(
        region_penalty=100
    )
