"""End-to-end CLI tests, ordered to follow a typical workflow."""

from datetime import date

import pytest

from swellframe import cli
from swellframe.functions.times import HOUR
from swellframe.jobs import late_weather
from swellframe.sources.provider import Provider
from swellframe.sources.table import Table
from tests.tables import (
    to_epoch_seconds,
    land_response,
    make_payload,
    collect_sorted_tuples,
    parse_utc,
    values,
    write_input_tables,
)

START = to_epoch_seconds("2021-08-31 12:00")


@pytest.fixture
def command(warehouse):
    return lambda *args: cli.main([*args, "--warehouse", warehouse.root])


def write_payload_folder(tmp_path, name, *responses):
    return write_input_tables(tmp_path / name, {"feed_payloads": responses})


def test_run_followed_by_repairs_and_reports(command, warehouse, tmp_path, capsys):
    surf_payload = make_payload(
        1, "surf", [{"timestamp": START, "surf": {"min": 1, "max": 2}}]
    )
    initial_dir = write_payload_folder(
        tmp_path, "first", surf_payload, make_payload(2, "wind", [], status_code=500)
    )
    assert (
        command("run", "--data", initial_dir, "--skip-transform", "--skip-tests") == 0
    )
    assert not warehouse.table("stg_surf").exists()

    retry_dir = write_payload_folder(
        tmp_path, "retry", make_payload(3, "wind", [{"timestamp": START, "speed": 9}])
    )
    assert command("repair", "--data", retry_dir) == 0
    backfill_dir = write_payload_folder(
        tmp_path, "more", make_payload(4, "wind", [{"timestamp": START + HOUR}])
    )
    assert (
        command(
            "backfill",
            "--data",
            backfill_dir,
            "--feed",
            "wind",
            "--start-date",
            "2021-08-31",
        )
        == 0
    )
    assert command("compact", "bronze_wind") == 0
    assert values(warehouse.table("bronze_wind").read(), "fetch_id") == [3, 4]

    assert (
        command("run", "--data", initial_dir, "--skip-bronze", "--stop-after", "fact")
        == 0
    )
    assert command("marts", "--name", "mart_best_surf_times") == 0
    capsys.readouterr()
    assert (
        command("sql", "SELECT hour_of_day, avg_wind_speed FROM mart_best_surf_times")
        == 0
    )
    assert "|12|9.0|" in capsys.readouterr().out.replace(" ", "")

    spot_dir = tmp_path / "files" / "spot_id=1"
    spot_dir.mkdir(parents=True)
    (spot_dir / "late.csv").write_text("2021-08-31T12:00:00Z;21;;;;;0;;\n")
    assert command("late-weather", "--files", str(spot_dir.parent)) == 0
    refreshed_df = warehouse.table(late_weather.SCORED_HOURS_TABLE).read()
    assert collect_sorted_tuples(
        refreshed_df, "temperature_2m_celsius", "refreshed"
    ) == [(21.0, True)]
    assert command("marts", "--name", "mart_best_surf_times") == 0
    assert values(
        warehouse.table("mart_best_surf_times").read(), "avg_temperature"
    ) == [21.0]


def test_run_reads_directly_from_landing_files(command, warehouse, tmp_path):
    landing_dir = tmp_path / "files"
    land_response(
        landing_dir, 1, "surf", [{"timestamp": START, "surf": {"min": 1, "max": 2}}]
    )
    (landing_dir / "weather").mkdir()
    (landing_dir / "weather" / "august.csv").write_text(
        "2021-08-31T12:00:00Z;21;;;;;0;;\n"
    )
    assert (
        command(
            "run", "--files", str(landing_dir), "--spot-id", "1", "--stop-after", "fact"
        )
        == 0
    )
    fact_df = warehouse.table("fact_surf_conditions").read()
    assert collect_sorted_tuples(
        fact_df, "wave_height_avg_m", "temperature_2m_celsius"
    ) == [(1.5, 21.0)]


def test_single_window_load_succeeds_and_strict_weather_load_fails(
    command, warehouse, awkward_data
):
    window_args = ("--feed", "tides", "--start-date", "2021-08-31")
    assert command("bronze", "--data", awkward_data, *window_args) == 0
    assert command("weather", "--data", awkward_data, "--strict") == 1
    assert warehouse.names() == ["bronze_tides", "ingestion_log"]


def test_fetch_skips_successfully_loaded_windows(command, tmp_path, monkeypatch):
    tables = {
        "spots": [{"spot_id": 1}, {"spot_id": 2}],
        "feed_payloads": [make_payload(1, "wind", [{"timestamp": START}])],
    }
    data_args = ("--data", write_input_tables(tmp_path / "data", tables))
    window_args = ("--feed", "wind", "--start-date", "2021-08-31")
    fetch_calls = []

    def fake_fetch_windows(windows, provider, data_dir):
        fetch_calls.append((values(windows, "spot_id"), provider))

    monkeypatch.setattr(cli.fetch, "fetch_windows", fake_fetch_windows)
    # The URL and token are dummy values for this test.
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, "made-up")
    assert command("bronze", *data_args, *window_args) == 0
    assert (
        command("fetch", *data_args, *window_args, "--url", "https://provider.invalid")
        == 0
    )
    assert fetch_calls == [([2], Provider("https://provider.invalid", "made-up"))]


def test_stream_processes_available_data_and_stops(
    spark, command, warehouse, awkward_data, tmp_path
):
    weather_df = spark.read.parquet(f"{awkward_data}/bronze_weather.parquet").filter(
        "spot_id = 1"
    )
    weather_df.write.parquet(str(tmp_path / "bronze_weather.parquet"))
    assert command("stream", "hazards", "--data", str(tmp_path)) == 0
    alerts_df = Table(spark, f"{warehouse.root}/streams/hazards/output").read()
    assert set(values(alerts_df, "spot_id")) == {1}


def test_query_writes_result_to_output_path(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "dates")
    assert (
        cli.main(["query", "dim_date", "--data", awkward_data, "--output", output_path])
        == 0
    )
    assert values(spark.read.parquet(output_path), "date_key")[:2] == [1, 2]


def test_query_accepts_only_supported_options(spark, awkward_data, tmp_path):
    def run_query(name, *options):
        output_path = str(tmp_path / name)
        assert (
            cli.main(
                [
                    "query",
                    name,
                    "--data",
                    awkward_data,
                    "--output",
                    output_path,
                    *options,
                ]
            )
            == 0
        )
        return spark.read.parquet(output_path)

    outlook_df = run_query("weekly_outlook", "--today", "2021-12-30", "--weekend-only")
    assert set(values(outlook_df, "date_br")) == {date(2022, 1, 1), date(2022, 1, 2)}
    upcoming_df = run_query(
        "upcoming_surfable_hours", "--now", "2021-08-31T07:30-03:00"
    )
    assert values(upcoming_df, "datetime_utc")[0] == parse_utc("2021-08-31 11:00")

    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("thresholds.wind.windy = 1000")
    classified_df = run_query(
        "classify_weather_measures", "--config", str(settings_path)
    )
    assert set(values(classified_df, "is_windy")) == {False}
    with pytest.raises(SystemExit, match="2"):
        run_query("dim_date", "--seed", "1")


def test_failed_job_exits_with_status_1(command, tmp_path):
    assert command("run", "--data", str(tmp_path / "nowhere")) == 1
    assert command("marts") == 1


def test_invalid_settings_fail_fast_with_status_2(
    command, warehouse, tmp_path, awkward_data
):
    settings_path = tmp_path / "bad.toml"
    settings_path.write_text("thresholds.rain.dry = 50")
    with pytest.raises(SystemExit, match="2"):
        command("run", "--data", awkward_data, "--config", str(settings_path))
    assert warehouse.names() == []
