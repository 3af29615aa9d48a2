"""Tests for streaming jobs with partitioned tables, late-arriving files and mid-batch failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swellframe.functions.times import HOUR
from swellframe.sources.inputs import SCHEMAS, input_path, read_input
from swellframe.streaming.alerts import HazardAlerts, IdealAlerts
from swellframe.streaming.arrivals import replay_table, read_file_stream
from swellframe.streaming.tides import TideIngest
from swellframe.streaming.trackers import BigSwellSpells, LatestConditions, WindWindows
from tests.compare import assert_same_rows, run_reference_sql
from tests.tables import (
    create_arrow_table,
    to_epoch_seconds,
    from_epoch_seconds,
    make_payload,
    collect_sorted_tuples,
    write_input_tables,
)


class StreamInputFolders:
    """File source directories that tests write to in order to feed a streaming job."""

    def __init__(self, job, base_dir):
        self.job = job
        self.folders = {table_name: base_dir / table_name for table_name in job.inputs}
        for folder in self.folders.values():
            folder.mkdir()

    def drop(self, table_name, rows):
        folder = self.folders[table_name]
        rows = (
            create_arrow_table(SCHEMAS[table_name], rows)
            if isinstance(rows, list)
            else rows
        )
        pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")

    def catch_up(self):
        streams = [
            read_file_stream(self.job.spark, str(folder), table_name, files_per_batch=1)
            for table_name, folder in self.folders.items()
        ]
        return self.job.catch_up(*streams)


@pytest.mark.parametrize(
    ("kind", "definition", "breaking_table"),
    [
        (TideIngest, "stream_tide_ingest", "output"),
        (HazardAlerts, "stream_hazard_alerts", "output"),
        (IdealAlerts, "stream_ideal_alerts", "signals"),
        (WindWindows, "stream_wind_windows", "output"),
        (LatestConditions, "stream_latest_conditions", "output"),
        (BigSwellSpells, "stream_big_swell_spells", "output"),
    ],
)
def test_job_writes_exactly_once_across_two_failures(
    spark,
    tmp_path,
    awkward_data,
    break_once,
    monkeypatch,
    kind,
    definition,
    breaking_table,
):
    spots_df = read_input(spark, awkward_data, "spots")
    job = kind(spark, str(tmp_path / "job"), grain="year", fixed={"spots": spots_df})
    job.compact_every = 3
    input_folders = StreamInputFolders(job, tmp_path)

    def write_input_split(split_index):
        for table_name in kind.inputs:
            arrow_table = pq.read_table(input_path(awkward_data, table_name))
            input_folders.drop(
                table_name,
                arrow_table.take(list(range(split_index, arrow_table.num_rows, 3))),
            )

    write_input_split(0)
    write_input_split(1)
    break_once(breaking_table, nth=2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        input_folders.catch_up()

    def fail_before_checkpoint(batch_df, tag):
        kind.apply(job, batch_df, tag)
        raise OSError("second power cut")

    with monkeypatch.context() as patch:
        patch.setattr(job, "apply", fail_before_checkpoint)
        with pytest.raises(StreamingQueryException, match="second power cut"):
            input_folders.catch_up()

    write_input_split(2)
    expected = run_reference_sql(definition, awkward_data)
    assert expected.num_rows > 0
    assert_same_rows(input_folders.catch_up().select(expected.column_names), expected)


def test_late_reading_merges_two_spells_across_midnight(spark, tmp_path):
    start_epoch_s = to_epoch_seconds("2021-03-31 22:00")

    def make_swell_row(offset_hours, height=1.8):
        return {
            "spot_id": 1,
            "epoch_s": start_epoch_s + offset_hours * HOUR,
            "height_m": height,
        }

    input_folders = StreamInputFolders(
        BigSwellSpells(spark, str(tmp_path / "job"), grain="day"), tmp_path
    )
    input_folders.drop(
        "bronze_swells",
        [make_swell_row(0), make_swell_row(3), make_swell_row(1, height=1.79)],
    )
    assert input_folders.catch_up().count() == 2
    input_folders.drop(
        "bronze_swells", [make_swell_row(2), make_swell_row(3, height=2.5)]
    )
    assert collect_sorted_tuples(input_folders.catch_up()) == [
        (
            1,
            from_epoch_seconds(start_epoch_s),
            from_epoch_seconds(start_epoch_s + 3 * HOUR),
            3,
            2.5,
        )
    ]


def test_ideal_alert_is_emitted_once_both_inputs_arrive(spark, tmp_path):
    hour_epoch_s = to_epoch_seconds("2021-03-06 02:00")
    weather_row = {
        "spot_id": 1,
        "validdate": from_epoch_seconds(hour_epoch_s),
        "precip_1h_mm": 0.0,
        "wind_speed_10m_ms": 5.0,
    }
    input_folders = StreamInputFolders(
        IdealAlerts(spark, str(tmp_path / "job"), grain="day"), tmp_path
    )
    input_folders.drop("bronze_weather", [weather_row])
    assert collect_sorted_tuples(input_folders.catch_up()) == []
    surf_row = {
        "spot_id": 1,
        "epoch_s": hour_epoch_s + 9,
        "surf_min": 0.6,
        "surf_max": 0.6,
    }
    input_folders.drop("bronze_surf", [surf_row])
    assert collect_sorted_tuples(input_folders.catch_up()) == [
        (
            1,
            from_epoch_seconds(hour_epoch_s),
            from_epoch_seconds(hour_epoch_s - 3 * HOUR).date(),
        )
    ]


def test_failed_tide_responses_are_quarantined(spark, tmp_path):
    job = TideIngest(spark, str(tmp_path / "job"))
    input_folders = StreamInputFolders(job, tmp_path)
    # The truncated JSON body is synthetic test data.
    malformed_payload = make_payload(1, "tides", [], body='{"data": {"ti')
    input_folders.drop(
        "feed_payloads",
        [malformed_payload, make_payload(2, "tides", [{"timestamp": 0, "height": 1}])],
    )
    assert collect_sorted_tuples(input_folders.catch_up(), "fetch_id", "height_m") == [
        (2, 1.0)
    ]
    assert collect_sorted_tuples(job.set_aside.read(), "failure_kind", "body") == [
        ("bad_json", malformed_payload["body"])
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_across_micro_batches(
    spark, awkward_data, tmp_path, files
):
    wind_df = read_input(spark, awkward_data, "bronze_wind")
    wind_df.repartition(files).write.parquet(input_path(str(tmp_path), "bronze_wind"))
    batch_sizes = []
    stream_df = replay_table(spark, str(tmp_path), "bronze_wind", ["record_id"])
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    checkpoint_dir = str(tmp_path / "checkpoint")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, wind_df.count())


def test_micro_batches_are_bounded_and_write_incrementally(spark, tmp_path):
    wind_rows = [
        {"record_id": n, "spot_id": 1, "epoch_s": n * 6 * HOUR} for n in range(200)
    ]
    data_dir = write_input_tables(tmp_path / "data", {"bronze_wind": wind_rows})
    job = WindWindows(spark, str(tmp_path / "job"), grain="whole")
    stream_df = replay_table(
        spark, data_dir, "bronze_wind", job.inputs["bronze_wind"], max_rows=20
    )
    assert job.catch_up(stream_df).count() == 400
    batch_folders = (tmp_path / "job" / "output" / "data").iterdir()
    assert [pq.read_table(folder).num_rows for folder in batch_folders] == [40] * 10
