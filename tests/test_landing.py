"""Tests for fetching, validating and archiving responses, and for reading weather files.

All malformed bodies and lines, URLs and the token are synthetic test data.
"""

import gzip
import hashlib
import json
from datetime import date

import pytest

from swellframe.config import LOCAL_ZONE
from swellframe.jobs.fetch import fetch_windows
from swellframe.queries.ingestion import archive_payloads, fetch_audit_trail
from swellframe.sources import feeds, payloads
from tests.compare import assert_same_rows, run_reference_sql
from tests.tables import (
    to_epoch_seconds,
    create_input_df,
    make_payload,
    collect_sorted_tuples,
    values,
    write_input_tables,
)

GOOD = '{"data": {"wind": [{"timestamp": 1}, {}]}}'


@pytest.mark.parametrize("keep_records", [True, False])
def test_entire_body_must_be_valid_json(spark, keep_records):
    failure_kind_by_body = {
        GOOD: None,
        f"\n {GOOD} \r\n": None,
        GOOD[:-1]: "bad_json",
        GOOD + " trailing": "bad_json",
        f"{GOOD}, {GOOD}": "bad_json",
        GOOD.replace('"', "'"): "bad_json",
        GOOD.replace("1", "NaN"): "bad_json",
        GOOD + '],"x":[1': "bad_json",
        GOOD + '],"closed":true} <html>': "bad_json",
        '1],"documents":[{},' + GOOD: "bad_json",
        '{"a":1,"a":2,"data":{"wind":[7,{"timestamp":5}]}}': None,
        " ": "bad_json",
        None: "bad_json",
        "null": "no_records",
        '"text"': "no_records",
        f"[{GOOD}]": "no_records",
        GOOD.replace("wind", "Wind"): "no_records",
        '{"data": {"wind": {"timestamp": 1}}}': "no_records",
    }
    responses = [
        make_payload(fetch_id, "wind", [], body=body)
        for fetch_id, body in enumerate(failure_kind_by_body)
    ]
    parsed_df = payloads.parse_responses(
        create_input_df(spark, "feed_payloads", *responses), keep_records=keep_records
    )
    assert values(parsed_df, "failure_kind", "fetch_id") == list(
        failure_kind_by_body.values()
    )
    row_counts = values(parsed_df, "row_count", "fetch_id")
    assert row_counts == [0 if kind else 2 for kind in failure_kind_by_body.values()]


def test_type_mismatch_nulls_only_the_invalid_field(spark):
    records = [
        {"timestamp": 1, "speed": "calm", "gust": 2},
        {"timestamp": 2, "speed": 3},
    ]
    payloads_df = create_input_df(
        spark, "feed_payloads", make_payload(1, "wind", records)
    )
    records_df = payloads.read_records(payloads_df, feeds.WIND)
    assert collect_sorted_tuples(records_df, "epoch_s", "speed", "gust") == [
        (1, None, 2.0),
        (2, 3.0, None),
    ]


def test_record_positions_are_assigned_before_filtering(spark):
    cutoff_epoch = to_epoch_seconds("2023-01-01 02:59:59")
    records = [{}, {"timestamp": cutoff_epoch + 1}, None, {"timestamp": cutoff_epoch}]
    payloads_df = create_input_df(
        spark, "feed_payloads", make_payload(1, "tides", records)
    )
    records_df = payloads.read_records(payloads_df, feeds.TIDES)
    filtered_df = payloads.clip_to_end_date(records_df, date(2022, 12, 31), LOCAL_ZONE)
    assert values(filtered_df, "record_pos") == [3]


def test_unknown_feed_raises_value_error():
    with pytest.raises(ValueError, match="buoys"):
        feeds.get_feed("buoys")


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_manifest_matches_reference_sql(request, spark, data):
    data_dir = request.getfixturevalue(data)
    manifest_df = archive_payloads(spark, data_dir).drop("raw_file")
    assert_same_rows(manifest_df, run_reference_sql("archive_manifest", data_dir))


def test_audit_trail_links_each_fetch_to_archived_body_for_its_window(spark, tmp_path):
    latest_response = make_payload(2, "wind", [], status_code=500)
    responses = [
        make_payload(1, "wind", [{}]),
        latest_response,
        make_payload(3, "wind", [{}], content_type="text/html"),
    ]
    audit_df = fetch_audit_trail(
        spark, write_input_tables(tmp_path, {"feed_payloads": responses})
    )
    checksum = hashlib.sha256(latest_response["body"].encode()).hexdigest()
    assert collect_sorted_tuples(
        audit_df, "fetch_id", "link_state", "archived_fetch_id", "hash_sha256"
    ) == [
        (1, "superseded", 2, checksum),
        (2, "archived", 2, checksum),
        (3, "not_archived", None, None),
    ]
