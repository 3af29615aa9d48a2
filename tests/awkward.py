"""Synthetic test data covering the edge cases that the input tables allow.

Measures are null or fall on or near every threshold. Readings are duplicated, refetched, off the
hour and out of order, and span leap days, DST transitions, year boundaries and the Unix epoch. IDs
include negative and very large values. Responses and weather lines are deliberately malformed.
"""

import json
from collections.abc import Iterator
from datetime import date
from random import Random

from swellframe.functions.times import DAY, HOUR
from swellframe.sources.feeds import FEED_NAMES
from tests.tables import to_epoch_seconds, from_epoch_seconds, make_payload

_SPOTS = [
    {
        "spot_id": -5,
        "spot_name": "Praia Única ",
        "region_name": "Sul",
        "latitude": -27.5,
    },
    {"spot_id": 1, "spot_name": "Praia Única ", "region_name": "Sul"},
    {"spot_id": 2, "spot_name": None, "region_name": "Sul"},
    {"spot_id": 3, "spot_name": "", "region_name": "Sul"},
    {"spot_id": 4, "spot_name": "Canto", "region_name": "sul"},
    {"spot_id": 2**62, "spot_name": "Longe", "region_name": None},
]
_SPOT_IDS = [*(spot["spot_id"] for spot in _SPOTS), 99]

_HOUR_COUNTS_BY_START = {
    "1969-12-31 21:00": 6,
    "2018-11-03 22:00": 10,
    "2020-02-28 20:00": 30,
    "2021-08-31 00:00": 40,
    "2021-12-30 12:00": 70,
    "2022-12-24 00:00": 62,
    "2022-12-31 12:00": 20,
    **{f"2021-{month:02d}-15 08:00": 3 for month in range(1, 13)},
}
_HOURS = [
    to_epoch_seconds(start) + HOUR * n
    for start, hours in _HOUR_COUNTS_BY_START.items()
    for n in range(hours)
]
_WINDOW_STARTS = [
    date(2020, 2, 18),
    date(2021, 8, 31),
    date(2022, 12, 24),
    date(2021, 1, 2),
]

_HEIGHTS = (
    0.0,
    0.3,
    0.4,
    0.5,
    0.6,
    0.8,
    0.85,
    0.9,
    1.0,
    1.2,
    1.5,
    1.8,
    2.0,
    2.4,
    2.5,
    3.0,
    5.0,
)
_PERIODS = (0.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 16.0)
_BEARINGS = (
    -1.0,
    0.0,
    45.0,
    45.5,
    46.0,
    135.0,
    135.5,
    136.0,
    180.0,
    225.0,
    226.0,
    315.0,
    361.0,
)
_MEASURES = {
    "bronze_rating": {
        "rating_key": (
            "VERY_POOR",
            "POOR",
            "FAIR",
            "fair_to_good",
            " GOOD",
            "EPIC",
            "",
            "ÉPIC",
        ),
        "rating_value": (-1.0, 0.0, 0.5, 1.5, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0, 5.5, 3e9),
    },
    "bronze_surf": {
        "surf_min": _HEIGHTS,
        "surf_max": _HEIGHTS,
        "surf_plus": (True, False),
        "human_relation": ("Waist high", "waist high ", "", "longo " * 400),
        "raw_min": _HEIGHTS,
        "raw_max": _HEIGHTS,
    },
    "bronze_wind": {
        "speed": (0.0, 5.0, 10.0, 10.05, 15.0, 20.0, 25.0, 35.0, 35.1, 400.0),
        "gust": (0.0, 12.5, 80.0),
        "direction_deg": _BEARINGS,
        "direction_type": ("Offshore", "offshore", "Cross-shore\t"),
    },
    "bronze_tides": {
        "tide_type": ("NORMAL", "HIGH", "LOW"),
        "height_m": (-0.6, -0.5, 0.0, 0.19, 0.2, 0.5, 1.0, 1.2, 1.5, 2.0),
    },
    "bronze_weather": {
        "t_2m_c": (
            -0.04,
            -3.25,
            15.0,
            18.0,
            20.0,
            22.0,
            24.0,
            25.0,
            26.0,
            28.0,
            30.0,
            30.05,
        ),
        "wind_dir_10m_d": _BEARINGS,
        "wind_speed_10m_ms": (
            0.0,
            0.85,
            3.0,
            4.0,
            5.0,
            6.0,
            7.0,
            8.0,
            10.0,
            12.0,
            40.0,
        ),
        "mean_wave_direction_d": _BEARINGS,
        "mean_wave_period_s": _PERIODS,
        "precip_1h_mm": (*[0.0] * 9, -0.1, 0.05, 0.1, 1.0, 2.0, 5.0, 10.0, 10.5),
        "pressure_2m_hpa": (999.0, 1000.0, 1010.0, 1013.0, 1020.0, 1023.0, 1024.0),
        "significant_wave_height_m": _HEIGHTS,
    },
}
_SWELL_COMPONENT_VALUES = {
    "height_m": _HEIGHTS,
    "period_s": _PERIODS,
    "direction_deg": _BEARINGS,
    "swell_power": (0.0, 12.5, 300.0),
    "impact": (0.0, 0.5),
}
_CSV_LINE_TEMPLATES = (
    "{time};{number};90;3.5;;8;{number};1013;1.2",
    " {time} ; {number} ;;;;;0;;\r",
    "{time};;;;;;;;",
    "{time};1,5;90;3.5;;8;0;1013;1.2",
    "{time};+1;90;3.;;8;0;1e3;1.2",
    "{time};1;2;3",
    "2021-02-29T00:00:00Z;x;2;3;4;5;6;7;8",
    "validdate;t_2m:C",
    " \r",
    "# comentário",
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table. Output is deterministic for a given seed."""
    rng = Random(seed)
    tables = {name: list(_generate_readings(rng, name)) for name in _MEASURES}
    tables["bronze_swells"] = list(_generate_swell_components(rng))
    tables["bronze_sunlight"] = list(_generate_sunlight_rows(rng))
    tables["ingestion_log"] = list(_generate_fetch_log(rng))
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    landing_tables = {
        "feed_payloads": list(_generate_payloads(rng)),
        "weather_lines": list(_lines(rng)),
    }
    return {**tables, **landing_tables, "spots": _SPOTS}


def _sample_fields(rng: Random, field_values: dict[str, tuple]) -> dict:
    return {
        name: rng.choice(values)
        for name, values in field_values.items()
        if rng.random() > 0.1
    }


def _generate_deliveries(
    rng: Random, timestamps: list[int]
) -> Iterator[tuple[dict, int]]:
    for spot_id in _SPOT_IDS:
        for timestamp in timestamps:
            for _ in range(rng.choice((0, 1, 1, 1, 1, 1, 2, 3))):
                metadata = {
                    "record_id": rng.randrange(-(2**63), 2**63),
                    "spot_id": spot_id,
                    "fetch_id": rng.randrange(120),
                    "loaded_at": from_epoch_seconds(rng.randrange(2**31)),
                }
                yield metadata, timestamp + rng.choice(
                    (0, 0, 0, 0, 0, 0, 1, 1_800, 3_599)
                )


def _generate_readings(rng: Random, table_name: str) -> Iterator[dict]:
    for metadata, timestamp in _generate_deliveries(rng, _HOURS):
        time_fields = {
            "epoch_s": timestamp,
            "validdate": from_epoch_seconds(timestamp + rng.choice((0, 0, 0, 0.25))),
        }
        yield {**metadata, **time_fields, **_sample_fields(rng, _MEASURES[table_name])}


def _generate_swell_components(rng: Random) -> Iterator[dict]:
    for metadata, timestamp in _generate_deliveries(rng, _HOURS):
        record = {
            **metadata,
            "epoch_s": timestamp,
            **_sample_fields(rng, {"total_power": (0.0, 500.0)}),
        }
        for slot in rng.sample(range(40), rng.choice((1, 1, 1, 2, 6, 9))):
            yield {
                **record,
                "slot": slot,
                **_sample_fields(rng, _SWELL_COMPONENT_VALUES),
            }


def _generate_sunlight_rows(rng: Random) -> Iterator[dict]:
    midnights = sorted({timestamp // DAY * DAY + 3 * HOUR for timestamp in _HOURS})
    for metadata, midnight in _generate_deliveries(rng, midnights):
        sunrise = midnight + 6 * HOUR
        day_lengths = (-HOUR, 10 * HOUR, 10 * HOUR + 1, 11 * HOUR, 12 * HOUR, 14 * HOUR)
        event_times = {
            "dawn": (sunrise - 1_500,),
            "sunrise": (sunrise,),
            "sunset": tuple(sunrise + day_length for day_length in day_lengths),
            "dusk": (sunrise + 15 * HOUR,),
        }
        yield {**metadata, "midnight": midnight, **_sample_fields(rng, event_times)}


def _window(rng: Random) -> dict:
    return {
        "spot_id": rng.choice(_SPOT_IDS[:3]),
        "start_date": rng.choice(_WINDOW_STARTS),
    }


def _generate_fetch_log(rng: Random) -> Iterator[dict]:
    for fetch_id in range(100):
        yield {
            **_window(rng),
            "fetch_id": fetch_id,
            "feed": rng.choice((*FEED_NAMES, "Wind")),
            "status": rng.choice(("success", "failure", "failure", "SUCCESS")),
            "row_count": rng.randrange(25),
            "error_text": rng.choice((None, "", "é" * 120, "🌊" * 121)),
            "ingested_at": from_epoch_seconds(rng.randrange(2) * DAY),
        }


def _record(rng: Random, feed: str) -> dict | None:
    if rng.random() < 0.05:
        return None
    timestamp = rng.choice(_HOURS[40:60] + _HOURS[-45:-36])
    component_values = {
        "height": (0, 1.5),
        "period": (10,),
        "direction": (180,),
        "power": (7,),
    }
    surf_record = {"min": 1, "max": 1.5, "plus": True, "raw": {"min": 0.9}}
    fields_by_feed = {
        "rating": {
            "rating": (None, {}, {"key": 'ÉPIC "x"', "value": 4}, {"value": 2.5})
        },
        "surf": {"surf": (surf_record, {"raw": None})},
        "swells": {
            "power": (0, 500),
            "utcOffset": (-3, -2),
            "swells": (
                None,
                [],
                [_sample_fields(rng, component_values) for _ in range(3)],
                [None, {}],
            ),
        },
        "wind": {
            "speed": (5, 20.5),
            "gust": (None, 30),
            "direction": (270,),
            "directionType": ("",),
        },
        "tides": {"type": ("LOW",), "height": (-0.5, 1)},
        "sunlight": {
            "sunrise": (timestamp + HOUR,),
            "sunset": (None, timestamp + 12 * HOUR + 1),
        },
    }
    common_fields = {
        "midnight" if feed == "sunlight" else "timestamp": (timestamp,),
        "extra": ([{"a": 1}],),
    }
    return _sample_fields(rng, {**common_fields, **fields_by_feed[feed]})


def _generate_payloads(rng: Random) -> Iterator[dict]:
    for fetch_id in range(90, 400):
        feed = rng.choice(FEED_NAMES)
        records = [_record(rng, feed) for _ in range(rng.choice((0, 1, 8, 8, 20)))]
        valid_payload = make_payload(fetch_id, feed, records, **_window(rng))
        body = valid_payload["body"]
        overrides = (
            {"status_code": None, "body": None, "error_text": "timed out"},
            {"status_code": 503},
            {"feed": "buoys"},
            {"content_type": "Application/JSON"},
            {"content_type": None},
            {"body": json.dumps(json.loads(body), indent=1) + "\r\n"},
            *(
                {"body": text}
                for text in (body[:-1], body + "}", body + body, f"[{body}]")
            ),
            *(
                {"body": text}
                for text in ("", "<html>", "null", "7", '{"data": []}', "{}")
            ),
            {"body": json.dumps({"data": {feed: {"timestamp": 0}}})},
        )
        yield valid_payload | (rng.choice(overrides) if rng.random() < 0.4 else {})


def _lines(rng: Random) -> Iterator[dict]:
    for line_index in range(900):
        timestamp = from_epoch_seconds(
            rng.choice(_HOURS[30:90]) + rng.choice((0, 0, 1_800))
        )
        yield {
            "line_id": line_index * 5_000 - 100_000,
            "spot_id": rng.choice(_SPOT_IDS[:3]),
            "file_name": rng.choice(("a.csv", "b.csv")),
            "line_text": rng.choice(
                _CSV_LINE_TEMPLATES[:2] * 3 + _CSV_LINE_TEMPLATES
            ).format(
                time=f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
                number=rng.choice(("0", "-0.5", "018.25")),
            ),
        }
