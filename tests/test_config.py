"""Tests for loading and validating settings."""

import tomllib
from dataclasses import asdict
from pathlib import Path

import pytest

from swellframe.config import DEFAULT_SETTINGS, ConfigError, MartSwitches, load_settings
from swellframe.jobs import layers

EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "settings.example.toml"


def load_settings_from_text(tmp_path, text):
    path = tmp_path / "settings.toml"
    path.write_text(text)
    return load_settings(path)


def test_example_file_lists_every_default():
    assert tomllib.loads(EXAMPLE_SETTINGS_PATH.read_text(encoding="utf-8")) == asdict(
        DEFAULT_SETTINGS
    )
    assert load_settings(EXAMPLE_SETTINGS_PATH) == load_settings() == DEFAULT_SETTINGS


def test_settings_file_overrides_only_specified_keys(tmp_path):
    settings = load_settings_from_text(
        tmp_path, "thresholds.wind.calm = 2\nmarts.mart_surf_alerts = false"
    )
    assert (settings.thresholds.wind.calm, settings.thresholds.wind.moderate) == (2, 7)
    assert set(DEFAULT_SETTINGS.marts.enabled()) - set(settings.marts.enabled()) == {
        "mart_surf_alerts"
    }


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("thresholds.wind.clam = 2", "thresholds.wind.clam is not a setting"),
        ("thresholds.wind.calm = 8", "thresholds.wind.calm must be below moderate"),
        ("thresholds.wind.calm = '3 OR true'", "calm must be a float"),
        ("thresholds.wind.calm = nan", "calm must be a float"),
        ("thresholds = 3", "thresholds must be"),
        ("marts.mart_surf_alerts = 1", "must be a bool"),
        ("end_date = 2019-12-31", "start_date must not be after"),
        ("time_zone = 'Atlantis/Beach'", "not a known zone"),
        ("no toml", "cannot read"),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, text, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load_settings_from_text(tmp_path, text)


def test_every_mart_has_a_toggle():
    assert set(asdict(MartSwitches())) == {
        *layers.ANALYSIS_MARTS,
        *layers.CONDITION_MARTS,
    }
