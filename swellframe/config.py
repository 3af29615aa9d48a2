"""Run configuration: date range, local time zone, business thresholds and mart toggles.

Every value has a default, so a TOML file only needs to list overrides. Settings are validated
on construction, so an invalid file fails before any Spark work starts.
"""

from __future__ import annotations

import math
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from itertools import pairwise
from pathlib import Path
from typing import Any, ClassVar, Self
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

LOCAL_ZONE = "America/Sao_Paulo"


class ConfigError(ValueError):
    """Raised when a setting is unknown, has the wrong type or conflicts with another."""


@dataclass(frozen=True)
class _Section:
    """A group of settings whose values must match the types of their defaults."""

    rising: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            expected_type = type(field.default)
            if expected_type is float:
                is_valid = type(value) in (int, float) and math.isfinite(value)
            else:
                is_valid = type(value) is expected_type
            if not is_valid:
                raise ConfigError(
                    f"{field.name} must be a {expected_type.__name__}, not {value!r}"
                )
        for lower, upper in pairwise(self.rising):
            if getattr(self, lower) >= getattr(self, upper):
                raise ConfigError(f"{lower} must be below {upper}")

    def updated(self, overrides: Mapping[str, Any]) -> Self:
        """Return a copy with ``overrides`` applied; nested sections take nested mappings."""
        field_names = {field.name for field in fields(self)}
        values = dict(overrides)
        for name, value in overrides.items():
            if name not in field_names:
                raise ConfigError(
                    f"{name} is not a setting; choose from {sorted(field_names)}"
                )
            if is_dataclass(getattr(self, name)) and isinstance(value, Mapping):
                try:
                    values[name] = getattr(self, name).updated(value)
                except ConfigError as error:
                    raise ConfigError(f"{name}.{error}") from None
        return replace(self, **values)


@dataclass(frozen=True)
class Temperature(_Section):
    """Upper bounds of the air temperature bands, in °C."""

    rising = ("cold", "mild", "hot")
    cold: float = 18.0
    mild: float = 24.0
    hot: float = 30.0


@dataclass(frozen=True)
class Wind(_Section):
    """Upper bounds of the wind bands, and the speed above which an hour is windy, in m/s."""

    rising = ("calm", "moderate", "strong")
    calm: float = 3.0
    moderate: float = 7.0
    strong: float = 12.0
    windy: float = 10.0


@dataclass(frozen=True)
class Rain(_Section):
    """Upper bounds of the rain bands, in mm/h."""

    rising = ("dry", "light", "moderate")
    dry: float = 0.1
    light: float = 2.0
    moderate: float = 10.0


@dataclass(frozen=True)
class Pressure(_Section):
    """Upper bounds of the air pressure bands, in hPa."""

    rising = ("low", "normal")
    low: float = 1000.0
    normal: float = 1020.0


@dataclass(frozen=True)
class SeaHeight(_Section):
    """Upper bounds of the significant wave height bands, in m."""

    rising = ("calm", "moderate", "rough")
    calm: float = 0.5
    moderate: float = 1.5
    rough: float = 3.0


@dataclass(frozen=True)
class SeaPeriod(_Section):
    """Upper bounds of the mean wave period bands, in s."""

    rising = ("short", "medium")
    short: float = 5.0
    medium: float = 10.0


@dataclass(frozen=True)
class SwellHeight(_Section):
    """Upper bounds of the swell height bands, and the minimum height for each flag, in m."""

    rising = ("small", "medium", "big")
    small: float = 0.6
    medium: float = 1.2
    big: float = 2.4
    quality: float = 0.6
    surfable: float = 0.9
    big_wave: float = 1.8


@dataclass(frozen=True)
class SwellPeriod(_Section):
    """Upper bounds of the swell period bands, and the minimum period for each flag, in s."""

    rising = ("short", "medium", "long")
    short: float = 8.0
    medium: float = 12.0
    long: float = 16.0
    quality: float = 10.0
    surfable: float = 10.0


@dataclass(frozen=True)
class SurfQuality(_Section):
    """Wave (m), wind (m/s) and rain (mm/h) thresholds for each surf quality class."""

    excellent_min_wave: float = 0.9
    excellent_max_wind: float = 6.0
    excellent_max_rain: float = 2.0
    good_min_wave: float = 0.6
    good_max_wind: float = 8.0
    regular_min_wave: float = 0.3


@dataclass(frozen=True)
class Conditions(_Section):
    """Wave (m), wind (m/s) and rain (mm/h) thresholds for each class of general conditions."""

    ideal_min_wave: float = 0.6
    ideal_max_wind: float = 5.0
    ideal_max_rain: float = 0.0
    good_max_wind: float = 8.0
    good_max_rain: float = 0.0
    calm_rain_min_rain: float = 0.1
    calm_rain_max_wind: float = 5.0


@dataclass(frozen=True)
class Thresholds(_Section):
    """Business rule thresholds that can be tuned without code changes."""

    temperature: Temperature = Temperature()
    wind: Wind = Wind()
    rain: Rain = Rain()
    pressure: Pressure = Pressure()
    sea_height: SeaHeight = SeaHeight()
    sea_period: SeaPeriod = SeaPeriod()
    swell_height: SwellHeight = SwellHeight()
    swell_period: SwellPeriod = SwellPeriod()
    surf_quality: SurfQuality = SurfQuality()
    conditions: Conditions = Conditions()


@dataclass(frozen=True)
class MartSwitches(_Section):
    """Flags selecting which marts to build. Threshold-driven marts are enabled by default."""

    mart_rain_surf_analysis: bool = True
    mart_surf_quality_trends: bool = True
    mart_ideal_conditions: bool = True
    mart_wind_analysis: bool = True
    mart_seasonal_patterns: bool = True
    mart_surf_alerts: bool = True
    mart_best_surf_times: bool = False
    mart_rain_analysis: bool = False
    mart_swell_patterns: bool = False
    mart_seasonal_insights: bool = False
    mart_session_recommendations: bool = False
    mart_weather_insights: bool = False

    @classmethod
    def only(cls, *names: str) -> Self:
        """Return toggles with only the named marts enabled."""
        all_disabled = cls(**{field.name: False for field in fields(cls)})
        return all_disabled.updated(dict.fromkeys(names, True))

    def enabled(self) -> list[str]:
        """Return the names of the enabled marts."""
        return [field.name for field in fields(self) if getattr(self, field.name)]


@dataclass(frozen=True)
class Settings(_Section):
    """Settings that control what a run computes. Input and output paths are passed separately."""

    start_date: date = date(2020, 1, 1)
    end_date: date = date(2022, 12, 31)
    time_zone: str = LOCAL_ZONE
    archive_responses: bool = False
    thresholds: Thresholds = Thresholds()
    marts: MartSwitches = MartSwitches()

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.start_date > self.end_date:
            raise ConfigError("start_date must not be after end_date")
        try:
            ZoneInfo(self.time_zone)
        except (ZoneInfoNotFoundError, ValueError, OSError):
            raise ConfigError(
                f"time_zone {self.time_zone!r} is not a known zone"
            ) from None


DEFAULT_SETTINGS = Settings()
DEFAULT_THRESHOLDS = DEFAULT_SETTINGS.thresholds


def load_settings(path: str | Path | None = None) -> Settings:
    """Load and validate a TOML settings file, or return the defaults if no path is given."""
    if path is None:
        return DEFAULT_SETTINGS
    try:
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error
    return DEFAULT_SETTINGS.updated(overrides)
