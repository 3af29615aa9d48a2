"""Bands and classifications based on the configured thresholds. Wind is in m/s here, not km/h."""

from pyspark.sql import Column, DataFrame

from swellframe.config import (
    DEFAULT_THRESHOLDS,
    Conditions,
    Rain,
    SeaHeight,
    Thresholds,
    Wind,
)
from swellframe.functions.cases import band_if_not_null, case_when, flag
from swellframe.plans.hourly import SPOT_HOUR_KEY

# The series required by ``with_surf_classes``.
CLASS_SERIES = ("surf", "weather")

EXCELLENT = "Excelente"
GOOD = "Bom"
IDEAL = "Ideais"

# Labels of the highest bands, also used as safety hazard names.
GALE = "Vento Muito Forte"
DOWNPOUR = "Chuva Forte"
HEAVY_SEA = "Mar Muito Agitado"


def wind_band(speed_col: str, thresholds: Wind) -> Column:
    """Classify wind speed into a band."""
    bands = {
        f"<= {thresholds.calm}": "Vento Calmo",
        f"<= {thresholds.moderate}": "Vento Moderado",
        f"<= {thresholds.strong}": "Vento Forte",
    }
    return band_if_not_null(speed_col, bands, GALE)


def rain_band(rain_col: str, thresholds: Rain) -> Column:
    """Classify hourly rainfall into a band."""
    bands = {
        f"< {thresholds.dry}": "Sem Chuva",
        f"<= {thresholds.light}": "Chuva Fraca",
        f"<= {thresholds.moderate}": "Chuva Moderada",
    }
    return band_if_not_null(rain_col, bands, DOWNPOUR)


def sea_band(height_col: str, thresholds: SeaHeight) -> Column:
    """Classify wave height into a sea state band."""
    bands = {
        f"< {thresholds.calm}": "Mar Calmo",
        f"<= {thresholds.moderate}": "Mar Moderado",
        f"<= {thresholds.rough}": "Mar Agitado",
    }
    return band_if_not_null(height_col, bands, HEAVY_SEA)


def classify_weather_measures(
    weather_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify each weather reading's measures into bands; a null measure gets a null band."""
    temperature = thresholds.temperature
    pressure = thresholds.pressure
    period = thresholds.sea_period
    temperature_bands = {
        f"< {temperature.cold}": "Frio",
        f"<= {temperature.mild}": "Ameno",
        f"<= {temperature.hot}": "Quente",
    }
    pressure_bands = {
        f"< {pressure.low}": "Baixa Pressão",
        f"<= {pressure.normal}": "Pressão Normal",
    }
    period_bands = {
        f"< {period.short}": "Período Curto",
        f"<= {period.medium}": "Período Médio",
    }
    derived_cols = {
        "temperature_band": band_if_not_null(
            "temperature_2m_celsius", temperature_bands, "Muito Quente"
        ),
        "wind_band": wind_band("wind_speed_10m_ms", thresholds.wind),
        "rain_band": rain_band("precipitation_1h_mm", thresholds.rain),
        "pressure_band": band_if_not_null(
            "pressure_msl_hpa", pressure_bands, "Alta Pressão"
        ),
        "sea_band": sea_band("significant_wave_height_m", thresholds.sea_height),
        "period_band": band_if_not_null(
            "mean_wave_period_s", period_bands, "Período Longo"
        ),
        "is_windy": flag(f"wind_speed_10m_ms > {thresholds.wind.windy}"),
    }
    return weather_df.withColumns(derived_cols).select(*SPOT_HOUR_KEY, *derived_cols)


def classify_swell_measures(
    swells_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify each dominant swell into bands and add quality, big wave and surfable flags."""
    height_col = "swell_1_height_m"
    period_col = "swell_1_period_s"
    height_limits = thresholds.swell_height
    period_limits = thresholds.swell_period
    height_bands = {
        f"< {height_limits.small}": "Swell Pequeno",
        f"<= {height_limits.medium}": "Swell Médio",
        f"<= {height_limits.big}": "Swell Grande",
    }
    period_bands = {
        f"< {period_limits.short}": "Período Curto",
        f"< {period_limits.medium}": "Período Médio",
        f"< {period_limits.long}": "Período Longo",
    }
    derived_cols = {
        "height_band": band_if_not_null(height_col, height_bands, "Swell Muito Grande"),
        "period_band": band_if_not_null(
            period_col, period_bands, "Período Muito Longo"
        ),
        "is_quality_swell": flag(
            f"{period_col} >= {period_limits.quality} AND {height_col} >= {height_limits.quality}"
        ),
        "is_big_wave": flag(f"{height_col} >= {height_limits.big_wave}"),
        "is_good_for_surf": flag(
            f"{period_col} >= {period_limits.surfable} AND {height_col} >= {height_limits.surfable}"
        ),
    }
    return swells_df.withColumns(derived_cols).select(
        *SPOT_HOUR_KEY, height_col, period_col, *derived_cols
    )


def ideal_waves_predicate(thresholds: Conditions) -> str:
    """Return a SQL predicate on silver columns for ideal wave conditions."""
    return f"wave_height_avg_m >= {thresholds.ideal_min_wave}"


def ideal_weather_predicate(thresholds: Conditions) -> str:
    """Return a SQL predicate on silver columns for ideal weather conditions."""
    return _dry_and_calm_predicate(thresholds.ideal_max_rain, thresholds.ideal_max_wind)


def _dry_and_calm_predicate(max_rain: float, max_wind: float) -> str:
    # Negative rain is a sensor fault, so it does not count as dry.
    return f"precipitation_1h_mm BETWEEN 0 AND {max_rain} AND wind_speed_10m_ms <= {max_wind}"


def with_surf_classes(
    hourly_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``surf_quality`` and ``condition_class`` based on wave height, wind and rain."""
    wave_col = "wave_height_avg_m"
    wind_col = "wind_speed_10m_ms"
    rain_col = "precipitation_1h_mm"
    surf_limits = thresholds.surf_quality
    condition_limits = thresholds.conditions
    is_excellent = (
        f"{wave_col} >= {surf_limits.excellent_min_wave} AND {wind_col} <= {surf_limits.excellent_max_wind}"
        f" AND {rain_col} <= {surf_limits.excellent_max_rain}"
    )
    quality_rules = {
        is_excellent: EXCELLENT,
        f"{wave_col} >= {surf_limits.good_min_wave} AND {wind_col} <= {surf_limits.good_max_wind}": GOOD,
        f"{wave_col} >= {surf_limits.regular_min_wave}": "Regular",
    }
    is_calm_rain = f"{rain_col} >= {condition_limits.calm_rain_min_rain} AND {wind_col} <= {condition_limits.calm_rain_max_wind}"
    condition_rules = {
        f"{ideal_weather_predicate(condition_limits)} AND {ideal_waves_predicate(condition_limits)}": IDEAL,
        _dry_and_calm_predicate(
            condition_limits.good_max_rain, condition_limits.good_max_wind
        ): "Boas",
        is_calm_rain: "Chuva mas Vento Calmo",
    }
    return hourly_df.withColumns(
        {
            "surf_quality": case_when(quality_rules, "Ruim"),
            "condition_class": case_when(condition_rules, "Outras"),
        }
    )
