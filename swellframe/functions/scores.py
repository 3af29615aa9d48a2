"""Scoring expressions built from points and weighted terms, capped at 100.

Arguments are column names, in the units documented in ``labels``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swellframe.functions.cases import band, capped_score, case_when, weighted_term
from swellframe.functions.labels import FAVOURABLE_TIDE
from swellframe.functions.rounding import round_for_comparison


def swell_score(height: str, period: str, sector: str) -> Column:
    """Score a swell by height and period; southern swells suit this coast best and get a bonus."""
    return capped_score(
        weighted_term(height, 20),
        weighted_term(period, 3),
        band(sector, {"= 'Sul'": 20}, 0),
    )


def weather_score(
    wind: str, bearing: str, temperature: str, pressure: str, rain: str
) -> Column:
    """Score the weather; a light offshore (westerly) wind scores higher than no wind."""
    wind_points = {
        f"{bearing} BETWEEN 225 AND 315 AND {wind} BETWEEN 5 AND 15": 30,
        f"{wind} <= 10": 20,
        f"{wind} <= 20": 10,
    }
    return capped_score(
        case_when(wind_points, 0),
        band(temperature, {"BETWEEN 18 AND 26": 25, "BETWEEN 15 AND 30": 15}, 5),
        band(pressure, {"BETWEEN 1013 AND 1023": 25}, 10),
        band(rain, {"= 0": 20, "< 1": 10}, 0),
    )


def surf_quality_index(
    rating: str, swell_height: str, swell_period: str, tide: str
) -> Column:
    """Score wave quality from the rating, swell height, swell period and tide."""
    score = capped_score(
        weighted_term(rating, 20),
        weighted_term(swell_height, 15),
        weighted_term(swell_period, 2),
        band(tide, {FAVOURABLE_TIDE: 10}, 0),
    )
    return round_for_comparison(score)


def session_potential(
    wave: str, wind: str, temperature: str, rain: str, daylight: str
) -> Column:
    """Score a surf session's potential from wave height, weather and daylight hours."""
    score = capped_score(
        weighted_term(wave, 25),
        band(wind, {"<= 15": 20}, 5),
        band(temperature, {"BETWEEN 18 AND 28": 15}, 5),
        band(rain, {"= 0": 15}, 0),
        band(daylight, {"> 10": 10}, 5),
    )
    return round_for_comparison(score)


def beginner_score(wave: str, wind: str, rain: str, temperature: str) -> Column:
    """Score an hour for beginners, favouring small waves and mild weather."""
    score = capped_score(
        band(wave, {"BETWEEN 0.5 AND 1.2": 40}, 10),
        band(wind, {"<= 15": 25}, 5),
        band(rain, {"= 0": 20}, 10),
        band(temperature, {"BETWEEN 20 AND 28": 15}, 5),
    )
    return score.cast("double")


def advanced_score(quality: str, wave: str, rating: str, wind: str) -> Column:
    """Score an hour for experienced surfers, weighting wave size and quality over comfort."""
    score = capped_score(
        weighted_term(quality, 0.4),
        F.coalesce(band(wave, {">= 1.5": 30}), weighted_term(wave, 15)),
        F.coalesce(band(rating, {">= 4": 20}), weighted_term(rating, 4)),
        band(wind, {"<= 20": 10}, 0),
    )
    return round_for_comparison(score)
