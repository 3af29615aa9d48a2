"""Fixed classification rules that map readings and calendar values to labels.

Labels are the Portuguese terms used by local surfers. Arguments are column names. Heights
are in m, periods in s, wind in km/h, rain in mm/h, temperature in °C and pressure in hPa. A
null measure gets the default (last) label. Dimensions and their lookups share these rules to
stay consistent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swellframe.functions.cases import BandSpec, band, case_when, map_labels

# Portuguese names for the provider's rating keys.
RATING_NAMES = {
    "POOR": "Ruim",
    "POOR_TO_FAIR": "Ruim para Regular",
    "FAIR": "Regular",
    "FAIR_TO_GOOD": "Regular para Bom",
    "GOOD": "Bom",
    "VERY_GOOD": "Muito Bom",
    "GOOD_TO_EPIC": "Bom para Épico",
    "EPIC": "Épico",
}

# Compass sectors in whole degrees. A bearing between two sectors gets the default label.
SWELL_SECTORS = {
    "BETWEEN 46 AND 135": "Leste",
    "BETWEEN 136 AND 225": "Sul",
    "BETWEEN 226 AND 315": "Oeste",
}
WIND_SECTORS = {
    "BETWEEN 0 AND 45": "Norte",
    "BETWEEN 46 AND 135": "Leste",
    "BETWEEN 136 AND 225": "Sul",
    "BETWEEN 315 AND 360": "Norte",
}

# Tide height range, in m, in which waves break well.
FAVOURABLE_TIDE = "BETWEEN 0.2 AND 1.2"

# Categories derived in the silver layer.
WAVE_SIZES = BandSpec(
    {
        "<= 0.6": "Meio Metrinho",
        "< 1": "Meio Metro",
        "< 1.5": "Meio Metrão",
        "< 2": "Um Metro",
        "< 5": "2 Conto",
    },
    "Gigante",
)
SWELL_SIZES = BandSpec(
    {
        "< 0.5": "Muito Pequeno",
        "< 1": "Pequeno",
        "< 1.5": "Médio",
        "< 2": "Grande",
        "< 3": "Muito Grande",
    },
    "Gigante",
)
SWELL_DIRECTIONS = BandSpec(SWELL_SECTORS, "Norte")
TIDE_LEVELS = BandSpec(
    {
        "< -0.5": "Maré Muito Baixa",
        "< 0": "Maré Baixa",
        "< 0.5": "Maré Média Baixa",
        "< 1": "Maré Média",
        "< 1.5": "Maré Média Alta",
        "< 2": "Maré Alta",
    },
    "Maré Muito Alta",
)
TIDE_SUITABILITIES = BandSpec({FAVOURABLE_TIDE: "Favorável"}, "Desfavorável")
TIDE_TRENDS = BandSpec({"> 0": "Enchendo", "< 0": "Secando"}, "Estável")
DAY_LENGTHS = BandSpec(
    {"< 10": "Dia Curto", "< 12": "Dia Normal", "< 14": "Dia Longo"}, "Dia Muito Longo"
)
SURF_DAYLIGHT_LEVELS = BandSpec({"> 11": "Bom para Surf"}, "Limitado para Surf")
SEASONS = BandSpec(
    {"IN (12, 1, 2)": "Verão", "IN (3, 4, 5)": "Outono", "IN (6, 7, 8)": "Inverno"},
    "Primavera",
)


def rating_name(key: str) -> Column:
    """Map a rating key to its Portuguese name; unmapped keys pass through unchanged."""
    return F.coalesce(map_labels(key, RATING_NAMES), key)


def wave_size(height: str) -> Column:
    """Classify the maximum wave height at the beach."""
    return band(height, *WAVE_SIZES)


def swell_size(height: str) -> Column:
    """Classify the open-water swell height."""
    return band(height, *SWELL_SIZES)


def swell_sector(bearing: str) -> Column:
    """Return the compass sector that a swell comes from."""
    return band(bearing, *SWELL_DIRECTIONS)


def swell_period(period: str) -> Column:
    """Classify the swell period."""
    bands = {"< 8": "Período Curto", "< 12": "Período Médio", "< 16": "Período Longo"}
    return band(period, bands, "Período Muito Longo")


def swell_quality(height: str, period: str) -> Column:
    """Classify swell quality using minimum thresholds for both height and period."""
    cases = {
        f"{height} >= 1.5 AND {period} >= 10": "Swell Épico",
        f"{height} >= 1 AND {period} >= 8": "Swell Bom",
        f"{height} >= 0.5 AND {period} >= 6": "Swell Regular",
    }
    return case_when(cases, "Swell Fraco")


def surf_potential(height: str, period: str, sector: str) -> Column:
    """Classify a swell's surf potential; only southern swells qualify for the top class."""
    cases = {
        f"{height} >= 1.2 AND {period} >= 9 AND {sector} = 'Sul'": "Alto Potencial",
        f"{height} >= 0.8 AND {period} >= 7": "Médio Potencial",
        f"{height} >= 0.4": "Baixo Potencial",
    }
    return case_when(cases, "Sem Potencial")


def swell_rating(score: str) -> Column:
    """Map a swell score to a rating label."""
    return band(
        score,
        {">= 60": "Bom para Surf", ">= 30": "Regular para Surf"},
        "Ruim para Surf",
    )


def tide_level(height: str) -> Column:
    """Classify the tide height."""
    return band(height, *TIDE_LEVELS)


def tide_suitability(height: str) -> Column:
    """Classify the tide height as favourable or unfavourable for surfing."""
    return band(height, *TIDE_SUITABILITIES)


def tide_trend(height_change: str) -> Column:
    """Classify the tide as rising, falling or stable."""
    return band(height_change, *TIDE_TRENDS)


def day_length(hours: str) -> Column:
    """Classify the day length, measured from sunrise to sunset."""
    return band(hours, *DAY_LENGTHS)


def surf_light(hours: str) -> Column:
    """Classify daylight hours as good or limited for surfing."""
    return band(hours, *SURF_DAYLIGHT_LEVELS)


def season(month: str) -> Column:
    """Map a month to its southern-hemisphere season."""
    return band(month, *SEASONS)


def season_outlook(month: str) -> Column:
    """Label a month with its season and typical surf conditions."""
    bands = {
        "IN (12, 1, 2)": "Verão - Ondas Pequenas",
        "IN (3, 4, 5)": "Outono - Swells Consistentes",
        "IN (6, 7, 8)": "Inverno - Ondas Grandes",
    }
    return band(month, bands, "Primavera - Condições Variáveis")


def surf_season(month: str) -> Column:
    """Classify a month as high, mid or low season for beach attendance."""
    bands = {"IN (12, 1, 2, 3)": "Alta Temporada", "IN (6, 7, 8)": "Baixa Temporada"}
    return band(month, bands, "Média Temporada")


def half_year(month: str) -> Column:
    """Map a month to the first or second half of the year."""
    return band(month, {"<= 6": "Primeiro Semestre"}, "Segundo Semestre")


def wind_strength(speed: str) -> Column:
    """Classify the wind speed at the beach."""
    bands = {"<= 10": "Vento Fraco", "<= 20": "Vento Moderado", "<= 35": "Vento Forte"}
    return band(speed, bands, "Vento Muito Forte")


def wind_sector(bearing: str) -> Column:
    """Return the compass sector that the wind blows from."""
    return band(bearing, WIND_SECTORS, "Oeste")


def temperature_label(temperature: str) -> Column:
    """Classify the air temperature."""
    bands = {"< 15": "Frio", "< 20": "Fresco", "< 25": "Agradável", "< 30": "Quente"}
    return band(temperature, bands, "Muito Quente")


def pressure_label(pressure: str) -> Column:
    """Classify the air pressure."""
    return band(
        pressure,
        {"< 1010": "Pressão Baixa", "< 1020": "Pressão Normal"},
        "Pressão Alta",
    )


def rainfall(rain: str) -> Column:
    """Classify the rainfall intensity."""
    bands = {"= 0": "Sem Chuva", "< 2": "Chuva Fraca", "< 10": "Chuva Moderada"}
    return band(rain, bands, "Chuva Forte")


def weather_rating(score: str) -> Column:
    """Map a weather score to a rating label."""
    bands = {
        ">= 70": "Condições Perfeitas",
        ">= 50": "Boas Condições",
        ">= 30": "Condições Regulares",
    }
    return band(score, bands, "Condições Ruins")
