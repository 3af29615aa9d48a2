"""Data marts that summarize surf quality by hour, month, swell and weather.

Each takes the fact table (or the output of ``hourly.build_scored_hours``) and aggregates across
all spots, unless ``by`` adds grouping columns such as ``["spot_id"]``. Each ``by`` group has a
small, bounded number of rows, so it can be ranked in a single window partition. Ranks and labels
use values rounded to remove floating-point noise; display rounding is applied last.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.functions.aggregates import format_distinct_months, percent_where
from swellframe.functions.cases import band, case_when, map_labels
from swellframe.functions.rounding import round_for_display, round_for_comparison
from swellframe.functions.times import UTC, hour_of_day, to_local_month
from swellframe.operators.ranking import rank_descending
from swellframe.plans.star import SWELL_LABELS, month_attributes, join_dimension

SWELL_PATTERN_LABELS = (*SWELL_LABELS[:4], "session_classification")
WEATHER_COMBO_LABELS = (
    "rain_wind_combo",
    "wind_effect",
    "temp_comfort",
    "pressure_condition",
    "weather_rating",
)

# Label values referenced by other reports.
DRY = "Sem Chuva"
CALM_RAIN = "Chuva + Vento Calmo"
CALM_DRY = "Sem Chuva + Vento Calmo"
OFFSHORE = "Offshore (Ideal)"
IDEAL_TEMPERATURE = "Temperatura Ideal"
SWELL_TO_HUNT = "HUNT THIS SWELL!"
PREMIUM_MONTH = "Mês Premium"

# Maps each average to its source column in the fact table.
_MEAN_SOURCE_COLUMNS = {
    "avg_surf_quality": "surf_quality_index",
    "avg_session_potential": "session_potential_score",
    "avg_rating": "rating_score",
    "avg_wave_height": "wave_height_avg_m",
    "avg_wind_speed": "wind_speed_kph",
    "avg_temperature": "temperature_2m_celsius",
    "avg_precipitation": "precipitation_1h_mm",
}


def _mean_exprs(*aliases: str) -> list[Column]:
    return [
        F.expr(f"avg({_MEAN_SOURCE_COLUMNS[alias]}) AS {alias}") for alias in aliases
    ]


def _double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]


def _stabilize_doubles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: round_for_comparison(name) for name in _double_columns(df)}
    )


def _round_for_display(df: DataFrame, decimal_places: Mapping[str, int]) -> DataFrame:
    """Round each double column to one decimal place, unless overridden in ``decimal_places``."""
    return df.withColumns(
        round_for_display(
            {name: decimal_places.get(name, 1) for name in _double_columns(df)}
        )
    )


def mart_best_surf_times(
    fact_df: DataFrame, by: Sequence[str] = (), zone: str = UTC
) -> DataFrame:
    """Aggregate by hour of day in ``zone`` and rank by mean surf quality."""
    hourly_stats_df = fact_df.groupBy(
        *by, hour_of_day("datetime_utc", zone).alias("hour_of_day")
    ).agg(
        *_mean_exprs("avg_surf_quality", "avg_session_potential"),
        percent_where("is_good_surf").alias("pct_good_surf"),
        percent_where("is_surfable_size").alias("pct_surfable_size"),
        *_mean_exprs("avg_wave_height", "avg_wind_speed", "avg_temperature"),
        F.count("*").alias("total_observations"),
        F.count_if("is_good_surf").alias("good_surf_sessions"),
    )
    period_bands = {
        "BETWEEN 5 AND 8": "Dawn Patrol (Madrugada)",
        "BETWEEN 9 AND 11": "Manhã",
        "BETWEEN 12 AND 14": "Meio-dia",
        "BETWEEN 15 AND 17": "Tarde",
        "BETWEEN 18 AND 20": "Final de Tarde",
    }
    combined_score = F.expr("""0.4 * avg_surf_quality + 0.3 * avg_session_potential
           + 0.2 * pct_good_surf + 0.1 * pct_surfable_size""")
    recommendation_bands = {
        ">= 60": "Horário Premium",
        ">= 45": "Bom para Surf",
        ">= 30": "Surf Médio",
    }
    ranked_df = hourly_stats_df.select(
        *by,
        "hour_of_day",
        band("hour_of_day", period_bands, "Noite/Madrugada").alias("time_period"),
        *hourly_stats_df.drop(*by, "hour_of_day").columns,
        rank_descending(round_for_comparison("avg_surf_quality"), by).alias(
            "rank_by_quality"
        ),
        round_for_comparison(combined_score).alias("combined_score"),
    ).withColumn(
        "recommendation",
        band("combined_score", recommendation_bands, "Melhor Descansar"),
    )
    return _round_for_display(ranked_df, {"avg_wave_height": 2})


def mart_rain_analysis(fact_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate surf quality and wind by rainfall band, excluding hours with null precipitation."""
    rainfall_bands = {
        "= 0": DRY,
        "<= 1": "Chuva Leve (0-1mm)",
        "<= 5": "Chuva Moderada (1-5mm)",
        "<= 10": "Chuva Forte (5-10mm)",
    }
    rain_category = band("precipitation_1h_mm", rainfall_bands, "Chuva Intensa (>10mm)")
    rain_stats_df = (
        fact_df.filter("precipitation_1h_mm IS NOT NULL")
        .groupBy(*by, rain_category.alias("rain_category"))
        .agg(
            F.count("*").alias("total_sessions"),
            *_mean_exprs("avg_surf_quality", "avg_session_potential", "avg_rating"),
            *_mean_exprs("avg_wave_height", "avg_wind_speed"),
            percent_where("is_good_surf").alias("pct_good_surf"),
            percent_where("is_good_wind").alias("pct_good_wind"),
            F.count_if("is_good_surf").alias("good_surf_rainy_sessions"),
        )
    )
    insight_rules = {
        f"avg_surf_quality >= 70 AND rain_category = '{DRY}'": "Clássico Sem Chuva",
        "avg_surf_quality >= 70": "Chuva Boa para Surf!",
        "avg_surf_quality >= 60": "Surfável",
    }
    ranked_df = _stabilize_doubles(rain_stats_df).withColumns(
        {
            "quality_rank": rank_descending("avg_surf_quality", by),
            "rain_insight": case_when(insight_rules, "Condições Ruins"),
        }
    )
    return _round_for_display(ranked_df, {"avg_rating": 2, "avg_wave_height": 2})


def mart_swell_patterns(
    fact_df: DataFrame,
    dim_swell_df: DataFrame,
    by: Sequence[str] = (),
    min_hours: int = 10,
) -> DataFrame:
    """Aggregate surf quality and success rate by swell pattern.

    Patterns observed for fewer than ``min_hours`` hours are dropped as noise.
    """
    session_rules = {
        "swell_quality = 'Swell Épico' AND rating_score >= 4": "Sessão Épica",
        "swell_quality = 'Swell Bom' AND rating_score >= 3": "Sessão Boa",
        "swell_quality = 'Swell Regular'": "Sessão Regular",
    }
    pattern_stats_df = (
        join_dimension(fact_df, dim_swell_df, "swell_key", *SWELL_LABELS[:4])
        .withColumn("session_classification", case_when(session_rules, "Sessão Fraca"))
        .withColumn("month", to_local_month("datetime_utc"))
        .groupBy(*by, *SWELL_PATTERN_LABELS)
        .agg(
            F.count("*").alias("total_occurrences"),
            *_mean_exprs(
                "avg_surf_quality", "avg_session_potential", "avg_wave_height"
            ),
            percent_where("is_good_surf").alias("success_rate_pct"),
            F.count_if("is_good_surf").alias("epic_sessions"),
            F.expr("avg(surf_quality_index) * log10(count(*) + 1) AS preference_score"),
            format_distinct_months("month").alias("best_months"),
        )
        .filter(F.col("total_occurrences") >= min_hours)
    )
    recommendation_rules = {
        "avg_surf_quality >= 80 AND success_rate_pct >= 5": SWELL_TO_HUNT,
        "avg_surf_quality >= 70": "Swell Confiável",
        "avg_surf_quality >= 60": "Swell OK",
    }
    labeled_df = _stabilize_doubles(pattern_stats_df).withColumn(
        "recommendation", case_when(recommendation_rules, "Skip")
    )
    return _round_for_display(labeled_df, {"avg_wave_height": 2})


def mart_seasonal_insights(
    fact_df: DataFrame, by: Sequence[str] = (), zone: str = UTC
) -> DataFrame:
    """Rank calendar months by surf quality, success rate and wave size across all years.

    Each month is also assigned a rating and a recommended strategy.
    """
    monthly_stats_df = fact_df.groupBy(
        *by, to_local_month("datetime_utc", zone).alias("month")
    ).agg(
        F.count("*").alias("total_sessions"),
        *_mean_exprs("avg_surf_quality", "avg_session_potential", "avg_wave_height"),
        *_mean_exprs("avg_wind_speed", "avg_temperature"),
        F.count_if("is_good_surf").alias("good_surf_days"),
        percent_where("is_good_surf").alias("pct_good_surf"),
        percent_where("is_surfable_size").alias("pct_surfable"),
        F.max("wave_height_avg_m").alias("biggest_waves"),
        F.stddev_samp("surf_quality_index").alias("consistency_score"),
    )
    rating_rules = {
        "avg_surf_quality >= 75 AND pct_good_surf >= 2": PREMIUM_MONTH,
        "avg_surf_quality >= 70": "Mês Bom",
        "avg_surf_quality >= 65": "Mês OK",
    }
    strategy_rules = {
        "biggest_waves >= 2": "Foque em Ondas Grandes",
        "pct_good_surf >= 2": "Aproveite a Consistência",
        "avg_temperature >= 25": "Mês para Relaxar na Água",
    }
    attribute_exprs = month_attributes("month")
    del attribute_exprs["half_year"]
    ranked_df = _stabilize_doubles(monthly_stats_df).select(
        *by,
        "month",
        *(expr.alias(name) for name, expr in attribute_exprs.items()),
        *monthly_stats_df.drop(*by, "month").columns,
        rank_descending("avg_surf_quality", by).alias("quality_rank"),
        rank_descending("pct_good_surf", by).alias("success_rank"),
        rank_descending("biggest_waves", by).alias("size_rank"),
        case_when(rating_rules, "Mês Fraco").alias("month_rating"),
        case_when(strategy_rules, "Seja Seletivo").alias("monthly_strategy"),
    )
    return _round_for_display(ranked_df, {"avg_wave_height": 2, "biggest_waves": 2})


def mart_weather_insights(
    fact_df: DataFrame,
    dim_weather_df: DataFrame,
    by: Sequence[str] = (),
    min_hours: int = 5,
) -> DataFrame:
    """Rank combinations of rain, wind, temperature and pressure by mean surf quality.

    Combinations observed for fewer than ``min_hours`` hours are dropped before ranking.
    ``weather_insight`` describes what is notable about a combination, and ``recommendation``
    indicates whether to seek or avoid it.
    """
    dim_columns = ("wind_direction_category", "weather_rating")
    combo_stats_df = (
        join_dimension(fact_df, dim_weather_df, "weather_key", *dim_columns)
        .withColumns(_weather_combo_labels())
        .groupBy(*by, *WEATHER_COMBO_LABELS)
        .agg(
            F.count("*").alias("total_sessions"),
            *_mean_exprs("avg_surf_quality", "avg_session_potential"),
            percent_where("is_good_surf").alias("success_rate_pct"),
            F.count_if("is_good_surf").alias("good_sessions"),
            *_mean_exprs("avg_wind_speed", "avg_temperature", "avg_precipitation"),
            F.max("surf_quality_index").alias("best_session_quality"),
        )
        .filter(F.col("total_sessions") >= min_hours)
    )
    insight_rules = {
        f"rain_wind_combo = '{CALM_RAIN}' AND avg_surf_quality >= 70": "Teoria Confirmada!",
        f"wind_effect = '{OFFSHORE}' AND avg_surf_quality >= 75": "Offshore Magic",
        f"temp_comfort = '{IDEAL_TEMPERATURE}' AND avg_surf_quality >= 70": "Conforto Total",
        "success_rate_pct >= 3": "Combo Confiável",
    }
    recommendation_rules = {
        "avg_surf_quality >= 75 AND success_rate_pct >= 2": "Procure Esta Condição!",
        "avg_surf_quality >= 65": "Condição Boa",
        "avg_surf_quality >= 55": "Condição OK",
    }
    ranked_df = _stabilize_doubles(combo_stats_df).withColumns(
        {
            "quality_rank": rank_descending("avg_surf_quality", by),
            "weather_insight": case_when(insight_rules, "Combo Regular"),
            "recommendation": case_when(recommendation_rules, "Evite"),
        }
    )
    return _round_for_display(
        ranked_df, {"success_rate_pct": 2, "avg_precipitation": 2}
    )


def _weather_combo_labels() -> dict[str, Column]:
    rain_wind_rules = {
        "precipitation_1h_mm > 0 AND wind_speed_kph <= 15": CALM_RAIN,
        "precipitation_1h_mm > 0 AND wind_speed_kph > 15": "Chuva + Vento Forte",
        "precipitation_1h_mm = 0 AND wind_speed_kph <= 15": CALM_DRY,
        "precipitation_1h_mm = 0 AND wind_speed_kph > 15": "Sem Chuva + Vento Forte",
    }
    # The coast faces east, so a westerly wind is offshore.
    wind_effect_by_direction = {
        "Oeste": OFFSHORE,
        "Leste": "Onshore (Ruim)",
        "Sul": "Side-shore Sul",
        "Norte": "Side-shore Norte",
    }
    temperature_bands = {
        "BETWEEN 22 AND 26": IDEAL_TEMPERATURE,
        "BETWEEN 18 AND 30": "Temperatura Boa",
        "< 18": "Frio",
    }
    pressure_bands = {
        "< 1010": "Baixa Pressão (Tempestade)",
        "> 1020": "Alta Pressão (Estável)",
    }
    return {
        "rain_wind_combo": case_when(rain_wind_rules, "Indefinido"),
        "wind_effect": map_labels("wind_direction_category", wind_effect_by_direction),
        "temp_comfort": band(
            "temperature_2m_celsius", temperature_bands, "Muito Quente"
        ),
        "pressure_condition": band(
            "pressure_msl_hpa", pressure_bands, "Pressão Normal"
        ),
    }
