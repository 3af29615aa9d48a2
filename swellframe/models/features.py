"""Model features, computed independently for each row to prevent data leakage."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.functions import times
from swellframe.functions.cases import band
from swellframe.plans.daytime import GOOD_RATING
from swellframe.plans.hourly import SPOT_HOUR_KEY
from swellframe.plans.star import Star, drop_orphan_facts

# Models are trained on the first two years of the default period and evaluated on the third.
TRAINING_CUTOFF = datetime(2022, 1, 1, tzinfo=UTC)


def forecast_features(gold: Star) -> DataFrame:
    """Build labelled wind, pressure, wave and calendar features per hour, dropping orphan facts."""
    return drop_orphan_facts(gold).select(
        *SPOT_HOUR_KEY,
        "wind_speed_10m_ms",
        "wind_direction_10m_deg",
        "pressure_msl_hpa",
        "significant_wave_height_m",
        "mean_wave_period_s",
        times.hour_of_day("datetime_utc").alias("hour_of_day"),
        times.day_of_week(times.to_local_date("datetime_utc")).alias("day_of_week"),
        times.to_local_month("datetime_utc").alias("month_of_year"),
        F.col("rating_score").alias("surf_rating"),
        band("rating_score", {f">= {GOOD_RATING}": 1}, 0).alias("good_surf_flag"),
    )


def split_by_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set before ``cutoff`` and a test set at or after it."""
    is_before_cutoff = F.col("datetime_utc") < cutoff
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def encode_cyclical(expr: str, period: float, radius: str = "1") -> list[str]:
    """Return sine and cosine SQL expressions for a cyclical value, so 23:00 is next to midnight."""
    return [
        f"{radius} * {trig_fn}(2 * pi() * {expr} / {period})"
        for trig_fn in ("sin", "cos")
    ]


def clip(expr: str, low: float, high: float) -> str:
    """Return null-preserving SQL that clips a value so sensor spikes don't skew a linear model."""
    return f"IF({expr} < {low}, {low}, IF({expr} > {high}, {high}, {expr}))"


def build_feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Assemble a feature vector, filling nulls with zero and adding missing-value indicators.

    The indicators let a linear model learn the best imputed value for each feature.
    """
    values = [f"coalesce(double({expr}), 0)" for expr in feature_exprs]
    null_indicators = [f"double(({expr}) IS NULL)" for expr in feature_exprs]
    return array_to_vector(F.expr(f"array({', '.join(values + null_indicators)})"))
