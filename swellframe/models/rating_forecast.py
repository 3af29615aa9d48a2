"""Forecast each spot's surf rating one day ahead from its current rating and conditions."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swellframe.functions.times import DAY, hour_of_day, to_local_month, add_seconds
from swellframe.models.features import clip, build_feature_vector, encode_cyclical
from swellframe.plans.hourly import SPOT_HOUR_KEY

# Input series required by build_examples.
SERIES = ("surf", "rating", "weather")

_LAGGED_MEASURES = (
    "wave_height_avg_m",
    "wind_speed_10m_ms",
    "wind_direction_10m_deg",
    "significant_wave_height_m",
    "mean_wave_period_s",
    "pressure_msl_hpa",
)
_WIND = clip("wind_speed_10m_ms", 0, 25)
_FEATURE_EXPRS = (
    clip("previous_rating", 0, 5),
    f"log1p({clip('wave_height_avg_m', 0, 8)})",
    f"log1p({clip('significant_wave_height_m', 0, 8)})",
    clip("mean_wave_period_s - 8", -8, 12),
    clip("pressure_msl_hpa - 1013", -30, 30),
    _WIND,
    *encode_cyclical("wind_direction_10m_deg", 360, radius=_WIND),
    *encode_cyclical("hour_of_day", 24),
    *encode_cyclical("month_of_year", 12),
)

# Adjacent hours are highly autocorrelated, so the effective sample size is far below the row count.
_REG_PARAM = 0.2


def build_examples(hourly_conditions: DataFrame) -> DataFrame:
    """Pair each hourly rating with the rating and conditions from exactly one day earlier.

    Each window partition (spot and hour of day) has at most one row per day.
    """
    same_hour_window = Window.partitionBy("spot_id", "hour_of_day").orderBy(
        "datetime_utc"
    )
    observation = F.struct("datetime_utc", "rating_score", *_LAGGED_MEASURES)
    return (
        hourly_conditions.filter("rating_score IS NOT NULL")
        .withColumn("hour_of_day", hour_of_day("datetime_utc"))
        .withColumn("earlier", F.lag(observation).over(same_hour_window))
        .filter(add_seconds("earlier.datetime_utc", DAY) == F.col("datetime_utc"))
        .select(
            *SPOT_HOUR_KEY,
            F.col("earlier.rating_score").alias("previous_rating"),
            *(f"earlier.{measure}" for measure in _LAGGED_MEASURES),
            F.col("rating_score").alias("actual_rating"),
            "hour_of_day",
            to_local_month("datetime_utc").alias("month_of_year"),
        )
    )


def train(examples: DataFrame, model_path: str) -> str | None:
    """Fit a ridge regression on ``build_examples`` output in one pass and save it to a new path.

    Returns the path, or None if the training set is empty.
    """
    if examples.isEmpty():
        return None
    estimator = LinearRegression(regParam=_REG_PARAM, solver="normal")
    input_columns = {
        "features": build_feature_vector(_FEATURE_EXPRS),
        "label": F.expr(clip("actual_rating", 0, 5)),
    }
    estimator.fit(examples.withColumns(input_columns)).save(model_path)
    return model_path


def predict(examples: DataFrame, model_path: str | None) -> DataFrame:
    """Predict a 0-5 rating per example, defaulting to the previous day's without a saved model."""
    if model_path is None:
        predictions = examples.withColumn("prediction", F.col("previous_rating"))
    else:
        model = LinearRegressionModel.load(model_path)
        predictions = model.transform(
            examples.withColumn("features", build_feature_vector(_FEATURE_EXPRS))
        )
    return predictions.selectExpr(
        *SPOT_HOUR_KEY,
        "previous_rating",
        "actual_rating",
        f"double({clip('prediction', 0, 5)}) AS predicted_rating",
    )
