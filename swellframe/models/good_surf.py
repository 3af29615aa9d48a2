"""A binary classifier that predicts good surf from weather, sea state and calendar features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.models.features import clip, build_feature_vector, encode_cyclical
from swellframe.plans.hourly import SPOT_HOUR_KEY

_WIND = clip("wind_speed_10m_ms", 0, 25)
_FEATURE_EXPRS = (
    _WIND,
    *encode_cyclical("wind_direction_10m_deg", 360),
    *encode_cyclical("wind_direction_10m_deg", 360, radius=_WIND),
    clip("pressure_msl_hpa - 1013", -30, 30),
    f"log1p({clip('significant_wave_height_m', 0, 8)})",
    clip("mean_wave_period_s - 8", -8, 12),
    *encode_cyclical("hour_of_day", 24),
    *encode_cyclical("day_of_week", 7),
    *encode_cyclical("month_of_year", 12),
)


def train(features: DataFrame, model_path: str) -> str | None:
    """Fit a logistic regression on ``forecast_features`` output and save it to a new path.

    Returns the path, or None if the training set is empty.
    """
    if features.isEmpty():
        return None
    estimator = LogisticRegression(labelCol="good_surf_flag", regParam=1e-3, tol=1e-5)
    estimator.fit(
        features.withColumn("features", build_feature_vector(_FEATURE_EXPRS))
    ).save(model_path)
    return model_path


def score(features: DataFrame, model_path: str | None) -> DataFrame:
    """Predict each hour's probability of good surf, defaulting to 0.5 without a saved model."""
    if model_path is None:
        scored = features.withColumn("probability", F.lit(0.5))
    else:
        scored = (
            LogisticRegressionModel.load(model_path)
            .transform(
                features.withColumn("features", build_feature_vector(_FEATURE_EXPRS))
            )
            .withColumn("probability", vector_to_array(F.col("probability"))[1])
        )
    return scored.selectExpr(
        *SPOT_HOUR_KEY,
        "good_surf_flag",
        "probability",
        "int(probability >= 0.5) AS predicted_flag",
    )
