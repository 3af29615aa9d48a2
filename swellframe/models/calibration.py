"""Calibrate one provider's wind speed against the other's with robust linear regression per spot.

The fit minimizes the Huber loss: quadratic for small residuals and linear for large ones. All
spots are fitted together. Each iteration is one aggregation of the loss and its derivatives for a
few candidate lines per spot, so a spot's readings never need to be shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.operators.frames import union_all
from swellframe.operators.ranking import first_per_key
from swellframe.plans.hourly import join_hourly, first_reading_per_hour
from swellframe.sources.scratch import materialize

KPH_PER_MS = 3.6

# Hessian weight that each candidate step gives to outliers, whose true curvature is zero. Full
# weight gives an iteratively reweighted least squares (IRLS) step, which always lowers the loss.
# Near-zero weight gives a Newton step, which reaches the optimum once the outlier set is stable.
_DAMPINGS = (1.0, 0.2, 0.02, 1e-9)

_TOLERANCE = 1e-11
_SPOT_STAT_COLUMNS = ("spot_id", "pair_count", "mean_abs_difference", "pivot")


def pair_wind_speeds(wind: DataFrame, weather: DataFrame) -> DataFrame:
    """Join both providers' speeds in km/h on spot and hour: ``x`` from weather, ``y`` from wind."""
    speeds = first_reading_per_hour(wind, ["wind_speed_kph"]), first_reading_per_hour(
        weather, ["wind_speed_10m_ms"]
    )
    return (
        join_hourly(*speeds, how="inner")
        .selectExpr(
            "spot_id", f"{KPH_PER_MS} * wind_speed_10m_ms AS x", "wind_speed_kph AS y"
        )
        .dropna()
    )


def fit_huber_lines(
    pairs: DataFrame, threshold: float = 2.0, min_pairs: int = 24
) -> DataFrame:
    """Fit a Huber regression per spot with at least ``min_pairs`` pairs and non-constant ``x``."""
    points = materialize(pairs, "calibration")
    candidates = _initialize_lines(points, min_pairs)
    converged_lines = []
    # A spot stays active only while its loss decreases, so the loop terminates.
    while True:
        lines = materialize(
            _run_newton_iteration(points, candidates, threshold), "calibration"
        )
        converged_lines.append(lines.filter("converged"))
        candidates = lines.filter("NOT converged")
        if candidates.isEmpty():
            return union_all(converged_lines).selectExpr(
                "spot_id",
                "pair_count",
                "level - slope * pivot AS intercept",
                "slope",
                "mean_loss",
                "mean_abs_difference",
            )


def _initialize_lines(points: DataFrame, min_pairs: int) -> DataFrame:
    """Initialize each spot with least-squares and identity lines, centred on its mean ``x``."""
    return (
        points.groupBy("spot_id")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr("avg(abs(y - x)) AS mean_abs_difference"),
            F.expr("avg(x) AS pivot"),
            F.expr("min(x) < max(x) AS varies"),
            F.expr("double(NULL) AS mean_loss"),
            F.expr(
                """array(struct(avg(y) AS level, coalesce(regr_slope(y, x), 1) AS slope),
                         struct(avg(x) AS level, 1D AS slope)) AS trials"""
            ),
        )
        .filter(f"varies AND pair_count >= {min_pairs}")
    )


def _run_newton_iteration(
    points: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Select each spot's lowest-loss line, check convergence and generate the next candidates."""
    residuals = (
        points.join(
            candidates.selectExpr(
                *_SPOT_STAT_COLUMNS, "mean_loss AS last_loss", "trials"
            ),
            "spot_id",
        )
        .selectExpr("*", "x - pivot AS u", "inline(trials)")
        .withColumn("r", F.expr("y - level - slope * u"))
        .selectExpr(
            "*",
            f"greatest(-{threshold}, least({threshold}, r)) AS pull",
            f"IF(abs(r) <= {threshold}, 1D, 0D) AS near",
            f"IF(abs(r) <= {threshold}, 0D, {threshold} / abs(r)) AS far",
        )
    )
    candidate_stats = residuals.groupBy(
        *_SPOT_STAT_COLUMNS, "last_loss", "level", "slope"
    ).agg(
        F.expr("avg(pull * (r - pull / 2)) AS mean_loss"),
        *_weighted_moments("pull", 2),
        *_weighted_moments("near", 3),
        *_weighted_moments("far", 3),
    )
    best_lines = first_per_key(
        candidate_stats, ["spot_id"], ["mean_loss", "level", "slope"]
    )
    steps = ", ".join(_damped_newton_step(damping) for damping in _DAMPINGS)
    newton_step = f"steps[{len(_DAMPINGS) - 1}]"
    expected_decrease = (
        f"({newton_step}.level * pull0 + {newton_step}.slope * pull1) / 2"
    )
    return best_lines.withColumn("steps", F.expr(f"array({steps})")).selectExpr(
        *_SPOT_STAT_COLUMNS,
        "level",
        "slope",
        "mean_loss",
        f"""coalesce({expected_decrease} <= {_TOLERANCE} * (1 + mean_loss) OR mean_loss >= last_loss,
                     false) AS converged""",
        """transform(steps, step -> struct(level + coalesce(step.level, 0) AS level,
                                           slope + coalesce(step.slope, 0) AS slope)) AS trials""",
    )


def _weighted_moments(weight: str, n_moments: int) -> list[Column]:
    return [
        F.expr(f"avg({weight}{' * u' * power}) AS {weight}{power}")
        for power in range(n_moments)
    ]


def _damped_newton_step(damping: float) -> str:
    """Return SQL that solves the damped 2x2 Newton system for the level and slope updates."""
    h0, h1, h2 = (f"(near{power} + {damping!r}D * far{power})" for power in range(3))
    determinant = f"({h0} * {h2} - {h1} * {h1})"
    return f"""IF({determinant} > 0,
                  struct(({h2} * pull0 - {h1} * pull1) / {determinant} AS level,
                         ({h0} * pull1 - {h1} * pull0) / {determinant} AS slope),
                  NULL)"""
