"""Cluster dominant swells into regimes with k-means to validate the fixed swell classes.

MLlib's k-means chooses its own initial centroids. This implementation uses fixed ones so that
regime ids are stable across runs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.sources.scratch import materialize

Swell = tuple[float, float, float]
Point = tuple[float, ...]

# Height (m), period (s) and bearing (degrees) of each regime's initial centroid.
INITIAL_CENTROIDS: tuple[Swell, ...] = (
    (0.5, 6, 0),
    (1, 8, 90),
    (1.5, 10, 180),
    (1, 12, 270),
)

# Feature scaling: the height and period differences that equal one unit of distance.
HEIGHT_SCALE_M = 0.5
PERIOD_SCALE_S = 3.0

_AXES = ("height", "period", "east", "north")


def cluster_swells(
    swells: DataFrame,
    initial_centroids: Sequence[Swell] = INITIAL_CENTROIDS,
    iterations: int = 10,
) -> DataFrame:
    """Run k-means and return each regime's centroid and swell count from the final iteration.

    Each iteration runs one aggregation over the materialized points and collects one row per
    regime to the driver. An empty cluster keeps its previous centroid.
    """
    centroids = {
        regime: _to_scaled_point(*swell)
        for regime, swell in enumerate(initial_centroids, start=1)
    }
    counts: dict[int, int] = {}
    weighted_means = ", ".join(f"sum(weight * {axis}) / sum(weight)" for axis in _AXES)
    points = materialize(_weighted_points(swells), "swell-points")
    for _ in range(iterations):
        cluster_stats = (
            points.groupBy(_nearest_centroid(centroids).alias("regime"))
            .agg(
                F.sum("weight").alias("members"),
                F.expr(f"array({weighted_means}) AS centre"),
            )
            .collect()
        )
        centroids |= {row.regime: tuple(row.centre) for row in cluster_stats}
        counts = {row.regime: row.members for row in cluster_stats}

    regimes = [
        F.struct(
            F.lit(regime).alias("regime"),
            F.lit(counts.get(regime, 0)).cast("long").alias("point_count"),
            F.lit(height * HEIGHT_SCALE_M).alias("centre_height_m"),
            F.lit(period * PERIOD_SCALE_S).alias("centre_period_s"),
            F.lit(east).alias("centre_sin"),
            F.lit(north).alias("centre_cos"),
        )
        for regime, (height, period, east, north) in centroids.items()
    ]
    return swells.sparkSession.tvf.inline(F.array(*regimes))


def _to_scaled_point(height: float, period: float, bearing: float) -> Point:
    angle = math.radians(bearing)
    return (
        height / HEIGHT_SCALE_M,
        period / PERIOD_SCALE_S,
        math.sin(angle),
        math.cos(angle),
    )


def _weighted_points(swells: DataFrame) -> DataFrame:
    """Deduplicate swells into scaled points weighted by frequency.

    Readings have few decimal places, so the number of distinct points plateaus as the data grows.
    """
    measures = ["swell_1_height_m", "swell_1_period_s", "swell_1_direction_deg"]
    return (
        swells.dropna(subset=measures)
        .groupBy(*measures)
        .count()
        .selectExpr(
            f"swell_1_height_m / {HEIGHT_SCALE_M} AS height",
            f"swell_1_period_s / {PERIOD_SCALE_S} AS period",
            "sin(radians(swell_1_direction_deg)) AS east",
            "cos(radians(swell_1_direction_deg)) AS north",
            "count AS weight",
        )
    )


def _nearest_centroid(centroids: dict[int, Point]) -> Column:
    """Return the regime id of the nearest centroid.

    Squared distances are rounded to nine decimal places, and ties go to the lowest regime id.
    """

    def build_distance_expr(centroid: Point) -> str:
        deltas = [
            f"({axis} - ({coord!r}D))"
            for axis, coord in zip(_AXES, centroid, strict=True)
        ]
        return f"rint(({' + '.join(f'{delta} * {delta}' for delta in deltas)}) * 1e9)"

    candidates = ", ".join(
        f"struct({build_distance_expr(centroid)} AS distance, {regime} AS regime)"
        for regime, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({candidates})).regime")
