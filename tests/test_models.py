"""Test models against brute force or held-out data, and approximations against exact results."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from swellframe.models import calibration, features, rating_forecast
from swellframe.queries import models, profiling
from swellframe.sources.inputs import input_path
from tests.compare import assert_same_rows, run_reference_sql
from tests.tables import create_df, values


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, labels):
    ranks = scores.rank(na_option="top")
    is_positive = labels == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def huber_loss(x, y, intercept, slope):
    abs_error = np.abs(y - intercept - slope * x)
    return np.where(abs_error <= 2, abs_error**2 / 2, 2 * abs_error - 2).mean()


def minimise_huber_loss(x, y):
    """Find the minimum Huber loss by nested golden-section search, assuming only convexity."""

    def minimise(objective, low, high):
        for _ in range(60):
            left = high - 0.618 * (high - low)
            right = low + 0.618 * (high - low)
            low, high = (
                (low, right) if objective(left) <= objective(right) else (left, high)
            )
        return objective(low)

    return minimise(
        lambda b: minimise(lambda a: huber_loss(x, y, a, b), -2_000, 2_000), -100, 100
    )


@pytest.fixture(scope="module")
def feature_rows(spark, awkward_data):
    return spark.createDataFrame(run_reference_sql("forecast_features", awkward_data))


def test_forecast_stays_in_range_with_extreme_ratings(spark, awkward_data):
    predictions = to_pandas(models.rating_forecast(spark, awkward_data))
    assert predictions.predicted_rating.between(0, 5).all()


def test_forecast_falls_back_to_previous_rating_without_training_data(spark, tmp_path):
    schema = (
        "spot_id bigint, datetime_utc timestamp, previous_rating int, actual_rating int"
    )
    pairs = create_df(
        spark, schema, [{"previous_rating": rating} for rating in (-1, 3, 9)]
    )
    saved_model = rating_forecast.train(pairs.limit(0), str(tmp_path / "model"))
    assert values(rating_forecast.predict(pairs, saved_model), "predicted_rating") == [
        0,
        3,
        5,
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_swell_regimes_match_reference_k_means(request, spark, data):
    def to_feature_vectors(swells):
        height, period, bearing = np.array(swells, dtype=float).reshape(-1, 3).T
        angle = np.radians(bearing)
        return np.column_stack([height / 0.5, period / 3, np.sin(angle), np.cos(angle)])

    data_dir = request.getfixturevalue(data)
    measures = ["swell_1_height_m", "swell_1_period_s", "swell_1_direction_deg"]
    points = to_feature_vectors(
        run_reference_sql("stg_swells", data_dir).select(measures).to_pandas().dropna()
    )
    centroids = to_feature_vectors(
        [(0.5, 6, 0), (1, 8, 90), (1.5, 10, 180), (1, 12, 270)]
    )
    for _ in range(10):
        labels = (
            ((points[:, None] - centroids) ** 2).sum(axis=2).round(9).argmin(axis=1)
        )
        for regime in set(labels):
            centroids[regime] = points[labels == regime].mean(axis=0)

    actual = (
        to_pandas(models.swell_regimes(spark, data_dir))
        .set_index("regime")
        .sort_index()
    )
    assert list(actual.point_count) == list(np.bincount(labels, minlength=4))
    np.testing.assert_allclose(
        actual.iloc[:, 1:], centroids * [0.5, 3, 1, 1], atol=1e-9
    )


def test_calibration_minimises_huber_loss_on_edge_cases(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 40, 60).round(1)
    spots = {
        1: (x, 2 + 0.9 * x + rng.normal(0, 1, 60) + 300 * (rng.random(60) < 0.2)),
        2: (x, 3 * x - 1),
        3: (x, rng.normal(0, 200, 60)),
        4: (np.tile([0.0, 10.0], 12), np.repeat([-50.0, 50.0], 12)),
        5: (np.append(x, 900), np.append(x + rng.normal(0, 3, 60), 0)),
        6: (np.append(np.full(30, 7.2), 10.8), rng.normal(10, 20, 31)),
    }
    ineligible_spots = {7: (x[:23], x[:23]), 8: (np.full(30, 0.1), x[:30])}
    rows = [
        (spot, *pair)
        for spot, xy in (spots | ineligible_spots).items()
        for pair in np.transpose(xy)
    ]
    fits = calibration.fit_huber_lines(
        create_df(spark, "spot_id bigint, x double, y double", rows)
    )

    fits_by_spot = {fit.spot_id: fit for fit in fits.collect()}
    assert set(fits_by_spot) == set(spots)
    for spot, fit in fits_by_spot.items():
        assert fit.mean_loss == pytest.approx(
            huber_loss(*spots[spot], fit.intercept, fit.slope)
        )
        assert fit.mean_loss == pytest.approx(
            minimise_huber_loss(*spots[spot]), rel=1e-9, abs=1e-9
        )


def test_calibration_joins_first_readings_of_each_hour(spark, awkward_data):
    def get_first_readings(table, measure):
        readings = (
            run_reference_sql(table, awkward_data)
            .to_pandas()
            .sort_values("datetime_utc")
        )
        with_hour = readings.assign(hour=readings.datetime_utc.dt.floor("h"))
        return with_hour.drop_duplicates(["spot_id", "hour"])[
            ["spot_id", "hour", measure]
        ]

    pairs = get_first_readings("stg_wind", "wind_speed_kph").merge(
        get_first_readings("stg_weather", "wind_speed_10m_ms")
    )
    fits = models.wind_source_calibration(spark, awkward_data)
    fits_by_spot = {fit.spot_id: fit for fit in fits.collect()}
    for spot, spot_pairs in pairs.dropna().groupby("spot_id"):
        x = 3.6 * spot_pairs.wind_speed_10m_ms.to_numpy()
        y = spot_pairs.wind_speed_kph.to_numpy()
        fit = fits_by_spot.pop(spot)
        assert (
            fit.pair_count,
            fit.mean_abs_difference,
            fit.mean_loss,
        ) == pytest.approx(
            (len(spot_pairs), np.abs(y - x).mean(), minimise_huber_loss(x, y)), rel=1e-9
        )
    assert not fits_by_spot


@pytest.mark.parametrize(
    "query",
    [
        models.good_surf_classifier,
        models.rating_forecast,
        models.wind_source_calibration,
    ],
)
def test_model_returns_no_rows_for_empty_input(spark, empty_data, query):
    assert query(spark, empty_data).count() == 0


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_approx_quantile_rank_error_is_within_half_a_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    swells = pd.read_parquet(input_path(data_dir, "bronze_swells"))
    actual = profiling.approx_swell_quantiles(spark, data_dir).collect()
    assert len(actual) == 3 * swells.spot_id.nunique()
    for row in actual:
        spot_values = swells[swells.spot_id == row.spot_id][row.measure].dropna()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(spot_values),
            spot_values.min(),
            spot_values.max(),
        )
        for probability, estimate in {
            0.25: row.p25,
            0.5: row.p50,
            0.75: row.p75,
            0.99: row.p99,
        }.items():
            assert (spot_values < estimate).sum() <= (probability + 0.005) * len(
                spot_values
            ) + 1
            assert (spot_values <= estimate).sum() >= (probability - 0.005) * len(
                spot_values
            ) - 1


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_approx_coverage_is_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = run_reference_sql("monthly_coverage", data_dir).to_pandas()
    joined = exact.merge(
        to_pandas(profiling.approx_monthly_coverage(spark, data_dir)), how="outer"
    )
    assert len(joined) == len(exact)
    for metric in ("spots", "spot_hours"):
        tolerance = np.maximum(0.05 * joined[metric], 2)
        assert ((joined[f"approx_{metric}"] - joined[metric]).abs() <= tolerance).all()


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_weather_sample_is_uniform_one_percent_of_distinct_records(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    bronze_weather = pq.read_table(input_path(data_dir, "bronze_weather")).drop_columns(
        "loaded_at"
    )
    records = bronze_weather.group_by(bronze_weather.column_names).aggregate([])
    sample = profiling.sample_weather(spark, data_dir).toArrow()
    assert sample.num_rows == round(records.num_rows / 100)
    assert_same_rows(
        sample, records.filter(pc.is_in(records["record_id"], sample["record_id"]))
    )
    sample_counts = Counter(sample["spot_id"].to_pylist())
    for spot, count in Counter(records["spot_id"].to_pylist()).items():
        assert abs(sample_counts[spot] - count / 100) <= 5 + 5 * (count / 100) ** 0.5
