from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.messages import march_timestamp
from tests.support import assert_same_rows, collect_records, run_sql, table, values
from zonecover.models import consumption, health, usage
from zonecover.plans import sql, vehicles
from zonecover.sources.tables import Tables
from zonecover.storage.output import Output

EXACT = sql.load_baseline_statements()


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)


def test_consumption_model_matches_least_squares(spark, data_dir):
    expected = []
    for make, model_name, rows in map(
        dict.values, run_sql(data_dir, EXACT["consumption_samples"])
    ):
        features = np.array(rows)[:, :3]
        target = np.array(rows)[:, 3]
        coefficients = np.linalg.lstsq(features, target)[0]
        fit = [
            *coefficients.tolist(),
            root_mean_square(features @ coefficients - target),
        ]
        expected.append(
            {"make": make, "model_name": model_name, "n_readings": len(rows)}
            | {
                name: value if len(rows) >= 10 else None
                for name, value in zip(
                    ["intercept", "per_kmh", "per_degree", "rmse"], fit
                )
            }
        )
    assert_same_rows(vehicles.consumption_model(spark, str(data_dir)), expected)


def test_consumption_fit_is_null_when_rank_deficient(spark):
    temperature_fns = {
        "constant": lambda n: 0.1,
        "tied": lambda n: n * 0.3,
        "free": lambda n: n % 3,
    }
    history = [
        {"vin": vin, "event_id": n, "ts": march_timestamp("15") + timedelta(minutes=n)}
        | {"speed_kmh": 20 + n * 1.1, "temp_c": temperature_fn(n), "power_kw": -10}
        for (vin, temperature_fn), n in product(temperature_fns.items(), range(30))
    ]
    fleet = [{"vin": vin, "make": "make", "model_name": vin} for vin in temperature_fns]
    fitted = consumption.fit_consumption_model(
        table(spark, "telemetry_history", history), table(spark, "vehicles", fleet)
    )
    assert values(fitted.dropna(), "model_name") == ["free"] and fitted.count() == 3


def test_health_model_beats_linear_baseline_on_holdout(spark, sample_tables, tmp_path):
    complete_listings = run_sql(sample_tables, EXACT["complete_listings"])
    rows = np.insert(
        [list(row.values()) for row in complete_listings], 1, values=1, axis=1
    )
    train = rows[rows[:, 0] % 5 != 0]
    holdout = rows[rows[:, 0] % 5 == 0]
    coefficients = np.linalg.lstsq(train[:, 1:4], train[:, 4])[0]

    predictions = vehicles.battery_health_model(spark, str(sample_tables), tmp_path)
    predictions_by_id = dict(values(predictions, "listing_id", "predicted_soh"))
    rmse = root_mean_square([predictions_by_id[row[0]] - row[4] for row in holdout])
    assert len(holdout) >= 50
    assert rmse < root_mean_square(holdout[:, 1:4] @ coefficients - holdout[:, 4])
    metrics = Output(spark, tmp_path).read("held_out_error").first()
    assert metrics.rmse == pytest.approx(rmse, rel=0.25)


def test_health_model_scores_all_listings_and_ignores_holdout_labels(
    spark, awkward_tables
):
    listings = Tables(spark, awkward_tables)["battery_listings"]
    modified_label = F.when(F.col("listing_id") % 5 == 0, 1.0).otherwise(
        F.col("soh_pct")
    )
    original, relabelled = (
        health.predict_health(df).select("listing_id", "predicted_soh")
        for df in (listings, listings.withColumn("soh_pct", modified_label))
    )
    assert original.where("predicted_soh BETWEEN 0 AND 100").count() == 35
    assert_same_rows(relabelled, collect_records(original))


def test_health_defaults_to_100_without_labels(spark):
    listings = table(
        spark,
        "battery_listings",
        [{"listing_id": 1, "scraped_at": march_timestamp("15")}],
    )
    assert values(health.predict_health(listings), "predicted_soh") == [100]


def test_usage_features_match_sql_baseline(spark, data_dir):
    segmented = vehicles.usage_segments(spark, str(data_dir))
    assert_same_rows(
        segmented.drop("segment"), run_sql(data_dir, EXACT["usage_figures"])
    )
    assert set(values(segmented, "segment")) == {0, 1, 2, 3}


@pytest.mark.parametrize("extent", [1, 1e-4])
def test_usage_segments_match_brute_force_optimum(spark, extent):
    points = np.random.default_rng(0).random((7, 3)) * extent
    optimal_wcss = min(
        within_cluster_sum_of_squares(points, np.array([0, *g]))
        for g in product(range(4), repeat=6)
    )
    pdf = usage.assign_usage_segments(
        spark.createDataFrame(points.tolist(), usage.FEATURE_COLUMNS)
    ).toPandas()
    actual_wcss = within_cluster_sum_of_squares(
        pdf[usage.FEATURE_COLUMNS].to_numpy(), pdf["segment"].to_numpy()
    )
    assert actual_wcss == pytest.approx(optimal_wcss, rel=1e-6, abs=0)


def test_usage_segments_are_independent_of_partitioning_on_large_input(spark):
    rng = np.random.default_rng(0)
    centroids = np.array(
        [[0.1, 0.1, 0.8], [0.2, 0.7, 0.5], [0.5, 0.1, 0.2], [0.8, 0.1, 0.7]]
    )
    labels = rng.choice(4, 30_000, p=[0.7, 0.2, 0.08, 0.02])
    points = (centroids[labels] + rng.normal(0, 0.03, (len(labels), 3))).clip(0, 1)
    features_df = spark.createDataFrame(
        np.column_stack([points, labels]), [*usage.FEATURE_COLUMNS, "profile"]
    )
    for n_partitions in (1, 7):
        segmented = usage.assign_usage_segments(features_df.repartition(n_partitions))
        assert segmented.where("segment <> profile").isEmpty()


def test_usage_segments_separate_close_clusters_on_large_input(spark):
    rng = np.random.default_rng(0)
    labels = rng.choice(4, 20_000)
    points = 0.5 + 1e-6 * labels[:, None] + rng.normal(0, 5e-8, (len(labels), 3))
    features_df = spark.createDataFrame(
        np.column_stack([points, labels]), [*usage.FEATURE_COLUMNS, "profile"]
    )
    assert (
        usage.assign_usage_segments(features_df).where("segment <> profile").isEmpty()
    )


def test_uniform_points_are_assigned_to_nearest_centroid(spark):
    points = np.random.default_rng(0).random((20_000, 3))
    pdf = usage.assign_usage_segments(
        spark.createDataFrame(points, usage.FEATURE_COLUMNS)
    ).toPandas()
    centroids = pdf.groupby("segment").mean().to_numpy()
    distances = np.square(
        pdf[usage.FEATURE_COLUMNS].to_numpy()[:, None] - centroids
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf["segment"]).mean() > 0.995


def test_fewer_distinct_points_than_segments(spark):
    features_df = spark.createDataFrame(
        [(0.0, 0.0, 0.5)] * 3 + [(1.0, 0.0, 0.5)], usage.FEATURE_COLUMNS
    )
    assert values(usage.assign_usage_segments(features_df), "segment") == [0, 0, 0, 1]
