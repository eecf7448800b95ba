"""Test model invariants and holdout performance on the sample data."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from driftline.models.features import FEATURES
from driftline.queries import ingest, live, models
from driftline.queries.catalogue import discover_queries
from driftline.schemas import CONCENTRATION, POINT_MEASURES
from tests.brute_force import (
    ReferenceGraph,
    cell_means,
    round_half_up,
    roc_auc,
    silhouette_scores,
)
from tests.support import (
    assert_same_rows,
    column_to_array,
    index_by_key,
    to_matrix,
    select_fields,
)


def sort_by_reading_id(rows):
    return sorted(rows, key=lambda row: row["reading_id"])


def squared_distances(points, centres):
    return ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)


def majority_class_fraction(labels):
    return max(labels.mean(), 1 - labels.mean())


def assert_predictions_match_probabilities(rows):
    assert all(
        0 <= row["probability"] <= 1 and row["prediction"] == (row["probability"] > 0.5)
        for row in rows
    )


class ReferenceModel:
    """K-means and a random forest fitted directly with MLlib, using a different seed and NumPy feature scaling."""

    def __init__(self, spark, features, labels):
        self.mean = features.mean(axis=0)
        self.deviation = features.std(axis=0, ddof=1)
        scaled_df = spark.createDataFrame(
            [(Vectors.dense(row),) for row in self.scale(features)], ["features"]
        )
        self.centres = KMeans(k=5, seed=7).fit(scaled_df).clusterCenters()
        train_df = spark.createDataFrame(
            list(zip(self.inputs(features), map(float, labels))), ["features", "label"]
        )
        self.forest = RandomForestClassifier(numTrees=30, maxDepth=10, seed=7).fit(
            train_df
        )

    def scale(self, features):
        return (features - self.mean) / self.deviation

    def inputs(self, features):
        clusters = squared_distances(self.scale(features), self.centres).argmin(axis=1)
        return [Vectors.dense(row) for row in np.column_stack([features, clusters])]

    def probabilities(self, features):
        return [self.forest.predictProbability(row)[1] for row in self.inputs(features)]


def build_imputed_features(rows):
    feature_rows = [
        row | {"seasonal_index": row["obs_date"] and row["obs_date"].month}
        for row in rows
    ]
    return np.nan_to_num(to_matrix(feature_rows, *FEATURES), posinf=0, neginf=0)


@pytest.fixture(scope="module")
def plain_model(spark, sql):
    features = sort_by_reading_id(sql("FROM $reading_features"))
    labels = sort_by_reading_id(sql("FROM $hotspot_labels"))
    return ReferenceModel(
        spark, to_matrix(features, *FEATURES), column_to_array(labels, "hotspot")
    )


@pytest.fixture(scope="module", autouse=True)
def start_queries(run):
    run.start(live.stream_feed_scoring, *discover_queries(models))


@pytest.fixture(scope="module")
def scaled(sql):
    return to_matrix(sort_by_reading_id(sql("FROM $scaled_features")), *FEATURES)


def test_feature_importances_are_ranked_normalised_and_close_to_reference(
    run, plain_model
):
    rows = sorted(
        run(models.forest_feature_importances), key=lambda row: row["importance_rank"]
    )
    expected = dict(
        zip(
            [*FEATURES, "cluster_label"],
            plain_model.forest.featureImportances.toArray(),
            strict=True,
        )
    )
    assert {row["feature"]: row["importance"] for row in rows} == pytest.approx(
        expected, abs=0.1
    )
    assert list(column_to_array(rows, "importance_rank")) == list(range(1, 12))
    assert column_to_array(rows, "importance").sum() == pytest.approx(1)
    assert (np.diff(column_to_array(rows, "importance")) <= 0).all()


def test_temporal_holdout_meets_auc_threshold(run, sql):
    rows = run(models.future_holdout_predictions)
    expected = sql("""
        SELECT reading_id, obs_date, (microplastic_concentration > (
            SELECT quantile_disc(microplastic_concentration, 0.75) FROM $filled_readings
            WHERE obs_date IS NULL OR obs_date < '2023-10-01'))::INTEGER AS hotspot
        FROM $filled_readings WHERE obs_date >= '2023-10-01'""")
    assert_same_rows(select_fields(rows, "reading_id", "obs_date", "hotspot"), expected)
    assert_predictions_match_probabilities(rows)
    assert (
        roc_auc(column_to_array(rows, "hotspot"), column_to_array(rows, "probability"))
        > 0.75
    )


def test_spatial_cross_validation_meets_auc_threshold(run, sql):
    rows = run(models.unseen_cell_validation)
    assert_same_rows(
        select_fields(rows, "reading_id", "hotspot"), sql("FROM $hotspot_labels")
    )
    fold_assignments = {(row["grid_lat"], row["grid_lon"], row["fold"]) for row in rows}
    assert len(fold_assignments) == len(
        {assignment[:2] for assignment in fold_assignments}
    )
    fold_sizes = Counter(fold for _, _, fold in fold_assignments)
    assert all(
        0.1 < fold_sizes[fold] / len(fold_assignments) < 0.3 for fold in range(5)
    )
    assert_predictions_match_probabilities(rows)
    assert (
        roc_auc(column_to_array(rows, "hotspot"), column_to_array(rows, "probability"))
        > 0.72
    )


@pytest.mark.parametrize("query", [models.score_new_readings, live.stream_feed_scoring])
def test_scoring_includes_historical_readings_in_rolling_window(run, sql, query):
    expected = sql("""
        WITH pooled AS (
            SELECT reading_id, obs_date, is_new, if(isfinite(latitude), round(latitude), 0) + 0 AS grid_lat,
                   if(isfinite(longitude), round(longitude), 0) + 0 AS grid_lon,
                   if(isfinite(ocean_current_velocity), ocean_current_velocity, 0) AS velocity
            FROM (SELECT *, false AS is_new FROM sensor_readings
                  UNION ALL BY NAME SELECT DISTINCT *, true AS is_new FROM incoming_readings))
        SELECT *, avg(velocity) OVER (
            PARTITION BY grid_lat, grid_lon ORDER BY obs_date RANGE INTERVAL 30 DAYS PRECEDING) AS rolling_30d_current
        FROM pooled QUALIFY is_new""")
    assert_same_rows(
        select_fields(
            run(query), "reading_id", "grid_lat", "grid_lon", "rolling_30d_current"
        ),
        expected,
    )
    assert_predictions_match_probabilities(run(query))


@pytest.mark.parametrize("query", [models.score_new_readings, live.stream_feed_scoring])
def test_new_reading_scores_correlate_with_reference_model(
    run, sql, plain_model, query
):
    readings = index_by_key(
        sql("SELECT DISTINCT ON (reading_id) * FROM incoming_readings"), "reading_id"
    )
    rows = [
        readings[row["reading_id"]] | row for row in sort_by_reading_id(run(query))[::5]
    ]
    assert (
        np.corrcoef(
            column_to_array(rows, "probability"),
            plain_model.probabilities(build_imputed_features(rows)),
        )[0, 1]
        > 0.85
    )


def test_raw_sources_map_covers_every_observed_cell_and_day(run, sql):
    def count_by_cell_and_day(rows):
        cells = (
            (
                round_half_up(row["latitude"], 0),
                round_half_up(row["longitude"], 0),
                row["obs_date"],
            )
            for row in rows
        )
        return Counter(
            (lat, -180 if lon == 180 else lon, day) for lat, lon, day in cells
        )

    query_template = (
        "SELECT latitude, longitude, timezone('UTC', {})::DATE AS obs_date FROM ${}"
    )
    sources = {
        "report_count": sql(query_template.format("observed_at", "buoy_history_merge")),
        "pixel_count": run(ingest.netcdf_granule_ingest),
        "sample_count": sql(
            query_template.format("sampled_at", "trawl_geojson_ingest")
        ),
    }
    rows = index_by_key(
        run(models.raw_sources_to_map_job), "grid_lat", "grid_lon", "obs_date"
    )
    for count_col, source in sources.items():
        assert {
            key: row[count_col] for key, row in rows.items() if row[count_col]
        } == count_by_cell_and_day(source)
    assert all(
        row["wave_height"] is None for row in rows.values() if not row["pixel_count"]
    )


def test_raw_sources_map_model_trains_on_rows_with_trawl_samples(spark, run, sql):
    rows = run(models.raw_sources_to_map_job)
    labelled, unlabelled = (
        [row for row in rows if bool(row["sample_count"]) == has_samples]
        for has_samples in (True, False)
    )
    expected = sql("""
        SELECT latitude AS grid_lat, longitude AS grid_lon, obs_date,
               distance_from_coastline, distance_from_river_mouth,
               (microplastic_concentration > quantile_disc(microplastic_concentration, 0.75) OVER ())::INT AS hotspot
        FROM $fused_training_table""")
    assert_same_rows(select_fields(labelled, *expected[0]), expected)
    assert_predictions_match_probabilities(rows)
    assert {row["hotspot"] for row in unlabelled} == {None}
    assert (
        roc_auc(
            column_to_array(labelled, "hotspot"),
            column_to_array(labelled, "probability"),
        )
        > 0.75
    )
    reference = ReferenceModel(
        spark, build_imputed_features(labelled), column_to_array(labelled, "hotspot")
    )
    assert (
        np.corrcoef(
            column_to_array(unlabelled[::10], "probability"),
            reference.probabilities(build_imputed_features(unlabelled[::10])),
        )[0, 1]
        > 0.8
    )


def test_dashboard_headline_metrics_cover_all_readings(run, sql):
    (metrics,), readings = run(models.readings_to_dashboards_job), sql(
        "FROM $filled_readings"
    )
    is_hotspot = column_to_array(readings, CONCENTRATION) > metrics["hotspot_threshold"]
    assert (metrics["point_count"], metrics["hotspot_count"]) == (
        len(is_hotspot),
        is_hotspot.sum(),
    )
    assert (
        is_hotspot.mean() == pytest.approx(0.25, abs=0.01)
        and 79 < metrics["accuracy_percent"] <= 100
    )
    expected = {
        name: value
        for name, value in ReferenceGraph(cell_means(readings)).summary().items()
        if name != "bridge_nodes"
    }
    assert expected.items() <= metrics.items()


def test_next_month_hotspot_forecast(run, sql):
    rows = run(models.next_month_hotspot_forecast)
    expected = sql(
        """
        WITH months AS (
            SELECT grid_lat, grid_lon, date_trunc('month', obs_date)::DATE AS month_start,
                   avg(microplastic_concentration) AS avg_concentration
            FROM $filled_readings WHERE obs_date IS NOT NULL GROUP BY ALL)
        SELECT this.*, (round(next.avg_concentration, 6) > (
            SELECT quantile_disc(microplastic_concentration, 0.75) FROM $filled_readings
            WHERE obs_date < '2023-10-01'))::INTEGER AS next_hotspot
        FROM months AS this LEFT JOIN months AS next ON next.grid_lat = this.grid_lat
            AND next.grid_lon = this.grid_lon AND next.month_start = this.month_start + INTERVAL 1 MONTH"""
    )
    assert_same_rows(select_fields(rows, *expected[0]), expected)
    holdout = [
        row
        for row in rows
        if row["month_start"] >= date(2023, 9, 1) and row["next_hotspot"] is not None
    ]
    assert (
        roc_auc(
            column_to_array(holdout, "next_hotspot"),
            column_to_array(holdout, "probability"),
        )
        > 0.7
    )


def test_fused_model_beats_majority_class_baseline(run, sql):
    rows = run(models.fused_model_training)
    expected = sql("""
        SELECT obs_date, latitude, longitude,
               avg(coalesce(ocean_current_velocity, 0)) OVER (
                   PARTITION BY latitude, longitude ORDER BY obs_date RANGE INTERVAL 30 DAYS PRECEDING
               ) AS rolling_30d_current,
               (microplastic_concentration > quantile_disc(microplastic_concentration, 0.75) OVER ())::INT AS hotspot
        FROM $fused_training_table""")
    assert_same_rows(select_fields(rows, *expected[0]), expected)
    labels = column_to_array(rows, "hotspot")
    assert (
        column_to_array(rows, "prediction") == labels
    ).mean() > majority_class_fraction(labels)


def test_readings_to_risk_ranks_zones_over_all_rows(run, sql):
    rows = run(models.readings_to_risk_job)
    ranked_zones = select_fields(
        rows, "node_id", "avg_concentration", "spread_risk_score", "risk_tier"
    )
    assert_same_rows(
        ranked_zones, ReferenceGraph(cell_means(sql("FROM $filled_readings"))).risk
    )
    (threshold,) = {row["hotspot_threshold"] for row in rows}
    expected = sql(f"""
        SELECT printf('%.1f_%.1f', round_even(latitude / 5, 0) * 5 + 0,
                                   round_even(longitude / 5, 0) * 5 + 0) AS node_id,
               count(*) AS point_count, avg((microplastic_concentration > '{threshold}')::INTEGER) AS hotspot_ratio
        FROM $filled_readings WHERE microplastic_concentration >= 0 GROUP BY node_id""")
    assert_same_rows(select_fields(rows, *expected[0]), expected)
    assert (
        np.corrcoef(
            column_to_array(rows, "predicted_ratio"),
            column_to_array(rows, "hotspot_ratio"),
        )[0, 1]
        > 0.5
    )


def test_cluster_silhouette_scores_match_reference(run, sql):
    points, expected = sql("FROM scored_points"), []
    for run_id in set(column_to_array(points, "run_id").tolist()):
        run_points = [point for point in points if point["run_id"] == run_id]
        values, labels = to_matrix(run_points, *POINT_MEASURES), column_to_array(
            run_points, "cluster_label"
        )
        scores = None
        if len(set(labels)) > 1:
            scores = silhouette_scores(
                (values - values.mean(axis=0)) / values.std(axis=0, ddof=1), labels
            )
        expected += [
            {
                "run_id": run_id,
                "cluster_label": label,
                "point_count": count,
                "cluster_score": (
                    None if scores is None else scores[labels == label].mean()
                ),
                "run_score": None if scores is None else scores.mean(),
            }
            for label, count in Counter(labels.tolist()).items()
        ]
    assert_same_rows(run(models.cluster_silhouette), expected)
