"""Test the models on small synthetic datasets, including ones with too few rows."""

from dataclasses import replace
from datetime import date

import pytest

from driftline.models import evaluation
from driftline.models.features import FEATURES, training_features
from driftline.schemas import POINT_MEASURES
from tests.support import make_dataframe, index_by_key, collect_records


def make_reading(reading_id, month=1, **overrides):
    defaults = {"salinity": 0.1, "microplastic_concentration": 1.0}
    return (
        {"reading_id": reading_id, "obs_date": date(2023, month, 1)}
        | defaults
        | overrides
    )


def build_training_features(spark, rows):
    return training_features(make_dataframe(spark, "sensor_readings", rows))


def test_silhouette_scores_for_degenerate_clusters(spark):
    runs = {
        1: [(0, 1.0), (0, 2.0)],
        2: [(0, 0.1), (0, 0.1), (0, 0.1), (1, 0.1), (1, 0.1), (2, 9.0)],
        3: [(0, 0.0), (0, 1.0), (1, 3.0), (1, float("nan"))],
    }
    points = [
        dict.fromkeys(POINT_MEASURES, 0.3)
        | {"run_id": run_id, "cluster_label": label, "salinity": value}
        for run_id, rows in runs.items()
        for label, value in rows
    ]
    actual = index_by_key(
        collect_records(
            evaluation.silhouettes(make_dataframe(spark, "scored_points", points))
        ),
        "run_id",
        "cluster_label",
    )
    scores = {key: row["cluster_score"] for key, row in actual.items()}
    separated_cluster_score = pytest.approx((8 / 9 + 3 / 4) / 2)
    assert scores == {
        (1, 0): None,
        (2, 0): 0,
        (2, 1): 0,
        (2, 2): 0,
        (3, 0): separated_cluster_score,
        (3, 1): 0,
    }
