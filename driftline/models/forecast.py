"""Next-month hotspot forecasts for grid cells, based on the current month's conditions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.grid import DEGREE_CELL_COLUMNS
from driftline.models.features import FEATURES, with_features
from driftline.models.forest import ForestSettings, fit_forest, probability
from driftline.models.labels import exact_threshold, exceeds_threshold
from driftline.models.validation import HOLDOUT_START
from driftline.runtime import checkpoint_dataframe, get_parallelism
from driftline.schemas import CONCENTRATION


def forecast_next_month(
    readings: DataFrame,
    cutoff_date: date = HOLDOUT_START,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Forecast, per cell and month, the ``probability`` that the cell is a hotspot in the next month.

    The ``next_hotspot`` label is null if the next month has no readings. The threshold and the random forest are
    fitted only on data observed before ``cutoff_date``, which must be the first day of a month.
    """
    dated = readings.filter("obs_date IS NOT NULL")
    threshold = exact_threshold(dated.filter(F.col("obs_date") < cutoff_date))
    grouped = with_features(dated).groupBy(
        *DEGREE_CELL_COLUMNS, F.trunc("obs_date", "month").alias("month_start")
    )
    means = grouped.agg(
        F.avg(CONCENTRATION).alias("avg_concentration"),
        *[F.avg(name).alias(name) for name in FEATURES],
    )

    window = Window.partitionBy(*DEGREE_CELL_COLUMNS).orderBy("month_start")
    next_month = F.add_months("month_start", 1)
    next_mean = F.when(
        F.lead("month_start").over(window) == next_month,
        F.lead("avg_concentration").over(window),
    )
    partitioned = means.repartition(
        get_parallelism(readings.sparkSession), *DEGREE_CELL_COLUMNS
    )
    labelled = checkpoint_dataframe(
        partitioned.withColumn(
            "next_hotspot", exceeds_threshold(F.round(next_mean, 6), threshold)
        )
    )

    columns = [*DEGREE_CELL_COLUMNS, "month_start", "avg_concentration", "next_hotspot"]
    training_data = labelled.filter(
        F.col("next_hotspot").isNotNull() & (next_month < cutoff_date)
    )
    if training_data.isEmpty():
        return labelled.selectExpr(*columns, "double(NULL) AS probability")
    forest = fit_forest(
        training_data, ["avg_concentration", *FEATURES], "next_hotspot", settings
    )
    return forest.transform(labelled).select(
        *columns, probability().alias("probability")
    )
