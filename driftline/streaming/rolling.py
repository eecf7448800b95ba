"""Maintain the 30-day rolling mean current per cell and day, and the live scores that depend on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.grid import DEGREE_CELL_COLUMNS
from driftline.models.features import (
    CURRENT_COLUMN,
    ROLLING_CURRENT_COLUMN,
    ROLLING_DAYS,
    with_row_features,
)
from driftline.models.hotspot import SCORE_COLUMNS, HotspotModel
from driftline.operators.lookup import LookupTable
from driftline.operators.rolling import epoch_day, trailing_days_window
from driftline.runtime import checkpoint_dataframe
from driftline.schemas import MEASURES, POSITION_COLUMNS, double_columns_ddl
from driftline.sources.incremental import IncrementalStore, TableSpec, TableWriter
from driftline.streaming.readings import deduplicate_new_readings

CELL_DAY_KEY = (*DEGREE_CELL_COLUMNS, "obs_date")

_CELL_DAYS_TABLE = TableSpec(
    f"""grid_lat double, grid_lon double, obs_date date, day_count bigint, day_sum double,
        window_count bigint, {ROLLING_CURRENT_COLUMN} double, old_window_count bigint, old_{ROLLING_CURRENT_COLUMN} double""",
    CELL_DAY_KEY,
)


def _upsert_cell_days(
    store: IncrementalStore,
    features_df: DataFrame,
    write: TableWriter,
    window_days: int,
) -> DataFrame:
    """Upsert daily aggregates into ``cell_days`` and return the rows whose window includes a new reading.

    A reading affects its own day and up to one window length after it, and recomputing those days requires one
    window length of earlier data. Only that date range is read, and only for the cells in the batch.
    """
    batch_totals_df = checkpoint_dataframe(
        features_df.groupBy(*CELL_DAY_KEY).agg(
            F.count("*").alias("gained"), F.sum(CURRENT_COLUMN).alias("day_sum")
        )
    )
    stored_totals_df = store.read_matching(
        "cell_days", batch_totals_df, DEGREE_CELL_COLUMNS, window_days
    )
    combined_df = stored_totals_df.unionByName(
        batch_totals_df.withColumn("day_count", F.col("gained")),
        allowMissingColumns=True,
    )
    # Repartition by cell so that the daily aggregation and the window share one shuffle.
    by_cell_day = combined_df.repartition(*DEGREE_CELL_COLUMNS).groupBy(*CELL_DAY_KEY)
    daily_df = by_cell_day.agg(
        *[F.sum(name).alias(name) for name in ("day_count", "day_sum", "gained")],
        *[
            F.max(name).alias(f"old_{name}")
            for name in ("window_count", ROLLING_CURRENT_COLUMN)
        ],
    )
    window_spec = trailing_days_window(DEGREE_CELL_COLUMNS, "day_no", window_days)
    rolling_df = daily_df.withColumn("day_no", epoch_day("obs_date")).withColumns(
        {
            "window_count": F.sum("day_count").over(window_spec),
            ROLLING_CURRENT_COLUMN: F.sum("day_sum").over(window_spec)
            / F.sum("day_count").over(window_spec),
            "window_gained": F.sum("gained").over(window_spec),
        }
    )
    return write("cell_days", rolling_df.filter("window_gained > 0"))


class RollingCurrentStore(IncrementalStore):
    """Stores the rolling mean current per cell and day. A late reading updates every day whose window includes it."""

    TABLES = {"cell_days": _CELL_DAYS_TABLE}
    INPUT_COLUMNS = ("obs_date", *POSITION_COLUMNS, CURRENT_COLUMN)

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        _upsert_cell_days(
            self,
            with_row_features(batch_df.filter("obs_date IS NOT NULL")),
            write,
            ROLLING_DAYS,
        )

    def cell_days(self) -> DataFrame:
        return self.read("cell_days").select(
            *CELL_DAY_KEY, "day_count", "window_count", ROLLING_CURRENT_COLUMN
        )

    def revisions(self, load_id: str) -> DataFrame:
        """Return the rows inserted or updated by a load, with their old and new values."""
        return self.changes("cell_days", load_id).selectExpr(
            *CELL_DAY_KEY,
            "if(old_window_count IS NULL, 'inserted', 'updated') AS merge_action",
            "old_window_count",
            "window_count",
            f"old_{ROLLING_CURRENT_COLUMN}",
            ROLLING_CURRENT_COLUMN,
        )


class LiveScoresStore(IncrementalStore):
    """Scores the live feed with a saved model, rescoring readings whose rolling mean current is changed by late data."""

    TABLES = {
        "cell_days": _CELL_DAYS_TABLE,
        "scores": TableSpec(
            f"""reading_id bigint, obs_date date, {double_columns_ddl(*DEGREE_CELL_COLUMNS, *MEASURES)}, seasonal_index int,
                {ROLLING_CURRENT_COLUMN} double, cluster_label int, probability double, prediction double""",
            ("reading_id", *DEGREE_CELL_COLUMNS),
        ),
    }

    def __init__(self, spark: SparkSession, root: str, model: HotspotModel):
        super().__init__(spark, root)
        self.model = model

    def seed(self, history_df: DataFrame) -> None:
        """Initialize the rolling mean current from historical readings without scoring them."""
        self._seed(
            lambda write: _upsert_cell_days(
                self, with_row_features(history_df), write, self.model.window_days
            )
        )

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        input_columns = ["reading_id", *CELL_DAY_KEY, *MEASURES, "seasonal_index"]
        new_readings_df = checkpoint_dataframe(
            deduplicate_new_readings(
                with_row_features(batch_df).select(input_columns), self, "scores"
            )
        )
        stored_readings_df = self.read_matching(
            "scores", new_readings_df, DEGREE_CELL_COLUMNS, self.model.window_days
        ).select(input_columns)
        updated_days_df = _upsert_cell_days(
            self, new_readings_df, write, self.model.window_days
        )
        rolling_means_df = updated_days_df.select(
            *DEGREE_CELL_COLUMNS,
            epoch_day("obs_date").alias("day_no"),
            ROLLING_CURRENT_COLUMN,
        )
        readings_df = stored_readings_df.unionByName(new_readings_df).withColumn(
            "day_no", epoch_day("obs_date")
        )
        write(
            "scores",
            self.model.score(
                LookupTable(rolling_means_df, rolling_means_df.count()).join(
                    readings_df, [*DEGREE_CELL_COLUMNS, "day_no"]
                )
            ),
        )

    def scores(self) -> DataFrame:
        return self.read("scores").select(*SCORE_COLUMNS)
