"""Streaming and incremental queries that process all available input and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.plans import training
from driftline.runtime import new_scratch_path
from driftline.schemas import TABLES
from driftline.sources.tables import load_table, stream_table, table_path
from driftline.streaming.fusion import FusedObservationsStore, union_feeds
from driftline.streaming.readings import HotspotAlertsStore, LandedReadingsStore
from driftline.streaming.rolling import LiveScoresStore, RollingCurrentStore
from driftline.streaming.runner import process_available
from driftline.streaming.zones import LiveZonesStore

NEW_LOAD_START = "2023-12-01T00:00:00Z"


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), TABLES[name])


def stream_readings_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings stream into a deduplicated landing table."""
    store = LandedReadingsStore(spark, new_scratch_path(spark, "landed-readings"))
    process_available(_read_stream(spark, data_dir, "sensor_readings"), store)
    return store.read("readings")


def stream_zone_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update zone aggregates from the stream of scored points."""
    store = LiveZonesStore(spark, new_scratch_path(spark, "live-zones"))
    process_available(_read_stream(spark, data_dir, "scored_points"), store)
    return store.read("zones")


def stream_rolling_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the 30-day rolling current per cell and day from the readings stream."""
    store = RollingCurrentStore(spark, new_scratch_path(spark, "rolling-current"))
    process_available(_read_stream(spark, data_dir, "sensor_readings"), store)
    return store.cell_days()


def stream_feed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on historical readings, then use it to score the incoming stream."""
    history = load_table(spark, data_dir, "sensor_readings")
    model_path = new_scratch_path(spark, "hotspot-model")
    training.publish_model(spark, training.fit_hotspot_model(history), model_path)
    store = LiveScoresStore(
        spark,
        new_scratch_path(spark, "live-scores"),
        training.load_model(spark, model_path),
    )
    store.seed(history)
    process_available(_read_stream(spark, data_dir, "incoming_readings"), store)
    return store.scores()


def stream_source_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join the buoy and satellite streams, matching each observation to the pixel covering it."""
    store = FusedObservationsStore(spark, new_scratch_path(spark, "fused-observations"))
    process_available(
        union_feeds(
            _read_stream(spark, data_dir, "buoy_reports"),
            _read_stream(spark, data_dir, "satellite_tiles"),
        ),
        store,
    )
    return store.fused()


def stream_hotspot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per cell and day in which a streamed reading exceeded the stored hotspot threshold."""
    store = HotspotAlertsStore(spark, new_scratch_path(spark, "alerts"))
    store.fix_threshold(load_table(spark, data_dir, "sensor_readings"))
    process_available(_read_stream(spark, data_dir, "sensor_readings"), store)
    return store.read("alerts")


def late_rows_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rolling current with readings received since ``NEW_LOAD_START`` and return the changes."""
    readings = load_table(spark, data_dir, "sensor_readings")
    is_new = F.col("received_at") >= F.lit(NEW_LOAD_START).cast("timestamp")
    store = RollingCurrentStore(spark, new_scratch_path(spark, "rolling-current"))
    store.apply("earlier", readings.filter(~is_new))
    store.apply("new", readings.filter(is_new))
    return store.revisions("new")
