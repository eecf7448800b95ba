"""Input table schemas and column name mappings for CSV and JSON files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POSITION_COLUMNS = ("latitude", "longitude")
CONCENTRATION = "microplastic_concentration"
MEASURES = (
    "sea_surface_temperature",
    "salinity",
    "wind_speed",
    "ocean_current_velocity",
    "chlorophyll_concentration",
    "wave_height",
    "distance_from_coastline",
    "distance_from_river_mouth",
)
READING_NUMERIC_COLUMNS = (*POSITION_COLUMNS, *MEASURES, CONCENTRATION)
POINT_MEASURES = MEASURES[:4]
BUOY_MEASURES = (
    "sea_surface_temperature",
    "salinity",
    "wind_speed",
    "current_east",
    "current_north",
)
PIXEL_MEASURES = (
    "current_east",
    "current_north",
    "chlorophyll_concentration",
    "wave_height",
)

# Maps internal column names to the names used in CSV headers and JSON documents.
FILE_COLUMN_NAMES = {
    "obs_date": "Date",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "sea_surface_temperature": "Sea_Surface_Temperature",
    "salinity": "Salinity",
    "wind_speed": "Wind_Speed",
    "ocean_current_velocity": "Ocean_Current_Velocity",
    "chlorophyll_concentration": "Chlorophyll_Concentration",
    "wave_height": "Wave_Height",
    "distance_from_coastline": "Distance_from_Coastline",
    "distance_from_river_mouth": "Distance_from_River_Mouth",
    "microplastic_concentration": "Microplastic_Concentration",
    "seasonal_index": "Seasonal_Index",
    "rolling_30d_current": "Rolling_30D_Current",
    "cluster_label": "cluster",
    "prediction": "prediction",
    "hotspot": "Hotspot",
}


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _double_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DoubleType())


CSV_READINGS_SCHEMA = _struct(
    obs_date=DateType(), **_double_fields(*READING_NUMERIC_COLUMNS)
)
UNLABELLED_READINGS_SCHEMA = _struct(
    reading_id=LongType(),
    obs_date=DateType(),
    **_double_fields(*POSITION_COLUMNS, *MEASURES),
)
EXPORT_POINT_SCHEMA = _struct(
    **_double_fields(*POSITION_COLUMNS, *POINT_MEASURES, CONCENTRATION),
    cluster_label=IntegerType(),
    prediction=DoubleType(),
    hotspot=IntegerType(),
)
NETWORK_POINTS_SCHEMA = _struct(
    **_double_fields(*POSITION_COLUMNS, CONCENTRATION),
    cluster_label=IntegerType(),
    hotspot=IntegerType(),
)

TABLES = {
    "sensor_readings": _struct(
        reading_id=LongType(),
        station_id=LongType(),
        obs_date=DateType(),
        **_double_fields(*READING_NUMERIC_COLUMNS),
        received_at=TimestampType(),
    ),
    "incoming_readings": _struct(
        reading_id=LongType(),
        station_id=LongType(),
        obs_date=DateType(),
        **_double_fields(*POSITION_COLUMNS, *MEASURES),
        received_at=TimestampType(),
    ),
    "reading_lines": _struct(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
    "buoy_reports": _struct(
        report_id=LongType(),
        buoy_id=LongType(),
        observed_at=TimestampType(),
        **_double_fields(*POSITION_COLUMNS, *BUOY_MEASURES),
        received_at=TimestampType(),
    ),
    "buoy_archive": _struct(
        record_id=LongType(),
        buoy_id=LongType(),
        time_text=StringType(),
        latitude_text=StringType(),
        longitude_text=StringType(),
        **_double_fields(*BUOY_MEASURES),
    ),
    "satellite_tiles": _struct(
        tile_id=LongType(),
        obs_date=DateType(),
        south_lat=IntegerType(),
        west_lon=IntegerType(),
        **dict.fromkeys(PIXEL_MEASURES, ArrayType(ShortType())),
        produced_at=TimestampType(),
    ),
    "satellite_granules": _struct(
        granule_id=LongType(),
        file_name=StringType(),
        content=BinaryType(),
        produced_at=TimestampType(),
    ),
    "trawl_samples": _struct(
        sample_id=LongType(),
        expedition_id=LongType(),
        feature_json=StringType(),
        received_at=TimestampType(),
    ),
    "scored_points": StructType(
        [*_struct(point_id=LongType(), run_id=LongType()), *EXPORT_POINT_SCHEMA]
    ),
    "export_documents": _struct(
        export_id=LongType(), exported_at=TimestampType(), document_json=StringType()
    ),
    "coast_points": _struct(
        coast_point_id=LongType(),
        shore_id=LongType(),
        vertex_no=IntegerType(),
        **_double_fields(*POSITION_COLUMNS),
    ),
    "river_mouths": _struct(
        river_id=LongType(),
        river_name=StringType(),
        shore_id=LongType(),
        **_double_fields(*POSITION_COLUMNS, "discharge"),
    ),
}


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string that can be extended with more columns."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def double_columns_ddl(*names: str) -> str:
    """Return a DDL string that declares each named column as a double."""
    return ", ".join(f"{name} double" for name in names)
