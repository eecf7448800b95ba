"""Test the source readers on edge cases. All inputs, including the malformed ones, are synthetic."""

import json
from datetime import date

import pytest

from driftline.errors import SchemaMismatchError
from driftline.reports.figures import model_figures
from driftline.reports.model_views import headline_figures
from driftline.schemas import CSV_READINGS_SCHEMA, FILE_COLUMN_NAMES
from driftline.sources import buoys, csv_files, satellite, trawls
from tests.support import (
    INF,
    NAN,
    make_dataframe,
    index_by_key,
    collect_records,
    parse_utc,
)

VALID_LINE = "2023-02-28,1,2,3,4,5,6,7,8,9,10,11"
INVALID_NUMBERS = ("nan", "-NaN", "Infinity", "1d", "0x1", "1e", ".", "1 1", "١", "1\n")
EXPECTED_STATUS_BY_LINE = {
    VALID_LINE: "accepted",
    " 2024-02-29\t, +1. ,-.5,1e3,NaN,,6,7,8,9,10,11\r": "accepted",
    ",,,,,,,,,,,": "accepted",
    None: "blank",
    " \t\r": "blank",
    " dAtE ,anything": "header",
    "Date": "header",
    "Dates,1": "field_count",
    VALID_LINE + ",": "field_count",
    VALID_LINE * 800: "field_count",
    "2023-02-29,x,2,3,4,5,6,7,8,9,10,11": "bad_date",
    "2023-2-8,1,2,3,4,5,6,7,8,9,10,11": "bad_date",
    "0000-01-01,1,2,3,4,5,6,7,8,9,10,11": "bad_date",
    **{VALID_LINE[:-2] + invalid: "bad_number" for invalid in INVALID_NUMBERS},
}


def make_lines_df(spark, lines):
    rows = [
        {"line_id": i, "file_name": "a.csv", "line_no": i + 1, "line_text": text}
        for i, text in enumerate(lines)
    ]
    return make_dataframe(spark, "reading_lines", rows)


def test_csv_lines_are_classified_by_first_validation_error(spark):
    classified_df = csv_files.classify_lines(
        make_lines_df(spark, EXPECTED_STATUS_BY_LINE)
    )
    assert {
        row["line_text"]: row["status"] for row in collect_records(classified_df)
    } == EXPECTED_STATUS_BY_LINE
    padded_row = (
        csv_files.accepted_readings(classified_df).filter("line_id = 1").first()
    )
    assert tuple(padded_row)[2:8] == (date(2024, 2, 29), 1.0, -0.5, 1000.0, None, None)


def test_infers_narrowest_field_types_that_fit_all_lines(spark):
    lines = [
        f"2023-01-01,1,{'9' * 18},{'9' * 19},NaN,,2023-01-01,x,1,1,1,1",
        ",1.5,-1,1,1,,,1,1,1,1,1",
        "short,line",
    ]
    fields = index_by_key(
        collect_records(csv_files.infer_field_types(make_lines_df(spark, lines))),
        "field_no",
    )
    assert [
        (fields[field_no]["inferred_type"], fields[field_no]["fits_schema"])
        for field_no in range(1, 9)
    ] == [
        *[
            (data_type, True)
            for data_type in ("date", "double", "bigint", "double", "double", "string")
        ],
        ("date", False),
        ("string", False),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for file_name, line_count in (("long.csv", 900), ("short.csv", 3)):
        (tmp_path / file_name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, line_count + 1))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = index_by_key(
            collect_records(csv_files.read_lines(spark, str(tmp_path))), "line_id"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 903 and all(
        line["line_text"] == f"{line['line_no']}\r" for line in lines.values()
    )


def test_csv_round_trip_preserves_extreme_values(spark, tmp_path):
    values = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, INF, -INF, NAN, None]
    csv_files.write_readings_csv(
        make_dataframe(spark, "sensor_readings", [{"salinity": v} for v in values]),
        f"{tmp_path}/csv",
    )
    actual = [
        row["salinity"]
        for row in collect_records(
            csv_files.read_readings_csv(spark, f"{tmp_path}/csv")
        )
    ]
    assert sorted(map(str, actual)) == sorted(map(str, [*values[:5], None, None]))


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    headers = [FILE_COLUMN_NAMES[name] for name in CSV_READINGS_SCHEMA.names]
    rows = [
        ["Station", *reversed(headers)],
        ["north", *reversed(VALID_LINE.split(","))],
    ]
    (tmp_path / "turned.csv").write_text("\n".join(map(",".join, rows)))
    (tmp_path / "short.csv").write_text(",".join(headers[:-1]))
    assert tuple(csv_files.read_readings(spark, f"{tmp_path}/turned.csv").first()) == (
        date(2023, 2, 28),
        *range(1, 12),
    )
    with pytest.raises(SchemaMismatchError, match="lacks Microplastic_Concentration"):
        csv_files.read_readings(spark, f"{tmp_path}/short.csv")


def standardise_archive_values(spark, column, raw_values):
    rows = [
        {"record_id": i, "buoy_id": 1, column: text}
        for i, text in enumerate(raw_values)
    ]
    return index_by_key(
        collect_records(
            buoys.standardise_archive(make_dataframe(spark, "buoy_archive", rows))
        ),
        column,
    )


def test_parses_archive_timestamps(spark):
    valid = [
        "2023-03-08T12:00:00Z",
        " 2023-03-08t17:30:00+05:30 ",
        "2023-03-08 12:00",
        "202303081200",
    ]
    invalid = [
        "2023-02-30 12:00",
        "202303082400",
        "2023-03-08T12:00:00",
        "2023-03-08 12:00:00",
    ]
    invalid += ["no clock", "", None]
    actual = standardise_archive_values(spark, "time_text", valid + invalid)
    assert [actual[text]["observed_at"] for text in valid + invalid] == [
        parse_utc("2023-03-08T12:00")
    ] * 4 + [None] * 7
    assert not any(row["is_valid"] for row in actual.values())


def test_parses_archive_coordinates(spark):
    expected = dict.fromkeys(
        ["-143.460", "216.540", " 143.46 w ", "143°27.6'W", "216.54E"],
        pytest.approx(-143.46),
    )
    expected |= {"180": -180, "360": 0, "+.5": 0.5, "0°30' W": -0.5}
    expected |= dict.fromkeys(["-181", "361", "-10W", "+10E", "10N", "10,5W"])
    expected |= dict.fromkeys(["10°60'E", "1.5°3'E", "10°3'", "1  E", "1e1"])
    actual = standardise_archive_values(spark, "longitude_text", expected)
    assert {text: row["longitude"] for text, row in actual.items()} == expected


def test_rejected_correction_does_not_replace_valid_report(spark):
    report = {
        "buoy_id": 1,
        "observed_at": parse_utc("2023-01-01"),
        "latitude": 90.0,
        "longitude": 180.0,
    }
    rows = [
        report
        | {
            "report_id": 1,
            "received_at": parse_utc("2023-01-02"),
            "salinity": 35.0,
            "wind_speed": 3.0,
        },
        report
        | {
            "report_id": 2,
            "received_at": parse_utc("2023-01-02"),
            "salinity": -999.0,
            "wind_speed": INF,
        },
        report
        | {"report_id": 3, "received_at": parse_utc("2023-01-03"), "latitude": NAN},
    ]
    (latest,) = collect_records(
        buoys.latest_reports(make_dataframe(spark, "buoy_reports", rows))
    )
    assert [
        latest[name] for name in ("report_id", "longitude", "salinity", "wind_speed")
    ] == [2, -180, None, None]
    assert [
        row.reason
        for row in buoys.rejected_observations(
            make_dataframe(spark, "buoy_reports", rows)
        ).collect()
    ] == ["bad_latitude"]


def test_latest_pixels_handles_short_long_and_null_arrays(spark):
    tile = {
        "tile_id": 1,
        "obs_date": date(2023, 1, 1),
        "south_lat": -2,
        "west_lon": 358,
    }
    arrays = {
        "current_east": [1500, None, -32768],
        "wave_height": [-32768] * 63 + [20, 30],
    }
    pixels_df = satellite.latest_pixels(
        make_dataframe(spark, "satellite_tiles", [tile | arrays])
    ).drop("tile_id", "obs_date")
    assert sorted(map(tuple, pixels_df.collect())) == [
        (0, -1.875, -1.875, 1.5, None, None, None),
        (63, -0.125, -0.125, None, None, None, 0.02),
    ]


def feature(geometry_type="Point", coordinates=(180, -90), **overrides):
    properties = {
        "sampled_at": "2023-06-01T02:00:00+02:00",
        "concentration": 0,
    } | overrides
    return json.dumps(
        {
            "geometry": {"type": geometry_type, "coordinates": coordinates},
            "properties": properties,
        }
    )


def test_invalid_geojson_features_are_rejected_with_reason(spark):
    expected_reasons = {
        feature(notes=' "tórn"\n网 '): None,
        feature("LineString", [[180, -90, "deep"], [999, 999]]): None,
        **dict.fromkeys(
            [
                None,
                "",
                feature()[:-1],
                feature() + "}",
                feature() * 2,
                f"[{feature()}]",
            ],
            "unreadable",
        ),
        feature().replace('"', "'"): "unreadable",
        **{
            feature("Point", invalid): "bad_geometry"
            for invalid in ([0, 91], ["1", "2"], [True, 1], [1], [[1, 2]], "[1,2]")
        },
        **{
            feature(geometry_type, [[1, 2]]): "bad_geometry"
            for geometry_type in ("MultiPoint", "linestring", None)
        },
        **{
            feature(sampled_at=invalid): "bad_time"
            for invalid in ("2023-06-31T00:00:00Z", "2023-06-01T00:00:00", 5, None)
        },
        **{
            feature(concentration=invalid): "bad_concentration"
            for invalid in ("1.5", "NaN", "Infinity", -1, None, [1], True)
        },
    }
    rows = [
        {"sample_id": i, "expedition_id": 1, "feature_json": text}
        for i, text in enumerate(expected_reasons)
    ]
    parsed_df = trawls.parse_features(make_dataframe(spark, "trawl_samples", rows * 2))
    assert {
        row["feature_json"]: row["reason"] for row in collect_records(parsed_df)
    } == expected_reasons
    accepted = sorted(
        tuple(row.values())
        for row in collect_records(trawls.accepted_samples(parsed_df, with_notes=True))
    )
    assert accepted == [
        (i, 1, parse_utc("2023-06-01"), -90, -180, 0, notes)
        for i, notes in enumerate([' "tórn"\n网 ', None])
    ]


JSON_SUFFIXES = (
    ',"points":[{"Hotspot":1}]',
    ',"id":7',
    "}",
    "]",
    ",{}",
    " x",
    ',{"end_of_text":0}]',
    ',"reached_end":true}',
)
