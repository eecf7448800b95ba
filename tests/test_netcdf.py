"""Test NetCDF ingestion with granules built byte by byte. The corrupt files are synthetic."""

import struct
from datetime import date

import pytest

from driftline.plans.ingest import ingest_granules
from driftline.queries import ingest
from driftline.sources.netcdf import read_granule_files
from tests.support import make_dataframe, index_by_key, collect_records, parse_utc

CHAR, SHORT, FLOAT, DOUBLE = 2, 3, 5, 6


def pack_ints(*values):
    return struct.pack(f">{len(values)}i", *values)


def pad_to_four_bytes(data):
    return data + bytes(-len(data) % 4)


def name(text):
    return pack_ints(len(text)) + pad_to_four_bytes(text.encode())


def attribute(attr_name, nc_type, count, data):
    return name(attr_name) + pack_ints(nc_type, count) + pad_to_four_bytes(data)


def make_granule(version=1, latitude=-10.5):
    """Build a NetCDF granule with two time steps (the unlimited dimension), two depths and a 1x3 lat/lon grid."""
    units = b"hours since 2023-01-01 00:00:00"
    packing_attrs = [
        attribute("scale_factor", DOUBLE, 1, struct.pack(">d", 0.5)),
        attribute("add_offset", DOUBLE, 1, struct.pack(">d", 1.0)),
        attribute("_FillValue", SHORT, 1, struct.pack(">h", -1)),
    ]
    variables = [
        ("lat", [2], [], FLOAT, 4),
        ("lon", [3], [], FLOAT, 12),
        ("depth", [1], [], FLOAT, 8),
        ("time", [0], [attribute("units", CHAR, len(units), units)], DOUBLE, 8),
        ("uo", [0, 1, 2, 3], packing_attrs, SHORT, 12),
        ("VHM0", [0, 2, 3], [], FLOAT, 12),
    ]
    offset = header_size = 1024
    header = b"CDF" + bytes([version]) + pack_ints(2, 10, 4)
    header += b"".join(
        name(axis) + pack_ints(size)
        for axis, size in (("time", 0), ("depth", 2), ("lat", 1), ("lon", 3))
    )
    header += (
        pack_ints(12, 1)
        + attribute("title", CHAR, 5, b"tests")
        + pack_ints(11, len(variables))
    )
    for var_name, dimensions, attributes, nc_type, size in variables:
        header += name(var_name) + pack_ints(
            len(dimensions), *dimensions, 12 if attributes else 0, len(attributes)
        )
        header += (
            b"".join(attributes)
            + pack_ints(nc_type, size)
            + offset.to_bytes(4 * version, "big")
        )
        offset += size
    nan = float("nan")
    coordinate_data = struct.pack(">6f", latitude, 179.5, 180.0, 180.5, 15.0, 0.5)
    record = struct.Struct(">d6h3f")
    record_data = record.pack(12, 9, 9, 9, 4, -1, -1, 2.5, 1.5, nan) + record.pack(
        744, 9, 9, 9, -1, -1, 0, nan, nan, nan
    )
    return header.ljust(header_size, b"\0") + coordinate_data + record_data


@pytest.mark.parametrize("version", [1, 2])
def test_unpacks_granules_and_quarantines_invalid_files(spark, tmp_path, version):
    granule_dir = tmp_path / "granules" / "2023"
    granule_dir.mkdir(parents=True)
    granule = make_granule(version)
    files = {
        "good.dat": granule,
        "cut.nc": granule[:-5],
        "stub.nc": granule[:90],
        "hdf.nc": b"\x89HDF\r\n",
        "notes.txt": b"x",
    }
    for file_name, content in files.items():
        (granule_dir / file_name).write_bytes(content)

    release = ingest_granules(
        read_granule_files(spark, str(granule_dir.parent)), f"{tmp_path}/out"
    )
    pixels_df = release.read("pixels").select(
        "obs_date", "latitude", "longitude", "current_east", "wave_height"
    )
    assert sorted(map(tuple, pixels_df.collect())) == [
        (date(2023, 1, 1), -10.5, -180.0, None, 1.5),
        (date(2023, 1, 1), -10.5, 179.5, 3.0, 2.5),
        (date(2023, 2, 1), -10.5, -179.5, 1.0, None),
    ]
    quarantined = index_by_key(collect_records(release.read("quarantine")), "file_name")
    assert {path.rpartition("/")[2] for path in quarantined} == {
        "cut.nc",
        "stub.nc",
        "hdf.nc",
        "notes.txt",
    }


def test_deduplicates_to_latest_valid_granule_per_file_name(spark, tmp_path):
    revisions = [
        ("a", 9, make_granule()),
        ("a", 9, make_granule()),
        ("a", 1, make_granule()),
        ("b", 1, make_granule()),
        ("b", 2, None),
    ]
    rows = [
        {
            "granule_id": granule_id,
            "file_name": file_name,
            "produced_at": parse_utc(f"2023-03-0{day}"),
            "content": content,
        }
        for granule_id, (file_name, day, content) in enumerate(
            [*revisions, ("c", 1, make_granule(latitude=95))]
        )
    ]
    release = ingest_granules(
        make_dataframe(spark, "satellite_granules", rows), str(tmp_path)
    )
    assert sorted(row.granule_id for row in release.read("pixels").collect()) == [
        1,
        1,
        1,
        3,
        3,
        3,
    ]
    assert sorted(row.granule_id for row in release.read("quarantine").collect()) == [
        4,
        5,
    ]


def test_sample_granules_yield_plausible_pixels_for_most_file_names(run, sql):
    pixels = run(ingest.netcdf_granule_ingest)
    granules = index_by_key(sql("FROM satellite_granules"), "granule_id")
    file_names = [
        granules[granule_id]["file_name"]
        for granule_id in {pixel["granule_id"] for pixel in pixels}
    ]
    assert (
        len(file_names)
        == len(set(file_names))
        > 0.9 * len({row["file_name"] for row in granules.values()})
    )
    for pixel in pixels:
        assert (
            pixel["obs_date"].year == 2023
            and pixel["latitude"] % 0.25 == pixel["longitude"] % 0.25 == 0.125
        )
        assert abs(pixel["longitude"]) < 180
        assert (
            abs(pixel["current_east"] or 0) < 10
            and 0 <= (pixel["wave_height"] or 0) < 30
        )
