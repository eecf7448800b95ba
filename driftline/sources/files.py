"""Helpers for accessing marker and schema files through the same Hadoop file systems as the data."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves consistently on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def names_in(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to fetch thousands of entries in one Py4J call instead of several per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def create(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def merge_part_files(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Concatenate a directory's part files in numeric order into a new file, failing if it already exists."""
    part_names = [
        name for name in names_in(spark, source_dir) if name.startswith("part-")
    ]
    fs, hadoop_path = resolve_hadoop_path(spark, output_path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for name in sorted(
            part_names, key=lambda name: (int(name.split("-")[1]), name)
        ):
            source_fs, part_path = resolve_hadoop_path(spark, f"{source_dir}/{name}")
            with closing(source_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
