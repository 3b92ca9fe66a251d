"""Names and marker files in any storage that Spark reaches, through Hadoop's file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    storage, place = _located(spark, path)
    return storage.exists(place)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names directly in ``folder``, hidden ones included; none if it doesn't exist."""
    storage, place = _located(spark, folder)
    return sorted(entry.getPath().getName() for entry in storage.listStatus(place)) if storage.exists(place) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``, and the folders above it; one that is there stays."""
    storage, place = _located(spark, path)
    if not storage.exists(place):
        storage.create(place, True).close()


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The last folder ``v...`` in ``folder`` that was written to its end."""
    complete = [n for n in names_in(spark, folder) if n.startswith("v") and exists(spark, f"{folder}/{n}/_SUCCESS")]
    return f"{folder}/{max(complete)}" if complete else None
