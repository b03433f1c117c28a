"""The post archive: statuses stored in typed nested form, one row per archived copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archive rows: archive_seq, landed_at and the typed ``payload`` status struct."""
    return spark.read.parquet(path)
