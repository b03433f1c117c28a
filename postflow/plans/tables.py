"""Names of the landed tables inside a data folder, and the readers jobs start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postflow.operators.posts import POST_COLUMNS, flatten_messages, flatten_statuses
from postflow.sources.archive import read_archive
from postflow.sources.topic import read_landed_topic

POSTS_TOPIC = "post_messages"
LANDING_FILES = "post_files"
ARCHIVE = "status_archive"
REPORT_UPDATES = "report_updates"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def topic(spark: SparkSession, data_dir: str, name: str = POSTS_TOPIC) -> DataFrame:
    """A landed topic of Kafka records."""
    return read_landed_topic(spark, table_path(data_dir, name))


def posts(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = POST_COLUMNS,
    keep: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """The flat post table of the landed posts topic, one row per record."""
    return flatten_messages(topic(spark, data_dir), columns, keep)


def archived_posts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = POST_COLUMNS
) -> DataFrame:
    """The flat post table of the typed archive, one row per archived copy."""
    return flatten_statuses(read_archive(spark, table_path(data_dir, ARCHIVE)), columns=columns)
