"""Inputs of the post jobs: the posts topic (live or landed), landing folders, the archive."""

from postflow.sources.archive import read_archive
from postflow.sources.topic import (
    read_kafka_stream,
    read_landed_topic,
    read_landed_topic_stream,
)

__all__ = [
    "read_archive",
    "read_kafka_stream",
    "read_landed_topic",
    "read_landed_topic_stream",
]
