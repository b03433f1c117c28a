"""The settings with which Kafka topics are read and written, seen by a stand-in for Spark's reader
and writer: no broker is reachable in tests."""

from __future__ import annotations

from types import SimpleNamespace

from postflow.sources.topic import read_kafka_stream


class Recorder:
    """Takes every setting of a stream reader or writer and remembers it."""

    def __init__(self):
        self.settings = {}

    def option(self, name, value):
        self.settings[name] = value
        return self

    def format(self, name):
        return self.option("format", name)

    def outputMode(self, mode):
        return self.option("mode", mode)

    def load(self):
        return self.settings


def test_kafka_source_options():
    read = lambda **more: read_kafka_stream(SimpleNamespace(readStream=Recorder()), "one:9092,two:9092", "posts.raw", **more)
    basic = {"format": "kafka", "kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "posts.raw", "startingOffsets": "latest"}
    assert read() == basic
    assert read(starting_offsets="earliest", max_offsets_per_trigger=500, min_partitions=64) == basic | {
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": 500, "minPartitions": 64,
    }
