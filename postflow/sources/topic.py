"""The posts topic: live from Kafka, or landed as Parquet files of Kafka records.

A landed topic keeps the Kafka source columns (key, value, topic, partition, offset,
timestamp, timestampType), so every job reads the same layout from either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.schema import KAFKA_RECORD


def _hadoop_path_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, one file as a one-file glob.

    The stream source lists a folder or a glob; a plain file path is not a folder, so the last
    character of its name is wrapped in a character class to make a glob matching only it.
    """
    if _hadoop_path_is_file(spark, path) and not path.endswith("]"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """The landed topic as a batch table; its messages are parsed by the tasks that read them."""
    return spark.read.schema(KAFKA_RECORD).parquet(path)


def read_landed_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed topic as a stream; new files are picked up in modification-time order."""
    reader = spark.readStream.schema(KAFKA_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(spark, path))


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic. Needs the spark-sql-kafka connector on the classpath.

    ``max_offsets_per_trigger`` bounds a micro-batch, so a backlog is worked off in steps
    that fit executor memory instead of one huge first batch. ``min_partitions`` lets Spark
    split large offset ranges over several tasks, so a Kafka partition carrying a hot
    account's records is parsed by many tasks rather than one.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()
