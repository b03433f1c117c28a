"""Starting and supervising report streams.

A suite starts several queries and waits on all of them together: the first one that fails
stops the rest and its error is raised, so no failure goes unnoticed behind a healthy query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
DIRECT_RENAMES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def state_settings(partitions: int | None = None, large: bool = False) -> dict[str, str]:
    """Session settings for a stateful query, fixed by the first run of its checkpoint.

    ``partitions`` sets how many partitions hold the aggregation state; it should follow
    the size of the state, not of the input: a report with a few open windows needs very
    few. ``large`` state (keys from free text, growing with the data) goes to the RocksDB
    state store, which keeps it off the JVM heap and on local disk.
    """
    settings = {}
    if partitions:
        settings[SHUFFLE_PARTITIONS] = str(partitions)
    if large:
        settings[STATE_STORE] = ROCKSDB_STATE_STORE
    return settings


def checkpoint_settings(spark: SparkSession, folder: str) -> dict[str, str]:
    """Session settings for a query whose checkpoint lies below ``folder``.

    On local and mounted disks Spark's usual way to put a log or state file in place starts several
    processes per file, which can take longer than the micro-batch itself. There, files are
    renamed directly, just as atomically. Other file systems and a choice of the session's own stay.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    return {CHECKPOINT_FILES: DIRECT_RENAMES} if scheme == "file" and not spark.conf.get(CHECKPOINT_FILES, None) else {}


def _with_conf(spark: SparkSession, settings: dict[str, str], action):
    """Run ``action`` with session settings changed, restoring them afterwards.

    A streaming query copies the session's settings when it starts, so settings in force
    at ``start()`` stay with that query.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return action()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    writer: DataStreamWriter,
    name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    state: dict[str, str] | None = None,
    spark: SparkSession | None = None,
) -> StreamingQuery:
    """Start a query. ``available_now`` works off everything present, then stops.

    ``state`` holds settings from ``state_settings``, in force while the query starts.
    """
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state and spark is not None:
        return _with_conf(spark, state, writer.start)
    return writer.start()


def run_available(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str | None = None,
    flush: bool = True,
    state: dict[str, str] | None = None,
) -> StreamingQuery:
    """Process all available input, then stop; raises the query's error if it failed.

    With ``flush`` (the default) a final batch without data applies the advanced watermark,
    emitting windows it closed. ``flush=False`` stops right after the last data batch, which
    is how a stream is paused so a later restart continues exactly as an unbroken run.
    """
    settings = {} if flush else {NO_DATA_BATCHES: "false"}
    query = _with_conf(
        spark, settings,
        lambda: start(writer, name, available_now=True, state=state, spark=spark),
    )
    query.awaitTermination()
    return query


def supervise(spark: SparkSession, queries: Mapping[str, StreamingQuery]) -> None:
    """Wait until every query has terminated; on the first failure stop all and raise it."""
    pending = dict(queries)
    try:
        while pending:
            try:
                spark.streams.awaitAnyTermination()
            except StreamingQueryException:
                pass  # the failed query is found and raised below
            spark.streams.resetTerminated()
            for name, query in list(pending.items()):
                if query.isActive:
                    continue
                error = query.exception()
                del pending[name]
                if error is not None:
                    raise RuntimeError(f"report stream {name!r} failed: {error}") from error
    finally:
        for query in pending.values():
            if query.isActive:
                query.stop()
