"""Streaming jobs: the reports as live queries over the posts topic, landing files or a landed table.

Each job writes to folders below a fresh run folder of the session's checkpoint root, runs
until it has worked off the input that is present (``availableNow``), and returns what its
sink holds, read back as a batch DataFrame. Against a live source the same writers run
continuously with the default trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postflow.operators import live as L
from postflow.operators import reports as R
from postflow.operators.dedupe import earliest_per_key
from postflow.operators.filters import valid_posts
from postflow.operators.posts import POST_COLUMNS, flatten_messages
from postflow.operators.upsert import REPORT_VALUE
from postflow.plans.reports import union_tagged
from postflow.plans.tables import POSTS_TOPIC, table_path
from postflow.schema import KAFKA_RECORD
from postflow.sources.files import number_lines, read_landing, read_landing_stream
from postflow.sources.topic import read_landed_topic_stream
from postflow.streaming import sinks
from postflow.streaming.deletions import delete_posts, deletion_notices, read_posts
from postflow.streaming.runner import checkpoint_settings, run_available, start, state_settings, supervise
from postflow.workspace import materialize, remove_files, run_folder

# Members the suite reports read; each report stream parses only these.
REPORT_COLUMNS = (
    "post_id", "text", "created_at_ms", "word_count", "event_time", "repost_count",
    "favorite_count", "verified", "followers_count", "is_repost", "lang", "location",
)
# Those that the activity report reads.
ACTIVITY_COLUMNS = ("post_id", "text", "created_at_ms", "word_count", "event_time", "repost_count")

# A copy that lands within so many hours of the first one is recognised.
REMEMBERED_HOURS = 25
LIVE_COLUMNS = ("file_path", "line_no", *POST_COLUMNS, "landed_at")

# How many micro-batches a query remembers the progress of.
PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"


def topic_posts_stream(spark: SparkSession, topic_path: str, columns: Sequence[str] = REPORT_COLUMNS,
                       keep: Sequence[str] = ()) -> DataFrame:
    """The post table of a landed topic, as a stream."""
    return flatten_messages(read_landed_topic_stream(spark, topic_path), columns, keep)


def landing_posts_stream(spark: SparkSession, landing: str, columns: Sequence[str] = REPORT_COLUMNS,
                         keep: Sequence[str] = (), files_per_batch: int | None = 1) -> DataFrame:
    """The post table of a landing folder's lines, as a stream of ``files_per_batch`` files.

    ``keep`` may name ``file_path``; numbered lines come from ``file_stream_posts``.
    """
    lines = read_landing_stream(spark, landing, files_per_batch)
    return flatten_messages(lines, columns, keep, text_column="value")


def _parquet_append(report: DataFrame, path: str, checkpoint: str):
    return (
        report.writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )


def append_report(spark: SparkSession, posts: DataFrame, name: str, job: str) -> DataFrame:
    """Run one suite report in append mode to a Parquet folder; return the emitted rows."""
    report = R.report(name, posts)
    run = run_folder(spark, job)
    writer = _parquet_append(report, f"{run}/output", f"{run}/checkpoint")
    run_available(spark, writer, job, state=state_settings(*R.STATE[name]))
    return spark.read.schema(report.schema).parquet(f"{run}/output")


def _topic(data_dir: str) -> str:
    return table_path(data_dir, POSTS_TOPIC)


def stream_activity_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity report streamed in append mode: each window once, after it closes."""
    return append_report(spark, topic_posts_stream(spark, _topic(data_dir)), "average", "activity-append")


def stream_viral_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viral report streamed in append mode with its own watermark."""
    return append_report(spark, topic_posts_stream(spark, _topic(data_dir)), "viral", "viral-append")


def stream_influential_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The influential-author report streamed in append mode."""
    return append_report(spark, topic_posts_stream(spark, _topic(data_dir)), "influenced", "influenced-append")


def stream_location_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location report (10-minute windows every 5, 10-minute watermark) in append mode."""
    return append_report(spark, topic_posts_stream(spark, _topic(data_dir)), "location", "location-append")


def stream_hashtag_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrence counts streamed in append mode."""
    return append_report(spark, topic_posts_stream(spark, _topic(data_dir)), "hashtag", "hashtag-append")


def _append_rows(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Run a stream of rows in append mode to a Parquet folder, with state on disk; return the rows."""
    run = run_folder(spark, job)
    run_available(spark, _parquet_append(rows, f"{run}/output", f"{run}/checkpoint"), job, state=state_settings(large=True))
    return spark.read.schema(rows.schema).parquet(f"{run}/output")


def live_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that other accounts answer within 30 minutes, and those that stay unanswered."""
    columns = ("post_id", "user_id", "text", "created_at_ms", "event_time", "reply_to_post_id")
    posts = (topic_posts_stream(spark, _topic(data_dir), columns) for _ in range(2))
    return _append_rows(spark, L.answers(*posts), "live-answers")


def quiet_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts that stop posting for an hour, once per silence."""
    posts = topic_posts_stream(spark, _topic(data_dir), ("post_id", "user_id", "text", "created_at_ms", "event_time"))
    return _append_rows(spark, L.quiet_accounts(posts), "quiet-accounts")


def _batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(with_batch).parquet(path)


def stream_repost_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repost split in update mode; returns the latest emitted row per window and flag."""
    report = R.report("retweet", topic_posts_stream(spark, _topic(data_dir)))
    run = run_folder(spark, "repost-update")
    writer = sinks.batch_folder_stream(report, f"{run}/output", f"{run}/checkpoint", "update")
    run_available(spark, writer, "repost-update", state=state_settings(*R.STATE["retweet"]))
    batches = _batches(spark, f"{run}/output", report.schema)
    return sinks.latest_rows(batches, ["window_start", "window_end", "is_repost"])


def stream_language_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language counts in complete mode; returns the last emitted full table."""
    report = R.report("language", topic_posts_stream(spark, _topic(data_dir)))
    run = run_folder(spark, "language-complete")
    writer = sinks.batch_folder_stream(report, f"{run}/output", f"{run}/checkpoint", "complete")
    run_available(spark, writer, "language-complete", state=state_settings(*R.STATE["language"]))
    return sinks.last_batch(_batches(spark, f"{run}/output", report.schema))


def console_report(spark: SparkSession, data_dir: str, mode: str = "update") -> DataFrame:
    """Print the language report's micro-batches to the console; returns their progress."""
    report = R.report("language", topic_posts_stream(spark, _topic(data_dir)))
    run = run_folder(spark, "console")
    writer = sinks.console_stream(report, mode).option("checkpointLocation", f"{run}/checkpoint")
    settings = state_settings(*R.STATE["language"]) | {PROGRESS_KEPT: str(2**31 - 1)}
    query = run_available(spark, writer, "console-report", state=settings)
    progress = [
        (p["batchId"], p["numInputRows"], p["sink"].get("numOutputRows", -1))
        for p in query.recentProgress
    ]
    return spark.createDataFrame(progress, "batch_id long, input_rows long, output_rows long")


LOCATION_GROUP = ("location",)


def publish_location_updates(
    spark: SparkSession,
    data_dir: str,
    bootstrap_servers: str | None = None,
    topic: str = "reports.location",
) -> DataFrame:
    """Publish the location report in update mode as Kafka records (JSON key and value).

    With ``bootstrap_servers`` the records go to that Kafka topic. Without, they go to a
    Parquet record folder standing in for the topic, which is returned as text records.
    """
    report = R.report("location", topic_posts_stream(spark, _topic(data_dir)))
    records = sinks.kafka_records(report, LOCATION_GROUP)
    run = run_folder(spark, "publish-location")
    if bootstrap_servers:
        writer = sinks.kafka_stream(records, bootstrap_servers, topic, f"{run}/checkpoint")
        run_available(spark, writer, "publish-location", state=state_settings(*R.STATE["location"]))
        return spark.createDataFrame([], "key string, value string")
    writer = sinks.batch_folder_stream(records, f"{run}/topic", f"{run}/checkpoint", "update")
    run_available(spark, writer, "publish-location", state=state_settings(*R.STATE["location"]))
    return _batches(spark, f"{run}/topic", records.schema).select("key", "value")


# Makes the sink of one report of a suite, from the report's name and rows.
SuiteSink = Callable[[str, DataFrame], DataStreamWriter]


def csv_sink(output: str, checkpoints: str) -> SuiteSink:
    """CSV folders ``output/<name>``, written when a window closes."""
    return lambda name, report: sinks.csv_stream(report, f"{output}/{name}", f"{checkpoints}/{name}")


def console_sink(checkpoints: str) -> SuiteSink:
    """The console, with every row that a micro-batch changed."""
    return lambda name, report: sinks.console_stream(report, "update").option("checkpointLocation", f"{checkpoints}/{name}")


def kafka_sink(bootstrap_servers: str, checkpoints: str) -> SuiteSink:
    """Kafka topics ``reports.<name>``, with a record for every row that a micro-batch changed."""
    return lambda name, report: sinks.kafka_stream(
        report_records(name, report), bootstrap_servers, f"reports.{name}", f"{checkpoints}/{name}"
    )


def report_records(name: str, report: DataFrame) -> DataFrame:
    """Kafka records of a suite report; whatever it counts is called ``post_count``."""
    group = R.REPORTS[name][1]
    return sinks.kafka_records(report.withColumnRenamed("tag_count", "post_count"), [group] if group else [])


def start_suite(
    spark: SparkSession,
    posts: DataFrame,
    names: Sequence[str],
    sink: SuiteSink,
    settings: R.SuiteSettings | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    checkpoint: dict[str, str] | None = None,
) -> dict[str, StreamingQuery]:
    """Start one stream per report and return the running queries.

    If one cannot start, those already running are stopped. Every report has its own checkpoint
    and its own watermark over its own filtered posts. Started again on the same folders, each
    report resumes from its checkpoint. ``checkpoint`` holds settings from ``checkpoint_settings``.
    """
    queries: dict[str, StreamingQuery] = {}
    try:
        for name in names:
            queries[name] = start(
                sink(name, R.report(name, posts, settings)), f"{name}-{uuid.uuid4().hex[:8]}",
                available_now=available_now, processing_time=processing_time,
                state=state_settings(*R.STATE[name]) | (checkpoint or {}), spark=spark,
            )
    except Exception:
        for query in queries.values():
            query.stop()
        raise
    return queries


def publish_report_updates(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish all eight reports live, each to its own topic, keyed so that consumers can upsert.

    With ``bootstrap_servers`` the records go to Kafka. Without, they go to one Parquet record
    folder per topic, and the published records are returned with the numbers they carry.
    """
    run = run_folder(spark, "publish-reports")

    def folder_sink(name: str, report: DataFrame) -> DataStreamWriter:
        return sinks.batch_folder_stream(report_records(name, report), f"{run}/topics/{name}", f"{run}/checkpoints/{name}", "update")

    sink = kafka_sink(bootstrap_servers, f"{run}/checkpoints") if bootstrap_servers else folder_sink
    posts = topic_posts_stream(spark, _topic(data_dir))
    supervise(spark, start_suite(spark, posts, R.BATCH_SUITE, sink, available_now=True))
    if bootstrap_servers:
        return spark.createDataFrame([], "topic string, key string, avg_words double, post_count long")
    records = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
    published = [
        _batches(spark, f"{run}/topics/{name}", records).select(F.lit(f"reports.{name}").alias("topic"), "key", "value")
        for name in R.BATCH_SUITE
    ]
    numbers = F.from_json("value", REPORT_VALUE)
    return reduce(DataFrame.unionByName, published).select("topic", "key", F.inline(F.array(numbers)))


def read_csv_suite(
    spark: SparkSession, posts: DataFrame, names: Sequence[str], output: str,
    settings: R.SuiteSettings | None = None,
) -> DataFrame:
    """The rows the suite's CSV folders hold, tagged by report, as one table."""
    parts = [
        R.tagged(name, sinks.read_csv(spark, f"{output}/{name}", R.report(name, posts, settings).schema))
        for name in names
    ]
    return union_tagged(parts)


def run_csv_suite(
    spark: SparkSession,
    posts: DataFrame,
    names: Sequence[str],
    run: str,
    settings: R.SuiteSettings | None = None,
) -> DataFrame:
    """Run the CSV report streams until the present input is worked off; return their rows.

    A failing report stops the others and its error is raised.
    """
    sink = csv_sink(f"{run}/output", f"{run}/checkpoint")
    queries = start_suite(
        spark, posts, names, sink, settings, available_now=True, checkpoint=checkpoint_settings(spark, run)
    )
    supervise(spark, queries)
    return read_csv_suite(spark, posts, names, f"{run}/output", settings)


def report_suite_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six concurrent report streams over the posts topic, each appended to CSV."""
    posts = topic_posts_stream(spark, _topic(data_dir))
    return run_csv_suite(spark, posts, R.STREAM_SUITE, run_folder(spark, "report-suite"))


def file_report_suite(spark: SparkSession, landing: str) -> DataFrame:
    """The six concurrent report streams over a landing folder, one file per micro-batch."""
    posts = landing_posts_stream(spark, landing)
    return run_csv_suite(spark, posts, R.STREAM_SUITE, run_folder(spark, "file-report-suite"))


def file_stream_posts(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Every line of a landing folder's files, flattened into the post table by a stream.

    Each micro-batch numbers its lines (files arrive whole) and writes its rows to
    ``output/batch_id=N``; a replayed batch rewrites its own folder, so rows land once.
    """
    lines = read_landing_stream(spark, landing, files_per_batch, ranges=True)
    keep = ("file_path", "line_no")
    run = run_folder(spark, "file-posts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        posts = flatten_messages(number_lines(batch), POST_COLUMNS, keep, text_column="value")
        posts.write.mode("overwrite").parquet(f"{run}/output/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{run}/checkpoint")
    run_available(spark, writer, "file-posts")
    empty = spark.createDataFrame([], T.StructType([
        T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]))
    schema = flatten_messages(empty, POST_COLUMNS, keep, text_column="value").schema
    return spark.read.schema(schema).parquet(f"{run}/output")


def _landed_before(spark: SparkSession, table: str, first_hour: int, last_hour: int) -> list[str]:
    """The folders of ``table`` for the hours of landing from ``first_hour`` to ``last_hour``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = [f"{table}/landed_hour={hour}" for hour in range(first_hour, last_hour + 1)]
    files = hadoop_path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [folder for folder in folders if files.exists(hadoop_path(folder))]


def live_post_table(spark: SparkSession, landing: str, run: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A post table fed from a landing folder in which every post stands once, as it first landed.

    Each micro-batch takes the first landed copy of each of its posts and leaves out those that the
    table has from the last ``REMEMBERED_HOURS``. The table is laid out by the hour of landing, so
    what a batch looks up stays as small as a day's ids, however long the stream has run. A batch
    that is replayed after a restart overwrites its own rows. Runs on one ``run`` folder continue
    each other.
    """
    run = run or run_folder(spark, "live-posts")
    table, order = f"{run}/posts", ("landed_at", "file_path", "line_no")
    lines = read_landing_stream(spark, landing, files_per_batch, ranges=True)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        posts = flatten_messages(number_lines(batch), POST_COLUMNS, order, text_column="value")
        first = earliest_per_key(valid_posts(posts), "post_id", order).withColumn(
            "landed_hour", F.floor(F.unix_seconds("landed_at") / 3600).cast("int")
        ).withColumn("batch_id", F.lit(batch_id)).persist()
        hours = first.agg(F.min("landed_hour"), F.max("landed_hour")).first()
        if hours[0] is not None:
            before = _landed_before(spark, table, hours[0] - REMEMBERED_HOURS, hours[1])
            if before:
                known = spark.read.option("basePath", table).parquet(*before).where(F.col("batch_id") < batch_id)
                new = first.join(known.select("post_id"), "post_id", "left_anti")
            else:
                new = first
            new.select(*LIVE_COLUMNS, "landed_hour", "batch_id").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("landed_hour", "batch_id").parquet(table)
        first.unpersist()

    run_available(spark, lines.writeStream.foreachBatch(add_batch).option("checkpointLocation", f"{run}/checkpoint"), "live-posts")
    return spark.read.parquet(table).select(*LIVE_COLUMNS)


def landing_activity(
    spark: SparkSession, landing: str, run: str, flush: bool = True,
    activity: Callable[[DataFrame], DataFrame] = R.activity,
) -> DataFrame:
    """The activity report over a landing folder, one file per micro-batch, in append mode.

    Late posts count only in windows still open under the watermark of the batch before the
    previous one; the rest are dropped. Running again on the same ``run`` folder resumes from
    its checkpoint: offsets, watermark and window state carry over, so a stream paused with
    ``flush=False`` and resumed gives the rows of an unbroken run.
    """
    report = activity(landing_posts_stream(spark, landing, ACTIVITY_COLUMNS))
    writer = _parquet_append(report, f"{run}/output", f"{run}/checkpoint")
    run_available(
        spark, writer, f"landing-activity-{run.rsplit('-', 1)[-1]}", flush=flush,
        state=state_settings(*R.STATE["average"]) | checkpoint_settings(spark, run),
    )
    return spark.read.schema(report.schema).parquet(f"{run}/output")


def stream_late_data(spark: SparkSession, landing: str) -> DataFrame:
    """The activity report over a landing folder, showing which late posts still count."""
    return landing_activity(spark, landing, run_folder(spark, "late-data"))


def correct_streamed_report(spark: SparkSession, landing: str) -> DataFrame:
    """The rows that correct a day's streamed activity report, and the corrected report, stored.

    The report is streamed from a landing folder; late posts are lost and the last windows never
    close. Afterwards the folder is counted again, and every window in which a post is missing gives
    a row. The corrected report goes to ``corrected`` in the run's folder.
    """
    run = run_folder(spark, "corrected-report")
    streamed = landing_activity(spark, landing, f"{run}/stream", activity=R.counted_activity)
    posts = flatten_messages(read_landing(spark, landing, numbered=False), ACTIVITY_COLUMNS, (), text_column="value")
    recounted = materialize(R.counted_activity(posts), f"{run}/recount")
    found = materialize(R.corrections(streamed, recounted), f"{run}/corrections")
    right = streamed.join(found.select("window_start"), "window_start", "left_anti")
    right.unionByName(found.drop("streamed_post_count")).drop("row_count").write.parquet(f"{run}/corrected")
    return found.drop("row_count")


def land_topic(spark: SparkSession, topic_path: str, table: str, checkpoint: str) -> None:
    """Land a topic once as the typed, unfiltered post table in Parquet, exactly once.

    The file sink commits each batch's files in its log and the checkpoint records the
    offsets, so a restart neither loses nor repeats a record.
    """
    posts = topic_posts_stream(spark, topic_path, POST_COLUMNS, ("partition", "offset"))
    run_available(spark, _parquet_append(posts, table, checkpoint), "land-posts")


def landed_schema(spark: SparkSession) -> T.StructType:
    """Schema of the landed post table."""
    empty = spark.createDataFrame([], KAFKA_RECORD)
    return flatten_messages(empty, POST_COLUMNS, ("partition", "offset")).schema


def land_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the posts topic as a Parquet post table; returns the table's contents."""
    run = run_folder(spark, "land-posts")
    land_topic(spark, _topic(data_dir), f"{run}/posts", f"{run}/checkpoint")
    return spark.read.schema(landed_schema(spark)).parquet(f"{run}/posts")


def land_and_delete(spark: SparkSession, data_dir: str, notices: DataFrame) -> DataFrame:
    """Land the posts topic, then remove the posts that deletion notices name; returns the table.

    The files that the deletion replaced were made by this run and are removed with their posts.
    """
    run = run_folder(spark, "deletions")
    table, schema = f"{run}/posts", landed_schema(spark)
    land_topic(spark, _topic(data_dir), table, f"{run}/checkpoint")
    remove_files(spark, run, delete_posts(spark, table, schema, deletion_notices(notices)))
    return read_posts(spark, table, schema)


def landed_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic once, then run the six report streams from the landed Parquet table."""
    run = run_folder(spark, "landed-suite")
    land_topic(spark, _topic(data_dir), f"{run}/posts", f"{run}/land-checkpoint")
    posts = spark.readStream.schema(landed_schema(spark)).parquet(f"{run}/posts")
    return run_csv_suite(spark, posts, R.STREAM_SUITE, f"{run}/reports")
