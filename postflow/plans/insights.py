"""Jobs beyond the window reports: quality, deduplication, authors, hashtags, mentions, threads,
language, keyed upserts, and the batch report suites.

Each job takes a session and the folder holding the landed tables and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import authors as A
from postflow.operators import engagement as E
from postflow.operators import filters
from postflow.operators import hashtags as H
from postflow.operators import language as LANG
from postflow.operators import mentions as M
from postflow.operators import places as PL
from postflow.operators import quality as Q
from postflow.operators import repairs as RP
from postflow.operators import reports as R
from postflow.operators import responses as RT
from postflow.operators import threads as TH
from postflow.operators import topics as TP
from postflow.operators import upsert as U
from postflow.operators.dedupe import earliest_per_key
from postflow.operators.posts import POST_COLUMNS, decode_value, flatten_messages, flatten_statuses
from postflow.plans.reports import union_tagged
from postflow.plans.streams import topic_posts_stream
from postflow.plans.tables import ARCHIVE, LANDING_FILES, POSTS_TOPIC, REPORT_UPDATES, archived_posts, posts, table_path
from postflow.sources.archive import read_archive
from postflow.sources.topic import read_landed_topic_stream
from postflow.streaming import sinks
from postflow.streaming.runner import run_available
from postflow.streaming.tables import merge_stream, read_table
from postflow.workspace import materialize, run_folder

KEY = ("partition", "offset")
WINDOW_COLUMNS = ("post_id", "user_id", "text", "created_at_ms", "event_time", "word_count", "is_repost", "lang")


# Quality ---------------------------------------------------------------------------------


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = posts(spark, data_dir, ("has_payload", "text", "created_at_ms", "event_time"), (*KEY, "value"))
    reason = Q.reject_reason(F.col("value"), F.col("has_payload"), F.col("text"), F.col("created_at_ms"))
    return rows.select(*KEY, "value", "event_time", reason.alias("reason"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that yields no countable post, with the first reason that applies.

    They are written to a quarantine table, which is returned as read back.
    """
    rows = _outcomes(spark, data_dir).where(F.col("reason").isNotNull())
    bad = rows.select(*KEY, "reason", decode_value("value").alias("value_text"))
    return materialize(bad, run_folder(spark, "quarantine"))


def ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per parse outcome: the five reject reasons, valid without and with a time."""
    rows = _outcomes(spark, data_dir)
    return Q.outcome_counts(rows.select(Q.outcome(F.col("reason"), F.col("event_time")).alias("outcome")))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posts with an event time per arrival-lag bucket, and each bucket's share."""
    rows = filters.valid_posts(posts(spark, data_dir, ("text", "created_at_ms", "event_time"), ("timestamp",)))
    return Q.lateness_profile(rows.where(F.col("event_time").isNotNull()))


# Deduplication ---------------------------------------------------------------------------


def _deduped(spark: SparkSession, data_dir: str, columns=POST_COLUMNS) -> DataFrame:
    rows = filters.valid_posts(posts(spark, data_dir, columns, (*KEY, "timestamp")))
    picked = earliest_per_key(rows, "post_id", ("timestamp", "partition", "offset"))
    return picked.withColumnRenamed("timestamp", "arrived_at")


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id: its earliest-arriving copy, with the arrival time."""
    return _deduped(spark, data_dir).select(*KEY, *POST_COLUMNS, "arrived_at")


def deduped_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity report counting each post id once."""
    cols = ("post_id", "text", "created_at_ms", "repost_count", "word_count", "event_time")
    return R.activity(_deduped(spark, data_dir, cols), "repost_count", 0)


# Every post source, in the order in which a tie in arrival is decided.
ORIGINS = ("topic", "files", "archive")
# What tells the rows of one source apart, in order.
PLACE = ("first", "path", "then")


def merge_post_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, landed files and archive as one post table: each post id once, as it first arrived.

    The merged table is written to the run's folder and returned as stored.
    """
    none = F.lit(None).cast("string")

    def placed(rows: DataFrame, origin: str, arrived: str, first: str | None, path: str | None, then: str | None) -> DataFrame:
        place = [F.col(name) if name else other for name, other in ((first, F.lit(0)), (path, none), (then, F.lit(0)))]
        return rows.select(
            F.lit(origin).alias("origin"), F.col(arrived).alias("arrived_at"), *POST_COLUMNS,
            F.lit(ORIGINS.index(origin)).alias("source_order"),
            *(column.cast("string" if name == "path" else "long").alias(name) for name, column in zip(PLACE, place, strict=True)),
        )

    lines = spark.read.parquet(table_path(data_dir, LANDING_FILES))
    files = flatten_messages(lines, POST_COLUMNS, ("file_path", "line_no", "file_mtime"), text_column="value")
    archive = flatten_statuses(read_archive(spark, table_path(data_dir, ARCHIVE)), columns=POST_COLUMNS, keep=("archive_seq", "landed_at"))
    rows = (
        placed(posts(spark, data_dir, keep=(*KEY, "timestamp")), "topic", "timestamp", "partition", None, "offset")
        .union(placed(files, "files", "file_mtime", None, "file_path", "line_no"))
        .union(placed(archive, "archive", "landed_at", "archive_seq", None, None))
    )
    merged = earliest_per_key(rows, "post_id", ("arrived_at", "source_order", *PLACE)).drop("source_order", *PLACE)
    return materialize(merged, run_folder(spark, "merged-posts"))


# Authors ---------------------------------------------------------------------------------


def distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct authors and posts per 5-minute window."""
    return A.distinct_authors(posts(spark, data_dir, WINDOW_COLUMNS, ()))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct authors and exact posts per 5-minute window."""
    return A.approx_distinct_authors(posts(spark, data_dir, WINDOW_COLUMNS, ()))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: valid posts, reposts, first and last event time."""
    return A.author_activity(posts(spark, data_dir, WINDOW_COLUMNS, ()))


PROFILE_SOURCE_COLUMNS = ("user_id", "created_at_ms", *A.PROFILE_COLUMNS)


def latest_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table upserted from the profile copies in posts: newest post wins.

    The posts topic is streamed into a keyed table; each micro-batch adds the profiles it has,
    so the table can be fed continuously and restarted safely.
    """
    run = run_folder(spark, "user-profiles")
    stream = topic_posts_stream(
        spark, table_path(data_dir, POSTS_TOPIC), PROFILE_SOURCE_COLUMNS, (*KEY, "timestamp")
    )
    writer = merge_stream(A.profile_updates(stream), f"{run}/users", f"{run}/checkpoint", A.merge_profiles)
    run_available(spark, writer, "user-profiles")
    return A.profile_view(read_table(spark, f"{run}/users", A.merge_profiles))


def active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different authors were active in the hour, day and week up to each hour.

    The posts topic is streamed into a table of hourly author sketches. Each micro-batch adds the
    hours it has, and any period is then answered from the sketches, without reading a post again.
    """
    run = run_folder(spark, "active-authors")
    stream = topic_posts_stream(spark, table_path(data_dir, POSTS_TOPIC), ("text", "created_at_ms", "user_id", "event_time"))
    writer = merge_stream(stream, f"{run}/hours", f"{run}/checkpoint", A.merge_hours, A.hourly_authors)
    run_available(spark, writer, "active-authors")
    return A.active_authors(read_table(spark, f"{run}/hours", A.merge_hours))


# Windows: shares, ratios, quantiles ------------------------------------------------------


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's count and share of its window's valid posts."""
    return E.language_share(R.language_counts(posts(spark, data_dir, WINDOW_COLUMNS, ())))


def repost_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reposts, originals, unknown flags and the repost share per 5-minute window."""
    return E.repost_ratio(posts(spark, data_dir, WINDOW_COLUMNS, ()))


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of word counts per 5-minute window."""
    return E.word_count_quantiles(posts(spark, data_dir, WINDOW_COLUMNS, ()))


# Hashtags --------------------------------------------------------------------------------


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtag tokens of each 5-minute window, ranked."""
    counts = R.hashtag_counts(posts(spark, data_dir, ("text", "created_at_ms", "event_time"), ()))
    return H.top_tokens(counts, 10)


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated ten most frequent hashtag tokens of each 5-minute window."""
    return H.approx_top_tokens(posts(spark, data_dir, ("text", "created_at_ms", "event_time"), ()))


def hashtag_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hashtag tokens of each 5-minute window that most outrun their pace of the hour before."""
    return H.surging_tokens(posts(spark, data_dir, ("text", "created_at_ms", "event_time"), ()))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hashtag, the ten others whose authors overlap most with its own."""
    return H.related_tokens(posts(spark, data_dir, ("text", "created_at_ms", "user_id"), ()))


# Places and topics -----------------------------------------------------------------------


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known place that each free-text profile location names, if any."""
    run = run_folder(spark, "locations")
    rows = materialize(posts(spark, data_dir, ("post_id", "created_at_ms", "event_time", "location", "place_name"), ()), run)
    return PL.resolve_locations(filters.located_posts(rows), rows.select(F.col("place_name").alias("name")))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics that posts talk about, named by their typical words."""
    return TP.post_topics(_deduped(spark, data_dir, ("post_id", "text", "created_at_ms")))


# Mentions --------------------------------------------------------------------------------

MENTION_COLUMNS = ("user_id", "text", "created_at_ms", "event_time", "mentioned_user_ids")


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per 5-minute window and mentioned user."""
    return M.mention_counts(posts(spark, data_dir, MENTION_COLUMNS, ()))


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who mentions whom over all valid posts, weighted by mentions."""
    return M.mention_edges(posts(spark, data_dir, MENTION_COLUMNS, ()))


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of authors over the mention graph."""
    return M.pagerank(mention_edges(spark, data_dir))


def mention_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, its contacts in the mention graph and how many pairs of them are in contact."""
    return M.triangles(mention_edges(spark, data_dir))


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, runs of posts with at most 30 minutes of silence between two of them."""
    return A.author_sessions(posts(spark, data_dir, ("user_id", "text", "created_at_ms", "event_time", "is_repost"), ()))


# Threads and language ---------------------------------------------------------------------


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root post and depth of every deduplicated post's reply thread."""
    rows = _deduped(spark, data_dir, ("post_id", "text", "created_at_ms", "reply_to_post_id"))
    return TH.thread_roots(TH.reply_parents(rows))


def response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how quickly each account answers other accounts' posts."""
    columns = ("post_id", "text", "created_at_ms", "user_id", "reply_to_post_id")
    rows = materialize(_deduped(spark, data_dir, columns), run_folder(spark, "responses"))
    return RT.response_times(rows, TH.reply_parents(rows))


def _held_out(post_id: F.Column) -> F.Column:
    return F.substring(post_id, -1, 1).isin("0", "1")


def _language_model(spark: SparkSession, data_dir: str):
    """Deduplicated posts (stored once, as training and scoring both read them) and the
    language model learnt from their labelled rows outside the held-out ids."""
    rows = materialize(
        _deduped(spark, data_dir, ("post_id", "text", "created_at_ms", "lang")).select("post_id", "text", "lang"),
        f"{run_folder(spark, 'language')}/posts",
    )
    labelled = rows.where(F.col("lang").isin(*LANG.LANGUAGES) & F.col("text").isNotNull())
    return rows, labelled, LANG.train(labelled.where(~_held_out(F.col("post_id"))))


def language_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language predicted from text for held-out labelled posts (ids ending in 0 or 1).

    The model learns from the other labelled posts only; ``fill_languages`` applies the same
    model to posts whose language is missing or undetermined.
    """
    _, labelled, model = _language_model(spark, data_dir)
    held = labelled.where(_held_out(F.col("post_id")))
    return LANG.predict(model, held).select("post_id", "lang", "predicted_lang")


def fill_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated posts with missing or undetermined languages filled by the text model."""
    rows, _, model = _language_model(spark, data_dir)
    return LANG.fill_language(model, rows)


# Report updates --------------------------------------------------------------------------


def upsert_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge update-mode report records into a keyed report table; tombstones delete."""
    run = run_folder(spark, "report-table")
    records = read_landed_topic_stream(spark, table_path(data_dir, REPORT_UPDATES))
    writer = merge_stream(U.identified_records(records), f"{run}/records", f"{run}/checkpoint", U.merge_records)
    run_available(spark, writer, "report-table")
    return U.report_rows(read_table(spark, f"{run}/records", U.merge_records))


# Batch suites and sinks ------------------------------------------------------------------

SUITE_COLUMNS = (
    "post_id", "text", "created_at_ms", "word_count", "event_time", "repost_count",
    "favorite_count", "verified", "followers_count", "is_repost", "lang", "location",
)


def run_batch_suite(spark: SparkSession, post_table: DataFrame, job: str) -> DataFrame:
    """All eight reports over one parsed post table, each written to its own output.

    The post table is written once to the run folder and every report reads it from there,
    so parsing happens once and a lost executor never forces a re-parse of the input. The
    eight reports are submitted together, so their small final stages share the cluster
    instead of waiting for each other.
    """
    run = run_folder(spark, job)
    parsed = materialize(post_table, f"{run}/posts")
    reports = {name: R.tagged(name, R.report(name, parsed)) for name in R.BATCH_SUITE}
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        written = [
            pool.submit(report.write.parquet, f"{run}/reports/{name}")
            for name, report in reports.items()
        ]
        for future in written:
            future.result()
    return union_tagged([
        spark.read.schema(report.schema).parquet(f"{run}/reports/{name}")
        for name, report in reports.items()
    ])


def report_suite_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight window reports over the whole landed topic as one batch job."""
    return run_batch_suite(spark, posts(spark, data_dir, SUITE_COLUMNS, ()), "batch-suite")


def repair_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the published report table that is missing, wrong or left over, with its correction.

    The corrections are also written as Kafka records, to ``records`` in the run's folder.
    """
    run = run_folder(spark, "report-repair")
    found = materialize(
        RP.report_differences(upsert_report_updates(spark, data_dir), report_suite_batch(spark, data_dir)), f"{run}/differences"
    )
    RP.correction_records(found).write.parquet(f"{run}/records")
    return found


# DuckDB statement of ``archive_backfill``, for checking it.
ARCHIVE_BACKFILL_SQL = (Path(__file__).parent / "archive_backfill.sql").read_text()


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight window reports recomputed from the typed post archive."""
    rows = archived_posts(spark, data_dir, SUITE_COLUMNS).drop("archive_seq")
    return run_batch_suite(spark, rows, "archive-backfill")


def kafka_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location report encoded as Kafka key/value JSON records."""
    report = R.location_counts(posts(spark, data_dir, ("post_id", "event_time", "location"), ()))
    return sinks.kafka_records(report, ("location",))


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location report written to a CSV folder with a header and read back."""
    report = R.location_counts(posts(spark, data_dir, ("post_id", "event_time", "location"), ()))
    path = f"{run_folder(spark, 'location-csv')}/location"
    sinks.write_csv(report, path)
    return sinks.read_csv(spark, path, report.schema)
