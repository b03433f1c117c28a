"""Jobs that turn the landed posts topic into typed rows: decode, parse, flatten, filter.

Each job takes a session and the folder holding the landed tables and returns a DataFrame.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import schema as S
from postflow.functions.sql import register_sql_functions
from postflow.functions.text import hashtag_tokens as hashtag_token_array
from postflow.functions.time import epoch_seconds as to_seconds
from postflow.operators import filters
from postflow.operators.posts import (
    decode_value,
    has_payload,
    parse_payload,
)
from postflow.plans.tables import archived_posts, posts, topic

KEY = ("partition", "offset")


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text (invalid bytes replaced), identity kept."""
    return topic(spark, data_dir).select(*KEY, decode_value("value").alias("value_text"))


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each record carries a post payload object."""
    return has_payload(topic(spark, data_dir))


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed post table, one row per landed message, nothing filtered."""
    return posts(spark, data_dir)


# DuckDB statement of ``flatten_archive``, for checking it.
FLATTEN_ARCHIVE_SQL = (Path(__file__).parent / "flatten_archive.sql").read_text()


def flatten_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed post table of the archive, without JSON parsing."""
    return archived_posts(spark, data_dir)


def valid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with text and a creation time, every copy kept."""
    return filters.valid_posts(posts(spark, data_dir))


def located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post id, creation and event time and profile location of posts with id and location."""
    cols = ("post_id", "created_at_ms", "event_time", "location")
    return filters.located_posts(posts(spark, data_dir, cols)).select(*KEY, *cols)


def filter_engagement(
    spark: SparkSession, data_dir: str, n: int = filters.DEFAULT_VIRAL_REPOSTS
) -> DataFrame:
    """Valid posts reposted at least ``n`` times."""
    cols = ("post_id", "text", "created_at_ms", "repost_count")
    rows = filters.engaged_posts(filters.valid_posts(posts(spark, data_dir, cols)), n)
    return rows.select(*KEY, "post_id", "repost_count")


def filter_influential(
    spark: SparkSession, data_dir: str, n: int = filters.DEFAULT_INFLUENCE_FOLLOWERS
) -> DataFrame:
    """Valid posts by verified authors or authors with at least ``n`` followers."""
    cols = ("post_id", "text", "created_at_ms", "verified", "followers_count")
    rows = filters.influential_posts(filters.valid_posts(posts(spark, data_dir, cols)), n)
    return rows.select(*KEY, "post_id", "verified", "followers_count")


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time and event-time timestamp of every message."""
    return posts(spark, data_dir, ("created_at_ms", "event_time"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count of every message's text."""
    return posts(spark, data_dir, ("word_count",))


def _created_at_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's creation-time member as text: a string's content or a number's digits."""
    status = S.replace_type(S.prune(S.STATUS, [("CreatedAt",)]), ("CreatedAt",), S.S)
    payload = parse_payload(decode_value("value"), status)
    return topic(spark, data_dir).select(*KEY, payload.getField("CreatedAt").alias("created_at_text"))


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds of each message's creation-time text, null for non-integer text."""
    return _created_at_text(spark, data_dir).select(
        *KEY, to_seconds("created_at_text").alias("epoch_seconds")
    )


def sql_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch conversion evaluated through the registered SQL function."""
    register_sql_functions(spark)
    return _created_at_text(spark, data_dir).selectExpr(
        *KEY, "epoch_seconds(created_at_text) AS epoch_seconds"
    )


def sql_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count rule evaluated through the registered SQL function."""
    register_sql_functions(spark)
    return posts(spark, data_dir, ("text",)).selectExpr(*KEY, "word_count(text) AS word_count")


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag token of each valid post, with its 1-based position among tokens."""
    rows = filters.valid_posts(posts(spark, data_dir, ("text", "created_at_ms")))
    exploded = rows.select(*KEY, F.posexplode(hashtag_token_array("text")).alias("pos", "hashtag"))
    return exploded.select(*KEY, (F.col("pos") + 1).cast("int").alias("position"), "hashtag")

