"""Batch runs of the sliding-window reports over the landed posts topic or the archive.

With no watermark cut-off every window with a qualifying post appears. Each job parses only
the members its report reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from postflow.operators import reports as R
from postflow.plans.tables import posts

ACTIVITY_COLUMNS = ("post_id", "text", "created_at_ms", "word_count", "event_time")


def activity_by_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean word count per 5-minute window, posts reposted at least 0 times."""
    return R.activity(posts(spark, data_dir, (*ACTIVITY_COLUMNS, "repost_count"), ()), "repost_count", 0)


def viral_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean word count per 5-minute window, posts reposted at least 100 times."""
    return R.activity(posts(spark, data_dir, (*ACTIVITY_COLUMNS, "repost_count"), ()), "repost_count", 100)


def activity_by_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean word count per 5-minute window, posts favorited at least 50 times."""
    return R.activity(posts(spark, data_dir, (*ACTIVITY_COLUMNS, "favorite_count"), ()), "favorite_count", 50)


def activity_by_favorites_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The favorites report with its threshold of 50 applied to the repost count."""
    return R.activity(posts(spark, data_dir, (*ACTIVITY_COLUMNS, "repost_count"), ()), "repost_count", 50)


def overall_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean word count per 5-minute window over all valid posts."""
    return R.overall_activity(posts(spark, data_dir, ACTIVITY_COLUMNS, ()))


def influential_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per 5-minute window by verified authors or authors with at least 300 followers."""
    cols = ("post_id", "text", "created_at_ms", "event_time", "verified", "followers_count")
    return R.influential_activity(posts(spark, data_dir, cols, ()))


def repost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 5-minute window and repost flag (unknown flags a group of their own)."""
    cols = ("text", "created_at_ms", "event_time", "is_repost")
    return R.repost_split(posts(spark, data_dir, cols, ()))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 5-minute window and language code as sent."""
    cols = ("text", "created_at_ms", "event_time", "lang")
    return R.language_counts(posts(spark, data_dir, cols, ()))


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 10-minute window (every 5 minutes) and profile location."""
    cols = ("post_id", "event_time", "location")
    return R.location_counts(posts(spark, data_dir, cols, ()))


def place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 10-minute window (every 5 minutes) and tagged place country."""
    cols = ("post_id", "event_time", "place_country")
    return R.place_counts(posts(spark, data_dir, cols, ()))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag token occurrences per 5-minute window and token."""
    cols = ("text", "created_at_ms", "event_time")
    return R.hashtag_counts(posts(spark, data_dir, cols, ()))


def union_tagged(parts: list[DataFrame]) -> DataFrame:
    """Union of tagged reports, by column name."""
    return reduce(lambda a, b: a.unionByName(b), parts)
