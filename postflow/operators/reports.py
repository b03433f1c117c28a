"""The sliding-window post reports.

Each report takes the flat post table (batch or stream) and applies its own filter, then its
own watermark, then one windowed aggregate. Keeping the watermark after the filter means only
the posts a report counts move its watermark, as in a standalone streaming query per report.

Column rules shared by the reports:
- ``post_count`` of the activity reports counts non-null post ids, so it can be 0 while
  ``avg_words`` still averages every row;
- the grouped reports count rows, and a null group value is a group of its own;
- group values are compared exactly (no trimming or case folding).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import hashtag_tokens
from postflow.operators.filters import (
    DEFAULT_INFLUENCE_FOLLOWERS,
    at_least,
    influential_posts,
    located_posts,
    valid_posts,
)
from postflow.operators.windows import FIVE_BY_ONE, TEN_BY_FIVE, SlidingWindow, watermarked, windowed


def _activity_metrics() -> list[Column]:
    return [F.avg("word_count").alias("avg_words"), F.count("post_id").alias("post_count")]


def activity(
    posts: DataFrame, column: str = "repost_count", n: int = 0, window: SlidingWindow = FIVE_BY_ONE
) -> DataFrame:
    """Mean word count and post count per window over valid posts whose ``column`` >= ``n``.

    ``activity(posts)`` is the activity report, ``n=100`` the viral report,
    ``column="favorite_count", n=50`` the favorites report.
    """
    return windowed(at_least(valid_posts(posts), column, n), window, [], _activity_metrics())


def counted_activity(posts: DataFrame) -> DataFrame:
    """The activity report with ``row_count``, the posts behind each row, with or without an id."""
    metrics = [*_activity_metrics(), F.count(F.lit(1)).alias("row_count")]
    return windowed(at_least(valid_posts(posts), "repost_count", 0), FIVE_BY_ONE, [], metrics)


def corrections(streamed: DataFrame, recounted: DataFrame) -> DataFrame:
    """The windows of a recount that a streamed report lacks or didn't count in full.

    Both have the columns of ``counted_activity``; the stream counted a part of the recounted
    posts. Returns the recounted rows and ``streamed_post_count``, null for a missing window.
    """
    before = streamed.select(
        F.col("window_start").alias("streamed_start"), F.col("post_count").alias("streamed_post_count"),
        F.col("row_count").alias("streamed_rows"),
    )
    joined = recounted.join(before, F.col("window_start") == F.col("streamed_start"), "left")
    lost = F.col("streamed_rows").isNull() | (F.col("streamed_rows") != F.col("row_count"))
    return joined.where(lost).drop("streamed_start", "streamed_rows")


def overall_activity(posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE) -> DataFrame:
    """Mean word count and post count per window over all valid posts, with no threshold."""
    return windowed(valid_posts(posts), window, [], _activity_metrics())


def influential_activity(
    posts: DataFrame, n: int = DEFAULT_INFLUENCE_FOLLOWERS, window: SlidingWindow = FIVE_BY_ONE
) -> DataFrame:
    """Posts (not distinct authors) per window by verified authors or those with >= n followers."""
    rows = influential_posts(valid_posts(posts), n)
    return windowed(rows, window, [], [F.count("post_id").alias("post_count")])


def repost_split(posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE) -> DataFrame:
    """Rows per window and repost flag; an unknown flag is a third group."""
    return windowed(valid_posts(posts), window, ["is_repost"], [F.count(F.lit(1)).alias("post_count")])


def language_counts(posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE) -> DataFrame:
    """Rows per window and language code as sent."""
    return windowed(valid_posts(posts), window, ["lang"], [F.count(F.lit(1)).alias("post_count")])


def location_counts(posts: DataFrame, window: SlidingWindow = TEN_BY_FIVE) -> DataFrame:
    """Rows per 10-minute window (every 5 minutes) and free-text profile location."""
    return windowed(located_posts(posts), window, ["location"], [F.count(F.lit(1)).alias("post_count")])


def place_counts(posts: DataFrame, window: SlidingWindow = TEN_BY_FIVE) -> DataFrame:
    """Rows per 10-minute window (every 5 minutes) and tagged place country.

    The structured counterpart of the free-text location report: posts with an id and a
    place country, compared exactly.
    """
    rows = posts.where(F.col("post_id").isNotNull() & F.col("place_country").isNotNull())
    return windowed(rows, window, ["place_country"], [F.count(F.lit(1)).alias("post_count")])


def hashtag_occurrences(posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE) -> DataFrame:
    """One row per hashtag token occurrence of a valid post, with its event time.

    The watermark is declared before the tokens are exploded, so every valid post moves it,
    whether or not its text holds a token.
    """
    rows = watermarked(valid_posts(posts), window)
    return rows.select("event_time", F.explode(hashtag_tokens("text")).alias("hashtag"))


def hashtag_counts(posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE) -> DataFrame:
    """Occurrences per window and hashtag token; a token repeated in one text counts each time."""
    tokens = hashtag_occurrences(posts, window)
    return windowed(
        tokens, window, ["hashtag"], [F.count(F.lit(1)).alias("tag_count")], watermark=False
    )


@dataclass(frozen=True)
class SuiteSettings:
    """Thresholds and windows of the report suite; the defaults are the published ones."""

    min_reposts: int = 0
    viral_reposts: int = 100
    min_favorites: int = 50
    influence_followers: int = DEFAULT_INFLUENCE_FOLLOWERS
    window: SlidingWindow = FIVE_BY_ONE
    location_window: SlidingWindow = TEN_BY_FIVE


def suite_reports(
    settings: SuiteSettings = SuiteSettings(),
) -> dict[str, tuple[Callable[[DataFrame], DataFrame], str | None]]:
    """Output name -> (report over the post table, its group column) for given settings."""
    w = settings.window
    return {
        "average": (lambda p: activity(p, "repost_count", settings.min_reposts, w), None),
        "viral": (lambda p: activity(p, "repost_count", settings.viral_reposts, w), None),
        "favorite": (lambda p: activity(p, "favorite_count", settings.min_favorites, w), None),
        "influenced": (lambda p: influential_activity(p, settings.influence_followers, w), None),
        "retweet": (lambda p: repost_split(p, w), "is_repost"),
        "language": (lambda p: language_counts(p, w), "lang"),
        "location": (lambda p: location_counts(p, settings.location_window), "location"),
        "hashtag": (lambda p: hashtag_counts(p, w), "hashtag"),
    }


# The report suite with the published thresholds and windows.
REPORTS = suite_reports()

# Streaming state of each report: (state partitions, large). A report without a group, or with a few
# group values, holds some rows per open window whatever the input's size, because every task adds up
# its own posts first; more partitions would only add tasks and files to every micro-batch. Reports
# keyed by free text (locations, hashtags) grow with the data: they keep the session's partitions
# (None) and use a disk-backed state store. The first checkpoint fixes the partitions for good.
STATE: dict[str, tuple[int | None, bool]] = {
    "average": (1, False), "viral": (1, False), "favorite": (1, False),
    "influenced": (1, False), "retweet": (1, False), "language": (1, False),
    "location": (None, True), "hashtag": (None, True),
}

# The six reports that run as concurrent streams in the streaming suite.
STREAM_SUITE = ("average", "viral", "favorite", "influenced", "retweet", "language")
BATCH_SUITE = tuple(REPORTS)

TAGGED_COLUMNS = ("report", "window_start", "window_end", "group_value", "avg_words", "post_count")


def tagged(name: str, report: DataFrame) -> DataFrame:
    """A report in the common suite layout: report, window, group text, avg_words, post_count.

    Repost flags become 'true' / 'false'; reports without a group or a mean give nulls there;
    hashtag occurrence counts go in ``post_count``.
    """
    group = REPORTS[name][1]
    cols = report.columns
    if group is None:
        group_value = F.lit(None).cast("string")
    elif group == "is_repost":
        group_value = F.when(F.col(group), F.lit("true")).when(~F.col(group), F.lit("false"))
    else:
        group_value = F.col(group)
    avg = F.col("avg_words") if "avg_words" in cols else F.lit(None).cast("double")
    count = F.col("tag_count") if "tag_count" in cols else F.col("post_count")
    return report.select(
        F.lit(name).alias("report"),
        "window_start",
        "window_end",
        group_value.cast("string").alias("group_value"),
        avg.cast("double").alias("avg_words"),
        count.cast("long").alias("post_count"),
    )


def report(name: str, posts: DataFrame, settings: SuiteSettings | None = None) -> DataFrame:
    """The named suite report over the post table, with the default or given settings."""
    reports = REPORTS if settings is None else suite_reports(settings)
    return reports[name][0](posts)
