"""Author analytics: distinct authors per window, per-author activity, current profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.filters import valid_posts
from postflow.operators.windows import FIVE_BY_ONE, SlidingWindow, windowed


def distinct_authors(posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE) -> DataFrame:
    """Exact distinct non-null author ids and row count per window of valid posts."""
    return windowed(
        valid_posts(posts), window, [],
        [F.count_distinct("user_id").alias("authors"), F.count(F.lit(1)).alias("posts")],
    )


def approx_distinct_authors(
    posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE, relative_sd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per window, with the exact row count.

    The sketch has a fixed size per window, so memory stays flat however many authors post.
    """
    return windowed(
        valid_posts(posts), window, [],
        [
            F.approx_count_distinct("user_id", relative_sd).cast("long").alias("authors_estimate"),
            F.count(F.lit(1)).alias("posts"),
        ],
    )


def author_activity(posts: DataFrame) -> DataFrame:
    """Per author: valid posts, reposts, and first and last event time."""
    rows = valid_posts(posts).where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("is_repost"), True)).alias("reposts"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


PROFILE_COLUMNS = (
    "screen_name", "location", "followers_count", "friends_count", "statuses_count", "verified",
)
PROFILE_ORDER = ("last_created_at_ms", "timestamp", "partition", "offset")


def profile_updates(posts: DataFrame) -> DataFrame:
    """Profile rows of posts with an author and a creation time, in profile-table layout.

    Each row carries its ordering position (creation time, then arrival, partition, offset)
    and a post count of 1, so it merges like a one-post profile.
    """
    rows = posts.where(F.col("user_id").isNotNull() & F.col("created_at_ms").isNotNull())
    return rows.select(
        "user_id", *PROFILE_COLUMNS,
        F.col("created_at_ms").alias("last_created_at_ms"),
        "timestamp", "partition", "offset",
        F.lit(1).cast("long").alias("posts"),
    )


def merge_profiles(rows: DataFrame) -> DataFrame:
    """One profile per author: the newest position wins and post counts add up.

    An older row never replaces a newer one, whatever order batches arrive in. Rows and result
    are in ``profile_updates`` layout, so the result can be merged again.
    """
    value_cols = [*PROFILE_COLUMNS, *PROFILE_ORDER]
    merged = rows.groupBy("user_id").agg(
        F.max_by(F.struct(*value_cols), F.struct(*PROFILE_ORDER)).alias("row"),
        F.sum("posts").alias("posts"),
    )
    return merged.select(
        "user_id", *[F.col("row").getField(c).alias(c) for c in value_cols], "posts"
    )


def profile_view(profiles: DataFrame) -> DataFrame:
    """The user table as published: profile columns, last creation time and post count."""
    return profiles.select("user_id", *PROFILE_COLUMNS, "last_created_at_ms", "posts")


def author_sessions(posts: DataFrame, silence: str = "30 minutes") -> DataFrame:
    """Per author, runs of valid posts that no longer ``silence`` interrupts; one just as long continues the run."""
    rows = valid_posts(posts).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("user_id", F.session_window("event_time", silence)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("is_repost"), 1)).alias("reposts"),
    ).drop("session_window")


# Precision of the stored author sketches: 2^14 registers, about 0.8 % standard error.
SKETCH_BITS = 14
HOUR, DAY, WEEK = 1, 24, 168


def hourly_authors(posts: DataFrame) -> DataFrame:
    """Per hour since the epoch, a sketch of the authors of valid posts, and the posts' number.

    A sketch has at most 16 KB, however many authors it stands for.
    """
    rows = valid_posts(posts).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(F.floor(F.unix_seconds("event_time") / 3600).alias("hour")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("authors"), F.count(F.lit(1)).alias("posts")
    )


def merge_hours(rows: DataFrame) -> DataFrame:
    """Rows of ``hourly_authors`` merged to one per hour."""
    return rows.groupBy("hour").agg(F.hll_union_agg("authors").alias("authors"), F.sum("posts").alias("posts"))


def active_authors(hours: DataFrame) -> DataFrame:
    """Estimated authors of the hour, day and week that end with each stored hour.

    Only the hourly sketches are read. They are few and small, so one task can slide over them.
    """
    along = Window.orderBy("hour")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg("authors").over(along.rangeBetween(1 - length, 0))).alias(name)
        for name, length in (("authors_hour", HOUR), ("authors_day", DAY), ("authors_week", WEEK))
    ]
    return hours.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), *estimates, "posts")
