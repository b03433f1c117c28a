"""Row filters of the post reports. Nulls follow SQL three-valued logic: a null test fails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_VIRAL_REPOSTS = 100
DEFAULT_INFLUENCE_FOLLOWERS = 300


def valid_posts(posts: DataFrame) -> DataFrame:
    """Posts every report counts: text and creation time present.

    Empty or blank texts, null post ids and creation times outside the timestamp range pass.
    """
    return posts.where(F.col("text").isNotNull() & F.col("created_at_ms").isNotNull())


def located_posts(posts: DataFrame) -> DataFrame:
    """Posts with an id and a profile location, for the location report.

    The text and creation-time test of ``valid_posts`` is deliberately not applied.
    """
    return posts.where(F.col("post_id").isNotNull() & F.col("location").isNotNull())


def at_least(posts: DataFrame, column: str, n: int) -> DataFrame:
    """Posts whose ``column`` is at least ``n``; a null count never passes, even for n = 0."""
    return posts.where(F.col(column) >= F.lit(n))


def engaged_posts(posts: DataFrame, n: int = DEFAULT_VIRAL_REPOSTS) -> DataFrame:
    """Posts reposted at least ``n`` times."""
    return at_least(posts, "repost_count", n)


def influential_posts(posts: DataFrame, n: int = DEFAULT_INFLUENCE_FOLLOWERS) -> DataFrame:
    """Posts whose author is verified or has at least ``n`` followers.

    ``true OR null`` passes, ``false OR null`` and ``null OR null`` do not.
    """
    return posts.where(F.col("verified") | (F.col("followers_count") >= F.lit(n)))
