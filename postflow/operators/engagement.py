"""Per-window shares and distributions over valid posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.filters import valid_posts
from postflow.operators.windows import FIVE_BY_ONE, SlidingWindow, windowed


def repost_ratio(posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE) -> DataFrame:
    """Reposts, originals and unknown flags per window, and reposts' share of known flags."""
    counted = windowed(
        valid_posts(posts), window, [],
        [
            F.count(F.when(F.col("is_repost"), True)).alias("reposts"),
            F.count(F.when(~F.col("is_repost"), True)).alias("originals"),
            F.count(F.when(F.col("is_repost").isNull(), True)).alias("unknown"),
        ],
    )
    known = F.col("reposts") + F.col("originals")
    return counted.withColumn("repost_share", F.col("reposts") / F.when(known > 0, known))


def language_share(language_counts: DataFrame) -> DataFrame:
    """Each language's count and share of its window's valid posts.

    The window total is a window function over one report window's language groups, a small
    set (language codes), so the per-window partition stays small.
    """
    per_window = Window.partitionBy("window_start", "window_end")
    return language_counts.withColumn(
        "share", F.col("post_count") / F.sum("post_count").over(per_window)
    )


def word_count_quantiles(
    posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of word counts per window, with the row count.

    ``percentile_approx`` keeps a bounded summary per window; its rank error is at most
    1/``accuracy`` of the window's rows.
    """
    quantiles = F.percentile_approx("word_count", [0.5, 0.9], accuracy)
    counted = windowed(
        valid_posts(posts), window, [],
        [F.count(F.lit(1)).alias("posts"), quantiles.alias("q")],
    )
    return counted.select(
        "window_start", "window_end", "posts",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )
