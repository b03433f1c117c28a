"""Sliding event-time windows shared by every report.

A report is a watermarked ``groupBy(window, key)``: Spark expands each post into the windows
that contain it, pre-aggregates per task and shuffles only partial rows keyed by window, so a
hot account or hashtag costs one partial row per task rather than a skewed partition.
In a batch plan the watermark is a no-op, so batch and stream share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SlidingWindow:
    """Window length, slide and watermark delay, as Spark interval strings."""

    size: str = "5 minutes"
    slide: str = "1 minute"
    watermark: str = "5 minutes"


FIVE_BY_ONE = SlidingWindow()
TEN_BY_FIVE = SlidingWindow("10 minutes", "5 minutes", "10 minutes")


def watermarked(posts: DataFrame, window: SlidingWindow, time_column: str = "event_time") -> DataFrame:
    """Declare the event-time watermark; late rows of a stream are judged against it."""
    return posts.withWatermark(time_column, window.watermark)


def windowed(
    posts: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str | Column],
    metrics: Sequence[Column],
    time_column: str = "event_time",
    watermark: bool = True,
) -> DataFrame:
    """One row per non-empty window and key: ``window_start``, ``window_end``, keys, metrics.

    Windows are half-open and aligned to the epoch; rows with a null time fall in none.
    Set ``watermark=False`` when the caller declared it earlier in the plan.
    """
    source = watermarked(posts, window, time_column) if watermark else posts
    grouped = source.groupBy(
        F.window(time_column, window.size, window.slide).alias("window"), *keys
    ).agg(*metrics)
    rest = [c for c in grouped.columns if c != "window"]
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )
