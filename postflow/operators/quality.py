"""Input quality of the posts topic: why messages yield no countable post, and how late posts are.

Outcomes and lateness buckets are counted with conditional aggregates in one pass and then
unpivoted, so every outcome appears (with 0 when absent) without any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Reasons a message is set aside, in the order they are tested; the first that applies wins.
REJECT_REASONS = ("null_value", "empty_value", "no_payload", "no_text", "no_created_at")
OUTCOMES = (*REJECT_REASONS, "valid_no_time", "valid")


def reject_reason(value: Column, has_payload: Column, text: Column, created_at_ms: Column) -> Column:
    """The first reason a message yields no countable post, or null for a valid post."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty_value"))
        .when(~F.coalesce(has_payload, F.lit(False)), F.lit("no_payload"))
        .when(text.isNull(), F.lit("no_text"))
        .when(created_at_ms.isNull(), F.lit("no_created_at"))
    )


def outcome(reason: Column, event_time: Column) -> Column:
    """Parse outcome of a message: its reject reason, or valid with or without an event time."""
    return F.coalesce(
        reason, F.when(event_time.isNull(), F.lit("valid_no_time")).otherwise(F.lit("valid"))
    )


def _unpivot_counts(rows: DataFrame, column: str, labels: tuple[str, ...], name: str) -> DataFrame:
    counts = rows.agg(
        *[F.count(F.when(F.col(column) == label, True)).alias(f"c{i}") for i, label in enumerate(labels)]
    )
    pairs = ", ".join(f"'{label}', c{i}" for i, label in enumerate(labels))
    return counts.selectExpr(f"stack({len(labels)}, {pairs}) AS ({name}, n)")


def outcome_counts(messages: DataFrame) -> DataFrame:
    """Messages per outcome, all seven outcomes always present."""
    counted = _unpivot_counts(messages, "outcome", OUTCOMES, "outcome")
    return counted.select("outcome", F.col("n").cast("long").alias("messages"))


# Lateness buckets: label and lower bound in milliseconds, lower bounds inclusive.
LATENESS_BUCKETS = (
    ("ahead", None),
    ("0-1s", 0),
    ("1-10s", 1_000),
    ("10s-1m", 10_000),
    ("1-5m", 60_000),
    ("5-10m", 300_000),
    ("10m-1h", 600_000),
    ("1h-1d", 3_600_000),
    ("1d+", 86_400_000),
)


def lateness_bucket(lag_ms: Column) -> Column:
    """Bucket label of an arrival lag in milliseconds (negative lags are 'ahead')."""
    expr = F.when(lag_ms < 0, F.lit("ahead"))
    for label, lower in reversed(LATENESS_BUCKETS[1:]):
        expr = expr.when(lag_ms >= lower, F.lit(label))
    return expr


def lateness_profile(posts: DataFrame) -> DataFrame:
    """Posts per lateness bucket and their share, all nine buckets always present.

    ``posts`` needs the broker arrival ``timestamp`` and ``created_at_ms``; lag is the arrival
    time in whole milliseconds minus the creation time.
    """
    lag = F.unix_millis(F.col("timestamp")) - F.col("created_at_ms")
    labels = tuple(label for label, _ in LATENESS_BUCKETS)
    counted = _unpivot_counts(posts.select(lateness_bucket(lag).alias("bucket")), "bucket", labels, "bucket")
    total = F.sum("n").over(Window.partitionBy())  # nine rows, one per bucket
    return counted.select(
        "bucket",
        F.col("n").cast("long").alias("posts"),
        (F.col("n") / F.when(total > 0, total)).alias("share"),
    )
