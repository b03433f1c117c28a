"""How quickly accounts answer: exact medians per key, however many values a key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.workspace import checkpointed

# Bits of a 64-bit value that one step of the selection decides.
DIGIT_BITS = 16


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``count`` and ``median`` of each key's whole-number values, none of them null.

    The median is the middle value, or the mean of the two middle ones. They are found by radix
    selection: each step counts a key's values by their next 16 bits, which tasks do before any
    shuffle, and keeps to the values that share the bits of the middle one. No task ever holds more
    than 65,536 rows of a key, so a key may have most of all values.
    """
    counts = checkpointed(rows.groupBy(F.col(key).alias("key"), F.col(value).cast("long").alias("value")).count())
    totals = checkpointed(counts.groupBy("key").agg(F.sum("count").alias("total")))
    middle = F.array(F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2))
    # What is still sought: the value at this place among those that start with these bits.
    sought = totals.select("key", F.posexplode(middle).alias("half", "place"), F.lit(0).cast("long").alias("bits"))
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        joined = counts.join(sought, "key")
        if shift + DIGIT_BITS < 64:
            joined = joined.where(F.shiftright("value", shift + DIGIT_BITS) == F.col("bits"))
        digits = joined.groupBy("key", "half", "place", F.shiftright("value", shift).alias("bits")).agg(F.sum("count").alias("count"))
        upto = F.sum("count").over(Window.partitionBy("key", "half").orderBy("bits"))
        found = digits.withColumn("upto", upto).where("place < upto AND place >= upto - count")
        sought = checkpointed(found.select("key", "half", (F.col("place") - F.col("upto") + F.col("count")).alias("place"), "bits"))
    medians = sought.groupBy("key").agg(F.avg("bits").alias("median"))
    return totals.join(medians, "key").select(F.col("key").alias(key), F.col("total").alias("count"), "median")


def response_times(posts: DataFrame, parents: DataFrame) -> DataFrame:
    """Per account, its answers to other accounts' posts and their median delay in milliseconds.

    ``posts`` has one row per ``post_id`` with ``user_id`` and ``created_at_ms``, ``parents`` the
    post that each one replies to. Delays are kept as they are, even if negative.
    """
    sent = posts.select("post_id", "user_id", "created_at_ms")
    asked = posts.select(
        F.col("post_id").alias("parent_id"), F.col("user_id").alias("asker"), F.col("created_at_ms").alias("asked_at_ms")
    )
    answers = parents.where("parent_id IS NOT NULL").join(sent, "post_id").join(asked, "parent_id").where("user_id <> asker")
    delays = answers.select("user_id", (F.col("created_at_ms") - F.col("asked_at_ms")).alias("delay"))
    found = exact_medians(delays, "user_id", "delay")
    return found.select("user_id", F.col("count").alias("answers"), F.col("median").alias("median_delay_ms"))
