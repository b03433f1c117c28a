"""Most used hashtag tokens per window: exact top ten, and a bounded-memory estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import hashtag_tokens
from postflow.operators.filters import valid_posts
from postflow.operators.reports import hashtag_occurrences
from postflow.operators.windows import FIVE_BY_ONE, SlidingWindow, windowed
from postflow.workspace import checkpointed


def top_tokens(counts: DataFrame, k: int = 10, buckets: int = 64, by: str = "tag_count") -> DataFrame:
    """The ``k`` tokens of each window with the greatest ``by``, ranked 1..k without ties.

    Order: ``by`` descending, then token ascending in code-point order. Ranking runs in two
    steps so no single task holds all tokens of a window: first the top ``k`` within each of
    ``buckets`` hash slices of the tokens, then the top ``k`` of those candidates. The global
    top ``k`` are always among the slice winners, so the result is exact.
    """
    order = [F.col(by).desc(), F.col("hashtag").asc()]
    sliced = counts.withColumn("slice", F.pmod(F.xxhash64("hashtag"), F.lit(buckets)))
    local = Window.partitionBy("window_start", "window_end", "slice").orderBy(*order)
    candidates = sliced.withColumn("r", F.row_number().over(local)).where(F.col("r") <= k)
    final = Window.partitionBy("window_start", "window_end").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    measures = [name for name in counts.columns if name not in ("window_start", "window_end", "hashtag")]
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "hashtag", *measures)


# Minutes of a surge's window and of the time before it that sets a token's usual pace.
SURGE_MINUTES, PACE_MINUTES = 5, 60


def surging_tokens(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tokens of each 5-minute window that most outrun their pace of the hour before.

    ``rise`` is the count in the window, stretched to an hour, minus ``prior_count``, the count in
    the 60 minutes before it; only tokens that rise are ranked. Tokens are counted once per
    minute; both counts are then sums over a range of a token's minutes, so an occurrence is never
    copied into the windows that hold it, and a hot token has no more rows than there are minutes.
    """
    tokens = hashtag_occurrences(posts).where(F.col("event_time").isNotNull())
    minutes = tokens.groupBy("hashtag", F.floor(F.unix_seconds("event_time") / 60).alias("minute")).count()
    # A minute opens a window of its own and lies in those of the four minutes before.
    opened = minutes.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(SURGE_MINUTES - 1))))
    starts = opened.groupBy("hashtag", (F.col("minute") - F.col("before")).alias("minute")).agg(
        F.sum(F.when(F.col("before") == 0, F.col("count")).otherwise(0)).alias("count")
    )
    along = Window.partitionBy("hashtag").orderBy("minute")
    counted = starts.select(
        F.timestamp_seconds(F.col("minute") * 60).alias("window_start"),
        F.timestamp_seconds((F.col("minute") + SURGE_MINUTES) * 60).alias("window_end"),
        "hashtag",
        F.sum("count").over(along.rangeBetween(0, SURGE_MINUTES - 1)).alias("tag_count"),
        F.coalesce(F.sum("count").over(along.rangeBetween(-PACE_MINUTES, -1)), F.lit(0)).alias("prior_count"),
    )
    rise = F.lit(PACE_MINUTES // SURGE_MINUTES) * F.col("tag_count") - F.col("prior_count")
    return top_tokens(counted.withColumn("rise", rise).where("rise > 0"), k, by="rise")


def related_tokens(posts: DataFrame, k: int = 10, least_authors: int = 5) -> DataFrame:
    """For each hashtag token, the ``k`` others whose authors overlap most with its own.

    ``similarity`` is the share of the authors of either token that used both. Tokens of fewer than
    ``least_authors`` authors are left out before authors are matched, which drops most tokens.
    """
    used = valid_posts(posts).where(F.col("user_id").isNotNull()).select("user_id", F.explode(hashtag_tokens("text")).alias("hashtag")).distinct()
    used = checkpointed(used)
    sizes = checkpointed(used.groupBy("hashtag").agg(F.count(F.lit(1)).alias("authors")).where(F.col("authors") >= least_authors))
    kept = used.join(sizes, "hashtag")
    one = kept.select("user_id", "hashtag", "authors")
    other = kept.select("user_id", F.col("hashtag").alias("related_hashtag"), F.col("authors").alias("related_authors"))
    # Each pair is counted once and then seen from both sides.
    shared = one.join(other, "user_id").where("hashtag < related_hashtag").groupBy(
        "hashtag", "related_hashtag", "authors", "related_authors"
    ).agg(F.count(F.lit(1)).alias("shared_authors"))
    similarity = F.col("shared_authors") / (F.col("authors") + F.col("related_authors") - F.col("shared_authors"))
    pairs = checkpointed(shared.select("hashtag", "related_hashtag", "shared_authors", similarity.alias("similarity")))
    both = pairs.union(pairs.select("related_hashtag", "hashtag", "shared_authors", "similarity"))
    order = Window.partitionBy("hashtag").orderBy(F.desc("similarity"), "related_hashtag")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hashtag", "rank", "related_hashtag", "shared_authors", "similarity")


def approx_top_tokens(
    posts: DataFrame, k: int = 10, tracked: int = 10_000, window: SlidingWindow = FIVE_BY_ONE
) -> DataFrame:
    """Estimated ``k`` most frequent tokens per window from a frequent-items sketch.

    The sketch tracks at most ``tracked`` items per window, so memory is fixed however many
    distinct tokens appear; its count error is a small fraction of the window's occurrences.
    """
    tokens = hashtag_occurrences(posts, window)
    top = F.call_function("approx_top_k", F.col("hashtag"), F.lit(k), F.lit(tracked))
    sketched = windowed(tokens, window, [], [top.alias("top")], watermark=False)
    items = sketched.select("window_start", "window_end", F.explode("top").alias("item"))
    return items.select(
        "window_start", "window_end",
        F.col("item").getField("item").alias("hashtag"),
        F.col("item").getField("count").cast("long").alias("tag_estimate"),
    )
