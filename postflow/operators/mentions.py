"""The mention graph: mentions per window, who-mentions-whom edges, and PageRank over them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postflow.operators.filters import valid_posts
from postflow.operators.windows import FIVE_BY_ONE, SlidingWindow, watermarked, windowed
from postflow.workspace import checkpointed, materialize, run_folder


def mention_counts(posts: DataFrame, window: SlidingWindow = FIVE_BY_ONE) -> DataFrame:
    """Mentions per window and mentioned user id; repeated mentions in one post each count."""
    rows = watermarked(valid_posts(posts), window)
    mentioned = rows.select("event_time", F.explode("mentioned_user_ids").alias("mentioned_user_id"))
    mentioned = mentioned.where(F.col("mentioned_user_id").isNotNull())
    return windowed(
        mentioned, window, ["mentioned_user_id"], [F.count(F.lit(1)).alias("mentions")], watermark=False
    )


def mention_edges(posts: DataFrame) -> DataFrame:
    """Weighted edges author -> mentioned user over all valid posts; self-mentions kept."""
    rows = valid_posts(posts).where(F.col("user_id").isNotNull())
    edges = rows.select(
        F.col("user_id").alias("src_user_id"),
        F.explode("mentioned_user_ids").alias("dst_user_id"),
    ).where(F.col("dst_user_id").isNotNull())
    return edges.groupBy("src_user_id", "dst_user_id").agg(F.count(F.lit(1)).alias("mentions"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 300,
) -> DataFrame:
    """PageRank of the mention graph (self-mentions dropped), ranks summing to 1.

    Power iteration over DataFrames: each step joins the ranks to the normalised edges and
    sums contributions per target; the rank of authors who mention nobody is spread evenly.
    Iteration stops when the L1 change falls below ``tolerance``; if ``max_iterations`` do not
    get there, that is an error. The edges are stored once, and every pass starts from them. Every step's ranks are
    checkpointed to the session's reliable checkpoint folder: the plan of the next step
    starts from stored ranks, so plans and lineage stay one step long and a lost executor
    recomputes at most one step. The step's L1 change and the rank held by
    authors who mention nobody are observed while the ranks are written, in the same job.

    The normalised edges are hash-partitioned by (source, slice) once and kept persisted
    with that partitioning (their lineage is one aggregation of the edge list), so a step
    moves only node-sized data: the ranks to the edges' partitions and the per-target sums
    back. A source's edges are spread over slices by a hash of the target, as many as the
    partitions that its share of all edges would fill, and its rank is sent to each slice. For
    nearly all sources that is one; all sources together have at most two per partition more.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = run_folder(spark, "pagerank")
    graph = materialize(edges.where(F.col("src_user_id") != F.col("dst_user_id")), f"{run}/edges")
    degree = graph.groupBy("src_user_id").agg(
        F.sum("mentions").alias("out_weight"), F.count(F.lit(1)).alias("out_edges")
    )
    degree = materialize(degree, f"{run}/degree")
    total_edges = degree.agg(F.sum("out_edges")).first()[0] or 0
    fan = F.ceil(F.col("out_edges") * parts / max(total_edges, 1))
    shares = graph.join(degree, "src_user_id").select(
        "src_user_id", "dst_user_id", (F.col("mentions") / F.col("out_weight")).alias("share"),
        F.pmod(F.xxhash64("dst_user_id"), fan).alias("slice"),
    ).repartition(parts, "src_user_id", "slice").persist(StorageLevel.MEMORY_AND_DISK)
    ids = graph.select(F.col("src_user_id").alias("user_id")).union(
        graph.select(F.col("dst_user_id").alias("user_id"))
    ).distinct()
    nodes = ids.join(degree.withColumnRenamed("src_user_id", "user_id"), "user_id", "left").select(
        "user_id",
        F.col("out_weight").isNull().alias("dangling"),
        F.coalesce(fan, F.lit(1)).cast("int").alias("fan"),
    )
    nodes = materialize(nodes, f"{run}/nodes")
    n = nodes.count()
    if n == 0:
        shares.unpersist()
        return nodes.select("user_id", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for step in range(max_iterations):
        fanned = ranks.select(
            F.col("user_id").alias("src_user_id"), "rank",
            F.explode(F.sequence(F.lit(0).cast("long"), (F.col("fan") - 1).cast("long"))).alias("slice"),
        )
        contributions = shares.join(fanned, ["src_user_id", "slice"]).groupBy("dst_user_id").agg(
            F.sum(F.col("rank") * F.col("share")).alias("inflow")
        )
        updated = ranks.join(
            contributions, ranks["user_id"] == contributions["dst_user_id"], "left"
        ).select(
            "user_id", "dangling", "fan",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
            F.col("rank").alias("previous_rank"),
        )
        stats = Observation(f"pagerank-step-{step}")
        updated = checkpointed(updated.observe(
            stats,
            F.sum(F.abs(F.col("rank") - F.col("previous_rank"))).alias("change"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ))
        change, dangling_mass = stats.get["change"], stats.get["dangling"]
        ranks = updated.select("user_id", "dangling", "fan", "rank")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iterations} steps")
    shares.unpersist()
    return ranks.select("user_id", "rank")


def triangles(edges: DataFrame) -> DataFrame:
    """Per account with a contact, how many contacts it has and how many pairs of them are in contact.

    Accounts are in contact if either mentions the other. Each link is directed from the account
    with fewer contacts to the one with more, so even a hub has few links of its own: with m links no
    account has over sqrt(2m). Pairs of links that leave one account are closed by a third.
    Returns ``user_id``, ``links``, ``triangles`` and ``closeness``, the share of closed pairs.
    """
    src, dst = F.col("src_user_id"), F.col("dst_user_id")
    links = checkpointed(edges.where(src != dst).select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())
    degrees = checkpointed(
        links.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("links"))
    )
    end = {name: degrees.select(F.col("user_id").alias(name), F.struct("links", "user_id").alias(f"{name}_rank")) for name in "ab"}
    ranked = links.join(end["a"], "a").join(end["b"], "b")
    low, high = F.least("a_rank", "b_rank"), F.greatest("a_rank", "b_rank")
    directed = checkpointed(ranked.select(low["user_id"].alias("low"), high.alias("high")))
    first, second = directed.toDF("low", "near"), directed.toDF("low", "far")
    closing = directed.select(F.col("low").alias("closed_from"), F.col("high")["user_id"].alias("closed_to"))
    pairs = first.join(second, "low").where("near < far").select("low", F.col("near.user_id").alias("near"), F.col("far.user_id").alias("far"))
    found = pairs.join(closing, (F.col("near") == F.col("closed_from")) & (F.col("far") == F.col("closed_to")))
    corners = found.select(F.explode(F.array("low", "near", "far")).alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    counted = degrees.join(corners, "user_id", "left").withColumn("triangles", F.coalesce("triangles", F.lit(0)))
    possible = F.col("links") * (F.col("links") - 1) / 2
    return counted.withColumn("closeness", F.when(F.col("links") > 1, F.col("triangles") / possible))
