"""Reply threads: the root and depth of every post, by pointer jumping over reply links.

Each round joins every unresolved post with the post its pointer names and jumps the pointer
to that post's pointer, doubling the distance covered, so a thread of depth d resolves in
about log2(d) rounds of distributed joins. Each round's state is checkpointed to the
session's reliable checkpoint folder, which cuts plan and lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postflow.workspace import checkpointed


def reply_parents(posts: DataFrame) -> DataFrame:
    """(post_id, parent_id): the replied post when its id is positive and another present post.

    Only replies take part in the join; the other posts, most of a topic, are no one's to match.
    """
    stored = checkpointed(posts.select("post_id", "reply_to_post_id"))
    is_reply = F.coalesce(F.col("reply_to_post_id") > 0, F.lit(False))
    replies = stored.where(is_reply).select("post_id", F.col("reply_to_post_id").cast("string").alias("reply_id"))
    present = stored.select(F.col("post_id").alias("parent_id"))
    joined = replies.join(present, replies["reply_id"] == present["parent_id"], "left")
    parent = F.when(F.col("parent_id") != F.col("post_id"), F.col("parent_id"))
    others = stored.where(~is_reply).select("post_id", F.lit(None).cast("string").alias("parent_id"))
    return joined.select("post_id", parent.alias("parent_id")).union(others)


def _checkpoint_counting_open(state: DataFrame, round_no: int) -> tuple[DataFrame, int]:
    """Checkpoint a round's state and count its unresolved posts in the same job."""
    observed = Observation(f"thread-round-{round_no}")
    stored = checkpointed(state.observe(
        observed, F.count(F.when(F.col("root_post_id").isNull(), True)).alias("open")
    ))
    return stored, observed.get["open"]


def thread_roots(parents: DataFrame) -> DataFrame:
    """(post_id, root_post_id, depth) for every post of a parent table.

    Each round doubles the distance that a pointer covers, so a chain that ends does so within
    as many rounds as the number of posts has binary digits. What is open after that leads into
    a cycle of replies, which has no root: those posts get a null root and a null depth.
    """
    state = parents.select(
        "post_id",
        F.col("parent_id").alias("pointer"),
        F.when(F.col("parent_id").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("depth"),
        F.when(F.col("parent_id").isNull(), F.col("post_id")).alias("root_post_id"),
    )
    state, open_count = _checkpoint_counting_open(state, 0)
    for round_no in range(1, state.count().bit_length() + 2):
        if open_count == 0:
            break
        target = state.select(
            F.col("post_id").alias("t_id"), F.col("pointer").alias("t_pointer"),
            F.col("depth").alias("t_depth"), F.col("root_post_id").alias("t_root"),
        )
        open_rows = state.where(F.col("root_post_id").isNull())
        done = state.where(F.col("root_post_id").isNotNull())
        stepped = open_rows.join(target, open_rows["pointer"] == target["t_id"], "left").select(
            "post_id",
            F.when(F.col("t_root").isNull(), F.col("t_pointer")).alias("pointer"),
            (F.col("depth") + F.coalesce(F.col("t_depth"), F.lit(0))).alias("depth"),
            F.col("t_root").alias("root_post_id"),
        )
        state, open_count = _checkpoint_counting_open(done.unionByName(stepped), round_no)
    depth = F.when(F.col("root_post_id").isNotNull(), F.col("depth")).cast("int")
    return state.select("post_id", "root_post_id", depth.alias("depth"))
