"""Deletions from a stored post table."""

from __future__ import annotations

import json

from postflow.streaming.deletions import delete_posts, deletion_notices, read_posts


def notices(spark, *ids):
    """Messages made up for the test: notices, and others that delete nothing."""
    texts = [json.dumps({"delete": {"StatusId": post_id}}) for post_id in ids] + ['{"payload":{"Id":"1"}}', "{", '{"delete":{}}']
    return deletion_notices(spark.createDataFrame([(text.encode(),) for text in texts] + [(None,)], "value binary"))


def test_deletions_touch_only_files_with_the_post(spark, tmp_path):
    table = str(tmp_path / "all posts")
    for n in range(4):
        rows = [(f"{n}-{i}", n) for i in range(3)] + [(None, n), ("shared" if n < 2 else "other", n), ("shared" if n < 2 else "other", n)]
        spark.createDataFrame(rows, "post_id string, n int").coalesce(1).write.mode("append").parquet(table)
    schema = spark.read.parquet(table).schema
    every = sorted(map(repr, spark.read.parquet(table).collect()))
    read = lambda: sorted(map(repr, read_posts(spark, table, schema).collect()))
    assert read() == every

    before = read_posts(spark, table, schema)
    replaced = delete_posts(spark, table, schema, notices(spark, "shared", "3-1", "unknown"))
    assert len(replaced) == 3
    left = [row for row in every if "'shared'" not in row and "'3-1'" not in row]
    assert read() == left and len(left) == len(every) - 5
    assert sorted(map(repr, before.collect())) == every

    files = set(read_posts(spark, table, schema).inputFiles())
    assert delete_posts(spark, table, schema, notices(spark, "shared", "3-1")) == []
    assert set(read_posts(spark, table, schema).inputFiles()) == files

    spark.createDataFrame([("late", 9), ("3-0", 9)], "post_id string, n int").coalesce(1).write.mode("append").parquet(table)
    assert len(read()) == len(left) + 2
    assert len(delete_posts(spark, table, schema, notices(spark, "3-0"))) == 2
    assert read() == sorted([row for row in left if "'3-0'" not in row] + ["Row(post_id='late', n=9)"])
