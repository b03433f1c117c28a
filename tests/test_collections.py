"""Merged sources, author sketches, triangles and report repairs against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import random
from itertools import combinations

import model
from landed import read_rows

from postflow.operators import mentions as M
from postflow.plans import insights as I


def test_merge_post_sources(spark, small_dir):
    arrivals = collections.defaultdict(list)
    for post in model.posts_of_messages(read_rows(small_dir, "post_messages")):
        arrivals[post["post_id"]].append((post["timestamp"].replace(tzinfo=None), 0, post["partition"], post["offset"], "topic", post["text"]))
    for row in read_rows(small_dir, "post_files"):
        post = model.flatten(model.payload_of(row["value"]))
        arrivals[post["post_id"]].append((row["file_mtime"].replace(tzinfo=None), 1, row["file_path"].encode(), row["line_no"], "files", post["text"]))
    for row in read_rows(small_dir, "status_archive"):
        payload = row["payload"] or {}
        arrivals[payload.get("Id") and str(payload["Id"])].append((row["landed_at"].replace(tzinfo=None), 2, row["archive_seq"], 0, "archive", payload.get("Text")))
    arrivals.pop(None)
    first = {post_id: min(rows, key=lambda row: row[:4]) for post_id, rows in arrivals.items()}
    found = {row.post_id: (row.arrived_at, row.origin, row.text) for row in I.merge_post_sources(spark, small_dir).collect()}
    assert len({row[4] for row in first.values()}) == 3
    assert found == {post_id: (row[0], row[4], row[5]) for post_id, row in first.items()}


def test_active_authors(spark, mid_dir):
    authors, posts = collections.defaultdict(set), collections.Counter()
    for post in model.valid(model.posts_of_messages(read_rows(mid_dir, "post_messages"))):
        if post["user_id"] is not None and post["event_time"] is not None:
            hour = post["event_time"].replace(minute=0, second=0)
            authors[hour].add(post["user_id"])
            posts[hour] += 1
    found = {row.hour_start: row for row in I.active_authors(spark, mid_dir).collect()}
    assert {hour: row.posts for hour, row in found.items()} == posts
    for hour, row in found.items():
        for estimate, hours in ((row.authors_hour, 1), (row.authors_day, 24), (row.authors_week, 168)):
            exact = len(set().union(*(who for at, who in authors.items() if hour - dt.timedelta(hours=hours) < at <= hour)))
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_triangles(spark):
    dice = random.Random(6)
    # One hub knows everybody; the others know few.
    pairs = [("hub", f"u{i}") for i in range(60)] + [(f"u{dice.randint(0, 59)}", f"u{dice.randint(0, 59)}") for _ in range(150)]
    pairs += [("u1", "u1"), ("u2", "hub"), ("lone", "pair"), ("self", "self")]
    edges = spark.createDataFrame([(*pair, 1) for pair in pairs], "src_user_id string, dst_user_id string, mentions long")
    known = collections.defaultdict(set)
    for a, b in pairs:
        if a != b:
            known[a].add(b)
            known[b].add(a)
    expected = {}
    for who, others in known.items():
        closed = sum(b in known[a] for a, b in combinations(others, 2))
        n = len(others)
        expected[who] = (n, closed, None if n == 1 else closed / (n * (n - 1) / 2))
    found = {row.user_id: (row.links, row.triangles, row.closeness) for row in M.triangles(edges).collect()}
    assert found == expected
    assert M.triangles(edges.where("false")).count() == 0
