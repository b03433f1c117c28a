"""Exact medians, answers and surges against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import random
import statistics

import model
from landed import read_rows

from postflow.operators.responses import exact_medians
from postflow.plans import insights as I


def test_exact_medians(spark):
    dice = random.Random(3)
    values = collections.defaultdict(list)
    for _ in range(3000):
        # One key has most of the values; some are negative, far apart or repeated.
        key = "hot" if dice.random() < 0.7 else f"k{dice.randint(0, 40)}"
        values[key].append(dice.choice([dice.randint(-50, 50), dice.randint(-(10**12), 10**12), 70_000]))
    values["pair"] = [-1, 2]
    values["one"] = [-(2**62)]
    rows = spark.createDataFrame([(key, value) for key in values for value in values[key]], "who string, ms long")
    found = {row.who: (row["count"], row.median) for row in exact_medians(rows, "who", "ms").collect()}
    assert found == {key: (len(all_), float(statistics.median(all_))) for key, all_ in values.items()}
    assert exact_medians(rows.where("who = ''"), "who", "ms").count() == 0


def _first_copies(folder):
    posts = model.valid(model.posts_of_messages(read_rows(folder, "post_messages")))
    first = {}
    for post in sorted(posts, key=lambda p: (p["timestamp"], p["partition"], p["offset"])):
        if post["post_id"] is not None:
            first.setdefault(post["post_id"], post)
    return first


def test_response_times(spark, mid_dir):
    first = _first_copies(mid_dir)
    delays = collections.defaultdict(list)
    for post in first.values():
        reply = model.as_int(model.member(post["payload"], "InReplyToStatusId"), model.INT64)
        parent = first.get(str(reply)) if reply and reply > 0 else None
        if parent and None not in (post["user_id"], parent["user_id"]) and post["user_id"] != parent["user_id"]:
            delays[post["user_id"]].append(post["created_at_ms"] - parent["created_at_ms"])
    found = {row.user_id: (row.answers, row.median_delay_ms) for row in I.response_times(spark, mid_dir).collect()}
    assert delays and found == {user: (len(all_), float(statistics.median(all_))) for user, all_ in delays.items()}


def test_hashtag_surges(spark, mid_dir):
    minutes = collections.defaultdict(collections.Counter)
    for post in model.valid(model.posts_of_messages(read_rows(mid_dir, "post_messages"))):
        if post["event_time"] is not None:
            minute = post["event_time"].replace(second=0)
            minutes[minute].update(model.hashtag_tokens(post["text"]))
    expected = []
    for start in {minute - dt.timedelta(minutes=n) for minute in minutes for n in range(5)}:
        span = lambda a, b: sum((minutes.get(start + dt.timedelta(minutes=n), collections.Counter()) for n in range(a, b)), collections.Counter())
        now, before = span(0, 5), span(-60, 0)
        rising = sorted((before[tag] - 12 * count, tag.encode(), tag) for tag, count in now.items() if 12 * count > before[tag])
        expected += [
            (start, start + dt.timedelta(minutes=5), rank, tag, now[tag], before[tag], -rise)
            for rank, (rise, _, tag) in enumerate(rising[:10], 1)
        ]
    found = [tuple(row) for row in I.hashtag_surges(spark, mid_dir).collect()]
    assert expected and sorted(found) == sorted(expected)
