"""Live answers and silences against plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import model
import pytest
from landed import read_rows

from postflow.plans import streams as ST

MINUTE, HOUR = dt.timedelta(minutes=1), dt.timedelta(hours=1)


@pytest.fixture(params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


@pytest.fixture
def posts(folder):
    """The first copy of each post that has an event time."""
    first = {}
    rows = model.valid(model.posts_of_messages(read_rows(folder, "post_messages")))
    for post in sorted(rows, key=lambda p: (p["timestamp"], p["partition"], p["offset"])):
        if post["post_id"] is not None:
            first.setdefault(post["post_id"], post)
    return {post_id: post for post_id, post in first.items() if post["event_time"] is not None}


def test_live_answers(spark, folder, posts):
    replies = {}
    for post in posts.values():
        reply = model.as_int(model.member(post["payload"], "InReplyToStatusId"), model.INT64)
        if reply and reply > 0:
            replies.setdefault(str(reply), []).append(post)
    now = min(max(p["event_time"] for p in posts.values()), max(p["event_time"] for some in replies.values() for p in some)) - 5 * MINUTE
    expected = []
    for post_id, post in posts.items():
        asked = (post_id, post["user_id"], post["event_time"])
        found = [
            (*asked, reply["post_id"], reply["user_id"], reply["event_time"]) for reply in replies.get(post_id, ())
            if None not in (post["user_id"], reply["user_id"]) and post["user_id"] != reply["user_id"]
            and post["event_time"] <= reply["event_time"] <= post["event_time"] + 30 * MINUTE
        ]
        expected += found or ([(*asked, None, None, None)] if post["event_time"] + 30 * MINUTE <= now else [])
    got = collections.Counter(tuple(row) for row in ST.live_answers(spark, folder).collect())
    assert any(row[3] for row in expected) and got == collections.Counter(expected)


def test_quiet_accounts(spark, folder, posts):
    now = max(post["event_time"] for post in posts.values() if post["user_id"] is not None) - 5 * MINUTE
    times = collections.defaultdict(list)
    for post in posts.values():
        if post["user_id"] is not None:
            times[post["user_id"]].append(post["event_time"])
    expected = []
    for user, moments in times.items():
        for last in set(moments):
            recent = sum(last - HOUR < at <= last for at in moments)
            if recent >= 3 and last + HOUR <= now and not any(last < at <= last + HOUR for at in moments):
                expected.append((user, last, last + HOUR, recent))
    got = [tuple(row) for row in ST.quiet_accounts(spark, folder).collect()]
    assert expected and sorted(got) == sorted(expected)
