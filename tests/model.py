"""Plain-Python statements of the post rules, used as brute-force checks of the Spark jobs.

They run row by row over small tables and follow the documented rules literally.
"""

from __future__ import annotations

import datetime as dt
import json
import re

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def payload_of(text: str | None) -> dict | None:
    if text is None:
        return None
    if text.startswith("﻿"):
        text = text[1:]
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    payload = doc.get("payload")
    return payload if isinstance(payload, dict) else None


def as_string(v):
    if v is None or isinstance(v, str):
        return v
    return str(v) if isinstance(v, int) and not isinstance(v, bool) else None


def as_int(v, bounds=INT32):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if bounds[0] <= v <= bounds[1] else None


def as_bool(v):
    return v if isinstance(v, bool) else None


def member(obj, *path):
    for name in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(name)
    return obj


def word_count(text: str | None) -> int | None:
    if text is None:
        return None
    if text == "":
        return 1
    trimmed = text.rstrip(" ")
    if trimmed == "":
        return 0
    return trimmed.count(" ") + 1


def event_time(ms: int | None):
    if ms is None:
        return None
    seconds = int(ms / 1000) if abs(ms) < 2**52 else (abs(ms) // 1000) * (1 if ms >= 0 else -1)
    if not (-62135596800 <= seconds <= 253402300799):
        return None
    return (EPOCH + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def epoch_seconds(s: str | None) -> int | None:
    if s is None or not re.fullmatch(r"[+-]?[0-9]{1,21}", s):
        return None
    n = int(s)
    q = abs(n) // 1000
    return q if n >= 0 else -q


def hashtag_tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    return [piece for piece in text.split(" ") if "#" in piece]


def flatten(payload: dict | None) -> dict:
    p = payload
    mentions = member(p, "UserMentionEntities")
    created = as_int(member(p, "CreatedAt"), INT64)
    text = as_string(member(p, "Text"))
    return {
        "post_id": as_string(member(p, "Id")),
        "created_at_ms": created,
        "text": text,
        "source": as_string(member(p, "Source")),
        "favorite_count": as_int(member(p, "FavoriteCount")),
        "is_repost": as_bool(member(p, "Retweet")),
        "repost_count": as_int(member(p, "RetweetCount")),
        "user_id": as_string(member(p, "User", "Id")),
        "followers_count": as_int(member(p, "User", "FollowersCount")),
        "friends_count": as_int(member(p, "User", "FriendsCount")),
        "statuses_count": as_int(member(p, "User", "StatusesCount")),
        "verified": as_bool(member(p, "User", "Verified")),
        "mention_count": len(mentions) if isinstance(mentions, list) else None,
        "lang": as_string(member(p, "Lang")),
        "location": as_string(member(p, "User", "Location")),
        "word_count": word_count(text),
        "event_time": event_time(created),
    }


def window_starts(t: dt.datetime | None, size_s: int = 300, slide_s: int = 60) -> list[dt.datetime]:
    if t is None:
        return []
    secs = int((t - dt.datetime(1970, 1, 1)).total_seconds())
    last = secs - secs % slide_s
    starts = []
    s = last
    while s > secs - size_s:
        starts.append(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s))
        s -= slide_s
    return starts


# Row-level views --------------------------------------------------------------------------


def posts_of_messages(rows: list[dict]) -> list[dict]:
    """Flat post rows of landed topic records, keeping partition, offset and arrival time."""
    out = []
    for r in rows:
        payload = payload_of(decode(r["value"]))
        post = flatten(payload)
        post.update(
            partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"],
            has_payload=payload is not None, payload=payload, value=r["value"],
        )
        out.append(post)
    return out


def valid(posts: list[dict]) -> list[dict]:
    return [p for p in posts if p["text"] is not None and p["created_at_ms"] is not None]


def windows_of(rows, key=lambda p: None, size_s=300, slide_s=60):
    """Group rows by (window_start, key) for every window holding their event time."""
    groups: dict = {}
    for p in rows:
        for start in window_starts(p["event_time"], size_s, slide_s):
            groups.setdefault((start, key(p)), []).append(p)
    return groups


def activity(posts, column="repost_count", n=0, filtered=None):
    rows = filtered if filtered is not None else [
        p for p in valid(posts) if p[column] is not None and p[column] >= n
    ]
    out = {}
    for (start, _), group in windows_of(rows).items():
        out[start] = (
            sum(p["word_count"] for p in group) / len(group),
            sum(1 for p in group if p["post_id"] is not None),
        )
    return out


def grouped_counts(rows, key, size_s=300, slide_s=60):
    return {k: len(v) for k, v in windows_of(rows, key, size_s, slide_s).items()}
