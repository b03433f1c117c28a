"""Window reports checked against brute-force window assignment in plain Python."""

from __future__ import annotations

import datetime as dt
import json

import model
import pytest
from landed import read_rows
from pyspark.sql import functions as F

from postflow.operators import reports as R
from postflow.operators.posts import flatten_messages
from postflow.plans import insights as I
from postflow.plans import reports as RP
from postflow.schema import KAFKA_RECORD


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _activity_rows(df):
    return {r.window_start: (r.avg_words, r.post_count) for r in df.collect()}


def _close(a, b):
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][1] == b[k][1]
        assert a[k][0] == pytest.approx(b[k][0], rel=1e-12)


def test_activity_reports(spark, folder):
    posts = model.posts_of_messages(read_rows(folder, "post_messages"))
    _close(_activity_rows(RP.activity_by_reposts(spark, folder)), model.activity(posts, "repost_count", 0))
    _close(_activity_rows(RP.viral_activity(spark, folder)), model.activity(posts, "repost_count", 100))
    _close(_activity_rows(RP.activity_by_favorites(spark, folder)), model.activity(posts, "favorite_count", 50))
    _close(
        _activity_rows(RP.activity_by_favorites_as_written(spark, folder)),
        model.activity(posts, "repost_count", 50),
    )
    _close(_activity_rows(RP.overall_activity(spark, folder)), model.activity(posts, filtered=model.valid(posts)))


def test_grouped_reports(spark, folder):
    posts = model.posts_of_messages(read_rows(folder, "post_messages"))
    valid = model.valid(posts)
    influential = [
        p for p in valid
        if p["verified"] is True or (p["followers_count"] is not None and p["followers_count"] >= 300)
    ]
    expected = {k[0]: sum(1 for p in v if p["post_id"] is not None)
                for k, v in model.windows_of(influential).items()}
    assert {r.window_start: r.post_count for r in RP.influential_posts(spark, folder).collect()} == expected

    got = {(r.window_start, r.is_repost): r.post_count for r in RP.repost_split(spark, folder).collect()}
    assert got == model.grouped_counts(valid, lambda p: p["is_repost"])
    got = {(r.window_start, r.lang): r.post_count for r in RP.language_counts(spark, folder).collect()}
    assert got == model.grouped_counts(valid, lambda p: p["lang"])
    located = [p for p in posts if p["post_id"] is not None and p["location"] is not None]
    got = {(r.window_start, r.location): r.post_count for r in RP.location_counts(spark, folder).collect()}
    assert got == model.grouped_counts(located, lambda p: p["location"], 600, 300)
    tokens = [dict(p, tag=t) for p in valid for t in model.hashtag_tokens(p["text"])]
    got = {(r.window_start, r.hashtag): r.tag_count for r in RP.hashtag_counts(spark, folder).collect()}
    assert got == model.grouped_counts(tokens, lambda p: p["tag"])


def test_window_bounds_are_five_minutes(spark, small_dir):
    for r in RP.activity_by_reposts(spark, small_dir).limit(20).collect():
        assert r.window_end - r.window_start == dt.timedelta(minutes=5)
        assert r.window_start.second == 0


def _message(post_id, offset_ms, text, reposts, favorites, repost, lang, followers, verified, location):
    # Made-up posts for the edge cases of the reports.
    payload = {
        "Id": post_id, "CreatedAt": None if offset_ms is None else 1704067200000 + offset_ms,
        "Text": text, "RetweetCount": reposts, "FavoriteCount": favorites, "Retweet": repost,
        "Lang": lang,
        "User": {"Id": "7", "FollowersCount": followers, "Verified": verified, "Location": location},
    }
    return json.dumps({"payload": payload}).encode()


EIGHT_POSTS = [
    ("1", 10000, "hello #spark world", 0, 60, False, "en", 10, False, "Oslo"),
    ("2", 20000, "a  b ", 100, 0, True, "en", 300, False, "Oslo"),
    ("3", 59999, "", 50, 49, True, "id", None, True, None),
    (None, 30000, "no id", 99, 50, False, None, 500, None, "Lima"),
    ("5", 40000, None, 500, 500, True, "en", 900, True, "Lima"),
    ("6", None, "no time", 500, 500, True, "en", 900, True, "Lima"),
    ("7", 50000, "C# is x#y ok", None, None, None, "en", 299, None, "oslo"),
    ("8", 300000, "   ", 1, 0, False, "fr", 0, False, ""),
]


@pytest.fixture(scope="module")
def eight(spark):
    ts = dt.datetime(2024, 1, 1)
    records = [
        (None, _message(*p), "posts.raw", 0, i, ts, 0) for i, p in enumerate(EIGHT_POSTS)
    ]
    return flatten_messages(spark.createDataFrame(records, KAFKA_RECORD))


def _split(rows, value):
    early = [r for r in rows if r.window_start <= dt.datetime(2024, 1, 1)]
    late = [r for r in rows if r.window_start > dt.datetime(2024, 1, 1)]
    return [value(r) for r in early], [value(r) for r in late]


def test_eight_post_edge_cases(spark, eight):
    rows = R.activity(eight).collect()
    early, late = _split(rows, lambda r: (r.avg_words, r.post_count))
    assert early == [(2.25, 3)] * 5 and late == [(0.0, 1)] * 5
    early, late = _split(R.activity(eight, "repost_count", 100).collect(), lambda r: (r.avg_words, r.post_count))
    assert early == [(3.0, 1)] * 5 and late == []
    early, _ = _split(R.activity(eight, "favorite_count", 50).collect(), lambda r: (r.avg_words, r.post_count))
    assert early == [(2.5, 1)] * 5
    early, _ = _split(R.activity(eight, "repost_count", 50).collect(), lambda r: (r.avg_words, r.post_count))
    assert early == [(2.0, 2)] * 5
    early, late = _split(R.influential_activity(eight).collect(), lambda r: r.post_count)
    assert early == [2] * 5 and late == []
    early, late = _split(R.overall_activity(eight).collect(), lambda r: (r.avg_words, r.post_count))
    assert early == [(2.6, 4)] * 5 and late == [(0.0, 1)] * 5
    split = {(r.window_start, r.is_repost): r.post_count for r in R.repost_split(eight).collect()}
    assert split[(dt.datetime(2024, 1, 1), False)] == 2 and split[(dt.datetime(2024, 1, 1), None)] == 1
    langs = {(r.window_start, r.lang): r.post_count for r in R.language_counts(eight).collect()}
    assert langs[(dt.datetime(2024, 1, 1), "en")] == 3 and langs[(dt.datetime(2024, 1, 1), None)] == 1
    places = sorted((r.window_start.minute, r.location, r.post_count) for r in R.location_counts(eight).collect())
    assert places == sorted([
        (55, "Oslo", 2), (55, "oslo", 1), (55, "Lima", 1), (0, "Oslo", 2), (0, "oslo", 1),
        (0, "Lima", 1), (0, "", 1), (5, "", 1),
    ])


def test_batch_suite_equals_single_reports(spark, small_dir):
    suite = I.report_suite_batch(spark, small_dir)
    counts = {r.report: r.n for r in suite.groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["average"] == RP.activity_by_reposts(spark, small_dir).count()
    assert counts["hashtag"] == RP.hashtag_counts(spark, small_dir).count()
    retweet = {(r.window_start, r.group_value): r.post_count
               for r in suite.where("report = 'retweet'").collect()}
    expected = {(r.window_start, None if r.is_repost is None else str(r.is_repost).lower()): r.post_count
                for r in RP.repost_split(spark, small_dir).collect()}
    assert retweet == expected


def test_archive_backfill(spark, small_dir):
    rows = read_rows(small_dir, "status_archive")
    valid = [r["payload"] for r in rows if r["payload"] and r["payload"]["Text"] is not None
             and r["payload"]["CreatedAt"] is not None and r["payload"]["RetweetCount"] is not None
             and r["payload"]["RetweetCount"] >= 0]
    total = sum(len(model.window_starts(model.event_time(p["CreatedAt"]))) for p in valid)
    suite = I.archive_backfill(spark, small_dir).where("report = 'average'")
    windows = suite.collect()
    assert sum(1 for _ in windows) == len({s for p in valid for s in model.window_starts(model.event_time(p["CreatedAt"]))})
    assert sum(r.post_count for r in windows) == sum(
        len(model.window_starts(model.event_time(p["CreatedAt"]))) for p in valid if p["Id"] is not None
    )
    assert total >= sum(r.post_count for r in windows)


def test_archive_backfill_matches_sql(spark, folder):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW status_archive AS SELECT * FROM '{folder}/status_archive.parquet'")
    expected = sorted(con.sql(I.ARCHIVE_BACKFILL_SQL).fetchall(), key=repr)
    got = sorted(map(tuple, I.archive_backfill(spark, folder).collect()), key=repr)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:4] == e[:4] and g[5] == e[5], (g, e)
        assert (g[4] is None and e[4] is None) or g[4] == pytest.approx(e[4])


def test_place_counts(spark, folder):
    posts = model.posts_of_messages(read_rows(folder, "post_messages"))
    placed = [
        dict(p, country=model.as_string(model.member(p["payload"], "Place", "Country")))
        for p in posts if p["post_id"] is not None
    ]
    placed = [p for p in placed if p["country"] is not None]
    got = {(r.window_start, r.place_country): r.post_count for r in RP.place_counts(spark, folder).collect()}
    assert got == model.grouped_counts(placed, lambda p: p["country"], 600, 300)
    assert got
