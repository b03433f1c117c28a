"""Decoding, parsing and flattening checked row by row against the plain-Python rules."""

from __future__ import annotations

import model
import pytest
from landed import read_rows

from postflow.plans import posts as P

POST_FIELDS = [
    "post_id", "created_at_ms", "text", "source", "favorite_count", "is_repost", "repost_count",
    "user_id", "followers_count", "friends_count", "statuses_count", "verified", "mention_count",
    "lang", "location", "word_count", "event_time",
]


def _by_key(rows, key=("partition", "offset")):
    return {tuple(r[k] for k in key): r for r in rows}


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_flatten_posts_matches_model(spark, folder):
    expected = _by_key(model.posts_of_messages(read_rows(folder, "post_messages")))
    got = [r.asDict() for r in P.flatten_posts(spark, folder).collect()]
    assert len(got) == len(read_rows(folder, "post_messages"))
    assert list(P.flatten_posts(spark, folder).columns) == ["partition", "offset", *POST_FIELDS]
    for row in got:
        exp = expected[(row["partition"], row["offset"])]
        assert {k: row[k] for k in POST_FIELDS} == {k: exp[k] for k in POST_FIELDS}


def test_decode_and_envelope(spark, folder):
    rows = read_rows(folder, "post_messages")
    expected = {(r["partition"], r["offset"]): r for r in rows}
    for row in P.decode_payload(spark, folder).collect():
        assert row.value_text == model.decode(expected[(row.partition, row.offset)]["value"])
    for row in P.parse_envelope(spark, folder).collect():
        payload = model.payload_of(model.decode(expected[(row.partition, row.offset)]["value"]))
        assert row.has_payload == (payload is not None)


def test_filters(spark, folder):
    posts = model.posts_of_messages(read_rows(folder, "post_messages"))
    valid = model.valid(posts)
    assert P.valid_posts(spark, folder).count() == len(valid)
    located = [p for p in posts if p["post_id"] is not None and p["location"] is not None]
    assert P.located_posts(spark, folder).count() == len(located)
    engaged = [p for p in valid if p["repost_count"] is not None and p["repost_count"] >= 100]
    assert P.filter_engagement(spark, folder).count() == len(engaged)
    influential = [
        p for p in valid
        if p["verified"] is True or (p["followers_count"] is not None and p["followers_count"] >= 300)
    ]
    assert P.filter_influential(spark, folder).count() == len(influential)


def _created_text(payload):
    value = model.member(payload, "CreatedAt")
    if isinstance(value, bool):
        return None
    return str(value) if isinstance(value, int) else value if isinstance(value, str) else None


def test_epoch_seconds_and_word_counts(spark, folder):
    rows = read_rows(folder, "post_messages")
    payloads = {(r["partition"], r["offset"]): model.payload_of(model.decode(r["value"])) for r in rows}
    for row in P.epoch_seconds(spark, folder).collect():
        assert row.epoch_seconds == model.epoch_seconds(_created_text(payloads[(row.partition, row.offset)]))
    sql = {(r.partition, r.offset): r.epoch_seconds for r in P.sql_epoch_seconds(spark, folder).collect()}
    assert sql == {(r.partition, r.offset): r.epoch_seconds for r in P.epoch_seconds(spark, folder).collect()}
    words = {(r.partition, r.offset): r.word_count for r in P.word_count(spark, folder).collect()}
    assert words == {(r.partition, r.offset): r.word_count for r in P.sql_word_count(spark, folder).collect()}


def test_hashtag_tokens_positions(spark, folder):
    valid = model.valid(model.posts_of_messages(read_rows(folder, "post_messages")))
    expected = sorted(
        (p["partition"], p["offset"], i + 1, tok)
        for p in valid for i, tok in enumerate(model.hashtag_tokens(p["text"]))
    )
    got = sorted(tuple(r) for r in P.hashtag_tokens(spark, folder).collect())
    assert got == expected


def test_flatten_archive_matches_model(spark, folder):
    rows = read_rows(folder, "status_archive")
    got = {r.archive_seq: r.asDict() for r in P.flatten_archive(spark, folder).collect()}
    assert len(got) == len(rows)
    for row in rows:
        p = row["payload"]
        exp = {
            "post_id": model.member(p, "Id"), "created_at_ms": model.member(p, "CreatedAt"),
            "text": model.member(p, "Text"), "lang": model.member(p, "Lang"),
            "user_id": model.member(p, "User", "Id"), "location": model.member(p, "User", "Location"),
            "verified": model.member(p, "User", "Verified"),
            "mention_count": None if model.member(p, "UserMentionEntities") is None
            else len(p["UserMentionEntities"]),
        }
        exp["word_count"] = model.word_count(exp["text"])
        exp["event_time"] = model.event_time(exp["created_at_ms"])
        g = got[row["archive_seq"]]
        assert {k: g[k] for k in exp} == exp


def test_flatten_archive_matches_sql(spark, folder):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW status_archive AS SELECT * FROM '{folder}/status_archive.parquet'")
    expected = sorted(con.sql(P.FLATTEN_ARCHIVE_SQL).fetchall(), key=repr)
    got = sorted(map(tuple, P.flatten_archive(spark, folder).collect()), key=repr)
    assert got == expected


def test_malformed_envelopes_have_no_payload(spark):
    """Messages deliberately broken for the test: only the first is one JSON object."""
    from pyspark.sql import functions as F

    from postflow.operators.posts import parse_payload

    good = '{"payload":{"Id":"1"}}'
    texts = [
        good, good + " x", good + good, f"{good},{good}", good + "}", good + "]", f"[{good}]", '{"payload":{"Id":NaN}}',
        good + "] {}", good + "] garbage }", good + ',{"checksum":1}]', good + "," , "," + good, f'{good},{{"checksum":1}}] }}', good[:-1],
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = {r.n: r.ok for r in rows.select("n", parse_payload(F.col("text")).isNotNull().alias("ok")).collect()}
    assert found == {n: n == 0 for n in range(len(texts))}


def test_wrongly_typed_texts_are_null(spark):
    """Messages made up for the test, with texts that are, or only look like, something else."""
    import json

    from postflow.operators.posts import flatten_messages

    values = ["true", True, False, "{", {"a": 1}, '{"a":1}', ["x"], '["x"]', 17, None, "plain"]
    payloads = [
        {"Text": value, "Id": "7", "User": {"Id": value, "Location": "here"}, "RetweetCount": 3,
         "UserMentionEntities": [{"Id": value}, {"Id": "9"}]}
        for value in values
    ]
    payloads.append({"Text": True, "Id": "8"})
    rows = spark.createDataFrame([(n, json.dumps({"payload": p})) for n, p in enumerate(payloads)], "n int, value string")
    columns = ("text", "word_count", "user_id", "location", "post_id", "repost_count", "mentioned_user_ids")
    got = {row.n: tuple(row)[1:] for row in flatten_messages(rows, columns, ("n",), "value").collect()}
    for n, value in enumerate(values):
        text = model.as_string(value)
        assert got[n] == (text, model.word_count(text), text, "here", "7", 3, [text, "9"])
    assert got[len(values)] == (None, None, None, None, "8", None, None)
