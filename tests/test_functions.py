"""Column rules: word counts, event time, epoch conversion, hashtag tokens, SQL registration."""

from __future__ import annotations

import datetime as dt

import model
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions import (
    epoch_seconds,
    event_time,
    hashtag_tokens,
    register_sql_functions,
    word_count,
)

WORD_CASES = [
    ("a b c", 3), ("a  b", 3), (" a", 2), ("a ", 1), ("  a  b  ", 5), ("", 1), (" ", 0),
    ("a\tb", 1), ("a\nb", 1), ("a \n", 2), (None, None), ("a b", 1), ("a\r\n", 1),
    ("emoji 😀 kana かな", 4), ("   ", 0),
]


def test_word_count_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in WORD_CASES], "t string")
    got = [r[0] for r in df.select(word_count("t")).collect()]
    assert got == [n for _, n in WORD_CASES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" a\t\n b#", max_size=12), min_size=1, max_size=20))
def test_word_count_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(word_count("t")).collect()]
    assert got == [model.word_count(t) for t in texts]


def test_event_time_cases(spark):
    cases = [1704067259999, -1500, 1704067200000000000, None, 0, 32503680000000, -99999999999999999]
    df = spark.createDataFrame([(c,) for c in cases], "ms long")
    got = [r[0] for r in df.select(event_time("ms")).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 0, 0, 59)
    assert got[1] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert got[2] is None and got[3] is None
    assert got == [model.event_time(c) for c in cases]


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(1730615400000,)], "ms long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = df.select(F.unix_seconds(event_time("ms"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == 1730615400


EPOCH_CASES = [
    ("1704067259999", 1704067259), ("-1500", -1), ("+3000", 3),
    ("99999999999999999999", 99999999999999999), ("abc", None), ("1999.5", None),
    (" 2000 ", None), ("", None), (None, None), ("12\n", None), ("٣٤", None),
    ("999999999999999999999", 999999999999999999), ("1" * 22, None),
]


def test_epoch_seconds_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in EPOCH_CASES], "s string")
    got = [r[0] for r in df.select(epoch_seconds("s")).collect()]
    assert got == [n for _, n in EPOCH_CASES]
    assert got == [model.epoch_seconds(s) for s, _ in EPOCH_CASES]


def test_hashtag_tokens_cases(spark):
    text = "#a C# x#y #a, # #A\n#b plain #a"
    df = spark.createDataFrame([(text,), (None,), ("no tags",)], "t string")
    got = [r[0] for r in df.select(hashtag_tokens("t")).collect()]
    assert got[0] == ["#a", "C#", "x#y", "#a,", "#", "#A\n#b", "#a"]
    assert got[1] is None and got[2] == []


def test_sql_functions(spark):
    register_sql_functions(spark)
    rows = spark.sql(
        "SELECT word_count(t) AS w, epoch_seconds(s) AS e FROM VALUES "
        "('a  b', '-1500'), (' ', 'x'), (CAST(NULL AS STRING), CAST(NULL AS STRING)) AS v(t, s)"
    ).collect()
    assert [(r.w, r.e) for r in rows] == [(3, -1), (0, None), (None, None)]
