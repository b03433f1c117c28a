"""Streaming jobs: append cut-off, output modes, late data, restart, suites and sinks."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from postflow.operators import reports as R
from postflow.plans import insights as I
from postflow.plans import reports as RP
from postflow.plans import streams as ST
from postflow.plans.posts import flatten_posts
from postflow.plans.tables import posts as batch_posts
from postflow.streaming.runner import start, supervise
from postflow.workspace import run_folder

FIVE = dt.timedelta(minutes=5)


def _max_time(df):
    return df.agg(F.max("event_time")).first()[0]


def _cut(batch_rows, limit):
    return sorted(tuple(r) for r in batch_rows if r.window_end <= limit)


def test_append_emits_closed_windows_only(spark, small_dir):
    table = batch_posts(spark, small_dir)
    valid = table.where("text IS NOT NULL AND created_at_ms IS NOT NULL")
    m = _max_time(valid.where("repost_count >= 0"))
    got = sorted(tuple(r) for r in ST.stream_activity_append(spark, small_dir).collect())
    assert got == _cut(RP.activity_by_reposts(spark, small_dir).collect(), m - FIVE)
    m = _max_time(valid)  # hashtag watermark moves with every valid post
    got = sorted(tuple(r) for r in ST.stream_hashtag_append(spark, small_dir).collect())
    assert got == _cut(RP.hashtag_counts(spark, small_dir).collect(), m - FIVE)
    m = _max_time(table.where("post_id IS NOT NULL AND location IS NOT NULL"))
    got = sorted(tuple(r) for r in ST.stream_location_append(spark, small_dir).collect())
    assert got == _cut(RP.location_counts(spark, small_dir).collect(), m - 2 * FIVE)


def test_update_and_complete_modes(spark, small_dir):
    got = sorted(map(tuple, ST.stream_repost_update(spark, small_dir).collect()), key=repr)
    assert got == sorted(map(tuple, RP.repost_split(spark, small_dir).collect()), key=repr)
    got = sorted(map(tuple, ST.stream_language_complete(spark, small_dir).collect()), key=repr)
    assert got == sorted(map(tuple, RP.language_counts(spark, small_dir).collect()), key=repr)


def _write_file(folder, name, minutes_seconds, mtime):
    # Made-up posts with chosen event times, one landing file per micro-batch.
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        for i, (mm, ss) in enumerate(minutes_seconds):
            ms = 1704067200000 + (mm * 60 + ss) * 1000
            out.write(json.dumps({"payload": {"Id": f"{name}-{i}", "CreatedAt": ms, "Text": "x y", "RetweetCount": 0}}) + "\n")
    os.utime(path, (mtime, mtime))


SCRIPT = [[(0, 30), (1, 30)], [(12, 0)], [(13, 0)], [(0, 45), (4, 30)], [(60, 0)]]


def _landing(spark, files):
    root = run_folder(spark, "script")
    folder = root.removeprefix("file:") + "/files"
    for i, minutes in enumerate(files):
        _write_file(folder, f"b{i}.jsonl", minutes, 1_700_000_000 + 60 * i)
    return root, folder


def _by_minute(rows):
    base = dt.datetime(2024, 1, 1)
    return {int((r.window_start - base).total_seconds() // 60): r.post_count for r in rows}


def test_late_data_script(spark):
    _, folder = _landing(spark, SCRIPT)
    rows = ST.stream_late_data(spark, folder).collect()
    expected = {-4: 1, -3: 2, -2: 2, -1: 2, 0: 2, 1: 1, 3: 1, 4: 1, 8: 1, 9: 2, 10: 2, 11: 2, 12: 2, 13: 1}
    assert _by_minute(rows) == expected


def test_restart_matches_unbroken_run(spark):
    _, folder = _landing(spark, SCRIPT[:2])
    run = run_folder(spark, "script-restart")
    ST.landing_activity(spark, folder, run, flush=False)
    for i in range(2, len(SCRIPT)):
        _write_file(folder, f"b{i}.jsonl", SCRIPT[i], 1_700_000_000 + 60 * i)
    resumed = sorted(map(tuple, ST.landing_activity(spark, folder, run).collect()))
    _, whole = _landing(spark, SCRIPT)
    unbroken = sorted(map(tuple, ST.stream_late_data(spark, whole).collect()))
    assert resumed == unbroken
    again = sorted(map(tuple, ST.landing_activity(spark, folder, run).collect()))
    assert again == resumed  # restart without new input adds nothing


def _state_partitions(checkpoint):
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint.removeprefix('file:')}/state/0"))


def test_open_windows_take_one_state_partition(spark):
    _, folder = _landing(spark, SCRIPT)
    run = run_folder(spark, "script-state")
    ST.landing_activity(spark, folder, run)
    assert _state_partitions(f"{run}/checkpoint") == 1


def test_activity_parses_only_what_it_reads(spark):
    _, folder = _landing(spark, SCRIPT)
    parsed = []

    def activity(posts):
        parsed.extend(posts.columns)
        return R.activity(posts)

    ST.landing_activity(spark, folder, run_folder(spark, "script-columns"), activity=activity)
    assert sorted(parsed) == ["created_at_ms", "event_time", "post_id", "repost_count", "text", "word_count"]


def _suite_cuts(table):
    """Per streamed report, the newest event time among the posts that move its watermark."""
    valid = table.where("text IS NOT NULL AND created_at_ms IS NOT NULL")
    moved = {
        "average": "repost_count >= 0", "viral": "repost_count >= 100", "favorite": "favorite_count >= 50",
        "influenced": "verified OR followers_count >= 300", "retweet": "true", "language": "true",
    }
    return {name: _max_time(valid.where(rule)) for name, rule in moved.items()}


def test_report_suite_stream(spark, mid_dir):
    suite = ST.report_suite_stream(spark, mid_dir).collect()
    table = batch_posts(spark, mid_dir)
    for name, newest in _suite_cuts(table).items():
        expected = [r for r in R.tagged(name, R.report(name, table)).collect() if r.window_end <= newest - FIVE]
        assert expected, name
        assert sorted((tuple(r) for r in suite if r.report == name), key=repr) == sorted(map(tuple, expected), key=repr), name
    landed = ST.landed_report_suite(spark, mid_dir)
    assert sorted(map(tuple, landed.collect()), key=repr) == sorted(map(tuple, suite), key=repr)


def test_publish_report_updates(spark, small_dir):
    got = {}
    for row in ST.publish_report_updates(spark, small_dir).collect():
        key = json.loads(row.key)
        start_ts = dt.datetime.strptime(key.pop("window_start"), "%Y-%m-%dT%H:%M:%S.%fZ")
        del key["window_end"]
        group = next(iter(key.values()), None)
        got[row.topic, start_ts, group] = (row.avg_words, row.post_count)
    expected = {}
    table = batch_posts(spark, small_dir)
    for name, (_, group) in R.REPORTS.items():
        for row in map(lambda r: r.asDict(), R.report(name, table).collect()):
            numbers = (row.get("avg_words"), row.get("post_count", row.get("tag_count")))
            expected[f"reports.{name}", row["window_start"], row[group] if group else None] = numbers
    assert got == expected
    assert {topic for topic, _, _ in got} == {f"reports.{name}" for name in R.REPORTS}


def test_report_that_cannot_start_stops_the_others(spark, small_dir):
    posts = ST.topic_posts_stream(spark, f"{small_dir}/post_messages.parquet")
    run = run_folder(spark, "no-start")
    good = ST.csv_sink(f"{run}/out", f"{run}/ck")

    def sink(name, report):
        return good(name, report) if name == "average" else report.writeStream.format("no such sink made up for the test")

    before = {query.id for query in spark.streams.active}
    with pytest.raises(Exception, match="no such sink"):
        ST.start_suite(spark, posts, ["average", "language"], sink)
    assert {query.id for query in spark.streams.active} == before


def test_command_line_sinks():
    from postflow.__main__ import parse_args

    posts = ["report-suite", "--landed-path", "/posts", "--checkpoints", "/ck"]
    assert parse_args([*posts, "--sink", "console"]).sink == "console"
    assert parse_args([*posts, "--sink", "kafka", "--publish-to", "broker:1"]).publish_to == "broker:1"
    for incomplete in ([], ["--sink", "kafka"]):
        with pytest.raises(SystemExit):
            parse_args([*posts, *incomplete])


def test_suite_reports_take_one_state_partition_each(spark):
    _, folder = _landing(spark, SCRIPT)
    run = run_folder(spark, "suite-state")
    ST.run_csv_suite(spark, ST.landing_posts_stream(spark, folder), R.STREAM_SUITE, run)
    assert {_state_partitions(f"{run}/checkpoint/{name}") for name in R.STREAM_SUITE} == {1}


def test_suite_resume_adds_nothing(spark, small_dir):
    posts = ST.topic_posts_stream(spark, f"{small_dir}/post_messages.parquet")
    run = run_folder(spark, "suite-resume")
    first = sorted(map(tuple, ST.run_csv_suite(spark, posts, ["average", "language"], run).collect()), key=repr)
    second = sorted(map(tuple, ST.run_csv_suite(spark, posts, ["average", "language"], run).collect()), key=repr)
    assert first == second and first


def test_failing_report_stops_the_suite(spark):
    run = run_folder(spark, "failing")
    rate = spark.readStream.format("rate").option("rowsPerSecond", 5).load()

    def explode(batch, batch_id):
        raise ValueError("made-up failure for the test")

    healthy = start(rate.writeStream.format("noop").option("checkpointLocation", f"{run}/a"), "healthy")
    failing = start(rate.writeStream.foreachBatch(explode).option("checkpointLocation", f"{run}/b"), "failing")
    with pytest.raises(RuntimeError, match="failing"):
        supervise(spark, {"healthy": healthy, "failing": failing})
    assert not healthy.isActive


def test_land_posts_is_the_post_table(spark, small_dir):
    landed = sorted(map(tuple, ST.land_posts(spark, small_dir).collect()), key=repr)
    assert landed == sorted(map(tuple, flatten_posts(spark, small_dir).collect()), key=repr)


def test_csv_round_trip_keeps_free_text(spark, odd_dir):
    got = sorted(map(tuple, I.sink_csv(spark, odd_dir).collect()), key=repr)
    assert got == sorted(map(tuple, RP.location_counts(spark, odd_dir).collect()), key=repr)


def test_kafka_records_encoding(spark, odd_dir):
    records = I.kafka_records(spark, odd_dir).collect()
    report = {(r.window_start, r.location): r.post_count for r in RP.location_counts(spark, odd_dir).collect()}
    assert len(records) == len(report) == len({r.key for r in records})
    for rec in records[:200]:
        key, value = json.loads(rec.key), json.loads(rec.value)
        assert list(key) == ["window_start", "window_end", "location"]
        assert list(value) == ["window_start", "window_end", "location", "post_count"]
        assert key["window_start"].endswith(".000Z") and " " not in rec.key.replace(key["location"], "")
        start_ts = dt.datetime.strptime(key["window_start"], "%Y-%m-%dT%H:%M:%S.000Z")
        assert report[(start_ts, key["location"])] == value["post_count"]
        assert rec.value.startswith(rec.key[:-1] + ",")
    non_ascii = [r.key for r in records if any(ord(c) > 127 for c in r.key)]
    assert all("\\u" not in k for k in non_ascii)


def test_publish_location_updates(spark, small_dir):
    published = sorted(map(tuple, ST.publish_location_updates(spark, small_dir).collect()))
    assert published == sorted(map(tuple, I.kafka_records(spark, small_dir).collect()))


def test_console_report_prints(spark, small_dir):
    progress = ST.console_report(spark, small_dir).collect()
    assert progress and progress[0].input_rows > 0
    assert progress[0].output_rows == RP.language_counts(spark, small_dir).count()


def test_land_posts_restart_is_exactly_once(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/post_messages.parquet")
    run = run_folder(spark, "land-restart")
    partitions = sorted(r[0] for r in records.select("partition").distinct().collect())
    first, rest = partitions[: len(partitions) // 2], partitions[len(partitions) // 2 :]
    records.where(F.col("partition").isin(first)).write.parquet(f"{run}/topic/part=a")
    ST.land_topic(spark, f"{run}/topic", f"{run}/posts", f"{run}/checkpoint")
    records.where(F.col("partition").isin(rest)).write.parquet(f"{run}/topic/part=b")
    ST.land_topic(spark, f"{run}/topic", f"{run}/posts", f"{run}/checkpoint")
    ST.land_topic(spark, f"{run}/topic", f"{run}/posts", f"{run}/checkpoint")
    landed = spark.read.schema(ST.landed_schema(spark)).parquet(f"{run}/posts")
    assert sorted(map(tuple, landed.collect()), key=repr) == sorted(
        map(tuple, flatten_posts(spark, small_dir).collect()), key=repr
    )
