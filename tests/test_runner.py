"""Stream settings, command-line parsing and source paths."""

from __future__ import annotations

import os

from postflow.__main__ import parse_args
from postflow.sources.topic import stream_glob
from postflow.streaming.runner import CHECKPOINT_FILES, DIRECT_RENAMES, ROCKSDB_STATE_STORE, checkpoint_settings, state_settings


def test_state_settings():
    assert state_settings() == {}
    assert state_settings(2) == {"spark.sql.shuffle.partitions": "2"}
    large = state_settings(None, True)
    assert large == {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE}


def test_checkpoints_on_disks_rename_files_directly(spark, tmp_path):
    assert checkpoint_settings(spark, str(tmp_path)) == {CHECKPOINT_FILES: DIRECT_RENAMES}
    spark.conf.set(CHECKPOINT_FILES, "chosen.by.the.Session")
    try:
        assert checkpoint_settings(spark, str(tmp_path)) == {}
    finally:
        spark.conf.unset(CHECKPOINT_FILES)


def test_command_line_defaults_and_options():
    args = parse_args([
        "report-suite", "--bootstrap-servers", "broker:9092", "--output", "/o", "--checkpoints", "/c",
        "--min-partitions", "64", "--trigger", "130 seconds",
    ])
    assert (args.topic, args.window, args.slide, args.watermark) == ("posts.raw", "5 minutes", "1 minute", "5 minutes")
    assert (args.min_reposts, args.viral_reposts, args.min_favorites, args.influence_followers) == (0, 100, 50, 300)
    assert args.min_partitions == 64 and args.trigger == "130 seconds" and not args.available_now
    assert args.reports.split(",") == ["average", "viral", "favorite", "influenced", "retweet", "language"]


def test_stream_glob_keeps_folders_and_wraps_files(spark, small_dir):
    assert stream_glob(spark, small_dir) == small_dir
    path = os.path.join(small_dir, "post_messages.parquet")
    assert stream_glob(spark, path) == path[:-1] + "[t]"
