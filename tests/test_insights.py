"""Quality, dedupe, author, hashtag, mention, thread, language and upsert jobs."""

from __future__ import annotations

import collections
import datetime as dt
import json

import model
import pytest
from landed import read_rows

from postflow.plans import insights as I
from postflow.plans import posts as P
from postflow.plans import reports as RP


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture
def posts(folder):
    return model.posts_of_messages(read_rows(folder, "post_messages"))


def _reason(p):
    if p["value"] is None:
        return "null_value"
    if len(p["value"]) == 0:
        return "empty_value"
    if not p["has_payload"]:
        return "no_payload"
    if p["text"] is None:
        return "no_text"
    if p["created_at_ms"] is None:
        return "no_created_at"
    return None


def test_quarantine_and_quality(spark, folder, posts):
    expected = collections.Counter(_reason(p) for p in posts)
    got = collections.Counter(r.reason for r in I.quarantine_bad_messages(spark, folder).collect())
    assert got == {k: v for k, v in expected.items() if k is not None}
    assert sum(got.values()) + P.valid_posts(spark, folder).count() == len(posts)
    quality = {r.outcome: r.messages for r in I.ingest_quality(spark, folder).collect()}
    assert len(quality) == 7 and sum(quality.values()) == len(posts)
    valid = model.valid(posts)
    assert quality["valid_no_time"] == sum(1 for p in valid if p["event_time"] is None)


def test_lateness_profile(spark, folder, posts):
    rows = [p for p in model.valid(posts) if p["event_time"] is not None]
    bounds = [(0, "0-1s"), (1000, "1-10s"), (10000, "10s-1m"), (60000, "1-5m"), (300000, "5-10m"),
              (600000, "10m-1h"), (3600000, "1h-1d"), (86400000, "1d+")]
    expected = collections.Counter()
    for p in rows:
        arrival = p["timestamp"]
        lag = int(arrival.timestamp() * 1000) - p["created_at_ms"]
        label = "ahead" if lag < 0 else [b for lo, b in bounds if lag >= lo][-1]
        expected[label] += 1
    got = {r.bucket: (r.posts, r.share) for r in I.lateness_profile(spark, folder).collect()}
    assert len(got) == 9
    assert {k: v[0] for k, v in got.items() if v[0]} == dict(expected)
    assert sum(v[1] for v in got.values()) == pytest.approx(1.0)


def test_dedupe_posts(spark, folder, posts):
    valid = [p for p in model.valid(posts) if p["post_id"] is not None]
    first = {}
    for p in sorted(valid, key=lambda p: (p["timestamp"], p["partition"], p["offset"])):
        first.setdefault(p["post_id"], p)
    got = {r.post_id: r for r in I.dedupe_posts(spark, folder).collect()}
    assert got.keys() == first.keys()
    for pid, row in got.items():
        assert (row.partition, row.offset) == (first[pid]["partition"], first[pid]["offset"])
    deduped = {r.window_start: r.post_count for r in I.deduped_activity(spark, folder).collect()}
    full = {r.window_start: r.post_count for r in RP.activity_by_reposts(spark, folder).collect()}
    assert all(deduped[w] <= full[w] for w in deduped)


def test_authors(spark, folder, posts):
    valid = model.valid(posts)
    groups = model.windows_of(valid)
    got = {r.window_start: (r.authors, r.posts) for r in I.distinct_authors(spark, folder).collect()}
    expected = {k[0]: (len({p["user_id"] for p in v if p["user_id"] is not None}), len(v)) for k, v in groups.items()}
    assert got == expected
    approx = {r.window_start: (r.authors_estimate, r.posts) for r in I.approx_distinct_authors(spark, folder).collect()}
    within = 0
    for w, (est, n) in approx.items():
        exact = expected[w][0]
        assert n == expected[w][1]
        assert abs(est - exact) <= 0.2 * exact
        within += abs(est - exact) <= 0.05 * exact
    assert within >= 0.95 * len(approx)
    activity = {r.user_id: (r.posts, r.reposts) for r in I.author_activity(spark, folder).collect()}
    counts = collections.Counter(p["user_id"] for p in valid if p["user_id"] is not None)
    assert {u: v[0] for u, v in activity.items()} == dict(counts)


def test_latest_user_profiles(spark, folder, posts):
    rows = [p for p in posts if p["user_id"] is not None and p["created_at_ms"] is not None]
    latest, counts = {}, collections.Counter()
    for p in rows:
        counts[p["user_id"]] += 1
        order = (p["created_at_ms"], p["timestamp"], p["partition"], p["offset"])
        if p["user_id"] not in latest or order > latest[p["user_id"]][0]:
            latest[p["user_id"]] = (order, p)
    got = {r.user_id: r for r in I.latest_user_profiles(spark, folder).collect()}
    assert got.keys() == latest.keys()
    for uid, row in got.items():
        p = latest[uid][1]
        assert row.posts == counts[uid]
        assert row.last_created_at_ms == p["created_at_ms"]
        assert row.location == p["location"]
        assert row.screen_name == model.as_string(model.member(p["payload"], "User", "ScreenName"))


def test_shares_and_quantiles(spark, folder, posts):
    shares = I.language_share(spark, folder).collect()
    per_window = collections.defaultdict(float)
    for r in shares:
        per_window[r.window_start] += r.share
    assert all(abs(v - 1.0) < 1e-9 for v in per_window.values())
    groups = model.windows_of(model.valid(posts))
    for r in I.repost_ratio(spark, folder).collect():
        group = groups[(r.window_start, None)]
        assert r.reposts == sum(1 for p in group if p["is_repost"] is True)
        assert r.unknown == sum(1 for p in group if p["is_repost"] is None)
    for r in I.approx_word_count_quantiles(spark, folder).collect():
        words = [p["word_count"] for p in groups[(r.window_start, None)]]
        n = len(words)
        assert r.posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(w < v for w in words) <= q * n + 0.01 * n
            assert sum(w <= v for w in words) >= q * n - 0.01 * n


def test_hashtag_top_lists(spark, folder, posts):
    tokens = [dict(p, tag=t) for p in model.valid(posts) for t in model.hashtag_tokens(p["text"])]
    counts = collections.defaultdict(collections.Counter)
    for (start, tag), n in model.grouped_counts(tokens, lambda p: p["tag"]).items():
        counts[start][tag] = n
    top = collections.defaultdict(list)
    for r in I.trending_hashtags(spark, folder).collect():
        top[r.window_start].append((r.rank, r.hashtag, r.tag_count))
    for start, counter in counts.items():
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:10]
        assert sorted(top[start]) == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    approx = collections.defaultdict(dict)
    for r in I.approx_top_hashtags(spark, folder).collect():
        approx[r.window_start][r.hashtag] = r.tag_estimate
    for start, counter in counts.items():
        total = sum(counter.values())
        reported = approx[start]
        assert len(reported) <= 10
        for tag, est in reported.items():
            assert tag in counter and abs(est - counter[tag]) <= 0.01 * total
        assert all(tag in reported for tag, n in counter.items() if n >= 0.1 * total)


def _mentions(p):
    ms = model.member(p["payload"], "UserMentionEntities")
    if not isinstance(ms, list):
        return []
    return [model.as_string(m.get("Id")) for m in ms if isinstance(m, dict) and model.as_string(m.get("Id")) is not None]


def test_mentions_and_pagerank(spark, folder, posts):
    valid = model.valid(posts)
    edges = collections.Counter(
        (p["user_id"], m) for p in valid if p["user_id"] is not None for m in _mentions(p)
    )
    got = {(r.src_user_id, r.dst_user_id): r.mentions for r in I.mention_edges(spark, folder).collect()}
    assert got == dict(edges)
    counted = [dict(p, m=m) for p in valid for m in _mentions(p)]
    got = {(r.window_start, r.mentioned_user_id): r.mentions for r in I.mention_counts(spark, folder).collect()}
    assert got == model.grouped_counts(counted, lambda p: p["m"])

    graph = {k: v for k, v in edges.items() if k[0] != k[1]}
    nodes = sorted({u for k in graph for u in k})
    ranks = {r.user_id: r.rank for r in I.mention_pagerank(spark, folder).collect()}
    assert sorted(ranks) == nodes
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-6)
    out = collections.Counter()
    for (u, _), w in graph.items():
        out[u] += w
    n = len(nodes)
    dangling = sum(ranks[u] for u in nodes if out[u] == 0)
    inflow = collections.defaultdict(float)
    for (u, v), w in graph.items():
        inflow[v] += ranks[u] * w / out[u]
    for v in nodes:
        assert ranks[v] == pytest.approx(0.15 / n + 0.85 * (inflow[v] + dangling / n), rel=1e-5, abs=1e-9)


def test_reply_threads(spark, folder, posts):
    deduped = {r.post_id: r for r in I.dedupe_posts(spark, folder).collect()}
    payload = {(p["partition"], p["offset"]): p["payload"] for p in posts}
    parent = {}
    for pid, row in deduped.items():
        reply = model.as_int(model.member(payload[(row.partition, row.offset)], "InReplyToStatusId"), model.INT64)
        text = str(reply) if reply is not None and reply > 0 else None
        parent[pid] = text if text in deduped and text != pid else None
    got = {r.post_id: (r.root_post_id, r.depth) for r in I.reply_threads(spark, folder).collect()}
    assert got.keys() == deduped.keys()
    for pid in deduped:
        node, depth = pid, 0
        while parent[node] is not None and depth < 10_000:
            node, depth = parent[node], depth + 1
        assert got[pid] == (node, depth)


def test_language_fill_model(spark, mid_dir):
    rows = I.language_fill_model(spark, mid_dir).collect()
    assert rows
    accuracy = sum(r.lang == r.predicted_lang for r in rows) / len(rows)
    assert accuracy >= 0.85
    assert all(r.post_id[-1] in "01" for r in rows)
    filled = I.fill_languages(spark, mid_dir)
    assert filled.where("lang IS NULL OR lang = 'und'").count() == 0


def test_upsert_report_updates(spark, folder):
    records = read_rows(folder, "report_updates")
    latest = {}
    for r in records:
        source = r["key"] if r["key"] is not None else r["value"]
        if source is None:
            continue
        doc = json.loads(bytes(source).decode("utf-8", "replace"))
        group = [doc.get(m) for m in ("window_start", "window_end", "is_repost", "lang", "location", "hashtag")]
        key = (r["topic"], json.dumps(group))
        order = (r["timestamp"], r["partition"], r["offset"])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r)
    expected = {}
    for (topic, _), (_, r) in latest.items():
        if r["value"] is None:
            continue
        v = json.loads(bytes(r["value"]).decode("utf-8", "replace"))
        group = v.get("is_repost", v.get("lang", v.get("location", v.get("hashtag"))))
        if isinstance(group, bool):
            group = "true" if group else "false"
        start = dt.datetime.strptime(v["window_start"], "%Y-%m-%dT%H:%M:%S.000Z")
        expected[(topic.removeprefix("reports."), start, group)] = v.get("post_count")
    got = {(r.report, r.window_start, r.group_value): r.post_count
           for r in I.upsert_report_updates(spark, folder).collect()}
    assert got == expected


def test_pagerank_spreads_a_hot_source(spark):
    from postflow.operators.mentions import pagerank

    # A made-up mention graph: user h mentions forty others, a few users mention each other,
    # one self-mention and one user who mentions nobody.
    rows = [("h", f"u{i}", 1 + i % 3) for i in range(40)]
    rows += [("u1", "u2", 2), ("u2", "u1", 1), ("u3", "h", 5), ("u4", "u4", 9), ("u5", "z", 1)]
    edges = spark.createDataFrame(rows, "src_user_id string, dst_user_id string, mentions long")
    ranks = {r.user_id: r.rank for r in pagerank(edges).collect()}
    graph = {(s, d): w for s, d, w in rows if s != d}
    nodes = sorted({u for k in graph for u in k})
    assert sorted(ranks) == nodes
    out = collections.Counter()
    for (u, _), w in graph.items():
        out[u] += w
    n = len(nodes)
    dangling = sum(ranks[u] for u in nodes if out[u] == 0)
    inflow = collections.defaultdict(float)
    for (u, v), w in graph.items():
        inflow[v] += ranks[u] * w / out[u]
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)
    for v in nodes:
        assert ranks[v] == pytest.approx(0.15 / n + 0.85 * (inflow[v] + dangling / n), rel=1e-6)


def test_reply_cycles_have_no_root(spark):
    """Made-up replies: two posts that answer each other, one that answers them, and a thread."""
    from postflow.operators.threads import reply_parents, thread_roots

    replies = [("1", 2), ("2", 1), ("3", 1), ("4", -1), ("5", 4), ("6", 5), ("7", None), ("8", 99)]
    posts = spark.createDataFrame(replies, "post_id string, reply_to_post_id long")
    assert {r.post_id: (r.root_post_id, r.depth) for r in thread_roots(reply_parents(posts)).collect()} == {
        "1": (None, None), "2": (None, None), "3": (None, None),
        "4": ("4", 0), "5": ("4", 1), "6": ("4", 2), "7": ("7", 0), "8": ("8", 0),
    }


def test_pagerank_that_does_not_settle_is_an_error(spark):
    from postflow.operators.mentions import pagerank

    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1)], "src_user_id string, dst_user_id string, mentions long")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(edges, max_iterations=1)


def test_author_sessions(spark, folder, posts):
    times = collections.defaultdict(list)
    for p in model.valid(posts):
        if p["user_id"] is not None and p["event_time"] is not None:
            times[p["user_id"]].append((p["event_time"], p["is_repost"] is True))
    expected = set()
    for user, rows in times.items():
        runs = []
        for when, repost in sorted(rows):
            if not runs or when - runs[-1][-1][0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append((when, repost))
        expected |= {(user, run[0][0], run[-1][0], len(run), sum(r for _, r in run)) for run in runs}
    got = I.author_sessions(spark, folder).collect()
    assert expected and len(got) == len(expected)
    assert {(r.user_id, r.session_start, r.session_end, r.posts, r.reposts) for r in got} == expected
