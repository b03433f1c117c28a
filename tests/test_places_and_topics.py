"""Known places, related hashtags and topics against plain Python."""

from __future__ import annotations

import collections
import math
import random
import re
import unicodedata

import model
import numpy as np
import pyarrow as pa
from landed import read_rows
from pyspark.sql import functions as F

from postflow.operators import topics as T
from postflow.operators.places import resolve_locations
from postflow.operators.topics import post_topics
from postflow.plans import insights as I


def fold(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).lower()).strip()


def place_in(text, places):
    found = []
    for place in places:
        at = text.find(place)
        while at >= 0:
            around = text[at - 1:at] + text[at + len(place):at + len(place) + 1]
            if not any(c.isalpha() or c.isdigit() for c in around):
                found.append((-len(place), at, place))
            at = text.find(place, at + 1)
    return min(found, default=(0, 0, None))[2]


def test_resolve_locations(spark, mid_dir):
    posts = model.posts_of_messages(read_rows(mid_dir, "post_messages"))
    places = {fold(name) for p in posts if isinstance(name := model.as_string(model.member(p["payload"], "Place", "Name")), str)} - {""}
    counts = collections.Counter(p["location"] for p in posts if p["post_id"] is not None and p["location"] is not None)
    expected = {location: (place_in(fold(location), places), n) for location, n in counts.items()}
    found = {row.location: (row.place, row.posts) for row in I.resolve_locations(spark, mid_dir).collect()}
    assert any(place for place, _ in found.values()) and found == expected


def test_places_at_the_edges_of_words(spark):
    names = spark.createDataFrame([("Velmora",), (" port  VELMORA",), ("(x)",), ("",), (None,)], "name string")
    cases = {
        "Velmora, VE": "velmora", "Velmorans": None, "ＶＥＬＭＯＲＡ": "velmora", "near Port \tVelmora!": "port velmora",
        "a(x)": None, "a (x)": "(x)", "": None, "velmora2 velmora": "velmora", "²velmora": None,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "location string")
    assert {row.location: row.place for row in resolve_locations(rows, names).collect()} == cases


def test_related_hashtags(spark, mid_dir):
    authors = collections.defaultdict(set)
    for post in model.valid(model.posts_of_messages(read_rows(mid_dir, "post_messages"))):
        if post["user_id"] is not None:
            for tag in model.hashtag_tokens(post["text"]):
                authors[tag].add(post["user_id"])
    authors = {tag: who for tag, who in authors.items() if len(who) >= 5}
    expected = []
    for tag, who in authors.items():
        near = [(-len(who & them) / len(who | them), other.encode(), other, len(who & them)) for other, them in authors.items() if other != tag and who & them]
        expected += [(tag, rank, other, n, -s) for rank, (s, _, other, n) in enumerate(sorted(near)[:10], 1)]
    found = [tuple(row) for row in I.related_hashtags(spark, mid_dir).collect()]
    assert expected and sorted(found) == sorted(expected)


def test_topics_keep_subjects_apart(spark):
    """Posts made up for the test, each about one of two subjects."""
    dice = random.Random(1)
    words = {name: [f"{name}{n}" for n in range(60)] for name in ("ship", "bread")}
    rows = [(str(n), " ".join(dice.sample(words["ship" if n % 3 else "bread"], 5)) + " https://ship1.example @bread2") for n in range(900)]
    rows += [("none", None), ("dots", "..."), ("short", "a b")]
    found = post_topics(spark.createDataFrame(rows, "post_id string, text string"), topics=2).collect()
    subjects = {row.topic: {word.rstrip("0123456789") for word in row.words} for row in found}
    assert sorted(map(sorted, subjects.values())) == [["bread"], ["ship"]]
    posts = {min(subjects[row.topic]): row.posts for row in found}
    assert sum(posts.values()) == 900 and abs(posts["ship"] - 600) < 30
    for row in found:
        assert row.name == ", ".join(row.words[:3]) and (int(row.example_post_id) % 3 > 0) == (subjects[row.topic] == {"ship"})
    assert post_topics(spark.createDataFrame([], "post_id string, text string")).count() == 0


def test_topics_read_each_text_once(spark):
    """However many steps the topics take, a post's text is split into words once."""
    read = spark.sparkContext.accumulator(0)

    def text_of(n):
        read.add(1)
        return " ".join(f"{'ship' if n % 3 else 'bread'}{(n + k) % 59}" for k in range(5))

    posts = spark.range(300).select(F.col("id").cast("string").alias("post_id"), F.udf(text_of, "string").asNondeterministic()("id").alias("text"))
    assert sum(row.posts for row in post_topics(posts, topics=2).collect()) == 300
    assert read.value == 300


def test_topics_of_single_posts():
    """Each of the posts worked on together ends where its own words hold its topic weights in place."""
    def digamma(x):
        return (math.lgamma(x * 1.0001) - math.lgamma(x * 0.9999)) / (x * 0.0002)

    dice = np.random.default_rng(5)
    typical, prior = T._typical_of(dice.gamma(0.3, 50, (200, 4)) + 0.25), np.full(4, 0.25)
    posts = [sorted(dice.choice(200, size, replace=False).tolist()) for size in (1, 2, 3, 9, 10, 11, 60, 150) for _ in range(5)]
    seen = set()
    for places, _, _, weights in T._settled(pa.array(posts, pa.list_(pa.int32())), typical, prior):
        for place, found in zip(places, weights, strict=True):
            rows, shares = typical[posts[place]].astype(float), np.exp([digamma(float(x)) for x in found])
            then = prior + shares * (rows / (rows @ shares)[:, None]).sum(axis=0)
            assert np.abs(then - found).mean() < 1.1 * T.SETTLED
            seen.add(int(place))
    assert seen == set(range(len(posts)))
