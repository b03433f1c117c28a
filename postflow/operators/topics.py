"""What posts talk about: topics from a latent Dirichlet allocation over their words.

Topics are learned by online variational Bayes (Hoffman, Blei and Bach, 2010). Each step reads one part of
the posts, spread over the tasks; they work out the topics of many posts at once and add up by word what they
find. Posts are split into words once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.workspace import materialize, run_folder

# Links and mentions say little about what a post is about.
NO_TOPIC = r"https?://\S+|@\w+|^RT "
BETWEEN_WORDS, SHORTEST = r"[^\p{L}\p{N}#]+", 3
# A word counts if at least so many posts and at most this share of them have it.
LEAST_POSTS, COMMON = 5, 0.1
WORDS, NAMED_BY = 20_000, 8
# Each step learns from one part of the posts; every part is read six times.
PARTS, STEPS = 5, 30
# How much a step counts: (OFFSET + step) ** -DECAY.
OFFSET, DECAY = 1024, 0.51
# A post's topics are settled when their weights move by no more than this on average. Single precision
# can't tell this of posts with more words than ROUNDED; there it grows with their number.
SETTLED, ROUNDED = 1e-3, 400
# Weights creep towards their end, so every third move is made six times as long, up to so many moves.
EVERY, LONGER, HURRIED = 3, 6, 60
# Posts are worked on together if their numbers of words differ by less than this factor, up to so many words.
ALIKE, TOGETHER = 1.4, 12_000


def post_topics(posts: DataFrame, topics: int = 12, seed: int = 7) -> DataFrame:
    """The ``topics`` of ``posts`` (post_id, text), each named by its typical words.

    Returns ``topic``, ``name``, ``words`` (most typical first), ``posts`` (those mainly about it) and
    ``example_post_id``, the post most clearly about it. Posts without a usable word have no topic, and
    a topic that no post is mainly about is left out. Only
    the vocabulary, at most ``WORDS`` words, and the topics reach the driver.
    """
    spark = posts.sparkSession
    text = F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), NO_TOPIC, " "))
    words = F.array_distinct(F.filter(F.split(text, BETWEEN_WORDS), lambda word: F.length(word) >= SHORTEST))
    run = run_folder(spark, "topics")
    usable = materialize(posts.select("post_id", words.alias("words")), f"{run}/words").where(F.size("words") > 0)
    total = usable.count()
    vocabulary = _vocabulary(usable, total) if total >= LEAST_POSTS / COMMON else []
    if not vocabulary:
        return spark.createDataFrame([], "topic int, name string, words array<string>, posts long, example_post_id string")
    numbered = materialize(_numbered(usable, vocabulary), f"{run}/numbered")
    weights, prior = _learned(numbered, len(vocabulary), topics, seed)
    # Typical words are frequent in a topic and more so than in all of them together.
    share, overall = weights / weights.sum(axis=0), weights.sum(axis=1, keepdims=True) / weights.sum()
    typical = np.argsort(-share * np.log(share / overall), axis=0)[:NAMED_BY].T
    described = [(topic, [vocabulary[i] for i in order]) for topic, order in enumerate(typical)]
    counted = _main_topics(numbered, _typical_of(weights), prior).groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"), F.max_by("post_id", F.struct("share", "post_id")).alias("example_post_id")
    )
    names = spark.createDataFrame(described, "topic int, words array<string>")
    return names.join(counted, "topic").select(
        "topic", F.array_join(F.slice("words", 1, 3), ", ").alias("name"), "words", "posts", "example_post_id"
    )


def _vocabulary(usable: DataFrame, total: int) -> list[str]:
    """The words that count, those of most posts first."""
    counts = usable.select(F.explode("words").alias("word")).groupBy("word").count()
    counting = counts.where(F.col("count").between(LEAST_POSTS, COMMON * total))
    return [row.word for row in counting.orderBy(F.desc("count"), "word").limit(WORDS).collect()]


def _numbered(usable: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Posts with a word of the vocabulary: their part, and the places of their words in it."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            words = batch["words"]
            places = pc.index_in(words.flatten().cast(pa.string()), value_set=known)
            found = places.is_valid()
            sizes = np.bincount(pc.list_parent_indices(words).filter(found).to_numpy(), minlength=len(words))
            starts = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            lists = pa.ListArray.from_arrays(starts, places.filter(found))
            yield pa.RecordBatch.from_arrays([batch["post_id"], batch["part"], lists], ["post_id", "part", "words"]).filter(pa.array(sizes > 0))

    part = F.pmod(F.xxhash64("post_id", "words"), F.lit(PARTS)).cast("int")
    kind = usable.schema["post_id"].dataType.simpleString()
    return usable.select("post_id", part.alias("part"), "words").mapInArrow(number, f"post_id {kind}, part int, words array<int>")


def _learned(numbered: DataFrame, words: int, topics: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each word (row) in each topic, and the prior weights of the topics in a post."""
    posts = {row.part: row["count"] for row in numbered.groupBy("part").count().collect()}
    weights = np.random.default_rng(seed).gamma(100, 0.01, (words, topics))
    prior = np.full(topics, 1 / topics)
    for step in range(1, STEPS + 1):
        part = step % PARTS
        if part not in posts:
            continue
        found, logs = _sums(numbered.where(F.col("part") == part), _typical_of(weights), prior)
        rate = (OFFSET + step) ** -DECAY
        weights = (1 - rate) * weights + rate * (found * sum(posts.values()) / posts[part] + 1 / topics)
        prior = _nearer_prior(prior, logs / posts[part], rate)
    return weights, prior


def _sums(part: DataFrame, typical: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Over the posts of ``part``: how often each word stands for each topic, and the sum of the topics' expected logarithms."""
    words, topics = typical.shape
    names = [f"topic{n}" for n in range(topics)]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row holds the logarithms.
        sums = np.zeros((words + 1, topics))
        for batch in batches:
            places, stands = [], []
            for _, ids, rows, weights in _settled(batch["words"], typical, prior):
                shares = _exp_log(weights)
                stands.append((rows * shares[:, None] / _fit(rows, shares)).reshape(-1, topics))
                places.append(ids.ravel())
                sums[words] += (_digamma(weights) - _digamma(weights.sum(axis=1, keepdims=True))).sum(axis=0, dtype=float)
            if places:
                at, stood = np.concatenate(places), np.concatenate(stands)
                for topic in range(topics):
                    sums[:words, topic] += np.bincount(at, stood[:, topic], words + 1)[:words]
        some = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(pa.array(column) for column in sums[some].T)], ["word", *names])

    found = part.select("words").mapInArrow(add_up, ", ".join(["word int", *(f"{name} double" for name in names)]))
    table = found.groupBy("word").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    sums = np.zeros((words + 1, topics))
    sums[table["word"].to_numpy()] = np.column_stack([table[name].to_numpy() for name in names])
    return sums[:words], sums[words]


def _main_topics(numbered: DataFrame, typical: np.ndarray, prior: np.ndarray) -> DataFrame:
    """Each post's main topic and its share."""

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic, share = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for posts, _, _, weights in _settled(batch["words"], typical, prior):
                topic[posts], share[posts] = weights.argmax(axis=1), weights.max(axis=1) / weights.sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["post_id"], pa.array(topic), pa.array(share)], ["post_id", "topic", "share"])

    kind = numbered.schema["post_id"].dataType.simpleString()
    return numbered.select("post_id", "words").mapInArrow(choose, f"post_id {kind}, topic int, share double")


def _settled(words: pa.ListArray, typical: np.ndarray, prior: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The topic weights of posts, in groups of like length.

    Yields the posts' places in ``words``, their words (short posts are filled up with a word that
    no topic has), these words' rows of ``typical``, and the posts' topic weights.
    """
    flat, sizes = words.flatten().to_numpy(), words.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    typical = np.vstack([typical, np.zeros_like(typical[:1])])
    prior = prior.astype(np.float32)
    order = np.argsort(sizes, kind="stable")
    ordered, at = sizes[order], 0
    while at < len(order):
        end = min(np.searchsorted(ordered, ordered[at] * ALIKE, "right"), at + max(1, TOGETHER // ordered[at]))
        posts, at = order[at:end], end
        size = sizes[posts][:, None]
        place = np.arange(size.max())
        ids = np.where(place < size, flat[np.minimum(starts[posts][:, None] + place, len(flat) - 1)], len(typical) - 1)
        rows = typical[ids]
        weights = (prior + size / len(prior)).astype(np.float32)
        least = SETTLED * max(1, len(place) / ROUNDED)
        moving, now, those, moves = np.arange(len(posts)), weights, rows, 0
        while len(moving):
            moves += 1
            shares = _exp_log(now)
            fit = _fit(those, shares)
            then = prior + shares * np.matmul((1 / fit).transpose(0, 2, 1), those)[:, 0]
            moved = np.abs(then - now).mean(axis=1) > least
            # Taking settled posts out costs a copy of the others, so it waits until there are some.
            if np.count_nonzero(moved) <= 0.7 * len(moving):
                weights[moving[~moved]] = then[~moved]
                moving, now, then, those = moving[moved], now[moved], then[moved], those[moved]
            now = np.maximum(now + LONGER * (then - now), prior) if moves % EVERY == 0 and moves < HURRIED else then
        yield posts, ids, rows, weights


def _typical_of(weights: np.ndarray) -> np.ndarray:
    """How strongly each word speaks for each topic, 1 for the topic it speaks for most."""
    logs = _digamma(weights) - _digamma(weights.sum(axis=0))
    return np.exp(logs - logs.max(axis=1, keepdims=True)).astype(np.float32)


def _nearer_prior(prior: np.ndarray, logs: np.ndarray, rate: float) -> np.ndarray:
    """``prior`` after part of a Newton step towards the one that fits the mean logarithms ``logs`` best."""
    slope = _digamma(prior.sum()) - _digamma(prior) + logs
    bend = -_trigamma(prior)
    shift = (slope / bend).sum() / (1 / _trigamma(prior.sum()) + (1 / bend).sum())
    nearer = prior - rate * (slope - shift) / bend
    return nearer if (nearer > 0).all() else prior


def _fit(rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """How well each word fits its post's topics; never zero, not even for the word that fills up."""
    return np.matmul(rows, shares[:, :, None]) + np.float32(1e-30)


def _exp_log(weights: np.ndarray) -> np.ndarray:
    """Topic shares by their expected logarithms, but for a factor of each post."""
    return np.exp(np.maximum(_digamma(weights), -60))


def _digamma(x: np.ndarray) -> np.ndarray:
    """The digamma function of positive ``x``, to about six digits."""
    ends, y = x * (x + 3), 1 / (x + 4)
    return -np.log(y) - y * (0.5 + y * (1 / 12 - y * y / 120)) - (2 * x + 3) * (2 * ends + 2) / (ends * (ends + 2))


def _trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the digamma function at positive ``x``, to about five digits."""
    y = 1 / (x + 4)
    return sum(1 / (x + n) ** 2 for n in range(4)) + y * (1 + y * (0.5 + y * (1 / 6 - y * y / 30)))
