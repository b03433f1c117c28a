"""Passages of benchmark items in the corpus, from a positional inverted index.

The index holds the place of every benchmark term in every document. An item's window of words is
looked up from its rarest term: the postings of the two rarest, shifted by their places in the
item, are intersected first, and only documents where both stand at the right distance are asked
for the window's other terms. All steps are joins and groupings on the stored postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.postings import item_words, postings, terms_of
from postflow.workspace import materialize, run_folder

# Consecutive item words that make a window; shorter items are one window.
WINDOW_WORDS = 10
# How far a word may stand from its place for a window to count as near.
SLACK = 2


def _window_words(length: int) -> Column:
    return F.least("item_words", F.lit(length))


def _rarest_pairs(spots: DataFrame, length: int) -> DataFrame:
    """The places (``spot``, ``other``) and terms of the two rarest words of each window.

    ``spots`` has each item word's term and its ``count`` in the corpus. Windows with a word that
    the corpus lacks are left out. A window of one word is paired with itself.
    """
    ahead = Window.partitionBy("item").orderBy("spot").rowsBetween(0, length - 1)
    order = F.sort_array(F.collect_list(F.struct("count", "spot", "term")).over(ahead))
    windows = spots.select("item", "spot", "item_words", order.alias("words"))
    whole = windows.where((F.col("spot") + _window_words(length) <= F.col("item_words")) & (F.col("words")[0]["count"] > 0))
    other = F.when(F.size("words") > 1, F.get("words", F.lit(1))).otherwise(F.col("words")[0])
    return whole.select(
        "item", F.col("words")[0]["spot"].alias("spot"), F.col("words")[0]["term"].alias("term"),
        other["spot"].alias("other"), other["term"].alias("other_term"),
    ).distinct()


def _alignments(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Where an item may lie over a document: ``row``, ``item``, ``shift`` (place minus spot) and
    the ``spot`` found, with both words of a pair in place."""
    places = index.select("row", "place", "term")
    first = places.join(pairs, "term").select(
        "row", "item", "spot", (F.col("place") - F.col("spot")).alias("shift"),
        F.col("other_term").alias("term"), (F.col("place") - F.col("spot") + F.col("other")).alias("place"),
    )
    others = places.join(pairs.select(F.col("other_term").alias("term")).distinct(), "term")
    return first.join(others, ["row", "place", "term"]).select("row", "item", "shift", "spot").distinct()


def _runs(found: DataFrame, length: int) -> DataFrame:
    """Stretches of at least a window's length among the found spots of each alignment."""
    along = Window.partitionBy("row", "item", "shift").orderBy("spot")
    runs = found.withColumn("run", F.col("spot") - F.row_number().over(along))
    stretches = runs.groupBy("row", "item", "item_id", "shift", "run", "item_words").agg(
        F.min("spot").alias("first_spot"), F.max("spot").alias("last_spot")
    )
    return stretches.where(F.col("last_spot") - F.col("first_spot") + 1 >= _window_words(length))


def _matches(index: DataFrame, spots: DataFrame, length: int, slack: int) -> DataFrame:
    counts = index.groupBy("term").count()
    counted = spots.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    run = run_folder(index.sparkSession, "passages")
    pairs = materialize(_rarest_pairs(counted, length), f"{run}/pairs")
    lain = materialize(_alignments(index, pairs), f"{run}/alignments")
    # Stored, the few documents left are a table whose size Spark knows: it sends them to the
    # index where they are small, and shuffles both where they aren't.
    rows = materialize(lain.select("row").distinct(), f"{run}/rows")
    near = F.sequence(F.col("spot") - (length - 1), F.col("spot") + (length - 1))
    wanted = lain.select("row", "item", "shift", F.explode(near).alias("spot")).distinct().join(spots, ["item", "spot"])
    placed = wanted.withColumn("off", F.explode(F.sequence(F.lit(-slack), F.lit(slack)))).withColumn(
        "place", F.col("shift") + F.col("spot") + F.col("off")
    )
    there = index.select("row", "place", "term").join(rows, "row")
    found = placed.join(there, ["row", "place", "term"]).groupBy("row", "item", "item_id", "item_words", "shift", "spot").agg(
        F.min(F.abs("off")).alias("off")
    )
    found = materialize(found, f"{run}/found")
    exact = _runs(found.where("off = 0"), length).withColumn("exact", F.lit(True))
    both = exact.unionByName(_runs(found, length).withColumn("exact", F.lit(False)))
    return both.select(
        "row", "item_id", "exact",
        (F.col("shift") + F.col("first_spot")).alias("first_word"), (F.col("shift") + F.col("last_spot")).alias("last_word"),
    )


def _index(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored postings of all item terms, and the item words with their terms."""
    run = run_folder(docs.sparkSession, "positional-index")
    spots = materialize(item_words(items), f"{run}/items")
    terms = materialize(terms_of(spots), f"{run}/terms")
    return materialize(postings(docs, terms), f"{run}/postings"), materialize(spots.join(terms, "word").drop("word"), f"{run}/spots")


def benchmark_passages(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS, slack: int = SLACK) -> DataFrame:
    """Stretches of documents that repeat a benchmark item.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; other columns
    are ignored. Returns ``doc_id``, ``item_id``, ``exact``, ``first_word`` and ``last_word``
    (places in the document, from 1). Exact stretches repeat ``length`` or more consecutive item
    words, or all of a shorter item. The others allow each word but a window's two rarest to stand
    up to ``slack`` places off; every exact stretch lies in one of these too.

    Null and empty texts have no words and no passages. Repeated rows are matched one by one.
    """
    index, spots = _index(docs, items)
    names = index.where("place = 0").select("row", "doc_id")
    return _matches(index, spots, length, slack).join(names, "row").drop("row").select(
        "doc_id", "item_id", "exact", "first_word", "last_word"
    )


def contamination(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS, slack: int = SLACK) -> DataFrame:
    """How much of each document repeats benchmark items.

    Takes the columns of ``benchmark_passages``. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside exact stretches), ``items`` and ``near_items`` (different
    ids, as sorted text, of items with an exact or a near stretch).

    A null text has no words. Repeated rows and null ids each keep a row of their own. The words of
    an item without id are hit, but it is not listed. Repeated items count once. Empty tables give
    an empty result, or documents without hits.
    """
    index, spots = _index(docs, items)
    stretches = _matches(index, spots, length, slack)
    hit = stretches.where("exact").select("row", F.explode(F.sequence("first_word", "last_word")).alias("place")).distinct()
    named = stretches.groupBy("row").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("items"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("near_items"),
    )
    none = F.array().cast("array<string>")
    return (
        index.where("place = 0")
        .join(hit.groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")), "row", "left")
        .join(named, "row", "left")
        .select(
            "doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
        )
    )
