"""The documents that match each query item best, by a pipeline over owners of terms.

Terms are dealt to a few owners. Documents are cut into slices of bounded size, and each slice has
a bundle of items with their sparse accumulators: the score so far of each document that shares a
term. A bundle goes from owner to owner; at each it meets the owner's postings of its slice and
adds their contributions. After the last owner each slice gives its best documents, and the best of
those are the result. Scores are integers, so the order of the additions doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.postings import item_words, term_counts, terms_of
from postflow.workspace import materialize, run_folder

OWNERS = 3
# Documents in a slice and items in a bundle, as powers of two: they bound a task's memory.
SLICE_BITS = 13
BUNDLE_BITS = 8
# Parts of the length normalisation that are fixed and that grow with a document's length, in %.
FIXED_LENGTH, RELATIVE_LENGTH = 25, 75

BUNDLES = "slice long, bundle long, item long, terms array<long>, weights array<long>, docs array<int>, scores array<long>"
BUNDLE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("slice", "bundle", "item")]
    + [(name, pa.list_(kind)) for name, kind in (("terms", pa.int64()), ("weights", pa.int64()), ("docs", pa.int32()), ("scores", pa.int64()))]
)
BEST = "item long, doc_id long, score long"


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.empty(0, int)]), type=kind))


def _accumulated(bundle: pa.Table, owned: pa.Table) -> np.ndarray:
    """Score of each item (row) and document of the slice (column) after this owner."""
    scores = np.zeros((bundle.num_rows, 1 << SLICE_BITS), np.int64)
    order = np.argsort(owned["term"].to_numpy(), kind="stable")
    terms, docs, shares = (owned[name].to_numpy()[order] for name in ("term", "doc", "share"))
    different = np.unique(terms)
    starts, ends = (np.searchsorted(terms, different, side) for side in ("left", "right"))
    spans = {term: slice(a, b) for term, a, b in zip(different.tolist(), starts.tolist(), ends.tolist(), strict=True)}
    for i, item in enumerate(bundle.select(["terms", "weights"]).to_pylist()):
        scores[i, bundle["docs"][i].values.to_numpy()] = bundle["scores"][i].values.to_numpy()
        for term, weight in zip(item["terms"], item["weights"], strict=True):
            if span := spans.get(term):
                scores[i, docs[span]] += weight * shares[span]
    return scores


def _add_owner(bundle: pa.Table, owned: pa.Table) -> pa.Table:
    """The bundle with the contributions of one owner's postings."""
    scores = _accumulated(bundle, owned)
    docs = [np.flatnonzero(row) for row in scores]
    query = bundle.drop_columns(["docs", "scores"])
    found = [_lists(docs, pa.int32()), _lists([row[at] for row, at in zip(scores, docs, strict=True)], pa.int64())]
    return pa.Table.from_arrays([*query.columns, *found], names=BUNDLE_SCHEMA.names).cast(BUNDLE_SCHEMA)


def _select_best(depth: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(bundle: pa.Table, named: pa.Table) -> pa.Table:
        """Each item's ``depth`` best documents of the slice; equal scores by id, nulls last."""
        ids = np.full(1 << SLICE_BITS, np.iinfo(np.int64).max)
        known = np.zeros(1 << SLICE_BITS, bool)
        docs = named["doc"].to_numpy()
        known[docs] = named["doc_id"].is_valid().to_numpy()
        ids[docs[known[docs]]] = named["doc_id"].drop_null().to_numpy()
        items, found, scores = [], [], []
        for item, at, score in zip(bundle["item"].to_pylist(), bundle["docs"], bundle["scores"], strict=True):
            at, score = at.values.to_numpy(), score.values.to_numpy()
            first = np.lexsort((ids[at], -score))[:depth]
            items += [item] * len(first)
            found += [int(ids[doc]) if known[doc] else None for doc in at[first]]
            scores += score[first].tolist()
        columns = [pa.array(values, pa.int64()) for values in (items, found, scores)]
        return pa.Table.from_arrays(columns, names=["item", "doc_id", "score"])

    return best


def best_documents(docs: DataFrame, items: DataFrame, depth: int = 10) -> DataFrame:
    """The ``depth`` best documents of each item, by how often they hold its rarer terms.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; other columns
    are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. An item's term
    counts as often as the item repeats it, and more the fewer documents have it; in a document it
    counts less the more often it came before and the longer the document is. Only scores above 0
    are returned; equal scores come by ascending id.

    Null and empty texts match nothing. Repeated documents each take a rank, null ids come last
    among equals, and repeated items are each ranked by themselves. Empty tables give an empty
    result.
    """
    run = run_folder(docs.sparkSession, "ranked-search")
    spots = materialize(item_words(items), f"{run}/items")
    terms = materialize(terms_of(spots), f"{run}/terms")
    index = materialize(term_counts(docs, terms), f"{run}/postings")
    corpus = index.where("times = 0 AND n_words > 0").agg(F.count(F.lit(1)), F.sum("n_words")).first()
    n_docs, n_terms = corpus[0], corpus[1] or 1
    length = f"({FIXED_LENGTH} + ({RELATIVE_LENGTH} * CAST(n_words AS LONG) * {n_docs}L) DIV {n_terms}L)"
    places = index.select(
        F.shiftright("row", SLICE_BITS).alias("slice"), F.col("row").bitwiseAND((1 << SLICE_BITS) - 1).cast("int").alias("doc"),
        "doc_id", "term", "times", F.expr(f"(1000000000L * times) DIV (1000L * times + 8 * {length})").alias("share"),
    )
    rarity = index.where("times > 0").groupBy("term").agg(
        F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.count(F.lit(1)) + 1))).alias("rarity")
    )
    wanted = spots.join(terms, "word").groupBy("item", "item_id", "term").count().join(rarity, "term").where("rarity > 0")
    wanted = materialize(wanted.select(
        "item", "item_id", "term", (F.col("count") * F.col("rarity")).alias("weight"),
        F.shiftright("item", BUNDLE_BITS).alias("bundle"), F.pmod(F.xxhash64("term"), F.lit(OWNERS)).alias("owner"),
    ), f"{run}/weights")
    queries = wanted.groupBy("bundle", "item").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    named = places.where("times = 0").select("slice", "doc", "doc_id")
    bundles = named.select("slice").distinct().crossJoin(queries).select(
        "slice", "bundle", "item", "terms", "weights",
        F.array().cast("array<int>").alias("docs"), F.array().cast("array<long>").alias("scores"),
    )
    for owner in range(OWNERS):
        owned = places.join(wanted.where(F.col("owner") == owner).select("term", "bundle").distinct(), "term")
        bundles = bundles.groupBy("slice", "bundle").cogroup(
            owned.select("slice", "bundle", "doc", "term", "share").toDF("of_slice", "of_bundle", "doc", "term", "share").groupBy("of_slice", "of_bundle")
        ).applyInArrow(_add_owner, BUNDLES)
    names = named.crossJoin(wanted.select("bundle").distinct()).select("slice", "bundle", "doc", "doc_id").toDF("of_slice", "of_bundle", "doc", "doc_id")
    best = bundles.groupBy("slice", "bundle").cogroup(names.groupBy("of_slice", "of_bundle")).applyInArrow(_select_best(depth), BEST)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ))
    return ranked.where(F.col("rank") <= depth).join(wanted.select("item", "item_id").distinct(), "item").select(
        "item_id", "rank", "doc_id", "score"
    )
