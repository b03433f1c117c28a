"""Exact duplicates by content-defined chunk recipes.

A text, without its blanks, is cut at marks of its own content: a chunk ends at the first full
stop after ``CHUNK`` characters. Equal texts therefore have equal chunks, and a passage that
texts share soon falls into the same chunks in each. Every chunk gets a 128-bit identifier. The
chunks are deduplicated once over the whole corpus to verify that no identifier stands for two
different chunks; if one does, all chunks are numbered anew with the next seed. From then on
only recipes move, the ordered identifiers of a text's chunks: two texts are equal exactly when
their recipes are, and a document of any length is compared in 16 bytes per chunk.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.texts import squeezed, text_or_empty, without_rows
from postflow.workspace import checkpointed

CHUNK = 512
# A chunk of a text without full stops ends after this many further characters.
OVERRUN = 1536


def chunks(text: Column) -> Column:
    """The chunks of a text in order; none for an empty text."""
    pattern = rf"(?s).{{1,{CHUNK}}}+[^.]{{0,{OVERRUN}}}+\.?"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_id(chunk: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(chunk, F.lit(seed)).alias("b"))


def _ambiguous(texts: DataFrame, seed: int) -> bool:
    """Whether an identifier stands for two different chunks anywhere in ``texts``."""
    pieces = texts.select(F.explode(chunks(F.col("squeezed"))).alias("chunk"))
    distinct = pieces.select(chunk_id(F.col("chunk"), seed).alias("id"), "chunk").distinct()
    return not distinct.groupBy("id").count().where("count > 1").isEmpty()


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """(doc_id, chars, text_sha256, recipe) of every row; recipes are equal when the texts are."""
    texts = docs.select(
        "doc_id",
        F.length(text_or_empty()).alias("chars"),
        squeezed(text_or_empty()).alias("squeezed"),
    )
    for seed in count():
        if not _ambiguous(texts, seed):
            return checkpointed(texts.select(
                "doc_id",
                "chars",
                F.sha2(F.col("squeezed").cast("binary"), 256).alias("text_sha256"),
                F.transform(chunks(F.col("squeezed")), lambda c: chunk_id(c, seed)).alias("recipe"),
            ))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal apart from blanks.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``keep_id`` (the group's longest original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without blanks.

    A null text counts as empty, and all empty texts form one group. Rows that repeat a doc_id
    count one by one in ``group_size`` and share its fate; a null doc_id is kept only where its
    group has no other row as long. An empty table gives an empty result.
    """
    recipes = chunk_recipes(docs)
    # Partial aggregation leaves one row per group and task, so a group may hold most rows.
    # Stored, they are joined by a shuffle of their own, in which Spark can split a large group.
    groups = checkpointed(recipes.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("order"), F.col("doc_id").isNull(), "doc_id"))["doc_id"].alias("keep_id"),
    ))
    return recipes.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the longest as written; all columns stay.

    Rows are told apart by their place, so null and repeated ids cost no document. All empty and
    null texts are one group, and a row that is there twice stays once. An empty table stays empty.
    """
    return without_rows(docs, lambda rows: exact_duplicates(rows).where(~F.col("kept")))
