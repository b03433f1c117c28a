"""Postings of the corpus: where, or how often, each term of a set stands in each document.

Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. Postings are
made in document order by the tasks that read the documents, so building them moves no text.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.llm.texts import text_or_empty

# What stands between words: every ASCII character but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The same for UTF-8 bytes: what stands between words becomes a blank, A-Z become a-z.
PLAIN_BYTES = bytes(
    ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(128)
) + bytes(range(128, 256))
# Documents whose counts are handed over at a time.
COUNTED_AT_ONCE = 500


def words(text: Column) -> Column:
    """The words of ``text`` in order, as written."""
    return F.array_remove(F.split(text, BETWEEN_WORDS, -1), "")


def lowered(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def item_words(items: DataFrame) -> DataFrame:
    """One row per word of each item: ``item`` (a number of its own per row of ``items``),
    ``item_id``, ``item_words`` (how many it has), ``spot`` (from 0) and ``word``."""
    split = items.select(F.monotonically_increasing_id().alias("item"), "item_id", words(text_or_empty()).alias("words"))
    spots = split.select("item", "item_id", F.size("words").alias("item_words"), F.posexplode("words").alias("spot", "word"))
    return spots.withColumn("word", lowered(F.col("word")))


def terms_of(spots: DataFrame) -> DataFrame:
    """The different words of ``item_words`` with a number each, ``term``.

    The empty word is among them: it stands at place 0 of every document.
    """
    found = spots.select("word").union(spots.sparkSession.range(1).select(F.lit("").alias("word"))).distinct()
    return found.select("word", F.monotonically_increasing_id().alias("term"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the words of ``terms`` stand in ``docs``.

    One row per occurrence: ``row`` (a number of its own per row of ``docs``), ``doc_id``,
    ``n_words`` of the document, ``place`` (from 1) and ``term``. Each document also has one
    posting at place 0, the empty word's, so that documents without any term are present too.
    Store the result before using it twice: the row numbers belong to one run.
    """
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(text_or_empty()).alias("words"))
    placed = split.select(
        "row", "doc_id", F.size("words").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("place", "written"),
    )
    found = placed.join(terms, lowered(F.col("written")) == terms["word"])
    return found.select("row", "doc_id", "n_words", "place", "term")


def _count_words(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, COUNTED_AT_ONCE):
            docs = batch.slice(start, COUNTED_AT_ONCE)
            lengths, sizes, found, times = [], [], [], []
            for text in docs["text"].to_pylist():
                split = text.translate(PLAIN_BYTES).split()
                counts = Counter(split)
                lengths.append(len(split))
                sizes.append(len(counts) + 1)
                found.append(b"")
                found += counts
                times.append(0)
                times += counts.values()
            of = np.repeat(np.arange(docs.num_rows), sizes)
            columns = [docs["row"].take(pa.array(of)), docs["doc_id"].take(pa.array(of)), pa.array(np.array(lengths)[of], pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary()), pa.array(times, pa.int32())], schema=schema)


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often the words of ``terms`` stand in ``docs``.

    One row per document and different term: ``row`` (a number of its own per row of ``docs``),
    ``doc_id``, ``n_words`` of the document, ``term`` and ``times``. Each document also has the
    empty word, 0 times, so that documents without any term are present too. Words are counted
    where their document is read: nothing is shuffled but the terms. Store the result before
    using it twice: the row numbers belong to one run.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_or_empty().cast("binary").alias("text"))
    schema = StructType(texts.schema.fields[:2] + StructType.fromDDL("n_words int, written binary, times int").fields)
    arrow = to_arrow_schema(schema)
    counted = texts.mapInArrow(lambda batches: _count_words(batches, arrow), schema)
    found = counted.join(terms, F.col("written").cast("string") == terms["word"])
    return found.select("row", "doc_id", "n_words", "term", "times")
