"""The training corpus, from raw documents to packed windows, in five stages.

Every stage takes a session, the documents left by the stage before and the folder of tables.
``run`` writes each stage's result to the session's shared checkpoint folder and reads it again,
so that a lost machine costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.llm import exact_dedup, language_id, near_dedup, packing, source_mixing
from postflow.llm.queries import MIXTURE, table, tokenizer_file
from postflow.llm.texts import without_rows
from postflow.workspace import materialize, run_folder


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter and ambiguous ones go.

    Each row is judged by itself, whatever its id. An empty table stays empty.
    """

    def unknown(rows: DataFrame) -> DataFrame:
        found = language_id.identify_languages(rows, language_id.train(rows))
        return found.where("lang_pred = 'und' OR ambiguous")

    return without_rows(docs, unknown)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.without_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the production mixture takes, by their tokens."""
    return source_mixing.mixed_documents(docs, MIXTURE, tokenizer_file("byte_bpe_50k.json"))


def packed_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token windows ready for training, one row per piece with its ids."""
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", dissimilar_texts),
    ("source mixing", mixed_sources),
    ("packing", packed_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), run_folder(spark, name.replace(" ", "-").lower()))
    return docs
