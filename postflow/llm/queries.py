"""The corpus jobs as queries over a folder of tables (documents, labels).

Each takes a session and the folder and returns one row per document, or per piece of one.
Folds by the CRC-32 of the document id keep some rows out of training, to measure models on.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import decontamination, exact_dedup, language_id, language_model, near_dedup, packing, personal_data, quality_model, quality_rules, ranked_search, source_mixing, token_counts
from postflow.llm.texts import remainder

TOKEN_LIMIT = 2048
GOOD_QUALITY = 0.7

# The production mixture: curated sources first, the open crawl last, English at three times the
# weight of any other language, and 60 % of all tokens to be taken, each document once.
MIXTURE = source_mixing.Mixture(
    domains={"src0": "crawl"}
    | {f"src{n}": "reference" for n in range(1, 7)}
    | {f"src{n}": "community" for n in range(7, 13)},
    weights={"domain": {"reference": 4.0, "community": 3.0, "other": 2.0, "crawl": 1.0}, "lang": {"en": 3.0}},
    budget_share=0.6,
    max_epochs=1,
    seed=17,
)

# The same for a longer run, in which a small source may be read up to four times to reach its target.
REPEATING = replace(MIXTURE, max_epochs=4)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for blanks, and which of each stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents that name theirs."""
    docs = table(spark, data_dir, "documents")
    model = language_id.train(docs.where(remainder("doc_id", 3) != 1))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and where to cut it to stay within the limit."""
    counts = token_counts.token_prefixes(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), TOKEN_LIMIT)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "budget_chars")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of quality rules with the verdicts of the base and the current policy."""
    ledger = quality_rules.rule_ledger(table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails("base-1").alias("base_failed"),
        (~quality_rules.fails("prose-1")).alias("kept"),
        "failed_rules",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a long training run takes each document, by its tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    counted = packing.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"), "n_tokens")
    return source_mixing.mix_sources(counted, REPEATING, F.col("n_tokens"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality, learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    net = quality_model.train(docs, labels.where(remainder("doc_id", 4) != 2))
    scores = quality_model.score_quality(docs, net)
    return scores.select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score",
        F.when(F.col("score") >= GOOD_QUALITY, 1).otherwise(0).alias("predicted"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability, by word frequency and by the log-bilinear model."""
    scored = language_model.text_likelihoods(table(spark, data_dir, "documents"), remainder("doc_id", 5) != 1)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _named(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = table(spark, data_dir, "documents")
    found = personal_data.personal_data(docs, personal_data.train(docs))
    counts = [F.expr(f"size(filter(patterns, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_named("patterns").cast("binary"), 256).alias("base_sha256"), _named("spans").alias("spans")
    )


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training windows of 1,024 tokens."""
    docs = table(spark, data_dir, "documents")
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a benchmark item, and which items it repeats."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
