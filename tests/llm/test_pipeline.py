"""The pipeline and the registered corpus queries on small tables made here."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from postflow.llm import queries
from postflow.llm.source_mixing import Mixture, mixed_documents


def prose(language, dice, size=60):
    """Made-up words from syllables of a language of its own."""
    syllables = {"en": ["the", "an", "sh", "er", "ou", "th"], "de": ["sch", "ein", "ü", "ver", "keit", "z"]}[language]
    return " ".join("".join(dice.choices(syllables, k=dice.randint(1, 4))) for _ in range(size)) + "."


@pytest.fixture(scope="module")
def rows():
    """Documents with null and repeated ids, repeated rows and copies, made up for the test."""
    dice = random.Random(2)
    clean = [(i if i % 4 else None, prose("en" if i % 3 else "de", dice), "en" if i % 3 else "de", f"src{i % 5}") for i in range(60)]
    copied = [(None, clean[0][1], "en", "src1"), (70, clean[1][1].replace(" ", "  "), "en", "src2"), clean[2], clean[2]]
    return clean, clean + copied + [(None, None, None, None), (71, "12 34", "en", "src1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    extra = [(*row, "a", "b", "c", 7) for row in rows[1]]
    return spark.createDataFrame(
        extra, "doc_id long, text string, lang string, source string, _id string, _dropped string, _rejected string, row_number int"
    ).repartition(3)


def test_stages_keep_clean_documents(spark, rows, docs):
    clean, every = rows
    squeezed = lambda text: "".join((text or "").split())
    kept = [name for name, _ in corpus_pipeline.STAGES[:3]]
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        found = Counter(squeezed(row.text) for row in left.collect())
        assert {squeezed(text) for _, text, *_ in clean} <= set(found), name
        if name != kept[0]:
            assert set(found.values()) == {1}, name
        else:
            assert "" not in found and "1234" not in found and sum(found.values()) == len(every) - 2
        assert stage(spark, docs.where("false"), "").count() == 0


def test_mixture_takes_each_row_by_itself(docs):
    taken = Counter(map(tuple, mixed_documents(docs, Mixture(budget_share=2.0, max_epochs=2)).collect()))
    assert taken == Counter({row: 2 * n for row, n in Counter(map(tuple, docs.collect())).items()})


def test_pipeline_and_queries(spark, docs, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    ids = [row.doc_id for row in docs.collect()]
    spark.createDataFrame([(i, i % 2, 0) for i in ids if i], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    texts = [(1, docs.where("doc_id = 1").first().text), (2, "nowhere to be found in there")]
    spark.createDataFrame(texts, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and {"sequence_id", "offset", "length"} <= set(packed.columns)
    columns = {
        queries.duplicate_texts: "doc_id keep_id group_size kept text_sha256",
        queries.document_languages: "doc_id held_out lang_pred score",
        queries.document_tokens: "doc_id n_bytes n_tokens over_limit",
        queries.document_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
        queries.source_mixture: "doc_id",
        queries.similar_texts: "doc_id fingerprint component_id",
        queries.document_quality: "doc_id held_out score predicted",
        queries.document_likelihoods: "doc_id held_out n_tokens n_known train_tokens base_score score",
        queries.document_personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
        queries.contaminated_documents: "doc_id n_words n_hit n_items items_sha256 contaminated",
    }
    for query, expected in columns.items():
        found = query(spark, folder)
        assert found.columns[:len(expected.split())] == expected.split(), query.__name__
        assert Counter(row.doc_id for row in found.select("doc_id").collect()) == Counter(ids), query.__name__
    ranked = queries.benchmark_rankings(spark, folder)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"]
    assert ranked.where("item_id = 1 AND rank = 1").first().doc_id == 1
