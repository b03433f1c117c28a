"""Telling a post's language from its text, to fill missing or undetermined language codes.

A multinomial naive Bayes model over hashed character n-grams (1 to 3 characters, words
space-padded) learns from labelled posts with Spark ML: feature extraction is per row and
training is one distributed aggregation, so it scales with the number of posts. The model
holds one weight per language and hashed feature, a fixed size whatever the input.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The language codes the model learns and predicts.
LANGUAGES = ("en", "es", "id", "ja", "de", "fr", "pt")
FEATURES = 1 << 16


def letters(text: Column) -> Column:
    """Characters of the lower-cased text without links, mentions and digits, words padded."""
    cleaned = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"https?://\S+|@\S+|[0-9]+", " ")
    cleaned = F.regexp_replace(cleaned, r"[\s\p{Punct}]+", "  ")
    return F.split(F.concat(F.lit(" "), cleaned, F.lit(" ")), "")


def _label(lang: Column) -> Column:
    return (F.array_position(F.array(*[F.lit(c) for c in LANGUAGES]), lang) - 1).cast("double")


def _code(prediction: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in LANGUAGES]), prediction.cast("int") + 1)


def _pipeline() -> Pipeline:
    bigrams = NGram(n=2, inputCol="chars", outputCol="bigrams")
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    grams = SQLTransformer(statement="SELECT *, concat(chars, bigrams, trigrams) AS grams FROM __THIS__")
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES)
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial")
    return Pipeline(stages=[bigrams, trigrams, grams, hashed, model])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model on posts with ``text`` and a ``lang`` among ``LANGUAGES``."""
    rows = labelled.where(F.col("lang").isin(*LANGUAGES) & F.col("text").isNotNull())
    return _pipeline().fit(rows.select(letters(F.col("text")).alias("chars"), _label(F.col("lang")).alias("label")))


def predict(model: PipelineModel, posts: DataFrame, output: str = "predicted_lang") -> DataFrame:
    """``posts`` with the language code predicted from each text in column ``output``."""
    scored = model.transform(posts.withColumn("chars", letters(F.col("text"))))
    return scored.select(*posts.columns, _code(F.col("prediction")).alias(output))


def fill_language(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``posts`` with ``lang`` taken from the model where it is null or 'und'."""
    scored = predict(model, posts, "guessed_lang")
    missing = F.col("lang").isNull() | (F.col("lang") == "und")
    return scored.withColumn("lang", F.when(missing, F.col("guessed_lang")).otherwise(F.col("lang"))).drop(
        "guessed_lang"
    )
