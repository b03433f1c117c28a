"""SQL registration of the post rules, so SQL text over tables and streams can call them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from postflow.functions.text import WORD_COUNT_SQL
from postflow.functions.time import EPOCH_SECONDS_SQL


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``word_count(text STRING) INT`` and ``epoch_seconds(s STRING) BIGINT``.

    They are SQL functions with native bodies, so the optimizer inlines them and they run in
    generated code like any built-in expression, on batch tables and streams alike.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION word_count(t STRING) RETURNS INT "
        f"RETURN CAST({WORD_COUNT_SQL} AS INT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION epoch_seconds(s STRING) RETURNS BIGINT "
        f"RETURN {EPOCH_SECONDS_SQL}"
    )
