"""Deleting posts from a stored Parquet table, without a moment in which readers see half of it.

A table is a folder of Parquet files that a stream may go on landing. A deletion writes the files
that hold a deleted post anew, without it, and then a list of what was replaced and what was added;
readers apply the newest complete list to the folder. A deletion so costs as much as the files it
touches, and a repeated notice touches none. Replaced files stay until their owner removes them:
readers that started earlier still need them.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.operators.posts import decode_value
from postflow.workspace import stored_attempts

# Both lie in the table's folder; names with an underscore are no data to Spark.
LISTS, REWRITTEN = "_deletions", "_rewritten"


def deletion_notices(messages: DataFrame) -> DataFrame:
    """The ids (``post_id``, once each) named by messages ``{"delete": {"StatusId": id}}``."""
    named = F.get_json_object(decode_value("value"), "$.delete.StatusId")
    return messages.select(named.alias("post_id")).where("post_id IS NOT NULL").distinct()


def _changes(spark: SparkSession, path: str) -> tuple[int, set[str], set[str]]:
    """The number of the newest list, 0 for none, with the files it replaces and those it adds."""
    lists = stored_attempts(spark, f"{path}/{LISTS}", "version")
    if not lists:
        return 0, set(), set()
    newest = max(lists)
    rows = spark.read.schema("file string, added boolean").parquet(lists[newest]).collect()
    return newest, {row.file for row in rows if not row.added}, {row.file for row in rows if row.added}


def _named(rows: DataFrame) -> set[str]:
    """The files that ``rows`` are read from. Spark names them as URLs, but takes plain paths."""
    return {unquote(file) for file in rows.inputFiles()}


def _files(spark: SparkSession, path: str, schema: StructType, replaced: set[str], added: set[str]) -> list[str]:
    return sorted(_named(spark.read.schema(schema).parquet(path)) - replaced | added)


def read_posts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` after all deletions, with what has landed since."""
    _, replaced, added = _changes(spark, path)
    files = _files(spark, path, schema, replaced, added)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def delete_posts(spark: SparkSession, path: str, schema: StructType, notices: DataFrame) -> list[str]:
    """Remove every row whose ``post_id`` is in ``notices`` from the table at ``path``.

    Returns the files that no longer belong to the table. Rows without an id stay. One deletion at a
    time may run on a table; reads and the landing of new files may run beside it.
    """
    version, replaced, added = _changes(spark, path)
    files = _files(spark, path, schema, replaced, added)
    if not files:
        return []
    gone = notices.select("post_id").distinct()
    ids = spark.read.schema(schema).parquet(*files).select("post_id", F.input_file_name().alias("file"))
    touched = {unquote(row.file) for row in ids.join(gone, "post_id", "left_semi").select("file").distinct().collect()}
    if not touched:
        return []
    folder = f"{path}/{REWRITTEN}/{uuid.uuid4().hex}"
    spark.read.schema(schema).parquet(*touched).join(gone, "post_id", "left_anti").select(*schema.names).write.parquet(folder)
    added = added - touched | _named(spark.read.schema(schema).parquet(folder))
    listed = [(file, False) for file in replaced | touched] + [(file, True) for file in added]
    listing = spark.createDataFrame(listed, "file string, added boolean")
    listing.coalesce(1).write.parquet(f"{path}/{LISTS}/version={version + 1}/{uuid.uuid4().hex}")
    return sorted(touched)
