"""Helpers shared by the corpus operators: text columns, fixed row splits and text-wise Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.workspace import materialize, run_folder

# The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
# A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"

Worker = Callable[[list[str]], Sequence[Any]]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def squeezed(text: Column) -> Column:
    """``text`` without the characters of ``BLANKS``."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def remainder(doc_id: str, parts: int) -> Column:
    """CRC-32 of the id as text modulo ``parts``: a split of the rows that never changes."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` has a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row, and the name of that column, which ``docs`` lacks.

    Ids may be null or repeated; these keys are neither. Rows of a stored Parquet table have their
    file and place as key, whoever reads them. Other documents are stored first.
    """
    name = free_name(docs, "row_key")
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation" or not docs.inputFiles():
        docs = materialize(docs, run_folder(docs.sparkSession, "documents"))
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")
    return docs.select("*", place.alias(name)), name


def without_rows(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``dropped`` returns; all columns stay.

    ``dropped`` gets the documents with a key of their own as ``doc_id`` and returns a
    ``doc_id`` for each row to drop. Whether real ids are null or repeated makes no difference.
    """
    rows, name = keyed(docs)
    known = rows.select(F.col(name).alias("doc_id"), *(column for column in ("text", "lang", "source") if column in docs.columns))
    gone = dropped(known).select(F.col("doc_id").alias(name))
    return rows.join(gone, name, "left_anti").select(*docs.columns)


def map_texts(docs: DataFrame, make: Callable[[], Worker], fields: str) -> DataFrame:
    """Each row of ``docs`` (its last column the text) with ``fields`` instead of the text.

    ``make`` runs once per task and returns a function from a list of texts to one sequence per
    field. Other columns pass through untouched. A null text is given as the empty text.
    """
    schema = StructType(docs.schema.fields[:-1] + StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            texts = [text or "" for text in batch.column(batch.num_columns - 1).to_pylist()]
            kept = batch.columns[:-1]
            made = [
                pa.array(values, type=field.type)
                for values, field in zip(work(texts), list(arrow)[len(kept):], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*kept, *made], names=arrow.names)

    return docs.mapInArrow(run, schema)
