"""Rows of the test tables as plain Python values."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
