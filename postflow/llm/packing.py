"""Packing tokenised documents into fixed training windows by the sum-of-squares rule.

Documents are placed as they come. Of all fill levels that a piece would still fit, and an empty
window, it goes where the sum of squared numbers of partially filled windows per level ends up
smallest. That keeps windows of every level few, so that most of them get filled exactly. A
document longer than a window first fills windows of its own. When the documents end, what is
still open is poured together, and the last window is cut at powers of two, lengths that need no
padding. Each task packs the documents it reads, without moving any text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

WINDOW = 1024
# Text split of the byte-level vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White-space runs beyond this length are encoded in parts: the split pattern backtracks in them.
LONG_BLANKS = re.compile(r"\s{20000,}")
RESULT = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
BATCH_PIECES = 4096


@dataclass
class Piece:
    """Consecutive token ids of one document, in one window."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[:length], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[length:], self.doc_tokens),
        )


class SumOfSquares:
    """Open windows by fill level, and the choice of the next one."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def level_for(self, size: int) -> int:
        """The fill level (0: a new window) at which ``size`` more tokens cost least.

        Taking a window away from level h changes the sum of squares by 1 - 2 N(h), and adding it
        at level h + size by 2 N(h + size) + 1; empty and full windows do not count.
        """
        levels = self.window - size + 1
        gain = 2 * self.counts[size:] + 1
        gain[-1] = 0
        cost = gain + 1 - 2 * self.counts[:levels]
        cost[0] = gain[0]
        cost[1:][self.counts[1:levels] == 0] = np.iinfo(np.int64).max
        return int(len(cost) - 1 - np.argmin(cost[::-1]))

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; the window's pieces if that fills it."""
        size = len(piece.ids)
        level = self.level_for(size)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.open[level + size].append(pieces)
        self.counts[level + size] += 1
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """What is still open, poured into full windows and at last into powers of two."""
        pieces = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        self.open, self.counts[:] = [[] for _ in range(self.window)], 0
        left = sum(len(piece.ids) for piece in pieces)
        pieces.reverse()
        while left:
            size = self.window if left >= self.window else 1 << left.bit_length() - 1
            left -= size
            filled = []
            while size:
                piece = pieces.pop()
                if len(piece.ids) > size:
                    piece, later = piece.cut(size)
                    pieces.append(later)
                filled.append(piece)
                size -= len(piece.ids)
            yield filled


class Encoder:
    """Token ids of texts, the same as the tokenizer library's, several times faster.

    The byte-pair merges of a byte-level vocabulary follow from the order of its ids, so the
    quicker library can encode from the same file. Its text split gives up on very long runs of
    blanks; texts with such a run go to the tokenizer library itself.
    """

    def __init__(self, tokenizer_path: str):
        self.library = Tokenizer.from_file(tokenizer_path)
        special = {token.content: number for number, token in self.library.get_added_tokens_decoder().items()}
        shown = byte_characters()
        ranks = {
            bytes(shown[char] for char in token): number
            for token, number in self.library.get_vocab(with_added_tokens=False).items() if token not in special
        }
        self.fast = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        if LONG_BLANKS.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(others)}


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    if tokenizer_path not in _encoders:
        _encoders[tokenizer_path] = Encoder(tokenizer_path)
    return _encoders[tokenizer_path]


def with_token_counts(docs: DataFrame, tokenizer_path: str, name: str) -> DataFrame:
    """``docs`` with the number of tokens of each ``text`` as column ``name``; null texts have none."""
    schema = StructType([*docs.schema.fields, StructField(name, LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).ids
        for batch in batches:
            counts = [len(encode(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, schema)


def pack(documents: Iterator[tuple[object, np.ndarray]], window: int = WINDOW) -> Iterator[list[Piece]]:
    """Windows, as lists of pieces, that hold every id of ``documents`` (doc_id, ids) once."""
    levels = SumOfSquares(window)
    for doc_id, ids in documents:
        piece = Piece(doc_id, 0, ids, len(ids))
        while len(piece.ids) > window:
            full, piece = piece.cut(window)
            yield [full]
        filled = levels.place(piece) if len(piece.ids) else None
        if filled:
            yield filled
    yield from levels.rest()


def packed_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """All documents as token ids, packed into windows of at most ``window`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. Each document is its text's ids with
    ``end_id`` behind them; a null or empty text is ``end_id`` alone. Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence
    and, unless ``with_ids`` is off, the ``ids`` themselves. Repeated rows are packed each on its own. An empty table gives no pieces.
    ``tokenizer_path`` is the tokenizer's JSON file, at the same path on every machine.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(RESULT + ", ids array<int>" * with_ids).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).ids
        documents = (
            (doc_id.as_py(), np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4"))
            for batch in batches for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
        )
        # A task that runs again reads the same rows and gives its windows the same numbers.
        first = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        for number, pieces in enumerate(pack(documents, window)):
            offset = 0
            for piece in pieces:
                length = len(piece.ids)
                rows.append((piece.doc_id, piece.start, length, zlib.crc32(piece.ids.tobytes()), piece.doc_tokens, first + number, offset, piece.ids)[:len(arrow)])
                offset += length
            if len(rows) >= BATCH_PIECES:
                yield as_batch(rows)
                rows = []
        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, type=field.type) for column, field in zip(columns, arrow, strict=True)], schema=arrow
        )

    return docs.select("doc_id", "text").mapInArrow(run, schema)
