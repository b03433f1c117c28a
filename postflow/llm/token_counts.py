"""Exact token counts of every prefix of a text, for a byte-pair tokenizer with word ends.

The last token of a prefix is the one whose removal leaves a shorter prefix that it can follow:
byte-pair encoding keeps two neighbouring tokens exactly when it also yields them from their
joined text alone. One pass of dynamic programming over a word therefore gives the count of each
of its prefixes. A text's table is the row of its words' tables. It holds one signed byte per
character, the change of the count by that character, and answers how many tokens a cut text has,
or where to cut it for a budget, without encoding anything again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from postflow.llm.texts import Worker, map_texts

WORD_END = "</w>"
# A worker keeps the tables of this many different words before it starts afresh.
KEPT_WORDS = 400_000
# Words with the same first characters share the tables of these, so many if they can.
STEMS = (10, 8, 6)
KEPT_STEMS = 80_000
# A token longer than this is looked for only where its last characters stand.
ENDING = 3
SHORT_SIZES = tuple(range(ENDING, 0, -1))
# Unicode white space. Python's own notion also has four separators that tokenizers keep as text.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pieces that are one only when whole: cut after two characters, they are two pieces.
CONTRACTIONS = {"'re", "'ve", "'ll"}
SEPARATORS = re.compile(r"[\x1c-\x1f]")
WORDS = re.compile(rf"[^{SPACES}]+")


def _sizes_by_ending(tokens: Iterable[str]) -> dict[str, tuple[int, ...]]:
    """By their last characters, the different lengths of ``tokens``, longest first.

    Lengths up to ``ENDING`` are part of every entry.
    """
    sizes: dict[str, set[int]] = {}
    for token in tokens:
        if len(token) > ENDING:
            sizes.setdefault(token[-ENDING:], set(SHORT_SIZES)).add(len(token))
    return {ending: tuple(sorted(found, reverse=True)) for ending, found in sizes.items()}


class Recent:
    """A table of what was used last: at least ``size`` entries once so many came, at most twice as many."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key: str):
        value = self.new.get(key)
        if value is None and (value := self.old.get(key)) is not None:
            self.put(key, value)
        return value

    def put(self, key: str, value) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value


class WordTables(dict):
    """By word, the change of the token count with each character, as signed bytes."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")) for pair in model["merges"]]
        self.vocabulary = model["vocab"]
        self.open_sizes = _sizes_by_ending(token for token in self.vocabulary if not token.endswith(WORD_END))
        self.closed_sizes = _sizes_by_ending(token.removesuffix(WORD_END) for token in self.vocabulary if token.endswith(WORD_END))
        self.open_model = models.BPE(self.vocabulary, merges)
        self.closed_model = models.BPE(self.vocabulary, merges, end_of_word_suffix=WORD_END)
        # The character that stands for each byte in the vocabulary, by the first text with that byte.
        as_text = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes_as_text = {}
        for char in map(chr, (*range(0x800), *range(0x800, 0xD800, 0x40), *range(0xE000, 0x110000, 0x1000))):
            self.bytes_as_text.update(zip(char.encode(), as_text.pre_tokenize_str(char)[0][0], strict=True))
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.follows: dict[tuple[str, str], bool] = {}
        self.piece_tables = Recent(KEPT_WORDS // 2)
        self.stems = Recent(KEPT_STEMS)

    def _follows(self, before: str, token: str) -> bool:
        """Whether the encoding of ``before`` and ``token`` joined is these two tokens."""
        known = self.follows.get((before, token))
        if known is None:
            closed = token.endswith(WORD_END)
            text = before + token.removesuffix(WORD_END)
            model = self.closed_model if closed else self.open_model
            known = [t.value for t in model.tokenize(text)] == ([before, token] if before else [token])
            if len(self.follows) > 4 * KEPT_WORDS:
                self.follows.clear()
            self.follows[before, token] = known
        return known

    def _piece_table(self, piece: str) -> bytes:
        """The change of a piece's token count with each of its characters."""
        known = self.piece_tables.get(piece)
        if known is not None:
            return known
        text, ends = piece, range(1, len(piece) + 1)
        if not (piece.isascii() and piece.isprintable()):
            text = piece.encode().decode("latin-1").translate(self.bytes_as_text)
            ends = list(accumulate(len(char.encode()) for char in piece))
        vocabulary, follows, known_follows = self.vocabulary, self._follows, self.follows.get
        open_sizes, closed_sizes = self.open_sizes.get, self.closed_sizes.get
        for size in STEMS:
            if stem := self.stems.get(text[:size]):
                last, counts, closed = map(list, stem)
                break
        else:
            last, counts, closed = [""], [0], []
        char_ends = set(ends)
        for end in range(len(last), len(text) + 1):
            # Only one token is right, both for a text that goes on and for one that ends here.
            ending = text[max(0, end - ENDING):end]
            for size in open_sizes(ending, SHORT_SIZES):
                start = end - size
                if start >= 0 and (token := text[start:end]) in vocabulary:
                    fits = known_follows((last[start], token))
                    if fits or fits is None and follows(last[start], token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            if end in char_ends:
                for size in closed_sizes(ending, SHORT_SIZES):
                    start = end - size
                    if start >= 0 and (token := text[start:end] + WORD_END) in vocabulary:
                        fits = known_follows((last[start], token))
                        if fits or fits is None and follows(last[start], token):
                            closed.append(counts[start] + 1)
                            break
            if end in STEMS:
                self.stems.put(text[:end], (tuple(last), tuple(counts), tuple(closed)))
        if piece in CONTRACTIONS:
            closed = [1, 2, closed[2]]
        table = bytes([count - before & 255 for before, count in zip([0, *closed], closed, strict=False)])
        self.piece_tables.put(piece, table)
        return table

    def _word_table(self, word: str) -> bytes:
        if word.isalpha():
            return self._piece_table(word)
        return b"".join(map(self._piece_table, self.pieces.findall(word)))

    def __missing__(self, word: str) -> bytes:
        lower = word.lower() if word.isascii() else word.replace("Σ", "σ").lower()
        if len(lower) == len(word) and unicodedata.is_normalized("NFC", word):
            table = self._word_table(lower)
        else:
            # Characters merge or grow when the word is normalised: each prefix on its own.
            prefixes = (unicodedata.normalize("NFC", word[:end]) for end in range(1, len(word) + 1))
            counts = [count_at(table, len(table)) for table in (self._word_table(p.replace("Σ", "σ").lower()) for p in prefixes)]
            table = bytes([count - before & 255 for before, count in zip([0, *counts], counts, strict=False)])
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = table
        return table

    def _plain_table(self, text: str) -> bytes:
        if not SEPARATORS.search(text):
            table = b"\0".join(map(self.__getitem__, text.split()))
            if len(table) == len(text):  # single blanks between the words, as nearly always
                return table
        table = bytearray(len(text))
        for word in WORDS.finditer(text):
            table[word.start():word.end()] = self[word.group()]
        return bytes(table)

    def table(self, text: str) -> bytes:
        """The change of the token count with each character of ``text``.

        A special token's string counts as that token, once it is complete.
        """
        if not any(token in text for token in self.special):
            return self._plain_table(text)
        parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
        made = []
        for at, part in enumerate(parts):
            table = np.frombuffer(self._plain_table(part), np.int8).copy()
            if at % 2:
                table[-1] = 1 - int(table[:-1].sum(dtype=np.int64))
            made.append(table.tobytes())
        return b"".join(made)


def count_at(table: bytes, chars: int) -> int:
    """Tokens of the text cut after ``chars`` characters."""
    return int(np.frombuffer(table[:chars], np.int8).sum(dtype=np.int64))


def longest_within(table: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fitting = np.flatnonzero(np.cumsum(np.frombuffer(table, np.int8), dtype=np.int64) <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


_tables: dict[str, WordTables] = {}


def word_tables(tokenizer_path: str) -> WordTables:
    """The tables of a tokenizer, shared by the tasks that run in one Python worker."""
    if tokenizer_path not in _tables:
        _tables[tokenizer_path] = WordTables(tokenizer_path)
    return _tables[tokenizer_path]


def token_prefixes(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Token counts of every document and of all its prefixes.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``budget_chars`` (characters of the longest
    prefix within ``budget`` tokens) and ``prefix_table`` for ``count_at`` and
    ``longest_within``. A null text counts as empty: no bytes, no tokens, an empty table.
    ``tokenizer_path`` is the tokenizer's JSON file, at the same path on every machine.
    """

    def make() -> Worker:
        tables = word_tables(tokenizer_path)

        def work(texts: list[str]) -> list[list]:
            made = [tables.table(text) for text in texts]
            counts = [count_at(table, len(table)) for table in made]
            cuts = [len(t) if n <= budget else longest_within(t, budget) for t, n in zip(made, counts, strict=True)]
            return [[len(text.encode()) for text in texts], counts, cuts, made]

        return work

    return map_texts(docs.select("doc_id", "text"), make, "n_bytes long, n_tokens long, budget_chars long, prefix_table binary")


def library_count(tokenizer: Tokenizer, text: str) -> int:
    """Tokens of ``text`` as the tokenizer library itself counts them, to check tables against."""
    return len(tokenizer.encode(text, add_special_tokens=False).ids)
