"""Near duplicates by SimHash fingerprints, found through Golay-code fuzzy hashing.

A fingerprint of 64 bits is cut into segments of 23, 23 and 18 bits. The binary Golay code of
length 23 covers every 23-bit word within three bits of exactly one of its 4,096 codewords, so a
segment can be decoded to a codeword index, and it also takes the indices of the codewords four
bits away (none or five). Two segments that differ in at most two bits always have an index in
common.

Four differing bits spread over three segments in one of two ways, which gives the keys:

* one segment has three or more; of the other two, one is equal and one differs in at most one
  bit. The same holds for two, two and none. Keys: an index of one segment, with all bits of
  another.
* otherwise at most one segment differs in two bits and the others in at most one each, so one
  half of each is equal. Keys: an index of one segment, with a half of each other one.

Fingerprints that share a key are compared bit by bit. Only distinct fingerprints take part, so
thousands of copies of a text cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.components import connected_components
from postflow.llm.texts import Worker, map_texts, without_rows
from postflow.workspace import checkpointed

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4
# Fingerprints of a bucket that are compared in one piece.
BLOCK = 4096

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the binary Golay code of length 23.
GENERATOR = 0b101011100011
LENGTH = 23
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def simhash(text: str) -> int:
    """The 64-bit fingerprint of a text's word shingles; 0 for a text without words."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(word) + 1 for word in words]).tolist()
    span = min(SHINGLE_WORDS, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, starts[span:], strict=False)), np.uint64
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints() -> Worker:
    return lambda texts: [np.array([simhash(text) for text in texts], np.uint64).view(np.int64)]


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""
    return map_texts(docs.select("doc_id", "text"), _fingerprints, "fingerprint long")


def syndrome(word: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: 0 for codewords."""
    rest = np.asarray(word, np.int64).copy()
    for bit in range(LENGTH - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@cache
def error_patterns() -> np.ndarray:
    """By syndrome, the errors of up to four bits that lead to a codeword: one or six, else -1."""
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, int)
    for bits in range(5):
        errors = np.array([sum(1 << b for b in chosen) for chosen in combinations(range(LENGTH), bits)], np.int64)
        for error, rest in zip(errors.tolist(), syndrome(errors).tolist(), strict=True):
            table[rest, used[rest]] = error
            used[rest] += 1
    return table


def code_indices(segment: np.ndarray) -> np.ndarray:
    """The indices (12 bits) of the codewords near each 23-bit word, in rows of six; -1 for none."""
    errors = error_patterns()[syndrome(segment)]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of fingerprints; any two within ``MAX_BITS`` bits share a key."""
    unsigned = prints.view(np.uint64)
    parts = [((unsigned >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    halves = []
    for part, (_, size) in zip(parts, SEGMENTS, strict=True):
        cut = size // 2
        halves.append((part & ((1 << cut) - 1), part >> cut))
    rows, keys, table = [], [], 0
    for x in range(3):
        indices = code_indices(parts[x])
        y, z = (other for other in range(3) if other != x)
        exact = [parts[y], parts[z]] + [low << 12 | high for low in halves[y] for high in halves[z]]
        near, column = np.nonzero(indices >= 0)
        for bits in exact:
            rows.append(near)
            keys.append(table << 36 | indices[near, column] << 24 | bits[near])
            table += 1
    return np.concatenate(rows), np.concatenate(keys)


def _keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 4096):
            rows, keys = fuzzy_keys(prints[at:at + 4096])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[at:at + 4096][rows])], names=["key", "fingerprint"])


def close_links(members: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all fingerprints that ``MAX_BITS`` differing bits connect.

    A spanning forest: at most one link per member, however many pairs are close.
    """
    prints = np.unique(members)
    parent = np.arange(len(prints))
    bits = prints.view(np.uint64)
    links = []

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for at in range(0, len(prints), 256):
        near = np.bitwise_count(bits[at:at + 256, None] ^ bits[None, at:]) <= MAX_BITS
        for a, b in zip(*(ends.tolist() for ends in np.nonzero(near)), strict=True):
            a, b = root(a + at), root(b + at)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(prints[min(a, b)]), int(prints[max(a, b)])))
    return links


def _links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of rows that come ordered by key.

    A bucket of more than ``BLOCK`` rows is passed on in blocks instead, with its key and their numbers.
    """
    rest_keys, rest_prints, number = np.empty(0, np.int64), np.empty(0, np.int64), 0

    def taken(keys: np.ndarray, prints: np.ndarray, ended: bool) -> pa.RecordBatch:
        """Deals with all buckets; of a last one that may go on, it takes whole blocks only."""
        nonlocal rest_keys, rest_prints, number
        links: set[tuple[int, int]] = set()
        blocks = []
        rest_keys, rest_prints = keys[:0], prints[:0]
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, int)
        busy = np.diff(edges) > 1
        if len(busy):
            busy[0] |= number > 0
            busy[-1] |= not ended
        for bucket in np.flatnonzero(busy):
            first, last = int(edges[bucket]), int(edges[bucket + 1])
            going_on = last == len(keys) and not ended
            while last - first > BLOCK or (number and first < last and not going_on):
                blocks.append((int(keys[first]), number, prints[first:min(first + BLOCK, last)]))
                first, number = min(first + BLOCK, last), number + 1
            if going_on:
                rest_keys, rest_prints = keys[first:], prints[first:]
            else:
                links.update(close_links(prints[first:last]))
                number = 0
        rows = [(a, b, None, None, None) for a, b in links] + [(None, None, *block) for block in blocks]
        columns = zip(*rows, strict=True) if rows else [()] * 5
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=["a", "b", "key", "block", "members"]
        )

    for batch in batches:
        keys, prints = (batch.column(n).to_numpy() for n in range(2))
        yield taken(np.concatenate([rest_keys, keys]), np.concatenate([rest_prints, prints]), False)
    yield taken(rest_keys, rest_prints, True)


def _links_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocks in batch.column(0):
            members = np.concatenate([block.values.to_numpy() for block in blocks])
            ends = np.array(close_links(members), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def bucket_links(keyed: DataFrame) -> DataFrame:
    """Links (a, b) that connect all close fingerprints of each bucket of ``keyed`` (key, fingerprint).

    Every two blocks of a large bucket are compared by a task of their own, so no task holds more
    than two blocks of it, and its work is spread over the cluster.
    """
    found = checkpointed(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        _links_of, "a long, b long, key long, block long, members array<long>"
    ))
    blocks = found.where("key IS NOT NULL").select("key", "block", "members")
    counts = blocks.groupBy("key").agg(F.max("block").alias("last"))
    # Each block goes to its pairs with all other blocks of the bucket; there are two at least.
    others = F.explode(F.sequence(F.lit(0).cast("long"), "last"))
    paired = blocks.join(counts, "key").withColumn("other", others).where("other <> block")
    pairs = paired.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list("members").alias("blocks")
    )
    return found.where("key IS NULL").select("a", "b").union(pairs.select("blocks").mapInArrow(_links_between, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents whose fingerprints differ in at most ``MAX_BITS`` bits.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest doc_id
    reachable over links, the row's own included.

    A null text counts as empty; texts without words have fingerprint zero and are linked like
    any other. Rows that repeat a doc_id are in one component. A null doc_id never names a
    component that has another. An empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(docs))
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    keyed = classes.select("fingerprint").mapInArrow(_keys_of, "key long, fingerprint long")
    roots = connected_components(bucket_links(keyed)).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    # Stored, they are joined by a shuffle of their own, in which Spark can split a large component.
    smallest = checkpointed(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component of near duplicates; all columns stay.

    Rows are told apart by their place, so null and repeated ids cost no document. Texts without
    words are one component, and a row that is there twice stays once. An empty table stays empty.
    """
    return without_rows(docs, lambda rows: near_duplicates(rows).where("doc_id <> component_id"))
