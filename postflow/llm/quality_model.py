"""A quality classifier on raw bytes: a small convolutional network in numpy.

Each byte has a learned vector, and learned filters slide over seven bytes at a time. The text is
covered by chunks of 256 bytes that overlap by half. Within a chunk each filter keeps its highest
response, which tells what kinds of writing the chunk has; a hidden layer judges the chunk, and
the highest judgements over all chunks combine into one probability. No part of a text is left
out, and a text of any length is scored in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.texts import Worker, map_texts

WIDTH, BLOCK = 7, 128
VECTOR, FILTERS, HIDDEN = 4, 32, 16
# Training takes about this many labelled texts of each class, whole.
TEXTS_PER_CLASS = 1500
EPOCHS, BATCH, RATE = 10, 16, 0.004
# Blocks whose filter responses are computed at once.
STRETCH = 64


@dataclass
class Network:
    parameters: dict[str, np.ndarray]
    # Added to every logit: training sees both classes equally often, the corpus does not.
    prior: float = 0.0

    def responses(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The inputs of all filter positions and the filters' responses there."""
        vectors = self.parameters["bytes"][data]
        windows = np.lib.stride_tricks.sliding_window_view(vectors, (WIDTH, VECTOR)).reshape(-1, WIDTH * VECTOR)
        return windows, windows @ self.parameters["filters"]

    def score(self, text: str) -> float:
        data = padded(text)
        blocks = (len(data) - WIDTH + 1) // BLOCK
        highest = np.concatenate([
            self.responses(data[at * BLOCK:min(at + STRETCH, blocks) * BLOCK + WIDTH - 1])[1].reshape(-1, BLOCK, FILTERS).max(axis=1)
            for at in range(0, blocks, STRETCH)
        ])
        chunks = np.maximum(highest[:-1], highest[1:]) if blocks > 1 else highest
        p = self.parameters
        judged = np.maximum(np.maximum(chunks + p["filter_bias"], 0) @ p["hidden"] + p["hidden_bias"], 0)
        logit = judged.max(axis=0) @ p["out"] + p["out_bias"][0] + self.prior
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def padded(text: str) -> np.ndarray:
    """The UTF-8 bytes of a text, with zeros up to whole blocks."""
    data = np.frombuffer(text.encode(), np.uint8)
    blocks = max(1, -(-len(data) // BLOCK))
    return np.concatenate([data, np.zeros(blocks * BLOCK + WIDTH - 1 - len(data), np.uint8)])


def _initial(rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"bytes": (256, VECTOR), "filters": (WIDTH * VECTOR, FILTERS), "hidden": (FILTERS, HIDDEN), "out": (HIDDEN,)}
    made = {name: rng.normal(0, 1 if name == "bytes" else (2 / shape[0]) ** 0.5, shape) for name, shape in shapes.items()}
    made |= {"filter_bias": np.zeros(FILTERS), "hidden_bias": np.full(HIDDEN, 0.1), "out_bias": np.zeros(1)}
    return {name: value.astype(np.float32) for name, value in made.items()}


def _gradients(net: Network, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss over a batch of padded texts.

    Only the position that a maximum came from takes part in it, so few windows are revisited.
    """
    p = net.parameters
    total = {name: np.zeros_like(value) for name, value in p.items()}
    for data, label in zip(texts, labels, strict=True):
        windows, responses = net.responses(data)
        by_block = responses.reshape(-1, BLOCK, FILTERS)
        where = by_block.argmax(axis=1) + np.arange(len(by_block))[:, None] * BLOCK
        highest = by_block.max(axis=1)
        if len(highest) > 1:
            second = highest[1:] > highest[:-1]
            where, highest = np.where(second, where[1:], where[:-1]), np.where(second, highest[1:], highest[:-1])
        active = np.maximum(highest + p["filter_bias"], 0)
        judged = np.maximum(active @ p["hidden"] + p["hidden_bias"], 0)
        chunk = judged.argmax(axis=0)
        top = judged[chunk, np.arange(HIDDEN)]
        error = 1 / (1 + np.exp(-np.clip(top @ p["out"] + p["out_bias"][0], -50, 50))) - label
        total["out"] += error * top
        total["out_bias"] += error
        to_hidden = error * p["out"] * (top > 0)
        total["hidden_bias"] += to_hidden
        total["hidden"] += active[chunk].T * to_hidden
        to_filter = to_hidden[:, None] * p["hidden"].T * (active[chunk] > 0)
        total["filter_bias"] += to_filter.sum(axis=0)
        at = where[chunk]
        total["filters"] += np.einsum("hfk,hf->kf", windows[at], to_filter)
        to_bytes = (to_filter[:, :, None] * p["filters"].T).reshape(-1, WIDTH, VECTOR)
        np.add.at(total["bytes"], data[at.reshape(-1, 1) + np.arange(WIDTH)], to_bytes)
    return {name: value / len(texts) for name, value in total.items()}


def fit(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> Network:
    """Train on texts with labels 0 and 1 by Adam, on the machine that calls it."""
    rng = np.random.default_rng(seed)
    net = Network(_initial(rng))
    data = [padded(text) for text in texts]
    mean = {name: np.zeros_like(value) for name, value in net.parameters.items()}
    square = {name: np.zeros_like(value) for name, value in net.parameters.items()}
    step, steps = 0, epochs * -(-len(data) // BATCH)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            for name, gradient in _gradients(net, [data[i] for i in chosen], labels[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * gradient
                square[name] = 0.99 * square[name] + 0.01 * gradient**2
                size = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6
                net.parameters[name] -= (rate * mean[name] / (1 - 0.9**step) / size).astype(np.float32)
    return net


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    A bounded sample of rows is enough for so few parameters: about ``TEXTS_PER_CLASS`` whole texts
    of each class. Without rows of both classes the network only knows how frequent the one class is.
    """
    labels = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "label")
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    ones, zeros = counts.get(1, 0), counts.get(0, 0)
    prior = float(np.log((ones + 0.5) / (zeros + 0.5)))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, TEXTS_PER_CLASS / max(ones, 1)).otherwise(TEXTS_PER_CLASS / max(zeros, 1))
    sample = labels.where(chance < share).limit(3 * TEXTS_PER_CLASS)
    rows = docs.where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
    rows = rows.toPandas().sort_values("doc_id")
    known = rows["label"].to_numpy(np.float32)
    if not 0 < known.sum() < len(known):
        silent = {name: np.zeros_like(value) for name, value in _initial(np.random.default_rng(0)).items()}
        return Network(silent, prior)
    rare, common = sorted((np.flatnonzero(known == 0), np.flatnonzero(known == 1)), key=len)
    even = np.concatenate([common, np.resize(rare, len(common))])
    net = fit([rows["text"].iloc[i] for i in even], known[even])
    return Network(net.parameters, prior)


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """The probability that each document, read whole, is of good quality.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and ``score`` for
    every input row. A null text is scored as the empty text; repeated rows have equal scores, and an
    empty table gives an empty result.
    """

    def make() -> Worker:
        return lambda texts: [[net.score(text) for text in texts]]

    return map_texts(docs.select("doc_id", "text"), make, "score double")
