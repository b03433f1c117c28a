"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit one binary classifier over hashed character
n-grams tells the languages with a one from those with a zero. A text's predicted bits are
decoded to the nearest codeword, where each bit weighs as much for a language as its classifier
proved reliable on that language's training texts. Codewords differ in many bits, so some wrong
bits still decode to the right language, and a close second codeword marks a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.texts import Worker, map_texts

FEATURES = 1 << 15
# The classifiers learn every language from about this many of its texts.
TEXTS_PER_LANGUAGE = 5000
UNDETERMINED = "und"
# A second-best language with at least this probability makes a text ambiguous.
AMBIGUOUS = 0.2
# All ASCII but letters separates words.
ONLY_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))
BLOCK = 1 << 16


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed 3- and 4-byte grams of the lower-cased letters, block by block for long texts."""
    data = np.frombuffer(b" " + text.lower().encode().translate(ONLY_LETTERS) + b"  ", np.uint8).astype(np.uint32)
    for at in range(0, len(data) - 3, BLOCK):
        part = data[at:at + BLOCK + 3]
        three = part[:-3] + (part[1:-2] << 8) + (part[2:-1] << 16)
        four = three + (part[3:] << 24)
        yield np.concatenate([three, four]) * np.uint32(2654435761) >> np.uint32(17)


def codewords(languages: int) -> np.ndarray:
    """Codewords as rows of -1 and 1, far apart from each other.

    Up to six languages get every way to tell them apart in two sets; more get random codes of
    which the most distant out of many draws is kept.
    """
    if languages <= 6:
        columns = [[1] + [1 if c >> k & 1 else -1 for k in range(languages - 1)] for c in range(2 ** (languages - 1) - 1)]
        return np.array(columns or [[1]], np.float32).T
    rng = np.random.default_rng(languages)
    bits = 16 + 4 * int(np.log2(languages))

    def nearest(code: np.ndarray) -> float:
        apart = (bits - code @ code.T) / 2
        return (apart + np.eye(languages) * bits).min()

    draws = (rng.choice(np.array([-1, 1], np.float32), (languages, bits)) for _ in range(200))
    usable = [code for code in draws if (np.abs(code.sum(axis=0)) < languages).all()]
    return max(usable, key=nearest)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits: log-odds of a one
    trust: np.ndarray  # languages x bits: how reliable each classifier is for each language

    def margins(self, text: str) -> np.ndarray:
        """One signed margin per bit; their size grows with the evidence but not without end."""
        total, seen = np.zeros(self.codes.shape[1]), 0
        for grams in ngrams(text):
            total += self.weights.take(grams, axis=0).sum(axis=0)
            seen += len(grams)
        return total / np.sqrt(max(seen, 1)) * np.minimum(1, 20 / np.sqrt(max(seen, 1)))

    def probabilities(self, text: str) -> np.ndarray:
        """Of each language, from the trust-weighted logistic loss of its codeword."""
        loss = np.logaddexp(0, -self.codes * self.margins(text))
        score = np.exp(-(self.trust * loss).sum(axis=1) + (self.trust * loss).sum(axis=1).min())
        return score / score.sum()

    def predict(self, text: str) -> tuple[str, float, bool]:
        if not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        found = self.probabilities(text)
        best = int(found.argmax())
        second = np.delete(found, best).max(initial=0)
        certain = 0.0 if self.languages == [UNDETERMINED] else float(found[best])
        return self.languages[best], certain, bool(second >= AMBIGUOUS)


def _training_texts(labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """The languages to learn, and (label number, text) of a bounded share of their texts."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = labelled.groupBy("lang").count().collect()
    names = sorted(row["lang"] for row in counts)
    if not names:
        return [], labelled
    shares = {row["lang"]: min(1.0, TEXTS_PER_LANGUAGE / row["count"]) for row in counts}
    pairs = [F.lit(x) for name in names for x in (name, F.struct(F.lit(names.index(name)).alias("n"), F.lit(shares[name]).alias("share")))]
    known = F.try_element_at(F.create_map(*pairs), F.col("lang"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return names, labelled.select(known.alias("l"), "doc_id", "text").where(chance < F.col("l.share")).select(F.col("l.n").alias("label"), "text")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            mine = counts.setdefault(label, np.zeros(FEATURES))
            for grams in ngrams(text.as_py()):
                mine += np.bincount(grams, minlength=FEATURES)
    for label, mine in counts.items():
        seen = np.flatnonzero(mine)
        yield pa.RecordBatch.from_pydict({"label": np.full(len(seen), label, np.int32), "gram": seen.astype(np.int32), "n": mine[seen]})


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without text or language are left out.

    The n-grams are counted on the cluster. What reaches the driver is one count per language
    and feature, whatever the number of texts.
    """
    names, texts = _training_texts(labelled)
    codes = codewords(max(len(names), 1))
    if not names:
        return LanguageModel([UNDETERMINED], codes, np.zeros((FEATURES, codes.shape[1]), np.float32), np.ones_like(codes))
    rows = texts.mapInArrow(_count_ngrams, "label int, gram int, n double").groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(names), FEATURES))
    counts[rows["label"], rows["gram"]] = rows["n"]
    rates = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    odds = np.log(ones.T @ rates / np.maximum(ones.sum(axis=0), 1)[:, None] + 1e-12) - np.log(
        zeros.T @ rates / np.maximum(zeros.sum(axis=0), 1)[:, None] + 1e-12)
    model = LanguageModel(names, codes, odds.T.astype(np.float32), np.ones_like(codes))
    return LanguageModel(names, codes, model.weights, _trust(texts, model))


def _trust(texts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Share of each language's training texts whose bits come out right; rows have mean one."""

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, seen = np.zeros_like(model.codes), np.zeros(len(model.languages))
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hits[label] += model.margins(text.as_py()) * model.codes[label] > 0
                seen[label] += 1
        label, bit = np.indices(hits.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({
            "label": label.astype(np.int32), "bit": bit.astype(np.int32),
            "hits": hits.ravel().astype(float), "seen": np.repeat(seen, hits.shape[1]),
        })

    sums = texts.mapInArrow(right, "label int, bit int, hits double, seen double").groupBy("label", "bit").agg(
        F.sum("hits").alias("hits"), F.sum("seen").alias("seen")
    ).toPandas()
    trust = np.ones_like(model.codes)
    trust[sums["label"], sums["bit"]] = (sums["hits"] + 1) / (sums["seen"] + 1)
    return trust / trust.mean(axis=1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document, from its whole text alone.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``. A text that is null or has no
    letter gets ``und`` with score 0, and so does every text if the model learned no language.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """

    def make() -> Worker:
        return lambda texts: list(zip(*map(model.predict, texts), strict=True)) or [[], [], []]

    return map_texts(docs.select("doc_id", "text"), make, "lang_pred string, score double, ambiguous boolean")
