"""Finding personal data with patterns and a semi-Markov conditional random field.

Patterns find what is written in the usual form: e-mail and IP addresses, card numbers that pass
their checksum and international phone numbers. A semi-Markov random field adds what is written
differently, such as a phone number without its country code or an address spelt out with "at"
and "dot". It scores whole candidate spans of up to ``LONGEST`` words and signs, by features that
only a whole span has (its number of digits, its checksum, what it starts and ends with), and
one pass of dynamic programming chooses boundaries and kinds together. It learns from the
patterns' own finds in a sample of the corpus, as they are and rewritten in such other forms.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.texts import Worker, map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGIT = re.compile("[0-9]")
NUMERIC = re.compile("[0-9 ().+-]+")

# Candidate spans: up to so many words and signs, in the surroundings of a digit or an "at".
LONGEST = 12
AROUND = 48
CUE = re.compile(r"[0-9]+|@|\b[aA][tT]\b(?=.{1,40}\b[dD][oO][tT]\b)")
PARTS = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
# An address in words, with any last name; "look at the dot here" is none.
SPELT = re.compile(
    r"[a-z0-9._%+-]+(?: dot [a-z0-9._%+-]+)* at (?!(?:the|a|an|this|that|each|every|my|your|our|their|his|her|its) )"
    r"[a-z0-9-]+(?: dot [a-z0-9-]+)* dot [a-z]{2,}"
)
# A phone number without country code: three or more groups with one sign between them. Groups with
# blanks between them are also found in tables, so those start with a 0 or have 3, 3 and 4 digits.
GROUPED = re.compile(
    r"[0-9]{2,5}([.-])[0-9]{2,4}(?:\1[0-9]{2,4})+|0[0-9]{1,4}(?: [0-9]{2,4}){2,4}|[2-9][0-9]{2} [0-9]{3} [0-9]{4}"
)
# Candidate spans are scored for so many words and signs at a time, which bounds memory.
BLOCK = 2000
# Learning reads all surroundings in about this many documents, in pieces of so many characters.
TRAINING_DOCS, PIECE = 4000, 500
EPOCHS, RATE = 8, 0.3
# A span must be this many times as likely as its words being ordinary text.
MARGIN = 2.0


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def small_parts(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in address.split("."))


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, looking back from each @ so that long words cost little."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end, "email"
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, as (start, end, kind) in order."""
    found = list(_emails(text))
    if DIGIT.search(text):
        found += [(*m.span(), "ip") for m in ADDRESS.finditer(text) if small_parts(m.group())]
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m.group())) <= 15]
    return ordered(found)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def surroundings(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around the cues, cut at blanks; stretches that touch are one."""
    start = end = -1
    for cue in CUE.finditer(text):
        furthest = max(0, cue.start() - 2 * AROUND)
        left = max(text.rfind(" ", furthest, max(0, cue.start() - AROUND)) + 1, furthest)
        right = text.find(" ", cue.end() + AROUND, cue.end() + 2 * AROUND)
        right = min(len(text), cue.end() + 2 * AROUND) if right < 0 else right
        if left > end:
            if end > 0:
                yield start, end
            start = left
        end = max(end, right)
    if end > 0:
        yield start, end


def is_spelt_address(text: str, start: int, end: int) -> bool:
    """Whether the span is an address in words, and not a part of a longer one."""
    span = text[start:end].lower()
    if " at " not in span or text[end:end + 5].lower() == " dot " or text[max(0, start - 5):start].lower() == " dot ":
        return False
    return SPELT.fullmatch(" ".join(span.split())) is not None


def is_national_number(text: str, start: int, end: int, digits: int) -> bool:
    """Whether the span is a grouped phone number, and not a part of a longer number."""
    span = text[start:end]
    if not (digits in (10, 11) or digits == 9 and span[0] == "0") or span.count(".") == 3:
        return False
    around = re.search("[0-9][.-]?$", text[max(0, start - 2):start]) or re.match("[.-]?[0-9]", text[end:end + 2])
    return not around and GROUPED.fullmatch(span) is not None


def features(text: str, start: int, end: int) -> list[float]:
    """What holds of the whole span ``text[start:end]``; the first entry is always 1."""
    span = text[start:end]
    digits = "".join(DIGIT.findall(span))
    numeric = NUMERIC.fullmatch(span) is not None
    spelt = is_spelt_address(text, start, end)
    before, after = text[start - 1:start], text[end:end + 1]
    numbers = [
        numeric and 10 <= len(digits) <= 15 and span[0] == "+",
        numeric and 7 <= len(digits) <= 11 and span[0] == "(" and ")" in span and "-" in span,
        numeric and is_national_number(text, start, end, len(digits)),
        numeric and 14 <= len(digits) <= 19 and passes_luhn(digits),
        IP.fullmatch(span) is not None and small_parts(span),
    ]
    return [
        1.0,
        *numbers,
        numeric and not any(numbers),
        numeric and span.count("(") != span.count(")"),
        numeric and 14 <= len(digits) <= 19 and not set(span) & set("().+"),
        span.count("@") == 1 and " " not in span and "." in span.partition("@")[2],
        spelt,
        not numeric and "@" not in span and not spelt,
        bool(before) and (before.isalnum() or before in "+@._%-"),
        bool(after) and (after.isalnum() or after == "@"),
        not span[-1].isalnum(),
        len(digits) < 7 and "@" not in span and not spelt,
    ]


def parts_of(text: str) -> np.ndarray:
    """Where the words and signs of a stretch start and end, a row each."""
    return np.fromiter((at for part in PARTS.finditer(text) for at in part.span()), np.int64).reshape(-1, 2)


def candidates(text: str, parts: list[list[int]], starts: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Candidate spans that start at one of the first ``starts`` parts, as (first, last + 1) of the
    parts, and their features."""
    digits = np.cumsum([0] + [len(DIGIT.findall(text, a, b)) for a, b in parts])
    signs = np.cumsum([0] + [text[a:b].lower() in ("@", "dot") for a, b in parts])
    spans = [
        (i, j) for i in range(starts) for j in range(i + 1, min(i + LONGEST, len(parts)) + 1)
        if 4 <= digits[j] - digits[i] <= 19 or signs[j] > signs[i]
    ]
    return spans, np.array([features(text, parts[i][0], parts[j - 1][1]) for i, j in spans], float)


def likely_spans(text: str, parts: np.ndarray, weights: np.ndarray) -> dict[int, list[tuple[int, float, int]]]:
    """By end, the spans that are likelier an entity than ordinary text: start, score and kind."""
    ending: dict[int, list[tuple[int, float, int]]] = {}
    for block in range(0, len(parts), BLOCK):
        near = parts[block:block + BLOCK + LONGEST].tolist()
        spans, rows = candidates(text, near, min(BLOCK, len(near)))
        if not spans:
            continue
        scores = rows @ weights - np.log(MARGIN)
        for number in np.flatnonzero(scores.max(axis=1) > 0).tolist():
            first, last = spans[number]
            kind = int(scores[number].argmax())
            ending.setdefault(block + last, []).append((block + first, float(scores[number, kind]), kind))
    return ending


def best_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The most likely division of a stretch into entities and ordinary words."""
    parts = parts_of(text)
    ending = likely_spans(text, parts, weights)
    if not ending:
        return []
    best, chosen = array("d", [0.0]), {}
    for position in range(1, len(parts) + 1):
        value = best[-1]
        for first, score, kind in ending.get(position, ()):
            if best[first] + score > value:
                value, chosen[position] = best[first] + score, (first, kind)
        best.append(value)
    found, position = [], len(parts)
    while position:
        if position not in chosen:
            position -= 1
            continue
        first, kind = chosen[position]
        found.append((int(parts[first][0]), int(parts[position - 1][1]), KINDS[kind]))
        position = first
    return found[::-1]


def _gradient(spans: list[tuple[int, int]], rows: np.ndarray, size: int, truth: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Of the log-likelihood of a division: true minus expected features, by forward-backward."""
    scores = rows @ weights
    total = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.zeros(size + 1), np.zeros(size + 1)
    by_end: list[list[int]] = [[] for _ in range(size + 1)]
    by_start: list[list[int]] = [[] for _ in range(size + 1)]
    for number, (i, j) in enumerate(spans):
        by_end[j].append(number)
        by_start[i].append(number)
    for at in range(1, size + 1):
        ahead[at] = np.logaddexp.reduce([ahead[at - 1], *(ahead[spans[n][0]] + total[n] for n in by_end[at])])
    for at in range(size - 1, -1, -1):
        behind[at] = np.logaddexp.reduce([behind[at + 1], *(behind[spans[n][1]] + total[n] for n in by_start[at])])
    ends = np.array(spans)
    chance = np.exp(ahead[ends[:, 0], None] + scores + behind[ends[:, 1], None] - ahead[size])
    return rows.T @ (truth - chance)


def rewritten(text: str, spans: list[Span], grouped: bool) -> tuple[str, list[Span]]:
    """The same stretch with phone numbers and e-mail addresses in their less usual forms.

    With ``grouped``, phone numbers are digits in groups and addresses keep the digits of their names.
    """
    made, marks, at, size = [], [], 0, 0
    for start, end, kind in spans:
        if start < at:
            continue
        found = text[start:end]
        if kind == "phone" and grouped:
            digits = "".join(DIGIT.findall(found))[-10:]
            found = f"{digits[:3]}-{digits[3:6]}-{digits[6:]}"
        elif kind == "phone" and "(" in found:
            found = found[found.index("("):]
        elif kind == "email":
            name = re.sub("[^a-z0-9]+" if grouped else "[^a-z]+", "", found.partition("@")[0]) or "name"
            found = f"{name} at {re.sub('[^a-z.]+', '', found.partition('@')[2]).strip('.').replace('.', ' dot ')}"
        made += [text[at:start], found]
        size += start - at
        marks.append((size, size + len(found), kind))
        size, at = size + len(found), end
    return "".join([*made, text[at:]]), marks


def fit(examples: list[tuple[str, list[Span]]]) -> np.ndarray:
    """Weights by feature and kind that make the given divisions likely."""
    prepared = []
    for text, spans in examples:
        parts = parts_of(text).tolist()
        options, rows = candidates(text, parts, len(parts))
        if options:
            number = {(parts[i][0], parts[j - 1][1]): n for n, (i, j) in enumerate(options)}
            truth = np.zeros((len(options), len(KINDS)))
            for start, end, kind in spans:
                if (start, end) in number:
                    truth[number[start, end], KINDS.index(kind)] = 1
            prepared.append((options, rows, len(parts), truth))
    weights = np.zeros((len(features("0", 0, 1)), len(KINDS)))
    weights[0] = -4.0
    squares = np.full_like(weights, 1e-3)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for n in rng.permutation(len(prepared)):
            step = _gradient(*prepared[n], weights) - 1e-4 * weights
            squares += step**2
            weights += RATE * step / np.sqrt(squares)
    return weights


def pieces(stretch: str) -> list[str]:
    """A stretch in pieces of about ``PIECE`` characters, cut at blanks where there are any."""
    return re.findall(f"(?s).{{1,{PIECE}}}(?:\\S{{0,{PIECE}}})", stretch)


def train(docs: DataFrame) -> np.ndarray:
    """Learn span weights from the patterns' finds in a bounded sample of ``docs``."""
    share = TRAINING_DOCS / max(docs.count(), 1)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text for text in batch.column(0).to_pylist() if text]
            found = [piece for text in texts for a, b in surroundings(text) for piece in pieces(text[a:b])]
            yield pa.RecordBatch.from_pydict({"stretch": pa.array(found, pa.string())})

    rows = docs.where(chance < share).select("text").mapInArrow(stretches, "stretch string").distinct().toPandas()
    examples = [(text, pattern_spans(text)) for text in sorted(rows["stretch"])]
    return fit(examples + [rewritten(text, spans, grouped) for text, spans in examples if spans for grouped in (False, True)])


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """(the patterns' spans, those and the spans the model adds beside them)."""
    base = pattern_spans(text)
    added = [
        (start + a, start + b, kind)
        for start, end in surroundings(text) for a, b, kind in best_spans(text[start:end], weights)
    ]
    taken = np.zeros(len(text) + 1 if added else 0, bool)
    for start, end, _ in base if added else ():
        taken[start:end] = True
    return base, ordered(base + [span for span in added if not taken[span[0]:span[1]].any()])


def personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Spans of personal data in every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``patterns`` and ``spans``, arrays of (start, end, kind) in characters, end
    exclusive. ``patterns`` has the patterns' finds alone, ``spans`` also those of the model that
    overlap none of them. A null text counts as empty and has no spans. Repeated rows each have a row
    of the result, and an empty table gives an empty one.
    """
    span = "array<struct<start: int, end: int, kind: string>>"

    def make() -> Worker:
        names = ("start", "end", "kind")

        def work(texts: list[str]) -> list[list]:
            both = [find_spans(text, weights) for text in texts]
            return [[[dict(zip(names, s, strict=True)) for s in found[side]] for found in both] for side in (0, 1)]

        return work

    return map_texts(docs.select("doc_id", "text"), make, f"patterns {span}, spans {span}")
