"""Scoring texts by a log-bilinear language model over an open vocabulary.

The corpus is counted once, word by word. Every word seen often enough to learn from is a symbol
with vectors of its own, so their number grows with the corpus; the others share a symbol with
words of the same ending. A log-bilinear network (word vectors, one matrix per context position)
predicts the next symbol from the two before it, and corpus counts give the share of a word within
a shared symbol, so every word has a probability, unseen ones included, and all of them sum to one.
The network predicts in two steps, first a group of symbols and then one of its members. Frequent
words are in small groups and the most frequent ones alone, so that most tokens cost far less than
the square root of the vocabulary. It learns by noise-contrastive estimation: each task trains on
its own documents and the results are averaged, so all training text takes part.

Words are looked up block by block: a block of documents names each of its different words once,
and what travels between machines is those words and numbers, not the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.near_dedup import LOWER
from postflow.workspace import materialize, run_folder

# A word has its own symbol from this many occurrences on, and from this share of the square root
# of all training tokens: a vocabulary of n words then takes at least n squared tokens, up to a factor.
LEAST_SEEN, LEAST_SHARE = 5, 0.02
# At least so many classes of rarer words by ending, and half as many frequent words in groups of their own.
CLASSES = 64
CONTEXT, VECTOR = 2, 16
BLOCK_TOKENS = 4_000_000
# Rows whose texts are split into words together, and rows that are trained on or scored together.
SPLIT_ROWS, MODEL_ROWS = 256, 1024
# Noise groups of a batch, and noise symbols of each run of tokens of one group.
NOISE, WITHIN = 64, 8
# Tokens of a run, and runs of a batch.
RUN, BATCH = 8, 512
# Noise symbols are drawn from a list of about this length, in which each is as often as in the text.
DRAWN = 1 << 20
# Each pass trains on this share of the training documents, the last one on all of them, at this rate.
PASSES = ((0.05, 0.1), (1.0, 0.1))
# Tokens scored together, and scores held at once: few enough for the processor's cache.
SCORED_TOKENS, SCORES = 1 << 17, 1 << 18
# Numbers of the network that are averaged in one piece.
PIECE = 4096
# The end of a document is a token, written as the word that no text contains.
END = b""
# Each byte in lower case, and a space for every blank.
PLAIN = np.frombuffer(bytes(range(256)).translate(LOWER).translate(bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")), np.uint8)

ENCODED = "block long, doc_id {id}, training boolean, tokens binary, word binary, slot int, count long"
SCORED = "doc_id {id}, training boolean, n_tokens long, n_known long, base_score double, word_score double, symbols binary"


def packed(numbers: np.ndarray) -> bytes:
    """Small numbers in few bytes: their lowest bytes first, then the higher ones, compressed."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts in a row, each text closed by an end, and each text's tokens.

    Works on the texts' bytes at once. A null text counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    plain = PLAIN[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = plain != ord(" ")
    # Places at which no word goes on: starts of texts, blanks and what follows them.
    apart = np.ones(len(plain) + 1, bool)
    apart[1:] = ~inside
    apart[offsets] = True
    starts = np.flatnonzero(inside & apart[:-1])
    apart[:-1] |= ~inside
    ends = np.flatnonzero(inside & apart[1:])
    before = np.searchsorted(starts, offsets[1:])
    lengths = np.insert(ends + 1 - starts, before, 0)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(plain[inside])])
    return words, np.diff(before, prepend=0) + 1


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of their block's words, and each block's words with their counts."""
    rows, words, sizes, tokens, block = [], [], [], 0, TaskContext.get().partitionId() << 32

    def flushed() -> Iterator[pa.RecordBatch]:
        encoded = pa.chunked_array(words).dictionary_encode()
        numbers = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
        known = encoded.chunks[-1].dictionary.cast(pa.binary())
        ids, training = (pa.concat_arrays([row[column] for row in rows]) for column in range(2))
        lengths = np.concatenate(sizes)
        counts = np.bincount(numbers[np.repeat(training.to_numpy(zero_copy_only=False), lengths)], minlength=len(known))
        texts = [packed(text) for text in np.split(numbers, np.cumsum(lengths)[:-1])]
        yield batch_of(len(ids), ids, training, texts, None, None, None)
        yield batch_of(len(known), None, None, None, known, np.arange(len(known), dtype=np.int32), counts)

    def batch_of(size: int, *columns) -> pa.RecordBatch:
        kinds = [id_type, pa.bool_(), pa.binary(), pa.binary(), pa.int32(), pa.int64()]
        made = [
            pa.nulls(size, kind) if column is None else column if isinstance(column, pa.Array) else pa.array(column, type=kind)
            for column, kind in zip(columns, kinds, strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(size, block)), *made], names=["block", "doc_id", "training", "tokens", "word", "slot", "count"]
        )

    for batch in batches:
        id_type = batch.schema.field(0).type
        for at in range(0, len(batch), SPLIT_ROWS):
            part = batch.slice(at, SPLIT_ROWS)
            found, lengths = text_words(part.column(2))
            rows.append(part.columns[:2])
            words.append(found)
            sizes.append(lengths)
            tokens += len(found)
            if tokens >= BLOCK_TOKENS:
                yield from flushed()
                rows, words, sizes, tokens, block = [], [], [], 0, block + 1
    if rows:
        yield from flushed()


@dataclass(frozen=True)
class Symbols:
    """The symbols of a corpus: shared ones first, then those of single words.

    ``group`` has each symbol's group: ``classes`` groups of several first, then frequent words alone.
    ``tokens`` and ``words`` count the training tokens and different words of each symbol.
    """

    group: np.ndarray
    classes: int
    shared: int
    tokens: np.ndarray
    words: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the smoothed share of words with these counts among all training tokens."""
        return np.log10((counts + 0.5) / (self.tokens.sum() + 0.5 * (self.words.sum() + 1)))

    def within(self, counts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """log10 of the words' smoothed shares among the words of their symbols."""
        share = np.log10((counts + 0.5) / (self.tokens[symbols] + 0.5 * (self.words[symbols] + 1)))
        return np.where(symbols >= self.shared, 0.0, share)


def word_groups(words: list[bytes], shares: np.ndarray, single: int) -> tuple[np.ndarray, int]:
    """Groups of words that come most frequent first, and how many groups hold several words.

    The first ``single`` words are alone, in the last groups. The others are taken in tiers, each as
    long as all words before it; a tier is ordered by spelling from the end and cut into groups. A
    token costs all groups and the members of its own, so a tier with ``shares`` s of all tokens and
    n words is best cut into the root of s times n.
    """
    group, made, first = np.empty(len(words), np.int64), 0, single
    while first < len(words):
        last = min(2 * first, len(words))
        alike = sorted(range(first, last), key=lambda at: words[at][::-1])
        cuts = 1 + int((shares[first:last].sum() * (last - first)) ** 0.5)
        group[alike] = made + np.arange(last - first) * cuts // (last - first)
        made, first = made + cuts, last
    group[:single] = made + np.arange(min(single, len(words)))
    return group, made


def _vocabulary(words: DataFrame) -> tuple[DataFrame, Symbols]:
    """(word, count, symbol) of every word of the corpus, and its symbols."""
    spark = words.sparkSession
    counts = materialize(words.groupBy("word").agg(F.sum("count").alias("count")), run_folder(spark, "vocabulary"))
    tokens = counts.agg(F.sum("count")).first()[0] or 0
    ending = F.crc32(F.expr("substring(word, -2, 2)"))
    least = max(LEAST_SEEN, LEAST_SHARE * tokens**0.5)
    own = counts.where(F.col("count") >= least).select("word", "count").toPandas()
    own = own.assign(word=own["word"].map(bytes)).sort_values(["count", "word"], ascending=[False, True])

    classes = max(CLASSES, int(len(own) ** 0.5 / 2))
    finer = classes // 4
    shared = classes * finer
    own_groups, several = word_groups(list(own["word"]), own["count"].to_numpy() / max(tokens, 1), classes // 2)
    # Four classes of endings make a group.
    group = np.concatenate([np.repeat(np.arange(classes) // 4, finer), (classes + 3) // 4 + own_groups])
    numbers = pa.table({"word": pa.array(own["word"], pa.binary()), "own": np.arange(shared, len(group), dtype=np.int32)})
    longer = F.crc32(F.expr("substring(word, -4, 4)"))
    symbol = F.coalesce("own", (ending % classes * finer + longer % finer).cast("int"))
    classed = counts.join(spark.createDataFrame(numbers), "word", "left").select("word", "count", symbol.alias("symbol"))
    # One row per symbol.
    rows = classed.groupBy("symbol").agg(
        F.sum("count").alias("tokens"), F.count(F.when(F.col("count") > 0, 1)).alias("words")
    ).toPandas()
    symbols = Symbols(group, (classes + 3) // 4 + several, shared, np.zeros(len(group), np.int64), np.zeros(len(group), np.int64))
    symbols.tokens[rows["symbol"]], symbols.words[rows["symbol"]] = rows["tokens"], rows["words"]
    return classed, symbols


def _look_up(docs: pa.Table, words: pa.Table, totals: Symbols) -> pa.Table:
    """The documents of a block with counts, sums of log-probabilities and symbols."""
    slots = words.column("slot").to_numpy()
    counts, symbols = np.empty(len(slots), np.int64), np.empty(len(slots), np.int32)
    counts[slots], symbols[slots] = words.column("count").to_numpy(), words.column("symbol").to_numpy()
    numbers = np.column_stack([counts > 0, totals.base(counts), totals.within(counts, symbols)])
    made = []
    for tokens in docs.column("tokens"):
        ids = unpacked(tokens.as_py())
        known, base, within = numbers.take(ids, axis=0).sum(axis=0).tolist()
        made.append((len(ids), int(known), base, within, packed(symbols[ids])))
    columns = list(zip(*made, strict=True)) or [[]] * 5
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()]
    return pa.Table.from_arrays(
        [docs.column("doc_id"), docs.column("training"), *(pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True))],
        names=["doc_id", "training", "n_tokens", "n_known", "base_score", "word_score", "symbols"],
    )


def _contexts(symbols: np.ndarray, end: int) -> np.ndarray:
    """For each position the symbols before it, the nearest first; texts start after an end."""
    before = np.concatenate([np.full(CONTEXT, end, np.int32), symbols])
    return np.stack([before[CONTEXT - 1 - k:len(before) - 1 - k] for k in range(CONTEXT)], axis=1)


class Noise:
    """Draws groups, and members of given groups, as often as they are in the training text."""

    def __init__(self, symbols: Symbols):
        shares = (symbols.tokens + 0.5) / (symbols.tokens + 0.5).sum()
        self.groups = np.bincount(symbols.group, shares)
        self.log_groups = np.log(self.groups).astype(np.float32)
        self.log_within = np.log(shares / self.groups[symbols.group]).astype(np.float32)
        members = np.argsort(symbols.group, kind="stable")
        times = np.ceil(shares[members] * DRAWN).astype(np.int64)
        starts = np.searchsorted(symbols.group[members], np.arange(len(self.groups) + 1))
        bounds = np.concatenate([[0], np.cumsum(times)])[starts]
        self.list, self.first, self.length = np.repeat(members, times), bounds[:-1], np.diff(bounds)
        # How often members are drawn: rare ones are in the list once at least.
        self.log_drawn = np.empty(len(members), np.float32)
        self.log_drawn[members] = np.log(times / self.length[symbols.group[members]])

    def within(self, groups: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        at = rng.random((len(groups), WITHIN)) * self.length[groups, None]
        return self.list[self.first[groups, None] + at.astype(np.int64)]


def initial_parameters(noise: Noise) -> dict[str, np.ndarray]:
    """Vectors of symbols and groups; those to be predicted end in the log of their share."""
    rng = np.random.default_rng(0)

    def vectors(size: int) -> np.ndarray:
        return rng.normal(0, 0.1, (size, VECTOR)).astype(np.float32)

    return {
        "context": vectors(len(noise.log_within)),
        "target": np.column_stack([vectors(len(noise.log_within)), noise.log_within]),
        "group": np.column_stack([vectors(len(noise.groups)), noise.log_groups]),
        "mix": np.stack([np.eye(VECTOR, dtype=np.float32)] * CONTEXT),
    }


def _climb(values: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    """Move the named rows up their summed slopes, rows that moved much before by less."""
    order = np.argsort(rows)
    ordered = rows[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    own, sums = ordered[first], np.add.reduceat(slopes.take(order, axis=0), first, axis=0)
    squares[own] += np.einsum("ij,ij->i", sums, sums) / sums.shape[1]
    values[own] += sums * (np.float32(rate) / np.sqrt(squares[own]))[:, None]


def _logistic(x: np.ndarray) -> np.ndarray:
    """The logistic function of ``x``, in its place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def group_runs(groups: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """All positions of ``groups`` in rows of ``RUN`` from one group each, in random order.

    The last row of a group is filled up with -1.
    """
    order = rng.permutation(len(groups))
    order = order[np.argsort(groups[order])]
    sizes = np.bincount(groups)
    filled = -sizes % RUN
    runs = np.full(len(groups) + filled.sum(), -1)
    runs[np.arange(len(groups)) + np.repeat(np.cumsum(filled) - filled, sizes)] = order
    return rng.permutation(runs.reshape(-1, RUN))


def nce_step(
    p: dict[str, np.ndarray], squares: dict[str, np.ndarray], symbols: Symbols, noise: Noise,
    contexts: np.ndarray, targets: np.ndarray, real: np.ndarray, rng: np.random.Generator, rate: float,
) -> None:
    """One step of noise-contrastive estimation: tell the true groups and symbols from noise.

    A score is a log-probability; against noise that is so many times as frequent, a group or
    symbol is true with the logistic probability of the difference. ``targets`` has a run of
    tokens of one group in each row, which share their noise; only ``real`` ones count.
    """
    vectors = p["context"].take(contexts, axis=0).reshape(targets.size, CONTEXT * VECTOR)
    flat = np.ones((targets.size, VECTOR + 1), np.float32)
    flat[:, :-1] = vectors @ p["mix"].reshape(CONTEXT * VECTOR, VECTOR)
    predicted = flat.reshape(*targets.shape, VECTOR + 1)

    groups, drawn = symbols.group[targets[:, 0]], rng.choice(len(noise.groups), NOISE, p=noise.groups)
    true, false = p["group"][groups], p["group"][drawn]
    pull = real * _logistic((noise.log_groups[groups] + np.float32(np.log(NOISE)))[:, None] - (predicted @ true[:, :, None])[:, :, 0])
    # The last number of a vector is added to its scores.
    compared = false.copy()
    compared[:, -1] -= noise.log_groups[drawn] + np.float32(np.log(NOISE))
    push = _logistic(flat @ compared.T)
    push[~real.ravel()] = 0
    to_predicted = pull[:, :, None] * true[:, None]
    to_predicted -= (push @ false).reshape(predicted.shape)

    inner = np.flatnonzero(groups < symbols.classes)
    if len(inner):
        own, others, of = targets[inner], noise.within(groups[inner], rng), predicted[inner]
        members, strangers = p["target"].take(own, axis=0), p["target"].take(others, axis=0)
        more = np.float32(np.log(WITHIN))
        up = real[inner] * _logistic(noise.log_drawn[own] + more - np.einsum("ijk,ijk->ij", of, members))
        down = -_logistic(of @ strangers.transpose(0, 2, 1) - (noise.log_drawn[others] + more)[:, None]) * real[inner, :, None]
        to_predicted[inner] += up[:, :, None] * members + down @ strangers
        slopes = np.concatenate([up[:, :, None] * of, down.transpose(0, 2, 1) @ of], axis=1)
        _climb(p["target"], squares["target"], np.concatenate([own, others], axis=1).ravel(), slopes.reshape(-1, VECTOR + 1), rate)
    slopes = np.concatenate([(pull[:, None] @ predicted)[:, 0], -(push.T @ flat)])
    _climb(p["group"], squares["group"], np.concatenate([groups, drawn]), slopes, rate)

    to_mixed = to_predicted.reshape(flat.shape)[:, :-1]
    to_vectors = to_mixed @ p["mix"].reshape(CONTEXT * VECTOR, VECTOR).T
    slopes = (vectors.T @ to_mixed).reshape(CONTEXT, -1)
    _climb(p["context"], squares["context"], contexts.ravel(), to_vectors.reshape(-1, VECTOR), rate)
    _climb(p["mix"].reshape(CONTEXT, -1), squares["mix"], np.arange(CONTEXT), slopes, rate * 0.1)


def _average(pieces: pa.Table) -> pa.Table:
    """One piece of the network, averaged over tasks by the tokens that each has seen."""
    seen = pieces.column("seen").to_numpy()
    total = sum(n * np.frombuffer(v.as_py(), np.float32).astype(float) for n, v in zip(seen, pieces.column("numbers"), strict=True))
    mean = (total / seen.sum()).astype(np.float32).tobytes()
    return pa.table({"piece": pieces.column("piece")[:1], "numbers": pa.array([mean], pa.binary())})


def _train(documents: DataFrame, symbols: Symbols, end: int) -> dict[str, np.ndarray]:
    """Parameters averaged over tasks that each train on the documents they read."""
    parameters = initial_parameters(Noise(symbols))

    for share, rate in PASSES:

        def pass_over(batches: Iterator[pa.RecordBatch], start=parameters, rate=rate) -> Iterator[pa.RecordBatch]:
            own = {name: value.copy() for name, value in start.items()}
            squares = {name: np.full(len(value), 1e-2, np.float32) for name, value in start.items()}
            noise, rng, seen = Noise(symbols), np.random.default_rng(TaskContext.get().partitionId()), 0
            for part in (batch.slice(at, MODEL_ROWS) for batch in batches for at in range(0, len(batch), MODEL_ROWS)):
                texts = [unpacked(text.as_py()) for text in part.column(0)]
                targets = np.concatenate(texts)
                contexts = np.concatenate([_contexts(text, end) for text in texts])
                runs = group_runs(symbols.group[targets], rng)
                for at in range(0, len(runs), BATCH):
                    real = runs[at:at + BATCH] >= 0
                    chosen = np.where(real, runs[at:at + BATCH], runs[at:at + BATCH, :1])
                    nce_step(own, squares, symbols, noise, contexts[chosen], targets[chosen], real, rng, rate)
                seen += len(targets)
            if seen:
                flat = np.concatenate([value.ravel() for value in own.values()])
                numbers = [flat[at:at + PIECE].tobytes() for at in range(0, len(flat), PIECE)]
                yield pa.RecordBatch.from_pydict({
                    "piece": np.arange(len(numbers), dtype=np.int32), "numbers": pa.array(numbers, pa.binary()),
                    "seen": np.full(len(numbers), seen, np.int64),
                })

        chance = F.pmod(F.xxhash64("symbols"), F.lit(1 << 20)) / (1 << 20)
        learned = documents.where(chance < share).select("symbols").mapInArrow(pass_over, "piece int, numbers binary, seen long")
        rows = learned.groupBy("piece").applyInArrow(_average, "piece int, numbers binary").toPandas().sort_values("piece")
        if len(rows):
            flat = np.frombuffer(b"".join(rows["numbers"]), np.float32)
            parts = np.split(flat, np.cumsum([value.size for value in parameters.values()])[:-1])
            parameters = {name: part.reshape(parameters[name].shape) for name, part in zip(parameters, parts, strict=True)}
    return parameters


def _log_totals(predicted: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each row of ``predicted``, the log of the summed exponentials of its scores for ``vectors``."""
    totals, rows = np.empty(len(predicted), np.float32), max(1, SCORES // len(vectors))
    for at in range(0, len(predicted), rows):
        scores = predicted[at:at + rows] @ vectors.T
        with np.errstate(over="ignore"):
            sums = np.exp(scores).sum(axis=1)
        top = np.float32(0)
        if not 1e-30 < sums.min() <= sums.max() < np.inf:
            # Out of the range of small floats: take each row's highest score out first.
            top = scores.max(axis=1)
            sums = np.exp(scores - top[:, None]).sum(axis=1)
        totals[at:at + rows] = top + np.log(sums)
    return totals


class LogBilinear:
    """Normalised log10 probabilities of symbols after any two others."""

    def __init__(self, p: dict[str, np.ndarray], symbols: Symbols, end: int):
        self.symbols, self.end = symbols, end
        self.ahead = [p["context"] @ p["mix"][k] for k in range(CONTEXT)]
        self.group, self.target = p["group"], p["target"]
        order = np.argsort(symbols.group, kind="stable")
        starts = np.searchsorted(symbols.group[order], np.arange(symbols.classes + 1))
        self.members = [self.target[order[a:b]] for a, b in zip(starts, starts[1:], strict=False)]

    def logs(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol after its context."""
        predicted = np.ones((len(symbols), VECTOR + 1), np.float32)
        predicted[:, :-1] = sum(self.ahead[k][contexts[:, k]] for k in range(CONTEXT))
        groups = self.symbols.group[symbols]
        found = np.einsum("ij,ij->i", predicted, self.group[groups]) - _log_totals(predicted, self.group)
        order = np.argsort(groups)
        starts = np.searchsorted(groups[order], np.arange(self.symbols.classes + 1))
        inner = order[:starts[-1]]
        predicted = predicted[inner]
        within = np.einsum("ij,ij->i", predicted, self.target[symbols[inner]])
        for members, first, last in zip(self.members, starts, starts[1:], strict=False):
            if first < last:
                within[first:last] -= _log_totals(predicted[first:last], members)
        found[inner] += within
        return found / np.log(10)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each text; none may be empty."""
        if not texts:
            return np.zeros(0)
        symbols = np.concatenate(texts)
        contexts = np.concatenate([_contexts(text, self.end) for text in texts])
        logs = np.concatenate([
            self.logs(contexts[at:at + SCORED_TOKENS], symbols[at:at + SCORED_TOKENS]) for at in range(0, len(symbols), SCORED_TOKENS)
        ])
        return np.add.reduceat(logs.astype(float), np.cumsum([0] + [len(text) for text in texts[:-1]]))


def text_likelihoods(docs: DataFrame, training: Column) -> DataFrame:
    """The log10 probability of every whole text under a model of the training texts.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``training`` marks the rows to learn
    from. Returns one row per input row: ``doc_id``, ``training``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word frequency) and ``score`` (by the log-bilinear model).

    A null text counts as empty: one end token. Without any training row, words have no counts
    and the network predicts every symbol alike. An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), "text")
    encoded = materialize(rows.mapInArrow(_encode, ENCODED.format(id=kind)), run_folder(docs.sparkSession, "encoded"))
    words = encoded.where("word IS NOT NULL")
    vocabulary, totals = _vocabulary(words)
    # The block's words come back as three small numbers each; their probabilities follow from those.
    looked_up = words.select(F.col("block").alias("of_block"), "slot", "word").join(vocabulary, "word").select(
        "of_block", "slot", "count", "symbol"
    )
    documents = encoded.where("tokens IS NOT NULL").select("block", "doc_id", "training", "tokens")
    scored = materialize(
        documents.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInArrow(
            lambda docs, words: _look_up(docs, words, totals), SCORED.format(id=kind)
        ),
        run_folder(docs.sparkSession, "symbols"),
    )
    last = vocabulary.where(F.col("word") == F.lit(END)).select("symbol").first()
    end = last["symbol"] if last else 0
    parameters = _train(scored.where("training"), totals, end)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LogBilinear(parameters, totals, end)
        for batch in (whole.slice(at, MODEL_ROWS) for whole in batches for at in range(0, len(whole), MODEL_ROWS)):
            found = model.scores([unpacked(text.as_py()) for text in batch.column("symbols")])
            words = batch.column("word_score").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(words + found)], names=[*batch.schema.names[:-2], "score"]
            )

    result = scored.mapInArrow(score, f"doc_id {kind}, training boolean, n_tokens long, n_known long, base_score double, score double")
    return result.withColumn("train_tokens", F.lit(int(totals.tokens.sum())).cast("long"))
