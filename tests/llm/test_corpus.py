"""The corpus operators against plain statements of what they return, on small rows made here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflow.llm import exact_dedup, language_id, language_model, near_dedup, packing, personal_data, quality_model, quality_rules, source_mixing, token_counts
from postflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Nulls, empty and blank texts, repeated texts and rows, long texts, symbols: made up for the tests.
TEXTS = [
    None, "", " \n\t", "One line.", "One  line.", "One\nline.", "Ein Satz über Äpfel und Birnen.",
    "a b c d e f a b c d e f", "x " * 3000, "word. " * 900, "Same\nSame\nother\nSame\nSame", "### $$$ |||", "No. 7, 日本語 😀",
    " ".join(f"w{i}" for i in range(1200)), " ".join(f"w{i}" for i in range(1200)) + " end", "ALL CAPS ARE SHOUTING HERE TODAY MY FRIEND OK GO",
]


def frame(spark, texts, **columns):
    """Documents with ids from 0, and columns whose names operators use themselves."""
    rows = [(i, t, "keep", 1.5, *(column[i] for column in columns.values())) for i, t in enumerate(texts)]
    kinds = "".join(f", {name} string" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string, kept string, score double{kinds}").repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, TEXTS)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def tokenizer_path(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def groups_of(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return groups


def test_exact_duplicates(docs):
    found = by_id(exact_dedup.exact_duplicates(docs))
    assert len(found) == len(TEXTS)
    for text, members in groups_of(TEXTS).items():
        for _, i in members:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (min(members)[1], len(members), i == min(members)[1])
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.without_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups_of(TEXTS))


def test_chunk_ids_are_verified(docs, monkeypatch):
    """With a first seed under which all chunks look alike, the next one is taken."""
    real = exact_dedup.chunk_id
    monkeypatch.setattr(exact_dedup, "chunk_id", lambda chunk, seed: real(chunk if seed else F.substring(chunk, 1, 0), seed))
    assert len({row["keep_id"] for row in exact_dedup.exact_duplicates(docs).collect()}) == len(groups_of(TEXTS))


def test_rule_ledger(docs):
    found = by_id(quality_rules.rule_ledger(docs))
    for i, text in enumerate(TEXTS):
        text, words = text or "", WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + n for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[i]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len(covered) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert bool(row["failed_rules"] & quality_rules.mask(("few_words",))) == (len(words) < 10)


def test_ablation_counts_masks(docs):
    ledger = quality_rules.rule_ledger(docs)
    masks = [row["failed_rules"] for row in ledger.collect()]
    for row in quality_rules.ablation(ledger, "prose-1").collect():
        bit = quality_rules.mask((row["rule"],))
        assert row["failing"] == sum(bool(m & bit) for m in masks)
        assert row["failing_only_this"] == sum(m == bit for m in masks)


def test_mixture_meets_budgets(spark):
    """Shortages go to siblings first, then to the siblings of the parent."""
    sizes = {("a", "en"): 10, ("a", "fr"): 200, ("b", "en"): 400, (None, None): 300}
    rows = [(source, lang) for (source, lang), n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(
        [(i, "one two", lang, source) for i, (source, lang) in enumerate(rows)], "doc_id long, text string, lang string, source string"
    )
    mixture = source_mixing.Mixture(domains={"a": "x", "b": "y"}, weights={"domain": {"x": 1.0, "y": 1.0, "other": 2.0}}, budget_share=0.5)
    found = source_mixing.mix_sources(docs, mixture).groupBy("source", "lang").agg(
        F.first("leaf_budget").alias("budget"), F.sum(F.col("tokens") * F.col("copies")).alias("used")
    ).collect()
    budgets = {(row["source"], row["lang"]): row["budget"] for row in found}
    # Half of 1,820 tokens: 227.5 each for x and y, 455 for the rest. English in x has only 20.
    assert budgets == {("a", "en"): 20, ("a", "fr"): 207.5, ("b", "en"): 227.5, ("none", "none"): 455}
    assert all(abs(row["used"] - row["budget"]) <= 2 for row in found)
    repeated = source_mixing.Mixture(budget_share=2.0, max_epochs=3)
    assert source_mixing.mixed_documents(docs, repeated).count() == 2 * len(rows)


def test_golay_keys_meet():
    """Segments at most two bits apart always share a codeword: all syndromes, all errors."""
    patterns = near_dedup.error_patterns()
    errors = [0, *(1 << a for a in range(23)), *(1 << a | 1 << b for a, b in combinations(range(23), 2))]
    words = patterns[:, 0]
    near = near_dedup.code_indices(words)
    for error in errors:
        other = near_dedup.code_indices(words ^ error)
        assert ((near[:, :, None] == other[:, None, :]) & (near[:, :, None] >= 0)).any(axis=(1, 2)).all()


def test_near_duplicates(spark):
    rng = random.Random(5)
    base = [f"t{rng.randrange(500)}" for _ in range(400)]
    texts = [*TEXTS, *(" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 400, 20))]
    found = by_id(near_dedup.near_duplicates(frame(spark, texts)))
    prints = {}
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i]["fingerprint"] == f"{prints[i]:016x}"
    roots = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                roots[a] = roots[b] = min(roots[a], roots[b])
    assert {i: row["component_id"] for i, row in found.items()} == roots


def test_large_buckets_are_compared_in_blocks(spark):
    """Two large buckets; each fingerprint has one partner, half a bucket away."""
    rows = spark.range(20_003).selectExpr("id DIV 10001 AS key", "id % 10001 AS at").selectExpr(
        "key", "shiftleft(xxhash64(key, at % 5000), 1) + at DIV 5000 AS fingerprint", "at"
    )
    prints = [(row["key"], row["at"], row["fingerprint"]) for row in rows.collect()]
    first = {(key, at): value for key, at, value in prints if at < 5000}
    expected = {(first[key, at - 5000], value) for key, at, value in prints if 5000 <= at < 10_000 and (key, at - 5000) in first}
    found = near_dedup.bucket_links(rows.where("at < 10000").select("key", "fingerprint")).collect()
    assert {tuple(sorted((row["a"], row["b"]))) for row in found} == expected and len(expected) == 10_000


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {row["node"]: row["root"] for row in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 101: 100}


def test_token_tables_match_the_library(docs):
    path = tokenizer_path("word_bpe_49k.json")
    library, tables = Tokenizer.from_file(path), token_counts.WordTables(path)
    rng = random.Random(0)
    odd = ["It's they're 'r 're", "<|endoftext|>a", "ΟΔΟΣ İstanbul été", "\x1ca\x1db \xa0c"]
    odd += ["".join(rng.choice("abcdeéèSthing '.,!12 \n😀ßΣ") for _ in range(30)) for _ in range(100)]
    for text in odd:
        table = tables.table(text)
        for end in [len(text)] if "<|" in text else range(len(text) + 1):
            assert token_counts.count_at(table, end) == token_counts.library_count(library, text[:end]), text[:end]
    for i, row in by_id(token_counts.token_prefixes(docs, path, 1000)).items():
        text = TEXTS[i] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), token_counts.library_count(library, text))
        assert token_counts.library_count(library, text[:row["budget_chars"]]) <= 1000
        assert row["budget_chars"] == len(text) or token_counts.library_count(library, text[:row["budget_chars"] + 1]) > 1000


def test_tables_in_use_outlast_rare_ones():
    recent = token_counts.Recent(10)
    for i in range(100):
        recent.put(f"rare{i}", i)
        assert recent.get("frequent") == (True if i else None)
        if not i:
            recent.put("frequent", True)
    assert len(recent.new) <= 10 and len(recent.old) <= 10 and recent.get("rare0") is None


def test_packing_is_a_round_trip(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.packed_documents(docs, path).collect()
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((row for row in rows if row["doc_id"] == i), key=lambda row: row["start"])
        assert [number for row in pieces for number in row["ids"]] == ids
        assert all(row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes()) for row in pieces)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024 and ends[-1].bit_count() == 1


def test_sum_of_squares_choice():
    """The level taken is one that a search over all levels finds best."""
    rng, levels = random.Random(1), packing.SumOfSquares(20)
    for _ in range(500):
        size = rng.randint(1, 20)
        counts = levels.counts.copy()

        def cost(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 20
            return (after[:20] ** 2).sum()

        options = [level for level in range(20 - size + 1) if level == 0 or counts[level]]
        assert cost(levels.level_for(size)) == min(map(cost, options))
        levels.place(packing.Piece(0, 0, np.zeros(size, "<u4"), size))


def test_languages_of_unseen_texts(spark):
    words = {"en": "the and of that with house water over", "de": "der und ein nicht haus wasser über zwei", "fr": "le et une pas maison eau dans très"}
    rng = random.Random(2)
    made = [(lang, " ".join(rng.choices(words[lang].split(), k=15))) for lang in words for _ in range(40)]
    learned = frame(spark, [text for _, text in made], lang=[lang for lang, _ in made])
    model = language_id.train(learned)
    unseen = [" ".join(rng.choices(words[lang].split(), k=12)) for lang in words for _ in range(10)] + [None, "", "123 !!"]
    found = by_id(language_id.identify_languages(frame(spark, unseen), model))
    assert [found[i]["lang_pred"] for i in range(33)] == ["en"] * 10 + ["de"] * 10 + ["fr"] * 10 + ["und"] * 3
    assert all(0 <= row["score"] <= 1 for row in found.values())
    nothing = language_id.train(learned.where("false"))
    assert {row["lang_pred"] for row in language_id.identify_languages(learned, nothing).collect()} == {"und"}


@pytest.mark.parametrize("languages", [1, 2, 4, 6, 7, 40])
def test_codewords_differ(languages):
    codes = language_id.codewords(languages)
    assert len({tuple(code) for code in codes.tolist()}) == languages


def test_quality_network_learns(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices("calm prose about rivers and hills in spring".split(), k=60)) for _ in range(60)]
    bad = [" ".join(f"{w}###" for w in rng.choices("calm prose about rivers".split(), k=60)) for _ in range(30)]
    docs = frame(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(90) if i % 3], "doc_id long, label int")
    found = by_id(quality_model.score_quality(docs, quality_model.train(docs, labels)))
    assert len(found) == 92 and found[90]["score"] == found[91]["score"]
    held_out = [(found[i]["score"] >= 0.7) == (i < 60) for i in range(0, 90, 3)]
    assert sum(held_out) >= 28
    one_class = quality_model.train(docs, labels.where("label = 1"))
    assert 0.9 < one_class.score("anything") < 1


def test_likelihoods(spark):
    docs = frame(spark, TEXTS)
    found = by_id(language_model.text_likelihoods(docs, F.col("doc_id") % 5 != 1))
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")), ""] for i, text in enumerate(TEXTS)}
    counts = Counter(token for i, words in tokens.items() if i % 5 != 1 for token in words)
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        row = found[i]
        base = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)


def test_symbol_probabilities_sum_to_one():
    classes, size = 4, 400
    group = np.concatenate([np.arange(size - 12) % classes, np.arange(classes, classes + 12)])
    symbols = language_model.Symbols(group, classes, 100, np.arange(size), np.ones(size, int))
    model = language_model.LogBilinear(language_model.initial_parameters(language_model.Noise(symbols)), symbols, 0)
    logs = model.logs(np.tile([3, 309], (size, 1)), np.arange(size))
    assert (10.0**logs).sum() == pytest.approx(1, rel=1e-4)


def test_texts_split_into_words_at_once():
    texts = [None, "", " ", "a", "\tAb  c\u00c9\x0b", "x", "yz ", "q r s I", "\n\n", "end"]
    words, sizes = language_model.text_words(pa.array(["left out", *texts])[1:])
    expected = [[w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))] + [b""] for t in texts]
    assert words.to_pylist() == [word for text in expected for word in text]
    assert sizes.tolist() == [len(text) for text in expected]


def test_groups_and_runs_hold_everything_once():
    words = [f"w{n}".encode() for n in range(1000)]
    group, several = language_model.word_groups(words, np.full(1000, 0.001), 10)
    assert sorted(group[:10]) == list(range(several, several + 10)) and set(group[10:]) == set(range(several))
    few, none = language_model.word_groups(words[:3], np.full(3, 0.3), 10)
    assert few.tolist() == [0, 1, 2] and none == 0
    runs = language_model.group_runs(group, np.random.default_rng(0))
    assert sorted(runs[runs >= 0]) == list(range(1000)) and (runs[:, 0] >= 0).all()
    assert all(len(set(group[run[run >= 0]])) == 1 for run in runs)


def test_rarer_words_have_contexts_of_their_own(spark):
    """Words of the same frequency and ending differ by what they follow, beyond the first few hundred."""
    rng = random.Random(1)
    pairs = [f"k{i}aa v{i}zz" for i in range(300)]
    texts = [" ".join(rng.choices(pairs, k=100)) for _ in range(600)]
    right, wrong = " ".join(pairs), " ".join(f"k{i}aa v{(i + 7) % 300}zz" for i in range(300))
    found = by_id(language_model.text_likelihoods(frame(spark, [*texts, right, wrong]), F.col("doc_id") < 600))
    assert found[600]["base_score"] == pytest.approx(found[601]["base_score"])
    assert found[600]["score"] > found[601]["score"] + 100


def plain_spans(text):
    """The patterns as plain regular expressions."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m.group().split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c in "0123456789"][::-1]
        total = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(map(str.isdigit, m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_budgets_fill_like_water(spark):
    """Leaf budgets of random trees against a search for each node's common rate."""
    rng = np.random.default_rng(12)
    weights = {level: {f"{level[0]}{n}": float(rng.integers(0, 4)) for n in range(3)} for level in source_mixing.LEVELS}
    leaves = [(f"d{a}", f"l{b}", f"s{c}", int(rng.integers(0, 500))) for a in range(3) for b in range(3) for c in range(4) if rng.random() < 0.8]
    mixture = source_mixing.Mixture(weights=weights, budget_share=0.7, max_epochs=2)

    def shared(rows, budget, depth):
        if depth == 3:
            return {rows[0][:3]: budget}
        children = {}
        for row in rows:
            children.setdefault(row[depth], []).append(row)
        holds = {name: 2 * sum(row[3] for row in some) for name, some in children.items()}
        weight = {name: weights[source_mixing.LEVELS[depth]].get(name, 1.0) for name in children}
        low, high = 0.0, 1e7
        for _ in range(100):
            rate = (low + high) / 2
            low, high = (rate, high) if sum(min(holds[n], weight[n] * rate) for n in children) < budget else (low, rate)
        return {leaf: part for n, some in children.items() for leaf, part in shared(some, min(holds[n], weight[n] * high), depth + 1).items()}

    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    found = {(row.domain, row.lang, row.source): row.budget for row in source_mixing.leaf_budgets(table, mixture).collect()}
    expected = shared(leaves, 0.7 * sum(row[3] for row in leaves), 0)
    assert found.keys() == expected.keys()
    for leaf, budget in expected.items():
        assert found[leaf] == pytest.approx(budget, abs=0.01), leaf


def test_token_counts_for_mixing(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    counted = packing.with_token_counts(docs, path, "n_tokens")
    library = Tokenizer.from_file(path)
    assert {row.doc_id: row.n_tokens for row in counted.collect()} == {
        i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(TEXTS)
    }


def test_personal_data(spark):
    """Numbers and addresses here are made up for the test."""
    rng = random.Random(4)
    parts = ["1", "25", "0", ".", "@", "a", "b_", "-", "+", "(", " ", "é", "+1 (017) 555-7713", "4417744280351547", "x@y.z", "1.2.3.4"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        assert personal_data.pattern_spans(text) == plain_spans(text)
    usual = [f"some words {rng.choice(parts[-4:])} and more words {n}" for n in range(200)]
    docs = frame(spark, [*usual, "call (017) 555-7713 now", "no data here at all, but 12 dots", None, ""])
    found = by_id(personal_data.personal_data(docs, personal_data.train(docs)))
    assert [(s["start"], s["end"], s["kind"]) for s in found[200]["spans"]] == [(5, 19, "phone")]
    assert found[200]["patterns"] == [] and all(found[i]["spans"] == [] for i in (201, 202, 203))
    assert all([tuple(s) for s in found[i]["patterns"]] == plain_spans(text) for i, text in enumerate(usual))


def test_spans_are_the_best_division(monkeypatch):
    """The search against every way to divide short texts, made up here, also with tiny blocks."""
    rng = np.random.default_rng(8)
    words = ["555", "(017)", "-", "7713", "4417", "@", "a.b", "at", "mail", "dot", "com", "12.34.56.78²", "①", "+1", "77"]
    weights = rng.normal(0.4, 1.0, (len(personal_data.features("0", 0, 1)), len(personal_data.KINDS)))
    for round_ in range(150):
        monkeypatch.setattr(personal_data, "BLOCK", 1 + round_ % 5)
        text = " ".join(rng.choice(words, rng.integers(1, 5)))
        parts = personal_data.parts_of(text).tolist()
        options, rows = personal_data.candidates(text, parts, len(parts))
        scores = dict(zip(options, (rows @ weights).max(axis=1) - np.log(personal_data.MARGIN), strict=True)) if options else {}

        def best(i):
            if i >= len(parts):
                return 0.0
            return max([best(i + 1)] + [scores[i, j] + best(j) for j in range(i + 1, len(parts) + 1) if (i, j) in scores])

        places = {(parts[i][0], parts[j - 1][1]): score for (i, j), score in scores.items()}
        found = personal_data.best_spans(text, weights)
        assert sum(places[a, b] for a, b, _ in found) == pytest.approx(best(0)), text
        assert all(x[1] <= y[0] for x, y in zip(found, found[1:], strict=False))


def test_any_digits_are_safe():
    """Addresses and numbers here are made up for the test."""
    weights = np.zeros((len(personal_data.features("0", 0, 1)), len(personal_data.KINDS)))
    for text in ("192.168.10.1² note", "10.20.30.² x", "12.34.56.78²", "① 5551234567 ²²²²", "٣٤٥٦٧٨٩٠١٢ 1.2.3.٤"):
        assert personal_data.find_spans(text, weights)[0] == plain_spans(text)


def test_surroundings_reach_past_every_cue():
    """The address is made up for the test."""
    text = "Call 5 now or write to jane at mailserver dot example dot com today"
    assert any(text[a:b].find("jane at mailserver dot example dot com") >= 0 for a, b in personal_data.surroundings(text))


def test_unusual_forms_of_personal_data(spark):
    """Numbers and addresses here are made up for the test."""
    usual = [f"some words {('+1 (017) 555-7713', 'jo@mail.example.com', '1.2.3.4')[n % 3]} and more words {n}" for n in range(200)]
    forms = {
        "jane at firma dot ch": "email", "jane99 at mail dot com": "email", "jane at mail dot example dot museum": "email",
        "555-123-4567": "phone", "555.123.4567": "phone", "030 123 4567": "phone", "(017) 555-7713": "phone",
    }
    others = ["look at the dot here", "on 2024-01-15 at noon", "from 1999 2000 2001 on", "part 978-3-16-148410-0 of it"]
    docs = frame(spark, usual)
    weights = personal_data.train(docs)
    for form, kind in forms.items():
        assert personal_data.find_spans(f"write to {form} today", weights)[1] == [(9, 9 + len(form), kind)], form
    for text in others:
        assert personal_data.find_spans(text, weights)[1] == [], text


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert quality_rules.rule_ledger(none).count() == 0
    assert language_model.text_likelihoods(none, F.lit(True)).count() == 0
    assert personal_data.personal_data(none, personal_data.train(none)).count() == 0
    assert packing.packed_documents(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    mixed = none.withColumns({"lang": F.lit("en"), "source": F.lit("a")})
    assert source_mixing.mix_sources(mixed, source_mixing.Mixture()).count() == 0


def test_null_ids(spark):
    """A row without an id is treated like any other."""
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted((r["keep_id"] or 0, r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()) == [(0, True), (1, False), (1, True)]
    assert near_dedup.near_duplicates(docs).count() == 3
    assert language_model.text_likelihoods(docs, F.lit(True)).count() == 3
