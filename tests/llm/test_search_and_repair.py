"""Benchmark passages, ranked search and conversation repair against brute force, on small rows
made here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from postflow.llm import conversation_repair as repair
from postflow.llm import decontamination, postings, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "the quick brown fox jumps over the lazy dog near Älvsjö station at nine"
ITEMS = [(1, PASSAGE), (2, "to be or not"), (3, None), (4, "..."), (None, "nameless words stand here"), (2, "to be or not"), (10, "the the the the the the the the the the the the")]


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def documents():
    """Made-up texts: passages whole, cut, edited and repeated, odd characters, long and empty texts."""
    fixed = [
        None, "", "?!", PASSAGE.upper().replace("Ä", "Ä"), f"So {PASSAGE.replace(' ', ', ')}. {PASSAGE}!", PASSAGE[:50],
        "the quick brown fox suddenly jumps over the lazy dog near Älvsjö station at nine", "to be, or not to be or not",
        "the " * 500, "Nameless words stand here, 日本語 ²", "to be or nothing", "x " * 5000 + PASSAGE,
    ]
    dice = random.Random(5)
    pool = words(PASSAGE) + ["to", "be", "or", "not", "the"]
    return fixed + [" ".join(dice.choices(pool, k=dice.randint(1, 60))) for _ in range(60)] + [PASSAGE] * 5


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i if i != 7 else None, text, "x", 1) for i, text in enumerate(documents())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string, row int").repartition(3)
    return rows, docs, spark.createDataFrame(ITEMS, "item_id long, text string")


def test_contamination(tables):
    rows, docs, items = tables
    found = {row["doc_id"]: row for row in decontamination.contamination(docs, items).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        place, hit, named = words(text), set(), set()
        for item_id, item in ITEMS:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            at = {i + n for i in range(len(place) - size + 1) if tuple(place[i:i + size]) in windows for n in range(size)}
            hit |= at
            named |= {str(item_id)} if at and item_id is not None else set()
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(place), len(hit), sorted(named)), text
        assert set(row["near_items"]) >= named
    edited = "the lazy dog near Älvsjö station fox at nine jumps over quick brown"
    assert decontamination.contamination(docs.where("doc_id = -1"), items).count() == 0
    one = docs.sparkSession.createDataFrame([(1, PASSAGE.replace("brown fox", "fox brown")), (2, edited)], "doc_id long, text string")
    near = {row["doc_id"]: row for row in decontamination.contamination(one, items.where("item_id = 1")).collect()}
    assert near[1]["near_items"] == ["1"] and near[2]["near_items"] == []
    assert decontamination.contamination(docs, items.where("item_id = 3")).where("n_hit > 0").count() == 0


def test_passages_name_their_words(tables):
    _, docs, items = tables
    found = decontamination.benchmark_passages(docs, items).where("exact AND item_id = 1 AND doc_id = 4").collect()
    assert sorted((row["first_word"], row["last_word"]) for row in found) == [(2, 15), (16, 29)]


def test_ranked_search(tables):
    rows, docs, items = tables
    counts = [(doc_id, Counter(words(text))) for doc_id, text, *_ in rows]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    expected = []
    for item_id, text in ITEMS:
        scores = []
        for doc_id, c in counts:
            m = 25 + (75 * c.total() * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                for t in words(text) if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:10], 1)]
    found = [tuple(row) for row in ranked_search.best_documents(docs, items).collect()]
    assert Counter(found) == Counter(expected)
    assert ranked_search.best_documents(docs.where("doc_id = -1"), items).count() == 0
    assert ranked_search.best_documents(docs, items.where("item_id = 3")).count() == 0


def test_terms_are_counted_where_their_document_is_read(spark):
    docs = spark.createDataFrame([(1, "Tea, TEA é2É\ttea\x00ÉA"), (None, None), (1, "cup")], "doc_id long, text string")
    terms = spark.sql("SELECT * FROM VALUES ('', 0L), ('tea', 1L), ('é2É', 2L), ('Éa', 3L), ('pot', 4L) AS terms(word, term)")
    counted = postings.term_counts(docs, terms)
    found = sorted(tuple(row) for row in counted.drop("row").fillna(-1).collect())
    assert found == [(-1, 0, 0, 0), (1, 1, 0, 0), (1, 5, 0, 0), (1, 5, 1, 3), (1, 5, 2, 1), (1, 5, 3, 1)]
    assert "hashpartitioning" not in counted._jdf.queryExecution().executedPlan().toString()


def brute_force(turns):
    """The cheapest repair by trying every sequence of edits, with at most a few insertions."""
    best = None

    def search(i, roles, cost, audit, inserted):
        nonlocal best
        if best is not None and cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserted < 4:
            for role in "ua":
                search(i, roles + role, cost + 2, audit + "I", inserted + 1)
        if i == len(turns):
            return
        turn = turns[i]
        search(i + 1, roles, cost + 3, audit + "D", inserted)
        if turn != "x":
            cut = int(turn.isupper() or turn == "_")
            search(i + 1, roles + turn.lower(), cost + cut, audit + "K", inserted)
            for role in "ua":
                search(i + 1, roles + role, cost + 2 + cut, audit + "R", inserted)

    search(0, "", 0, "", 0)
    return best


def test_cheapest_edits_are_the_cheapest():
    for length in range(4):
        for turns in product("suaxUA-", repeat=length):
            assert repair.cheapest_edits("".join(turns)) == brute_force(turns), turns


def test_long_conversations_settle():
    assert repair.cheapest_edits("ua" * 20_000 + "x") == (3, "K" * 40_000 + "D")
    assert repair.cheapest_edits("s" + "uua" * 900)[0] == 1800


def test_repaired_conversations(spark):
    """Made-up chat turns with each fault."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 4, "user", "Bye"),
        (2, None, "user", "One."), (2, 3, "user", "One."), (2, 4, None, "Two."), (2, 5, "tool", " \n"), (2, 9, "user", None),
        (3, 0, "user", ""), (None, 1, "assistant", "Who?"), (None, 1, "assistant", "Who?"),
    ]
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, place int").repartition(4)
    plans, repaired = repair.repair_conversations(turns)
    found = {row["conv_id"]: tuple(row)[1:] for row in plans.collect()}
    assert found == {
        1: (1, 0, 0, 1, 0, 3, "KKKD"), 2: (3, 2, 1, 0, 4, 11, "KDRDD"), 3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 1, 0, 1, 5, "IKD"),
    }
    texts = {}
    for row in sorted(repaired.collect(), key=lambda row: row["position"]):
        texts.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    assert texts == {
        1: ["system:Be kind.", "user:Hi!", "assistant:Hello."],
        2: ["user:One.", "assistant:Two."], None: ["user:", "assistant:Who?"],
    }
    sums = {row["conv_id"]: row["sha256"] for row in repair.transcript_checksums(repaired).collect()}
    assert sums == {conv: hashlib.sha256("\n".join(lines).encode()).hexdigest() for conv, lines in texts.items()}
    empty, none = repair.repair_conversations(turns.where("conv_id = 99"))
    assert empty.count() == none.count() == 0
