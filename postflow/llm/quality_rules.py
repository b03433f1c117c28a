"""Quality rules kept in a ledger: measured once, judged by any policy.

``rule_ledger`` evaluates every rule once per document and stores its measurements with a bitmask
of the rules that the text fails. A policy is a named, versioned set of rules: applying one, or
asking what a single rule costs (``ablation``), only touches the masks, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.texts import WORD, bound, squeezed, text_or_empty

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# The rules by name, in the order of their bits: a rule holds where the text FAILS it.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
}
BASE = ("few_words", "repeated_windows")

# Policies by version. A new version is a new entry, so that old results can be told apart.
POLICIES = {
    "base-1": BASE,
    "prose-1": (*BASE, "symbols", "repeated_lines", "word_length", "capitals"),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text has twice or more."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        """Words covered by windows at the sorted positions ``found``."""
        steps = F.transform(found, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(found, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def positions(ordered: Column) -> Column:
        """Positions of the windows that equal a neighbour in the order by hash."""
        twins = F.filter(ordered, lambda w, i: (
            F.get(ordered, i - 1)["hash"].eqNullSafe(w["hash"]) | F.get(ordered, i + 1)["hash"].eqNullSafe(w["hash"])
        ))
        return F.array_sort(F.transform(twins, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(bound(ordered, positions), covered)
        )

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(bound(bound(hashed, windows), count))


def _measurements(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(squeezed(text)),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bound(words, repeated_words),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measurements and ``failed_rules``.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``failed_rules`` has a bit for each
    of ``RULES``. A null text counts as empty: it has no words and fails ``few_words``. Repeated
    rows are judged one by one, and an empty table gives an empty ledger.
    """
    text = F.col("body")
    split = docs.select(
        "doc_id",
        text_or_empty().alias("body"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    measured = split.select("doc_id", *[
        value.cast("long").alias(name)
        for name, value in _measurements(text, F.col("words"), F.col("lines")).items()
    ])
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.select("*", failed.cast("long").alias("failed_rules"))


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy version."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that would stay without it.

    The ledger is first counted by its masks, of which there are at most 2 to the number of
    rules, so the comparison costs one small aggregation however many rules are tried.
    """
    rules = POLICIES[policy]
    masks = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(rules))).alias("bits")).count()
    names = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit")) for rule in rules
    ]))
    return masks.select("bits", "count", names.alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("failing_only_this"),
    )
