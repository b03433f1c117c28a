"""Mixing sources to target weights through a domain-language-source tree.

Each node shares its token budget among its children by weight. A child that holds fewer tokens
than its share gives the rest to its siblings first; only what a whole subtree cannot supply goes
back to the siblings of its ancestors. At the leaves the budget becomes documents: whole seeded
epochs as long as they fit, then the prefix of one more epoch, in that epoch's own random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.packing import with_token_counts
from postflow.llm.texts import WORD, keyed, text_or_empty
from postflow.workspace import checkpointed

LEVELS = ("domain", "lang", "source")
# Each leaf's epoch order is cut into this many slices, so that a leaf may hold most rows.
SLICES = 4096


@dataclass(frozen=True)
class Mixture:
    """Target weights and limits of a mixture.

    ``domains`` gives the domain of a source; other sources are in domain ``other``. ``weights``
    holds the weight of a node relative to its siblings by level and name; a node without one
    weighs ``default_weight``. ``budget_share`` is the total budget as a share of all tokens, and
    no document is taken more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_weight: float = 1.0
    budget_share: float = 0.5
    max_epochs: int = 1
    seed: int = 0


def _lookup(values: Mapping[str, object], key: Column, default: object) -> Column:
    if not values:
        return F.lit(default)
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(table, key), F.lit(default))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def _share(nodes: DataFrame, parent: list[str], mixture: Mixture, level: str) -> DataFrame:
    """``nodes`` with ``budget``: the parent's budget shared by weight, within each capacity.

    In the order of capacity per weight, a node is full as long as the budget left by the nodes
    before it covers its capacity at the common rate; the others split the rest by weight.
    """
    weighted = nodes.withColumn("weight", _lookup(mixture.weights.get(level, {}), F.col(level), mixture.default_weight).cast("double"))
    fill = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.partitionBy(*parent).orderBy("fill", level)
    siblings = Window.partitionBy(*parent)
    ranked = weighted.withColumn("fill", fill).withColumns({
        "before": F.sum("capacity").over(order) - F.col("capacity"),
        "open_weight": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
    })
    full = ranked.withColumn(
        "full", (F.col("weight") > 0) & (F.col("fill") * F.col("open_weight") + F.col("before") <= F.col("parent_budget"))
    )
    rest = F.col("parent_budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0))
    weights = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    part = F.when(F.col("weight") > 0, rest * F.col("weight") / weights).otherwise(F.lit(0.0))
    return full.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(part).cast("double")).drop(
        "fill", "before", "open_weight", "full", "weight", "parent_budget"
    )


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """``leaves`` (domain, lang, source, tokens) with ``budget``, the tokens to take of each."""
    capacity = (F.sum("tokens") * mixture.max_epochs).cast("double").alias("capacity")
    total = F.sum("capacity").over(Window.partitionBy()) / mixture.max_epochs * mixture.budget_share
    nodes = _share(leaves.groupBy("domain").agg(capacity).withColumn("parent_budget", total), [], mixture, "domain")
    for depth in (1, 2):
        above, here = list(LEVELS[:depth]), list(LEVELS[: depth + 1])
        parents = nodes.select(*above, F.col("budget").alias("parent_budget"))
        nodes = _share(leaves.groupBy(*here).agg(capacity).join(parents, above), above, mixture, LEVELS[depth])
    return nodes.select(*LEVELS, "budget")


def mix_sources(docs: DataFrame, mixture: Mixture, tokens: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """How often a mixture takes each document.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. ``tokens``
    counts a document's tokens (default: its words). Returns one row per input row: ``doc_id``,
    ``domain``, ``lang``, ``source``, ``tokens``, ``leaf_tokens`` and ``leaf_budget`` of its leaf,
    and ``copies``, the number of epochs that take it. Columns named in ``keep`` come first.

    A null language or source is a node of its own, named ``none``. A null text has no tokens;
    documents without tokens come with the first whole epoch or prefix that reaches them.
    Repeated rows are told apart by nothing but chance of order and are taken together or one
    after the other. An empty table gives an empty result.
    """
    named = F.coalesce(F.col("source"), F.lit("none"))
    slim = checkpointed(docs.select(
        *keep, "doc_id",
        _lookup(mixture.domains, named, "other").alias("domain"),
        F.coalesce(F.col("lang"), F.lit("none")).alias("lang"),
        named.alias("source"),
        (count_words(text_or_empty()) if tokens is None else tokens).cast("long").alias("tokens"),
    ))
    leaves = checkpointed(slim.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")))
    budgets = leaves.join(leaf_budgets(leaves, mixture), list(LEVELS)).select(
        *LEVELS,
        F.col("tokens").alias("leaf_tokens"),
        F.col("budget").alias("leaf_budget"),
        F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(F.lit(mixture.max_epochs)).alias("epochs"),
    )
    # The order of the last epoch is random by leaf and epoch number. Its slices are ordered by
    # the hash's leading bits, so a slice knows where it starts from the totals of those before.
    placed = slim.join(budgets, list(LEVELS)).withColumn("order", F.xxhash64(F.lit(mixture.seed), "epochs", "doc_id"))
    placed = placed.withColumn("slice", F.floor(F.col("order") / (2**64 // SLICES)))
    within = Window.partitionBy(*LEVELS, "slice").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    slices = placed.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("slice_tokens"))
    ahead = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(*LEVELS, "slice", F.coalesce(F.sum("slice_tokens").over(ahead), F.lit(0)).alias("start"))
    reached = placed.join(starts, [*LEVELS, "slice"]).withColumn("end", F.col("start") + F.sum("tokens").over(within))
    rest = F.col("leaf_budget") - F.col("epochs") * F.col("leaf_tokens")
    # The document that crosses the budget is taken if at least half of it fits.
    extra = (F.col("epochs") < mixture.max_epochs) & (F.col("end") - F.col("tokens") / 2 <= rest)
    return reached.select(
        *keep, "doc_id", *LEVELS, "tokens", "leaf_tokens", "leaf_budget",
        (F.col("epochs") + extra.cast("long")).alias("copies"),
    )


def mixed_documents(docs: DataFrame, mixture: Mixture, tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with each row as often as the mixture takes it; all columns stay.

    Budgets count the tokens of a tokenizer's JSON file, or words without one. Rows are told apart by
    their place, so null and repeated ids are no trouble; see ``mix_sources`` for null languages,
    sources and texts. An empty table stays empty.
    """
    rows, key = keyed(docs)
    slim = rows.select(key, "doc_id", "lang", "source", "text")
    if tokenizer_path:
        slim = with_token_counts(slim, tokenizer_path, "tokens")
    tokens = F.col("tokens") if tokenizer_path else None
    copies = mix_sources(slim, mixture, tokens, keep=(key,)).where("copies > 0").select(
        key, F.sequence(F.lit(1), F.col("copies").cast("int")).alias("times")
    )
    columns = [rows[name] for name in docs.columns]
    return rows.join(copies, key).select(*columns, F.explode(copies["times"]).alias(key)).drop(key)
