"""Conversations repaired to alternate properly: an optional system turn, then pairs of a user's
and an assistant's turn.

The roles are parsed by a shift-reduce automaton that follows all repairs at once. Its stacks form
a graph: each live top stands for all edit sequences that led to it, of which only the cheapest is
kept. Spark finds the faults and puts each conversation's turns in order; the parser sees one letter
per turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.texts import BLANKS
from postflow.workspace import materialize, run_folder

# The grammar: pairs = user assistant | system user assistant | pairs user assistant.
# A conversation is empty or pairs. SHIFT names the state after a role; REDUCE how many roles a
# finished rule takes off the stack.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 4, (2, "a"): 5, (4, "a"): 6, (3, "u"): 7, (7, "a"): 8}
REDUCE = {5: 2, 6: 3, 8: 3}
PAIRS = 3
FINAL = (0, PAIRS)

ROLES = {"u": "user", "a": "assistant"}
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
# A turn as the parser sees it: its role's first letter (``-`` for other roles), upper case if the
# text is cut off; ``x`` if the turn has to go.
GONE = "x"


class Top(NamedTuple):
    """A live stack top: the cheapest edits that lead to it, and the stack below."""

    cost: int
    audit: str
    below: tuple[int, ...]


def _shifted(tops: dict[int, Top], made: dict[int, Top], role: str, cost: int, edit: str) -> bool:
    """Moves every top of ``tops`` over ``role`` into ``made``; equal tops merge to the cheapest.
    True if ``made`` has changed."""
    changed = False
    for state, top in list(tops.items()):
        after = SHIFT.get((state, role))
        if after is None:
            continue
        below = (*top.below, state)
        if after in REDUCE:
            below, after = below[:len(below) + 1 - REDUCE[after]], PAIRS
        new = Top(top.cost + cost, top.audit + edit, below)
        if after not in made or new[:2] < made[after][:2]:
            made[after] = new
            changed = True
    return changed


def _with_inserts(tops: dict[int, Top]) -> dict[int, Top]:
    while any([_shifted(tops, tops, role, INSERT_COST, "I") for role in ROLES]):
        pass
    return tops


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of ``turns``, a letter each.

    The audit has one letter per edit in order: K(eep), R(erole), D(elete) or I(nsert). Of equally
    cheap repairs the one whose audit comes first in ASCII order is taken.
    """
    settled, tops = "", {0: Top(0, "", ())}
    for turn in turns:
        tops = _with_inserts(tops)
        made = {state: Top(top.cost + DELETE_COST, top.audit + "D", top.below) for state, top in tops.items()}
        if turn != GONE:
            cut = TRUNCATED_COST if turn.isupper() or turn == "_" else 0
            _shifted(tops, made, turn.lower(), cut, "K")
            for role in ROLES:
                _shifted(tops, made, role, REROLE_COST + cut, "R")
        tops = made
        # Edits that all tops share are settled; cutting them off keeps the steps short.
        if len(shared := commonprefix([top.audit for top in tops.values()])) > 1000:
            settled += shared
            tops = {state: top._replace(audit=top.audit[len(shared):]) for state, top in tops.items()}
    cost, audit = min(top[:2] for state, top in _with_inserts(tops).items() if state in FINAL)
    return cost, settled + audit


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edits = [cheapest_edits(turns) for turns in batch["turns"].to_pylist()]
        costs, audits = ([edit[i] for edit in edits] for i in (0, 1))
        kept = batch.drop_columns(["turns"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
            names=[*kept.schema.names, "cost", "audit"],
        )


def _initial(role: Column) -> Column:
    return F.coalesce(F.substring(role, 1, 1), F.lit(""))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with each row's ``place`` in its conversation
    (from 1) and its first ``fault``: blank, duplicate, truncated or null.

    Rows come by turn, nulls first; rows of one turn by role and text.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    order = ("turn", "role", "text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    seen = rows.withColumn("again", again)
    placed = seen.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order, "again")))
    shown = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = (
        F.when(shown == "", "blank").when(F.col("again"), "duplicate")
        .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return placed.select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def repair_plans(ordered: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``ordered_turns``, and its cheapest repair.

    Returns ``conv_id``, ``gaps`` (turn numbers that are missing), ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` (neighbours whose roles may not follow each other), ``cost``
    and ``audit`` (see ``cheapest_edits``).
    """
    initial = _initial(F.col("role"))
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), GONE)
        .when(~initial.isin("s", "u", "a"), F.when(F.col("fault").isNull(), "-").otherwise("_"))
        .when(F.col("fault").isNull(), initial).otherwise(F.upper(initial))
    )
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place"))
    illegal = before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")
    rows = ordered.select("conv_id", "turn", "place", "fault", letter.alias("letter"), illegal.alias("illegal"))
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    told = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *faults,
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "").alias("turns"),
    )
    kind = told.select("conv_id").schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long"
    return told.mapInArrow(_audits, f"conv_id {kind}, {counts}, cost long, audit string")


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repair: ``conv_id``, ``position`` (from 1), ``edit``, ``role``, ``text``.

    Inserted turns have an empty text. Deleted turns are left out.
    """
    edits = plans.select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''")
    along = Window.partitionBy("conv_id").orderBy("step")
    steps = edits.withColumn("place", F.sum((F.col("edit") != "I").cast("int")).over(along)).withColumn(
        "position", F.sum((F.col("edit") != "D").cast("int")).over(along)
    ).where("edit <> 'D'").withColumn("source", F.when(F.col("edit") != "I", F.col("place")))
    rows = ordered.select(F.col("conv_id").alias("of"), F.col("place").alias("source"), F.col("role").alias("old_role"), "text")
    joined = steps.join(rows, steps["conv_id"].eqNullSafe(rows["of"]) & (steps["source"] == rows["source"]), "left")
    # With a system turn in front, users have the even positions.
    led = F.first(F.col("old_role").startswith("s") & (F.col("edit") == "K")).over(Window.partitionBy("conv_id").orderBy("position"))
    even = (F.col("position") % 2 == 0) == F.coalesce(led, F.lit(False))
    role = F.when(F.col("edit") == "K", F.col("old_role")).when(even, "user").otherwise("assistant")
    return joined.select("conv_id", "position", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per conversation of rows that come in order, each text read once."""
    current, digest = None, None

    def row(ended: list) -> pa.RecordBatch:
        ids, sums = [conv for conv, _ in ended], [found.hexdigest() for _, found in ended]
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(sums, pa.string())], names=["conv_id", "sha256"])

    for batch in batches:
        kind, ended = batch.schema.field("conv_id").type, []
        for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if digest is not None and conv == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    ended.append((current, digest))
                current, digest = conv, hashlib.sha256()
            digest.update(line.encode())
        yield row(ended)
    if digest is not None:
        yield row([(current, digest)])


def transcript_checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repaired_turns``, written as lines of ``role:text``."""
    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    kind = lines.schema["conv_id"].dataType.simpleString()
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "line").mapInArrow(_checksums, f"conv_id {kind}, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repair plan of each conversation, and the turns after it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. See
    ``repair_plans`` and ``repaired_turns`` for what the two tables hold.

    Rows without a conversation form one of their own, and rows without a turn number come first. A
    null text is blank; a null role fits nowhere and is replaced or deleted. Repeated rows are
    duplicates. A conversation that loses all turns has a plan but no turns; an empty table gives
    two empty ones.
    """
    run = run_folder(turns.sparkSession, "conversations")
    ordered = materialize(ordered_turns(turns), f"{run}/turns")
    plans = materialize(repair_plans(ordered), f"{run}/plans")
    return plans, repaired_turns(ordered, plans)
