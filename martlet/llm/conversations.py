"""Repair of damaged conversations at the least cost, found by an auction for shortest paths.

A sound conversation is empty or has an optional system turn, then pairs of a user and an
assistant turn.  Turns may be kept, given another role or deleted, and empty turns inserted, each
at an integer cost.  All ways of doing so form a lattice: a node stands for the turns dealt with
and the last role written, an arc for an edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.tables import quoted

_SPACE = r"\x20\x09-\x0D"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Last role written: none yet, system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_WRITTEN = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_FOLLOWS = {"su", "ua", "au"}

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, place long, role string, text string"


class Turn(NamedTuple):
    """What the repair needs to know of a turn."""

    initial: str
    unusable: bool  # blank or a duplicate: has to go
    truncated: bool


def _edits(turns: list[Turn], node: int) -> Iterator[tuple[str, int, int]]:
    """The edits possible at a node, by letter: (letter, cost, node after it)."""
    at, last = divmod(node, 4)
    if at < len(turns):
        yield "D", DELETE, node + 4
    yield "I", INSERT, 4 * at + _NEXT[last]
    if at < len(turns) and not turns[at].unusable:
        late = TRUNCATED * turns[at].truncated
        kept = _KEPT[last].get(turns[at].initial)
        if kept is not None:
            yield "K", late, 4 * (at + 1) + kept
        yield "R", REROLE + late, 4 * (at + 1) + _NEXT[last]


def node_prices(turns: list[Turn]) -> list[int]:
    """The least cost from every node to a sound end, by auction.

    No price ever exceeds the cost of an edit plus the price behind it.  A path starts at
    each node, those of the last turns first.  Where its last node can't afford any edit, that node's
    price rises to the cheapest one and the path draws back; otherwise it goes on by an edit that the
    price just pays.  At a node whose price is final it stops, and so become final all prices along it.

    Prices start at the lowest one behind the next turn, which they never undercut.  They are then a few units
    short at most, so the time grows with the number of turns, not with its square.
    """
    end = 4 * len(turns)
    price = [0] * (end + 4)
    final = [False] * (end + 4)
    final[end + _START] = final[end + _ASSISTANT] = True
    for origin in range(end + 3, -1, -1):
        if origin % 4 == 3 and origin < end:
            price[origin - 3: origin + 1] = [min(price[origin + 1: origin + 5])] * 4
        path = [origin]
        while not final[path[-1]]:
            node = path[-1]
            best, after = min((cost + price[to], to) for _, cost, to in _edits(turns, node))
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(after)
        for node in path:
            final[node] = True
    return price


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """The least cost, and the letters of its edits: Delete, Insert, Keep, Rerole.

    Of several cheapest repairs it is the first by letters: only edits that the prices just
    pay lie on a cheapest path, and each has a letter of its own."""
    price = node_prices(turns)
    node, end, letters = 0, 4 * len(turns), []
    while node not in (end + _START, end + _ASSISTANT):
        letter, node = next((letter, to) for letter, cost, to in _edits(turns, node) if price[node] == cost + price[to])
        letters.append(letter)
    return price[0], "".join(letters)


def _ordered(turns: DataFrame) -> list:
    return ["conv_id", F.col("turn").asc_nulls_first(), "role", "key"]


def _turns(df: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return df.select(quoted(conv_col).cast("long").alias("conv_id"), quoted(turn_col).cast("long").alias("turn"),
                     F.coalesce(quoted(role_col), F.lit(" ")).alias("role"),
                     F.coalesce(quoted(text_col), F.lit(" ")).alias("text")).withColumn("key", F.md5("text"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Rows one by one, and whether each begins a conversation."""
    last: object = batches
    for batch in batches:
        for row in batch.to_pylist():
            yield row["conv_id"] != last or last is batches, row
            last = row["conv_id"]


def _in_batches(rows: Iterator[dict], schema: pa.Schema, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row.values() if isinstance(v, str))
        if size > most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def repair_plans(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair as ``cost`` and ``audit``.

    Turns are taken by number, those without one first, equal numbers by role and then by a hash
    of the text.  A turn's first fault counts: ``blank`` (white space only), ``duplicate`` (role and text
    came before), ``truncated`` (no full stop, exclamation or question mark at the end).  ``gaps`` counts turn
    numbers missing between the first and the last, ``illegal`` neighbours whose roles can't follow each other.
    A missing role or text is a space; a role other than system, user and assistant, by its
    first letter, can't be kept.  Rows without ``conv_id`` form a conversation of their own.

    Texts stay where they are: of each turn only its hash and faults are shuffled, and a task holds
    three small fields per turn of one conversation, whose audit is a single value anyway.
    """
    rows = _turns(conversations, conv_col, turn_col, role_col, text_col)
    marked = rows.select(
        "conv_id", "turn", "role", "key", (~F.col("text").rlike(f"[^{_SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")).alias("truncated")).repartition("conv_id")
    equal = Window.partitionBy("conv_id", "role", "key").orderBy(F.col("turn").asc_nulls_first())
    ordered = (marked.withColumn("again", F.row_number().over(equal) > 1)
               .sortWithinPartitions(*_ordered(marked), "again"))

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        found: dict = {}
        turns: list[Turn] = []
        first = last = None

        def plan() -> dict:
            cost, audit = cheapest_repair(turns)
            illegal = sum(a.initial + b.initial not in _FOLLOWS for a, b in zip(turns, turns[1:]))
            gaps = last - first + 1 - found.pop("numbers") if first is not None else 0 * found.pop("numbers")
            return found | {"gaps": gaps, "illegal": illegal, "cost": cost, "audit": audit}

        for new, row in _conversations(batches):
            if new:
                if found:
                    yield plan()
                found = {"conv_id": row["conv_id"], "blank": 0, "duplicate": 0, "truncated": 0, "numbers": 0}
                turns, first, last = [], None, None
            fault = ("blank" if row["blank"] else "duplicate" if row["again"] else
                     "truncated" if row["truncated"] else None)
            if fault:
                found[fault] += 1
            turns.append(Turn(row["role"][:1] or " ", fault in ("blank", "duplicate"), fault == "truncated"))
            if row["turn"] is not None:
                found["numbers"] += row["turn"] != last
                first, last = row["turn"] if first is None else first, row["turn"]
        if found:
            yield plan()

    schema = _arrow(PLAN)
    return ordered.mapInArrow(lambda batches: _in_batches(plans(batches), schema), PLAN)


def repaired_turns(conversations: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns after the repairs of :func:`repair_plans`, numbered by ``place`` from 0.

    A conversation's plan is sorted before its turns, which then pass by one at a time, so a long
    conversation is never held.  In each partition the conversations come one after another, in order.
    """
    rows = _turns(conversations, conv_col, turn_col, role_col, text_col).withColumn("plan", F.lit(False))
    leads = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit("").alias("key"), F.lit(True).alias("plan"))
    ordered = (rows.unionByName(leads).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.desc("plan"), *_ordered(rows)[1:]).drop("key", "turn"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        conv, audit, at, place, last = None, "", 0, 0, _START

        def insertions() -> Iterator[dict]:
            nonlocal at, place, last
            while audit[at: at + 1] == "I":
                last = _NEXT[last]
                yield {"conv_id": conv, "place": place, "role": _WRITTEN[last], "text": ""}
                at, place = at + 1, place + 1

        for _, row in _conversations(batches):
            if row["plan"]:
                conv, audit, at, place, last = row["conv_id"], row["text"], 0, 0, _START
            else:
                edit, role = audit[at], row["role"]
                at += 1
                if edit != "D":
                    last = _NEXT[last] if edit == "R" else _KEPT[last][role[0]]
                    yield {"conv_id": conv, "place": place, "role": _WRITTEN[last] if edit == "R" else role,
                           "text": row["text"]}
                    place += 1
            yield from insertions()

    schema = _arrow(TURNS)
    return ordered.mapInArrow(lambda batches: _in_batches(repaired(batches), schema), TURNS)


def _digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of ``role:text`` lines per conversation, for turns as :func:`repaired_turns` orders them."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        conv, digest = None, None
        for new, row in _conversations(batches):
            if new:
                if digest:
                    yield {"conv_id": conv, "repaired_sha256": digest.hexdigest()}
                conv, digest = row["conv_id"], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{row['role']}:{row['text']}".encode())
        if digest:
            yield {"conv_id": conv, "repaired_sha256": digest.hexdigest()}

    ddl = "conv_id long, repaired_sha256 string"
    schema = _arrow(ddl)
    return turns.mapInArrow(lambda batches: _in_batches(digests(batches), schema), ddl)


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation in ``conv_ids``, and a hash of its repaired turns.

    A conversation without turns has zeros, no edits and the hash of an empty text."""
    plans = repair_plans(conversations)
    digests = _digests(repaired_turns(conversations, plans))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conv_ids.select(F.col("conv_id").cast("long").alias("id")).distinct()
    empty = hashlib.sha256().hexdigest()
    return (ids.join(plans, F.col("id").eqNullSafe(plans["conv_id"]), "left").drop("conv_id")
            .join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left")
            .select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256")))
