"""Repairing the order of turns in conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs of a user and an assistant
turn.  Turns can be kept, given another role, deleted or inserted.

The cheapest edits follow from costs that are worked out from the last turn to the first: one cost for each
role that may have come before.  Less their minimum, these costs take few different values, so a table can hold
what every possible block of four turns does to each of them.  A conversation is then read a block at a time.  Its
edits are chosen from the first turn on, and for that each block's own costs are worked out once more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from hashlib import blake2b, sha256
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dockledger.llm.batches import slices
from dockledger.llm.columns import WHITE_SPACE

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # what each edit costs, and a truncated turn that stays
BLOCK = 4
SIGNS = "DIKR"  # delete, insert, keep, relabel
ROLES = {"u": "user", "a": "assistant"}

# What may come before a turn: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ["u", "u", "a", "u"]  # the role, besides system at the start, that may follow
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# Kinds of turns: one to delete, else its role's initial and whether it is truncated.
KINDS = [None, *((role, cut) for role in ("s", "u", "a", "") for cut in (False, True))]
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")


def _inserting(costs: list[int]) -> tuple[int, ...]:
    """``costs`` where turns may also be inserted first."""
    for _ in AFTER:
        costs = [min(cost, INSERT + costs[AFTER[role]]) for cost, role in zip(costs, NEXT)]
    return tuple(costs)


def _edits(kind: tuple[str, bool] | None, before: int) -> Iterator[tuple[str, int, int]]:
    """Sign, cost and what comes before the next turn, for each edit of a turn of this kind."""
    yield "D", DELETE, before
    if kind:
        role, cut = kind
        if role == NEXT[before] or role == "s" and before == START:
            yield "K", TRUNCATED * cut, AFTER[role]
        yield "R", RELABEL + TRUNCATED * cut, AFTER[NEXT[before]]


class CostTable:
    """All costs that can occur, what blocks of turns do to them, and the first edits that lead to them."""

    def __init__(self) -> None:
        far = 10 * INSERT
        self.costs = [_inserting([0, far, far, 0])]  # after the last turn
        steps = []
        for costs in self.costs:  # grows until no new costs appear
            steps.append([])
            for kind in KINDS:
                new = _inserting([min(cost + costs[after] for _, cost, after in _edits(kind, before)) for before in range(4)])
                rest = tuple(cost - min(new) for cost in new)
                if rest not in self.costs:
                    self.costs.append(rest)
                steps[-1].append((self.costs.index(rest), min(new)))
        self.turn = tuple(np.array(steps).transpose(2, 0, 1))
        self.block, width = self.turn, 1
        while width < BLOCK:
            (costs, added), width = self.block, 2 * width
            first = costs[costs].transpose(0, 2, 1), (added[:, :, None] + added[costs]).transpose(0, 2, 1)
            self.block = tuple(part.reshape(len(costs), -1) for part in first)

    @cache
    def choose(self, costs: int, kind: int, before: int) -> tuple[str, int]:
        """The cheapest edits at a turn with ``costs`` after it, the first in the order of SIGNS among equals, and what is then before the next."""
        after, added = (int(part[costs, kind]) for part in self.turn)
        left = self.costs[after][before] + added
        for sign, cost, then in sorted([*_edits(KINDS[kind], before), ("I", INSERT, AFTER[NEXT[before]])]):
            if sign == "I" and left == cost + added + self.costs[after][then]:
                more, last = self.choose(costs, kind, then)
                return "I" + more, last
            if sign != "I" and left == cost + self.costs[costs][then]:
                return sign, then
        raise AssertionError("some edit has the least cost")

    def repair(self, kinds: bytes) -> tuple[int, str]:
        """Cost and signs of the cheapest edits."""
        whole = len(kinds) - len(kinds) % BLOCK
        codes = np.frombuffer(kinds[:whole], np.uint8).reshape(-1, BLOCK) @ len(KINDS) ** np.arange(BLOCK)[::-1]
        ends, total = bytearray(len(codes) + 1), 0
        at = 0
        for kind in reversed(kinds[whole:]):
            at, added = (int(part[at, kind]) for part in self.turn)
            total += added
        ends[-1] = at
        for i in range(len(codes) - 1, -1, -1):
            at, added = (int(part[at, codes[i]]) for part in self.block)
            ends[i], total = at, total + added
        total += self.costs[at][START]

        signs, before = [], START
        for i in range(len(codes) + 1):
            block = kinds[BLOCK * i:BLOCK * (i + 1)]
            after = [ends[i + 1] if i < len(codes) else 0]
            for kind in reversed(block[1:]):
                after.append(int(self.turn[0][after[-1], kind]))
            for kind, costs in zip(block, reversed(after)):
                sign, before = self.choose(costs, kind, before)
                signs.append(sign)
        return total, "".join(signs) + "I" * (self.costs[0][before] // INSERT)


@cache
def _table() -> CostTable:
    return CostTable()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in slices(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 1000):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def _plan(turns: Iterable[tuple]) -> tuple:
    """COUNTS and the signs of the edits, for the turns of one conversation in order."""
    n, kinds, seen = dict.fromkeys(COUNTS, 0), bytearray(), set()
    first = last = previous = None
    for _, listed, turn, role, text in turns:
        if listed:  # names the conversation only
            continue
        if turn is not None:
            n["gaps"] += turn != last
            first, last = turn if first is None else first, turn
        initial, end = role[:1], text.rstrip(WHITE_SPACE)[-1:]
        digest = blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not end else "duplicate" if digest in seen else "truncated" if end not in ".!?" else None
        seen.add(digest)
        if fault:
            n[fault] += 1
        kinds.append(0 if fault in FAULTS[:2] else KINDS.index((initial if initial in AFTER else "", fault == "truncated")))
        n["illegal"] += previous is not None and previous + initial not in ("su", "ua", "au")
        previous = initial
    n["gaps"] = 0 if first is None else last - first + 1 - n["gaps"]
    n["cost"], signs = _table().repair(bytes(kinds))
    return *n.values(), signs


def _edited(turns: Iterable[tuple], signs: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits."""
    turns, before = iter(turns), START
    for sign in signs:
        _, _, _, role, text = next(turns) if sign != "I" else (None,) * 5
        if sign != "D":
            initial = role[:1] if sign == "K" else NEXT[before]
            yield role if sign == "K" else ROLES[initial], text or ""
            before = AFTER[initial]


def _ordered(turns: DataFrame, listed: DataFrame) -> DataFrame:
    """Turns by conversation, each led by its row of ``listed`` (``conv_id``, ``listed``)."""
    turns = turns.select("conv_id", F.lit(None).cast(listed.schema["listed"].dataType).alias("listed"), F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = turns.unionByName(listed, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("listed").isNull(), "turn", "role", "text")


def _each(rows: DataFrame, act: Callable[[object, Iterator[tuple]], Iterable[tuple]], fields: list[StructField]) -> DataFrame:
    """The rows that ``act`` makes of each conversation, led by ``conv_id``."""
    schema = StructType([StructField("conv_id", rows.schema["conv_id"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        made = ((conv, *row) for conv, turns in groupby(_rows(batches), lambda row: row[0]) for row in act(turns))
        yield from _batches(made, to_arrow_schema(schema))

    return rows.mapInArrow(run, schema)


PLAN = [*(StructField(name, LongType()) for name in COUNTS), StructField("audit", StringType())]


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` (the same role and text came before) and
    ``truncated`` (no closing ``.``, ``!`` or ``?``) the turns by their first fault, and ``illegal`` the
    neighbours whose roles may not follow each other.  Roles count by their initial.  ``audit`` has one of SIGNS for each edit.

    ``conversations`` (``conv_id``) adds those that may have no turns left.  Turns come in the order of ``turn``,
    null first, then ``role`` and ``text``; null roles and texts count as empty, and null ids as one conversation.  A task
    holds some hundred bytes for each different turn of one conversation, but not its texts.
    """
    ids = (conversations if conversations is not None else turns).select("conv_id").distinct()
    return _each(_ordered(turns, ids.withColumn("listed", F.lit(True))), lambda turns: [_plan(turns)], PLAN)


def _planned(turns: DataFrame, plans: DataFrame) -> DataFrame:
    return _ordered(turns, plans.select("conv_id", F.struct(*[f.name for f in PLAN]).alias("listed")))


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` (from 0), ``role`` and ``text`` of the repaired conversations; ``plans`` come from :func:`plan_repairs`."""
    def act(turns: Iterator[tuple]) -> Iterator[tuple]:
        signs = next(turns)[1]["audit"]
        return ((i, *turn) for i, turn in enumerate(_edited(turns, signs)))

    return _each(_planned(turns, plans), act, [StructField("turn", LongType()), StructField("role", StringType()), StructField("text", StringType())])


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with ``repaired_sha256``, the digest of the repaired turns as lines of ``role:text``."""
    def act(turns: Iterator[tuple]) -> Iterator[tuple]:
        plan, digest = next(turns)[1], sha256()
        for i, (role, text) in enumerate(_edited(turns, plan["audit"])):
            digest.update(f"{'\n' if i else ''}{role}:{text}".encode())
        yield *plan.values(), digest.hexdigest()

    return _each(_planned(turns, plans), act, [*PLAN, StructField("repaired_sha256", StringType())])
