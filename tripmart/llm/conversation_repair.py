"""Repairs the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns can be kept (K), given another role (R),
deleted (D) or inserted (I); blank turns and repeated ones must go.

What the rest of a conversation will cost depends only on what the repaired
part ends with, so four numbers describe it. Less their minimum, few such cost
vectors exist. By the method of the Four Russians, the step from one vector to
the next is therefore looked up for whole blocks of turns at once. Blocks are
looked up from the last turn to the first. Then the edits are traced from the
first turn on, each block being expanded backward to know what every choice
costs: of equally cheap edits, the first in the alphabet is taken.

Both passes stream over sorted rows and remember a few numbers for the current
conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# What the repaired part ends with: nothing, a system turn, a user turn, an assistant turn.
# For each, the roles that may follow and what the part ends with then.
FOLLOWERS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NAMES = {"u": "user", "a": "assistant"}
# Turns that must go, then turns by role (of any other role last), whole and truncated.
SYMBOLS = ((None, 0), *[(role, cost) for cost in (0, TRUNCATED) for role in "sua-"])
BLOCK = 4


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs when turns may also be inserted first."""
    for _ in FOLLOWERS:
        costs = [min([cost, *[INSERT + costs[then] for role, then in FOLLOWERS[end].items() if role in NAMES]]) for end, cost in enumerate(costs)]
    return tuple(costs)


def choices(symbol: int, end: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """What can be done with a turn: the cost with all that follows, the edit, and what the repaired part ends with then."""
    role, extra = SYMBOLS[symbol]
    found = [(DELETE + after[end], "D", end)]
    if role is not None:
        found += [(extra + after[then], "K", then) for name, then in FOLLOWERS[end].items() if name == role]
        found += [(RELABEL + extra + after[then], "R", then) for name, then in FOLLOWERS[end].items() if name in NAMES]
    return found


def costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    return with_inserts([min(choices(symbol, end, after))[0] for end in range(len(FOLLOWERS))])


# Costs past the last turn. A part that ends with a system or a user turn isn't complete.
PAST_END = with_inserts([0, 1000, 1000, 0])


@cache
def vectors() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All cost vectors less their minimum, and for each of them and each symbol the vector before that turn."""
    known, steps = {PAST_END: 0}, []
    for vector in (queue := [PAST_END]):
        row = []
        for symbol in range(len(SYMBOLS)):
            before = costs_before(symbol, vector)
            before = tuple(cost - min(before) for cost in before)
            if before not in known:
                known[before] = len(known)
                queue.append(before)
            row.append(known[before])
        steps.append(row)
    return list(known), np.array(steps)


@cache
def block_table() -> list[list[int]]:
    """For each vector and each block of turns, the vector before the block. The last turn is the block's lowest digit."""
    _, steps = vectors()
    table = np.arange(len(steps))[:, None]
    for _ in range(BLOCK):
        # A new turn stands before those already in the block.
        table = np.concatenate([steps[table, symbol] for symbol in range(len(SYMBOLS))], axis=1)
    return table.tolist()


def look_up_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the last turn to the first: adds the vector past each turn's block, and the turns between it and the block's end."""
    table, base = block_table(), len(SYMBOLS)
    current, vector, block, weight, number = object(), 0, 0, 1, 0
    for batch in batches:
        past, ahead, left = [], [], []
        for conversation, symbol in zip(batch["conversation"].to_pylist(), batch["symbol"].to_pylist()):
            if conversation != current:
                current, vector, block, weight, number = conversation, 0, 0, 1, 0
            past.append(vector)
            ahead.append(block)
            left.append(number)
            block += symbol * weight
            weight *= base
            number += 1
            if number % BLOCK == 0:
                vector, block, weight = table[vector][block], 0, 1
        added = [pa.array(values, pa.int64()) for values in (past, ahead, left)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "past", "ahead", "left"])


@cache
def costs_after(past: int, ahead: int, turns: int) -> tuple[int, ...]:
    """Expands a block backward, from its end to the turn that ``turns`` turns of the block follow."""
    costs = vectors()[0][past]
    for _ in range(turns):
        ahead, symbol = divmod(ahead, len(SYMBOLS))
        costs = costs_before(symbol, costs)
    return costs


@cache
def edits_of(symbol: int, end: int, after: tuple[int, ...]) -> tuple[str, tuple[str, ...], int]:
    """The cheapest edits of one turn, turns inserted before it included, the roles that they give, and what the part ends with."""
    here = costs_before(symbol, after)
    edits, roles = "", []
    while True:
        found = [(edit, then) for cost, edit, then in choices(symbol, end, after) if cost == here[end]]
        found += [("I", then) for role, then in FOLLOWERS[end].items() if role in NAMES and INSERT + here[then] == here[end]]
        edit, then = min(found)
        edits += edit
        roles.append({2: "user", 3: "assistant"}.get(then) if edit in "IR" else None)
        end = then
        if edit != "I":
            return edits, tuple(roles), end


@cache
def last_inserts(end: int) -> tuple[str, ...]:
    """Roles of the turns to insert after the last one."""
    return {1: ("user", "assistant"), 2: ("assistant",)}.get(end, ())


def trace_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the first turn to the last: a row for each edit, in order."""
    current, end, place = object(), 0, 0
    for batch in batches:
        source, edits, roles, places = [], [], [], []
        columns = [batch[name].to_pylist() for name in ("conversation", "symbol", "past", "ahead", "left")]
        for row, (conversation, symbol, past, ahead, left) in enumerate(zip(*columns)):
            if conversation != current:
                current, end, place = conversation, 0, 0
            made, given, end = edits_of(symbol, end, costs_after(past, ahead, left % BLOCK))
            if left == 0:
                more = last_inserts(end)
                made, given = made + "I" * len(more), given + more
            source += [row] * len(made)
            edits += made
            roles += given
            places += range(place, place + len(made))
            place += len(made)
        inserted = pc.equal(pa.array(edits, pa.string()), "I")
        rows = pa.array(source, pa.int64())
        of_turn = pc.if_else(inserted, pa.scalar(None, pa.int64()), rows)
        new_role = pa.array(roles, pa.string())
        given = {name: batch[name].take(of_turn) for name in ("turn", "role", "text", "fault")}
        yield pa.RecordBatch.from_pydict({
            "conversation": batch["conversation"].take(rows), "place": pa.array(places, pa.int64()), "edit": pa.array(edits, pa.string()),
            "turn": given["turn"], "fault": given["fault"], "given_role": given["role"], "role": pc.coalesce(new_role, given["role"]),
            "text": pc.if_else(inserted, "", given["text"]),
        })


def repair_conversations(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The edits that give every conversation the right structure, one row for each, in order.

    ``edit`` is K, R, D or I; ``fault`` is blank, duplicate, truncated or null,
    ``given_role`` the role before the edit. Rows with edit D are not part of
    the repaired conversation. Turns are taken by ``turn``, nulls first, equal
    ones by role and text. A role counts by its first letter: s, u or a; a turn
    of another or no role is given a new one or deleted. A null text is blank. Repeated
    rows are duplicates. A null conversation is one of its own. An empty table gives no rows; other columns are left out.

    All rows of a conversation end up in one partition, one after the other, as
    the order of its turns decides the edits. They are sorted there, on disk if
    need be, and never held in memory together.
    """
    names = {"conversation": conversation, "turn": turn, "role": role, "text": text}
    rows = turns.select(*[F.col(column).alias(name) for name, column in names.items()]).repartition("conversation")
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), F.lit(1))
    rows = rows.withColumn("copy", F.row_number().over(same)).withColumn(
        "fault", F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(*SENTENCE_ENDS), "truncated")
    )
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit("-"))
    number = {symbol: i for i, symbol in enumerate(SYMBOLS)}

    def by_role(extra: int):
        return F.when(initial == "s", number["s", extra]).when(initial == "u", number["u", extra]).when(initial == "a", number["a", extra]).otherwise(number["-", extra])

    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 0).when(F.col("fault") == "truncated", by_role(TRUNCATED)).otherwise(by_role(0))
    rows = rows.withColumn("symbol", symbol.cast("int"))
    first_to_last = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first(), F.col("copy")]
    last_to_first = [F.col("turn").desc_nulls_last(), F.col("role").desc_nulls_last(), F.col("text").desc_nulls_last(), F.col("copy").desc()]
    with_blocks = StructType([*rows.schema.fields, *[StructField(name, LongType()) for name in ("past", "ahead", "left")]])
    looked_up = rows.sortWithinPartitions("conversation", *last_to_first).mapInArrow(look_up_blocks, with_blocks)
    kind = {field.name: field.dataType for field in rows.schema.fields}
    edited = StructType([
        StructField("conversation", kind["conversation"]), StructField("place", LongType()), StructField("edit", StringType()),
        StructField("turn", kind["turn"]), *[StructField(name, StringType()) for name in ("fault", "given_role", "role", "text")],
    ])
    return looked_up.sortWithinPartitions("conversation", *first_to_last).mapInArrow(trace_edits, edited)


LEGAL_PAIRS = ("su", "ua", "au")
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Report:
    """Running figures of one conversation."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.count = dict.fromkeys(REPORT, 0)
        self.first = self.last = None
        self.different, self.role, self.edits = 0, None, []
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, edit, turn, fault, given_role, role, text) -> None:
        self.edits.append(edit)
        self.count["cost"] += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.count[fault] += 1
            initial = (given_role or "-")[0]
            self.count["illegal"] += self.role is not None and self.role + initial not in LEGAL_PAIRS
            self.role = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.different += 1
        if edit != "D":
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def values(self) -> tuple:
        if self.last is not None:
            self.count["gaps"] = int(self.last - self.first + 1 - self.different)
        return self.conversation, *[int(self.count[name]) for name in REPORT], "".join(self.edits), self.digest.hexdigest()


def report_conversations(repaired: DataFrame) -> DataFrame:
    """A row for each conversation that ``repair_conversations`` returned rows of.

    Missing turn numbers (``gaps``; turns must be whole numbers), faults,
    neighbouring turns whose roles can't follow each other (``illegal``), the
    cost of the repair, its edits in order (``audit``) and the SHA-256 of the
    repaired turns. Reads the rows as they come, which keeps a conversation's together and in order.
    """
    schema = StructType([
        repaired.schema["conversation"], *[StructField(name, LongType()) for name in REPORT],
        StructField("audit", StringType()), StructField("repaired_sha256", StringType()),
    ])
    key_type = repaired.limit(0).select("conversation").toArrow().schema.field(0).type

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            types = [key_type, *[pa.int64()] * len(REPORT), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], schema.names)

        current = None
        for batch in batches:
            done = []
            columns = [batch[name].to_pylist() for name in ("edit", "turn", "fault", "given_role", "role", "text")]
            for conversation, *edit in zip(batch["conversation"].to_pylist(), *columns):
                if current is None or conversation != current.conversation:
                    if current is not None:
                        done.append(current.values())
                    current = Report(conversation)
                current.add(*edit)
            if done:
                yield packed(done)
        if current is not None:
            yield packed([current.values()])

    return repaired.mapInArrow(report, schema)
