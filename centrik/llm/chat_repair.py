"""Finds faults in logged conversations and repairs them with the fewest edits.

A conversation should hold an optional system turn, then user and assistant
turns in alternation. Blank and repeated turns have to go; other turns can stay,
take another role or go, and empty turns can be put in. The cheapest edits come
from a small automaton that reads the conversation's turns from the last to the
first and carries the least cost from each of its states to a sound end.

Less their smallest value, these costs take few forms. How every block of four
turns changes every form is therefore worked out once, and a conversation is
read block by block with one lookup each (the method of the Four Russians). A
second pass expands each block backward from the costs at its end and picks the
edits in order; of equally cheap edits it takes those whose initials sort first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrik.session import new_run_dir

KEEP_CUT, CHANGE_ROLE, REMOVE, INSERT = 1, 2, 3, 2  # costs; keeping a whole turn is free
SYSTEM, USER, ASSISTANT, OTHER = range(4)
BLANK, REPEATED, CUT = 1, 2, 3  # faults of a turn, 0 if it has none
WHITE = " \t\n\v\f\r"
BLOCK = 4
GONE = 8  # symbol of a turn that has to go; others are twice their role, and one more if they are cut
SYMBOLS = 9

# The states name the last turn kept: none, system, user, assistant.
MOVES = {(0, SYSTEM): 1, (0, USER): 2, (1, USER): 2, (2, ASSISTANT): 3, (3, USER): 2}
TURN_AFTER = (2, 2, 3, 2)  # the state that the only user or assistant turn allowed leads to


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(c, INSERT + costs[TURN_AFTER[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 99, 99, 0])


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: the edit's initial, its cost, the next state."""
    out = [("D", REMOVE, state)]
    if symbol != GONE:
        role, cut = divmod(symbol, 2)
        if (state, role) in MOVES:
            out.append(("K", KEEP_CUT * cut, MOVES[state, role]))
        out.append(("R", CHANGE_ROLE + KEEP_CUT * cut, TURN_AFTER[state]))
    return out


def _before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Least costs before a turn, given those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _choices(symbol, s)) for s in range(4)])


class Edits:
    """Lookup tables for all forms of costs and all blocks of turns."""

    def __init__(self) -> None:
        forms, steps = {END: 0}, []
        for form in (queue := [END]):
            steps.append([])
            for symbol in range(SYMBOLS):
                costs = _before(form, symbol)
                least = min(costs)
                new = tuple(c - least for c in costs)
                if new not in forms:
                    forms[new] = len(forms)
                    queue.append(new)
                steps[-1].append((forms[new], least))
        self.forms = queue
        self.form, self.added = (np.array(steps)[:, :, i] for i in range(2))
        self.blocks = [(np.arange(len(queue))[:, None], np.zeros((len(queue), 1), dtype=np.int64))]
        for _ in range(BLOCK):
            form, added = self.blocks[-1]
            # One more turn in front: its symbol is the highest digit.
            self.blocks.append((
                np.concatenate([self.form[form, s] for s in range(SYMBOLS)], axis=1),
                np.concatenate([added + self.added[form, s] for s in range(SYMBOLS)], axis=1),
            ))
        self.traced: dict[tuple[int, int, int, int], tuple[str, int]] = {}

    def _trace(self, length: int, block: int, form: int, state: int) -> tuple[str, int]:
        """First edits in order of initials through a block, from the costs after it."""
        known = self.traced.get((length, block, form, state))
        if known:
            return known
        symbols = [block // SYMBOLS**i % SYMBOLS for i in range(length)]  # last turn first
        costs = [self.forms[form]]
        for symbol in symbols:
            costs.append(_before(costs[-1], symbol))
        edits, at = "", state
        for left in range(length, 0, -1):
            while True:
                ways = [*_choices(symbols[left - 1], at), ("I", INSERT, None)]
                rest = {e: cost + (costs[left][TURN_AFTER[at]] if to is None else costs[left - 1][to]) for e, cost, to in ways}
                edit = min(e for e in rest if rest[e] == costs[left][at])
                edits += edit
                at = TURN_AFTER[at] if edit == "I" else next(to for e, _, to in ways if e == edit)
                if edit != "I":
                    break
        self.traced[length, block, form, state] = edits, at
        return edits, at

    def cheapest(self, symbols: np.ndarray) -> tuple[int, str]:
        """Least cost of a conversation's edits, and their initials."""
        head = len(symbols) % BLOCK
        digits = SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
        blocks = [(BLOCK, b) for b in (symbols[head:].reshape(-1, BLOCK) @ digits).tolist()]
        if head:
            blocks.insert(0, (head, int(symbols[:head] @ digits[BLOCK - head :])))
        form, cost, after = 0, 0, []
        for length, block in reversed(blocks):
            after.append(form)
            forms, added = self.blocks[length]
            cost += int(added[form, block])
            form = int(forms[form, block])
        cost += self.forms[form][0]
        state, edits = 0, []
        for (length, block), form in zip(blocks, reversed(after)):
            part, state = self._trace(length, block, form, state)
            edits.append(part)
        while state in (1, 2):
            edits.append("I")
            state = TURN_AFTER[state]
        return cost, "".join(edits)


ORDER = ["turn", "role", "head", "digest"]


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns that belong to a conversation, null roles and texts as one
    space, with the columns that order them: turns of one number go by role and
    text."""
    def text(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    return rows.withColumns({"head": F.substring("text", 1, 32), "digest": F.md5("text")})


def turn_faults(turns: DataFrame) -> DataFrame:
    """Every turn's place in the order, kind of role and first fault, without its text."""
    first = F.substring("role", 1, 1)
    kind = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(OTHER)
    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    narrow = _ordered(turns).select("conv_id", *ORDER, kind.alias("kind"), end.alias("end"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = F.when(F.col("end") == "", BLANK).when(F.col("copy") > 1, REPEATED).when(~F.col("end").isin(".", "!", "?"), CUT).otherwise(0)
    return narrow.withColumn("copy", copy).select("conv_id", *ORDER, "kind", fault.alias("fault"))


class _Chat:
    """What is known of a conversation while its turns pass by in order."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.numbers = 0
        self.parts: list[np.ndarray] = []

    def add(self, turns: pa.Array, codes: np.ndarray) -> None:
        self.parts.append(codes)
        numbers = turns.drop_null().to_numpy()
        if len(numbers):
            self.numbers += int(np.count_nonzero(np.diff(numbers))) + (self.last != numbers[0])
            self.first = int(numbers[0]) if self.first is None else self.first
            self.last = int(numbers[-1])

    def report(self, edits: Edits) -> tuple:
        kinds, faults = np.divmod(np.concatenate(self.parts), 4)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        counts = np.bincount(faults, minlength=4)
        pairs = kinds[:-1] * 4 + kinds[1:]
        sound = np.isin(pairs, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        gone = (faults == BLANK) | (faults == REPEATED)
        cost, audit = edits.cheapest(np.where(gone, GONE, kinds * 2 + (faults == CUT)))
        return gaps, int(counts[BLANK]), int(counts[REPEATED]), int(counts[CUT]), int((~sound).sum()), cost, audit


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of a table of turns (conv_id, turn, role, text).

    gaps: missing turn numbers; blank, duplicate and truncated: turns by their
    first fault; illegal: neighbours whose roles may not follow each other;
    cost and audit: the cheapest repair and its edits, K (keep), R (change the
    role), D (remove) and I (put an empty turn in), in order.

    Turns go by number, those without one first, then by role and text. Null
    roles and texts count as one space. Rows without conv_id belong to no
    conversation and are left out, as are other columns. A task reads
    conversations turn by turn and holds one byte for each turn of one.
    """
    coded = turn_faults(turns).withColumn("code", (F.col("kind") * 4 + F.col("fault")).cast("byte"))
    rows = coded.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", "code")
    schema = T.StructType([rows.schema["conv_id"], *T._parse_datatype_string(REPORT).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = Edits()
        now, chat = None, None
        for batch in batches:
            done = []
            runs = pc.run_end_encode(batch.column(0))
            start = 0
            for end, conv in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                if chat is None or conv != now:
                    if chat is not None:
                        done.append((now, *chat.report(edits)))
                    now, chat = conv, _Chat()
                chat.add(batch.column(1).slice(start, end - start), batch.column(2).slice(start, end - start).to_numpy())
                start = end
            if done:
                yield _batch(done, batch.schema.field(0).type, schema.names)
        if chat is not None:
            yield _batch([(now, *chat.report(edits))], batch.schema.field(0).type, schema.names)

    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple], key: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [key, *[pa.int64()] * (len(names) - 2), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def repair_chats(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), role and text.

    `audits` holds each conversation's edits, as `audit_chats` returns them. All
    turns of a conversation lie in order in one partition.
    """
    heads = audits.select("conv_id", F.lit(0).alias("part"), *[F.lit(None).cast(t).alias(c) for c, t in zip(ORDER, ["long", *["string"] * 3])], F.col("audit").alias("text"))
    both = heads.unionByName(_ordered(turns).withColumn("part", F.lit(1)))
    rows = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER).select("conv_id", "part", "role", "text")
    schema = T.StructType([rows.schema["conv_id"], *T._parse_datatype_string("place long, role string, text string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, role = None, "", 0, 0, ""
        out: list[tuple] = []

        def put(new_role: str, text: str) -> None:
            nonlocal place, role
            out.append((conv, place, new_role, text))
            place, role = place + 1, new_role

        def other() -> str:
            return "assistant" if role[:1] == "u" else "user"

        def put_missing() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put(other(), "")
                at += 1

        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                for key, part, old_role, text in zip(*[c.slice(a, 1000).to_pylist() for c in batch.columns]):
                    if part == 0:
                        put_missing()
                        conv, audit, at, place, role = key, text, 0, 0, ""
                        continue
                    put_missing()
                    if audit[at] != "D":
                        put(old_role if audit[at] == "K" else other(), text)
                    at += 1
                if out:
                    yield _turns(out, batch.schema.field(0).type, schema.names)
                    out.clear()
        put_missing()
        if out:
            yield _turns(out, batch.schema.field(0).type, schema.names)

    return rows.mapInArrow(run, schema)


def _turns(rows: list[tuple], key: pa.DataType, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [key, pa.int64(), pa.string(), pa.string()])], names=names)


def digest_chats(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its `role:text` turns, one to a line, of turns
    that `repair_chats` returned. A hash needs a conversation's text in order, so
    one task reads it, as a stream."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 0:
                    if running:
                        done.append((now, running.hexdigest()))
                    now, running = conv, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), [batch.schema.field(0).type, pa.string()])], names=schema.names)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.schema.field(0).type), pa.array([running.hexdigest()])], names=schema.names)

    return repaired.mapInArrow(run, schema)


EMPTY = hashlib.sha256().hexdigest()


def audited_repairs(turns: DataFrame) -> DataFrame:
    """`audit_chats` with the hash of each repaired conversation.

    The audits are written once, as the repair and the result both read them.
    """
    path = new_run_dir(turns.sparkSession, "chat-audits")
    audit_chats(turns).write.parquet(path)
    audits = turns.sparkSession.read.parquet(path)
    hashes = digest_chats(repair_chats(turns, audits))
    return audits.join(hashes, "conv_id", "left").fillna(EMPTY, ["repaired_sha256"])
