"""Conversation repair against trying all edits; all turns are made up."""

import hashlib
import itertools
import random
import re

import numpy as np

from centrik.llm import chat_repair

ROLES = {"system": "s", "user": "u", "assistant": "a", "tool": "t"}


def first_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def best_repair(turns):
    """Least (cost, edits, repaired text) over all edits with up to two turns put in anywhere."""
    faults = first_faults(turns)
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    put = [(2 * len(i), "I" * len(i), [(r, "") for r in i]) for i in inserts]
    ways = []
    for (role, text), fault in zip(turns, faults):
        one = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            cut = fault == "truncated"
            one += [(cut, "K", [(role, text)]), (2 + cut, "R", [("user", text)]), (2 + cut, "R", [("assistant", text)])]
        ways += [put, one]
    found = []
    for choice in itertools.product(*ways, put):
        rows = [r for c in choice for r in c[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(ROLES[r] for r, _ in rows)):
            found.append((sum(c[0] for c in choice), "".join(c[1] for c in choice), "\n".join(f"{r}:{t}" for r, t in rows)))
    return min(found)


def test_repairs_equal_all_edits_tried(spark):
    rnd = random.Random(5)
    texts = ["Fine.", "cut", " ", "", "Why?", "Oh!\n"]
    chats = {c: [(rnd.choice([*ROLES]), rnd.choice(texts)) for _ in range(1 + c % 3)] for c in range(45)}
    rows = [(c, n, role, text, 1) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    found = {r["conv_id"]: r for r in chat_repair.audited_repairs(table).collect()}
    assert len(found) == len(chats)
    for c, turns in chats.items():
        cost, audit, text = best_repair(turns)
        faults = first_faults(turns)
        r = found[c]
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_long_conversations_are_read_in_blocks():
    """Costs by lookup equal those by single turns, also for long conversations."""
    edits = chat_repair.Edits()
    symbols = np.random.default_rng(3).integers(0, chat_repair.SYMBOLS, 5003)
    costs = chat_repair.END
    for symbol in symbols[::-1].tolist():
        costs = chat_repair._before(costs, symbol)
    cost, audit = edits.cheapest(symbols)
    assert cost == costs[0]
    assert len(audit.replace("I", "")) == len(symbols)


def test_missing_numbers_nulls_and_repeated_rows(spark):
    rows = [
        (1, None, "user", "First."), (1, 2, "assistant", "Then."), (1, 5, None, None), (1, 5, None, None),
        (2, None, "assistant", "x" * 300_000), (None, 1, "user", "Nobody's."), (3, 7, "user", "Hi."), (3, 7, "user", "Hi."),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat_repair.audited_repairs(table).collect()}
    assert {c: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for c, r in found.items()} == {
        1: (2, 2, 0, 0, 2, 6, "KKDD"), 2: (0, 0, 0, 1, 0, 3, "D"), 3: (0, 0, 1, 0, 1, 5, "KDI"),
    }
    assert found[2]["repaired_sha256"] == chat_repair.EMPTY
    assert found[3]["repaired_sha256"] == hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()


def test_no_turns(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_repair.audited_repairs(table).collect() == []
