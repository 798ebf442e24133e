"""Conversation repair against a search row by row. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from citeflow.llm import conversations

SPACE = " \t\n\x0b\x0c\r"
NEXT = {"0": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def report(rows):
    """What :func:`repair_report` says of one conversation, by trying every edit at every row."""
    rows = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in rows]
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        whole = text.rstrip(SPACE)
        faults.append("blank" if not whole else "duplicate" if (role, text) in seen else "truncated" if whole[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(k, state, inserted=0):
        found = []
        if k == len(rows) and state in "0a":
            found.append((0, "", ()))
        if inserted < 3:
            for c, to in NEXT[state].items():
                if c != "s":
                    cost, audit, out = best(k, to, inserted + 1)
                    found.append((cost + 5, "I" + audit, (({"u": "user", "a": "assistant"}[c], ""), *out)))
        if k < len(rows):
            _, role, text = rows[k]
            cost, audit, out = best(k + 1, state)
            found.append((cost + 2, "D" + audit, out))
            if faults[k] in ("", "truncated"):
                for c, to in NEXT[state].items():
                    for edit, price, name in (("K", 0, role), ("R", 1, {"u": "user", "a": "assistant"}.get(c))):
                        if name and name[0] == c:
                            cost, audit, out = best(k + 1, to)
                            found.append((cost + price + 5 * (faults[k] == "truncated"), edit + audit, ((name, text), *out)))
        return min(found, default=(10**9, "", ()))

    cost, audit, out = best(0, "0")
    turns = [t for t, _, _ in rows if t is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()), out


def made_up(rnd, count):
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None, ""], ["Yes.", "No!", "Why?", "and so", " ", "", None, "End. \n", "é", "　"]
    return [(rnd.choice([None, *range(count + 1)]), rnd.choice(roles), rnd.choice(texts) if rnd.random() < 0.5 else f"Line {rnd.randint(0, 99)}{rnd.choice('.!?,')}") for _ in range(count)]


@pytest.mark.parametrize("rows,fan", [(256, 64), (3, 2)])
def test_repairs_are_the_cheapest(spark, monkeypatch, rows, fan):
    monkeypatch.setattr(conversations, "SPAN_ROWS", rows)
    monkeypatch.setattr(conversations, "FAN", fan)
    rnd = random.Random(rows)
    talks = {k: made_up(rnd, rnd.randint(1, 9)) for k in range(150)} | {-5: made_up(rnd, 70), None: made_up(rnd, 4)}
    data = [(k, *r, "x", 1) for k, own in talks.items() for r in own]
    rnd.shuffle(data)
    df = spark.createDataFrame(data, "conv_id long, turn long, role string, text string, audit string, at int")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(df).collect()}
    assert len(got) == len(talks)
    for k, own in talks.items():
        assert got[k] == report(own)[0], own
    turns = {}
    for r in conversations.repaired_turns(df).orderBy("conv_id", "place").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert turns == {k: list(report(own)[1]) for k, own in talks.items() if report(own)[1]}


def test_conversations_without_rows_are_reported(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Hi."), (2, 0, "user", "Hi."), (2, None, None, None)], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversations.repair_report(df, F.col("conv_id") == 1).collect()}
    assert (got[1]["cost"], got[1]["audit"]) == (0, "KK")
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.repair_report(df.limit(0)).count() == 0 and conversations.repaired_turns(df.limit(0)).count() == 0
