"""Repairs against a search over all edits, also when a conversation spans many batches."""

import hashlib
import random
import re
from functools import cache

import pandas as pd

from skymart.llm import conversation_repair
from skymart.llm.conversation_repair import Repair, repair_report, repaired_turns

SOUND_ROLES = re.compile(r"(s?(ua)+)?")


def faults(rows):
    """The first fault of each (role, text), counted out."""
    seen, found = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_repair(rows):
    """The cheapest edits of (role, text) rows, the first in order of text: (cost, audit, repaired rows)."""
    marks = faults(rows)

    @cache
    def best(at, roles, inserts):
        """`roles` are the initials so far; up to `inserts` turns may be added before the next row."""
        ways = [(0, "", ())] if at == len(rows) and SOUND_ROLES.fullmatch(roles) else []
        if at < len(rows):
            role, text = rows[at]
            cost, audit, rest = best(at + 1, roles, 2)
            ways.append((cost + 3, "D" + audit, rest))
            if marks[at] in ("", "truncated"):
                for new, edit, price in ((role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    cost, audit, rest = best(at + 1, shortened(roles + (new[:1] or "x")), 2)
                    ways.append((cost + price + (marks[at] == "truncated"), edit + audit, (f"{new}:{text}", *rest)))
        for new in ("user", "assistant") if inserts else ():
            cost, audit, rest = best(at, shortened(roles + new[0]), inserts - 1)
            ways.append((cost + 2, "I" + audit, (f"{new}:", *rest)))
        return min(ways, default=(10**6, "", ()))

    return best(0, "", 2)


def may_go_on(roles):
    return any(SOUND_ROLES.fullmatch(roles + end) for end in ("", "a", "ua"))


def shortened(roles):
    """The same choices are left after `uaua` as after `ua`; what cannot be mended stays wrong."""
    return re.sub(r"^(s?ua)(ua)+", r"\1", roles) if may_go_on(roles) else "x"


def made_up_rows(rng):
    """Short turns with every kind of fault, made up for this test."""
    roles, texts = ["user", "assistant", "system", "tool", "", "User"], ["Yes.", "No!", "Well", " \n", "", "Why? ", "a", "b.", "c."]
    return [(rng.choices(roles, [9, 9, 3, 1, 1, 1])[0], rng.choice(texts)) for _ in range(rng.randrange(9))]


def repaired(rows, size):
    """Feeds `rows` from the last to the first, `size` at a time."""
    marked = [(i, role, text, fault) for i, ((role, text), fault) in enumerate(zip(rows, faults(rows)))][::-1]
    repair = Repair()
    for at in range(0, len(marked), size):
        repair.add(marked[at : at + size])
    cost, turns = repair.total_cost, [*repair.turns()]
    return cost, "".join(t.edit for t in turns), tuple(f"{t.role}:{t.text}" for t in turns if t.edit != "D")


def test_repairs_equal_a_search_over_all_edits():
    rng = random.Random(8)
    for _ in range(4000):
        rows = made_up_rows(rng)
        assert repaired(rows, rng.randrange(1, 5)) == plain_repair(tuple(rows)), rows


def test_long_conversation_goes_to_disk(monkeypatch):
    monkeypatch.setattr(conversation_repair, "IN_MEMORY", 1000)
    rows = [(("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20_000)]
    assert repaired(rows, 700) == (0, "K" * 20_000, tuple(f"{role}:{text}" for role, text in rows))
    assert repaired(rows[1:], 700)[:2] == (2, "I" + "K" * 19_999)


def test_table(spark):
    """Turns made up for this test, with nulls, repeats, gaps and a conversation over several batches."""
    rng = random.Random(3)
    rows = [(conv, turn, *row, "x") for conv in range(150) for turn, row in enumerate(made_up_rows(rng))]
    rows += [(500, 2 * i, ("user", "assistant")[i % 2], f"Turn {i}.", "x") for i in range(3000)]
    rows += [(None, None, None, None, None), (None, 4, "user", "Hello.", None), (2**60 + 1, None, "user", "Hi.", "x")]
    schema = "conv_id long, turn long, role string, text string, conv string"
    turns = spark.createDataFrame(rows, schema).repartition(5)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        report = {r["conv_id"]: r for r in repair_report(turns).collect()}
        texts = repaired_turns(turns).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    frame = pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text", "conv"])
    assert len(report) == len({row[0] for row in rows})
    for conv in range(150):
        own = tuple((row[2], row[3]) for row in rows if row[0] == conv)
        if own:
            cost, audit, lines = plain_repair(own)
            got = report[conv]
            assert (got["cost"], got["audit"], got["gaps"]) == (cost, audit, 0)
            assert got["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
            assert [got["blank"], got["duplicate"], got["truncated"]] == [
                faults(own).count(name) for name in ("blank", "duplicate", "truncated")
            ]
            part = texts[texts["conv_id"] == conv].sort_values("turn")
            assert tuple(part["role"] + ":" + part["text"]) == lines
    assert report[500]["gaps"] == 2999 and report[500]["audit"] == "K" * 3000
    assert report[None]["blank"] == 1 and report[None]["audit"] == "DKI" and report[None]["illegal"] == 1
    assert report[2**60 + 1]["audit"] == "KI" and report[2**60 + 1]["gaps"] == 0
    assert len(frame) == turns.count() and repair_report(turns.limit(0)).count() == 0
