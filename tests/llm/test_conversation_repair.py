"""Conversation repair against a search through all edits, on turns made up
for these tests."""

import hashlib
import itertools
import random
import re

import pytest

from orderlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, edit string"


def _conversations():
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!\n", "Why? ", "cut off", " \t", "", None, "Yes."]
    for size, count in ((1, 40), (2, 60), (3, 25), (4, 1)):
        for _ in range(count):
            turns = sorted(rng.choices([None, 0, 1, 2, 3, 7], k=size), key=lambda t: (t is not None, t or 0))
            yield [(t, rng.choice(roles), rng.choice(texts)) for t in turns]


def _plain(rows):
    """The report by trying every edit of every turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, role or "", text or "") for t, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    ways = []
    for (_, role, text), fault in zip(rows, faults):
        keeps = [] if fault in ("blank", "duplicate") else [
            (cost + 3 * (fault == "truncated"), edit, [(new, text)])
            for cost, edit, new in ((0, "K", role), (3, "R", "user"), (3, "R", "assistant"))]
        ways.append([(4, "D", []), *keeps])
    inserts = [(3 * n, "I" * n, [(role, "") for role in added])
               for n in range(3) for added in itertools.product(("user", "assistant"), repeat=n)]
    best = None
    for steps in itertools.product(*(x for way in ways for x in (inserts, way)), inserts):
        key = sum(s[0] for s in steps), "".join(s[1] for s in steps)
        if best is None or key < best[0]:
            kept = [turn for s in steps for turn in s[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
                best = key, kept
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best[0],
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[1]).encode()).hexdigest())


@pytest.fixture(scope="module")
def given():
    return list(_conversations())


def _table(spark, given):
    rows = [(i, *turn, "extra", "column") for i, turns in enumerate(given) for turn in turns]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("batch", [10_000, 2])
def test_reports(spark, given, batch):
    """Also where conversations stretch over several batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r.conv_id: tuple(r)[1:] for r in repair.conversation_reports(_table(spark, given)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {i: _plain(turns) for i, turns in enumerate(given)}


def test_long_conversation_and_repaired_turns(spark):
    """A conversation that outgrows the memory set aside for it; every third turn repeats the one before."""
    given = [(i, ("user", "assistant")[i % 2], f"Turn {i - (i % 3 == 2) * 2} of many. " * 40) for i in range(60_000)]
    rows = repair.repair_conversations(_table(spark, [given, given[:5]])).where("conv_id = 0").orderBy("place").collect()
    kept = [r for r in rows if r.edit != "D"]
    assert [r.place for r in rows] == list(range(len(rows)))
    assert re.fullmatch("(ua)+", "".join(r.role[0] for r in kept))
    assert [r.turn for r in rows if r.edit != "I"] == list(range(60_000))
    assert all(r.text == given[r.turn][2] for r in kept if r.edit != "I")


def test_no_turns_and_no_id(spark):
    assert repair.conversation_reports(_table(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, 1, "user", "Hi."), (5, 1, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, r.edit) for r in repair.repair_conversations(rows).orderBy("place").collect()] == [(5, "K"), (5, "I")]
