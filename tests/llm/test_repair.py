"""Conversation repair against trying every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from dailyseries.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
GOOD = re.compile(r"(?:s?(?:ua)+)?")


def marks(turns):
    """Fault of each turn, by the rules as they are written."""
    seen, out = set(), []
    for _, role, text in turns:
        body = (text or "").strip(" \t\n\r\x0b\x0c")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def best_edits(turns):
    """(cost, audit) of the cheapest repair, by trying them all with up to two inserts in a row."""
    gaps = [""] + ["u", "a", "uu", "ua", "au", "aa"]
    per_turn = []
    for (_, role, _), fault in zip(turns, marks(turns)):
        extra = fault == "truncated"
        options = [(3, "D", "")]
        if fault in (None, "truncated"):
            options += [(extra, "K", role[:1] or "-"), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        per_turn.append(options)
    best = (99, "")
    for own in itertools.product(*per_turn):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            cost = sum(o[0] for o in own) + 2 * sum(map(len, inserted))
            if cost > best[0]:
                continue
            roles = "".join(g + o[2] for g, o in zip(inserted, own)) + inserted[-1]
            if GOOD.fullmatch(roles):
                audit = "".join("I" * len(g) + o[1] for g, o in zip(inserted, own)) + "I" * len(inserted[-1])
                best = min(best, (cost, audit))
    return best


def conversation(roles, texts):
    return [(i, r, t) for i, (r, t) in enumerate(zip(roles, texts))]


CASES = [
    conversation(["user"], ["hi."]),
    conversation(["assistant"], ["hi"]),
    conversation(["system"], ["be kind."]),
    conversation(["system", "assistant"], ["be kind.", "no end"]),
    conversation(["user", "user", "assistant"], ["a.", "a.", "b!"]),
    conversation(["user", "assistant", "system"], ["a.", "b.", "c."]),
    conversation(["assistant", "user"], ["a.", "b."]),
    conversation(["tool", "user"], ["a.", " \n"]),
    conversation(["", "assistant", "user"], ["a.", "b? ", "c"]),
    conversation(["user", "system", "assistant"], ["a.", None, "c."]),
    conversation(["assistant", "assistant", "assistant"], ["a.", "b.", "c."]),
]


def test_repairs_are_the_cheapest_and_first(spark):
    rows = [(n, *turn, "own") for n, turns in enumerate(CASES) for turn in reversed(turns)]
    edited = repair.repair(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in repair.reports(edited).collect()}
    for n, turns in enumerate(CASES):
        assert (got[n].cost, got[n].audit) == best_edits(turns), turns
        assert [got[n][f] for f in ("blank", "duplicate", "truncated")] == [marks(turns).count(f) for f in ("blank", "duplicate", "truncated")]
        kept = [r for r in edited.where(f"conv_id = {n}").orderBy("place", "step").collect() if r.edit != "D"]
        assert GOOD.fullmatch("".join(r.role[0] for r in kept))
        text = "\n".join(f"{r.role}:{r.text}" for r in kept)
        assert got[n].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("chunk", [5])
def test_chunks_solved_side_by_side_change_nothing(spark, chunk):
    roles = ["user", "assistant", "user", "user", "system", "assistant", "assistant"]
    # Null ids, turns and roles, repeated turns, and one conversation with most of the rows.
    rows = [(1, i // 2 if i % 9 else None, roles[i * i % 7], f"t{i % 50}{'.' if i % 5 else ''}", "") for i in range(100)]
    rows += [(None, 5, None, "x.", ""), (None, 9, "user", "y.", ""), (2, 3, "user", None, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    whole, cut = (sorted(map(str, repair.reports(repair.repair(frame, size)).collect())) for size in (4096, chunk))
    assert whole == cut and len(cut) == 3


def test_figures_worked_out_by_hand(spark):
    rows = [(7, None, "user", "a.", ""), (7, 2, "user", "b.", ""), (7, 5, "assistant", "c.", ""), (7, 5, "assistant", "c.", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    row = repair.reports(repair.repair(frame)).first()
    # Turns 3 and 4 are missing; user-user and assistant-assistant are illegal.
    assert tuple(row)[:8] == (7, 2, 0, 1, 0, 2, 5, "KIKKD")
    assert row.repaired_sha256 == hashlib.sha256(b"user:a.\nassistant:\nuser:b.\nassistant:c.").hexdigest()
    assert repair.reports(repair.repair(frame.where("false"))).count() == 0
