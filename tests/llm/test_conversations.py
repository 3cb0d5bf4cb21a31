"""Conversation repair against a direct search over all edits; all conversations are made up for the test."""

import hashlib
import random
import re

import pytest

from shopstar.llm import conversations
from shopstar.llm.conversations import EditParser, repair_summary, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def direct_repair(turns):
    """Least (cost, edits, turns) over every sound sequence of roles, turn by turn."""
    best = {"": (0, "", ())}

    def inserted(best):
        for _ in range(2):
            for roles, (cost, edits, out) in list(best.items()):
                for r in "ua":
                    offer(best, roles, r, (cost + 3, edits + "I", out + ((None, r),)))
        return best

    def offer(best, roles, r, found):
        roles += r
        can_end = any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua"))
        if can_end and (roles not in best or found[:2] < best[roles][:2]):
            best[roles] = found

    for i, (role, must_go, cut_off) in enumerate(turns):
        after = {}
        for roles, (cost, edits, out) in inserted(best).items():
            found = (cost + 4, edits + "D", out)
            if roles not in after or found[:2] < after[roles][:2]:
                after[roles] = found
            if not must_go:
                if role[:1] and role[:1] in "sua":
                    offer(after, roles, role[0], (cost + 3 * cut_off, edits + "K", out + ((i, None),)))
                for r in "ua":
                    offer(after, roles, r, (cost + 3 * cut_off + 3, edits + "R", out + ((i, r),)))
        best = after
    ends = [v for roles, v in inserted(best).items() if SOUND.fullmatch(roles)]
    return min(ends, key=lambda v: v[:2])


def expected(rows):
    """The summary of one conversation worked out turn by turn."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, edits, out = direct_repair(
        [(r, f in ("blank", "duplicate"), f == "truncated") for (_, r, _), f in zip(rows, faults)])
    names = {"u": "user", "a": "assistant"}
    lines = [f"{names[r] if r else rows[i][1]}:{rows[i][2] if i is not None else ''}" for i, r in out]
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def random_rows(rng, n):
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Fine.", "And then", "Why?", " \t", None, "สวัสดี.", "Sure!  \n", f"Turn {turn}."])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), role, text))
    return rows


def test_equals_direct_search(spark):
    rows = random_rows(random.Random(5), 300)
    got = {r[0]: tuple(r)[1:] for r in repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    by_id = {}
    for conv, *row in rows:
        by_id.setdefault(conv, []).append(row)
    assert got == {conv: expected(r) for conv, r in by_id.items()}


def test_edits_of_known_cases():
    cheapest_edits = EditParser().edits
    assert cheapest_edits("") == ""
    assert cheapest_edits("sua") == "KKK"
    assert cheapest_edits("uu") == "KR"
    assert cheapest_edits("ua" + "u") == "KKKI"
    assert cheapest_edits("xua") == "DKK"
    assert cheapest_edits("s") == "D"


def test_repaired_turns_are_sound_and_keep_texts(spark):
    rows = random_rows(random.Random(8), 80)
    out = repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = {}
    for r in sorted((r for r in out if r.place is not None), key=lambda r: (r.conv_id, r.place)):
        kept.setdefault(r.conv_id, []).append(r.role[0])
    assert all(SOUND.fullmatch("".join(roles)) for roles in kept.values())
    assert len([r for r in out if r.edit != "I"]) == len(rows)


def test_long_conversation_is_held_in_a_file(spark, monkeypatch):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000)] + [(2, 0, "user", "Hello.")]
    monkeypatch.setattr(conversations, "HELD", 1000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = {r.conv_id: r for r in repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    text = "\n".join(f"{r}:{t}" for _, _, r, t in rows[:3000])
    assert (got[1].cost, got[1].audit) == (0, "K" * 3000)
    assert got[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[2].audit == "KI"


@pytest.mark.parametrize("rows", [[], [(7, None, None, None)]])
def test_empty_table_null_turns_and_more_columns(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as code", "1 as place", "2 as fault")
    got = [tuple(r) for r in repair_summary(turns).collect()]
    empty = hashlib.sha256(b"").hexdigest()
    assert got == [(7, 0, 1, 0, 0, 0, 4, "D", empty)] * len(rows)
