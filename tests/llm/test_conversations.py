"""Conversation repair against a plain search over all short edits. All messages are made up for the test."""

import itertools
import random

from runlens.llm.conversations import cheapest_edits, repair_conversations

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
FORM = {"": True}
for pairs in range(1, 5):
    FORM["ua" * pairs] = FORM["s" + "ua" * pairs] = True


def plain_edits(rows):
    """Try every edit string with up to two insertions before each row and at the end."""
    best = None
    inserts = ["", "I", "II"]
    for letters in itertools.product("DKR", repeat=len(rows)):
        if any(r[1] == "d" and x != "D" for r, x in zip(rows, letters)):
            continue
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            audit = "".join(a + x for a, x in zip(added, [*letters, ""]))
            cost = sum(COSTS[x] for x in audit) + sum(3 for r, x in zip(rows, letters) if r[1] == "t" and x != "D")
            if best and (cost, audit) >= best:
                continue
            free = "".join("*" * len(a) + (r[0] if x == "K" else "*" if x == "R" else "") for a, x, r in zip(added, [*letters, ""], [*rows, "  "]))
            if any(len(form) == len(free) and all(f == c or f == "*" and c != "s" for f, c in zip(free, form)) for form in FORM):
                best = cost, audit
    return best


def test_search_finds_the_cheapest_edits():
    draw = random.Random(3)
    for size in (0, 1, 2, 3, 4):
        for _ in range(12):
            rows = [draw.choice("sua?") + draw.choice("dt---") for _ in range(size)]
            assert cheapest_edits(rows) == plain_edits(rows), rows


def test_search_of_a_long_damaged_conversation_ends():
    draw = random.Random(4)
    cost, audit = cheapest_edits([draw.choice("sua?") + draw.choice("dt-") for _ in range(1500)])
    assert len(audit) >= 1500 and cost > 0


SCHEMA = "conv_id long, turn long, role string, text string, place string, audit string"


def results(frames):
    report, edits, repaired = frames
    audits = {}
    for row in sorted(edits.collect(), key=lambda r: r.place):
        audits[row.conv] = audits.get(row.conv, "") + row.audit
    texts = {}
    for row in sorted(repaired.collect(), key=lambda r: (r.place, r.step)):
        texts.setdefault(row.conv, []).append((row.role, row.text))
    return {tuple(r) for r in report.collect()}, audits, texts


def test_faults_and_repaired_messages(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."), (1, 5, "user", "And"),
            (None, None, None, None), (None, 1, "user", "Hi."), (2, 1, "assistant", "x" * 300_000 + ".")]
    table = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)
    report, audits, texts = results(repair_conversations(table))
    assert report == {(1, 2, 0, 1, 1, 1, 8), (None, 0, 1, 0, 0, 1, 7), (2, 0, 0, 0, 0, 0, 3)}
    assert audits == {1: "KKKDD", None: "DKI", 2: "IK"}
    assert texts[1] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Yes.")]
    assert texts[None] == [("user", "Hi."), ("assistant", "")]
    assert texts[2][0] == ("user", "") and len(texts[2][1][1]) == 300_001


def test_long_conversations_are_repaired_in_blocks(spark):
    draw = random.Random(5)
    rows = [(draw.randint(0, 3), turn, draw.choice(["system", "user", "assistant", "tool"]), draw.choice(["", "Yes", "No.", f"Turn {turn}."]))
            for turn in range(160)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    frames = [results(repair_conversations(table, block_bits=bits)) for bits in (3, 10)]
    assert frames[0] == frames[1]


def test_empty_table(spark):
    assert results(repair_conversations(spark.createDataFrame([], SCHEMA))) == (set(), {}, {})
