"""Conversation repair: made-up turns against every possible sequence of edits."""

import random
from itertools import product

from claimkit.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
TURNS = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Try every edit of every turn, with up to one insertion before each."""
    found = []
    for edits in product(*[["D", "K", "R", "ID", "IK", "IR"]] * len(turns), ["", "I"]):
        last, cost = "", 0
        for edit, (role, fault) in zip("".join(edits), spread("".join(edits), turns)):
            if edit == "D":
                cost += 3
                continue
            initial = role[:1] if edit == "K" else FOLLOWS[last][-1]
            if initial not in FOLLOWS[last] or not initial or (edit != "I" and fault in ("blank", "duplicate")):
                break
            last, cost = initial, cost + {"K": 0, "R": 2, "I": 2}[edit] + (edit != "I" and fault == "truncated")
        else:
            if last in ("", "a"):
                found.append((cost, "".join(edits)))
    return min(found)


def spread(edits, turns):
    """The turn that each edit is about; none for insertions."""
    rest = iter(turns)
    return [("", None) if edit == "I" else next(rest) for edit in edits]


def test_agenda_finds_the_cheapest_edits():
    dice = random.Random(1)
    for _ in range(60):
        turns = [(dice.choice(["user", "assistant", "system", ""]), dice.choice([None, None, None, "blank", "truncated"]))
                 for _ in range(dice.randint(0, 4))]
        ends = conversations.lightest({0: (0, "")}, [conversations.edits_of(role[:1], fault) for role, fault in turns])
        assert min(ends[end] for end in conversations.ENDS if end in ends) == cheapest(turns), turns


def test_chunks_do_not_change_repairs(spark, tmp_path):
    """One conversation holds most of the turns, and is solved two at a time."""
    dice = random.Random(2)
    rows = [(dice.choice([1, 1, 1, 1, 2, 3, None]), dice.choice([None, *range(50)]), dice.choice(["user", "assistant", "system", None]),
             dice.choice([f"Turn {dice.randint(0, 99)}.", "No", "", None, "Why? "])) for _ in range(400)]
    turns = spark.createDataFrame(rows, TURNS)
    whole, cut = [conversations.repairs(turns, str(tmp_path / str(size)), size).orderBy("conv_id").collect() for size in (256, 2)]
    assert whole == cut and len(whole) == 4


def test_repaired_turns_follow_the_edits(spark, tmp_path):
    # Made-up chats: a missing answer, a repeated turn, nothing to keep, and one very long text.
    long = "word " * 400_000 + "."
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "user", "Again?"), (1, 4, "assistant", "Yes."),
            (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 2, "assistant", long), (3, 0, "user", " "), (3, None, None, None)]
    turns = spark.createDataFrame(rows, TURNS)
    plans = conversations.repairs(turns, str(tmp_path / "run")).cache()
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits) for r in plans.collect()} == {
        1: (1, 0, 0, 0, 1, 2, "KKIKK"), 2: (0, 0, 1, 0, 1, 3, "KDK"), 3: (0, 2, 0, 0, 1, 6, "DD")}
    repaired = conversations.repaired_turns(turns, plans)
    assert [(r.turn, r.edit, r.role, r.text) for r in repaired.filter("conv_id = 1").collect()] == [
        (0, "K", "system", "Be kind."), (1, "K", "user", "Hello?"), (None, "I", "assistant", ""), (3, "K", "user", "Again?"), (4, "K", "assistant", "Yes.")]
    assert {r.conv_id for r in conversations.conversation_digests(repaired).collect()} == {1, 2}


def test_no_turns(spark, tmp_path):
    assert conversations.repairs(spark.createDataFrame([], TURNS), str(tmp_path / "run")).collect() == []
