"""Repairing conversations, on turns made up and damaged for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from ledgerlens.llm import conversations, turn_edits


def _search(kinds: str) -> tuple[str, int]:
    """The cheapest edits by trying all of them in order of cost, then of the alphabet."""
    heap, seen, then = [(0, "", 0, "")], set(), {"": "u", "s": "u", "u": "a", "a": "u"}
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(kinds) and last in ("", "a"):
            return edits, cost
        if (at, last) in seen:
            continue
        seen.add((at, last))
        heapq.heappush(heap, (cost + 3, edits + "I", at, then[last]))
        if at < len(kinds):
            role, fault = divmod(turn_edits.KINDS.index(kinds[at]), 4)
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if fault in (0, 3):
                heapq.heappush(heap, (cost + 3 + fault, edits + "R", at + 1, then[last]))
                if turn_edits.ROLES[role] in (then[last], "" if last else "s"):
                    heapq.heappush(heap, (cost + fault, edits + "K", at + 1, turn_edits.ROLES[role]))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(6)
    for n in range(1500):
        kinds = "".join(rng.choice(turn_edits.KINDS if n % 2 else "AEIEIH") for _ in range(rng.randint(0, 90)))
        assert turn_edits.repair(kinds) == _search(kinds)


def _turns(spark, rows):
    return spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn int, role string, text string, cost int").repartition(5)


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 4, "assistant", "and then"), (2, None, "user", None),
        (3, 5, None, "Who speaks?"),
        (None, 1, "assistant", "No name."),
        (4, 1, "user", " \n"),
    ]
    turns = _turns(spark, rows)
    repairs = conversations.find_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 11, "DKDK"),
        3: (0, 0, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
        4: (0, 1, 0, 0, 0, 4, "D"),
    }
    repaired = {(r.conv_id, r.place): (r.turn, r.edit, r.role, r.text) for r in conversations.repaired_turns(turns, repairs).collect()}
    assert repaired == {
        (1, 1): (0, "K", "system", "Be brief."), (1, 2): (1, "K", "user", "Hi!"), (1, 3): (2, "K", "assistant", "Hello."),
        (2, 1): (0, "K", "user", "Hi!"), (2, 2): (4, "K", "assistant", "and then"),
        (None, 1): (None, "I", "user", ""), (None, 2): (1, "K", "assistant", "No name."),
    }
    digests = {r.conv_id: r.sha256 for r in conversations.repaired_digests(turns, repairs).collect()}
    assert digests.keys() == {1, 2, None} and digests[None] == hashlib.sha256(b"user:\nassistant:No name.").hexdigest()


def test_a_long_conversation_is_spread_over_tasks(spark):
    """Two thirds of all turns belong to one conversation, of which some are retitled."""
    rng = random.Random(7)
    rows = [(7, i, "user" if rng.random() < 0.1 or i % 2 == 0 else "assistant", f"Turn {i}." + "!" * (i % 3)) for i in range(3000)]
    rows += [(100 + i, 0, "user", "Same.") for i in range(1500)]
    turns = _turns(spark, rows)
    found = {r.conv_id: r for r in conversations.find_repairs(turns).collect()}
    expected = _search("".join("EI"[role == "assistant"] for conv, _, role, _ in rows if conv == 7))
    assert (found[7].edits, found[7].cost) == expected and len(found) == 1501
    assert {found[100 + i].edits for i in range(1500)} == {"KI"}


def test_no_turns(spark):
    turns = _turns(spark, [(1, 1, "user", "x")]).where("conv_id = 2")
    repairs = conversations.find_repairs(turns)
    assert repairs.count() == 0 and conversations.repaired_turns(turns, repairs).count() == 0
