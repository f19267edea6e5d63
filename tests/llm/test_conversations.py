"""Conversation repair and the trie of shared beginnings, against plain Python."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from keyline.llm import conversation_repair, prefix_trie

ROW = "conv_id long, turn long, role string, text string, node int"


def turn_order(turn: tuple) -> tuple:
    return turn[0] is not None, turn[0] or 0, turn[1], turn[2]


@pytest.fixture(scope="module")
def chats(spark) -> tuple:
    """Made-up chats with odd roles, nulls, repeated and missing turns, and one very long chat."""
    rng, rows = random.Random(11), []
    texts = ["Yes.", "No!", "cut off", "", " \n", "What?", "ü漢.", None, "a "]
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            number = None if rng.random() < 0.05 else turn * rng.choice([1, 1, 2])
            rows.append((conv, number, rng.choice(["user", "assistant", "user", "assistant", "system", "bot", None]), rng.choice(texts), 1))
    rows += [(200, i, ("user", "assistant")[i % 2], f"Turn {i}.", 1) for i in range(500) if i % 83]
    chats: dict[int, list] = {}
    for conv, turn, role, text, _ in rows:
        chats.setdefault(conv, []).append((turn, role or "", text or ""))
    for turns in chats.values():
        turns.sort(key=turn_order)
    return spark.createDataFrame(rows, ROW).repartition(5), chats


def plain_repair(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str]:
    """Dijkstra's search over (cost, letters), which are compared as they are."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        if (i, last) in done:
            continue
        done.add((i, last))
        new = after[last][-1]
        heapq.heappush(heap, (cost + 5, letters + "I", i, new))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 2, letters + "D", i + 1, last))
        if faults[i] in ("", "truncated"):
            more, initial = 5 * (faults[i] == "truncated"), turns[i][0][:1]
            heapq.heappush(heap, (cost + more + 1, letters + "R", i + 1, new))
            if initial and initial in after[last]:
                heapq.heappush(heap, (cost + more, letters + "K", i + 1, initial))


def test_repairs_are_the_cheapest(chats):
    rows, plain = chats
    found = {row.conv_id: row for row in conversation_repair.repair_conversations(rows).collect()}
    assert set(found) == set(plain)
    for conv, turns in plain.items():
        said = [turn[1:] for turn in turns]
        row, faults = found[conv], conversation_repair.turn_faults(said)
        assert (row.cost, row.audit) == plain_repair(said, faults)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        roles = "".join(role[0] for role, _ in row.repaired)
        pairs = roles.removeprefix("s")
        assert pairs == "ua" * (len(pairs) // 2) and (pairs or not roles)
        assert [text for _, text in row.repaired if text] == [said[i][1] for i, letter in enumerate(row.audit.replace("I", "")) if letter != "D"]
    assert found[200].gaps == 6


def test_faults():
    turns = [("user", "\t\r"), ("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", "and"), ("user", "and"), ("user", " ")]
    assert conversation_repair.turn_faults(turns) == ["blank", "", "duplicate", "", "truncated", "duplicate", "truncated"]


def test_inserts_where_they_are_cheaper():
    costs = conversation_repair.EditCosts(delete=9, insert=1, rerole=9)
    turns = [("system", "Be kind."), ("user", "Hi."), ("user", "There?")]
    cost, letters = conversation_repair.cheapest_edits(turns, ["", "", ""], costs)
    assert (cost, letters) == (2, "KKIKI")
    assert [role for role, _ in conversation_repair.apply_edits(turns, letters)] == ["system", "user", "assistant", "user", "assistant"]


def plain_trie(chats: dict[int, list]) -> dict[tuple, tuple]:
    members: dict[tuple, list] = {}
    for conv, turns in chats.items():
        said = tuple(turn[1:] for turn in turns)
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append((conv, len(said)))
    below, children = {}, {}
    for node in sorted(members, key=len, reverse=True):
        under = [below[child] for child in children.get(node, [])]
        again = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = sum(leaves for leaves, _ in under) or 1, again + sum(saved for _, saved in under)
        if node:
            children.setdefault(node[:-1], []).append(node)
    found = {}
    for node, convs in members.items():
        ends = ",".join(str(conv) for conv, length in sorted(convs) if length == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        found[min(convs)[0], len(node)] = (
            parent, len(convs), len(children.get(node, [])), *below[node], hashlib.sha256(ends.encode()).hexdigest()
        )
    return found


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie(spark, chats, block_turns):
    """Chats made to share beginnings of all lengths, copies and chats without turns among them."""
    rng = random.Random(4)
    whole = {conv: turns for conv, turns in chats[1].items() if conv < 60}
    for conv in range(300, 420):
        old = whole[rng.choice(list(whole))]
        cut = rng.randint(0, len(old))
        whole[conv] = [(i, *turn[1:]) for i, turn in enumerate(old[:cut])] + [(cut + i, "user", f"{i}") for i in range(rng.randint(0, 3))]
    rows = [(conv, *turn, 1) for conv, turns in whole.items() for turn in turns]
    ids = spark.createDataFrame([(conv,) for conv in whole], "conv_id long")
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, ROW).repartition(4), ids, block_turns).collect()
    assert len(found) == len({tuple(row)[:2] for row in found})
    assert {tuple(row)[:2]: tuple(row)[2:] for row in found} == plain_trie(whole)


def test_no_conversations(spark, chats):
    nothing = chats[0].limit(0)
    assert conversation_repair.repair_conversations(nothing).count() == prefix_trie.conversation_trie(nothing).count() == 0
