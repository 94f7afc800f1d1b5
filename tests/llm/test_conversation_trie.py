"""The tree of shared openings against a plain one, over made-up conversations with odd rows."""

import hashlib
import random
from collections import defaultdict

from salesmart.llm import conversation_trie as trie


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] = leaves[opening] or 1
        saved[opening] += (len(members[opening]) - 1) * len(opening[-1][1]) if opening else 0
        if opening:
            children[opening[:-1]] += 1
            leaves[opening[:-1]] += leaves[opening]
            saved[opening[:-1]] += saved[opening]
    ends = lambda opening: ",".join(map(str, sorted(c for c in members[opening] if conversations[c] == opening)))
    return [(min(ids), len(o), min(members[o[:-1]]) if o else None, len(ids), children[o], leaves[o], saved[o], hashlib.sha256(ends(o).encode()).hexdigest())
            for o, ids in members.items()]


def found_trie(*tables):
    return sorted(map(tuple, trie.conversation_trie(*tables).collect()), key=str)


def test_tree_equals_a_plain_one(spark, monkeypatch):
    for name, value in {"HEIGHT": 3, "PIECE": 4, "LISTED": 7, "SENT_PARENTS": 4}.items():
        monkeypatch.setattr(trie, name, value)
    draw, rows, conversations = random.Random(2), [], {}
    for conv_id in range(-5, 70):
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["a", "bé", ""])) for _ in range(draw.choice([1, 2, 5, 31]))]
        if conv_id > 0 and draw.random() < 0.7:
            earlier = conversations[draw.randrange(conv_id)]
            turns = [*earlier[:draw.randint(0, len(earlier))], *turns[:draw.choice([0, 1, 9])]]
        conversations[conv_id] = tuple(turns)
        rows += [(conv_id, turn * 3 if turn else None, role, text or None, 1) for turn, (role, text) in enumerate(turns)]
    conversations |= {100: (), 101: ()}
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([*((conv_id,) for conv_id, turns in conversations.items() if not turns), (100,), (3,), (None,)], "conv_id long")
    assert found_trie(turns, ids) == sorted(plain_trie(conversations), key=str)


def test_equal_turn_numbers_and_repeated_rows_count(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    found = trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_no_conversations_give_no_rows(spark):
    assert found_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")) == []
