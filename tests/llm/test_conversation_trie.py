"""The conversation trie against a plain walk over all prefixes. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from citeweave.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, number string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]):
    """One row per prefix, found by trying every prefix of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv in sorted(conversations):
        for d in range(len(conversations[conv]) + 1):
            members.setdefault(tuple(conversations[conv][:d]), []).append(conv)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = sum(not any(q[:-1] == p for q in below if q) for p in below)
        savings = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(prefix))
        rows.append((convs[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(convs), len(children), leaves, savings, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_a_plain_walk(spark):
    rng = random.Random(11)
    said = ["", "yes", "no  thanks", "tell me\tmore", "a b c d"]
    conversations = {k * 3: [(rng.choice(["user", ""]), rng.choice(said)) for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 9]))] for k in range(120)}
    conversations |= {1000 + k: [("user", "the same start"), ("assistant", "the same answer")] for k in range(60)}  # copies
    conversations[5] = [("user", f"turn {k % 7}") for k in range(700)]  # a long one
    rows = [(c, t, role or None, text or None, "", "") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "", "")], SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    short = {c: turns for c, turns in conversations.items() if c != 5}
    found = prefix_trie(table.where("conv_id != 5"), ids.where("conv_id != 5"))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(short)
    chain = prefix_trie(table.where("conv_id = 5")).orderBy("depth").collect()
    assert [(r.depth, r.n_leaves, r.n_convs, r.saved_tokens) for r in chain] == [(d, 1, 1, 0) for d in range(701)]


def test_turns_without_numbers_come_first(spark):
    table = spark.createDataFrame([(1, 2, "u", "b", "", ""), (1, None, "u", "a", "", ""), (2, 1, "u", "a", "", ""), (2, 1, "u", "a", "", "")], SCHEMA)
    assert sorted(map(tuple, prefix_trie(table).collect()), key=str) == brute_force({1: [("u", "a"), ("u", "b")], 2: [("u", "a"), ("u", "a")]})
    assert prefix_trie(table.where("false")).collect() == []
