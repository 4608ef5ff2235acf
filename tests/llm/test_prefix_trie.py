import hashlib
import random

import numpy as np
import pytest

from hotspot_analytics.llm import prefix_trie


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node straight from its definition."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        leaves = sum(not any(len(longer) == len(other) + 1 and longer[:len(other)] == other for longer in below) for other in below)
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(node)))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(other) == len(node) + 1 for other in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, rows, conversations=None, **options) -> set[tuple]:
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string, path string")
    ids = None if conversations is None else spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(prefix_trie.turn_keys(turns), ids, **options)
    digests = {r.key: r.ends_sha256 for r in prefix_trie.ends_digests(ends).collect()}
    got = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
            digests.get(r.key, hashlib.sha256(b"").hexdigest())) for r in nodes.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_parentheses_find_their_partners():
    pick = np.random.default_rng(4)
    for size in (1, 2, 15, 16, 17, 300, 5000):
        opening, depth, left = [True], 1, size - 1
        while depth:
            up = left > 0 and (pick.random() < 0.55 or depth == 1)
            opening.append(up)
            depth, left = (depth + 1, left - 1) if up else (depth - 1, left)
        stack, partner = [], {}
        for place, up in enumerate(opening):
            if up:
                stack.append(place)
            else:
                partner[stack.pop()] = place
        opens = np.flatnonzero(opening)
        assert prefix_trie.Parentheses(np.array(opening)).close(opens).tolist() == [partner[i] for i in opens.tolist()]


@pytest.mark.parametrize("shard_turns", [3, 40, 1 << 18])
def test_nodes_equal_their_definition(spark, shard_turns):
    """Copies, common beginnings, long and empty conversations; all turns are made up for the test."""
    pick = random.Random(shard_turns)
    said = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), ("", ""), ("user", "x" * 500)]
    conversations = {i: pick.choices(said, k=pick.choice([1, 2, 3, 5, 8])) for i in range(150)}
    conversations |= {200 + i: list(conversations[7]) for i in range(40)}
    conversations |= {300 + i: said[:2] * 60 + [said[i]] for i in range(4)}
    rows = [(i, n, *turn, "a", "b") for i, turns in conversations.items() for n, turn in enumerate(turns)]
    pick.shuffle(rows)
    conversations |= {1000: [], 1001: []}
    assert found(spark, rows, conversations, shard_turns=shard_turns) == plain(conversations)


def test_null_turns_and_repeated_rows(spark):
    rows = [(1, None, None, "a", "k", "p"), (1, 0, "user", None, "k", "p"), (2, 5, "", "a", None, None), (2, 5, "", "a", None, None),
            (None, 1, "user", "lost", "k", "p")]
    assert found(spark, rows) == plain({1: [("", "a"), ("user", "")], 2: [("", "a"), ("", "a")]})
    assert found(spark, []) == set()
    assert found(spark, [], [3]) == plain({3: []})
