"""The conversation trie against one built in plain Python, on made-up chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

from campuslake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, prefix string, depth int"


def _expected(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(
        (
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path], leaves[path], saved[path],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path)).encode()).hexdigest(),
        )
        for path, convs in members.items()
    )


def _invented():
    """Chats drawn from few turns, so that many share openings; a third are copies of one chat."""
    rng = random.Random(2)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hi", "tell me more", "é", "", "no"]))
    chats = {i: tuple(say() for _ in range(rng.randint(1, 6))) for i in range(150)}
    chats |= {i: chats[4] for i in range(200, 270)}
    chats[300] = tuple(say() for _ in range(400))
    return chats


def test_nodes_match_plain_python(spark):
    chats = _invented()
    rows = [(c, None if t == 0 else t, role or None, text or None, "x", 1) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no chat", None, None)], SCHEMA).repartition(6)
    silent = spark.createDataFrame([(2,), (999,), (1000,), (None,)], "conv_id long")
    got = trie.conversation_trie(turns, silent)
    assert got.columns == trie.COLUMNS
    assert sorted(map(tuple, got.collect())) == _expected(chats | {999: (), 1000: ()})


def test_a_small_sketch_changes_nothing(spark, monkeypatch):
    chats = _invented()
    rows = [(c, t, role, text, None, None) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    monkeypatch.setattr(trie, "SKETCH_CELLS", 64)
    assert sorted(map(tuple, trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect())) == _expected(chats)


def test_no_conversations_give_no_nodes(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
