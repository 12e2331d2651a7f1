"""The trie of conversation prefixes against plain Python. All turns are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from tidemark.llm import conversation_trie
from tidemark.llm.conversation_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, shard string"


def expected_nodes(conversations):
    members, sums = {}, {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(key)
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = sums.setdefault(node, [0, 0, 0])
        leaves = leaves or 1
        saved += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        ids = ",".join(str(key) for key in sorted(members[node]) if conversations[key] == node)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ids.encode()).hexdigest()
        yield min(members[node]), len(node), parent, len(members[node]), children, leaves, saved, digest
        if node:
            above = sums.setdefault(node[:-1], [0, 0, 0])
            sums[node[:-1]] = [above[0] + 1, above[1] + leaves, above[2] + saved]


@pytest.mark.parametrize("ids_in_a_piece", [conversation_trie.IDS_IN_A_PIECE, 7])
def test_nodes_equal_plain_python(spark, monkeypatch, ids_in_a_piece):
    monkeypatch.setattr(conversation_trie, "IDS_IN_A_PIECE", ids_in_a_piece)
    draw = random.Random(11)
    conversations = {
        key: tuple((draw.choice(["user", ""]), draw.choice(["Hi", "Yes", "ü", ""])) for _ in range(draw.randint(1, 5)))
        for key in range(-20, 200)
    }
    conversations |= {key: (("user", "The same"), ("bot", "again")) for key in range(200, 400)}
    conversations |= {400: (("user", "long"),) * 3000}
    rows = [
        (key, place or None, role or None, text or None, 1, "x")
        for key, turns in conversations.items()
        for place, (role, text) in enumerate(turns)
    ]
    draw.shuffle(rows)
    conversations |= {key: () for key in range(401, 420)}
    ids = spark.createDataFrame([(key,) for key in [*conversations, 5, None]], "conv_id bigint")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", 1, "x")], TURNS)
    found = [tuple(row) for row in prefix_trie(turns, ids).collect()]
    assert sorted(found, key=repr) == sorted(expected_nodes(conversations), key=repr)


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    row = prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id bigint")).first()
    assert tuple(row)[:7] == (3, 0, None, 2, 0, 1, 0)


def test_prefixes_that_share_half_of_their_digest_get_slots_of_their_own():
    high, low = np.array([5, 5, 6]), np.array([1, 2, 1])
    table, factor = conversation_trie._node_table(high, low)
    assert sorted(table.slots(conversation_trie._keys(high, low, factor))) == [0, 1, 2]
