"""The prefix tree of conversations against one that lists every prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from killboard.llm import turn_trie


def plain(conversations):
    """Rows of all nodes from {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own),
                   children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, own in members.items())


def found(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


@pytest.mark.parametrize("parts,ids_in_row", [(1, 10_000), (7, 3), (40, 1)])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, parts, ids_in_row):
    monkeypatch.setattr(turn_trie, "IDS_IN_ROW", ids_in_row)
    rng = random.Random(parts)
    turns = [("user", "Hi"), ("user", ""), ("", "Hi"), ("assistant", "Hé \U0001F600"), ("userH", "i")]
    convs = {rng.randrange(-50, 10_000): [rng.choice(turns) for _ in range(rng.choice([1, 2, 2, 5]))]
             for _ in range(250)}
    convs |= {20_000 + i: [turns[0]] * 3 for i in range(120)}  # many copies of one conversation
    rows = [(c, i or None, role or None, text or None, "clash")
            for c, own in convs.items() for i, (role, text) in enumerate(own)]
    encoded = turn_trie.encode_turns(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, path string"))
    empty = spark.createDataFrame([(5_000_000,), (5_000_001,)], "conv_id long").selectExpr(
        "conv_id", "cast(array() as array<struct<id:string,chars:int>>) turns")
    convs |= {5_000_000: [], 5_000_001: []}
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(turn_trie.build_trie(encoded.union(empty))) == plain(convs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rows_are_ordered_and_repeats_count(spark):
    rows = [(1, 2, "b", "y"), (1, None, "a", "x"), (1, 2, "b", "y"), (None, 0, "a", "x")]
    encoded = turn_trie.encode_turns(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"))
    assert found(turn_trie.build_trie(encoded)) == plain({1: [("a", "x"), ("b", "y"), ("b", "y")]})


def test_no_conversations_have_no_nodes(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_trie.build_trie(turn_trie.encode_turns(rows)).count() == 0
