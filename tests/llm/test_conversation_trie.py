import hashlib
import random
from collections import defaultdict

from bidflow.llm import conversation_trie as T


def by_dictionary(convs):
    """All nodes of {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(convs[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def frame(spark, convs):
    return spark.createDataFrame([(c, i, r, t) for c, turns in convs.items() for i, (r, t) in enumerate(turns)], "conv_id long, turn int, role string, text string")


def test_trie_over_many_tasks(spark):
    # made-up turns: many conversations are equal, start alike or have no turns
    rng = random.Random(5)
    convs = {c: [("user", "hi" * rng.choice([0, 1, 1, 1, 5])) for _ in range(rng.choice([0, 1, 2, 2, 6]))] for c in range(-50, 600)}
    convs |= {c: [("system", "é🙂"), ("user", str(rng.randrange(300)))] for c in range(1000, 1800)}
    convs[5000] = [("user", "hi")] * 700
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = T.build_trie(frame(spark, convs), spark.createDataFrame([(c,) for c in convs], "conv_id long"))
        assert sorted(tuple(r) for r in got.collect()) == by_dictionary(convs)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_a_frequent_conversation_is_hashed_in_runs(spark):
    convs = {c: [("user", "same")] for c in range(3 * T.IDS)}
    assert sorted(tuple(r) for r in T.build_trie(frame(spark, convs).repartition(4)).collect()) == by_dictionary(convs)


def test_odd_rows(spark):
    rows = [(1, None, None, "b", 0), (1, 2, "u", None, 0), (2, 1, "", "b", 0), (2, 5, "u", "", 0), (None, 1, "u", "lost", 0), (3, 1, "a:b", "c", 0), (4, 1, "a", "b:c", 0)]
    got = T.build_trie(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, id int"))
    assert sorted(tuple(r) for r in got.collect()) == by_dictionary({1: [("", "b"), ("u", "")], 2: [("", "b"), ("u", "")], 3: [("a:b", "c")], 4: [("a", "b:c")]})
    assert T.build_trie(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).collect() == []


def test_radix_tree_keeps_keys_in_all_layouts():
    rng = random.Random(3)
    keys = sorted({bytes(rng.choice([[a, b], [a], [7, 7, 7, a], [9] * 30 + [b]])) for a in range(256) for b in range(0, 256, 5)} | {b""})
    root = T.Node(b"")
    for place, key in enumerate(rng.sample(keys, len(keys))):
        root.insert(key, key)

    def entries(node, before):
        if node.entry is not None:
            assert before + node.path == node.entry
            yield node.entry
        for kid in node.children():
            byte = next(b for b in range(256) if node.get(b) is kid)
            yield from entries(kid, before + node.path + bytes([byte]))

    assert list(entries(root, b"")) == keys
