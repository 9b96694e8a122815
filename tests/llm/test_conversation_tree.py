"""The tree of conversations against a plain computation over all their beginnings."""

import hashlib
import random
from collections import defaultdict

from lectern.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def expected_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    """Rows of the tree for conversations given as sequences of role and text."""
    nodes, children = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            nodes[turns[:d]].append(c)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = []
    for node, convs in nodes.items():
        every = list(below(node))
        saved = sum((len(nodes[x]) - 1) * len(x[-1][1].encode()) for x in every if x)
        ends = ",".join(str(c) for c in convs if conversations[c] == node)
        parent = min(nodes[node[:-1]]) if node else None
        leaves = sum(not children[x] for x in every)
        rows.append((convs[0], len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found_nodes(tree) -> list[tuple]:
    return sorted(map(tuple, tree.collect()), key=str)


def test_tree_over_several_shards(spark):
    # Made-up turns; most conversations share their first ones.
    rng = random.Random(5)
    conversations = {
        c: tuple((rng.choice(["user", "bot"]), "é" * rng.randrange(3)) for _ in range(rng.randrange(7))) for c in range(0, 900, 7)
    }
    rows = [(c, t, *turn, 1, "x") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = conversation_tree(spark.createDataFrame(rows, SCHEMA), ids, shard=10)
    assert found_nodes(tree) == expected_nodes(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "a"), (1, 2, "user", None), (2, 0, "", "a"), (None, 0, "user", "lost"), (3, 5, "a", "b"), (3, 5, "a", "b")]
    tree = conversation_tree(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA))
    same = ("a", "b")
    assert found_nodes(tree) == expected_nodes({1: (("", "a"), ("user", "")), 2: (("", "a"),), 3: (same, same)})
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation(spark):
    rows = [(c, t, "user", f"turn {t}" if t < 4000 else f"own {c}", 1, "x") for c in (1, 2) for t in range(4001)]
    tree = conversation_tree(spark.createDataFrame(rows, SCHEMA)).where("depth in (0, 4000, 4001)").orderBy("depth", "conv_id")
    assert [(r.conv_id, r.n_convs, r.n_children, r.n_leaves) for r in tree.collect()] == [(1, 2, 1, 2), (1, 2, 2, 2), (1, 1, 0, 1), (2, 1, 0, 1)]
