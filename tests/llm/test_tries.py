"""The prefix trie against one that is built turn by turn. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from tiplake.llm.tries import ids_sha256, prefix_trie, turns_in_order

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def plain_trie(conversations: dict) -> dict:
    """Per sequence of turns: what the trie says of its node."""
    members, nodes = defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def visit(node):
        below = [visit(child) for child in children[node]]
        leaves = sum(x[0] for x in below) or 1
        saved = sum(x[1] for x in below) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        nodes[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves,
                       saved, hashlib.sha256(ends.encode()).hexdigest())
        return leaves, saved

    if members:
        visit(())
    return sorted(nodes.values(), key=str)


def from_rows(rows):
    found = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        found[conv_id].append((role or "", text or ""))
    return found


@pytest.mark.parametrize("seed,batches", [(1, 2), (2, 1), (3, 4)])
def test_trie_equals_one_built_turn_by_turn(spark, seed, batches):
    rng = random.Random(seed)
    rows = []
    for c in range(150):
        rows += [(c, t, rng.choice(["user", "user", None]), rng.choice(["yes yes", "yes yes", "no", None])) for t in range(rng.randrange(1, 9))]
    story = [("user", f"part {t} of it") for t in range(75)]  # long ones that leave each other at many depths
    for c in range(200, 230):
        stop = rng.choice([15, 16, 17, 32, 40, 75, rng.randrange(1, 75)])
        rows += [(c, t, *story[t]) for t in range(stop)] + [(c, 100 + t, "user", str(c % 3)) for t in range(rng.randrange(3))]
    rows += [(c, t, "user", "copy") for c in range(300, 340) for t in range(3)]
    rows += [(400, None, "user", "yes yes"), (400, 5, "user", "no"), (-7, 1, "user", "yes yes")]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 1, "k") for r in rows + [(None, 1, "user", "of no conversation")]], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*from_rows(rows), 900, 901, 901]], "conv_id long")
    trie = prefix_trie(turns_in_order(table), ids, batches)
    got = trie.nodes.join(ids_sha256(trie.ends, block=7), "node", "left").drop("node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256").collect()
    want = plain_trie(from_rows(rows) | {900: [], 901: []})
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted((tuple(r[:-1]) + (r.ends_sha256 or empty,) for r in got), key=str) == want


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, 1, "user", "a b", 1, "k")] * 3, SCHEMA)
    nodes = prefix_trie(turns_in_order(table)).nodes
    assert sorted(r.depth for r in nodes.collect()) == [0, 1, 2, 3]
    assert prefix_trie(turns_in_order(table.where("conv_id > 1"))).nodes.count() == 0
