"""The prefix trie and subtree totals against plain loops."""

import hashlib
import random
from collections import defaultdict

from ratingwatch.llm import tree_totals
from ratingwatch.llm.queries import describe_trie


def brute_force(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node for n in members if n), sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return rows


def test_trie_matches_plain_loops(spark):
    # Made-up turns: repeated conversations, ones that begin others, a long one, null and empty parts.
    draw = random.Random(2)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["a", "é😀", ""])) for _ in range(draw.randint(0, 6))] for c in range(80)}
    long = [("user", str(i)) for i in range(60)]
    conversations |= {100 + i: long[:i] for i in range(0, 60, 3)} | {200: long, 201: long, -5: long[:30] + [("user", "else")] * 20}
    turns = [(c, None if d == 0 else d, role or None, text or None, 3) for c, said in conversations.items() for d, (role, text) in enumerate(said)]
    draw.shuffle(turns)
    turns.append((None, 1, "user", "lost", 3))
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = describe_trie(frame, ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = got.collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows} == brute_force(conversations) and len(rows) == len(brute_force(conversations))
    assert describe_trie(frame.limit(0)).count() == 0


def test_totals_on_chains_that_change_their_path(spark):
    """A deep spine, each of whose nodes has a longer chain beside it, takes few rounds and gives exact sums."""
    n = 40
    parent = {(0, 0): None}
    for i in range(n):
        for d in range(i + 1, i + 1 + n):
            parent[i, d] = (i, d - 1) if d > i + 1 or i == 0 else (i - 1, i)
    parent = {k: p for k, p in parent.items() if p is None or p in parent}
    kids = defaultdict(list)
    for k, p in parent.items():
        kids[p].append(k)
    value = {k: k[0] * 31 + k[1] for k in parent}
    expected = dict(value)
    for k in sorted(parent, key=lambda k: -k[1]):
        if parent[k]:
            expected[parent[k]] += expected[k]
    rows = [(*k, *(p or (None, None)), len(kids[k]), value[k]) for k, p in parent.items()]
    frame = spark.createDataFrame(rows, "path long, depth long, up_path long, up_depth long, n_children long, v long")
    assert {(r["path"], r["depth"]): r["v"] for r in tree_totals.subtree_totals(frame, ["v"]).collect()} == expected
