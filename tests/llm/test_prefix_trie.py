"""The prefix trie against one built from dictionaries of whole prefixes."""

import random

from claimsmith.llm.prefix_trie import PrefixTrie, cuts, name_prefixes


def test_cuts():
    for n in range(1, 70):
        assert sorted(middle for _, middle, _ in cuts(n)) == list(range(1, n + 1))
        for low in range(1, n + 1):  # each node above another one is reached through exactly one cut
            for high in range(low + 1, n + 1):
                assert sum(top < low <= middle < high <= bottom for top, middle, bottom in cuts(n)) == 1
    steps = [bytes([i]) for i in range(100)]
    assert all(name_prefixes(steps)[:n] == name_prefixes(steps[:n]) for n in range(100))


def by_prefixes(rows):
    """(conv_id, depth) -> (parent_conv_id, n_convs, n_children, n_leaves, saved, ids that end there)."""
    paths = [(i, tuple((r or "", t or "") for r, t in turns or ())) for i, turns in rows]
    members = {}
    for i, path in paths:
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}
    out = {}
    for p, ids in members.items():
        below = [q for q in members if q[: len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        out[min(ids), len(p)] = (min(members[p[:-1]]) if p else None, len(ids), len(children[p]), sum(not children[q] for q in below), saved,
                                 sorted(i for i, path in paths if path == p))
    return out


def test_trie(spark):
    draw = random.Random(8)
    # Invented turns; few different ones, so that beginnings are shared.
    turn = lambda: (draw.choice(["user", "bot", None]), draw.choice(["a", "bé", "", None, "yes\n"]))
    rows = []
    for i in range(200):
        start = draw.choice(rows)[1] if rows and draw.random() < 0.7 else []
        rows.append((i * 3 % 211, [*(start or [])[: draw.randint(0, 30)], *(turn() for _ in range(draw.choice([0, 1, 2, 9])))]))
    rows += [(300, None), (301, []), (302, [("user", "deep")] * 70), (303, [("user", "deep")] * 65)]
    schema = "conv_id long, turns array<struct<role: string, text: string>>, node string"
    trie = PrefixTrie(spark.createDataFrame([(*r, "x") for r in rows], schema))
    nodes, ends = trie.nodes().collect(), {}
    for r in trie.ends().collect():
        ends.setdefault(bytes(r["node"]), []).append(r["conv_id"])
    found = {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"], sorted(ends.get(bytes(r["node"]), [])))
             for r in nodes}
    assert len(found) == len(nodes)
    assert found == by_prefixes(rows)
    assert PrefixTrie(spark.createDataFrame([], schema)).nodes().count() == 0
    unknown = PrefixTrie(spark.createDataFrame([(None, [("user", "a")], ""), (7, None, "")], schema)).nodes().collect()
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in unknown) == [(0, 7, 2), (1, None, 1)]
