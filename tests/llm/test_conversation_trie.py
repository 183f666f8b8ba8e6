"""The prefix trie of conversations against one built turn by turn in plain Python."""

import hashlib
import random

from meterlens.llm.conversation_trie import build_trie, with_end_digests

SCHEMA = "conv_id long, turn int, role string, text string, depth int, one string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for path, members in nodes.items():
        subtree = [p for p in nodes if p[:len(path)] == path]
        children = lambda p: sum(len(q) == len(p) + 1 and q[:len(p)] == p for q in nodes)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        rows.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), children(path),
                  sum(children(p) == 0 for p in subtree), sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in subtree if p),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(df) -> set[tuple]:
    found = [tuple(r) for r in df.select(COLUMNS).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_trie_equals_one_built_turn_by_turn(spark):
    rng = random.Random(4)
    # Made-up turns: few different ones, so that conversations share openings of all lengths.
    conversations = {}
    for c in range(70):
        base = conversations.get(rng.randrange(c), []) if c else []
        conversations[c * 40000] = base[:rng.randrange(14)] + [(rng.choice("ua"), rng.choice(["hi", "hi there", ""])) for _ in range(rng.randrange(9))]
    conversations |= {7: conversations[40000], 11: [("u", "long " * 50_000)], 12: []}
    rows = [(c, i, *t, 0, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    for block in (1, 4):
        trie = build_trie(spark.createDataFrame(rows, SCHEMA), ids, block)
        assert rows_of(with_end_digests(trie)) == brute_force(conversations)


def test_nulls_ties_and_empty_tables(spark):
    # Made-up turns: a null turn comes first, null texts are empty, and rows without an id are left out.
    rows = [(1, 5, "u", "b", 0, ""), (1, None, None, None, 0, ""), (None, 1, "u", "a", 0, ""), (2, 0, "", "", 0, ""), (2, 3, "u", "b", 0, ""), (2, 3, "u", "b", 0, "")]
    found = rows_of(with_end_digests(build_trie(spark.createDataFrame(rows, SCHEMA))))
    assert found == brute_force({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b"), ("u", "b")]})
    assert not rows_of(with_end_digests(build_trie(spark.createDataFrame([], SCHEMA))))
