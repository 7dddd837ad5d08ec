"""The prefix trie against one built turn by turn, on small invented conversations."""

import hashlib
import random

import pytest

from covertally.llm import prefix_trie as T

SCHEMA = "conv_id long, turn int, role string, text string, parent string"


def _rows(seed: int = 4) -> list:
    """Made-up chats: common beginnings, exact copies, nulls, one very long chat, unordered rows."""
    rng = random.Random(seed)
    rows = []
    for c in range(160):
        size = 700 if c == 7 else rng.choice((1, 2, 2, 3, 5, 9))
        for turn in range(size):
            text = "hi" if turn == 0 and c % 3 == 0 else rng.choice(("ja", "ja", "né", "", None, f"t{rng.randrange(9)}"))
            rows.append((c, turn if turn else None, ("user", "assistant", None)[turn % 3], text, "x"))
    rows += [(c, turn, "user", "same", "x") for c in range(1000, 1060) for turn in range(2)]
    rows += [(None, 0, "user", "lost", "x"), (2001, 5, "a", "bc", "x"), (2002, 5, "ab", "c", "x")]
    rng.shuffle(rows)
    return rows


def _plain(rows: list, empty: list) -> set:
    chats: dict = {c: [] for c in empty}
    for c, turn, role, text, _ in rows:
        if c is not None:
            chats.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    nodes: dict = {}
    for c, turns in chats.items():
        path = tuple(t[2:] for t in sorted(turns, key=lambda t: t[:2]))
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append((c, len(path) == d))
    leaves, saved, children = ({p: 0 for p in nodes} for _ in range(3))
    for p in sorted(nodes, key=len, reverse=True):
        leaves[p] = leaves[p] or 1
        saved[p] += (len(nodes[p]) - 1) * len(p[-1][1].encode()) if p else 0
        if p:
            for total, own in ((leaves, leaves[p]), (saved, saved[p]), (children, 1)):
                total[p[:-1]] += own
    digest = lambda members: hashlib.sha256(",".join(str(c) for c, last in sorted(members) if last).encode()).hexdigest()
    return {(min(m)[0], len(p), min(nodes[p[:-1]])[0] if p else None, len(m), children[p], leaves[p], saved[p], digest(m))
            for p, m in nodes.items()}


@pytest.mark.parametrize("per_range", [T.RANGE, 90])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, per_range):
    rows, empty = _rows(), [3, 5000, 5001, 5002]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = T.prefix_trie(turns, spark.createDataFrame([(c,) for c in empty], "conv_id long"), per_range).collect()
    expected = _plain(rows, empty)
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_conversations_without_turns_and_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert T.prefix_trie(nothing).count() == 0
    root = T.prefix_trie(nothing, spark.createDataFrame([(2,), (1,)], "conv_id long")).collect()
    assert {tuple(r) for r in root} == _plain([], [1, 2])
