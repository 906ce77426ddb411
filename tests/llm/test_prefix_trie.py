"""The prefix trie against a plain one in Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlens.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(sums[c][0] for c in children[node]) if children[node] else 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = leaves, own + sum(sums[c][1] for c in children[node])
    return sorted(
        (
            members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), *sums[n],
            hashlib.sha256(",".join(str(c) for c in members[n] if len(conversations[c]) == len(n)).encode()).hexdigest(),
        )
        for n in members
    )


def rows_of(frame) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


@pytest.mark.parametrize("longest", [1, 5, 60])
def test_trie_equals_a_plain_one(spark, longest):
    rng = random.Random(longest)
    made_up = {}
    for conv in range(120):
        # Made-up turns: conversations that go on from a part of an earlier one, copies of one, and empty ones.
        base = made_up[rng.randrange(conv)] if conv else []
        grown = [(rng.choice("ua"), rng.choice(["", "x", "yes", "\U0001f600 no"])) for _ in range(rng.randint(0, longest))]
        made_up[conv] = made_up[0] if conv % 3 == 0 and conv else (base[: rng.randint(0, len(base))] + grown)[:longest]
    rows = [(c, t, role, text or None) for c, turns in made_up.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made_up], "conv_id long")
    assert rows_of(prefix_trie(spark.createDataFrame(rows, TURNS), ids)) == plain_trie(made_up)


def test_odd_rows(spark):
    # Made-up rows: no id, no number, no role, no text, and a column whose name the trie also uses.
    rows = [(1, None, None, None), (1, 0, "u", "a"), (2, 0, "", ""), (2, 1, "u", "a"), (None, 0, "u", "a"), (3, 5, "ua", ""), (4, 5, "u", "a")]
    frame = spark.createDataFrame([(*r, 9) for r in rows], TURNS + ", depth int")
    same = [("", ""), ("u", "a")]
    assert rows_of(prefix_trie(frame)) == plain_trie({1: same, 2: same, 3: [("ua", "")], 4: [("u", "a")]})
    assert prefix_trie(frame.limit(0)).count() == 0
