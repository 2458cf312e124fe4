"""The tree of shared conversation starts against one built turn by turn; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from hallmark.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth string, pos string"


def plain_tree(turns: list) -> set:
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    rebuilt, nodes = {}, defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 6
        base = int(c / 100) * 100  # as SQL's remainder has it, towards 0
        base, mine = ([t[2:] for t in sorted(own.get(k, []))] for k in (base, c))
        rebuilt[c] = tuple(base[:h] + mine[h:])
        for d in range(len(rebuilt[c]) + 1):
            nodes[rebuilt[c][:d]].append(c)
    children = defaultdict(list)
    for start in nodes:
        if start:
            children[start[:-1]].append(start)
    below = {}
    for start in sorted(nodes, key=len, reverse=True):
        leaves, saved = map(sum, zip(*(below[k] for k in children[start]), (0, 0), strict=True))
        below[start] = (leaves or 1, saved + (len(nodes[start]) - 1) * (len(start[-1][1]) if start else 0))
    return {(min(m), len(s), min(nodes[s[:-1]]) if s else None, len(m), len(children[s]), *below[s],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if rebuilt[c] == s).encode()).hexdigest())
            for s, m in nodes.items()}


@pytest.fixture(scope="module")
def turns() -> list:
    rng = random.Random(8)
    texts = ["", "hello", "how are you", "fine é", "no", None]
    rows = [(c, t, rng.choice(["user", "assistant", None]) if rng.random() < 0.2 else "user", rng.choice(texts))
            for c in [*range(130), *range(300, 340), 1205, -7] for t in range(rng.randint(1, 8))]
    rows += [(c, t, "user", "same") for c in range(400, 460) for t in range(4)]
    rows += [(500, t, "user", f"long {t % 7}") for t in range(700)] + [(501, t, "user", f"long {t % 7}") for t in range(650)]
    rows += [(3, 1, "user", "tie b"), (3, 1, "user", "tie a"), (3, None, "user", "first"), rows[5], (None, 0, "user", "lost")]
    return rows


@pytest.mark.parametrize("span", [trie.SPAN, 100])
def test_tree_equals_one_built_turn_by_turn(spark, turns, span, monkeypatch):
    monkeypatch.setattr(trie, "SPAN", span)
    monkeypatch.setattr(trie, "CHUNK", 64)
    table = spark.createDataFrame([(*t, "x", "y", "z") for t in turns], TURNS)
    found = [tuple(r) for r in trie.shared_turns(table).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(turns)


def test_no_conversations(spark):
    assert trie.shared_turns(spark.createDataFrame([], TURNS)).count() == 0
