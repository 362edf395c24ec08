"""The trie of made-up conversations against one built in plain Python."""

import hashlib
import random
import zlib

import pytest

from credere.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, text_id int"


def expected(rows):
    """One tuple per node, from all prefixes of all conversations."""
    turns = {}
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        turns.setdefault(conv, []).append((role or "", text or ""))
    members, ends = {}, {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 9
        path = turns.get(c - c % 5, [])[:h] + turns[c][h:]
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
        ends.setdefault(tuple(path), []).append(c)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved,
                   hashlib.sha256(ids.encode()).hexdigest()))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", "hello", "größe", "x" * 40, "yes"]
    made = [(c, t if rng.random() < 0.95 else None, None if rng.random() < 0.05 else "user", texts[min(rng.randrange(9), 5)], 1)
            for c in range(160) if c % 10 for t in range(rng.randrange(1, 12) if c % 3 else 2)]
    seen, kept = set(), []
    for r in made:  # one row for a place, so that the order of turns is certain
        if r[:2] not in seen:
            seen.add(r[:2])
            kept.append(r)
    return kept + [kept[5]] + [(None, 1, "user", "no id", 1), (7001, None, None, None, None), (10**12, 0, "user", "hello", 1)]


def trie(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    turns = conversation_trie.with_shared_openings(conversation_trie.ordered_turns(table))
    found = [tuple(r) for r in conversation_trie.prefix_trie(turns).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("shard_turns,longest", [(100_000, 64), (40, 64), (15, 2)])
def test_trie_equals_brute_force(spark, rows, monkeypatch, shard_turns, longest):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversation_trie, "LONGEST", longest)
    assert trie(spark, rows) == expected(rows)


def test_equal_conversations_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 50)
    monkeypatch.setattr(conversation_trie, "PIECE", 64)
    rows = [(c, t, "user", f"turn {t}", 1) for c in range(300) for t in range(3)] + [(300, 0, "user", "other", 1)]
    assert trie(spark, rows) == expected(rows)


def test_empty_table_has_no_nodes(spark):
    assert trie(spark, []) == set()
