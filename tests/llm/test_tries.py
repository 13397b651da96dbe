"""The conversation trie and spelling variants against plain re-computations on small rows.

All conversations and words here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from trialhouse.llm import sorted_sequences
from trialhouse.llm.conversation_trie import prefix_trie
from trialhouse.llm.spelling import spelling_variants


@pytest.fixture(params=[200, 1 << 20], ids=["many ranges", "one range"])
def range_items(request, monkeypatch):
    monkeypatch.setattr(sorted_sequences, "RANGE_ITEMS", request.param)


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children, nodes = defaultdict(list), defaultdict(set), {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    for path in sorted(members, key=len, reverse=True):
        below, ids = [nodes[c] for c in children[path]], members[path]
        saved = (len(ids) - 1) * len(path[-1][1]) if path else 0
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        nodes[path] = (ids[0], len(path), parent, len(ids), len(below), sum(n[5] for n in below) or 1, saved + sum(n[6] for n in below), hashlib.sha256(ends.encode()).hexdigest())
    return Counter(nodes.values())


def test_every_opening_is_a_node(spark, range_items):
    """A third of the conversations are equal; others have null, empty, repeated and very many turns, or none."""
    rng, rows = random.Random(1), []
    for conv_id in range(150):
        for turn in range(4 if conv_id % 3 == 0 else rng.choice([0, 1, 2, 5, 8, 9, 33])):
            rows.append((conv_id, turn, "user", "hot") if conv_id % 3 == 0 else (conv_id, turn, rng.choice(["user", None]), rng.choice(["a", "é" * 9, "", None])))
    rows += [(7, None, "user", "first"), (None, 1, "user", "nobody's"), (9, 1, "user", "hot"), (9, 1, "user", "hot")]
    conversations = {i: [] for i in range(150)}
    for conv_id, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations[conv_id].append((role or "", text or ""))
    turns = spark.createDataFrame([(*r, "other", 1) for r in rows], "conv_id long, turn long, role string, text string, items string, depth long")
    got = prefix_trie(turns, spark.range(150).withColumnRenamed("id", "conv_id"))
    assert Counter(tuple(r) for r in got.collect()) == trie_of(conversations)


def test_no_conversations_have_no_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0


def variants_of(texts: list[str | None]) -> Counter:
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(one: str, two: str) -> bool:
        if abs(len(one) - len(two)) > 1 or one == two:
            return False
        if len(one) == len(two):
            return sum(a != b for a, b in zip(one, two, strict=True)) == 1
        long, short = sorted((one, two), key=len, reverse=True)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    beside = {w: [u for u in words if near(u, w)] for w in words}
    best = {w: min(b, key=lambda u: (-words[u], u)) for w, b in beside.items() if b}
    form = {w: b for w, b in best.items() if words[b] >= 5 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return Counter((w, form.get(w), root(w), n, len(beside[w]), words[form[w]] if w in form else None) for w, n in words.items())


def test_variants_lead_to_the_frequent_spelling(spark, range_items):
    rng = random.Random(2)
    chain = {"balloon": 700, "baloon": 130, "balon": 99, "baloons": 26, "baloonz": 5, "ballooon": 5, "Éclairs": 30, "éclairs": 6, "eclairs": 150, "x" * 5000: 5, "x" * 4999 + "y": 25}
    words = [w for w, n in chain.items() for _ in range(n)]
    words += ["".join(rng.choice("aab") for _ in range(rng.choice([6, 7, 8]))) for _ in range(3000)]
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "BALLOON, balloon", "BALLOON, balloon", "12-34"]
    got = spelling_variants(spark.createDataFrame([(t, "other", 1) for t in texts], "text string, word string, n long"))
    want = variants_of(texts)
    assert Counter(tuple(r) for r in got.collect()) == want
    assert ("baloonz", "baloon", "balloon", 5, 2, 130) in want


def test_no_texts_hold_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
