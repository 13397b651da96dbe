"""Near copies by MinHash signatures against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from trialhouse.llm import minhash_join, set_blocks


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def groups_of(rows: list[tuple[int | None, str | None]]) -> Counter:
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and two and None not in (rows[i][0], rows[j][0]) and 100 * len(one & two) >= 85 * len(one | two):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = Counter()
    for (doc_id, _), own, words in zip(rows, group, sets, strict=True):
        first = None if doc_id is None else min(i for (i, _), g in zip(rows, group, strict=True) if g == own)
        out[doc_id, len(words), first, doc_id == first] += 1
    return out


@pytest.mark.parametrize("block", [5, 256])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    """A large family of copies, each with some words changed, next to other texts with a passage in common."""
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", block)
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, passage, texts = words(120), words(60), []
    for i in range(90):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 5, 12])):
            copy[rng.randrange(len(copy))] = rng.choice(["New", f"other{i}"])
        texts.append(" ".join(copy))
    texts += [" ".join(passage + words(rng.choice([5, 40]))) for _ in range(40)]
    texts += ["", None, " \t", "one", "ONE", "one two", "one  two", "a b c", "x " * 3000, "x x x", " ".join(words(30_000))]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    rows += [rows[0], rows[0], (rows[1][0], "another text under this id"), (None, texts[0]), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "other") for r in rows], "doc_id long, text string, n_shingles long, class string")
    want = groups_of(rows)
    assert Counter(tuple(r) for r in minhash_join.near_copies(docs).collect()) == want
    assert len({first for _, _, first, _ in want}) < len(want) - 40


def test_no_texts_have_no_copies(spark):
    assert minhash_join.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
