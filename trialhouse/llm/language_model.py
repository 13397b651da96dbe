"""A hierarchical Pitman-Yor language model over words.

Every word that precedes another is a restaurant whose customers are the words that
follow it; each dish is a word. All these restaurants share one parent: a table there
sends one customer to the restaurant of single words, whose own parent is uniform over
the vocabulary. How customers sit is sampled by Gibbs steps, and a word's probability
is averaged over the samples.

Counts and seatings of all pairs and words live in shards; blocks of documents ask for
those that they hold (see ``exchange``). So the model grows with the corpus and no
task or broadcast holds it whole. While a pair's tables are sampled, the probability
that its parent gives is estimated from the counts of its two words in all training
texts. Random draws depend on the pair alone. So the model is the same however the
documents are dealt into blocks, and texts that are only scored change nothing in it.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trialhouse.llm.exchange import Block, Blocks, Columns, answer, asked_keys, joined, read_answers, same_key_runs, sliced_texts
from trialhouse.llm.texts import mix, word_hashes

DISCOUNT, STRENGTH = 0.75, 1.0
WORD_DISCOUNT, WORD_STRENGTH = 0.5, 10.0
SAMPLES, BURN_IN, GAP = 2, 12, 4
START, END = np.uint64(1), np.uint64(2)
#: Bits of a pair's hash; two of 100 million pairs share one with a chance of 1 in 100,000.
PAIR_BITS = 44


@cache
def leaving_empties(discount: float, size: int = 256) -> np.ndarray:
    """[customers, tables]: chance that a random customer sits alone, from generalised Stirling numbers."""
    logs = np.full((size + 1, size + 1), -np.inf)
    logs[0, 0] = 0
    tables = np.arange(1, size + 1)
    out = np.zeros((size + 1, size + 1))
    with np.errstate(divide="ignore", invalid="ignore"):
        for c in range(1, size + 1):
            logs[c, 1:] = np.logaddexp(logs[c - 1, :-1], np.log(np.maximum(c - 1 - discount * tables, 0)) + logs[c - 1, 1:])
            out[c, 1:] = np.nan_to_num(np.exp(logs[c - 1, :-1] - logs[c, 1:]))
    return out


def alone_chance(customers: np.ndarray, tables: np.ndarray, discount: float) -> np.ndarray:
    """Chance that a random customer sits alone.

    It hardly depends on more than the share of tables among many customers, so beyond
    the exact figures the largest ones are read off at the same share (error below 0.003).
    """
    exact = leaving_empties(discount)
    top = len(exact) - 1
    place = 1 + (tables - 1) * np.minimum(1, (top - 1) / np.maximum(customers - 1, 1))
    low = place.astype(np.int64)
    row = np.minimum(customers, top)
    return exact[row, low] + (place - low) * (exact[row, np.minimum(low + 1, top)] - exact[row, low])


def expected_tables(customers: np.ndarray, strength: np.ndarray | float, discount: float) -> np.ndarray:
    """Tables that so many customers open on average, if opening one weighs ``strength`` at first."""
    return strength / discount * ((1 + customers / strength) ** discount - 1)


def draws(keys: np.ndarray, turn: int) -> np.ndarray:
    """Numbers from 0 to 1 that depend on each key and the turn alone."""
    return (mix(keys + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)) * 2.0**-53


def sample_tables(customers: np.ndarray, fresh: np.ndarray, discount: float, keys: np.ndarray) -> np.ndarray:
    """Numbers of tables for one dish each, one row per sample.

    ``fresh`` is the weight of opening a table. In each step one customer per dish
    gets up, which may clear a table, and sits down again. Equal ``keys`` draw alike.
    """
    tables = np.clip(np.rint(expected_tables(customers, fresh, discount)), 1, customers).astype(np.int64)
    out = []
    for step in range(1, BURN_IN + GAP * (SAMPLES - 1) + 1):
        tables = tables - ((draws(keys, 2 * step) < alone_chance(customers, tables, discount)) & (customers > 1))
        opened = fresh / (fresh + np.maximum(customers - 1 - discount * tables, 0))
        tables = np.where(customers > 1, tables + (draws(keys, 2 * step + 1) < opened), 1)
        tables = np.maximum(tables, 1)
        if step >= BURN_IN and (step - BURN_IN) % GAP == 0:
            out.append(tables)
    return np.array(out)


class Tokens:
    """The block's words, A-Z lower-cased, each text with one end; every token with the one before it."""

    def __init__(self, block: Block):
        parts = [word_hashes(texts, lower=True) for _, texts in sliced_texts(block)]
        sizes = np.concatenate([np.diff(begins) for _, begins in parts]) + 1
        ends = np.cumsum(sizes) - 1
        token = np.full(int(sizes.sum()), END, np.uint64)
        inside = np.ones(len(token), bool)
        inside[ends] = False
        token[inside] = np.concatenate([h for h, _ in parts])
        before = np.concatenate([[START], token[:-1]])
        before[ends[:-1] + 1] = START
        self.sizes, self.begins = sizes, ends + 1 - sizes
        self.held_out = np.array([i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in block.ids])
        self.train = np.repeat(~self.held_out, sizes)
        self.words, places = np.unique(np.concatenate([[START, END], token, before]), return_inverse=True)
        self.token, self.before = places[2 : 2 + len(token)], places[2 + len(token) :]
        pair = mix(self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.token]) >> np.uint64(64 - PAIR_BITS)
        self.pairs, first, self.pair = np.unique(pair, return_index=True, return_inverse=True)
        self.pair_before, self.pair_token = self.before[first], self.token[first]
        self.pair_count = np.bincount(self.pair, self.train, len(self.pairs)).astype(np.int64)
        self.count = np.bincount(self.token, self.train, len(self.words)).astype(np.int64)

    def pair_tables(self, messages: list[Columns]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Customers and tables of each pair in the corpus, and whether this block accounts for it."""
        count, own = self.pair_count.copy(), self.pair_count > 0
        tables = np.repeat(np.minimum(count, 1)[None], SAMPLES, 0)
        at, told = asked_keys(self.pairs, messages), joined(messages)
        count[at], own[at] = told["count"], told["own"]
        for m in range(SAMPLES):
            tables[m, at] = told[f"tables{m}"]
        return count, tables, own


def ask_counts(block: Block, _: list[Columns]) -> Columns:
    tokens = Tokens(block)
    return {"key": tokens.words, "count": tokens.count.astype(np.uint32)}


def count_words(entries: Columns) -> Columns:
    """Counts of the words in the order asked; one more entry at the end has the shard's totals."""
    total, back, blocks = per_key(entries)
    count = total["count"]
    return {
        "block": np.concatenate([entries["block"], blocks]),
        "count": np.concatenate([count[back], np.full(len(blocks), count.sum())]),
        "kinds": np.concatenate([np.zeros(len(back), np.int64), np.full(len(blocks), (count > 0).sum())]),
    }


def per_key(entries: Columns) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Sums of the entries of each key, which key each entry has, and the blocks that asked."""
    order, runs = same_key_runs(entries["key"])
    total = {name: np.add.reduceat(a[order].astype(np.int64), runs) if len(runs) else np.zeros(0, np.int64) for name, a in entries.items() if name not in ("key", "block", "asked")}
    back = np.empty(len(order), np.int64)
    back[order] = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(order))))
    return total | {"key": entries["key"][order[runs]]}, back, np.unique(entries["block"])


def word_facts(tokens: Tokens, messages: list[Columns]) -> tuple[Columns, dict[str, int]]:
    """What the shards told about each word of the block, and their totals."""
    names = [name for name in messages[0] if name != "shard"]
    order = np.argsort(tokens.words % np.uint64(len(messages)), kind="stable")
    known = {}
    for name in names:
        known[name] = np.zeros(len(tokens.words), np.int64)
        known[name][order] = np.concatenate([m[name][:-1] for m in messages])
    return known, {name: sum(int(m[name][-1]) for m in messages) for name in names}


def customers_after(tokens: Tokens, count: np.ndarray) -> np.ndarray:
    """How many tokens follow each word; as many texts start as end."""
    after = count.copy()
    after[np.searchsorted(tokens.words, START)] = count[np.searchsorted(tokens.words, END)]
    return after


def ask_pairs(block: Block, told: list[Columns]) -> Columns:
    tokens = Tokens(block)
    known, total = word_facts(tokens, told)
    opened = expected_tables(customers_after(tokens, known["count"]), STRENGTH, DISCOUNT)
    share = (known["count"] + 0.5) / (total["count"] + 0.5 * (total["kinds"] + 1))
    fresh = (STRENGTH + DISCOUNT * opened[tokens.pair_before]) * share[tokens.pair_token]
    return {"key": tokens.pairs, "count": tokens.pair_count.astype(np.uint32), "fresh": np.clip(np.rint(4 * np.log2(fresh)), -127, 127).astype(np.int8)}


def seat_pairs(entries: Columns) -> Columns:
    """Tables of the pairs. A pair's only occurrence has one table, which its block knows without an answer."""
    order, runs = same_key_runs(entries["key"])
    if not len(runs):
        return {"asked": entries["asked"], "block": entries["block"], "count": np.zeros(0, np.uint32), "own": np.zeros(0, bool)} | {f"tables{m}": np.zeros(0, np.uint32) for m in range(SAMPLES)}
    sizes = np.diff(np.append(runs, len(order)))
    own_count = entries["count"][order].astype(np.int64)
    total = np.add.reduceat(own_count, runs)
    keys = entries["key"][order[runs]]
    fresh = 2.0 ** (entries["fresh"][order[runs]] / 4)
    tables = np.repeat(np.minimum(total, 1)[None], SAMPLES, 0)
    many = total > 1
    tables[:, many] = sample_tables(total[many], fresh[many], DISCOUNT, keys[many])
    first = np.zeros(len(order), bool)
    first[runs] = True
    told = np.repeat(total, sizes)
    sent = (told > 1) | (told > own_count)
    own = np.where(told > 1, first, False)
    kept = order[sent]
    spread = lambda a: np.repeat(a, sizes)[sent].astype(np.uint32)
    return {"asked": entries["asked"][kept], "block": entries["block"][kept], "count": spread(total), "own": own[sent]} | {f"tables{m}": spread(tables[m]) for m in range(SAMPLES)}


def ask_words(block: Block, told: list[Columns]) -> Columns:
    tokens = Tokens(block)
    _, tables, own = tokens.pair_tables(told)
    out = {"key": tokens.words, "count": tokens.count.astype(np.uint32)}
    for m in range(SAMPLES):
        out[f"sent{m}"] = np.bincount(tokens.pair_token, tables[m] * own, len(tokens.words)).astype(np.uint32)
        out[f"tables{m}"] = np.bincount(tokens.pair_before, tables[m] * own, len(tokens.words)).astype(np.uint32)
    return out


def seat_words(entries: Columns) -> Columns:
    """Counts and tables of the words in the order asked; one more entry at the end has the shard's totals."""
    total, back, blocks = per_key(entries)
    kinds = int((total["count"] > 0).sum())
    out = {"block": np.concatenate([entries["block"], blocks])}
    add = lambda values, one: np.concatenate([values[back], np.full(len(blocks), one)])
    out["count"] = add(total["count"], total["count"].sum())
    for m in range(SAMPLES):
        sent = total[f"sent{m}"]
        seated = np.zeros(len(sent), np.int64)
        used = sent > 0
        if used.any():
            seated[used] = sample_tables(sent[used], np.full(int(used.sum()), WORD_DISCOUNT), WORD_DISCOUNT, total["key"][used] + np.uint64(m))[-1]
        out[f"sent{m}"] = add(sent, sent.sum())
        out[f"seated{m}"] = add(seated, seated.sum())
        out[f"tables{m}"] = add(total[f"tables{m}"], kinds)
    return out


def score_documents(docs: DataFrame) -> DataFrame:
    """log10 probabilities of all texts of ``docs`` (doc_id, text) under the model.

    The model learns from the documents that are not ``held_out``: those where the CRC-32
    of doc_id as text leaves 1 when divided by 5 are. Tokens are the words, A-Z
    lower-cased, and one end per text, so an empty or null text has one token.
    ``base_score`` is that of single words with half a count added, ``score`` that of
    this model. ``n_known`` counts tokens seen in training, of which there are
    ``train_tokens``. ``perplexity`` is that of the text's tokens. Repeated rows are
    scored each; those without doc_id are learned from.
    """
    blocks = Blocks(docs)
    counts = answer(blocks.ask(ask_counts), count_words)
    pairs = answer(blocks.ask(ask_pairs, counts), seat_pairs)
    words = answer(blocks.ask(ask_words, pairs), seat_words)

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        block = Block.of(table)
        tokens = Tokens(block)
        messages = read_answers(told)
        pair_count, pair_tables, _ = tokens.pair_tables([m for m in messages if "own" in m])
        known, total = word_facts(tokens, [m for m in messages if "own" not in m])
        n, kinds = total["count"], total["tables0"]
        served = customers_after(tokens, known["count"])
        chance = np.zeros(len(tokens.pairs))
        for m in range(SAMPLES):
            sent, seated = total[f"sent{m}"], total[f"seated{m}"]
            single = (known[f"sent{m}"] - WORD_DISCOUNT * known[f"seated{m}"] + (WORD_STRENGTH + WORD_DISCOUNT * seated) / (kinds + 1)) / (WORD_STRENGTH + sent)
            here = served[tokens.pair_before]
            passed_on = STRENGTH + DISCOUNT * known[f"tables{m}"][tokens.pair_before]
            chance += (pair_count - DISCOUNT * pair_tables[m] + passed_on * single[tokens.pair_token]) / (STRENGTH + here) / SAMPLES
        base = np.log10((known["count"] + 0.5) / (n + 0.5 * (kinds + 1)))
        per_text = lambda values: np.add.reduceat(values, tokens.begins)
        scores = per_text(np.log10(chance)[tokens.pair])
        return pa.table({
            "doc_id": pa.array(block.ids, pa.int64()), "held_out": tokens.held_out, "n_tokens": tokens.sizes, "n_known": per_text((known["count"] > 0)[tokens.token].astype(np.int64)),
            "train_tokens": np.full(len(block.ids), n), "base_score": per_text(base[tokens.token]), "score": scores, "perplexity": 10 ** np.minimum(-scores / tokens.sizes, 300),
        })

    return blocks.with_answers(score, pairs.unionByName(words), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
