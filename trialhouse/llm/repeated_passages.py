"""Removing passages that an earlier document already holds.

A passage of ``window`` words counts as repeated if it also starts in a document with a
smaller doc_id. Finding and removing them takes three steps:

1. Each window is named after the rarest-looking of its short phrases, the one with the
   smallest hash. Equal windows have equal names, and one name serves about twenty
   windows. Names found in one document only are dropped.
2. The windows left are confirmed: those that several documents hold get the first of them.
3. In each block of documents, the repeated passages are compiled into an Aho-Corasick
   automaton, a phrase from every stretch of them. All texts of the block run through it;
   each phrase found is extended word by word to the whole common passage.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.exchange import Block, Blocks, Columns, answer, joined, read_answers, same_key_runs, sliced_texts
from trialhouse.llm.texts import window_hashes, word_hashes

PHRASE_WORDS = 8


def block_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the block and where each text begins among them."""
    parts = [word_hashes(texts, lower=False) for _, texts in sliced_texts(block)]
    sizes = np.concatenate([[0], *(np.diff(begins) for _, begins in parts)]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in parts)]), np.cumsum(sizes)


def named_windows(words: np.ndarray, begins: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, document and name of all windows that lie within a document."""
    phrase = max(1, window // 3)
    names = window_hashes(words, phrase)
    reach = 1
    while reach < window - phrase + 1:
        step = min(reach, window - phrase + 1 - reach)
        names = np.minimum(names[:-step], names[step:]) if len(names) > step else names[:0]
        reach += step
    doc = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    start = np.arange(max(0, len(words) - window + 1))
    start = start[doc[start] == doc[start + window - 1]] if len(start) else start
    return start, doc[start] if len(start) else start, names[start]


def _several(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First entry of each distinct key, and whether the key is in several documents; docs must ascend."""
    order, runs = same_key_runs(keys)
    last = np.append(runs[1:], len(keys)) - 1
    return order[runs], docs[order[runs]] != docs[order[last]] if len(runs) else np.zeros(0, bool)


def _numbered(block: Block) -> np.ndarray:
    """Ids of the documents; one without id comes after all others."""
    return np.array([np.iinfo(np.int64).max if i is None else i for i in block.ids], np.int64)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each of ``docs`` (doc_id, text) without the words of passages that an earlier one holds.

    Returns per row doc_id, ``n_words``, ``n_removed``, ``kept`` (the other words, joined by
    single spaces) and ``removed`` (first word and end of each stretch removed, counted
    in words). Words are compared as written. Windows are judged on the given texts, not
    on what is left of them. Null and empty texts and texts of fewer words than a window
    lose nothing; rows with one doc_id count as one document and keep what they share.
    """
    blocks = Blocks(docs)

    def ask_names(block: Block, _: list[Columns]) -> Columns:
        _, doc, names = named_windows(*block_words(block), window)
        first, several = _several(names, _numbered(block)[doc])
        return {"key": names[first], "several": several}

    def shared_names(entries: Columns) -> Columns:
        order, runs = same_key_runs(entries["key"])
        sizes = np.diff(np.append(runs, len(order)))
        shared = (sizes > 1) | entries["several"][order[runs]]
        kept = order[np.repeat(shared, sizes)]
        return {"key": entries["key"][kept], "block": entries["block"][kept]}

    def ask_windows(block: Block, told: list[Columns]) -> Columns:
        words, begins = block_words(block)
        start, doc, names = named_windows(words, begins, window)
        maybe = np.isin(names, joined(told)["key"]) if told else np.zeros(len(names), bool)
        start, doc, keys = start[maybe], doc[maybe], window_hashes(words, window)[start[maybe]]
        first, several = _several(keys, _numbered(block)[doc])
        return {"key": keys[first], "several": several, "place": start[first].astype(np.uint32), "doc": _numbered(block)[doc[first]]}

    def first_holders(entries: Columns) -> Columns:
        order, runs = same_key_runs(entries["key"])
        sizes = np.diff(np.append(runs, len(order)))
        holder = np.minimum.reduceat(entries["doc"][order], runs) if len(runs) else np.zeros(0, np.int64)
        shared = np.repeat((sizes > 1) | entries["several"][order[runs]], sizes)
        return {"place": entries["place"][order[shared]], "holder": np.repeat(holder, sizes)[shared], "block": entries["block"][order[shared]]}

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        block = Block.of(table)
        found = joined(read_answers(told))
        passages = Passages(block, found["place"], found["holder"], window) if found and len(found["place"]) else None
        rows = []
        for i, (doc, text) in enumerate(zip(block.ids, block.texts, strict=True)):
            words = text.split()
            hit = passages.repeated(i, words) if passages and len(words) >= window else None
            turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2).tolist() if hit is not None else []
            kept = words
            if turns:
                kept = [w for (_, a), (b, _) in zip([(0, 0), *turns], [*turns, (len(words), 0)], strict=True) for w in words[a:b]]
            rows.append({"doc_id": doc, "n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept), "removed": [{"start": a, "end": b} for a, b in turns]})
        return pa.Table.from_pylist(rows, schema)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()), ("removed", span)])
    names = answer(blocks.ask(ask_names), shared_names)
    holders = answer(blocks.ask(ask_windows, names), first_holders)
    out = blocks.with_answers(remove, holders, "doc_id long, n_words long, n_removed long, kept binary, removed array<struct<start:long,end:long>>")
    return out.withColumn("kept", F.col("kept").cast("string"))


class Passages:
    """Repeated passages of a block, with the first document that holds each window of them."""

    def __init__(self, block: Block, places: np.ndarray, holders: np.ndarray, window: int):
        self.words, self.begins = block_words(block)
        self.numbers, self.window = _numbered(block), window
        order = np.argsort(places)
        self.holder = np.full(len(self.words), np.iinfo(np.int64).max)
        self.holder[places] = holders
        places = places[order].astype(np.int64)
        breaks = np.flatnonzero(np.diff(places) != 1) + 1
        phrases: dict[str, list[tuple[int, int, int]]] = defaultdict(list)
        size = min(PHRASE_WORDS, window)
        texts: dict[int, list[bytes]] = {}
        for run in np.split(places, breaks):
            begin, end = int(run[0]), int(run[-1]) + window
            doc = int(np.searchsorted(self.begins, begin, "right")) - 1
            if doc not in texts:
                texts = {doc: block.texts[doc].split()}
            for at in range(begin, end - size + 1, window - size + 1):
                inner = at - int(self.begins[doc])
                phrases[f" {b' '.join(texts[doc][inner : inner + size]).decode('latin-1')} "].append((at, begin, end))
        self.automaton = ahocorasick.Automaton()
        for phrase, found in phrases.items():
            self.automaton.add_word(phrase, found)
        self.automaton.make_automaton()
        self.size = size

    def repeated(self, doc: int, words: list[bytes]) -> np.ndarray | None:
        """Which words of the document lie in a window that a document with a smaller id holds."""
        line = f" {b' '.join(words).decode('latin-1')} "
        matches = list(self.automaton.iter(line))
        if not matches:
            return None
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        lasts = np.searchsorted(spaces, [end for end, _ in matches]).tolist()
        own = self.words[self.begins[doc] : self.begins[doc + 1]]
        edges, done = np.zeros(len(words) + 1, np.int64), {}
        for last, (_, found) in zip(lasts, matches, strict=True):
            here = last - self.size
            for at, begin, end in found:
                shift = at - here
                if done.get((begin, shift), -1) >= here:
                    continue
                low, high = max(0, begin - shift), min(len(own), end - shift)
                same = own[low:high] == self.words[low + shift : high + shift]
                wrong = np.flatnonzero(~same)
                k = np.searchsorted(wrong, here - low)
                first = low + int(wrong[k - 1]) + 1 if k else low
                stop = low + int(wrong[k]) if k < len(wrong) else high
                done[begin, shift] = stop
                if stop - first >= self.window:
                    early = first + np.flatnonzero(self.holder[first + shift : stop + shift - self.window + 1] < self.numbers[doc])
                    np.add.at(edges, early, 1)
                    np.add.at(edges, early + self.window, -1)
        return np.cumsum(edges[:-1]) > 0


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """Per document how many words repeat earlier documents, and a digest of the others."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")
