"""Finding passages of test questions and answers in documents.

All windows of consecutive item words go into one Aho-Corasick automaton, which
reads each document once. Texts are compared as words of letters, digits and
non-ASCII characters, with A-Z lower-cased; matches are mapped back to the
characters of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.texts import PLAIN, filter_rows, keyed_texts, slices


def plain_words(text: bytes) -> list[bytes]:
    """The words that are compared."""
    return text.translate(PLAIN).split()


def passage_automaton(items: list[tuple[int, bytes]], window: int) -> ahocorasick.Automaton | None:
    """An automaton of all item windows; each yields its number of words and the items that hold it.

    An item with fewer words than a window, but not none, is one window.
    """
    owners: dict[str, set[int]] = defaultdict(set)
    lengths = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            key = f" {b' '.join(part).decode('latin-1')} "
            owners[key].add(item)
            lengths[key] = len(part)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for key, own in owners.items():
        automaton.add_word(key, (lengths[key], tuple(own)))
    automaton.make_automaton()
    return automaton


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in the original text, in characters."""
    plain = np.frombuffer(b" " + text.translate(PLAIN) + b" ", np.uint8) == 32
    edges = np.flatnonzero(plain[1:] != plain[:-1])
    data = np.frombuffer(text, np.uint8)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return chars[edges[::2]], chars[edges[1::2]]


def benchmark_items(benchmark: DataFrame) -> list[tuple[int, bytes]]:
    """Ids and texts of the test set."""
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary")).distinct()
    return [(r[0], bytes(r[1])) for r in rows.toLocalIterator()]


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no window of a benchmark item."""
    items = docs.sparkSession.sparkContext.broadcast(benchmark_items(benchmark))

    def judge():
        automaton = passage_automaton(items.value, window)
        clean = lambda text: automaton is None or next(automaton.iter(f" {b' '.join(plain_words(text)).decode('latin-1')} "), None) is None
        return lambda texts: list(map(clean, texts))

    return filter_rows(docs, judge)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark passages in each of ``docs`` (doc_id, text).

    Returns per row its doc_id, ``n_words``, ``n_hit`` (words inside a passage),
    ``items`` (item_id of ``benchmark`` (item_id, text) with a window in the text,
    ascending) and ``spans`` (start, end of each stretch of hit words, in
    characters, end exclusive). A null or empty text has no words, and null or
    empty items match nothing. Items with equal texts are all reported. The test
    set is held in every task's memory, as one automaton needs.
    """
    items = docs.sparkSession.sparkContext.broadcast(benchmark_items(benchmark))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = passage_automaton(items.value, window)
        for part in slices(batches):
            found = []
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                words = plain_words(text)
                row = {"doc_id": doc, "n_words": len(words), "n_hit": 0, "items": [], "spans": []}
                line = f" {b' '.join(words).decode('latin-1')} "
                if automaton and (matches := list(automaton.iter(line))):
                    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                    last = np.searchsorted(spaces, [end for end, _ in matches])
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, last - [n for _, (n, _) in matches], 1)
                    np.add.at(edges, last, -1)
                    hit = np.cumsum(edges[:-1]) > 0
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
                    starts, ends = word_spans(text)
                    row["n_hit"] = int(hit.sum())
                    row["items"] = sorted({i for _, (_, own) in matches for i in own})
                    row["spans"] = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(turns[::2], turns[1::2], strict=True)]
                found.append(row)
            yield pa.RecordBatch.from_pylist(found, schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(span))])
    return keyed_texts(docs).mapInArrow(scan, "doc_id long, n_words long, n_hit long, items array<long>, spans array<struct<start:long,end:long>>")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, hit words and a digest of the benchmark items found."""
    return find_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
        "spans",
    )
