"""Spelling variants: words that differ by one letter from a far more frequent one.

The words' prefixes are the nodes of one trie, their suffixes those of another, and both
are numbered. A word without its i-th letter is then a pair of numbers, the node before that
letter and the node after it. Two words of equal length with such a pair in common differ in that
letter at most; a word that has the pair at a place between two letters lacks the letter.
So equal pairs find exactly the neighbours, and at most one word for each letter of the alphabet
shares a pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.sorted_sequences import Range, map_ranges, sort_into_ranges
from trialhouse.llm.texts import keyed_texts, slices
from trialhouse.sources.storage import new_work_dir

#: Letters of words: Latin ones with the accents of western Europe.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: How many times as frequent a word must be to count as the right form of another.
TIMES = 5
COUNTED_AT_ONCE = 1 << 19
PLACES = 1 << 32


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) of all words of ``docs`` (text) that are long and frequent enough, A-Z lower-cased."""
    word = regex.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        packed = lambda: pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
        for part in slices(batches):
            for text in part["text"].to_pylist():
                found.update(word.findall(text.lower().decode()))
            if len(found) >= COUNTED_AT_ONCE:
                yield packed()
                found.clear()
        yield packed()

    texts = keyed_texts(docs.selectExpr("0L doc_id", "text")).select("text")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def number_nodes(words: DataFrame, letters: str, folder: str) -> DataFrame:
    """For each word (word_id, ``letters``): its place in alphabetical order, and the numbers of its nodes from the root on."""

    def number(rows: Range) -> pa.RecordBatch:
        length = rows.columns["length"]
        begins = np.concatenate([[0], np.cumsum(length + 1)])
        numbers, used = np.zeros(begins[-1], np.int64), rows.part * PLACES
        for depth, at, runs, names in rows.nodes():
            node = used + np.arange(len(runs))
            for edge in {0, len(runs) - 1}:
                if names[edge] is not None:
                    node[edge] = -1 - names[edge]
            numbers[begins[at] + depth] = np.repeat(node, np.diff(np.append(runs, len(at))))
            used += len(runs)
        nodes = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(numbers))
        return pa.RecordBatch.from_pydict({"word_id": rows.columns["id"], "place": rows.part * PLACES + np.arange(len(length)), "nodes": nodes})

    items = words.select("word_id", F.col(letters).alias("items"), F.col(letters).alias("weights"))
    return map_ranges(sort_into_ranges(items, "word_id", folder), number, "word_id long, place long, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """For each word with neighbours (place, n, letters, before, after): how many, and the most frequent one.

    ``before`` are the nodes of its prefixes, ``after`` those of its suffixes, both from the empty one on. A
    letter that repeats the one before it can be left out with the same result, so only the first of them
    counts as left out; as a replaced letter each counts.
    """
    size = "size(letters)"
    skipped = f"transform(sequence(0, {size} - 1), i -> struct(before[i] prefix, after[{size} - i - 1] suffix, true skips, i = 0 or letters[i] <> letters[greatest(i - 1, 0)] first))"
    whole = f"transform(sequence(0, {size}), i -> struct(before[i] prefix, after[{size} - i] suffix, false skips, false first))"
    pairs = words.where(f"{size} > 0").selectExpr("place", "n", f"inline(concat({skipped}, {whole}))")
    alike = pairs.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("place", "n", "skips", "first")).alias("words")).where("size(words) > 1")
    related = "other.place <> word.place and (word.skips and other.skips or word.first and not other.skips or other.first and not word.skips)"
    beside = f"transform(words, word -> struct(word.place, transform(filter(words, other -> {related}), other -> struct(-other.n, other.place)) others))"
    near = alike.selectExpr(f"inline({beside})").where("size(others) > 0").selectExpr("place", "size(others) n_near", "array_min(others) best")
    return near.groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")).selectExpr("place", "n_near", "-best.col1 form_n", "best.place form_place")


def last_forms(links: DataFrame, folder: str) -> DataFrame:
    """(place, root): where each word ends up by following ``links`` (place, form_place) to the last.

    Each turn doubles how far all words have come. Counts grow at each step, so no chain is long or closed.
    """
    spark, turn = links.sparkSession, 0
    links.selectExpr("place", "form_place root").write.parquet(f"{folder}/0")
    while True:
        now = spark.read.parquet(f"{folder}/{turn}")
        onward = now.selectExpr("place root", "root onward")
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        turn += 1
        now.join(onward, "root", "left").selectExpr("place", "coalesce(onward, root) root").write.parquet(f"{folder}/{turn}")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """The words of ``docs`` (text), each with the word it is probably a variant of.

    Words are unbroken runs of Latin letters, with A-Z lower-cased, of at least ``least_letters`` letters and
    ``least_count`` occurrences. Two are near if one inserted, left-out or replaced letter turns one into the
    other. A word's ``form`` is its most frequent near word (the first in code-point order, if several are), if that
    occurs at least ``times`` as often; else null. Returns word, form, ``root`` (the last form that
    forms lead to, or the word itself), ``n``, ``n_near`` (number of near words) and ``form_n`` (occurrences of
    the form).

    Null and empty texts hold no words, repeated rows count each, other columns are ignored. A single
    word's letters must fit in a task.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "spelling")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    letters = F.expr("transform(split(word, ''), c -> bigint(ascii(c)))")
    words = keep(count_words(docs, least_letters, least_count).select(F.monotonically_increasing_id().alias("word_id"), "word", "n", letters.alias("letters")), "words")
    before = number_nodes(words, "letters", f"{folder}/prefixes").withColumnRenamed("nodes", "before")
    after = number_nodes(words.withColumn("letters", F.reverse("letters")), "letters", f"{folder}/suffixes").selectExpr("word_id", "nodes after")
    words = keep(words.join(before, "word_id").join(after, "word_id"), "numbered")
    near = keep(near_words(words), "near")
    names = words.select("place", "word", "n")
    near = near.join(names.selectExpr("place", "n"), "place").withColumn("close", F.col("form_n") >= times * F.col("n")).drop("n")
    roots = last_forms(near.where("close").select("place", "form_place"), f"{folder}/roots")
    forms, ends = names.selectExpr("place form_place", "word form"), names.selectExpr("place root", "word root_word")
    found = near.where("close").join(forms, "form_place").join(roots, "place").join(ends, "root").selectExpr("place", "form", "root_word", "form_n")
    out = names.join(near.select("place", "n_near"), "place", "left").join(found, "place", "left")
    return out.selectExpr("word", "form", "coalesce(root_word, word) root", "n", "coalesce(n_near, 0L) n_near", "form_n")
