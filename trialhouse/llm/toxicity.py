"""Severity of toxic language by cumulative-link ordinal regression.

Texts are seen as the sets of their words and of the longer words' beginnings, since
insults are inflected. One weight per feature is shared by all thresholds between grades 0, 1, ... K:
P(grade > k) = sigmoid(words . weights - threshold k). The expected severity is
the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.texts import PLAIN, keyed_texts, slices, word_hashes


#: Bytes of a word's beginning that are features of their own.
BEGINNINGS = (5, 6, 7, 8, 9)
#: Features of a model at most, the most telling ones.
FEATURES = 20_000


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each feature occurrence."""
    words, begins, *parts = word_hashes([t.translate(PLAIN) for t in texts], False, BEGINNINGS)
    rows = np.repeat(np.arange(len(texts)), np.diff(begins))
    kept = [p > 0 for p in parts]
    return np.concatenate([rows, *(rows[k] for k in kept)]), np.concatenate([words, *(p[k] for p, k in zip(parts, kept, strict=True))])


def present_features(known: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and place in ``known`` (ascending hashes) of each feature that a text holds, once each."""
    rows, hashes = text_features(texts)
    if not len(known) or not len(hashes):
        return rows[:0], rows[:0]
    marked = np.zeros(1 << 16, bool)
    marked[known >> np.uint64(48)] = True
    maybe = np.flatnonzero(marked[hashes >> np.uint64(48)])
    at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
    found = known[at] == hashes[maybe]
    seen = np.unique(rows[maybe[found]] * len(known) + at[found])
    return seen // len(known), seen % len(known)


@dataclass
class SeverityModel:
    """Hashes of the features that count, ascending, their weights, and rising thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: list[bytes]) -> np.ndarray:
        """P(grade > k) of each text, one column per threshold."""
        rows, places = present_features(self.features, texts)
        return sigmoid(np.bincount(rows, self.weights[places], len(texts))[:, None] - self.thresholds)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_columns: int, penalty: float = 0.05, turns: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the grades likely, given the columns present in each row."""
    top = max(1, int(grades.max(initial=0)))
    weights, gaps = np.zeros(n_columns), np.concatenate([[2.0], np.zeros(top - 1)])
    squares_w, squares_g = np.full(n_columns, 1e-8), np.full(top, 1e-8)
    hot = np.arange(len(grades))
    for _ in range(turns):
        thresholds = np.concatenate([gaps[:1], gaps[0] + np.cumsum(np.exp(gaps[1:]))])
        score = np.bincount(rows, weights[columns], len(grades))
        above = np.hstack([np.ones((len(grades), 1)), sigmoid(score[:, None] - thresholds), np.zeros((len(grades), 1))])
        slope = above * (1 - above)
        chance = np.maximum(above[hot, grades] - above[hot, grades + 1], 1e-12)
        by_score = (slope[hot, grades] - slope[hot, grades + 1]) / chance
        by_threshold = np.array([(-(slope[:, k] / chance)[grades == k]).sum() + ((slope[:, k] / chance)[grades == k - 1]).sum() for k in range(1, top + 1)])
        step_w = np.bincount(columns, by_score[rows], n_columns) - penalty * weights
        step_g = np.concatenate([[by_threshold.sum()], np.exp(gaps[1:]) * np.cumsum(by_threshold[:0:-1])[::-1]])
        squares_w += step_w**2
        squares_g += step_g**2
        weights += 0.3 * step_w / np.sqrt(squares_w)
        gaps += 0.3 * step_g / np.sqrt(squares_g)
    return weights, np.concatenate([gaps[:1], gaps[0] + np.cumsum(np.exp(gaps[1:]))])


def learn_severity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> SeverityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    It is fitted to about ``sample`` labelled documents, chosen by a hash of doc_id.
    Words count if they are clearly more or less frequent in toxic texts. Labels say
    only whether a text is toxic, so its grade is 0 if not, and else 1 or 2 by
    whether it holds fewer or more telling words per word than the median toxic text.
    A document with several labels takes the highest; nulls are not used. Without
    toxic labels nothing counts as toxic.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("long")).alias("toxic"))
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = keyed_texts(docs).join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rate = chosen.agg(F.avg("toxic")).first()[0]
    if not rate:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([40.0, 41.0]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, hashes = text_features(part["text"].to_pylist())
            order = np.lexsort([rows, hashes])
            rows, hashes = rows[order], hashes[order]
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])[: len(rows)]
            names, places = np.unique(hashes[new], return_inverse=True)
            toxic = np.bincount(places, part["toxic"].to_numpy()[rows[new]], len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(np.bincount(places, minlength=len(names))), pa.array(toxic.astype(np.int64))], ["feature", "n", "toxic"])

    counts = texts.mapInArrow(count, "feature long, n long, toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    telling = counts.where("n >= 5").withColumn("telling", F.expr(f"(toxic - n * {rate}) / sqrt(n * {rate * (1 - rate)} + 1)")).where("abs(telling) > 5")
    found = telling.orderBy(F.desc(F.abs("telling")), "feature").limit(FEATURES).select("feature", "telling").collect()
    features = np.array([r["feature"] for r in found], np.int64).view(np.uint64)
    order = np.argsort(features)
    features, bad = features[order], np.array([r["telling"] > 0 for r in found], bool)[order]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, places = present_features(features, part["text"].to_pylist())
            held = np.split(places, np.searchsorted(rows, np.arange(1, part.num_rows)))
            yield pa.RecordBatch.from_arrays([part["toxic"], pa.array([len(t.split()) for t in part["text"].to_pylist()], pa.int64()), pa.array([h.tolist() for h in held], pa.list_(pa.int64()))], ["toxic", "n", "places"])

    sampled = texts.mapInArrow(look_up, "toxic long, n long, places array<long>").collect()
    toxic = np.array([r["toxic"] for r in sampled], int)
    rows = np.repeat(np.arange(len(sampled)), [len(r["places"]) for r in sampled])
    columns = np.array([p for r in sampled for p in r["places"]], int)
    if not toxic.any() or not len(columns):
        return SeverityModel(features[:0], np.zeros(0), np.array([40.0, 41.0]))
    density = np.bincount(rows, bad[columns], len(sampled)) / np.maximum([r["n"] for r in sampled], 1)
    grades = toxic * (1 + (density > np.median(density[toxic > 0])))
    weights, thresholds = fit_ordinal(rows, columns, grades, len(features))
    return SeverityModel(features, weights, thresholds)


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every text of ``docs`` (doc_id, text), from 0 to the top grade.

    ``grade`` is the number of thresholds passed with even odds or better and
    ``toxic`` is grade > 0. A null or empty text is graded as one without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            above = shared.value.above(part["text"].to_pylist())
            grades = (above >= 0.5).sum(1)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(above.sum(1)), pa.array(grades.astype(np.int32)), pa.array(grades > 0)], ["doc_id", "severity", "grade", "toxic"])

    return keyed_texts(docs).mapInArrow(grade, "doc_id long, severity double, grade int, toxic boolean")
