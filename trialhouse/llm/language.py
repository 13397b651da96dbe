"""Language identification by the nearest of several centroids per language.

A text is a vector of letter trigrams, weighted by TF-IDF and scaled to length 1.
Each language is learned as a few centroids, found by spherical k-means, since
one language holds several kinds of text. A text gets the language of the centroid
with the largest cosine and is rejected if it is farther from that centroid than
texts of the language are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.texts import filter_rows, keyed_texts, slices

GRAMS = 1 << 13
_CODE = np.zeros(256, np.uint32)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = np.arange(27, 155)
_ROWS = 64


def gram_counts(texts: list[bytes]) -> np.ndarray:
    """How often each trigram bucket occurs in each text; grams lie within words and touch their edges."""
    data = np.frombuffer(b"  ".join([b"", *texts, b""]), np.uint8)
    code = _CODE[data]
    gram = (code[:-2] * np.uint32(156) + code[1:-1]) * np.uint32(156) + code[2:]
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(19)
    row = np.repeat(np.arange(len(texts) + 1), [2, *(len(t) + 2 for t in texts)])[1:-1]
    inside = code[1:-1] > 0
    keys = (row[inside] - 1) * GRAMS + bucket[inside]
    return np.bincount(keys, minlength=len(texts) * GRAMS).reshape(len(texts), GRAMS)


@dataclass
class LanguageModel:
    """Centroids, one row each, with their languages and the least cosine that is accepted."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accepted: np.ndarray

    def predict(self, texts: list[bytes]) -> Iterator[tuple[str, float, bool]]:
        """Language, cosine and whether it is rejected, for each text."""
        for begin in range(0, len(texts), _ROWS):
            counts = gram_counts(texts[begin : begin + _ROWS])
            cosines = np.clip(unit(np.log1p(counts, dtype=np.float32) * self.idf) @ self.centroids.T, 0, 1)
            best = cosines.argmax(1) if self.languages else np.zeros(len(counts), int)
            for text, row, k in zip(texts[begin : begin + _ROWS], cosines, best, strict=True):
                if not self.languages or not has_letter(text):
                    yield "und", 0.0, True
                else:
                    yield self.languages[k], float(row[k]), bool(row[k] < self.accepted[k])


def has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace")))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, turns: int = 12) -> np.ndarray:
    """Spherical k-means from centres far from each other: up to ``k`` unit centroids."""
    centres = unit(vectors.mean(0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(turns):
        nearest = (vectors @ centres.T).argmax(1)
        centres = unit(np.vstack([vectors[nearest == c].mean(0) for c in np.unique(nearest)]))
    return centres


def learn_languages(labelled: DataFrame, centroids: int = 4, texts_per_language: int = 500, slack: float = 0.25) -> LanguageModel:
    """A model of the languages in ``labelled`` (doc_id, text, lang).

    Document frequencies count all labelled texts. Centroids are fitted to about
    ``texts_per_language`` texts of each language, chosen by a hash of doc_id. A text
    is accepted down to ``slack`` times the least cosine among those. Rows without
    text or language are not used; an empty table gives a model that knows none.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(GRAMS, np.float32), np.zeros((0, GRAMS), np.float32), [], np.zeros(0))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAMS, np.int64)
        for part in slices(batches):
            texts = part["text"].to_pylist()
            for begin in range(0, len(texts), _ROWS):
                total += (gram_counts(texts[begin : begin + _ROWS]) > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS)), pa.array(total)], ["gram", "n"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                yield pa.RecordBatch.from_pylist([{"lang": lang, "counts": gram_counts([text])[0].astype(np.float32).tobytes()}])

    df = np.zeros(GRAMS)
    for gram, n in keyed_texts(labelled).mapInArrow(frequencies, "gram long, n long").groupBy("gram").sum("n").collect():
        df[gram] = n
    idf = (np.log((1 + sum(sizes.values())) / (1 + df)) + 1).astype(np.float32)

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    chosen = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = labelled.where(chosen).selectExpr("lang", "cast(text as binary) text").mapInArrow(vectors, "lang string, counts binary")

    def fit(table: pa.Table) -> pa.Table:
        own = unit(np.log1p(np.vstack([np.frombuffer(c, np.float32) for c in sorted(table["counts"].to_pylist())])) * idf)
        own = own[own.any(1)]
        centres = cluster(own, centroids) if len(own) else own
        least = slack * float((own @ centres.T).max(1).min()) if len(own) else 0.0
        return pa.table({"lang": [table["lang"][0].as_py()] * len(centres), "centre": [c.astype(np.float32).tobytes() for c in centres], "accepted": [least] * len(centres)}, kinds)

    kinds = pa.schema([("lang", pa.string()), ("centre", pa.binary()), ("accepted", pa.float64())])
    found = sample.groupBy("lang").applyInArrow(fit, "lang string, centre binary, accepted double").orderBy("lang", "centre").collect()
    centres = np.vstack([np.zeros((0, GRAMS), np.float32), *(np.frombuffer(r["centre"], np.float32) for r in found)])
    return LanguageModel(idf, centres, [r["lang"] for r in found], np.array([r["accepted"] for r in found]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language, cosine and rejection of every text of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            langs, scores, rejected = zip(*shared.value.predict(part["text"].to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    return keyed_texts(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is identified, that is, not rejected.

    A model that knows no language, as no text was labelled, can't judge: all rows stay.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_rows(docs, lambda: lambda texts: [not rejected for *_, rejected in shared.value.predict(texts)])


def fold(key: str = "doc_id") -> Column:
    """Which of five folds a document is in, by the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5


def languages_of_documents(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learned from four fifths of them; ``held_out`` marks the others."""
    model = learn_languages(docs.where(fold() != 0))
    return identify_languages(docs, model).select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score", "rejected")
