"""Near copies by an inverted index of MinHash signatures.

A signature has one coordinate for each of several random orders of all shingles: the first shingle of
the text's set in that order. Two sets agree in about as many coordinates as they are similar.

1. Texts with equal sets form a class. Each class is posted under its pairs of coordinate and value. Pairs
   that no other class has can't be matched, and a class with too few others is done.
2. Classes that agree in ``MATCHES`` coordinates have one in common among the first few of each, if all
   pairs are put in one order. So only these stay in the index, the rarest ones.
3. The classes under a pair are compared in blocks: their agreeing coordinates are counted, and where they
   reach the threshold the whole sets are compared. A block reports how its classes hang together, not
   every link, so a family of copies costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.set_blocks import components, deal_blocks, similar_sets
from trialhouse.llm.texts import keyed_texts, lists, mix, slices, window_hashes, word_hashes
from trialhouse.operators.components import connected_components
from trialhouse.sources.storage import new_work_dir

SHINGLE_WORDS = 3
#: Least similarity as a fraction of whole numbers, so that comparisons are exact.
SIMILAR, OF = 85, 100
#: Sets that are just similar enough miss the threshold with a chance of about 1 in 2 million.
COORDINATES, MATCHES = 32, 16
_ORDERS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Ascending hashes of each text's distinct shingles; of fewer words, the whole sequence is one."""
    words, begins = word_hashes(texts, lower=True)
    shingles = window_hashes(words, SHINGLE_WORDS)
    out = []
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        short = 0 < end - begin < SHINGLE_WORDS
        out.append(window_hashes(words[begin:end], end - begin) if short else np.unique(shingles[begin : max(begin, end - SHINGLE_WORDS + 1)]))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates for each set, none of which may be empty."""
    flat, begins = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * order, begins) for order in _ORDERS], axis=1)


def describe_sets(docs: DataFrame, shingles: bool) -> DataFrame:
    """``class`` (a hash of the whole set), ``n_shingles`` and the signature of each text, and on demand its ``shingles``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part["text"].to_pylist())
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            named, drawn = np.zeros(len(sets), np.uint64), np.zeros((len(sets), COORDINATES), np.uint64)
            if len(full):
                named[full] = mix(np.add.reduceat(mix(np.concatenate([sets[i] for i in full])), np.cumsum([0, *sizes[full[:-1]]])))
                drawn[full] = signatures([sets[i] for i in full])
            columns = {"doc_id": part["doc_id"], "class": named.view(np.int64), "n_shingles": sizes, "signature": lists(drawn.ravel().view(np.int64), np.full(len(sets), COORDINATES), pa.int64())}
            if shingles:
                columns["shingles"] = lists(np.concatenate(sets).view(np.int64), sizes, pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, class long, n_shingles long, signature array<long>" + ", shingles array<long>" * shingles
    return keyed_texts(docs).mapInArrow(describe, schema)


def post_classes(classes: DataFrame, folder: str) -> DataFrame:
    """(posted, class) for the rarest pairs of coordinate and value that classes share, ``posted`` naming the pair."""
    spark = classes.sparkSession
    pairs = classes.selectExpr("class", "posexplode(signature) (at, value)").selectExpr("class", "xxhash64(at, value) posted")
    pairs.groupBy("posted").agg(F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/shared")
    shared = pairs.join(spark.read.parquet(f"{folder}/shared"), "posted")
    by_class = shared.groupBy("class").agg(F.array_sort(F.collect_list(F.struct("n", "posted"))).alias("pairs"))
    return by_class.where(f"size(pairs) >= {MATCHES}").selectExpr("class", f"explode(slice(pairs.posted, 1, size(pairs) - {MATCHES} + 1)) posted")


def link_block(table: pa.Table) -> pa.Table:
    """(a, b) between classes of one group that similar sets join, one row for each class but the first of its component."""
    classes, drawn = table["node"].to_numpy(), np.stack(table["signature"].to_numpy())
    near = sum((c[:, None] == c[None, :]).astype(np.uint8) for c in drawn.T) >= MATCHES
    rows = np.flatnonzero(near.sum(axis=1) > 1)
    if not len(rows):
        return pa.table({"a": classes[:0], "b": classes[:0]})
    shingles = table["shingles"].combine_chunks().take(rows)
    sets = np.split(shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())[:-1])
    first = components(near[np.ix_(rows, rows)] & similar_sets(sets, SIMILAR, OF))
    joined = np.flatnonzero(first != np.arange(len(rows)))
    return pa.table({"a": classes[rows[first[joined]]], "b": classes[rows[joined]]})


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies that each of ``docs`` (doc_id, text) belongs to.

    Two texts link if their sets of three-word shingles, A-Z lower-cased, have a Jaccard similarity of 0.85 or
    more; links are confirmed on the sets of the whole texts. Returns doc_id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id reachable by links, itself included) and ``kept``, true for one document of each
    group, that with the smallest doc_id.

    Null and empty texts and texts without words link with nothing. Rows without doc_id link with
    nothing either, have no component and are kept. Repeated rows are returned each; different texts under one doc_id
    are compared each. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-copies")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}", compression="zstd")
        return spark.read.parquet(f"{folder}/{name}")

    described = keep(describe_sets(docs, shingles=False), "described")
    linkable = described.where("n_shingles > 0 and doc_id is not null")
    classes = keep(linkable.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "classes")
    posts = keep(post_classes(classes, folder).join(classes.selectExpr("class", "n_shingles size"), "class").withColumnRenamed("class", "node"), "posts")
    groups = keep(deal_blocks(posts, f"{folder}/lists"), "groups")
    wanted = keep(classes.join(groups.selectExpr("node class"), "class", "left_semi").select("doc_id").distinct(), "wanted")
    sets = describe_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), shingles=True).dropDuplicates(["class"])
    links = groups.join(sets.selectExpr("class node", "signature", "shingles"), "node").groupBy("posted", "one", "two").applyInArrow(link_block, "a long, b long")
    joined = keep(connected_components(keep(links.distinct(), "links")).withColumnRenamed("node", "class"), "joined")
    first = classes.selectExpr("class", "doc_id first_id")
    smallest = first.join(joined, "class").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(joined.join(smallest, "component"), "class", "left")
    known = described.select("doc_id", "class", "n_shingles").join(named, "class", "left")
    component = F.expr("if(n_shingles > 0 and doc_id is not null, coalesce(component_id, first_id), doc_id)").alias("component_id")
    return known.select("doc_id", "n_shingles", component).withColumn("kept", F.expr("doc_id is null or doc_id = component_id"))
