"""Linking documents with similar word shingles by a grouped prefix join.

The shingles of all documents are put in one order, frequent ones last. Two sets as
similar as asked share a shingle among the first few of each, their prefixes. The
join works on groups instead of documents:

1. Documents with equal sets form a class, classes of equal size and prefix a group. Only
   groups, each once, look for others with a shingle of their prefix in common.
2. Each group is first compared with a few partners, drawn at random from those with which
   it shares a shingle, if samples of both seem similar. Groups are also expanded to their
   classes. That joins most families of copies by a few comparisons per member.
3. Classes that share a prefix shingle, but are not in one component yet, are then compared: pair by
   pair where few hold the shingle, in blocks where many do. So no link between components is lost.

Pairs are verified on the shingles of their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.exchange import Block, Blocks, Columns, answer, joined, read_answers, sliced_texts
from trialhouse.llm.set_blocks import components, deal_blocks, similar_sets
from trialhouse.llm.texts import keyed_texts, mix, slices, window_hashes, word_hashes
from trialhouse.operators.components import connected_components
from trialhouse.sources.storage import new_work_dir

SHINGLE_WORDS = 5
#: Similarity as a fraction of whole numbers, so that comparisons are exact.
SIMILAR, OF = 3, 4
#: Shingles put last in the order, the most frequent ones. The number changes the work, not the result.
FREQUENT = 1 << 18
COUNTED_AT_ONCE = 1 << 20
#: Groups with which each is compared before the rest; changes the work, not the result.
PARTNERS = 3
#: Share of equal sampled shingles from which partners are compared; changes the work, not the result.
ALIKE = 0.6
#: Holders of a shingle up to which single pairs are compared instead of blocks; changes the work, not the result.
PAIRED = 256
_LAST = np.uint64(1 << 63)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Ascending hashes of each text's distinct shingles; of fewer words, the whole sequence is one."""
    words, begins = word_hashes(texts, lower=True)
    shingles = window_hashes(words, SHINGLE_WORDS) >> np.uint64(1)
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        if end - begin >= SHINGLE_WORDS:
            yield np.unique(shingles[begin : end - SHINGLE_WORDS + 1])
        else:
            yield window_hashes(words[begin:end], end - begin) >> np.uint64(1) if end > begin else words[:0]


def sampled(shingles: np.ndarray) -> np.ndarray:
    """The first shingle in each of 64 ranges of hashes: two sets have as large a share of these in common as they are similar."""
    ranges = shingles >> np.uint64(57)
    first = np.concatenate([[True], ranges[1:] != ranges[:-1]])[: len(ranges)]
    return (shingles[first] & np.uint64(0x7FFFFFFF)).astype(np.int32)


class Sets:
    """The block's shingle sets in the common order, with names for equal sets and equal groups."""

    def __init__(self, block: Block, frequent: np.ndarray):
        self.ids = np.array([np.iinfo(np.int64).max if i is None else i for i in block.ids], np.int64)
        self.sizes, self.prefixes, self.samples = np.zeros(len(self.ids), np.int64), [], []
        self.whole, self.group = np.zeros(len(self.ids), np.uint64), np.zeros(len(self.ids), np.uint64)
        i = 0
        for _, texts in sliced_texts(block):
            for shingles in shingle_sets(texts):
                self.samples.append(sampled(shingles))
                if len(frequent) and len(shingles):
                    at = np.minimum(np.searchsorted(frequent["key"], shingles), len(frequent) - 1)
                    late = frequent["key"][at] == shingles
                    shingles = np.concatenate([shingles[~late], np.sort(frequent["place"][at[late]])])
                n = len(shingles)
                prefix = shingles[: n - -(-n * SIMILAR // OF) + 1] if n else shingles
                self.sizes[i] = n
                self.whole[i], self.group[i] = (mix(np.array([mix(s + np.uint64(n)).sum(dtype=np.uint64)]))[0] for s in (shingles, prefix))
                self.prefixes.append(prefix)
                i += 1


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The most frequent shingles as (key, place in the order), by key.

    Texts are counted where they are read, about a million shingles at a time; each time names
    those that several documents hold, which finds all that are frequent in the corpus.
    """

    def several(sets: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        return pa.RecordBatch.from_pydict({"key": keys[counts > 2].view(np.int64), "n": counts[counts > 2]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for part in slices(batches):
            for shingles in shingle_sets(part["text"].to_pylist()):
                sets.append(shingles)
                size += len(shingles)
            if size >= COUNTED_AT_ONCE:
                yield several(sets)
                sets, size = [], 0
        yield several(sets)

    top = keyed_texts(docs).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(FREQUENT)
    keys = top.select("key").toArrow()["key"].to_numpy().view(np.uint64)
    out = np.zeros(len(keys), [("key", np.uint64), ("place", np.uint64)])
    out["key"], out["place"] = keys, _LAST + np.arange(len(keys), dtype=np.uint64)[::-1]
    return np.sort(out, order="key")


def _classes(entries: Columns) -> Columns:
    """The first document of each class and of each group."""
    order = np.lexsort([entries["doc"], entries["whole"], entries["key"]])
    key, whole, doc = entries["key"][order], entries["whole"][order], entries["doc"][order]
    new_group = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
    new_class = new_group | np.concatenate([[True], whole[1:] != whole[:-1]])[: len(key)]
    of_group, of_class = np.cumsum(new_group) - 1, np.cumsum(new_class) - 1
    leader = doc[new_class][of_class] if len(key) else doc
    head = np.minimum.reduceat(doc, np.flatnonzero(new_group))[of_group] if len(key) else doc
    classes = np.bincount(of_group[new_class])[of_group] if len(key) else doc
    return {"key": key, "whole": whole, "leader": leader, "head": head, "mixed": classes > 1, "block": entries["block"][order]}


def _shared(entries: Columns) -> Columns:
    """For each shingle in several prefixes, who holds it, each with a partner: the next in a ring of random order."""
    order = np.lexsort([mix(entries["doc"].view(np.uint64) ^ entries["key"]), entries["key"]])
    key, doc = entries["key"][order], entries["doc"][order]
    runs = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    sizes = np.diff(np.append(runs, len(key)))
    partner = np.roll(doc, -1)
    partner[runs + sizes - 1] = doc[runs]
    kept = np.repeat(sizes > 1, sizes)
    return {"key": key[kept], "doc": doc[kept], "partner": partner[kept], "block": entries["block"][order][kept]}


def group_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its class leader, and for leaders with candidates what the join needs.

    ``tokens`` are the prefix shingles that other groups hold and their places in the order, ``partners`` a few of those
    groups, ``head`` the group's first document.
    """
    blocks = Blocks(docs)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def ask_classes(block: Block, _: list[Columns]) -> Columns:
        sets = Sets(block, frequent.value)
        order = np.lexsort([sets.ids, sets.whole, sets.group])
        order = order[sets.sizes[order] > 0]
        new = np.concatenate([[True], np.diff(sets.whole[order]) != 0])[: len(order)]
        return {"key": sets.group[order[new]], "whole": sets.whole[order[new]], "doc": sets.ids[order[new]]}

    def ask_partners(block: Block, told: list[Columns]) -> Columns:
        sets, heads = Sets(block, frequent.value), set(joined(told)["head"].tolist()) if told else set()
        post = [i for i, doc in enumerate(sets.ids.tolist()) if doc in heads and sets.sizes[i]]
        keys = np.concatenate([np.zeros(0, np.uint64), *(sets.prefixes[i] for i in post)])
        holders = np.repeat(sets.ids[post], [len(sets.prefixes[i]) for i in post])
        order = np.lexsort([holders, keys])
        keys, holders = keys[order], holders[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (holders[1:] != holders[:-1])])[: len(keys)]
        return {"key": keys[new], "doc": holders[new]}

    def report(table: pa.Table, told: pa.Table) -> pa.Table:
        block = Block.of(table)
        sets = Sets(block, frequent.value)
        messages = read_answers(told)
        classes, shared = joined([m for m in messages if "head" in m]), joined([m for m in messages if "partner" in m])
        known = {w: row for w, *row in zip(*(classes[c].tolist() for c in ("whole", "leader", "head", "mixed")), strict=True)}
        order = np.argsort(shared["doc"], kind="stable")
        holders = shared["doc"][order]
        rows, described = [], set()
        for i, (doc, whole) in enumerate(zip(block.ids, sets.whole.tolist(), strict=True)):
            row = {"doc_id": doc, "n_shingles": int(sets.sizes[i]), "leader": doc, "head": None, "partners": None, "tokens": None, "sample": None, "text": None}
            if sets.sizes[i] and doc is not None:
                row["leader"], head, mixed = known[whole]
                mine = order[np.searchsorted(holders, doc) : np.searchsorted(holders, doc, "right")] if doc == head else order[:0]
                if row["leader"] == doc and doc not in described and (mixed or len(mine)):
                    described.add(doc)
                    partners, votes = np.unique(shared["partner"][mine], return_counts=True)
                    row |= {"head": head, "partners": partners[np.argsort(-votes, kind="stable")[:PARTNERS]].tolist(), "sample": sets.samples[i].tolist(), "text": block.texts[i]}
                    places = np.searchsorted(sets.prefixes[i], shared["key"][mine])
                    row["tokens"] = [{"token": t, "place": p} for t, p in zip(shared["key"][mine].view(np.int64).tolist(), places.tolist(), strict=True)]
            rows.append(row)
        return pa.Table.from_pylist(rows, schema)

    long = pa.int64()
    schema = pa.schema([("doc_id", long), ("n_shingles", long), ("leader", long), ("head", long), ("partners", pa.list_(long)), ("tokens", pa.list_(pa.struct([("token", long), ("place", long)]))), ("sample", pa.list_(pa.int32())), ("text", pa.binary())])
    classes = answer(blocks.ask(ask_classes), _classes)
    shared = answer(blocks.ask(ask_partners, classes), _shared)
    return blocks.with_answers(report, classes.unionByName(shared), "doc_id long, n_shingles long, leader long, head long, partners array<long>, tokens array<struct<token:long,place:long>>, sample array<int>, text binary")


def verify_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose ``texts`` (doc_id, text) are similar enough.

    ``pairs`` should be a written table: Spark then knows its size, and can filter the texts
    by a broadcast of the ids before it moves them.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i in range(batch.num_rows):
                one, two = shingle_sets([batch["text_a"][i].as_py(), batch["text_b"][i].as_py()])
                both = len(np.intersect1d(one, two, assume_unique=True))
                kept.append(OF * both >= SIMILAR * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    of = lambda side: texts.selectExpr(f"doc_id {side}", f"text text_{side}").join(pairs.select(side), side, "left_semi")
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def alike_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) that seem similar by their sampled shingles."""
    of = lambda side: candidates.selectExpr(f"doc_id {side}", f"sample sample_{side}")
    alike = f"size(array_intersect(sample_a, sample_b)) >= {ALIKE} * greatest(size(sample_a), size(sample_b))"
    return pairs.join(of("a"), "a").join(of("b"), "b").where(alike).select("a", "b")


def open_holders(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """(posted, node, size, place, head, component) for every class and each shingle of its group's prefix that other groups hold.

    ``place`` is that of the shingle in the common order. Classes of one group are also posted under the
    group itself. ``known`` (node, component) are the components so far.
    """
    heads = candidates.where("doc_id = head").select("head", F.inline("tokens"))
    members = candidates.selectExpr("doc_id node", "n_shingles size", "head")
    held = heads.join(members, "head").selectExpr("node", "size", "place", "head", "xxhash64(token) posted").union(members.selectExpr("node", "size", "0L place", "head", "xxhash64(head, 1) posted"))
    return held.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))


def open_pairs(held: DataFrame, candidates: DataFrame) -> DataFrame:
    """(a, b) of holders of a shingle in different components that can be similar.

    Two sets of x and y shingles that are similar share at least ceil(s/(1+s) (x+y)). So many must follow the
    common one in each set, and all but the last ones of the longer set lie in both prefixes.
    """
    meet = F.expr(f"""one.posted = two.posted and one.node < two.node and one.component <> two.component
        and {OF} * least(one.size, two.size) >= {SIMILAR} * greatest(one.size, two.size)
        and least(one.size - one.place, two.size - two.place) >= ceil({SIMILAR} * (one.size + two.size) / {SIMILAR + OF})""")
    pairs = held.alias("one").join(held.alias("two"), meet).selectExpr("one.node a", "two.node b", "one.head head_a", "two.head head_b").distinct()
    of = lambda side: candidates.where("doc_id = head").selectExpr(f"head head_{side}", f"n_shingles n_{side}", f"tokens.token shared_{side}")
    least = f"ceil({SIMILAR} * (n_a + n_b) / {SIMILAR + OF}) - ceil({SIMILAR} * greatest(n_a, n_b) / {OF}) + 1"
    return pairs.join(of("a"), "head_a").join(of("b"), "head_b").where(f"head_a = head_b or size(array_intersect(shared_a, shared_b)) >= {least}").select("a", "b")


def link_group(table: pa.Table) -> pa.Table:
    """(a, b) of components so far that similar texts of one group join, one row for each but the first."""
    known = table["component"].to_numpy()
    linked = similar_sets(list(shingle_sets(table["text"].to_pylist())), SIMILAR, OF) | (known[:, None] == known[None, :])
    joined = np.unique(np.stack([known[components(linked)], known], axis=1), axis=0)
    joined = joined[joined[:, 0] != joined[:, 1]]
    return pa.table({"a": joined[:, 0], "b": joined[:, 1]})


def between_components(links: DataFrame, known: DataFrame) -> DataFrame:
    """``links`` (a, b) between nodes as links between their components so far."""
    of = lambda side: known.selectExpr(f"node {side}", f"component component_{side}")
    return links.join(of("a"), "a", "left").join(of("b"), "b", "left").selectExpr("coalesce(component_a, a) a", "coalesce(component_b, b) b").where("a <> b")


def link_similar(docs: DataFrame) -> DataFrame:
    """The component of each of ``docs`` (doc_id, text) under links between similar texts.

    Two texts link if their sets of five-word shingles, A-Z lower-cased, have a Jaccard
    similarity of 0.75 or more. Returns doc_id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id reachable, itself included) and ``class_id``
    (smallest doc_id with the same set). Null and empty texts, texts without words and
    rows without doc_id link with nothing; repeated rows are returned each.

    The links themselves are not returned, and not all are found: texts that others
    already join are not compared, as a large family of near copies has too many pairs.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "similar")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}", compression="zstd")
        return spark.read.parquet(f"{folder}/{name}")

    grouped = keep(group_documents(docs), "grouped")
    candidates = grouped.where("text is not null")
    texts = candidates.select("doc_id", "text")
    near = candidates.selectExpr("doc_id", "explode(if(doc_id = head, partners, array(head))) other").selectExpr("least(doc_id, other) a", "greatest(doc_id, other) b").distinct()
    near = keep(alike_pairs(near, candidates), "near")
    links = keep(verify_links(near, texts), "links")
    known = keep(connected_components(links), "known")
    held = keep(open_holders(candidates, known), "held")
    several = held.groupBy("posted").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    several = keep(several.select("posted", "n"), "several")
    few = held.join(several.where(f"n <= {PAIRED}"), "posted", "left_semi")
    pairs = between_components(verify_links(keep(open_pairs(few, candidates), "others"), texts), known)
    many = keep(held.join(several.where(f"n > {PAIRED}"), "posted", "left_semi").select("posted", "node", "size", "component"), "many")
    groups = keep(deal_blocks(many, f"{folder}/blocks"), "groups")
    blocks = groups.join(texts.withColumnRenamed("doc_id", "node"), "node").groupBy("posted", "one", "two").applyInArrow(link_group, "a long, b long")
    wider = keep(connected_components(keep(pairs.union(blocks).distinct(), "open_links")), "wider")
    members = candidates.selectExpr("doc_id node").join(known, "node", "left").selectExpr("node leader", "coalesce(component, node) first")
    reached = members.join(wider.withColumnRenamed("node", "first"), "first", "left").selectExpr("leader", "coalesce(component, first) component_id")
    return grouped.join(reached, "leader", "left").selectExpr("doc_id", "n_shingles", "coalesce(component_id, leader) component_id", "leader class_id")
