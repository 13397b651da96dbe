"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Every turn gets a number, every conversation is a row of turn numbers, and all rows are
sorted in ranges. A column of a range's matrix then shows where the nodes of one depth
begin, and all their figures are sums over runs of rows. They are written so that they
add up over ranges: a node that crosses the edge of a range is counted in parts, and
the parts are combined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.sorted_sequences import Range, map_ranges, sort_into_ranges
from trialhouse.sources.storage import new_work_dir

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NUMBERS = ["part", "depth", "node", "parent_node", "conv_id", "parent_conv_id", *_SUMS]
_PARTS = ", ".join(f"{name} long" for name in _NUMBERS) + ", ends binary"
_PART_SCHEMA = pa.schema([*((name, pa.int64()) for name in _NUMBERS), ("ends", pa.binary())])


def turn_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: ``items`` numbers its turns by what they say, ``weights`` are their lengths."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    said = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", text("role").alias("role"), F.shiftrightunsigned(F.xxhash64(text("role"), text("text")), 1).alias("item"), F.length(text("text")).alias("weight")).alias("turn"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = said.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.selectExpr("conv_id", "turns.item items", "transform(turns.weight, x -> bigint(x)) weights")


def count_nodes(rows: Range) -> pa.RecordBatch:
    """Every node of a range, with the part of its figures that lies in this range.

    A row shares its first ``common`` turns with the row before, so it starts the nodes below
    them and saves the text of the nodes above. It ends a leaf if the row after it does not extend it.
    """
    ids, length, common = (rows.columns[name] for name in ("id", "length", "common"))
    common = np.concatenate([[len(rows.before) - 1], common[1:]])
    begins = np.cumsum(length) - length
    weight = np.concatenate([[0], np.cumsum(rows.columns["weight"], dtype=np.int64)])
    leaf = (np.append(common[1:], len(rows.after) - 1) < length).astype(np.int64)
    shared = weight[begins + np.maximum(common, 0)]
    out, above = [], None
    for depth, at, runs, names in rows.nodes():
        least = np.minimum.reduceat(ids[at], runs)
        figures = {
            "n_convs": np.diff(np.append(runs, len(at))),
            "n_children": np.add.reduceat(((length[at] > depth) & (common[at] <= depth)).astype(np.int64), runs),
            "n_leaves": np.add.reduceat(leaf[at], runs),
            "saved_tokens": np.add.reduceat(np.where(common[at] >= depth, shared[at] - weight[begins[at] + max(depth - 1, 0)], 0), runs),
        }
        parent_ids, parents = [None] * len(runs), [None] * len(runs)
        if above:
            over = np.searchsorted(above[0], at[runs], "right") - 1
            parents = [above[2][i] for i in over.tolist()]
            parent_ids = [i if name is None else None for i, name in zip(above[1][over].tolist(), parents, strict=True)]
        ending = np.add.reduceat((length[at] == depth).astype(np.int64), runs)
        ends = [b",".join(b"%d" % i for i in ids[at[begin : begin + n]].tolist()) if n else b"" for begin, n in zip(runs.tolist(), ending.tolist(), strict=True)]
        ends = [text if name is not None else hashlib.sha256(text).hexdigest().encode() for text, name in zip(ends, names, strict=True)]
        fixed = {"part": np.full(len(runs), rows.part), "depth": np.full(len(runs), depth)}
        out.append(pa.table(fixed | {"node": names, "parent_node": parents, "conv_id": least, "parent_conv_id": parent_ids} | figures | {"ends": ends}, _PART_SCHEMA))
        above = at[runs], least, names
    return pa.concat_tables(out).combine_chunks().to_batches()[0]


def combine_parts(parts: DataFrame) -> DataFrame:
    """One row for each node that crosses ranges; its parts are added up one by one, in the order of the ranges."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, digest, text = None, None, False

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([whole | {"ends": digest.hexdigest().encode()}], _PART_SCHEMA)

        for batch in batches:
            for part in batch.to_pylist():
                if whole is None or (whole["depth"], whole["node"]) != (part["depth"], part["node"]):
                    if whole:
                        yield result()
                    whole, digest, text = part, hashlib.sha256(), False
                else:
                    whole |= {name: whole[name] + part[name] for name in _SUMS} | {"conv_id": min(whole["conv_id"], part["conv_id"])}
                if part["ends"]:
                    digest.update(b"," * text + part["ends"])
                    text = True
        if whole:
            yield result()

    dealt = parts.repartition("depth", "node").sortWithinPartitions("depth", "node", "part")
    return dealt.mapInArrow(add_up, _PARTS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for a sequence of d turns with which some conversation begins; the root, of
    depth 0, for none. Its members are all conversations that begin so. Returns:

    * ``conv_id``: the smallest member, which with ``depth`` names the node; ``parent_conv_id``: that of its
      parent, null for the root;
    * ``n_convs``: members; ``n_children``: next turns; ``n_leaves``: nodes without children in its subtree,
      itself included;
    * ``saved_tokens``: characters that need not be stored or computed again in its subtree, if each
      node's last text is kept once instead of once per member;
    * ``ends_sha256``: SHA-256 of the members that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, null first, and equal ones by role and then by a digest of the text. A null role or
    text is an empty one. Repeated rows are repeated turns. Rows without ``conv_id`` belong to no
    conversation. ``conversations`` (conv_id) may add some without turns, which are members of the root
    alone. Without any conversation there is no root either. Other columns are ignored.

    A conversation's turns must fit in one task as 16 bytes each; their texts never leave the first step.
    """
    folder = new_work_dir(turns.sparkSession, "conversations")
    turn_sequences(turns, conversations).write.parquet(f"{folder}/sequences")
    ranges = sort_into_ranges(turns.sparkSession.read.parquet(f"{folder}/sequences"), "conv_id", f"{folder}/ranges")
    map_ranges(ranges, count_nodes, _PARTS).write.parquet(f"{folder}/parts")
    parts = turns.sparkSession.read.schema(_PARTS).parquet(f"{folder}/parts")

    crossing = parts.where("node is not null")
    combine_parts(crossing).write.parquet(f"{folder}/combined")
    combined = turns.sparkSession.read.schema(_PARTS).parquet(f"{folder}/combined")
    # A crossing parent may have a very large number of children, so they are matched within their own range.
    named = combined.selectExpr("depth", "node", "conv_id whole_id")
    parents = crossing.select("part", "depth", "node").join(named, ["depth", "node"]).selectExpr("part", "depth + 1 depth", "node parent_node", "whole_id")
    nodes = parts.where("node is null").unionByName(combined)
    under = nodes.where("parent_node is not null").join(parents, ["part", "depth", "parent_node"]).withColumn("parent_conv_id", F.col("whole_id")).drop("whole_id")
    out = nodes.where("parent_node is null").unionByName(under)
    return out.select("conv_id", "depth", "parent_conv_id", *_SUMS, F.col("ends").cast("string").alias("ends_sha256"))
