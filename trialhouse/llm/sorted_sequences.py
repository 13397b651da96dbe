"""Sequences of whole numbers in one sorted order, cut into ranges.

In sorted order, all sequences that begin alike stand together, so each node of their
prefix tree is a run of rows. A range holds such runs whole, except those that it shares
with its neighbours; for these it is enough to know how many leading items its first
row has in common with the row before it. Even equal sequences are cut between ranges,
so a sequence that many rows share is spread as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.exchange import Columns, pack, unpack

#: Items sorted in one task, and columns of the matrices in which they are compared.
RANGE_ITEMS = 1 << 20
MATRIX_COLUMNS = 8
#: Fills matrices behind the end of a sequence; it sorts before all items.
_NONE = -1
_PACKED = "part long, first array<long>, last array<long>, payload binary"


def sort_rows(items: np.ndarray, begins: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of sequences, a prefix before what extends it, equal ones by ``ties``; and shared leading items.

    ``items`` holds all sequences one after another, none of them negative, and ``begins`` where each
    begins, with one more entry for the end. The second array says for each place in the order how
    many leading items the sequence has in common with the one before it, 0 for the first.

    Sequences are compared in padded matrices of a few columns. Only rows that still equal a
    neighbour in all columns so far go on to the next ones, so one long sequence costs no room.
    """
    lengths = np.diff(begins)
    order, common = np.argsort(ties, kind="stable"), np.zeros(len(lengths), np.int64)
    places, group, depth = np.arange(len(order)), np.zeros(len(order), np.int64), 0
    while len(places):
        rows = order[places]
        columns = depth + np.arange(MATRIX_COLUMNS)
        inside = columns < lengths[rows, None]
        matrix = np.where(inside, items[np.where(inside, begins[rows, None] + columns, 0)], _NONE) if len(items) else np.full(inside.shape, _NONE)
        by = np.lexsort([*matrix.T[::-1], group])
        order[places], matrix = rows[by], matrix[by]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        neighbours = group[1:] == group[:-1]
        common[places[1:]] += np.where(neighbours, (~changed & (matrix[1:] != _NONE)).sum(axis=1), 0)
        equal = np.concatenate([[False], neighbours & ~changed[:, -1] & (matrix[1:, -1] != _NONE), [False]])
        on = equal[1:] | equal[:-1]
        places, group, depth = places[on], np.cumsum(~equal[:-1])[on], depth + MATRIX_COLUMNS
    return order, common


@dataclass
class Range:
    """Sorted sequences of one range, and the nodes of the prefix tree that cross its edges.

    ``before`` names the nodes that the first row shares with the row before the range, by depth from the
    root on, and ``after`` those that the last row shares with the row after it. They are empty
    if there is no such row. A node has the same name in all ranges that it crosses.
    """

    part: int
    columns: Columns
    before: list[int]
    after: list[int]

    def nodes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[int | None]]]:
        """For each depth: the rows that reach it, where among them each node begins, and the names of nodes that cross an edge."""
        length, common = self.columns["length"], self.columns["common"]
        rows = np.arange(len(length))
        for depth in range(int(length.max()) + 1):
            rows = rows[length[rows] >= depth]
            begins = common[rows] < depth
            begins[0] = True
            runs = np.flatnonzero(begins)
            names: list[int | None] = [None] * len(runs)
            if rows[-1] == len(length) - 1 and depth < len(self.after):
                names[-1] = self.after[depth]
            if rows[0] == 0 and depth < len(self.before):
                names[0] = self.before[depth]
            yield depth, rows, runs, names


def shared_items(one: list[int], two: list[int]) -> int:
    """How many leading items two sequences have in common."""
    return next((i for i, (x, y) in enumerate(zip(one, two, strict=False)) if x != y), min(len(one), len(two)))


def sort_into_ranges(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """Writes ``rows`` (``key``, items, weights) to ``folder`` as ranges, one packed row each.

    ``items`` are numbers from 0, ``weights`` one number for each of them, and ``key`` is a number that
    orders equal sequences. ``rows`` should be a written table, as it is read several times.
    """
    total = rows.agg(F.sum(F.size("items") + 1)).first()[0] or 0
    parts = max(-(-total // RANGE_ITEMS), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) if total > RANGE_ITEMS else 1)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        items, weights = (np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks)]) for name in ("items", "weights"))
        begins = np.concatenate([[0], np.cumsum(np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in table["items"].chunks]))]).astype(np.int64)
        keys = table["key"].to_numpy().astype(np.int64)
        order, common = sort_rows(items, begins, keys)
        lengths = np.diff(begins)[order]
        ends = np.cumsum(lengths)
        take = np.repeat(begins[:-1][order] - (ends - lengths), lengths) + np.arange(len(items))
        sequence = lambda row: items[begins[row] : begins[row + 1]].tolist()
        packed = {"id": keys[order], "length": lengths, "common": common, "item": items[take], "weight": weights[take]}
        yield pa.RecordBatch.from_pylist([{"part": table["part"][0].as_py(), "first": sequence(order[0]), "last": sequence(order[-1]), "payload": pack(packed)}], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int64()), ("first", longs), ("last", longs), ("payload", pa.binary())])
    ranged = rows.select(F.col(key).cast("long").alias("key"), "items", "weights").repartitionByRange(parts, "items", "key")
    ranged.select(F.spark_partition_id().cast("long").alias("part"), "*").mapInArrow(sort, _PACKED).write.parquet(folder)
    return rows.sparkSession.read.schema(_PACKED).parquet(folder)


def map_ranges(ranges: DataFrame, step: Callable[[Range], pa.RecordBatch], schema: str) -> DataFrame:
    """``step`` applied to every range of ``sort_into_ranges``.

    The rows at the edges pass the driver one after another, which keeps one number for each node that crosses an edge.
    """
    beside: dict[int, tuple[list[int], list[int]]] = {}
    last, names, fresh = None, [], 0
    for edge in ranges.select("part", "first", "last").orderBy("part").toLocalIterator():
        if last is not None:
            depth = shared_items(last["last"], edge["first"])
            through = min(len(names), shared_items(last["first"], last["last"]) + 1)
            names = [*names[: min(through, depth + 1)], *range(fresh, fresh + max(0, depth + 1 - through))]
            fresh += max(0, depth + 1 - through)
            beside[last["part"]] = beside[last["part"]][0], names
        beside[edge["part"]], last = (names, []), edge

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, payload in zip(batch["part"].to_pylist(), batch["payload"], strict=True):
                yield step(Range(part, unpack(payload.as_py()), *beside[part]))

    return ranges.select("part", "payload").mapInArrow(run, schema)
