"""Comparing all sets that share a key, in blocks that bound what a task holds.

A key can have any number of holders. They are dealt into blocks, and each two blocks meet in
a group of their own. A group does not report every similar pair, only how its
sets hang together: one row for each set but the first of its component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets and their members compared with as many others at once.
BLOCK_SETS, BLOCK_MEMBERS = 512, 1 << 20
_COLUMNS = 4096


def deal_blocks(held: DataFrame, folder: str) -> DataFrame:
    """(posted, one, two, node): every two holders of a key meet in a group (posted, one, two).

    ``held`` has a row (posted, node, size) for each key ``posted`` and holder; further columns are kept. It is
    read twice, so it should be a written table. Of several keys with the same holders one is enough.
    """
    found = held.groupBy("posted").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who")).where("n > 1")
    blocks = f"bigint(greatest(ceil(n / {BLOCK_SETS}), least(n, ceil(size / {BLOCK_MEMBERS})))) blocks"
    found.groupBy("n", "size", "who").agg(F.min("posted").alias("posted")).selectExpr("posted", blocks).write.parquet(folder)
    dealt = held.join(held.sparkSession.read.parquet(folder), "posted").withColumn("own", F.expr("pmod(xxhash64(node, 7), blocks)"))
    kept = [c for c in held.columns if c not in ("posted", "size")]
    return dealt.selectExpr("posted", *kept, "own", "explode(sequence(0L, blocks - 1)) other").selectExpr("posted", "least(own, other) one", "greatest(own, other) two", *kept)


def similar_sets(sets: list[np.ndarray], similar: int, of: int) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of ``similar / of`` or more, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, member, holders = np.unique(flat, return_inverse=True, return_counts=True)
    several = holders[member] > 1
    member, owner = (np.cumsum(holders > 1) - 1)[member[several]], owner[several]
    order = np.argsort(member, kind="stable")
    member, owner = member[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(member[-1]) + 1 if len(member) else 0, _COLUMNS):
        x, y = np.searchsorted(member, [begin, begin + _COLUMNS])
        held = np.zeros((len(sets), _COLUMNS), np.float32)
        held[owner[x:y], member[x:y] - begin] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    alike = of * common >= similar * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(alike, True)
    return alike


def components(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's component, from a symmetric matrix of links that holds the diagonal."""
    first = np.arange(len(linked))
    while True:
        least = np.where(linked, first, len(linked)).min(axis=1)
        least = least[least]
        if (least == first).all():
            return first
        first = least
