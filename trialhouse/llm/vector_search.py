"""Exact top-k search by inner product over a bit-sliced index.

The index keeps rows in segments. Of each vector component it stores one bitmap per
binary digit. A query's scores for a whole segment are summed from these bitmaps
with bitwise adders, which gives bitmaps of the scores' digits. Reading those from
the highest digit down leaves the k best rows and the rows tied at the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS = 16_384
QUERY_BLOCK = 128


def pack_vectors(rows: DataFrame, part: Column, sliced: bool) -> DataFrame:
    """Vectors (vec_id, values) gathered per (dim, part): ids ascending, and digits or plain values.

    Of several vectors with one id the smallest counts.
    """

    def pack(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        dim = table["dim"][0].as_py()
        values = table["values"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        order = np.lexsort([*values.T[::-1], ids])
        order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
        ids, values = ids[order], values[order]
        low, bits = 0, 0
        if sliced:
            low = int(values.min())
            bits = max(1, int(values.max() - low).bit_length())
            shifted = np.zeros((dim, -(-len(ids) // 64) * 64), np.int64)
            shifted[:, : len(ids)] = (values - low).T
            values = np.stack([np.packbits((shifted >> b & 1).astype(bool), axis=1, bitorder="little") for b in range(bits)], 1)
        return pa.table({"dim": [dim], "part": table["part"][:1], "low": [low], "bits": [bits], "ids": [ids.tobytes()], "data": [values.tobytes()]})

    keyed = rows.select("vec_id", F.size("values").cast("long").alias("dim"), part.cast("long").alias("part"), "values")
    return keyed.groupBy("dim", "part").applyInArrow(pack, "dim long, part long, low long, bits long, ids binary, data binary")


def add_bitmaps(levels: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Digit bitmaps of the sum; ``levels[i]`` holds arrays of bitmaps that each count 2**i."""
    digits, i = [], 0
    while i < len(levels):
        stack = np.concatenate(levels[i]) if levels[i] else None
        if stack is None:
            digits.append(None)
            i += 1
            continue
        carries = []
        while len(stack) > 1:
            n = len(stack) // 3
            if n:
                a, b, c = stack[:n], stack[n : 2 * n], stack[2 * n : 3 * n]
                half = a ^ b
                carries.append(a & b | c & half)
                stack = np.concatenate([half ^ c, stack[3 * n :]])
            else:
                carries.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        if carries:
            if i + 1 == len(levels):
                levels.append([])
            levels[i + 1] += carries
        digits.append(stack[0])
        i += 1
    return digits


def top_rows(digits: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k rows with the largest numbers, ties to the smaller position."""
    sure, open_rows, missing = np.zeros_like(rows), rows, k
    for digit in reversed(digits):
        if digit is None:
            continue
        ones = open_rows & digit
        n = int(np.bitwise_count(ones).sum())
        if n > missing:
            open_rows = ones
        else:
            sure, missing, open_rows = sure | ones, missing - n, open_rows & ~digit
            if not missing:
                break
    places = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return np.concatenate([places(sure), places(open_rows)[:missing]])


def score_block(segment: dict, queries: dict, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, row id, score) of each query's k best rows in the segment, without its own."""
    dim, bits, low = segment["dim"], segment["bits"], segment["low"]
    ids = np.frombuffer(segment["ids"], np.int64)
    words = -(-len(ids) // 64)
    slices = np.frombuffer(segment["data"], np.uint64).reshape(dim, bits, words)
    both = np.stack([slices, ~slices])
    everyone = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)
    query_ids = np.frombuffer(queries["ids"], np.int64)
    for query, values in zip(query_ids.tolist(), np.frombuffer(queries["data"], np.int64).reshape(-1, dim), strict=True):
        size, negative = np.abs(values), (values < 0).astype(int)
        levels: list[list[np.ndarray]] = [[] for _ in range(int(size.max(initial=0)).bit_length() + bits)]
        for digit in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero(size >> digit & 1)
            for b in range(bits if len(used) else 0):
                levels[digit + b].append(both[negative[used], used, b])
        digits = add_bitmaps(levels)
        rows, own = everyone.copy(), np.searchsorted(ids, query)
        if own < len(ids) and ids[own] == query:
            rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        best = top_rows(digits, rows, k)
        moved = low * int(values.sum()) - int(size[values < 0].sum()) * ((1 << bits) - 1)
        for place in best.tolist():
            total = sum(int(d[place // 64]) >> place % 64 & 1 and 1 << i for i, d in enumerate(digits) if d is not None)
            yield query, int(ids[place]), total + moved


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k vectors with the largest integer inner product for each query vector.

    ``vectors`` holds vec_id and embedding; components are quantised to
    floor(256 * x). Queries are the rows where ``is_query`` holds; a query is compared
    with all rows but its own, of its own dimension. Ties go to the smaller vec_id.
    Vectors that are null, empty or hold a null or non-finite component, and rows
    without vec_id, take no part. Returns query_id, rank from 1, vec_id and score.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("values"), is_query.alias("is_query")
    )
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_segments, n_blocks = (max(1, -(-n // size)) for n, size in zip(counts, (SEGMENT_ROWS, QUERY_BLOCK), strict=True))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = pack_vectors(rows, spread(n_segments), sliced=True).withColumn("block", every(n_blocks))
    asked = pack_vectors(rows.where("is_query"), spread(n_blocks), sliced=False).selectExpr("dim", "part block", "struct(ids, data) queries").withColumn("part", every(n_segments))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = list(score_block(row, row["queries"], k))
                yield pa.RecordBatch.from_arrays([pa.array([f[j] for f in found], pa.int64()) for j in range(3)], ["query_id", "vec_id", "score"])

    pairs = index.join(asked, ["dim", "part", "block"]).repartition(n_segments * n_blocks, "dim", "part", "block")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
