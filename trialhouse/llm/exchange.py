"""Questions that blocks of documents ask about all documents.

Some operators need, for every word sequence of a text, a fact about the whole
corpus, such as the first document that holds it. One row per sequence and document
would be many times the corpus. So documents are dealt into blocks by a hash of
their id; each block sends its distinct keys, packed as arrays, to the shards that
own them; a shard works out the facts and answers each block. A key costs a shard at
most one entry per block, however frequent it is.

Texts are shuffled once: every step that reads blocks reuses that exchange.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.texts import SLICE_BYTES, keyed_texts

BLOCK_BYTES = 8 << 20
Columns = dict[str, np.ndarray]
_MESSAGE = "shard long, block long, payload binary"


def pack(columns: Columns) -> bytes:
    """Arrays as one compressed value.

    ``key`` and ``asked`` are stored as differences, small where they ascend; all numbers are stored
    byte by byte in turn, so that the many high bytes that are zero take no room.
    """
    columns = {name: np.diff(a, prepend=a.dtype.type(0)) if name in ("key", "asked") else a for name, a in columns.items()}
    head = json.dumps([[name, a.dtype.str, len(a)] for name, a in columns.items()]).encode()
    planes = (np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in columns.values())
    body = b"".join([len(head).to_bytes(4), head, *planes])
    return len(body).to_bytes(8) + pa.compress(body, "zstd", asbytes=True)


def unpack(payload: bytes) -> Columns:
    body = pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd", asbytes=True)
    at = 4 + int.from_bytes(body[:4])
    out = {}
    for name, kind, n in json.loads(body[4:at]):
        size = np.dtype(kind).itemsize
        values = np.ascontiguousarray(np.frombuffer(body, np.uint8, n * size, at).reshape(size, n).T).reshape(-1).view(kind)
        out[name] = np.cumsum(values, dtype=values.dtype) if name in ("key", "asked") else values
        at += n * size
    return out


def joined(parts: list[Columns]) -> Columns:
    """The same columns of several messages, one after another."""
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {}


def read_answers(told: pa.Table) -> list[Columns]:
    """The answers to a block by shard, each entry with its ``shard``."""
    out = []
    for shard, payload in sorted(zip(told["shard"].to_pylist(), told["payload"].to_pylist(), strict=True)):
        columns = unpack(payload)
        out.append(columns | {"shard": np.full(len(next(iter(columns.values()))), shard)})
    return out


@dataclass
class Block:
    """Documents of a block, by id and then text, so that every step sees one order."""

    ids: list[int | None]
    texts: list[bytes]

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        rows = sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        return cls([r[0] for r in rows], [r[1] for r in rows])


def sliced_texts(block: Block) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in slices of bounded size, each with the place of its first text."""
    begin = size = 0
    for i, text in enumerate(block.texts):
        if size and size + len(text) > SLICE_BYTES:
            yield begin, block.texts[begin:i]
            begin, size = i, 0
        size += len(text)
    if block.texts:
        yield begin, block.texts[begin:]


class Blocks:
    """All documents (doc_id, text) in blocks of about ``BLOCK_BYTES`` of text."""

    def __init__(self, docs: DataFrame):
        texts = keyed_texts(docs)
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.number = max(1, -(-size // BLOCK_BYTES))
        self.rows = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(self.number))).repartition(2 * self.number, "block")

    def ask(self, questions: Callable[[Block, list[Columns]], Columns], answers: DataFrame | None = None) -> DataFrame:
        """Messages to shards. ``questions`` gives a block's columns, with ``key`` (uint64) first; it sees earlier answers."""
        shards = self.number

        def send(table: pa.Table, told: pa.Table | None = None) -> pa.Table:
            columns = questions(Block.of(table), read_answers(told) if told else [])
            shard = columns["key"] % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            ends = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
            payloads = [pack({name: a[order[x:y]] for name, a in columns.items()}) for x, y in zip(ends, ends[1:], strict=False)]
            return pa.table({"shard": np.arange(shards), "block": pa.array([table["block"][0].as_py()] * shards, pa.int64()), "payload": pa.array(payloads, pa.binary())})

        if answers is None:
            return self.rows.groupBy("block").applyInArrow(lambda table: send(table), _MESSAGE)
        return self.with_answers(send, answers, _MESSAGE)

    def with_answers(self, step: Callable[[pa.Table, pa.Table], pa.Table], answers: DataFrame, schema: str) -> DataFrame:
        """``step`` for each block with the answers it got."""
        empty = pa.schema([(name, kind) for name, kind in (("shard", pa.int64()), ("block", pa.int64()), ("payload", pa.binary()))]).empty_table()
        return self.rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda table, told: step(table, told if told.num_rows else empty), schema)


def answer(messages: DataFrame, facts: Callable[[Columns], Columns]) -> DataFrame:
    """One message back to each block.

    ``facts`` gets the entries of a shard with their ``block``, in a fixed order, and
    returns the entries to send, with ``block``. To name a key in fewer bytes it may
    send ``asked``, the entry's place in the block's message; see ``asked_keys``.
    """

    def reply(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["block"].to_pylist(), table["payload"].to_pylist(), strict=True))
        parts = [unpack(p) for _, p in rows]
        sizes = [len(p["key"]) for p in parts]
        found = facts(joined(parts) | {"block": np.repeat([b for b, _ in rows], sizes), "asked": np.concatenate([np.arange(n, dtype=np.uint32) for n in sizes])})
        order = np.argsort(found["block"], kind="stable")
        to = found["block"][order]
        payloads = []
        for b, _ in rows:
            mine = order[np.searchsorted(to, b) : np.searchsorted(to, b, "right")]
            payloads.append(pack({name: a[mine] for name, a in found.items() if name != "block"}))
        return pa.table({"shard": pa.array([table["shard"][0].as_py()] * len(rows), pa.int64()), "block": pa.array([b for b, _ in rows], pa.int64()), "payload": pa.array(payloads, pa.binary())})

    return messages.groupBy("shard").applyInArrow(reply, _MESSAGE)


def asked_keys(keys: np.ndarray, messages: list[Columns]) -> np.ndarray:
    """Which of the ``keys`` that a block asked about each ``asked`` of the answers means, one message per shard."""
    shard = keys % np.uint64(max(1, len(messages)))
    order = np.argsort(shard, kind="stable")
    begins = np.searchsorted(shard[order], np.arange(len(messages), dtype=np.uint64))
    return order[np.concatenate([np.zeros(0, np.int64), *(begins[int(m["shard"][0])] + m["asked"].astype(np.int64) for m in messages if len(m["asked"]))])]


def same_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, keeping theirs, and where each run of them begins."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(keys) else np.zeros(0, np.int64)
