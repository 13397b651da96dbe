"""Shared steps of the text operators: reading texts in bounded slices, hashing words.

Texts reach Python as UTF-8 bytes. ``bytes.split()`` cuts at exactly the ASCII
white space ``[\\x20\\x09-\\x0D]`` and ``bytes.lower()`` changes A-Z alone, which
is the word definition all operators here share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
#: Lower-cases A-Z, keeps a-z, 0-9 and all bytes of non-ASCII characters, blanks the rest.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def keyed_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text as bytes), with a null text read as an empty one."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(begin, end - begin)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that nearby inputs end far apart."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def word_hashes(texts: list[bytes], lower: bool, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """64-bit hashes of all words of the texts in order, and where each text's words begin.

    The second array has one entry more than there are texts. Equal words have
    equal hashes everywhere; different words collide with a chance of about 2**-60.
    For each number in ``prefixes`` follows an array with the hashes of the words' first
    bytes, as many as it says, and 0 for words that are no longer than that.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    shift = powers(_BASE_INVERSE, len(data))[starts]
    begins = 1 + np.cumsum([0, *(len(t) + 1 for t in texts)])
    parts = [np.where(starts + n < ends, mix((sums[np.minimum(starts + n, ends)] - sums[starts]) * shift + np.uint64(n)), np.uint64(0)) for n in prefixes]
    return mix((sums[ends] - sums[starts]) * shift), np.searchsorted(starts, begins), *parts


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words, empty if there are fewer words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * powers(_BASE_INVERSE, len(words) - n + 1))


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def filter_rows(docs: DataFrame, judge: Callable[[], Callable[[list[bytes]], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is judged worth keeping.

    ``judge`` is called once per task and returns the judge of texts; it gets null as
    an empty text.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judged = judge()
        for part in slices(batches):
            yield part.filter(pa.array(judged([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()]), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
