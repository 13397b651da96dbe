"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton accepts exactly the token sequences that the merge rules produce.
It starts with one state that loops over all bytes. Each merge ``u v -> w``, in
order, adds one gadget: the state behind ``u`` loses its arc ``v``, every state
that has an arc ``u`` gains an arc ``w``, and ``w`` leads to a copy of the state
behind ``v``. There is one state per token, named by the token just read. A
state's arcs are kept as the gadgets that made them and worked out when first
used, as written out they would be billions.

A word has one accepted path. It is found from left to right by keeping, for each
position, the token that ends there; decoding joins the arcs' labels.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.texts import keyed_texts, lists, slices

#: How the byte-level tokenizer cuts a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose tokens a task remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """States, arcs and labels compiled from a tokenizer's vocabulary and merges."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.labels = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            self.labels[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            self.labels[i] = token.encode()
        self.special = special
        size = len(self.labels)
        self.left, self.right, self.born = [0] * size, [0] * size, [-1] * size
        self.lost: dict[tuple[int, int], int] = {}
        self.ids = {self.labels[i]: i for i in vocab.values() if len(self.labels[i]) == 1}
        for order, merge in enumerate(spec["model"]["merges"]):
            u, v = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(order, vocab[u], vocab[v], vocab[u + v])
        self.longest = max(map(len, self.ids))
        self.arcs: dict[tuple[int, int], bool] = {}

    def _add_gadget(self, order: int, u: int, v: int, w: int) -> None:
        self.lost[u, v] = order
        if self.labels[w] not in self.ids:
            self.ids[self.labels[w]] = w
            self.left[w], self.right[w], self.born[w] = u, v, order

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that names ``state``."""
        key = (state, token)
        if (known := self.arcs.get(key)) is not None:
            return known
        before, found = len(self.lost), True
        while True:
            if self.lost.get((state, token), before) < before:
                found = False
                break
            if self.born[token] >= self.born[state]:
                if self.born[token] < 0:
                    break
                before, token = self.born[token] + 1, self.left[token]
            else:
                before, state = self.born[state], self.right[state]
        if len(self.arcs) > 2_000_000:
            self.arcs.clear()
        self.arcs[key] = found
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens on the one accepted path that spells the word.

        Tries the longest arc first. A position from which no arc leads on is dead
        for good, as only one sequence of tokens leads to it.
        """
        ids, has_arc, longest, size = self.ids, self.has_arc, self.longest, len(word)
        dead, path, at, step = bytearray(size + 1), [], 0, min(longest, size)
        while at < size:
            while step:
                if not dead[at + step]:
                    token = ids.get(word[at : at + step])
                    if token is not None and (not path or has_arc(path[-1], token)):
                        break
                step -= 1
            if step:
                path.append(token)
                at += step
                step = min(longest, size - at)
            else:
                dead[at] = 1
                step = len(self.labels[path.pop()])
                at -= step
                step -= 1
        return path


class _Words(dict):
    """Packed token ids of words with the given text before them, filled on first use."""

    def __init__(self, automaton: TokenAutomaton, before: str = ""):
        super().__init__()
        self.automaton, self.before = automaton, before
        self.split = regex.compile(WORD_PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        ids = [i for word in self.split(self.before + piece) for i in self.automaton.encode_word(word.encode())]
        packed = np.array(ids, np.int32).tobytes()
        if len(piece) <= 64:
            self[piece] = packed
        return packed


class TextEncoder:
    """Encodes whole texts, remembering the words seen."""

    def __init__(self, tokenizer_json: str):
        self.automaton = TokenAutomaton(tokenizer_json)
        self.words, self.spaced = _Words(self.automaton), _Words(self.automaton, " ")
        special = self.automaton.special
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.space_run = re.compile(r" \s| $")

    def encode(self, text: str) -> bytes:
        """The text's token ids as packed 32-bit integers."""
        if self.marks and self.marks.search(text):
            special = self.automaton.special
            return b"".join(np.int32(special[p]).tobytes() if p in special else self._plain(p) for p in self.marks.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if len(self.words) + len(self.spaced) > REMEMBERED_WORDS:
            self.words.clear()
            self.spaced.clear()
        if self.space_run.search(text):
            return b"".join(map(self.words.__getitem__, self.words.split(text)))
        # A space before a character other than white space always begins a word.
        first, *others = text.split(" ")
        return self.words[first] + b"".join(map(self.spaced.__getitem__, others))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids array<int>) of every text of (doc_id, text).

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library, read by
    the session. Its special tokens are recognised in texts. A null or empty text
    has no ids; repeated rows are encoded each; other columns are not read.
    """
    tokenizer = _read_tokenizer(docs, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer.value)
        for part in slices(batches):
            found = [encoder.encode(text.decode("utf-8", "replace")) for text in part["text"].to_pylist()]
            ids = np.frombuffer(b"".join(found), np.int32)
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists(ids, [len(f) // 4 for f in found], pa.int32())], ["doc_id", "ids"])

    return keyed_texts(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids spell as ``text``."""
    tokenizer = _read_tokenizer(encoded, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = TokenAutomaton(tokenizer.value).labels
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                texts = [b"".join(map(labels.__getitem__, ids.values.to_numpy().tolist())).decode("utf-8", "replace") for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def _read_tokenizer(df: DataFrame, path: str):
    """The vocabulary file as a broadcast text; it has the fixed size of a vocabulary."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    decoded = decode_ids(encode_texts(docs, tokenizer_path), tokenizer_path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
