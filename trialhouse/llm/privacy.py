"""Replacing personal data in texts by consistent surrogates.

Every detected entity is read in a canonical form (digits of a number, address and
name without case and with composed letters) and sent through a keyed permutation of all entities
of the same kind and shape. So one entity has one surrogate wherever and however
it is written, two entities never share one, and none keeps its own: the
permutation is a conjugated shift, which has no fixed point. No table of
entities is gathered, and the same key gives the same surrogates in every run.

Surrogates keep the type and format: grouping and country code of telephone
numbers, valid or invalid check digits of cards, letter case, script, and the
title and last letter of names, which carry the gender in Latin, Cyrillic and Greek.

A name is recognized after a title, after words that introduce one, or where the text
has an address made of its parts.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trialhouse.llm.texts import slices

#: Titles that announce a name, in the languages of the corpus.
TITLES = "Mr Mrs Ms Miss Dr Prof Sir Madam Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Don Doña Г-н Г-жа Κύριος Κυρία".split()
_TITLES = {title.lower() for title in TITLES}
#: Words that introduce a name, in the languages of the corpus.
INTRODUCTIONS = ["[Mm]y name is", "Dear", "[Mm]ein Name ist", "[Ii]ch heiße", "[Jj]e m['’]appelle", "[Mm]e llamo", "[Mm]i nombre es", "[Мм]еня зовут", "[Μμ]ε λένε", "Name:", "Nom:", "Nombre:", "Имя:"]
_PART = r"\p{Lu}\p{M}*(?:\p{Ll}\p{M}*)+"
#: One part of a name, such as Berg, McDonald or O'Brien, or a word in a script without case.
_NAME = rf"(?:(?:\p{{Lu}}['’])?(?:{_PART})+|\p{{Han}}{{2,4}}|(?:(?!\p{{Han}})[\p{{Lo}}\p{{Georgian}}]\p{{M}}*){{2,}})"
_INITIALS = r"(?:\p{Lu}\.[ -]?)"
#: A whole word that can mention a name again, also in capitals.
MENTION = regex.compile(rf"(?<!\w)(?:{_NAME}|(?:\p{{Lu}}['’])?(?:\p{{Lu}}\p{{M}}*){{2,}})(?!\w)")
_HAN = regex.compile(r"\p{Han}+")
#: Letters that trade places within a name, by script and sound, so that it stays pronounceable.
ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáæèéêëìíîïòóôöœùúûü", "çñß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
_GROUP = {c: (i, letters.index(c)) for i, letters in enumerate(ALPHABETS) for c in letters}

#: Calling codes of countries, which start no other calling code.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
#: Follows an international number of plausible length: 11 digits from +1 and +7, 7 in two island states, else 8 to 15.
_LENGTH = r"(?<=\+(?:[17](?:[ ./()-]*\d){10}|(?![17])\d(?:[ ./()-]*\d){7,14}|6(?:83|90)(?:[ ./()-]*\d){4}))"
#: Round amounts such as +250 000 000.
_AMOUNT = r"\d{1,3}(?:[ .]?000)+(?![ .-]?\d)"

PATTERN = regex.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d))"
    rf"|(?P<phone>(?<![\w+])\+(?!{_AMOUNT})\d{{1,3}}[ .-]?(?:\(\d{{1,5}}\)|\d{{1,5}})(?:(?:[ .-]| ?/ ?)?\d{{2,5}}){{1,4}}(?!\w){_LENGTH}"
    r"|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w))"
    rf"|(?P<name>(?<=\b(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(INTRODUCTIONS)}) )(?!(?:{'|'.join(TITLES)})\b){_INITIALS}{{0,3}}{_NAME}(?:[ -]{_INITIALS}?{_NAME}){{0,2}})"
)
#: A text without any of these holds no entity; most texts have none.
_HINT = re.compile(r"@|\d\.\d|\d{3}[ .)-]\d|\d{12}|\+\d|\b(?:(?:" + "|".join(TITLES) + r")\.?|" + "|".join(INTRODUCTIONS) + ") ")


def canonical(text: str) -> str:
    """The form in which two spellings of one name or address are equal."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower())


@lru_cache(10_000)
def neighbours(letter: str) -> str:
    """The letters that ``letter``, in lower case, can trade places with, itself included.

    Letters outside ``ALPHABETS`` trade with those of their kind among the 64 code
    points around them, which belong to one script.
    """
    if letter in _GROUP:
        return ALPHABETS[_GROUP[letter][0]]
    kind = lambda c: (unicodedata.category(c), c.upper().lower() == c, len(c.upper()))
    begin = ord(letter) & ~63
    return "".join(c for c in map(chr, range(begin, begin + 64)) if c == letter or c not in _GROUP and c.lower() == c and kind(c) == kind(letter) and unicodedata.normalize("NFC", c) == c)


class Surrogates:
    """Keyed, format-preserving replacements."""

    def __init__(self, key: bytes):
        self.key = key
        self.replace = lru_cache(100_000)(self._replace)

    def permute(self, value: int, size: int, kind: str) -> int:
        """A keyed permutation of range(size) without fixed points, if size > 1."""
        if size < 2:
            return value
        return self._walk((self._walk(value, size, kind, True) + 1) % size, size, kind, False)

    def _walk(self, value: int, size: int, kind: str, forward: bool) -> int:
        """A Feistel network over the next even number of bits, repeated until it lands in range."""
        half = (max(2, (size - 1).bit_length()) + 1) // 2
        mask = (1 << half) - 1
        while True:
            a, b = value >> half, value & mask
            for turn in range(6) if forward else range(5, -1, -1):
                if forward:
                    a, b = b, a ^ (self._digest(kind, turn, b) & mask)
                else:
                    a, b = b ^ (self._digest(kind, turn, a) & mask), a
            value = a << half | b
            if value < size:
                return value

    def _digest(self, kind: str, turn: int, value: int) -> int:
        return int.from_bytes(hmac.digest(self.key, f"{kind}:{turn}:{value}".encode(), hashlib.sha256), "big")

    def _shaped(self, text: str, kind: str, fixed: int = 0) -> str:
        """Letters and digits permuted within their kinds; other characters and the last ``fixed`` ones stay."""
        text = unicodedata.normalize("NFC", text)
        plain, value, size, places = text.lower(), 0, 1, []
        if len(plain) != len(text):
            plain = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for i, c in enumerate(plain[: len(plain) - fixed]):
            letters = "0123456789" if c in "0123456789" else neighbours(c) if c.isalpha() else ""
            if letters:
                value, size = value * len(letters) + letters.index(c), size * len(letters)
                places.append((i, letters))
        shape = list(plain)
        for i, letters in places:
            shape[i] = letters[0]
        value = self.permute(value, size, f"{kind}:{''.join(shape)}")
        out = list(plain)
        for i, letters in reversed(places):
            value, index = divmod(value, len(letters))
            out[i] = letters[index]
        return "".join(o.upper() if t.isupper() and len(o.upper()) == 1 else o for o, t in zip(out, text, strict=True))

    def _replace(self, kind: str, text: str) -> str:
        if kind in ("email", "name"):
            if kind == "email":
                local, _, domain = text.rpartition("@")
                host, _, top = domain.rpartition(".")
                return self._shaped(f"{local}@{host}", f"email.{top.lower()}") + f".{top}"
            return re.sub("[^ .-]+", lambda part: self._shaped(part[0], kind, int(len(part[0]) > 1 and canonical(part[0])[-1] in _GROUP)), text)
        if kind == "ip":
            value = self.permute(int.from_bytes(map(int, text.split("."))), 2**32, kind)
            return ".".join(map(str, value.to_bytes(4)))
        digits = re.sub(r"\D", "", text)
        kept = len(COUNTRY.match(digits)[0]) if kind == "phone" and text[0] == "+" else 0
        head, body = digits[:kept], digits[kept:]
        if kind == "card" and luhn(digits):
            new = f"{self.permute(int(body[:-1]), 10 ** (len(body) - 1), f'card{len(body)}'):0{len(body) - 1}}"
            new += next(c for c in "0123456789" if luhn(new + c))
        else:
            new = body
            while new == body or kind == "card" and luhn(new):
                new = f"{self.permute(int(new), 10 ** len(body), f'{kind}{head}/{len(body)}'):0{len(body)}}"
        left = iter(head + new)
        return "".join(next(left) if c.isdecimal() else c for c in text)

    def rewrite(self, text: str) -> tuple[str, list[tuple[int, int, str]]]:
        """The text with surrogates, and start, end and kind of each entity in the given text.

        Checks that distinct entities of the text got distinct surrogates.
        """
        if not _HINT.search(text):
            return text, []
        out, at, found, used = [], 0, [], {}
        for start, end, kind in find_entities(text):
            entity = text[start:end]
            new = self.replace(kind, entity)
            if used.setdefault((kind, new), canonical(entity)) != canonical(entity):
                raise ValueError(f"two entities of kind {kind} have one surrogate")
            out += [text[at:start], new]
            at = end
            found.append((start, at, kind))
        return "".join([*out, text[at:]]), found


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity, in order and without overlaps.

    A name is recognized after a title or an introduction, or as two words that an
    address in the text joins (Anna Berg, anna.berg@...); every other mention of one of
    its parts in the text is an entity too, and parts next to each other are one.
    """
    found = [(*match.span(), match.lastgroup) for match in PATTERN.finditer(text)]
    names = {part for start, end, kind in found if kind == "name" for part in re.split("[ .-]+", canonical(text[start:end])) if len(part) > 1} - _TITLES
    owners = [set(re.split(r"[\W\d_]+", canonical(text[start:end]).split("@")[0])) for start, end, kind in found if kind == "email"]
    owners = [parts for parts in owners if sum(len(part) > 1 for part in parts) > 1]
    if not names and not owners:
        return found
    words = [(*match.span(), canonical(match[0])) for match in MENTION.finditer(text)]
    for (_, end, first), (start, _, last) in zip(words, words[1:], strict=False):
        if text[end:start] == " " and first != last and any(first in parts and last in parts for parts in owners):
            names |= {first, last}
    han = [name for name in names if _HAN.fullmatch(name)]
    if han:  # written without spaces, so a mention is no word of its own
        words = sorted([w for w in words if not _HAN.search(w[2])] + [(*m.span(), m[0]) for m in re.finditer("|".join(sorted(han, key=len, reverse=True)), text)])
    starts, ends, mentions = [start for start, *_ in found], [0, *(end for _, end, _ in found)], []
    for start, end, word in words:
        if word in names and ends[bisect_right(starts, start)] <= start:
            if mentions and text[mentions[-1][1] : start] in (" ", "-"):
                start = mentions.pop()[0]
            mentions.append((start, end, "name"))
    return sorted(found + mentions)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, entities) of ``docs`` (doc_id, text), with surrogates in the text.

    ``entities`` lists start, end (characters of the given text, end exclusive) and
    kind. A null text stays null and an empty one empty, both without entities. Equal
    texts are rewritten equally. Keep ``key`` secret: whoever has it can undo this.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for part in slices(batches):
            done = [surrogates.rewrite(t.decode("utf-8", "replace")) for t in part["text"].to_pylist()]
            entities = [[{"start": a, "end": b, "kind": k} for a, b, k in found] for _, found in done]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([t for t, _ in done], pa.string()), pa.array(entities, pa.list_(entity)), part["missing"]], ["doc_id", "text", "entities", "missing"])

    entity = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(coalesce(text, '') as binary) text", "text is null missing")
    out = texts.mapInArrow(rewrite, "doc_id long, text string, entities array<struct<start:long,end:long,kind:string>>, missing boolean")
    return out.selectExpr("doc_id", "if(missing, null, text) text", "entities")


def rewrite_rows(docs: DataFrame, key: bytes) -> DataFrame:
    """The rows of ``docs``, with all their columns, with surrogates in ``text``."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for part in slices(batches):
            texts = [t if t is None else surrogates.rewrite(t)[0] for t in part["text"].to_pylist()]
            place = part.schema.get_field_index("text")
            yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return docs.mapInArrow(rewrite, docs.schema)


def surrogate_texts(docs: DataFrame, key: bytes) -> DataFrame:
    """Every document with surrogates for its personal data and the number of entities."""
    return replace_personal_data(docs, key).selectExpr("doc_id", "text", "cast(size(entities) as long) n_entities", "entities")
