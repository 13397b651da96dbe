"""Safe lower-case identifiers for delivered file names and CSV headers.

The rule, in order: take the stem (the name after the last ``/``, without its
last ``.suffix`` when a dot follows the first character); lower-case it;
replace each run of white space or ``-`` by one ``_``; delete every character
that is not a Unicode letter, digit or ``_``; prefix ``t_`` unless the result
starts with ``a-z`` or ``_``.

``NCT Number`` -> ``nct_number``; ``Sponsor/Collaborators`` ->
``collaborators``; ``Dose 1.5`` -> ``dose_1``; ``2020 - data.csv`` ->
``t_2020_data``; ``_x`` -> ``_x``.

The rule exists twice: as a column expression for tables of names, and as a
Python function for the header of a single file, which is metadata read on the
driver.  Tests keep the two in step.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUFFIX = r"(?s)^(.+)\.[^.]*\z"
_SEPARATOR_RUN = r"(?U)[\s-]+"
_NOT_WORD = r"[^\p{L}\p{Nd}_]"
_GOOD_START = r"^[a-z_]"


def safe_identifier_col(col: Column | str) -> Column:
    """Identifier for each name in a column."""
    c = F.col(col) if isinstance(col, str) else col
    base = F.substring_index(c, "/", -1)
    stem = F.regexp_replace(base, _SUFFIX, "$1")
    s = F.regexp_replace(F.lower(stem), _SEPARATOR_RUN, "_")
    s = F.regexp_replace(s, _NOT_WORD, "")
    return F.when(s.rlike(_GOOD_START), s).otherwise(F.concat(F.lit("t_"), s))


def safe_identifier(name: str) -> str:
    """Identifier for one name (same rule as ``safe_identifier_col``)."""
    base = name.rsplit("/", 1)[-1]
    dot = base.rfind(".")
    stem = base[:dot] if dot > 0 else base
    s = regex.sub(r"[\s-]+", "_", stem.lower())
    s = regex.sub(_NOT_WORD, "", s)
    return s if regex.match(_GOOD_START, s) else "t_" + s


def safe_column_names(names: list[str]) -> list[str]:
    """Identifiers for a header; two headers mapping to one name is an error."""
    out = [safe_identifier(n) for n in names]
    seen: dict[str, str] = {}
    for raw, ident in zip(names, out):
        if ident in seen:
            raise ValueError(f"headers {seen[ident]!r} and {raw!r} both become column {ident!r}")
        seen[ident] = raw
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """The same rows with every column renamed by the identifier rule."""
    return df.toDF(*safe_column_names(df.columns))
