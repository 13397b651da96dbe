"""Stable integer keys derived from natural text.

Every key of the model is a pure function of its natural text, so any job can
compute a key in place instead of looking it up in a dimension.

Two forms exist, both ``bigint``:

* ``wide`` (the default): the first 15 hex digits of the MD5 of the text's
  UTF-8 bytes, a non-negative 60-bit integer.  About n^2 / 2^61 collisions
  are expected among n distinct texts: unlikely up to hundreds of millions,
  which is why the uniqueness checks keep running.
* ``int31``: the legacy 31-bit key, kept for matching keys already issued in
  that form.  With ``u`` the first 8 hex digits as an unsigned integer, the key
  is ``u`` below 2^31 and ``2^32 - u`` otherwise.  It collides already at tens
  of thousands of trials.

Link rows are keyed by the key of ``"<left key>:<right key>"`` in decimal.  In
``int31`` mode the two decimals are joined with no separator, as legacy link
keys were built, so that those can be matched too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "wide"
INT31 = "int31"
KEY_MODES = (WIDE, INT31)

_TWO_31 = 2**31
_TWO_32 = 2**32


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_key(col: Column | str, mode: str = WIDE) -> Column:
    """Key of a text column; NULL text gives a NULL key."""
    h = F.md5(_as_col(col))
    if mode == WIDE:
        return F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint")
    if mode == INT31:
        u = F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")
        return F.when(u < F.lit(_TWO_31), u).otherwise(F.lit(_TWO_32) - u)
    raise ValueError(f"unknown key mode {mode!r}; use one of {KEY_MODES}")


def pair_key(left: Column | str, right: Column | str, mode: str = WIDE) -> Column:
    """Key of a link row from the keys of its two parents."""
    sep = ":" if mode == WIDE else ""
    text = F.concat_ws(sep, _as_col(left).cast("string"), _as_col(right).cast("string"))
    return text_key(text, mode)
