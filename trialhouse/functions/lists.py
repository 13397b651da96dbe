"""Pipe-separated list fields and the parts read from their items.

A list is split on ``|`` only.  Each item loses U+0020 spaces at both ends (a
no-break space or a line break stays), empty items are kept as ``''``, and a
NULL list has no items.  So ``a||b`` gives ``a``, ``''``, ``b`` and a
trailing pipe gives a final ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = r"[|]"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_spaces(col: Column | str) -> Column:
    """Remove U+0020 spaces (only those) from both ends."""
    return F.trim(_as_col(col), F.lit(" "))


def list_items(col: Column | str) -> Column:
    """Array of the list's items, spaces stripped; NULL for a NULL list.

    An empty text also gives NULL, so that it yields no item rather than one
    empty item.
    """
    c = _as_col(col)
    parts = F.split(F.when(c != F.lit(""), c), LIST_SEPARATOR, -1)
    return F.transform(parts, strip_spaces)


def item_category(item: Column | str) -> Column:
    """Text before the first colon, or the whole item; not trimmed again."""
    return F.substring_index(_as_col(item), ":", 1)


def item_country(item: Column | str) -> Column:
    """Text after the last comma (whole item if none), spaces stripped.

    The empty item has no country (NULL).
    """
    c = _as_col(item)
    return F.when(c != F.lit(""), strip_spaces(F.substring_index(c, ",", -1)))
