"""Canonical names for condition labels.

Registries spell COVID-19 and its virus in many ways.  The rules, tried in
order, match case-insensitively anywhere in the label:

* ``covid`` -> ``COVID-19``;
* ``sars``, any one character, ``cov``, anything, ``2`` -- or ``corona``,
  anything, ``virus`` -> ``SARS-CoV-2`` ("anything" includes line breaks);
* any other label stays as it is, case included.

So ``Coronavirus (COVID-19)`` is ``COVID-19`` and ``SARSCoV2`` is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pattern, canonical label) in the order they are tried.
CONDITION_RULES = (
    ("covid", "COVID-19"),
    ("(sars.cov.*2)|corona.*virus", "SARS-CoV-2"),
)


def canonical_condition(col: Column | str, rules=CONDITION_RULES) -> Column:
    """First rule whose pattern matches gives the label; otherwise the input."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for pattern, label in rules:
        cond = c.rlike("(?is)" + pattern)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return c if out is None else out.otherwise(c)
