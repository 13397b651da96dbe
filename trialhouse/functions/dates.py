"""English date texts of registry exports.

Three layouts are read; the first that matches wins:

1. the text contains 1-2 digits, a comma, optional white space and 4 digits:
   ``March 4, 2021`` or ``March 4,2021`` (month name, day, comma, year);
2. the whole text is a word, one space and 4 digits: ``March 2021``, read as
   the first day of the month;
3. the whole text is a word, 4 digits and 1-2 digits, single-spaced:
   ``March 2021 4`` (month, year, day).

Month names are full English names in any letter case.  Anything else, ISO
dates included, reads as NULL.  A text that matches a layout but names no
calendar date (``February 30, 2022``, ``Feb 1, 2022``) is an error in strict
mode and NULL otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Guards, in the order they are tried.  \z anchors at the very end, since
# Java's $ would also accept a trailing line break.  Backslashes are doubled
# because the patterns travel inside Spark SQL string literals.
DAY_COMMA_YEAR_GUARD = r"\\d{1,2},\\s*\\d{4}"
MONTH_YEAR_GUARD = r"^[A-Za-z]+ \\d{4}\\z"
MONTH_YEAR_DAY_GUARD = r"^[A-Za-z]+ \\d{4} \\d{1,2}\\z"

# Layout 1 is rewritten to "month day year" before parsing, dropping the comma
# and any white space around it.
_DAY_COMMA_YEAR_PARTS = r"^\\s*([A-Za-z]+)\\s+(\\d{1,2}),\\s*(\\d{4})\\s*\\z"

# Spark datetime patterns of the three layouts; month names match in any case.
DAY_COMMA_YEAR_FORMAT = "MMMM d yyyy"
MONTH_YEAR_FORMAT = "MMMM yyyy"
MONTH_YEAR_DAY_FORMAT = "MMMM yyyy d"


def registry_date_sql(text: str, strict: bool = True) -> str:
    """Spark SQL expression reading the registry date held by the SQL expression ``text``.

    ``try_to_date`` gives NULL for an unknown month name, an impossible day or
    a text the pattern does not cover; in strict mode that is an error.
    """

    def checked(parsed: str) -> str:
        if not strict:
            return parsed
        return f"coalesce({parsed}, raise_error(concat('registry date names no calendar day: ', {text})))"

    first = checked(
        f"try_to_date(regexp_replace({text}, '{_DAY_COMMA_YEAR_PARTS}', '$1 $2 $3'), '{DAY_COMMA_YEAR_FORMAT}')"
    )
    second = checked(f"try_to_date({text}, '{MONTH_YEAR_FORMAT}')")
    third = checked(f"try_to_date({text}, '{MONTH_YEAR_DAY_FORMAT}')")
    return (
        f"CASE WHEN {text} RLIKE '{DAY_COMMA_YEAR_GUARD}' THEN {first} "
        f"WHEN {text} RLIKE '{MONTH_YEAR_GUARD}' THEN {second} "
        f"WHEN {text} RLIKE '{MONTH_YEAR_DAY_GUARD}' THEN {third} END"
    )


def parse_registry_date(col: str, strict: bool = True) -> Column:
    """Date of the registry date text in column ``col``; NULL if it follows no layout.

    The expression goes to Spark as SQL text: one call builds the whole
    decision tree, however many layouts and parts it holds.
    """
    return F.expr(registry_date_sql(f"`{col}`", strict))
