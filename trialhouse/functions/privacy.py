"""Personal information in free text: e-mail addresses, phone numbers, names.

Redaction replaces each match by a placeholder, so the text stays readable
and no personal value reaches the warehouse.  The patterns are deliberately
conservative: a name is
recognised only after a title such as ``Dr.`` or ``Prof.``, and a phone number
only in a form no date or identifier takes: with a leading ``+``, with an area
code in parentheses, or after ``tel``, ``phone`` or ``fax``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = (
    r"(?i)(?:\b(?:tel|phone|fax)\b[.:]?\s*\+?[0-9][0-9 ().-]{6,}[0-9]"
    r"|\+[0-9][0-9 ().-]{7,}[0-9]"
    r"|\([0-9]{2,4}\) ?[0-9][0-9 .-]{5,}[0-9])"
)
TITLED_NAME = r"\b(Dr|Prof|Mr|Mrs|Ms)\.? [A-Z][\p{L}'-]+( [A-Z][\p{L}'-]+)?"

# (pattern, placeholder), applied in this order.
REDACTIONS = (
    (EMAIL, "[email]"),
    (TITLED_NAME, "[name]"),
    (PHONE, "[phone]"),
)


def may_be_personal(c: Column) -> Column:
    """False only for texts in which no pattern matches, which are most.

    Every address holds an ``@``, and a search for that is much quicker than
    the pattern, which starts anew at every letter.
    """
    return F.contains(c, F.lit("@")) | c.rlike(TITLED_NAME) | c.rlike(PHONE)


def redact_text(col: Column | str) -> Column:
    """The text with e-mail addresses, titled names and phone numbers masked."""
    c = F.col(col) if isinstance(col, str) else col
    out = c
    for pattern, placeholder in REDACTIONS:
        out = F.regexp_replace(out, pattern, placeholder)
    return F.when(may_be_personal(c), out).otherwise(c)


def personal_matches(col: Column | str) -> Column:
    """How many personal values the text holds (0 for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.lit(0)
    for pattern, _ in REDACTIONS:
        total = total + F.size(F.regexp_extract_all(c, F.lit(pattern), 0))
    return F.when(may_be_personal(c), total).otherwise(0)


def secret_column(spark: SparkSession, key: bytes) -> Column:
    """A secret as a column that shows in no plan, log or event: it is looked up from a one-row table when tasks start."""
    return spark.createDataFrame([(bytearray(key),)], "secret binary").select("secret").scalar()


def encrypt_text(col: Column | str, key: Column) -> Column:
    """The text encrypted with AES-GCM, as Base64 without line breaks: nonce, encrypted text and tag.

    Each value gets a random nonce, so equal texts look different. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.base64(F.aes_encrypt(c.cast("binary"), key, F.lit("GCM"))), "\r\n", "")


def decrypt_text(col: Column | str, key: Column) -> Column:
    """The text that ``encrypt_text`` was given; an error if the key is wrong or the value was altered."""
    c = F.col(col) if isinstance(col, str) else col
    return F.aes_decrypt(F.unbase64(c), key, F.lit("GCM")).cast("string")
