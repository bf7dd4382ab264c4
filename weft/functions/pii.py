"""Masking of personal data and secrets with Java regular expressions.

Kinds are replaced one after another in the order below; every marker is free of
digits, '@' and '.', so a later pattern never matches inside an earlier marker and
redacting a redacted text changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

# (kind, pattern, replacement marker), applied in this order. A look ahead at the first character rejects most
# places of a text at once. An address starts where its run of characters does or, behind another address, at a
# sign that can't end one, so that a run without "@" isn't read again from each of its letters.
PII_RULES: list[tuple[str, str, str]] = [
    ("email", r"(?:(?<![A-Za-z0-9._%+-])|(?<=[A-Za-z0-9-])(?=[._%+]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "<EMAIL>"),
    ("secret", r"tok_live_[A-Za-z0-9]{16,}", "<SECRET>"),
    ("ip", rf"(?=[0-9])(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9.])", "<IP>"),
    ("id", r"(?=[0-9])(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])", "<ID>"),
    ("phone", r"(?=[0-9+(])(?<![0-9])(?:\+?[0-9]{1,3} )?(?:\([0-9]{3}\) )?[0-9]{3}-[0-9]{4}(?![0-9])", "<PHONE>"),
]


def redact(text: str | Column) -> tuple[Column, dict[str, Column]]:
    """The masked text and, per kind, the number of replacements made."""
    t = F.col(text) if isinstance(text, str) else text
    counts: dict[str, Column] = {}
    for kind, pattern, marker in PII_RULES:
        counts[kind] = F.regexp_count(t, F.lit(pattern)).cast("int")
        t = F.regexp_replace(t, pattern, marker)
    return t, counts
