"""Column helpers for text cleaning, kept JVM-side so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around names, emails and method names: space, tab, CR, LF,
# vertical tab and form feed.
_EDGE_SPACE = r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, keeping inner characters as they are."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def norm_email(c: Column) -> Column:
    """An email compared without case and surrounding white space."""
    return F.lower(strip_ws(c))


def digits_only(c: Column) -> Column:
    """Keep only the digits of a phone number; empty results become null."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)
