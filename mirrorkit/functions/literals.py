"""MySQL literals as Spark column expressions: writing them and reading them back.

All of it is built from regex, replace, split and array functions, so it runs in the
JVM next to the scan. Patterns use possessive quantifiers: a backtracking pattern for
quoted text overflows the regex engine's stack on long values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# A quoted MySQL string literal, backslash escapes included.
QUOTED = r"'(?:[^'\\]++|\\.)*+'"
# One parenthesised row tuple of an INSERT statement.
TUPLE = r"\((?:" + QUOTED + r"|[^'()]++)*+\)"
# One value inside a tuple: a quoted literal, possibly with a prefix such as X for hex
# text, or a bare token such as NULL or a number.
VALUE = r"(?s)(?:[^',]++)?" + QUOTED + r"|[^',]++"
# A whole multi-row INSERT statement on one line, ending with its semicolon.
FULL_INSERT = r"(?s)^INSERT INTO `[^`]+` VALUES " + TUPLE + r"(?:," + TUPLE + r")*+;\s*$"
# Dates MySQL writes for "no date".
ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00")

# Characters written as backslash escapes on export, backslash first so that escapes
# added later are not escaped again: backslash, quote, double quote, newline, carriage
# return, NUL, Ctrl-Z.
EXPORT_ESCAPES = [("\\", "\\\\"), ("'", "\\'"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"),
                  ("\x00", "\\0"), ("\x1a", "\\Z")]

# Escapes decoded on import, by the character after the backslash: \0 NUL, \' quote,
# \" double quote, \b backspace, \n newline, \r carriage return, \t tab, \Z Ctrl-Z.
# Any other escaped character stands for itself; \\ is handled by splitting on it.
IMPORT_ESCAPES = [("0", "\x00"), ("'", "'"), ('"', '"'), ("b", "\x08"), ("n", "\n"),
                  ("r", "\r"), ("t", "\t"), ("Z", "\x1a")]


def escape_text(c: Column) -> Column:
    """Text with MySQL's backslash escapes, ready to be put between single quotes."""
    for raw, escaped in EXPORT_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def _unescape_piece(p: Column) -> Column:
    for ch, value in IMPORT_ESCAPES:
        p = F.replace(p, F.lit("\\" + ch), F.lit(value))
    return F.regexp_replace(p, r"(?s)\\(.)", "$1")


def unescape_text(c: Column) -> Column:
    """Decode backslash escapes of the inside of a quoted literal.

    The text is split on escaped backslashes first, so that an escaped backslash
    followed by ``n`` is never mistaken for an escaped newline.
    """
    pieces = F.split(c, r"\\\\", -1)
    decoded = F.array_join(F.transform(pieces, _unescape_piece), "\\")
    return F.when(F.instr(c, "\\") > 0, decoded).otherwise(c)


def literal_text(raw: Column) -> Column:
    """The text a dump value stands for: null for bare NULL, quotes removed, unescaped."""
    quoted = raw.startswith("'")
    inner = F.substring(raw, F.lit(2), F.length(raw) - F.lit(2))
    return (F.when(raw.isNull() | (raw == "NULL"), F.lit(None).cast("string"))
            .when(quoted, unescape_text(inner))
            .otherwise(F.trim(raw)))


def _bare_text(raw: Column) -> Column:
    """Like ``literal_text`` for values that never hold escapes (numbers, dates)."""
    quoted = raw.startswith("'")
    inner = F.substring(raw, F.lit(2), F.length(raw) - F.lit(2))
    return (F.when(raw.isNull() | (raw == "NULL"), F.lit(None).cast("string"))
            .when(quoted, inner).otherwise(F.trim(raw)))


def typed_value(raw: Column, dtype: DataType) -> Column:
    """A dump value converted to ``dtype``; null where it does not convert."""
    if isinstance(dtype, StringType):
        return literal_text(raw)
    if isinstance(dtype, BinaryType):
        is_hex = raw.rlike(r"^(?:[xX]'[0-9A-Fa-f]*'|0x[0-9A-Fa-f]*)$")
        digits = F.regexp_extract(raw, r"^(?:[xX]'|0x)([0-9A-Fa-f]*)'?$", 1)
        return (F.when(raw.isNull() | (raw == "NULL"), F.lit(None).cast("binary"))
                .when(is_hex, F.unhex(digits))
                .otherwise(F.encode(literal_text(raw), "UTF-8")))
    text = _bare_text(raw)
    if isinstance(dtype, (DateType, TimestampNTZType, TimestampType)):
        text = F.when(~text.isin(*ZERO_DATES), text)
        return text.try_cast(dtype)
    if isinstance(dtype, BooleanType):
        return text.try_cast("int").cast("boolean")
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.from_json(literal_text(raw), dtype)
    return text.try_cast(dtype)


def value_is_bad(raw: Column, dtype: DataType) -> Column:
    """True where a non-null dump value does not convert to ``dtype``."""
    if isinstance(dtype, StringType):
        return F.lit(False)
    present = raw.isNotNull() & (raw != "NULL")
    if isinstance(dtype, (DateType, TimestampNTZType, TimestampType)):
        present = present & ~_bare_text(raw).isin(*ZERO_DATES)
    return present & typed_value(raw, dtype).isNull()


def mysql_literal(c: Column, dtype: DataType) -> Column:
    """The MySQL literal of a value of ``dtype``; NULL for null.

    NaN and infinite doubles have no MySQL value, so exporting one fails the job.
    """
    if isinstance(dtype, StringType):
        text = F.concat(F.lit("'"), escape_text(c), F.lit("'"))
    elif isinstance(dtype, BooleanType):
        text = F.when(c, F.lit("1")).otherwise(F.lit("0"))
    elif isinstance(dtype, (DoubleType, FloatType)):
        bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
        text = F.when(bad, F.raise_error(F.lit("NaN or infinite value has no MySQL literal"))
                      ).otherwise(c.cast("string"))
    elif isinstance(dtype, DecimalType):
        text = c.cast("string")
    elif isinstance(dtype, (DateType, TimestampNTZType)):
        # Wall-clock text, microseconds kept, independent of the session time zone.
        text = F.concat(F.lit("'"), c.cast("string"), F.lit("'"))
    elif isinstance(dtype, TimestampType):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))
    elif isinstance(dtype, BinaryType):
        text = F.concat(F.lit("X'"), F.hex(c), F.lit("'"))
    elif isinstance(dtype, (ArrayType, MapType, StructType)):
        text = F.concat(F.lit("'"), escape_text(F.to_json(c)), F.lit("'"))
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("NULL")).otherwise(text)


def tuple_text(columns: list[tuple[str, DataType]]) -> Column:
    """``(v1,v2,...)`` for one row, values in column order, no spaces."""
    return F.concat(F.lit("("), F.concat_ws(",", *[mysql_literal(F.col(n), t) for n, t in columns]),
                    F.lit(")"))
