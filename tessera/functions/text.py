"""Text column expressions. All are built-in Spark expressions, so they run inside
whole-stage code generation with no Python worker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import as_column

# Characters U+0000 to U+0020: what java.lang.String.trim() strips from both ends.
CONTROL_OR_SPACE = "[\\x{0000}-\\x{0020}]"


def tokens(line) -> Column:
    """Split a line into tokens at every single space (U+0020).

    Matches ``String.split(" ")`` in Java: an empty line gives ``[""]``; trailing spaces
    are dropped first, so a line of only spaces gives ``[]``; leading and inner empty
    tokens are kept (``" a  b"`` gives ``["", "a", "", "b"]``); tabs and other white
    space are not separators; a null line gives a null array.
    """
    line = as_column(line)
    stripped = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def tokens_without_empty(line) -> Column:
    """Like :func:`tokens`, with empty tokens removed (split on runs of spaces)."""
    return F.filter(tokens(line), lambda t: t != "")


def utf16_length(text) -> Column:
    """Length in UTF-16 code units, as ``String.length()`` counts it.

    A character outside the Basic Multilingual Plane counts 2, a combining mark 1.
    Spark's ``length`` counts code points, so it is not used here.
    """
    text = as_column(text)
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def trim_control(text) -> Column:
    """Strip characters U+0000 to U+0020 from both ends (``String.trim()``).

    Spark's ``trim`` removes spaces only and keeps tabs.
    """
    text = as_column(text)
    return F.regexp_replace(
        text, f"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+$", ""
    )


def is_blank(text) -> Column:
    """True for an empty line or a line of only spaces (U+0020); a tab is not blank."""
    return F.rtrim(as_column(text)) == ""


def contains_text(text, needle: str) -> Column:
    """Case-sensitive substring test; a null line gives null, which filters treat as false."""
    return as_column(text).contains(needle)


def text_or_null_word(value) -> Column:
    """Render a value as text the way string concatenation in Java does: null becomes 'null'."""
    return F.coalesce(as_column(value).cast("string"), F.lit("null"))


def key_value_label(key, value) -> Column:
    """'Key: k, Value: v', with nulls written as 'null'."""
    return F.concat(
        F.lit("Key: "), text_or_null_word(key), F.lit(", Value: "), text_or_null_word(value)
    )


def bracketed_pair(first, second) -> Column:
    """'[a,b]', the text form of a two-field row, with nulls written as 'null'."""
    return F.concat(
        F.lit("["), text_or_null_word(first), F.lit(","), text_or_null_word(second), F.lit("]")
    )


def name_label(name) -> Column:
    """'Name: x', with a null name written as 'null'."""
    return F.concat(F.lit("Name: "), text_or_null_word(name))


def parse_int(text, strict: bool = True) -> Column:
    """Text to a 32-bit integer, as ``Integer.parseInt``: an optional sign and decimal
    digits within range. Strict mode fails the query on anything else (null stays
    null); lenient mode gives null."""
    text = as_column(text)
    valid = text.rlike("^[+-]?[0-9]+$")
    value = F.when(valid, text.try_cast("int"))
    if not strict:
        return value
    return F.when(text.isNull(), F.lit(None).cast("int")).when(
        value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("not a 32-bit integer: "), text)).cast("int"))
