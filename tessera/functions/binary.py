"""Binary and numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import as_column


def decode_utf8(data) -> Column:
    """Decode UTF-8 bytes to text, replacing each maximal invalid byte sequence with U+FFFD.

    This is the Unicode recommended practice, the same as Python's
    ``bytes.decode("utf-8", errors="replace")``. Null stays null; empty bytes give ''.
    """
    return F.make_valid_utf8(as_column(data).cast("string"))


def byte_length(data) -> Column:
    """Number of bytes of a binary value; null counts 0."""
    return F.coalesce(F.octet_length(as_column(data)), F.lit(0)).cast("bigint")


def epoch_millis(ts) -> Column:
    """Milliseconds since the epoch of a timestamp (``timestamp_ntz`` is read as UTC)."""
    ts = as_column(ts)
    return F.unix_millis(ts.cast("timestamp"))


def hashed_unit_coordinate(row_id, first_hex_digit: int) -> Column:
    """A repeatable draw in [-1, 1) from a row id.

    Takes eight hex digits of the MD5 digest of the id written in decimal, starting at
    ``first_hex_digit`` (0-based), reads them as an unsigned integer, divides by 2^31 and
    subtracts 1. Unlike ``rand(seed)`` it does not depend on partitioning.
    """
    digest = F.md5(as_column(row_id).cast("string"))
    word = F.conv(F.substring(digest, first_hex_digit + 1, 8), 16, 10).cast("bigint")
    return word.cast("double") / F.lit(2.0 ** 31) - F.lit(1.0)


def uniform_draw(seed: int) -> Column:
    """A uniform draw in [-1, 1) per row from ``rand(seed)``. Repeatable only for the
    same partitioning; :func:`hashed_unit_coordinate` does not depend on it."""
    return F.rand(seed) * 2.0 - 1.0
