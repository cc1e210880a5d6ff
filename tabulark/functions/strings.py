"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters removed from both ends of census string values: the blank left by
# the ", " field separator and the '.' ending test-file targets.
CENSUS_STRIP_CHARS = " ."


def strip_chars(column: Column | str, chars: str = CENSUS_STRIP_CHARS) -> Column:
    """Remove every leading and trailing character that is in ``chars``.

    ``chars`` is a set, not a prefix; a blank is always part of it. Inner
    characters stay, NULL stays NULL and an all-stripped value becomes ''.
    """
    if " " not in chars:
        chars = chars + " "
    col = F.col(column) if isinstance(column, str) else column
    return F.btrim(col, F.lit(chars))


def trim_blanks(column: Column | str) -> Column:
    """Remove blanks (spaces only) from both ends."""
    return strip_chars(column, " ")
