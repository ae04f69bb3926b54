"""Tokens of free request text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Lower-cased runs of letters and digits, in order; null for null text."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), F.lit(0)), F.lower)


def place_name(text) -> Column:
    """A name's tokens joined by single spaces: how places are compared."""
    return F.array_join(tokens(text), " ")
