"""Money text to decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits, optionally a point and up to two decimals.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]{0,2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_price(text) -> Column:
    """``DECIMAL(12,2)`` when the text is a plain decimal number, else null."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(12,2)"))
