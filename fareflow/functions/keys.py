"""Parts of a request key.

A request key is origin code (3), destination code (3), departure date
``yyyy-MM-dd`` (10), passenger count, ``true``/``false`` stopover flag and the
request's arrival in epoch nanoseconds, written with no separator, for
example ``CDGMAD2026-08-202false1769904811401116767``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAIL = r"(true|false)([0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_flag(key) -> Column:
    """The ``true``/``false`` right before the digits ending the key, else null."""
    flag = F.regexp_extract(_col(key), _TAIL, 1)
    return F.when(flag != "", flag)


def key_received_ns(key) -> Column:
    """The digits ending the key after the flag, as epoch nanoseconds (null if absent)."""
    digits = F.regexp_extract(_col(key), _TAIL, 2)
    return F.when(digits != "", digits).try_cast("decimal(38,0)").try_cast("bigint")


def key_passengers(key) -> Column:
    """Digits between the date (characters 7 to 16) and the flag."""
    digits = F.regexp_extract(_col(key), r"^.{16}([0-9]+)(true|false)[0-9]+\z", 1)
    return F.when(digits != "", digits).try_cast("int")


def key_origin(key) -> Column:
    """First three characters: the requested origin airport code."""
    return F.substring(_col(key), 1, 3)


def ns_to_timestamp(ns) -> Column:
    """Epoch nanoseconds to a timestamp, truncated to microseconds."""
    exact = _col(ns).cast("decimal(20,0)") / F.lit(1000)
    return F.timestamp_micros(F.floor(exact).cast("bigint"))
