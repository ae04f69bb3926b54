"""UTC calendar parts of timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def truncate_micros(ts, step_micros: int) -> Column:
    """Round an instant down to a multiple of ``step_micros`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))


def utc_hour(ts) -> Column:
    """The instant rounded down to its whole UTC hour."""
    return truncate_micros(ts, _MICROS_PER_HOUR)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
