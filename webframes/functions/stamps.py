"""Numeric parse stamps of link records, computed without the session zone.

The stamp fields come from epoch arithmetic on the instant, so the result is
the UTC wall clock whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fields(ts):
    t = F.col(ts) if isinstance(ts, str) else ts
    secs = F.floor(F.unix_micros(t) / F.lit(1_000_000))
    day = F.floor(secs / F.lit(86400))
    sod = secs - day * 86400
    date = F.date_from_unix_date(day.cast("int"))
    return (F.year(date).cast("long"), F.month(date).cast("long"), F.dayofmonth(date).cast("long"),
            F.floor(sod / 3600), F.floor((sod % 3600) / 60), sod % 60)


def parse_stamp(ts) -> Column:
    """yyyyMMddHHmmss digits of the UTC time, read as a number."""
    y, mo, d, h, mi, s = _fields(ts)
    return (y * 10**10 + mo * 10**8 + d * 10**6 + h * 10**4 + mi * 100 + s).cast("long")


def legacy_stamp(ts) -> Column:
    """The old parser's stamp: 12-hour clock (01-12) and the month written
    again where the minutes belong (pattern yyyyMMddhhMMss)."""
    y, mo, d, h, _mi, s = _fields(ts)
    h12 = (h + 11) % 12 + 1
    return (y * 10**10 + mo * 10**8 + d * 10**6 + h12 * 10**4 + mo * 100 + s).cast("long")
