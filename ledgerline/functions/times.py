"""Oracle display-form timestamps, as exported by the POS database.

The form is ``DD-M月 -YY HH.MI.SS.FFFFFFFFF 上午|下午``: a 12-hour clock with a
Chinese a.m./p.m. marker, a month number followed by 月, and a two-digit year.
The space after 月 is optional (months 10-12 are exported without it) and the
fraction may have any number of digits; it is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, month (with 月 and an optional space), two-digit year, hour, minute,
# second, fraction, then 上午 (a.m.) or 下午 (p.m.).
ORACLE_TIME = r"[0-9]{2}-[0-9]{1,2}月 ?-[0-9]{2} [0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]+ (上午|下午)"
PM_MARKER = "下午"


def oracle_time_parts(col: Column | str, base_year: int = 2000) -> dict[str, Column]:
    """Columns describing the Oracle time found in ``col``.

    Returns ``matched`` (the text holds the form), ``ts`` (the TIMESTAMP_NTZ it
    denotes, NULL when it is no real time) and ``valid``. A real time has month
    1-12, a day that exists in that month, hour 0-12 and minutes and seconds
    0-59. Hour 12 a.m. is midnight; p.m. adds twelve hours.
    """
    c = F.col(col) if isinstance(col, str) else col
    found = F.regexp_extract(c, ORACLE_TIME, 0)
    matched = F.when(c.isNotNull(), found != "")
    nums = F.split(found, "[^0-9]+")
    day = F.get(nums, 0).try_cast("int")
    month = F.get(nums, 1).try_cast("int")
    year = F.get(nums, 2).try_cast("int") + F.lit(base_year)
    hour12 = F.get(nums, 3).try_cast("int")
    minute = F.get(nums, 4).try_cast("int")
    second = F.get(nums, 5).try_cast("int")
    hour = hour12 % 12 + F.when(found.endswith(PM_MARKER), 12).otherwise(0)
    in_range = (
        month.between(1, 12)
        & hour12.between(0, 12)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    ts = F.when(
        matched & in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )
    valid = F.when(matched, ts.isNotNull())
    return {"matched": matched, "ts": ts, "valid": valid}


def oracle_time_text(ts: Column) -> Column:
    """The ``yyyy-MM-dd HH:mm:ss`` text of a parsed time."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Year, month, day, hour (0-23) and day of week (Sunday 1 to Saturday 7)."""
    return {
        "f_year": F.year(ts),
        "f_month": F.month(ts),
        "f_day": F.dayofmonth(ts),
        "f_week": F.dayofweek(ts),
        "f_hour": F.hour(ts),
    }


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` for TIMESTAMP_NTZ columns, independent of time zone.

    The difference of two zone-less timestamps is a day-time interval; its
    fields are summed directly, so no session time zone (and no daylight-saving
    shift) enters the result.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    iv = e - s
    seconds = (
        F.extract(F.lit("DAY"), iv).cast("bigint") * 86400
        + F.extract(F.lit("HOUR"), iv).cast("bigint") * 3600
        + F.extract(F.lit("MINUTE"), iv).cast("bigint") * 60
    )
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("bigint")
