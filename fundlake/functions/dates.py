"""Calendar helpers on date and timestamp columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(ts: Column) -> Column:
    """The calendar date of a timestamp (wall clock, no time-zone shift)."""
    return F.to_date(ts)


def month_label(d: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def is_month_end(d: Column) -> Column:
    """True when the date is the last calendar day of its month."""
    return d == F.last_day(d)


def month_index(d: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def label_of_month_index(idx: Column) -> Column:
    """'YYYY-MM' of a month index made by :func:`month_index`."""
    return F.format_string(
        "%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int")
    )
