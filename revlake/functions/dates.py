"""Date handling that does not depend on the session time zone.

Versions are epoch seconds and their calendar dates are UTC dates, so they are
derived with integer arithmetic on the epoch day instead of going through a
session-zoned timestamp.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run date as typed by an operator: four-digit year, then month and day with
# one or two digits each, separated by '-', perhaps in white space.
RUN_DATE_PATTERN = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_run_date(c: Column | str) -> Column:
    """The DATE a typed run date names, or null when it is not a real date.

    Surrounding white space is ignored, zero padding is optional
    (``2024-4-1`` and ``2024-04-01`` agree) and impossible dates such as
    ``2023-13-45`` or ``2024-02-30`` give null.
    """
    text = _col(c)
    return F.when(text.rlike(RUN_DATE_PATTERN), text.try_cast("date"))


def parse_run_date_text(text: str | None) -> date | None:
    """Python twin of :func:`parse_run_date` for dates typed by a caller."""
    if text is None:
        return None
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text.strip(" \t\n\v\f\r"))
    if not match:
        return None
    try:
        return date(int(match[1]), int(match[2]), int(match[3]))
    except ValueError:
        return None


def ingest_date(year: Column | str = "ingest_year", month: Column | str = "ingest_month",
                day: Column | str = "ingest_day") -> Column:
    """The DATE of three integer partition values, null if they form no real date."""
    canonical = F.concat_ws(
        "-",
        F.lpad(_col(year).cast("string"), 4, "0"),
        F.lpad(_col(month).cast("string"), 2, "0"),
        F.lpad(_col(day).cast("string"), 2, "0"),
    )
    valid = (
        _col(year).between(1, 9999)
        & _col(month).between(1, 12)
        & _col(day).between(1, 31)
    )
    return F.when(valid, F.try_to_date(canonical, "yyyy-MM-dd"))


def date_of_epoch(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def epoch_of_date(c: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a DATE."""
    return F.unix_date(_col(c)).cast("long") * SECONDS_PER_DAY


def timestamp_of_epoch(c: Column | str) -> Column:
    """TIMESTAMP (an instant) of epoch seconds; null stays null."""
    return F.timestamp_seconds(_col(c))
