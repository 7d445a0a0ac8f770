"""Column expressions shared by the table builders and reports.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation. The one exception is ``nfc``: Spark has no
Unicode normaliser, so it is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space, exactly as stored.

    Nothing is trimmed or case-folded, and the result is NULL when either
    part is NULL (``concat`` semantics, unlike ``concat_ws``).
    """
    return F.concat(_col(first), F.lit(" "), _col(last))


def calendar_date(ts: ColumnOrName) -> Column:
    """The calendar day of a timestamp, with no time-zone shift for TIMESTAMP_NTZ."""
    return F.to_date(_col(ts))


def date_key(ts: ColumnOrName) -> Column:
    """``yyyymmdd`` as a 32-bit integer, e.g. 20240229.

    Arithmetic on the date parts rather than ``date_format`` keeps the key
    independent of the session time zone.
    """
    d = calendar_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Calendar quarter, year, month and day of the month, as INT columns."""
    d = calendar_date(ts)
    return {
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
    }


def month_start(ts: ColumnOrName) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(calendar_date(ts), "month")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Microseconds from ``start`` to ``end``; exact for TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(86_400_000_000.0)


def not_null_or_fail(c: ColumnOrName, message: str) -> Column:
    """The column itself, but raise ``message`` at run time on a NULL value."""
    col = _col(c)
    return F.when(col.isNull(), F.raise_error(F.lit(message))).otherwise(col)


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC), batch-wise over Arrow.

    Spark has no built-in Unicode normaliser, so this is the one vectorised
    Python helper; NULLs pass through.
    """
    return text.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def email_key(email: ColumnOrName) -> Column:
    """Email normalised for matching accounts.

    Surrounding white space removed, Unicode NFC form, lower case; NULL when
    the result is empty, so that empty addresses never link accounts.
    """
    stripped = F.regexp_replace(_col(email), r"(?U)^\s+|\s+$", "")
    key = F.lower(nfc(stripped))
    return F.when(F.length(key) > 0, key)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum of money amounts, exact and independent of row order.

    Amounts are summed as decimals with ten fractional digits and returned as
    DOUBLE, so the total does not depend on how rows are partitioned.
    """
    return F.sum(_col(amount).cast("decimal(38,10)")).cast("double")


def normalized_rating(rating: ColumnOrName) -> Column:
    """Film rating trimmed and upper-cased, ``UNRATED`` when NULL."""
    return F.coalesce(F.upper(F.trim(_col(rating))), F.lit("UNRATED"))
