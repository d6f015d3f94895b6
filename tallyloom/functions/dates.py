"""Date parsing and settlement month expressions.

Statement dates are unvalidated strings in day-first or year-first order. Months are represented as
a *month index*, ``12 * year + month - 1``, so that consecutive months differ by one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    unix_micros,
    when,
)

from tallyloom.functions.fields import CREDIT_CARD
from tallyloom.functions.text import SPACE_PATTERN, null_if_empty, strip

_INTEGER = rf"{SPACE_PATTERN}*+([+-]?[0-9]{{1,15}}){SPACE_PATTERN}*+"
# The year is the first hyphen-separated component if that has four characters, otherwise the
# third. The month is always the second.
_YEAR = rf"\A{SPACE_PATTERN}*+(?>(?=[^-]{{4}}-)|[^-]*+-[^-]*+-){_INTEGER}(?:-|\z)"
_MONTH = rf"\A[^-]*+-{_INTEGER}(?:-|\z)"
_INSTALLMENT_NUMBER = rf"\A{_INTEGER}/[^/]*+\z"
_MICROS_PER_DAY = 86_400_000_000


def _floor_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def _extract_integer(text: Column, pattern: str) -> Column:
    return null_if_empty(regexp_extract(text, pattern, 1)).cast("long")


def day_first(date: Column) -> Column:
    """Convert ``2025-03-09`` to ``09-03-2025``. Other formats are only stripped of whitespace."""
    return regexp_replace(strip(date), r"\A([^-]{4})-([^-]*+)-([^-]*+)\z", "$3-$2-$1")


def calendar_day(date: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``DD-MM-YYYY`` to a date, or null if it is not a valid date."""
    year_first = regexp_replace(
        date, r"\A([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "$3-$2-$1"
    )
    iso_date = regexp_substr(year_first, lit(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    return iso_date.try_cast("date")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        _floor_div(unix_micros(timestamp), _MICROS_PER_DAY).cast("int")
    )


def date_to_month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def period_to_month_index(period: Column) -> Column:
    """Convert an ``MM-YYYY`` period to a month index, or null if it is malformed."""
    month = substring(period, 1, 2).try_cast("int")
    year = substring(period, 4, 4).try_cast("int")
    return when(period.rlike(r"\A(0[1-9]|1[0-2])-[0-9]{4}\z"), year * 12 + month - 1)


def month_index_to_period(month_index: Column) -> Column:
    """Format a month index as ``MM-YYYY``; the inverse of :func:`period_to_month_index`."""
    return format_string(
        "%02d-%04d", pmod(month_index, lit(12)) + 1, _floor_div(month_index, 12)
    )


def settlement_month(date: Column, installment: Column, doc_type: Column) -> Column:
    """Return the month index in which a row is paid, or null if its year or month is unparseable.

    Every installment of a card purchase carries the purchase date, so installment ``n/m`` settles
    ``n - 1`` months later. The date is not validated: the day is ignored and month 13 rolls over
    to the next January. ``doc_type`` must already be cleaned.
    """
    purchase_month = (
        _extract_integer(date, _YEAR) * 12 + _extract_integer(date, _MONTH) - 1
    )
    installment_no = _extract_integer(
        when(doc_type == CREDIT_CARD, installment), _INSTALLMENT_NUMBER
    )
    return purchase_month + coalesce(installment_no, lit(1)) - 1


def settlement_period(month_index: Column) -> Column:
    """Format a :func:`settlement_month` as a ledger period. The year is not zero-padded."""
    padded_month = lpad((pmod(month_index, lit(12)) + 1).cast("string"), 2, "0")
    return concat(padded_month, lit("-"), _floor_div(month_index, 12).cast("string"))
