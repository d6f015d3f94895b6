"""Amount parsing and aggregation. Positive values are charges, negative values are credits."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_substr,
    replace,
    translate,
    when,
)

from tallyloom.functions.text import strip

CURRENCY_SIGN = "R$"

_PLAIN_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DOT_THOUSANDS_PATTERN = r"\A[+-]?[0-9]{1,3}(?:\.[0-9]{3})++,[0-9]{2}\z"
_COMMA_THOUSANDS_PATTERN = r"\A[+-]?[0-9]{1,3}(?:,[0-9]{3})++\.[0-9]{2}\z"


def _strip_currency_and_spaces(amount: Column) -> Column:
    return strip(replace(replace(amount, lit(" ")), lit(CURRENCY_SIGN)))


def parse_amount(amount: Column) -> Column:
    """Parse a string like ``84.20`` or ``-R$ 1 084,20`` to a finite double, or null if invalid.

    A comma is always a decimal separator, so ``2.480,10`` is invalid; see :func:`grouped_amount`.
    The format is validated first because a cast also accepts ``nan``, ``7d`` and ``0x1p3``.
    """
    normalized = replace(_strip_currency_and_spaces(amount), lit(","), lit("."))
    parsed = regexp_substr(normalized, lit(_PLAIN_NUMBER)).try_cast("double")
    finite_value = nullif(nullif(parsed, lit(math.inf)), lit(-math.inf))
    # Adding zero normalizes -0 to 0, so that equal values hash and print identically.
    return finite_value + 0.0


def grouped_decimal_mark(amount: Column) -> Column:
    """Return the decimal separator of an amount that has thousands separators, otherwise null."""
    stripped = _strip_currency_and_spaces(amount)
    return when(stripped.rlike(_DOT_THOUSANDS_PATTERN), ",").when(
        stripped.rlike(_COMMA_THOUSANDS_PATTERN), "."
    )


def grouped_amount(amount: Column) -> Column:
    """Parse an amount with thousands separators, as detected by :func:`grouped_decimal_mark`."""
    cents = translate(_strip_currency_and_spaces(amount), ".,", "")
    return concat(cents, lit("e-2")).try_cast("double")


def is_finite(value: Column) -> Column:
    """Check that a value is finite, using a range predicate to allow Parquet data skipping.

    Spark orders NaN above infinity, so the range also excludes NaN.
    """
    return (value > -math.inf) & (value < math.inf)


def is_charge(value: Column) -> Column:
    return (value > 0) & (value < math.inf)


def is_credit(value: Column) -> Column:
    return (value < 0) & (value > -math.inf)


def sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0.0))


def total_spent(value: Column) -> Column:
    """Return an aggregate expression that sums the charges."""
    return sum_or_zero(when(is_charge(value), value))


def total_received(value: Column) -> Column:
    """Return an aggregate expression that sums the credits as a positive number."""
    return sum_or_zero(when(is_credit(value), -value))
