"""Number parsing and rounding rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def round2(col: Column) -> Column:
    """Rounds to two places the way NumPy does: scale by 100, round half to even, scale back."""
    return F.rint(col * 100.0) / 100.0


def decimal_or_null(text: Column) -> Column:
    """The text read as a decimal number (``67`` and ``67.0`` give 67.0), else null."""
    ok = F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))
    return F.when(ok, text.try_cast("double"))


def integer_or_zero(text: Column) -> Column:
    """The text as a 64-bit integer, 0 for anything else (``-`` and ``12.5`` give 0)."""
    ok = F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))
    return F.coalesce(F.when(ok, text.try_cast("bigint")), F.lit(0).cast("bigint"))


def truncated_or_null(text: Column) -> Column:
    """A decimal number truncated toward zero (``0.364`` gives 0); null if absent or not a number."""
    value = decimal_or_null(text)
    return F.when(~F.isnan(value) & (F.abs(value) < 9.2e18), value.cast("bigint"))


def truncated_or_zero(text: Column) -> Column:
    """A decimal number truncated toward zero; 0 when empty, ``nan``, not numeric or absent."""
    return F.coalesce(truncated_or_null(text), F.lit(0).cast("bigint"))


def ratio(num: Column, den: Column, zero_over_zero=None) -> Column:
    """``num / den`` as a double with the zero cases of the weekly rates spelled out.

    ``0 / 0`` gives ``zero_over_zero`` (null by default); ``n / 0`` gives an infinity of the
    sign of ``n``.  No division is evaluated when ``den`` is zero, so ANSI mode never raises.
    """
    num_d = num.cast("double")
    den_d = den.cast("double")
    zero_case = F.lit(zero_over_zero).cast("double") if zero_over_zero is not None else F.lit(None).cast("double")
    return (
        F.when(den_d.isNull() | num_d.isNull(), F.lit(None).cast("double"))
        .when((den_d == 0) & (num_d == 0), zero_case)
        .when((den_d == 0) & (num_d > 0), F.lit(float("inf")))
        .when(den_d == 0, F.lit(float("-inf")))
        .otherwise(num_d / den_d)
    )


def round2_keep_infinite(col: Column) -> Column:
    """``round2`` that passes infinities through unchanged."""
    return F.when(F.abs(col) == float("inf"), col).otherwise(round2(col))
