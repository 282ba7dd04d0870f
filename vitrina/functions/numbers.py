"""Integer parsing and exact percent arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "\z" is the true end of input ("$" would also accept a trailing line break).
INT_TEXT = r"^[+-]?[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(col: Column | str, pattern: str = INT_TEXT) -> Column:
    """32-bit integer value of a text, or NULL when it is not an integer or overflows.

    Unlike a plain cast this never truncates ``'1.5'`` and never trims white space.
    """
    c = _c(col)
    return F.when(c.rlike(pattern), c.try_cast("int"))


def code_as_int(col: Column | str) -> Column:
    """Integer value of a code stored as text, trimmed of spaces first (``' 0123 '`` -> 123)."""
    return strict_int(F.trim(_c(col)))


def percent_achieved(fact: Column | str, plan: Column | str) -> Column:
    """``100 * fact / plan`` rounded half away from zero to one decimal, as a double.

    Computed in exact integer arithmetic: ``n = 1000 * fact`` over ``d = plan`` rounded
    to the nearest integer, ties away from zero, then divided by ten. NULL when plan is
    0 or NULL.
    """
    f = _c(fact).cast("decimal(38,0)")
    p = _c(plan).cast("decimal(38,0)")
    n = f * F.lit(1000)
    sign = F.signum(n) * F.signum(p)
    rounded = F.call_function("div", F.abs(n) * 2 + F.abs(p), F.abs(p) * 2)  # "/" would round the quotient first
    return F.when(p != 0, (sign * rounded / F.lit(10)).cast("double"))
