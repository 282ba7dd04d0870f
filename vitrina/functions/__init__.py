"""Column-expression helpers shared by the marts, loads and checks."""

from vitrina.functions.months import month_first_day, month_range, months_between_keys, shift_months
from vitrina.functions.numbers import code_as_int, percent_achieved, strict_int

__all__ = [
    "code_as_int",
    "month_first_day",
    "month_range",
    "months_between_keys",
    "percent_achieved",
    "shift_months",
    "strict_int",
]
