"""Exact arithmetic for monetary amounts.

Amounts are stored as decimals, so a sum never depends on how rows are partitioned. Rounding is to two decimal
places using HALF_UP (ties round away from zero).
"""

# The highest precision at which Spark can safely sum ten billion values. ``find_oversized_numbers`` reports larger ones.
MONEY_TYPE = "DECIMAL(28, 2)"
COUNT_TYPE = "DECIMAL(18, 0)"

# Dividing a _NARROW value keeps 16 decimal places, enough to distinguish an exact half cent from nearby values.
# Dividends that overflow _NARROW fall back to _WIDE, which keeps 6.
_NARROW = "DECIMAL(22, 2)"
_WIDE = "DECIMAL(38, 2)"


def money(value: str) -> str:
    """Round a number or numeric string to the cent; null if unparseable, not finite or out of range."""
    return f"try_cast({value} AS {MONEY_TYPE})"


def whole(value: str, integer_type: str = "INT") -> str:
    """Round (not truncate) a number or numeric string to an integer; null if unparseable or out of range."""
    return f"try_cast(try_cast({value} AS DECIMAL(38, 0)) AS {integer_type})"


def quotient(dividend: str, divisor: str) -> str:
    """Divide and round to two decimal places; null for a zero divisor."""
    narrow_quotient, wide_quotient = (
        f"round(try_divide(try_cast({dividend} AS {decimal_type}), try_cast({divisor} AS {_WIDE})), 2)"
        for decimal_type in (_NARROW, _WIDE)
    )
    return f"coalesce({narrow_quotient}, {wide_quotient})"


def percent(part: str, total: str) -> str:
    """Compute ``part`` as a percentage of ``total``, rounded to two decimal places; null for a zero total."""
    return quotient(f"100 * try_cast({part} AS DECIMAL(34, 2))", total)


def growth(current: str, previous: str) -> str:
    """Compute the percentage change from ``previous`` to ``current``, rounded to two decimal places."""
    return percent(f"{current} - ({previous})", previous)


def ratio(dividend: str, divisor: str) -> str:
    """Divide as doubles without rounding; null for a zero divisor."""
    return f"try_divide(double({dividend}), double({divisor}))"


def rounded_mean(value: str) -> str:
    """Build an aggregate for the mean of non-null values, rounded to two decimal places."""
    return quotient(f"sum({value})", f"count({value})")


def mean(value: str) -> str:
    """Build an aggregate for the unrounded mean of non-null values, computed from their exact sum."""
    return ratio(f"sum({value})", f"count({value})")


def sum_if(condition: str, value: str) -> str:
    """Build a conditional sum of ``value``, where rows that don't meet the condition contribute 0."""
    return f"sum(IF({condition}, {value}, 0))"
