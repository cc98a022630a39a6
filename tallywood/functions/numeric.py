"""Rounding, ratio and date expressions that don't depend on session settings."""

from tallywood.functions.sql import Sql

REPORT_DECIMALS = 4
MICROSECONDS_PER_DAY = 86_400_000_000


def round_half_even(value: Sql, decimals: int = REPORT_DECIMALS) -> Sql:
    """Round a double as NumPy does: scale it, round half to even, and scale it back.

    Spark's `round` and `bround` use the decimal representation instead, and differ at 1/32 and at
    17/800. The result is never negative zero.
    """
    return f"(rint(({value}) * 1e{decimals}D) / 1e{decimals}D + 0D)"


def safe_ratio(numerator: Sql, denominator: Sql) -> Sql:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return f"try_divide(double({numerator}), {denominator})"


def rounded_ratio(numerator: Sql, denominator: Sql) -> Sql:
    """Return the ratio rounded to `REPORT_DECIMALS` decimal places."""
    return round_half_even(safe_ratio(numerator, denominator))


def mean(value: Sql) -> Sql:
    """Return the aggregate mean, clamped to [min, max] so it is exact for a constant column."""
    return f"greatest(least(avg({value}), max({value})), min({value}))"


def utc_date(timestamp: Sql) -> Sql:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"{micros} - pmod({micros}, {MICROSECONDS_PER_DAY})"
    return f"date_from_unix_date(int(({midnight_micros}) DIV {MICROSECONDS_PER_DAY}))"
