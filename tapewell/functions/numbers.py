"""Exact integer arithmetic for buckets and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round `number` down to the nearest multiple of `step`."""
    return number - F.pmod(number, F.lit(step))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half to even at two decimal places."""
    scaled = part * 10_000
    basis_points = integer_divide(scaled, total)
    twice_remainder = scaled % total * 2
    should_round_up = twice_remainder + basis_points % 2 > total
    return (basis_points + should_round_up.cast("int")) / 100
