"""Guards and rounding for doubles. Spark orders NaN above all numbers, so guard comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for floating-point comparisons.
EPSILON = 1e-9

# From this magnitude up, a double's shortest representation may differ from its exact value in the
# first two decimal places.
_ROUNDING_LIMIT = 2.0**45


def is_number(value: Column | str) -> Column:
    """Return true unless `value` is null or NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return true unless `value` is null, NaN or infinite."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def clamp(value: Column, limit: float) -> Column:
    """Clamp `value` to [-limit, limit]. It must not be null or NaN."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def round_to(value: Column, places: int) -> Column:
    """Round `value` to `places` decimals, avoiding costly decimal arithmetic and negative zero."""
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def format_two_decimals(
    value: Column | str, prefix: str = "", suffix: str = "", sign: str = ""
) -> Column:
    """Format `value` with two decimal places, or return null if it is not finite.

    The exact binary value is rounded half to even. `sign` is shown before non-negative values.
    """
    size = F.abs(value)
    formatted = F.call_function("format_number", value, F.lit(f"{sign}0.00;-0.00"))
    sign_prefix = F.when(F.signum(value) < 0, "-").otherwise(sign)
    decimals = F.right(F.format_number(size % 1, 2), F.lit(3))
    digits = F.when(size < _ROUNDING_LIMIT, formatted).otherwise(
        F.concat(sign_prefix, _format_integer_part(size), decimals)
    )
    return F.when(is_finite(value), F.concat(F.lit(prefix), digits, F.lit(suffix)))


def _format_integer_part(size: Column) -> Column:
    """Format the exact integer part by halving until it fits a long, then doubling digit-wise."""
    exponent = F.greatest(F.log2(size).cast("int") - 61, F.lit(0))
    scaled_digits = F.split(
        (size / F.pow(2.0, exponent)).cast("long").cast("string"), ""
    )

    def double_digits(digits: Column, _: Column) -> Column:
        padded = F.array_prepend(digits, 0)
        shifted = F.array_append(digits, 0)
        return F.zip_with(
            padded, shifted, lambda a, b: a * 2 % 10 + (b >= 5).cast("int")
        )

    digits = F.aggregate(
        F.array_repeat(F.lit(0), exponent),
        scaled_digits.cast("array<int>"),
        double_digits,
    )
    return F.ltrim(F.array_join(digits.cast("array<string>"), ""), F.lit("0"))
