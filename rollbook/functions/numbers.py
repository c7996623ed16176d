"""Expressions for parsing numbers and for fixed-point division with exact rounding."""

from rollbook.functions.text import matches, quote_literal

# A signed integer, and a decimal number with an optional exponent. ASCII digits only.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _extract_prefix(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, {quote_literal('^' + pattern)}, 0), '')"


def extract_leading_digits(text: str) -> str:
    """Extract the leading signed integer as a string of any length, or null if there is none."""
    return _extract_prefix(text, INTEGER_PATTERN)


def parse_leading_integer(text: str) -> str:
    """Parse the leading integer ('012b' gives 12). Return null if absent or on 32-bit overflow."""
    return f"try_cast({extract_leading_digits(text)} AS INT)"


def parse_leading_decimal(text: str) -> str:
    """Parse the leading number as a double ('3.25 points' gives 3.25). Return null if absent."""
    return f"CAST({_extract_prefix(text, DECIMAL_PATTERN)} AS DOUBLE)"


def is_decimal(text: str) -> str:
    """Check that the whole string is numeric. A cast would also accept '5d', 'NaN' and 'Infinity'."""
    return matches(text, DECIMAL_PATTERN)


def to_scaled_integer(value: str, scale: int) -> str:
    """Convert a decimal to a BIGINT scaled by ``10**scale``, for fast and exact summation."""
    return f"CAST({value} * {10**scale} AS BIGINT)"


def rounded_mean(
    total: str, count: str, unit_places: int, precision: int, scale: int
) -> str:
    """Compute ``total / count`` as a decimal, rounded half away from zero, or null if count is 0.

    ``total`` is a sum of :func:`to_scaled_integer` values with a scale of ``unit_places``. Spark's
    decimal average is already rounded, so rounding it again can be off by one in the last digit.
    Integer division avoids this double rounding.
    """
    doubled_total = f"abs({total}) * {2 * 10 ** (scale - unit_places)}"
    scaled_mean = f"if({total} < 0, -1, 1) * (({doubled_total} + {count}) DIV nullif(2 * {count}, 0))"
    return (
        f"CAST({scaled_mean} * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"
    )
