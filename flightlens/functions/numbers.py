"""Numeric SQL expressions that propagate nulls, unlike ``least`` and ``greatest``, which skip them."""

import math
from collections.abc import Sequence

from flightlens.functions.text import trim_whitespace

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def double(value: float) -> str:
    """Format a Python number as a double literal. SQL would parse a bare ``0.3`` as a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def compiled_apart(value: str) -> str:
    """Exclude a double expression's projection from whole-stage codegen without changing its value.

    Whole-stage codegen compiles a stage into one Java method. The JVM does not JIT-compile methods
    over 8,000 bytes, and interpreting them is ten times slower. A projection with a higher-order
    function is compiled separately into small methods, so this adds a zero computed by ``aggregate``.
    """
    return f"({value} + aggregate(array(0D), 0D, (a, b) -> a + b))"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary tree to keep the expression shallow."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"1D / (1D + exp(-({log_odds})))"


def indicator(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def clip(value: str, low: float, high: float) -> str:
    """Clip the value to the inclusive range from ``low`` to ``high``."""
    low, high = double(low), double(high)
    return f"IF({value} < {low}, {low}, IF({value} > {high}, {high}, {value}))"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return f"nanvl({value}, NULL)"


def finite_or(value: str, fallback: str) -> str:
    """Return the value, or the fallback if it is null, NaN or infinite."""
    return f"IF(abs({value}) < {double(math.inf)}, {value}, {fallback})"


def parse_number(text: str) -> str:
    """Parse the trimmed text as a double, returning null unless it is a finite decimal number."""
    number = finite_or(f"try_cast({trim_whitespace(text)} AS DOUBLE)", "NULL")
    return f"IF({trim_whitespace(text)} RLIKE r'{_DECIMAL_PATTERN}', {number}, NULL)"


def round_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide and round the quotient half to even.

    The only inexact step is a single division, so exact ties are detected for integer operands.
    Adding zero normalizes -0.0 to 0.0.
    """
    scale = double(10**places)
    return f"(rint(({numerator}) * {scale} / ({denominator})) / {scale} + 0D)"


def round_half_even(value: str, places: int) -> str:
    """Round the exact value half to even, to at most seven decimal places.

    Floating-point error in scaling can create a false tie. The value is split into high and low
    parts that each scale exactly, which recovers the error and the correct rounding direction.
    """
    scale = double(10**places)
    scaled = f"(({value}) * {scale})"
    high_part = f"double(float({value}))"
    error = f"({high_part} * {scale} - {scaled}) + (({value}) - {high_part}) * {scale}"
    correction = f"IF(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) / 4, 0D)"
    return f"(rint({scaled} + {correction}) / {scale} + 0D)"
