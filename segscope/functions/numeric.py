"""Column expressions for parsing and rounding numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# A number written as text: optional sign, ASCII digits with at most one '.',
# at least one digit, optional exponent with optional sign and digits.  Unlike
# '$', '\z' does not allow a line break behind the number.
NUMBER_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def round_half_even(c: Column, digits: int) -> Column:
    """Scale, round half to even, unscale: the rounding of NumPy and pandas.

    Negative zero is turned into zero so that it prints and hashes as 0.0.
    """
    scale = float(10**digits)
    r = F.rint(c * F.lit(scale)) / F.lit(scale)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)


def one_decimal_text(c: Column) -> Column:
    """Text of a value already rounded to one decimal: 12.3, 8.0, -7.1."""
    return F.format_string("%.1f", c)


# SQL-text builders.  Wide projections (15 features × several operations) are
# sent to Spark as one expression string each, which keeps query construction
# to a handful of calls instead of thousands of small ones.


def sql_double(x: float) -> str:
    """A double literal in Spark SQL (plain decimals would be DECIMAL literals)."""
    if x != x:
        return "CAST('NaN' AS DOUBLE)"
    if x in (float("inf"), float("-inf")):
        return f"CAST('{'-' if x < 0 else ''}Infinity' AS DOUBLE)"
    return f"({float(x)!r}D)"


def sql_name(name: str) -> str:
    return f"`{name}`"


def sql_finite(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) OR abs({expr}) = CAST('Infinity' AS DOUBLE) THEN NULL ELSE {expr} END)"


def sql_trim(expr: str) -> str:
    """Remove leading and trailing ASCII spaces and tabs."""
    return f"regexp_replace({expr}, '^[ \\\\t]+|[ \\\\t]+$', '')"


def sql_number_from_trimmed(trimmed: str) -> str:
    """A trimmed text as a double when it is a plain decimal number, else NULL (may be NaN/inf)."""
    pattern = NUMBER_PATTERN.replace("\\", "\\\\")
    return f"(CASE WHEN {trimmed} RLIKE '{pattern}' THEN try_cast({trimmed} AS DOUBLE) END)"


def sql_parse_number(expr: str) -> str:
    return sql_finite(sql_number_from_trimmed(sql_trim(expr)))


def sql_to_double(name: str, dtype: DataType) -> str:
    col = sql_name(name)
    if isinstance(dtype, StringType):
        return sql_parse_number(col)
    if isinstance(dtype, NumericType):
        return sql_finite(f"CAST({col} AS DOUBLE)")
    return sql_parse_number(f"CAST({col} AS STRING)")


def sql_clip(expr: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN {expr} < {sql_double(lo)} THEN {sql_double(lo)} WHEN {expr} > {sql_double(hi)} THEN {sql_double(hi)} ELSE {expr} END)"
