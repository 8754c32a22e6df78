"""Parse and clean numeric values from text and tracker output.

The conversions take a column name or a SQL expression. They are applied to dozens of columns at a time, and
a single SQL string is much faster to build than a tree of ``Column`` objects.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, rint, try_divide

_DECIMAL = r"r'\A[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+\z'"
_SHORT_INTEGER = r"r'\A[0-9]{1,18}\z'"
_MAX_DOUBLE_DIGITS = 309


def _finite_or_null_sql(value: str) -> str:
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def finite_or_null(value: str) -> Column:
    """Replace NaN and +/-infinity with null. Spark sorts NaN above infinity, so one comparison covers all three."""
    return expr(_finite_or_null_sql(value))


def parse_number_sql(text: str) -> str:
    """Return :func:`parse_number` as a SQL expression, for use inside a SQL lambda."""
    # A cast is much cheaper than the regex but too lenient: it accepts "1d", hexadecimal and control
    # characters. Appending an exponent restricts it to plain decimals, so few cells fall back to the regex.
    use_fast_path = f"{text} >= '-' AND {text} < ':' AND octet_length({text}) < {_MAX_DOUBLE_DIGITS}"
    fast_path = f"if({use_fast_path}, try_cast({text} || 'e0' AS double), NULL)"
    # The lambda keeps the fallback out of codegen, whose output would otherwise be too large for the JVM to compile.
    fallback = f"transform(array({text}), cell -> if(cell RLIKE {_DECIMAL}, {_finite_or_null_sql('double(cell)')}, NULL))[0]"
    return f"if({text} != '.', coalesce({fast_path}, {fallback}), NULL)"


def parse_number(text: str) -> Column:
    """Parse a finite decimal number, ignoring padding. Missing values (``.``, ``NA``) and invalid input become null."""
    return expr(parse_number_sql(text))


def parse_flag(text: str) -> Column:
    """Parse a numeric flag: true for a nonzero number, false for zero, and null for anything else."""
    return expr(f"if({text} = '0', false, {parse_number_sql(text)} != 0)")


def parse_whole_number(text: str) -> Column:
    """Parse a decimal number that represents a 64-bit integer, such as ``3``, ``3.0`` or ``0.3e1``."""
    return expr(parse_whole_number_sql(text))


def parse_whole_number_sql(text: str) -> str:
    """Return :func:`parse_whole_number` as a SQL expression. The integer check uses the digits, because a double
    loses precision on large timestamps."""
    significant_length = (
        f"length(trim(TRAILING '0' FROM regexp_replace({text}, '[eE].*|[^0-9]', '')))"
    )
    integer_length = f"length(regexp_extract({text}, '^[^0-9.]*([0-9]*)', 1))"
    exponent = f"coalesce(double(regexp_substr({text}, '(?<=[eE])[+-]?[0-9]+')), 0)"
    return f"""CASE
        WHEN {text} RLIKE {_SHORT_INTEGER} THEN bigint({text})
        WHEN NOT {text} RLIKE {_DECIMAL} THEN NULL
        WHEN {significant_length} = 0 THEN 0
        WHEN {significant_length} <= {integer_length} + {exponent}
            THEN try_cast(try_cast({text} AS decimal(38, 0)) AS bigint)
    END"""


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def percent(count: Column, total: Column) -> Column:
    """Return ``count / total`` as a percentage, rounded half to even to two decimals; null if ``total`` is zero."""
    return rint(try_divide(count * 10000, total)) / 100
