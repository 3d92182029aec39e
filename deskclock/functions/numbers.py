"""Number parsing, rounding and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskclock.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse text such as ``10``, ``10.0`` or ``1e2`` as a 64-bit integer; return null if invalid.

    Spreadsheets export IDs as decimals, which Spark's cast rejects. Ties round away from zero.
    Most values are already canonical integer strings and take a fast path that skips the regexes.
    """
    text = as_column(text)
    integer = text.try_cast("bigint")
    magnitude = F.abs(text.try_cast("double"))
    is_canonical = ~text.contains(".") & (integer.cast("string") == text)
    return (
        F.when(is_canonical | text.rlike(INTEGER_PATTERN), integer)
        .when(~text.rlike(DECIMAL_PATTERN) | (magnitude > 1e19), None)
        .when(magnitude < 0.1, 0)
        .otherwise(text.try_cast("decimal(20,0)").try_cast("bigint"))
    )


def round_two_decimals(value: ColumnOrName) -> Column:
    """Round to two decimals for reporting, using the double's binary value: 1.005 gives 1.0.

    Spark's ``round(value, 2)`` uses the decimal representation instead and would give 1.01.
    """
    return F.round(as_column(value) * 100) / 100


def format_decimal(value: ColumnOrName) -> Column:
    """Format a two-decimal value without scientific notation or padding: ``19.0``, ``7.25``."""
    formatted = as_column(value).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(formatted, r"0\z", "")
