"""Column expressions that turn typed text into numbers.

Field offices type incomes by hand, so the text carries padding, decimal
commas, thousands dots, placeholders such as ``n/a`` and spellings of
infinity. Only a plain decimal number is accepted; everything else is
missing, which is what the analysis needs: an unreadable income must not
become a wage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Leading or trailing white space, Unicode spaces included.
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
# A plain decimal number: optional sign, digits with an optional fraction
# (or a point followed by digits), optional exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_spaces(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def parse_decimal(c: Column | str) -> Column:
    """Text to double; NULL unless it is a plain finite decimal number."""
    col = F.col(c) if isinstance(c, str) else c
    text = strip_spaces(col.cast("string"))
    value = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return finite(value)


def number(df: DataFrame, column: str) -> Column:
    """A numeric column as it is, or a text column parsed; NULL unless finite."""
    if isinstance(df.schema[column].dataType, NumericType):
        return finite(F.col(column).cast("double"))
    return parse_decimal(column)


def finite(c: Column) -> Column:
    """NULL for NaN and for positive or negative infinity."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
