"""Strict numeric parsing that returns null for malformed input, regardless of ANSI mode."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType

from tradepanel.functions.text import trim

_PLAIN_NUMBER_PATTERN = r"\A[0-9]++(?:\.[0-9]*+)?+\z"
_PADDED_NUMBER_PATTERN = (
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def to_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding whitespace.

    Anything else is null, including ``5f``, ``0x1p3`` and ``Inf``, which a plain cast accepts.
    """
    number = _parse_double(text)
    return F.when(number.between(-sys.float_info.max, sys.float_info.max), number)


def to_int(text: Column) -> Column:
    """Parse a number like :func:`to_double` and truncate it. Return null on 32-bit overflow."""
    return _parse_double(text).try_cast("int")


def parse_as_type(text: Column, sql_type: str) -> Column:
    """Parse text as a SQL type such as ``double`` or ``date``.

    Numeric types use the same strict validation as :func:`to_double`.
    """
    data_type = DataType.fromDDL(sql_type)
    if isinstance(data_type, DoubleType):
        return to_double(text)
    if isinstance(data_type, NumericType):
        # Cast the string first to preserve precision; the double fallback truncates fractions.
        number = to_double(text)
        return F.when(
            number.isNotNull(),
            F.coalesce(text.try_cast(data_type), number.try_cast(data_type)),
        )
    return text.try_cast(data_type)


def _parse_double(text: Column) -> Column:
    # Fast path: nearly all values are plain numbers, which skip the full regex and the trim.
    numeric_text = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(_PADDED_NUMBER_PATTERN), trim(text)
    )
    return numeric_text.cast("double")
