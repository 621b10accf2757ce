"""Parsing of award years, which producers send as numbers or arbitrary strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_YEAR = r"\A\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z"


def year_number(year: Column | str) -> Column:
    """Parse the year as an int, dropping any fraction; null if it is non-numeric or overflows 32 bits."""
    text = (F.col(year) if isinstance(year, str) else year).cast("string")
    return F.regexp_extract(text, _NUMERIC_YEAR, 1).try_cast("int")


def decade_start(year: Column | str) -> Column:
    """Return the year floored to a multiple of ten, as a bigint."""
    return F.floor(year_number(year) / 10) * 10


def decade(year: Column | str) -> Column:
    """Return the decade as a string partition value, such as ``1910``."""
    return decade_start(year).cast("string")
