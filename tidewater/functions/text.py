"""String cleaning and strict parsing of exported text.

Raw exports arrive as text. These helpers turn a text column into a typed
column without ever raising: a value that does not have the expected shape
becomes NULL, so a bad row is kept and reported instead of failing the job.
Shapes are checked with a regular expression first, because Spark's casts
are lenient (``CAST('2025-1-7' AS DATE)`` succeeds).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around exported values.
WHITE_SPACE = " \t\n\r\f\u000b"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_to_null(c: Column | str) -> Column:
    """Remove outer white space; an empty result becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(WHITE_SPACE)), F.lit(""))


def _guarded(c: Column, pattern: str, type_name: str) -> Column:
    return F.when(c.rlike(pattern), c.try_cast(type_name))


def to_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Optional sign and digits only; out of range is NULL."""
    return _guarded(_col(c), INTEGER_TEXT, type_name)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text; extra digits round half away from zero, overflow is NULL."""
    return _guarded(_col(c), DECIMAL_TEXT, f"decimal({precision},{scale})")


def to_iso_date(c: Column | str) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    return _guarded(_col(c), ISO_DATE_TEXT, "date")


def to_iso_timestamp_ntz(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with up to six fraction digits, no zone."""
    return _guarded(_col(c), ISO_TIMESTAMP_TEXT, "timestamp_ntz")


def currency_code(c: Column | str) -> Column:
    """First three characters, upper case: 'usdt' and 'Usd' both give 'USD'."""
    return F.upper(F.substring(_col(c), 1, 3))


def folder_name(path: Column | str) -> Column:
    """Name of the folder that holds a file: ``a/b/2025-10-07/x.csv`` gives ``2025-10-07``.

    Empty for a bare file name. Cut at slashes, as a regular expression would
    try every place of the path, and this runs for every landed line.
    """
    return F.substring_index(F.substring_index(F.concat(F.lit("/"), _col(path)), "/", -2), "/", 1)
